"""Scoring texts with a hashed maximum-entropy language model.

Words are factored into classes: first by their last two bytes, which carry much of a
word's grammar, then twice more by digits of their hash, until a frequent word has a class of
its own. The probability of a word is the product of its choices on that way, each
a softmax over hashed features of the words before it: the last word, the last two, and the second
and third last alone (skips). Only among the words of one last class do smoothed counts decide.
The weights are trained by distributed gradient updates: each update sums the
gradient over one part of the training texts, all of which are used once.

Counts of the most frequent words, a fixed number, go to every task. All others
are joined to the texts on the cluster, so the vocabulary can be of any size and no word
is frequent enough to crowd one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import slices
from ledgerline.llm.word_hashes import STEP, hash_words, mix
from ledgerline.session import new_work_dir

CLASSES = 16       # choices of each softmax, a power of two; the end of a text is class 0
LEVELS = 3         # softmaxes on the way to a word
LEAVES = CLASSES ** LEVELS
MOST_BUCKETS = 1 << 18  # rows of weights that hashed features share, at most: every task holds them all
UPDATES = 3
STEP_SIZE = 4.0    # of a feature's mean gradient
FREQUENT = 1 << 14
SMOOTH = 0.1
UNIT = 1 << 16     # gradients are summed as whole numbers, so sums do not depend on task order
SLICE_BYTES = 1 << 20
END = np.uint64(0)


@dataclass
class Model:
    """What scoring needs besides the counts of rarer words."""

    weights: np.ndarray        # features by classes
    priors: list[np.ndarray]   # of each level, log probabilities of the classes after each way there
    leaf_tokens: np.ndarray    # training tokens and distinct words of each last class
    leaf_words: np.ndarray
    frequent: np.ndarray       # sorted ids of the most frequent words, and their counts
    frequent_counts: np.ndarray


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of all texts, each text closed by ``END``, and where each text begins.

    The lowest bits of an id are the word's first class, the next ones its class within that, and so on.
    """
    words, bounds, endings = hash_words(texts)
    classes = 1 + mix(endings) % np.uint64(CLASSES - 1)
    starts = bounds + np.arange(len(bounds))
    ids = np.full(starts[-1], END)
    inside = np.ones(len(ids), bool)
    inside[starts[1:] - 1] = False
    ids[inside] = words & ~np.uint64(CLASSES - 1) | classes
    return ids, starts


def contexts(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the four features of every token; before a text stands ``END``."""
    age = np.arange(len(ids)) - np.repeat(starts[:-1], np.diff(starts))
    last, second, third = (np.where(age >= k, np.roll(ids, k), END) for k in (1, 2, 3))
    kinds = (last + np.uint64(1), mix(last + np.uint64(2)) + second * STEP, second + np.uint64(3), third + np.uint64(4))
    return np.stack([mix(kind * STEP + np.uint64(k)) for k, kind in enumerate(kinds)])


def choices(ids: np.ndarray, starts: np.ndarray, weights: np.ndarray, priors: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level, the buckets of every token's features, the log probabilities of all classes, and the class taken."""
    hashes, ones = contexts(ids, starts), np.ones((CLASSES, 1), np.float32)
    for level, prior in enumerate(priors):
        way = ids % np.uint64(CLASSES ** level)
        found = (mix(hashes + (way * np.uint64(LEVELS) + np.uint64(level)) * STEP) & np.uint64(len(weights) - 1)).astype(np.int64)
        logs = np.take(prior, way.astype(np.int64), axis=0)
        for one in found:
            logs += np.take(weights, one, axis=0)
        # An update moves a weight by STEP_SIZE at most, so these powers stay within range.
        logs -= np.log(np.exp(logs) @ ones)
        yield found, logs, (ids // np.uint64(CLASSES ** level) % np.uint64(CLASSES)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all ``texts`` (one column without nulls)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, 4 * SLICE_BYTES):
            words, counts = np.unique(tokens(rows.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _update(texts: DataFrame, weights: np.ndarray, priors: list[np.ndarray]) -> np.ndarray:
    """The weights after one step along the gradient over ``texts``."""
    buckets = len(weights)
    shared = texts.sparkSession.sparkContext.broadcast((weights, priors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slopes, seen = np.zeros((CLASSES, buckets)), np.zeros(buckets)
        for rows in slices(batches, SLICE_BYTES):
            ids, starts = tokens(rows.column(0))
            for found, logs, taken in choices(ids, starts, *shared.value):
                missing = -np.exp(logs)
                missing[np.arange(len(ids)), taken] += 1
                missing = np.ascontiguousarray(missing.T)
                for one in found:
                    seen += np.bincount(one, minlength=buckets)
                    for k in range(CLASSES):
                        slopes[k] += np.bincount(one, missing[k], buckets)
        used = np.flatnonzero(seen)
        columns = [pa.array(used), pa.array(seen[used].astype(np.int64)), *(pa.array(np.rint(s[used] * UNIT).astype(np.int64)) for s in slopes)]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["bucket", "seen", *(f"slope{k}" for k in range(CLASSES))]
    sums = texts.mapInArrow(run, ", ".join(f"{n} bigint" for n in names)).groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names[1:]])
    table = sums.toArrow()  # at most MOST_BUCKETS rows
    bucket, seen, *slopes = (table.column(n).to_numpy() for n in names)
    weights = weights.copy()
    weights[bucket] += (STEP_SIZE * np.stack(slopes, 1) / UNIT / (seen[:, None] + 5)).astype(np.float32)
    return weights


def count_leaves(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Training tokens and distinct words of each last class."""
    leaf_tokens, leaf_words = np.zeros(LEAVES), np.zeros(LEAVES)
    for row in (counts.groupBy(F.col("word").bitwiseAND(LEAVES - 1).alias("leaf"))
                .agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect()):
        leaf_tokens[row["leaf"]], leaf_words[row["leaf"]] = row["tokens"], row["words"]
    return leaf_tokens, leaf_words


def class_priors(leaf_tokens: np.ndarray) -> list[np.ndarray]:
    """For each level, log probabilities of the classes (columns) after each way there (rows), by training tokens."""
    priors = []
    for level in range(LEVELS):
        taken = leaf_tokens.reshape(-1, CLASSES ** (level + 1)).sum(0).reshape(CLASSES, -1).T + SMOOTH
        priors.append(np.log(taken / taken.sum(1, keepdims=True)).astype(np.float32))
    return priors


def train(docs: DataFrame, part: Column, text_col: str, counts: DataFrame) -> Model:
    """Fit the model; ``part`` is a whole number that deals texts to the updates.

    The rows of weights grow with the square root of the training tokens, up to ``MOST_BUCKETS``.
    """
    leaf_tokens, leaf_words = count_leaves(counts)
    priors = class_priors(leaf_tokens)
    weights = np.zeros((min(MOST_BUCKETS, 1 << round(2 + np.log2(leaf_tokens.sum() + 1) / 2)), CLASSES), np.float32)
    for update in range(UPDATES):
        texts = docs.where(F.pmod(part, F.lit(UPDATES)) == update).select(F.coalesce(text_col, F.lit("")).alias("text"))
        weights = _update(texts, weights, priors)
    top = sorted((r["word"] % (1 << 64), r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
    return Model(weights, priors, leaf_tokens, leaf_words, np.array([w for w, _ in top], np.uint64), np.array([n for _, n in top], np.float64))


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    ``base_score`` is the log10 probability by smoothed word counts alone. Null texts
    count as empty and consist of an end. Repeated rows are scored one by one.
    """
    base_total = np.log10(model.leaf_tokens.sum() + SMOOTH * (model.leaf_words.sum() + 1))
    leaf_totals = np.log10(model.leaf_tokens + SMOOTH * (model.leaf_words + 1))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for rows in slices(batches, SLICE_BYTES):
            ids, starts = tokens(rows.column(2))
            way = -leaf_totals[(ids % np.uint64(LEAVES)).astype(np.int64)]
            for _, logs, taken in choices(ids, starts, own.weights, own.priors):
                way += logs[np.arange(len(ids)), taken] / np.log(10)
            places = np.minimum(np.searchsorted(own.frequent, ids), max(len(own.frequent) - 1, 0))
            frequent = own.frequent[places] == ids if len(own.frequent) else np.zeros(len(ids), bool)
            count = np.where(frequent, own.frequent_counts[places], 0) if len(own.frequent) else np.zeros(len(ids))
            logs = np.where(frequent, np.log10(count + SMOOTH), 0)
            sums = [np.add.reduceat(x, starts[:-1]) for x in (frequent.astype(np.int64), logs - base_total, logs + way)]
            row = np.repeat(rows.column(0).to_numpy(), np.diff(starts))[~frequent]
            order = np.lexsort((ids[~frequent], row))
            row, rare = row[order], ids[~frequent][order]
            new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (rare[1:] != rare[:-1]))) if len(row) else np.zeros(0, bool))
            # A text's own row goes to a place of its own in the join below.
            text = pa.StructArray.from_arrays([rows.column(1), pa.array(np.diff(starts)), *map(pa.array, sums)], ["id", "n_tokens", "known", "base", "score"])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(mix(rows.column(0).to_numpy().astype(np.uint64)).view(np.int64)), pa.nulls(len(text), pa.int64()), text], names)
            if len(new):
                yield pa.RecordBatch.from_arrays([pa.array(row[new]), pa.array(rare[new].view(np.int64)), pa.array(np.diff(new, append=len(row))),
                                                  pa.nulls(len(new), text.type)], names)

    names = ["row", "word", "times", "text"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"row bigint, word bigint, times bigint, text struct<id:{kind},n_tokens:bigint,known:bigint,base:double,score:double>")
    # The counts of rarer words are all that the sums of a text still lack.
    return (found.join(counts, "word", "left")
            .select("row", "text.*", F.when(F.col("n").isNotNull(), F.col("times")).alias("rare_known"),
                    (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rare"))
            .groupBy("row").agg(F.max("id").alias("id"), F.max("n_tokens").alias("n_tokens"),
                                (F.max("known") + F.coalesce(F.sum("rare_known"), F.lit(0))).alias("n_known"),
                                (F.max("base") + F.coalesce(F.sum("rare"), F.lit(0.0))).alias("base_score"),
                                (F.max("score") + F.coalesce(F.sum("rare"), F.lit(0.0))).alias("score"))
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", "base_score", "score"))


def text_model(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of all documents under a model trained on nine tenths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    digits = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    training = docs.where(digits % 10 != 0)
    folder = new_work_dir(spark, "text-model")
    count_words(training.select(F.coalesce("text", F.lit("")).alias("text"))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    model = train(training, F.xxhash64("doc_id"), "text", counts)
    return (score_texts(docs, model, counts, "doc_id", "text")
            .select("doc_id", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0).alias("held_out"),
                    "n_tokens", "n_known", F.lit(int(model.leaf_tokens.sum())).cast("long").alias("train_tokens"), "base_score", "score"))
