"""Aligning the tokens that two tokenizers make of the same text.

Tokens of both end at the same byte here and there. These shared ends cut a text
into the smallest groups of tokens that cover the same bytes. They are found by divide and
conquer: the shared end nearest to the middle of a stretch is located by bisection, then both halves are
searched in the same way; a stretch without one is a group. No token is looked at twice, as
what has been searched around the middle belongs to neither half. All stretches of many texts
take each step together, in numpy.

Two tokens are linked if they share a group. How many documents link a pair is counted over
the whole corpus. A bounded number of pairs makes up most of all links; their counts go to every task. The others, none of which
is frequent, are joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text_batches import slices
from ledgerline.session import new_work_dir

# How byte-level vocabularies of this kind cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARK = "▁"            # stands for a space in SentencePiece vocabularies
FREQUENT = 1 << 20    # pairs that are more than one in so many of all links are sent to every task
LARGE_GROUP = 4096    # links of a group from which on equal tokens are counted first
SLICE_BYTES = 1 << 20
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values that two ascending arrays share."""
    found = [np.zeros(0, np.int64)]
    low, high, step = np.array([0]), np.array([len(first)]), np.array([0])
    while len(second):
        open_ = step < high - low
        low, high, step = low[open_], high[open_], step[open_]
        if not len(low):
            break
        # Every stretch looks one place further from its middle, to the left and to the right by turns.
        middle, away = (low + high) // 2, (step + 1) // 2
        at = np.where(step % 2, middle - away, middle + away)
        other = np.minimum(np.searchsorted(second, first[at]), len(second) - 1)
        hit = second[other] == first[at]
        found.append(at[hit])
        left, right = (middle - away)[hit], (middle + step // 2 + 1)[hit]
        low, high = np.concatenate((low[~hit], low[hit], right)), np.concatenate((high[~hit], left, high[hit]))
        step = np.concatenate((step[~hit] + 1, np.zeros(2 * len(left), np.int64)))
    places = np.sort(np.concatenate(found))
    return places, np.searchsorted(second, first[places])


def _lists(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and where each text's begin."""
    return np.concatenate([np.zeros(0, np.int64), *ids]), np.concatenate(([0], np.cumsum([len(one) for one in ids], dtype=np.int64)))


def _joined(values: pa.Array, bounds: np.ndarray, between: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values), between)


class _Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            self.first_bytes[rank] = token
        names = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace(MARK, " ").encode() for i, name in enumerate(names)]
        self.sizes = [np.array([len(token) for token in table]) for table in (self.first_bytes, self.second_bytes)]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' ids of every text after a space; none if they do not join to the text again."""
        firsts, seconds = [], []
        for text, second in zip(texts, self.second.encode([text or "" for text in texts], num_threads=1)):
            plain = " " + text if text else ""
            first = self.first.encode_ordinary(plain)
            same = plain.encode() == b"".join([self.first_bytes[i] for i in first]) == b"".join([self.second_bytes[i] for i in second])
            firsts.append(np.array(first if same else [], np.int64))
            seconds.append(np.array(second if same else [], np.int64))
        return firsts, seconds

    def documents(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row of ``ALIGNED`` per text."""
        (a, a_texts), (b, b_texts) = map(_lists, self.encode(texts))
        # All texts are searched as one; they end at shared ends too.
        a_cuts, b_cuts = shared_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        a_bounds, b_bounds = np.concatenate(([0], a_cuts + 1)), np.concatenate(([0], b_cuts + 1))
        texts_bounds = np.searchsorted(a_bounds, a_texts)
        n_a, n_b = np.diff(a_bounds), np.diff(b_bounds)
        links = np.concatenate(([0], np.cumsum(n_a * n_b)))
        sides = [_joined(pa.array(ids).cast(pa.string()), bounds, ",") for ids, bounds in ((a, a_bounds), (b, b_bounds))]
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), texts_bounds, ";")
        pairs, times, offsets = self._pairs(a, b, a_bounds, b_bounds, np.repeat(np.arange(len(texts)), np.diff(texts_bounds)), len(texts))
        numbers = [np.diff(a_texts), np.diff(b_texts), np.diff(texts_bounds), np.diff(links[texts_bounds])]
        return pa.RecordBatch.from_arrays([*map(pa.array, numbers), groups, pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                                           pa.ListArray.from_arrays(offsets, pa.array(times))], ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    def _pairs(self, a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The distinct linked pairs of every text, how often each is linked, and where each text's begin; ``text`` names each group's."""
        n_a, n_b = np.diff(a_bounds), np.diff(b_bounds)
        large = n_a * n_b > LARGE_GROUP
        bits = [len(sizes).bit_length() for sizes in self.sizes]

        def key(number: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return (number << bits[0] | first) << bits[1] | second

        repeats = np.repeat(np.where(large, 0, n_b), n_a)  # of every first token: once for each second one of its group
        group = np.repeat(np.repeat(np.arange(len(n_a)), n_a), repeats)
        within = np.arange(len(group)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        keys, times = [key(text[group], np.repeat(a, repeats), b[b_bounds[group] + within])], [np.ones(len(group), np.int64)]
        for one in np.flatnonzero(large):
            (first, n), (second, m) = (np.unique(ids[bounds[one]:bounds[one + 1]], return_counts=True) for ids, bounds in ((a, a_bounds), (b, b_bounds)))
            keys.append(key(text[one], first[:, None], second).ravel())
            times.append(np.outer(n, m).ravel())
        keys, times = np.concatenate(keys), np.concatenate(times)
        if large.any():
            order = np.argsort(keys)
            keys, times = keys[order], times[order]
        else:
            keys.sort()
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, times = keys[starts], np.add.reduceat(times, starts) if len(starts) else times
        offsets = pa.array(np.searchsorted(keys, np.arange(texts + 1) << sum(bits)).astype(np.int32))
        return (keys >> bits[1] & (1 << bits[0]) - 1) << 32 | keys & (1 << bits[1]) - 1, times, offsets


@lru_cache(maxsize=2)
def _aligner(ranks: bytes, pieces: bytes) -> _Aligner:
    return _Aligner(ranks, pieces)


def align_tokens(docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the aligned tokens of every text: tokens of both sides, groups, links, and all groups written out.

    ``first_path`` holds the ranks of a byte-level vocabulary (a token in base64 and its id per line), ``second_path`` a SentencePiece model. Both encode the text after one space, without special tokens. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``; ``pairs`` holds the distinct linked pairs (the first id times 2^32, plus the second), ``times`` how often each
    is linked. Texts that are null, empty, or differ from their joined tokens have zeros and no groups. Repeated
    rows are aligned alike, extra columns are left out.
    """
    models = []
    for path in (first_path, second_path):
        with open(path, "rb") as file:
            models.append(file.read())
    models = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for rows in slices(batches, SLICE_BYTES):
            found = aligner.documents(rows.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([rows.column(0), *found.columns], ["id", *found.schema.names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {ALIGNED}").withColumnRenamed("id", id_col)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (see ``align_tokens``) with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair counts as many times as there are rows that link it. ``count_sum`` adds that up over a row's links, and ``n_best`` is
    the number of its links whose pair counts most among all pairs with the same first token.
    """
    spark = aligned.sparkSession
    folder = new_work_dir(spark, "token-alignment")

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = keep(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counted = keep(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "counted")
    token = F.shiftright("pair", 32)
    most = counted.groupBy(token.alias("token")).agg(F.max("n").alias("most"))
    counted = keep(counted.withColumn("token", token).join(most, "token").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "marked")
    limit = (counted.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent = counted.where(F.col("n") > limit).orderBy("pair").toArrow()
    frequent = spark.sparkContext.broadcast([frequent.column(name).to_numpy() for name in ("pair", "n", "best")])

    kept = rows.drop("pairs", "times").columns
    schema = T.StructType([*rows.select(*kept).schema.fields, *T.StructType.fromDDL("n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = frequent.value
        for batch in batches:
            pairs, times = batch.column("pairs").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())))
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[ends])

            sums = [pa.array(total(np.where(found, times * column[place], 0) if len(known) else times * 0)) for column in (best, n)]
            offsets = pa.array(np.concatenate(([0], np.cumsum(~found)))[ends].astype(np.int32))
            rest = [pa.ListArray.from_arrays(offsets, pa.array(values[~found])) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], *sums, *rest], schema.names)

    rows = keep(rows.select(*kept, "pairs", "times").mapInArrow(run, schema), "frequent-summed")
    rare = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    rare = (rare.join(counted.where(F.col("n") <= limit), F.col("pairs") == F.col("pair")).groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return (rows.join(rare, "row", "left").withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                                                        "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
            .select(*[name for name in kept if name != "row"], "n_best", "count_sum"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
