"""Near-duplicate detection with a forest of sorted MinHash signatures.

Each distinct set of word shingles gets a MinHash signature. The signatures are
sorted in ``TREES`` orders, each beginning with other hashes. Texts that share the first
``DEPTH`` hashes of an order lie in one region. A region's hubs are the members that most
other texts share regions with: copies of one text can differ more from each other than
from its middle. Three searches follow. Each confirms its candidates on their whole shingle sets,
joins linked texts into components, and leaves to the next only pairs of different components:

1. Every text is compared with the hub that it resembles most. That joins most copies, at one
   comparison per text.
2. Then with further hubs, and with its neighbours in the orders, which share the longest
   prefixes. A crowded region is cut at deeper prefixes first, so no task has to order all
   copies of a text.
3. At last the components are joined by their texts' rarest shingles: two similar sets
   always share one of the first quarter of their shingles, in any order that is the same for
   all sets. Shingles that occur within one component only are left out. Shingles of common
   templates and passages come last in the order, so texts do not meet by those alone.

The number of pairs in the first two searches is proportional to the number of texts, however large the groups are.

Words are runs of anything but ASCII white space, A to Z in lower case. A text
with fewer than five words is one shingle, one without words is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import slices
from ledgerline.llm.word_hashes import STEP, hash_words, mix
from ledgerline.session import new_work_dir

SHINGLE = 5
SIMILAR = 75     # per cent of the union that two sets must share
HASHES = 48
TREES = 16
DEPTH = 3        # hashes that members of a region share
DEEPEST = 12     # hashes by which a crowded region can be cut and ordered
HUBS = 8         # most central members of a region
CROWDED = 1000   # members from which on a region is cut deeper
LIKELY = 22      # of HASHES, equal ones that make a pair worth confirming; 0.75 expects 36
POSSIBLE = 16    # the same in the second search; one similar pair in a billion has fewer
SAMPLE = 8       # one text in so many is read to find common shingles
COMMON = 1 << 17  # common shingles that are told apart; more make the search faster, not more complete
SLICE_BYTES = 1 << 20

_FACTORS = np.random.default_rng(75).integers(1, 2 ** 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words, bounds, _ = hash_words(texts)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        size = min(SHINGLE, end - start)
        if not size:
            sets.append(words[:0])
            continue
        joined = np.zeros(end - start - size + 1, np.uint64)
        for place in range(size):
            joined = joined * STEP + words[start + place:start + place + len(joined)]
        sets.append(np.unique(mix(joined + np.uint64(size))))
    return sets


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, in blocks of bounded size."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        values = shingles[None, start:start + 4096] * _FACTORS[:, None]
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(least, values.min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def common_shingles(docs: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, and in how many texts of a sample each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, 4 * SLICE_BYTES):
            found, counts = np.unique(np.concatenate(shingle_sets(rows.column(0))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(SAMPLE)) == 0).select(F.coalesce(text_col, F.lit("")).alias("text"))
    top = (sample.mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
           .orderBy(F.desc("n"), "shingle").limit(COMMON).collect())
    shingles = np.array([r["shingle"] for r in top], np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.array([r["n"] for r in top], np.int64)[order]


def _rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a sorted set, rarest first; similar sets share at least one of them."""
    if len(common):
        places = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        shingles = shingles[np.argsort(np.where(common[places] == shingles, counts[places], 0), kind="stable")]
    return shingles[:len(shingles) + 1 + -SIMILAR * len(shingles) // 100]


def sign(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, number of shingles, digest of the set, signature and rarest shingles of every document."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, id_col, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, SLICE_BYTES):
            sets = shingle_sets(rows.column(1))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([_signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
                 pa.array([_rarest(s, *common.value).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "signature", "rarest"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id bigint, n_shingles bigint, digest binary, signature array<int>, rarest array<bigint>")


class _Steps:
    """Writes intermediate tables to a run's shared folder, so that lost executors cost no more than a step."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, new_work_dir(spark, "near-copies")

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")


def regions(sets: DataFrame, steps: _Steps) -> DataFrame:
    """Where each set (``id``, ``signature``) lies in the orders: ``id``, ``region``, ``deeper``, ``members``, ``known`` and ``at_home``.

    Regions of one member are left out. A set is at home in its most crowded region; ``known`` adds up the members of all of them.
    """
    twice = F.concat("signature", "signature")
    orders = F.array(*[F.struct(F.xxhash64(F.lit(tree), F.slice(twice, DEPTH * tree + 1, DEPTH)).alias("region"),
                                F.slice(twice, DEPTH * tree + 1 + DEPTH, DEEPEST - DEPTH).alias("deeper")) for tree in range(TREES)])
    rows = sets.select("id", F.explode(orders).alias("o")).select("id", "o.region", "o.deeper")
    crowds = steps.keep(rows.groupBy("region").agg(F.count("*").alias("members")).where("members > 1"), "regions")
    shared = steps.keep(rows.join(crowds, "region"), "shared")
    known = shared.groupBy("id").agg(F.sum("members").alias("known"), F.max(F.struct("members", "region")).alias("home"))
    return steps.keep(shared.join(known, "id").select("id", "region", "deeper", "members", "known", (F.col("home.region") == F.col("region")).alias("at_home")), "placed")


def _hubs(placed: DataFrame, most: int) -> DataFrame:
    """The ``most`` members of every region that most other sets share regions with."""
    first = Window.partitionBy("region").orderBy(F.desc("known"), "id")
    return placed.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most)


def closest_hubs(placed: DataFrame, sets: DataFrame, steps: _Steps) -> DataFrame:
    """One pair ``a``, ``b`` per set: with the one among the first hubs of its regions that it resembles most."""
    hubs = _hubs(placed, 1).select("region", F.col("id").alias("b"))
    pairs = steps.keep(placed.join(hubs, (placed["region"] == hubs["region"]) & (F.col("id") != F.col("b"))).select(F.col("id").alias("a"), "b").distinct(), "pairs-hubs")
    return _alike(pairs, sets, LIKELY).groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def region_pairs(placed: DataFrame, labels: DataFrame, steps: _Steps) -> DataFrame:
    """Pairs ``a`` < ``b`` of sets with different ``labels`` (``id``, ``label``) that are hubs or neighbours in a region.

    Everyone is compared with the first hub of all its regions, and with all hubs of its home.
    """
    placed = steps.keep(placed.join(labels, "id"), "placed-labels")
    hubs = steps.keep(_hubs(placed, HUBS).select("region", F.col("id").alias("other"), F.col("label").alias("other_label"), "place"), "hubs")
    to_hub = (placed.join(hubs, (placed["region"] == hubs["region"]) & (F.col("label") != F.col("other_label")) & (F.col("at_home") | (F.col("place") == 1)))
              .select("id", "other"))

    # One more hash for every fourfold crowd: the more texts there are, the more alike are those that meet.
    levels = F.greatest(F.lit(0), F.least(F.lit(DEEPEST - DEPTH), F.ceil(F.log(4.0, F.col("members") / CROWDED)))).cast("int")
    part = placed.withColumn("part", F.xxhash64("region", F.slice("deeper", F.lit(1), levels)))
    order = Window.partitionBy("part").orderBy("deeper", "id")
    before = [F.lag(F.struct(F.col("id").alias("other"), F.col("label").alias("other_label")), back).over(order) for back in (1, 2)]
    beside = (part.select("id", "label", F.array(*before).alias("others")).select("id", "label", F.explode("others").alias("o"))
              .where("o.other_label <> label").select("id", "o.other"))
    return _ordered(to_hub.unionByName(beside))


def _alike(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs whose signatures have at least ``least`` ``equal`` hashes."""
    signatures = sets.select("id", "signature")
    equal = F.size(F.filter(F.zip_with("left", "right", lambda x, y: x == y), lambda same: same))
    return (pairs.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
            .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b")
            .withColumn("equal", equal).where(F.col("equal") >= least).select("a", "b", "equal"))


def pairs_between(labels: DataFrame, signed: DataFrame, steps: _Steps) -> DataFrame:
    """All pairs ``a``, ``b`` of sets with different ``labels`` (``id``, ``label``) that can be similar."""
    # ``rest`` counts the shingles from this one on; two sets whose first common shingle it is share no more than that.
    rows = (signed.join(labels, "id").select("id", "label", F.col("n_shingles").alias("n"), F.posexplode("rarest").alias("place", "shingle"))
            .select("shingle", "id", "label", "n", (F.col("n") - F.col("place")).alias("rest")))
    between = steps.keep(rows.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                         .where("low < high").select("shingle"), "shingles-between")
    rows = steps.keep(rows.join(between, "shingle"), "rows-between")
    smaller = (rows.where((100 + SIMILAR) * F.col("rest") >= 2 * SIMILAR * F.col("n"))
               .select("shingle", F.col("id").alias("a"), F.col("label").alias("label_a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a")))
    larger = rows.select("shingle", F.col("id").alias("b"), F.col("label").alias("label_b"), F.col("n").alias("n_b"), F.col("rest").alias("rest_b"))
    enough = (100 + SIMILAR) * F.least("rest_a", "rest_b") >= SIMILAR * (F.col("n_a") + F.col("n_b"))
    return (smaller.join(larger, (smaller["shingle"] == larger["shingle"]) & (F.col("label_a") != F.col("label_b")) & enough
                         & ((F.col("n_a") < F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))))
            .select("a", "b").distinct())


def confirm(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The pairs whose whole shingle sets are similar."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, SLICE_BYTES):
            similar = []
            for one, other in zip(shingle_sets(rows.column(2)), shingle_sets(rows.column(3))):
                both = len(np.intersect1d(one, other, assume_unique=True))
                similar.append(both > 0 and 100 * both >= SIMILAR * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays(rows.columns[:2], ["a", "b"]).filter(pa.array(similar))

    return (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "left"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "right"}), "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a bigint, b bigint"))


def components(links: DataFrame, steps: _Steps) -> DataFrame:
    """For every id in ``links`` (a, b), the smallest id that it is linked with over any number of links.

    Every round passes the smallest known id to all neighbours and then looks up
    what that id itself has learned, so chains shorten by half or more each time.
    """
    both = steps.keep(links.union(links.select("b", "a")).distinct(), "links")
    labels = steps.keep(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "labels-0")
    step = 0
    while True:
        step += 1
        heard = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("heard")))
        passed = steps.keep(labels.join(heard, "id").select("id", F.col("label").alias("before"), F.least("label", "heard").alias("label")),
                            f"passed-{step}")
        jumps = passed.select(F.col("id").alias("label"), F.col("label").alias("further"))
        labels = steps.keep(passed.join(jumps, "label").select("id", "before", F.least("label", "further").alias("label")), f"labels-{step}")
        if labels.where("label <> before").isEmpty():
            return labels.select("id", "label")
        labels = labels.select("id", "label")


def label_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    The document with the smallest id of a component is kept. Rows that share
    an id count as one document. A row without an id, or without words, is linked with
    nothing: its component is its own id, and it is kept. Ids are whole numbers.
    """
    steps = _Steps(docs.sparkSession)
    signed = steps.keep(sign(docs, id_col, text_col), "signed")
    # From here on, one set stands for all documents that have it.
    sets = steps.keep(signed.where("id is not null and digest is not null").groupBy("digest")
                      .agg(F.min("id").alias("id"), F.max("signature").alias("signature")), "sets")
    labels = sets.select("id", F.col("id").alias("label"))
    placed = regions(sets.select("id", "signature"), steps)

    def joined(labels: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
        """``labels`` after joining those of similar pairs; each search leaves fewer and larger groups to the next."""
        likely = steps.keep(pairs.select("a", "b"), f"likely-{name}")
        links = (confirm(likely, docs, id_col, text_col).join(labels.withColumnsRenamed({"id": "a", "label": "label_a"}), "a")
                 .join(labels.withColumnsRenamed({"id": "b", "label": "label_b"}), "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
        further = components(links, _Steps(docs.sparkSession)).select(F.col("id").alias("label"), F.col("label").alias("further"))
        return steps.keep(labels.join(further, "label", "left").select("id", F.coalesce("further", "label").alias("label")), f"labels-{name}")

    labels = joined(labels, closest_hubs(placed, sets, steps), "hubs")
    labels = joined(labels, _alike(steps.keep(region_pairs(placed, labels, steps), "pairs-region"), sets, LIKELY), "region")
    labels = joined(labels, _alike(steps.keep(pairs_between(labels, signed, steps), "pairs-between"), sets, POSSIBLE), "between")
    classes = steps.keep(sets.join(labels, "id").select("digest", F.col("label").alias("component")), "classes")
    return (signed.select("id", "n_shingles", "digest").join(classes, "digest", "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged."""
    gone = label_near_copies(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("an id to drop")).distinct()
    return docs.join(gone, docs[id_col] == gone["an id to drop"], "left_anti")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return label_near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
