"""Exact search for the vectors with the highest inner products.

Vectors are kept in blocks of bounded size, each stored component by component. Blocks
of queries meet blocks of candidates, and the products are added up a few components at
a time. After each addition, the components that remain can add at most the product of
what is left of both vectors' lengths; candidates that cannot reach the query's fifth best
score so far any more are dropped, and the next components are added for the others only.

A good bound makes that pay off, so candidates are dealt into levels: one vector in 64 lies
above the lowest level, one in 64 of these above the next, and so on. The small levels are searched
first, and each query takes its best scores along. However large the lowest level is, few of its
vectors then beat a query's bound, and only those leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

BLOCK = 4096      # vectors in a block of candidates
QUERY_BLOCK = 1024
COMPONENTS = 16   # added between two rounds of dropping candidates
SPARSE = 1 / 16   # share of candidates left from which on they are followed one by one
RATIO = 64        # vectors of a level for each one above it


def _packed(rows: DataFrame, scale: float, most: int) -> DataFrame:
    """Blocks of up to ``most`` vectors of equal length, as whole numbers, the first components of all vectors first.

    ``rows`` has ``id``, ``vector``, ``level`` and ``floor``. A block's level is that of its vectors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[int, int], list[tuple]] = {}

        def block(key: tuple[int, int]) -> pa.RecordBatch:
            ids, vectors, least = map(np.concatenate, zip(*waiting.pop(key)))
            return pa.RecordBatch.from_pydict({"size": pa.array([key[0]], pa.int32()), "level": pa.array([key[1]], pa.int32()), "ids": [ids.tobytes()],
                                               "floors": [least.tobytes()], "vectors": [np.ascontiguousarray(vectors.T).tobytes()]})

        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            levels = batch.column("level").to_numpy()
            for key in sorted(set(zip(sizes.tolist(), levels.tolist()))):
                part = batch.filter(pa.array((sizes == key[0]) & (levels == key[1])))
                vectors = np.floor(scale * part.column("vector").flatten().to_numpy().reshape(-1, key[0]))
                for start in range(0, len(vectors), most):
                    some = slice(start, start + most)
                    waiting.setdefault(key, []).append((part.column("id").to_numpy()[some], vectors[some], part.column("floor").to_numpy()[some]))
                    if sum(len(ids) for ids, *_ in waiting[key]) >= most:
                        yield block(key)
        yield from map(block, list(waiting))

    return rows.select("id", "vector", "level", "floor").mapInArrow(run, "size int, level int, ids binary, floors binary, vectors binary")


def _left(vectors: np.ndarray) -> np.ndarray:
    """The length of what remains of each vector after every round of components."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, len(vectors), COMPONENTS))
    return np.sqrt(np.cumsum(squares[::-1], 0)[::-1])


def best_products(queries: np.ndarray, floors: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and candidates with their products: each query's ``top`` highest that reach its floor.

    Both arrays hold whole numbers, a row for each component. Candidates with a query's own id are left out.
    """
    left, right = _left(queries), _left(vectors)
    most = left[0].max() * right[0].max()
    # Sums of whole numbers are exact while they fit the mantissa; beyond that, Python's own numbers are.
    if most < 2 ** 53:
        queries, vectors = (m.astype(np.float32 if most < 2 ** 24 else np.float64) for m in (queries, vectors))
    else:
        queries, vectors = (np.frompyfunc(int, 1, 1)(m) for m in (queries, vectors))
    sums, rows, columns = 0, None, None
    for step in range(len(left)):
        part = slice(step * COMPONENTS, (step + 1) * COMPONENTS)
        last = step + 1 == len(left)
        if rows is None:
            sums = sums + queries[part].T @ vectors[part]
            if last:
                if len(ids) > top:  # one more than ``top``, as one can be the query itself
                    floors = np.maximum(floors, np.partition(sums, -top - 1, axis=1)[:, -top - 1].astype(float))
                alive = sums >= floors[:, None]
            else:
                alive = sums + np.outer(left[step + 1], right[step + 1]) * (1 + 1e-6) + 1 >= floors[:, None]
            if last or np.count_nonzero(alive) <= SPARSE * alive.size:
                rows, columns = np.nonzero(alive)
                sums = sums[rows, columns]
        else:
            sums = sums + (queries[part][:, rows] * vectors[part][:, columns]).sum(0)
            rest = 0 if last else left[step + 1][rows] * right[step + 1][columns] * (1 + 1e-6) + 1
            alive = sums + rest >= floors[rows]
            rows, columns, sums = rows[alive], columns[alive], sums[alive]
    other = own[rows] != ids[columns]
    rows, columns, sums = rows[other], columns[other], sums[other]
    order = np.lexsort((ids[columns], -sums, rows))
    rows, columns, sums = rows[order], columns[order], sums[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < top], columns[place < top], sums[place < top]


def _meetings(blocks: DataFrame, queries: DataFrame, tasks: int) -> DataFrame:
    """Every block of candidates with every block of queries of its size.

    Each of ``tasks`` groups has some of the candidates and sees all queries, block by block. The copies of the queries
    are far larger than their file, from which Spark would guess that they can be broadcast.
    """
    everywhere = queries.select("size", F.col("ids").alias("own"), "floors", F.col("vectors").alias("queries"),
                                F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))
    here = blocks.select("size", "ids", "vectors", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int").alias("task"))
    return here.join(everywhere.hint("merge"), ["size", "task"])


def _matches(pairs: DataFrame, top: int) -> DataFrame:
    """Query, candidate and score of what the blocks in ``pairs`` have in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, own, floors, queries, ids, vectors = (column[row].as_py() for column in batch.columns)
                own, ids = np.frombuffer(own, np.int64), np.frombuffer(ids, np.int64)
                asked, found, scores = best_products(np.frombuffer(queries).reshape(size, -1), np.frombuffer(floors), own,
                                                     np.frombuffer(vectors).reshape(size, -1), ids, top)
                yield pa.RecordBatch.from_arrays([pa.array(own[asked]), pa.array(ids[found]), pa.array(scores.astype(np.int64))],
                                                 ["query_id", "id", "score"])

    return pairs.select("size", "own", "floors", "queries", "ids", "vectors").mapInArrow(run, "query_id bigint, id bigint, score bigint")


def nearest(queries: DataFrame, vectors: DataFrame, top: int = 5, scale: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of the ``top`` vectors for each query.

    Components count as floor(``scale`` * x), the score is their inner product, and ties go to
    the smaller id. Fewer vectors than ``top`` are all returned. A vector takes no part if it or its id is null, if it is
    empty or holds a null or a number that is not finite. Queries meet vectors of their own length,
    except those with their own id. Of rows that share an id, the greatest vector counts. Scores beyond 64 bits fail the job.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vector-search")

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return (rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
                .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
                .groupBy("id").agg(F.max("vector").alias("vector")))

    draw = F.xxhash64("id", F.lit(RATIO))
    level = sum((F.pmod(draw, F.lit(RATIO ** step)) == 0).cast("int") for step in range(1, 6))
    blocks = keep(_packed(usable(vectors).withColumns({"level": level, "floor": F.lit(0.0)}), scale, BLOCK), "blocks")
    asked = keep(usable(queries), "queries")
    levels = blocks.groupBy("level").agg(F.sum(F.length("ids") / 8).alias("n"), F.count("*").alias("blocks")).collect()
    # Levels too small to fill a block are searched with the highest one that does.
    highest = max((r["level"] for r in levels if r["n"] >= BLOCK / RATIO), default=0)
    query_blocks = -(-asked.count() // QUERY_BLOCK)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = spark.createDataFrame([], "query_id bigint, id bigint, score bigint")
    for level in range(highest, -1, -1):
        floors = found.groupBy("query_id").agg(F.when(F.count("*") >= top, F.min("score")).alias("floor"))
        bounded = (asked.join(floors, asked["id"] == floors["query_id"], "left")
                   .select("id", "vector", F.lit(0).alias("level"), F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("floor")))
        packed = _packed(bounded.repartition(max(1, query_blocks)), scale, QUERY_BLOCK)
        here = F.col("level") == level if level < highest else F.col("level") >= level
        filled = sum(r["blocks"] for r in levels if r["level"] == level or r["level"] > level == highest)
        pairs = _meetings(blocks.where(here), packed, max(1, min(tasks, filled)))
        ranked = found.union(_matches(pairs, top)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        found = keep(ranked.select("query_id", "id", "score", "rank"), f"found-{level}").select("query_id", "id", "score")
    return spark.read.parquet(f"{folder}/found-0").select("query_id", "rank", F.col("id").alias(id_col), "score")


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors, scale=256)
