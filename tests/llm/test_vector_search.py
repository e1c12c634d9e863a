"""Exact vector search against all products, computed one by one."""

from __future__ import annotations

import math
import random

import numpy as np

from ledgerline.llm import vector_search
from ledgerline.llm.vector_search import best_products, nearest


def brute_force(queries, vectors, top, scale):
    usable = {}
    for i, v in vectors:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = max(usable.get(i, v), v)
    whole = {i: [math.floor(scale * x) for x in v] for i, v in usable.items()}
    return sorted((q, rank, i, -score) for q in {q for q, _ in queries} & whole.keys()
                  for rank, (score, i) in enumerate(sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole
                                                           if i != q and len(whole[i]) == len(whole[q]))[:top], 1))


def check(spark, rows, queries, top=5, scale=256.0):
    schema = "vec_id long, embedding array<float>, score string, id int"
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], schema).repartition(4)
    asked = spark.createDataFrame([(i, v, "clash", 1) for i, v in queries], schema)
    got = sorted(map(tuple, nearest(asked, table, top, scale).select("query_id", "rank", "vec_id", "score").collect()))
    assert got == brute_force(queries, rows, top, scale)


def test_equals_all_products(spark, monkeypatch):
    for name, size in (("BLOCK", 64), ("QUERY_BLOCK", 8), ("COMPONENTS", 4), ("RATIO", 8)):
        monkeypatch.setattr(vector_search, name, size)
    pick = random.Random(1)

    def unit(size):
        v = [pick.gauss(0, 1) for _ in range(size)]
        return [float(np.float32(x / math.hypot(*v))) for x in v]

    one = unit(18)
    rows = [(n, one if n % 3 == 0 else unit(18)) for n in range(600)]
    check(spark, rows, [r for r in rows if r[0] % 50 == 0])


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, -1.0]), (1, [0.5, -1.0]), (2, None), (3, []), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]),
            (None, [1.0, 1.0]), (7, [1.0, 2.0, 3.0]), (8, [1e7, -1e6]), (9, [0.0, 0.0])]
    check(spark, rows, rows)
    check(spark, rows, rows[:0])
    check(spark, rows[:0], rows)


def test_large_numbers_stay_exact():
    vectors = np.array([[2.0 ** 30, 2.0 ** 30 + 1], [3.0, 5.0]])
    _, found, scores = best_products(vectors[:, :1], np.array([-np.inf]), np.array([9]), vectors, np.array([1, 2]), 1)
    assert found.tolist() == [1] and int(scores[0]) == 2 ** 30 * (2 ** 30 + 1) + 15


def test_copies_of_queries_are_not_broadcast(spark, workdir):
    schema = "size int, level int, ids binary, floors binary, vectors binary"
    spark.createDataFrame([(1, 0, bytes(8), bytes(8), bytes(8))], schema).write.parquet(f"{workdir}/blocks")
    blocks = spark.read.parquet(f"{workdir}/blocks")
    meetings = vector_search._meetings(blocks, blocks, 3)
    plan = meetings._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert meetings.count() == 1
