"""Exact search against all scores in memory."""

import math
import random

from streamlens.llm.topk_search import exact_top_k, scaled


def expected(rows, k):
    clean = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, vector in sorted({i: min(v for j, v in clean if j == i) for i, _ in clean if i % 20 == 0}.items()):
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i,
            v in clean if i != q and len(v) == len(vector))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def test_ties_odd_vectors_and_blocks(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(100)] + [(40, [0.1] * 4), (7, rows[7][1]), (7, rows[7][1])]
    rows += [(2000, None), (2020, []), (2040, [1.0, None, 0.0, 0.0]), (2060, [float("nan")] * 4), (2080,
        [float("inf")] * 4), (None, [1.0] * 4),
             (2100, [1.0, 2.0]), (2101, [3.0, -1.0]), (2120, [0.0] * 4), (2140, [900.0, -3.0, 1e4, 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(6)
    rows = [tuple(r) for r in table.collect()]  # as 32-bit floats
    vectors = scaled(table)
    for block in (4096, 7):
        found = exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), 20, query_block=block)
        assert sorted(map(tuple, found.collect())) == expected(rows, 20)


def test_fewer_candidates_than_asked_for(spark):
    vectors = scaled(spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in exact_top_k(vectors, vectors.where("vec_id = 0"), 5).orderBy("rank").collect()] == [
        (0, 1, 1, 8192), (0, 2, 2, -4096)]
    assert exact_top_k(vectors.limit(0), vectors.limit(0)).count() == 0
    assert exact_top_k(vectors, vectors.limit(0)).count() == 0
