"""Exact sizes and uniformity of the shuffle into shards."""

import random
from collections import Counter

from streamlens.llm.shuffle_shards import communication_matrix, draw_hypergeometric, shuffle_into_shards


def test_draws_follow_the_law():
    rng = random.Random(1)
    drawn = [draw_hypergeometric(rng, 30, 50, 20) for _ in range(20_000)]
    mean = sum(drawn) / len(drawn)
    spread = sum((x - mean) ** 2 for x in drawn) / len(drawn)
    assert abs(mean - 7.5) < 0.05 and abs(spread - 20 * 0.375 * 0.625 * 60 / 79) < 0.15
    assert draw_hypergeometric(rng, 0, 5, 3) == 0 and draw_hypergeometric(rng, 5, 0, 3) == 3
    large = draw_hypergeometric(rng, 10**10, 10**10, 10**9)
    assert abs(large - 5 * 10**8) < 10**5


def test_matrix_sums():
    parts, shards = [5, 0, 100, 37, 1], [48, 48, 47]
    matrix = communication_matrix(parts, shards, 3)
    assert [sum(row) for row in matrix] == parts and [sum(c) for c in zip(*matrix)] == shards


def test_every_row_gets_one_slot(spark):
    rows = [(i if i % 7 else None, i % 3, "x") for i in range(1000)] + [(5, 5, None)] * 30
    table = spark.createDataFrame(rows, "doc_id long, size long, shard string").repartition(5)
    for per_block in (100_000, 10):
        found = shuffle_into_shards(table, 7, rows_per_block=per_block).collect()
        sizes = Counter(r["shard"] for r in found)
        assert sorted(sizes.values()) == [147] * 6 + [148]
        assert {(r["shard"], r["slot"]) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
        assert Counter((r["doc_id"], r["size"]) for r in found) == Counter(r[:2] for r in rows)


def test_neighbours_are_spread(spark):
    found = shuffle_into_shards(spark.range(0, 4000, 1, 8), 4).collect()
    first = Counter(r["shard"] for r in found if r["id"] < 1000)
    assert all(190 < n < 310 for n in first.values())
    places = [r["slot"] for r in sorted(found, key=lambda r: r["id"]) if r["shard"] == 0]
    rises = sum(a < b for a, b in zip(places, places[1:]))
    assert 430 < rises < 570


def test_empty_table(spark):
    assert shuffle_into_shards(spark.range(0)).count() == 0
