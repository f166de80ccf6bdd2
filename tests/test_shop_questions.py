"""Hand-worked cases of attribution, outliers, products viewed together and keywords.

All names, orders and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from streamlens.plans import attribution, browse, orders, readings, words
from streamlens.sources.tables import BROWSE_EVENTS, KEYED_VALUES
from tests.test_orders import T0, lines_df


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def placed(spark, *buyers_and_minutes):
    seconds = int(T0.timestamp())
    return orders.typed_orders(orders.parse_orders(
        lines_df(spark, [f"{buyer},1,{seconds + 60 * minute}" for buyer, minute in buyers_and_minutes])))


@pytest.mark.parametrize("chunks", [1, 5])
def test_orders_are_credited_to_the_latest_view(spark, chunks):
    views = spark.createDataFrame([
        (1, "ann", "lamp", 1, at(0)), (2, "ann", "scarf", 1, at(20)), (3, "ann", None, 1, at(24)),
        (4, "bob", "lamp", 1, at(10)), (5, "bob", "hat", 1, at(10)), (6, "Ann", "hat", 1, at(24)),
    ], BROWSE_EVENTS)
    sold = placed(spark, ("ann", 25), ("ann", 50), ("ann", 49), ("ann", 20), ("ann", -1), ("bob", 10), ("eve", 5))
    found = {r["line_id"]: (r["view_seq"], r["product"]) for r in attribution.last_views(sold, views, chunks=chunks).collect()}
    assert found == {1: (2, "scarf"), 2: (None, None), 3: (2, "scarf"), 4: (2, "scarf"), 5: (None, None),
                     6: (5, "hat"), 7: (None, None)}


@pytest.mark.parametrize("chunks", [1, 7])
def test_outliers_equal_sorting_in_memory(spark, chunks):
    draw = random.Random(3)
    values = {1: [1, 2, 3, 4, 100], 2: [5, 5, 5, 5, 6], 3: [7], 4: [-2**63, 0, 1, 2**63 - 1],
              5: [draw.choice([draw.randint(0, 50), draw.randint(-1000, 1000)]) for _ in range(3001)]}
    rows = [(key, value) for key, of_key in values.items() for value in of_key]
    draw.shuffle(rows)
    feed = spark.createDataFrame([(i, key, value, T0) for i, (key, value) in enumerate(rows)] + [(-1, 1, None, T0)],
                                 KEYED_VALUES)
    expected = set()
    for key, of_key in values.items():
        twice = 2 * sorted(of_key)[(len(of_key) - 1) // 2] if len(of_key) % 2 else sum(sorted(of_key)[len(of_key) // 2 - 1:][:2])
        apart = statistics.median([abs(2 * v - twice) for v in of_key])
        expected |= {(i, key, v) for i, (k, v) in enumerate(rows) if k == key and abs(2 * v - twice) > 5 * apart}
    found = readings.outliers(feed, chunks=chunks).collect()
    assert {(r["seq"], r["key_id"], r["value"]) for r in found} == expected and len(found) == len(expected)
    assert {(r["median"], r["mad"]) for r in found if r["key_id"] == 1} == {(3.0, 1.0)}


@pytest.mark.parametrize("block", [3, 256])
def test_products_viewed_together_equal_a_plain_loop(spark, block):
    draw = random.Random(4)
    visits = [set(draw.sample(range(40), draw.choice([0, 1, 2, 5, 30]))) for _ in range(60)]
    rows = [(f"user {i}", float(i), f"p{p}", 1) for i, visit in enumerate(visits) for p in visit]
    rows += [(f"user {i}", float(i), None, 2) for i in range(60)]
    seen = spark.createDataFrame(rows, "user string, visit_start double, product string, seen int")
    single = Counter(f"p{p}" for visit in visits for p in visit)
    pairs = Counter(pair for visit in visits for pair in combinations(sorted(f"p{p}" for p in visit), 2))
    found = {(r[0], r[1]): tuple(r)[2:] for r in browse.viewed_together(seen, block).collect()}
    assert found == {(a, b): (n, single[a], single[b], pytest.approx(n * 60 / (single[a] * single[b])))
                     for (a, b), n in pairs.items()}


def test_keywords_of_hand_worked_groups(spark):
    counts = spark.createDataFrame([("x", "rain", 3), ("x", "the", 5), ("y", "the", 5), ("y", "sun", 1), ("y", "sea", 1)],
                                   "hour string, word string, frequency long")
    found = [tuple(r) for r in words.keywords(counts, "hour").orderBy("hour", "rank").collect()]
    rain = 2 * 3 * math.log(3 / (8 * 3 / 15))
    sea = 2 * math.log(1 / (7 / 15))
    the = 2 * (5 * math.log(5 / (7 * 10 / 15)) + 5 * math.log(5 / (8 * 10 / 15)))
    assert found == [("x", 1, "rain", 3, pytest.approx(rain)), ("y", 1, "sea", 1, pytest.approx(sea)),
                     ("y", 2, "sun", 1, pytest.approx(sea)), ("y", 3, "the", 5, pytest.approx(the))]
    assert words.keywords(counts, "hour", 1).count() == 2
    assert words.keywords(counts.where(F.col("hour") == "x"), "hour").count() == 0
