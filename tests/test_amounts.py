"""Exact totals against Python's decimals, on amounts of very different lengths."""

from __future__ import annotations

import random
from decimal import Decimal, localcontext

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlens.functions.amounts import exact_amount, exact_total, total_as_double
from streamlens.plans import orders
from tests.test_orders import lines_df


def drawn_amount(draw):
    whole = "".join(draw.choices("0123456789", k=draw.choice([1, 2, 9, 10, 20, 37, 60])))
    decimals = "".join(draw.choices("0123456789", k=draw.choice([0, 1, 2, 18, 19, 45])))
    return draw.choice(["", "-"]) + whole + ("." + decimals if decimals else "")


def test_totals_are_exact_and_sort_by_size(spark):
    draw = random.Random(5)
    groups = {}
    for i in range(400):
        amounts = [drawn_amount(draw) for _ in range(draw.randint(1, 4))]
        if i % 4 == 0:  # long amounts that cancel out leave the small ones
            amounts += [f"-{a}".replace("--", "") for a in amounts] + ["-0.25"] * (i % 3)
        groups[i] = amounts
    rows = [(i, a) for i, amounts in groups.items() for a in amounts]
    df = spark.createDataFrame(rows, "id int, amount string").withColumn("amount", exact_amount(F.col("amount")))
    got = (df.groupBy("id").agg(exact_total("amount").alias("total"))
             .select("id", F.dense_rank().over(Window.orderBy("total")).alias("place"),
                     total_as_double("total").alias("double")).collect())
    with localcontext() as exact:
        exact.prec = 200
        totals = {i: sum(map(Decimal, amounts)) for i, amounts in groups.items()}
    places = {total: place for place, total in enumerate(sorted(set(totals.values())), 1)}
    for r in got:
        assert r["double"] == float(totals[r["id"]])
        assert r["place"] == places[totals[r["id"]]]


def test_long_amounts_reach_window_totals(spark):
    lines = ["a,123456789012345678901,1", "a,5,1", "b,123456789012345678901,1", "c,0.0000000000000000000000001,1"]
    totals = orders.user_window_totals(orders.typed_orders(orders.parse_orders(lines_df(spark, lines))))
    ranked = orders.top_spenders(totals).where("window_start = timestamp_seconds(0)").orderBy("rank").collect()
    assert [(r["user_id"], r["amt"]) for r in ranked] == [("a", 123456789012345678906.0), ("b", 123456789012345678901.0)]
    assert {r["amt"] for r in orders.totals_output(totals).where("user_id = 'c'").collect()} == {1e-25}
