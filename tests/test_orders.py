from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from streamlens.plans import orders, orders_sql
from streamlens.sources.tables import ORDER_LINES
from tests.oracle import assert_matches_sql

T0 = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)

# Made-up orders: two buyers tie, one order comes late, and one buyer's later order arrives first.
SAMPLE = ["ann,5,1", "bob,5,2", "cat,3,3", "bob,9,11", "ann,2,13", "cat,1,4", "ann,4,12"]


def lines_df(spark, lines, start_id=1):
    rows = [(start_id + i, T0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ORDER_LINES)


def sample_totals(spark):
    typed = orders.typed_orders(orders.parse_orders(lines_df(spark, SAMPLE)))
    return orders.user_window_totals(typed)


def test_sample_top_two_matches_hand_derived(spark):
    ranked = orders.top_spenders(sample_totals(spark), ties="distinct")
    got = {(r.ws, r.rank): (r.user_id, r.amt, r.time)
           for r in ranked.select(F.unix_seconds("window_start").alias("ws"), "rank", "user_id", "amt", "time")
                          .collect()}
    early = {1: ("ann", 5.0, 1), 2: ("cat", 4.0, 3)}  # ann came before bob, who has as much
    later = {1: ("bob", 9.0, 11), 2: ("ann", 6.0, 13)}
    assert got == {(start, rank): row for start, rows in ((-5, early), (0, early), (5, later), (10, later))
                   for rank, row in rows.items()}


def test_sample_label_window_is_last_five_seconds(spark):
    ranked = orders.top_spenders(sample_totals(spark), ties="distinct")
    labels = {r.label for r in orders.window_labels(ranked).collect()}
    assert "bob TimeWindow{start=10000, end=15000}" in labels


def test_ties_distinct_and_rows(spark):
    totals = orders.user_window_totals(
        orders.typed_orders(orders.parse_orders(lines_df(spark, ["a,5,1", "b,5,2", "c,3,3", "d,1,4"]))))
    distinct = {(r.rank, r.user_id) for r in orders.top_spenders(totals, ties="distinct").collect()}
    rows = {(r.rank, r.user_id) for r in orders.top_spenders(totals, ties="rows").collect()}
    assert distinct == {(1, "a"), (2, "c")}
    assert rows == {(1, "a"), (2, "b")}


def test_malformed_lines_get_first_reason(spark):
    # Made-up malformed lines covering each check.
    lines = ["aa,2,1,x", "aa,x,1", "aa,2, 1", "aa,2", "", "aa,+2,1", "aa,inf,1", "aa,2,1\r",
             "aa,2,99999999999999999999", "aa,1.5,-62135596801", ",0,0", "aa,2\n,1"]
    parsed = orders.parse_orders(lines_df(spark, lines)).orderBy("line_id").collect()
    reasons = [r.reason for r in parsed]
    assert reasons == [None, "bad_amount", "bad_time", "too_few_fields", "too_few_fields", "bad_amount",
                       "bad_amount", "bad_time", "bad_time", "bad_time", None, "bad_amount"]
    assert parsed[0].user_id == "aa" and parsed[0].amt == 2.0 and parsed[0].event_seconds == 1
    assert parsed[10].user_id == ""


def test_redelivered_rows_count_once(spark):
    df = lines_df(spark, ["a,1,1", "b,2,2"]).unionByName(lines_df(spark, ["a,1,1"]))
    assert orders.typed_orders(orders.parse_orders(orders.one_per_delivery(df))).count() == 2


@pytest.mark.parametrize("name", [
    "order_line_ingest", "order_line_rejects", "sliding_user_totals", "sliding_top_two",
    "sliding_top_two_rows", "top_two_window_labels", "top_spender_window_counts",
    "late_order_lines", "late_share_by_hour", "order_rejects_by_hour", "top_spenders_by_hour",
])
def test_matches_reference_sql(spark, sf001, odd_dir, name):
    for tables in (sf001, odd_dir):
        df = getattr(orders, name)(spark, tables)
        assert_matches_sql(df, getattr(orders_sql, name.upper()), tables)


def test_arrival_lag_quantiles_within_rank_error(spark, odd_dir):
    got = orders.arrival_lag_quantiles(spark, odd_dir).collect()
    lags = (orders.order_line_ingest(spark, odd_dir)
            .select(orders.hour_of("received_at").alias("hour"),
                    ((F.unix_micros("received_at") - F.col("event_seconds") * 1_000_000) / 1e6).alias("lag"))
            .groupBy("hour").agg(F.sort_array(F.collect_list("lag")).alias("lags")).collect())
    by_hour = {r.hour: r.lags for r in lags}
    assert len(got) == len(by_hour)
    for r in got:
        xs = by_hour[r.hour]
        n = len(xs)
        assert r.deliveries == n
        for q, v in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            lo = xs[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi


def test_corrections_keep_one_row_per_delivery(spark, scratch_dir, monkeypatch):
    """The order of c, made up like the others, comes after the watermark has closed its windows."""
    start = int(T0.timestamp())
    lines = [f"a,5,{start}", f"b,3,{start}", f"z,1,{start + 6000}", f"c,4,{start}"]
    lines_df(spark, lines).write.parquet(f"{scratch_dir}/order_lines.parquet")
    kept = []
    write = orders.written
    monkeypatch.setattr(orders, "written", lambda df, job: kept.append(write(df, job)) or kept[-1])
    found = orders.top_two_corrections(spark, scratch_dir).collect()
    assert sorted((int(r["window_start"].timestamp()) - start, *r[1:]) for r in found) == [
        (-5, 2, "b", 3.0, "c", 4.0), (0, 2, "b", 3.0, "c", 4.0)]
    late_windows = 2
    assert sum(df.count() for df in kept) == len(lines) + late_windows


def test_each_line_is_split_once(spark):
    typed = orders.typed_orders(orders.parse_orders(lines_df(spark, SAMPLE)))
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
