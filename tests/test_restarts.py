"""Stream jobs over a feed of very many files, stopped inside batches and started again."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from streamlens.plans import orders_sql
from streamlens.sources.tables import ORDER_LINES
from streamlens.streaming import revenue
from tests.oracle import assert_matches_sql

T0 = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)


@pytest.fixture()
def many_files(spark, sf001, scratch_dir):
    """The order feed as 400 files, read in small splits."""
    feed = spark.read.schema(ORDER_LINES).parquet(os.path.join(sf001, "order_lines.parquet"))
    feed.repartition(400).write.parquet(os.path.join(scratch_dir, "order_lines.parquet"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    yield scratch_dir
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_batch_that_runs_again_changes_nothing(spark, scratch_dir):
    """Made-up orders: a late one, a refund, a copy and a bad line."""
    rows = [(1, T0, "ann,5,60"), (2, T0, "bob,0.1,119"), (3, T0, "ann,-2,120"), (4, T0, "ann,x,60")]
    late = [(5, T0, "cat,0.2,61"), (6, T0, "cat,1,-1")]
    table = revenue.RevenueTable(spark, scratch_dir)
    assert table.read().count() == 0
    frames = [revenue.parsed_order_stream(spark.createDataFrame(r, ORDER_LINES)) for r in (rows, late)]
    for batch_id in (0, 0, 1, 1):
        table.add(frames[batch_id], batch_id)
    found = [(r["minute"].timestamp(), r["orders"], r["revenue"]) for r in table.read().orderBy("minute").collect()]
    assert found == [(-60, 1, 1.0), (60, 3, 5.3), (120, 1, -2.0)]


def test_revenue_of_the_replayed_feed_matches_sql(spark, odd_dir):
    assert_matches_sql(revenue.live_revenue_stream(spark, odd_dir), orders_sql.LIVE_REVENUE_STREAM, odd_dir)
