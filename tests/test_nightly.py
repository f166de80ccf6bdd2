"""The nightly load: counts against SQL, and a second run over the same tables."""

from __future__ import annotations

import os

import pytest

from streamlens.plans import nightly, orders_sql
from tests.oracle import assert_matches_sql

TABLES = ["orders", "timed_events", "texts", "quarantine"]


def contents(spark, out):
    return {name: sorted(map(str, spark.read.parquet(os.path.join(out, name)).collect())) for name in TABLES}


def test_a_second_run_changes_nothing(spark, odd_dir, sf001, scratch_dir):
    for tables in (sf001, odd_dir):
        assert_matches_sql(nightly.nightly_feed_load(spark, tables), orders_sql.NIGHTLY_FEED_LOAD, tables)
    counts = nightly.load_feeds(spark, odd_dir, scratch_dir).orderBy("source", "arrival_date").collect()
    first = contents(spark, scratch_dir)
    assert nightly.load_feeds(spark, odd_dir, scratch_dir).orderBy("source", "arrival_date").collect() == counts
    assert contents(spark, scratch_dir) == first
    assert sum(r["rejected"] for r in counts) == len(first["quarantine"]) > 0
    assert sum(r["loaded"] for r in counts) == sum(len(first[name]) for name in TABLES[:3])


def test_a_lost_delivery_is_noticed(spark, odd_dir, scratch_dir, monkeypatch):
    table, write = nightly.LOADS["text_lines"]

    def lossy(spark, tables_dir, loaded, rejected):
        write(spark, tables_dir, loaded + "_all", rejected)
        spark.read.parquet(loaded + "_all").where("line_id % 50 <> 0").write.parquet(loaded)

    monkeypatch.setitem(nightly.LOADS, "text_lines", (table, lossy))
    with pytest.raises(RuntimeError, match="text_lines"):
        nightly.load_feeds(spark, odd_dir, scratch_dir)
