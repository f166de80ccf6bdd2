"""Stream jobs: hand-built feeds with micro-batch cuts inside pairs, matches and
windows, and whole-feed runs compared with the batch jobs' reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from streamlens.plans import browse as browse_jobs
from streamlens.plans import  words_sql
from streamlens.plans import readings as reading_jobs
from streamlens.sources.tables import SCHEMAS
from streamlens.streaming import browse, readings
from streamlens.streaming import words
from tests.oracle import duck_rows, normalise, spark_rows

T0 = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_feed(spark, tables_dir: str, name: str, rows) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(tables_dir, f"{name}.parquet"))


def folder(scratch_dir: str, name: str) -> str:
    return os.path.join(scratch_dir, name)


# ---------------------------------------------------------------- readings

def test_pair_average_spans_batches(spark, scratch_dir):
    rows = [(i + 1, 1, v, at(i)) for i, v in enumerate([3, 5, 7, 5, 2])]
    write_feed(spark, scratch_dir, "keyed_values", rows)
    out = readings.count_window_average_stream(spark, scratch_dir, folder(scratch_dir, "job"), slices=[at(3)])
    got = sorted((r.seq, r.n, r.average) for r in out.collect())
    assert got == [(2, 2, 4), (4, 2, 6)]


def test_waiting_reading_expires(spark, scratch_dir):
    rows = [(1, 1, 3, at(0)), (2, 1, 5, at(11)), (3, 1, 7, at(12))]
    write_feed(spark, scratch_dir, "keyed_values", rows)
    out = readings.count_window_average_stream(spark, scratch_dir, folder(scratch_dir, "job"), slices=[at(11)])
    assert [(r.seq, r.average) for r in out.collect()] == [(3, 6)]


def test_hot_key_over_many_batches_equals_batch_jobs(spark, scratch_dir):
    # Made-up feeds in which one key has nearly all rows, with gaps that let waiting readings expire.
    times = [at(i + 12 * (i // 7)) for i in range(120)]
    write_feed(spark, scratch_dir, "keyed_values", [(i, 1 if i % 10 else 2, i * i if i % 11 else None, t)
                                                    for i, t in enumerate(times)])
    write_feed(spark, scratch_dir, "browse_events", [(i, "kim" if i % 10 else "lou", "帽子" if i % 3 else "shoe", i, t)
                                                     for i, t in enumerate(times)])
    cuts = times[5::29]
    averages = readings.count_window_average_stream(spark, scratch_dir, folder(scratch_dir, "a"), slices=cuts)
    assert sorted(averages.collect()) == sorted(reading_jobs.count_window_average_ttl(spark, scratch_dir).collect()) != []
    alerts = browse.hat_pairs_by_user_stream(spark, scratch_dir, folder(scratch_dir, "b"), slices=cuts)
    assert sorted(alerts.collect()) == sorted(browse_jobs.hat_pairs_by_user(spark, scratch_dir).collect()) != []


def test_truncation_toward_zero(spark, scratch_dir):
    rows = [(1, 1, 3, at(0)), (2, 1, 4, at(1)), (3, 2, -3, at(2)), (4, 2, -4, at(3)), (5, 2, None, at(4))]
    write_feed(spark, scratch_dir, "keyed_values", rows)
    out = readings.count_window_average_stream(spark, scratch_dir, folder(scratch_dir, "job"), slices=[at(1)])
    assert sorted((r.key_id, r.average) for r in out.collect()) == [(1, 3), (2, -3)]


# ---------------------------------------------------------------- browse events

# Made-up views: kim's three hats overlap in two pairs around a view by lou, whose first hat is not followed by one.
BROWSE = [("kim", "帽子", 1), ("kim", "帽子", 2), ("lou", "帽子", 1), ("kim", "帽子", 3),
          ("lou", "shoe", 1), ("lou", "帽子", 2), ("lou", "帽子", 3)]


def test_user_hat_alerts_across_batches(spark, scratch_dir):
    rows = [(i + 1, u, p, n, at(i)) for i, (u, p, n) in enumerate(BROWSE)]
    write_feed(spark, scratch_dir, "browse_events", rows)
    out = browse.hat_pairs_by_user_stream(spark, scratch_dir, folder(scratch_dir, "job"), slices=[at(1), at(6)])
    got = sorted((r.second_seq, r.alert) for r in out.collect())
    assert got == [(2, "kim:2 连续搜索两次帽子"), (4, "kim:3 连续搜索两次帽子"), (7, "lou:3 连续搜索两次帽子")]


def test_unkeyed_and_keyed_matches_differ(spark, scratch_dir):
    rows = [(1, "u1", "帽子", 1, at(0)), (2, "u2", "帽子", 1, at(1)), (3, "u1", "shoe", 1, at(2)),
            (4, "u2", "帽子", 2, at(3))]
    write_feed(spark, scratch_dir, "browse_events", rows)
    unkeyed = browse.hat_pair_alert_stream(spark, scratch_dir, folder(scratch_dir, "a"), slices=[at(1)])
    keyed = browse.hat_pairs_by_user_stream(spark, scratch_dir, folder(scratch_dir, "b"), slices=[at(3)])
    assert [(r.first_seq, r.second_seq) for r in unkeyed.collect()] == [(1, 2)]
    assert [(r.first_seq, r.second_seq) for r in keyed.collect()] == [(2, 4)]


# ---------------------------------------------------------------- timed events

TIMED = ["a,2", "a,3", "b,4", "a,12", "a,1", "a,6"]


# ---------------------------------------------------------------- orders

# Made-up orders with a tie and a late order.
SAMPLE = ["ann,5,1", "bob,5,2", "cat,3,3", "bob,9,11", "ann,2,13", "cat,1,4", "ann,4,12"]


# ---------------------------------------------------------------- whole feeds


def test_wallclock_word_count_totals_equal_batch(spark, odd_dir, scratch_dir):
    counts = words.wallclock_window_word_count(spark, odd_dir, folder(scratch_dir, "job"), slices=2)
    per_word = counts.groupBy("word").agg(F.sum("frequency").alias("frequency"))
    _, a = spark_rows(per_word)
    _, b = duck_rows(words_sql.WORD_COUNT_SQL_JOB, odd_dir)
    assert normalise(a) == normalise(b)
