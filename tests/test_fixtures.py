"""Hand-derived expectations on tiny feeds built here, including edge cases."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from streamlens.plans import items, readings, words
from streamlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at(base: dt.datetime, seconds: float) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def write_feed(spark, tables_dir, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(tables_dir, f"{name}.parquet"))


def counts(df):
    return {r.word: r.frequency for r in df.collect()}


def test_word_counts_keep_empty_tokens_and_case_rules(spark, scratch_dir):
    lines = ["River river moss", "moss  River", None, "", " x\ty\n", "caf\u00e9 cafe\u0301"]
    write_feed(spark, scratch_dir, "text_lines", [(i + 1, at(T0, i), line) for i, line in enumerate(lines)]
               + [(1, T0, "River river moss")])
    lower = counts(words.word_count_job(spark, scratch_dir))
    assert (lower["river"], lower["moss"]) == (3, 2)
    assert lower[""] == 3          # two spaces, the empty line, the leading space
    assert lower["x\ty\n"] == 1    # tabs and newlines stay inside tokens
    assert lower["caf\u00e9"] == 1 and lower["cafe\u0301"] == 1   # precomposed and decomposed differ
    kept = counts(words.word_count_sql_job(spark, scratch_dir))
    assert (kept["river"], kept["River"], kept["moss"]) == (1, 2, 2)
    assert sum(kept.values()) == sum(lower.values())
    tokens = words.line_tokens(spark, scratch_dir)
    rebuilt = (tokens.groupBy("line_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "token"))), lambda t: t["token"]), " ").alias("line"))
        .where("line_id = 2").collect())
    assert rebuilt[0].line == "moss  River"


def test_arrival_windows_are_half_open(spark, scratch_dir):
    write_feed(spark, scratch_dir, "text_lines",
               [(1, at(EPOCH, 1), "a b a"), (2, at(EPOCH, 29), "A"), (3, at(EPOCH, 30), "a")])
    got = {(int(r.window_start.timestamp()), r.word): r.frequency
           for r in words.arrival_window_word_count(spark, scratch_dir).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (0, "A"): 1, (30, "a"): 1}
    top = {(int(r.window_start.timestamp()), r.rank): r.word
           for r in words.window_top_words(spark, scratch_dir).collect()}
    assert top == {(0, 1): "a", (0, 2): "A", (30, 1): "a"}


TIMED = ["a,2", "a,3", "b,4", "a,12", "a,1", "a,6"]


def test_items_split_join_and_counts(spark, scratch_dir):
    names = ["HAT", "TIE", "TIE", "HAT", "HAT", "HAT", "SHOE"]
    write_feed(spark, scratch_dir, "item_feed",
               [(i + 1, n, at(T0, 100 * i)) for i, n in enumerate(names)] + [(-3, "HAT", at(T0, 1000))])
    pairs = sorted((r.odd_id, r.even_id, r.odd_name) for r in items.item_name_join(spark, scratch_dir).collect())
    assert pairs == [(-3, 4, "HAT"), (-3, 6, "HAT"), (1, 4, "HAT"), (1, 6, "HAT"), (3, 2, "TIE"),
                     (5, 4, "HAT"), (5, 6, "HAT")]
    near = sorted((r.odd_id, r.even_id) for r in items.item_name_join_within(spark, scratch_dir).collect())
    assert near == []              # items are 100 s apart, beyond the 60 s bound
    branch = {r.item_id: r.branch for r in items.item_parity_split(spark, scratch_dir).collect()}
    assert branch[-3] == "main" and branch[2] == "even" and branch[7] == "main"
    per_name = {r.name: (r.odd_items, r.even_items, r.pairs)
                for r in items.item_join_pair_counts(spark, scratch_dir).collect()}
    assert per_name == {"HAT": (3, 2, 6), "TIE": (1, 1, 1), "SHOE": (1, 0, 0)}


def test_pending_and_batch_pairs(spark, scratch_dir):
    write_feed(spark, scratch_dir, "keyed_values",
               [(i + 1, 1, v, at(T0, i)) for i, v in enumerate([3, 5, 7, 5, 2])])
    got = sorted((r.seq, r.n, r.average) for r in readings.count_window_average(spark, scratch_dir).collect())
    assert got == [(2, 2, 4), (4, 2, 6)]
    pending = readings.pending_partials(spark, scratch_dir).collect()
    assert [(r.key_id, r.seq, r.value) for r in pending] == [(1, 5, 2)]
