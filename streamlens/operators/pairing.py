"""Count windows: the average of every ``n`` consecutive readings of a key.

Readings of a key are numbered in arrival order and grouped ``n`` at a time;
a group that is complete emits ``(key, seq of its last reading, n, average)``
with the average truncated toward zero, summed in decimal so that readings
near the 64-bit limits cannot overflow.

With a ``ttl``, a waiting (incomplete) group is discarded when the key's next
reading arrives ``ttl`` or more after the previous one, and that reading
starts a new group. Because a complete group never waits, this is the same as
cutting each key's readings into runs at every gap of at least ``ttl`` and
grouping within runs, which the chunked arrival scan computes in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.timecols import US_PER_SECOND
from streamlens.operators.sequence import CHUNK, arrival_chunks, ordered_scan


def number_groups(df: DataFrame, keys: Sequence[str], ts_col: str, order_by: Sequence[str],
                  n: int, ttl_s: float | None = None, chunks: int | None = None,
                  sample: DataFrame | None = None) -> DataFrame:
    """Add ``_run`` and ``_group``: the run (0 without ttl) and the count window index."""
    chunked = arrival_chunks(df, ts_col, chunks, sample)
    if ttl_s is None:
        scanned = ordered_scan(chunked, order_by, keys, number="_rn")
        return (scanned.withColumn("_run", F.lit(0).cast("bigint"))
                       .withColumn("_group", F.expr(f"(_rn - 1) div {n}"))
                       .drop(CHUNK))
    ttl_us = int(ttl_s * US_PER_SECOND)
    first = ordered_scan(chunked, order_by, keys, lags=[ts_col], number="_rn")
    gap = F.unix_micros(F.col(ts_col)) - F.unix_micros(F.col(f"prev_{ts_col}"))
    starts = first.withColumn(
        "_start", F.when(~F.col("has_prev") | (gap >= F.lit(ttl_us)), F.col("_rn")))
    starts = starts.drop("has_prev", f"prev_{ts_col}")
    runs = ordered_scan(starts, order_by, keys, running_max=["_start"])
    return (runs.withColumn("_run", F.col("max__start"))
                .withColumn("_group", F.expr(f"(_rn - max__start) div {n}"))
                .drop("_start", "max__start", CHUNK))


def group_sums(df: DataFrame, keys: Sequence[str], value: str, ts_col: str, order_by: Sequence[str], seq: str,
               n: int = 2, ttl_s: float | None = None, chunks: int | None = None,
               sample: DataFrame | None = None) -> DataFrame:
    """One row per group, complete or not: its ``size``, ``sum``, and ``seq`` and ``ts_col`` of its last reading."""
    present = df.where(F.col(value).isNotNull())
    grouped = number_groups(present, keys, ts_col, order_by, n, ttl_s, chunks, sample)
    return (grouped.groupBy(*keys, "_run", "_group")
                   .agg(F.count(F.lit(1)).alias("size"),
                        F.sum(F.col(value).cast("decimal(38,0)")).alias("sum"),
                        F.max_by(F.col(seq), F.col("_rn")).alias(seq),
                        F.max(ts_col).alias(ts_col)))


def group_averages(groups: DataFrame, keys: Sequence[str], seq: str, n: int = 2) -> DataFrame:
    """The complete groups of :func:`group_sums`: keys, ``seq`` of the last reading, ``n``, ``average``."""
    return groups.where(F.col("size") == n).select(*keys, seq, F.col("size").cast("bigint").alias("n"),
                                                   F.expr(f"sum div {n}").cast("bigint").alias("average"))


def count_window_average(df: DataFrame, keys: Sequence[str], value: str, ts_col: str,
                         order_by: Sequence[str], seq: str, n: int = 2,
                         ttl_s: float | None = None, chunks: int | None = None,
                         sample: DataFrame | None = None) -> DataFrame:
    """One row per complete group: keys, ``seq`` of its last reading, ``n``, ``average``."""
    return group_averages(group_sums(df, keys, value, ts_col, order_by, seq, n, ttl_s, chunks, sample), keys, seq, n)
