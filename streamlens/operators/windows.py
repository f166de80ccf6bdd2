"""Event-time and arrival-time windows as plain columns.

Windows are epoch-aligned and half-open, ``[start, start + size)``. Sliding
windows are produced by exploding each row into the ``size / slide`` windows
holding it (a narrow, per-row step), after which any ``groupBy`` on the window
columns aggregates them with a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.timecols import US_PER_SECOND, floor_micros, floor_seconds


def sliding_windows(df: DataFrame, seconds_col: str, size_s: int, slide_s: int,
                    start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window holding it) by integer event seconds."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    base = floor_seconds(seconds_col, slide_s)
    starts = F.array(*[base - F.lit(k * slide_s) for k in range(size_s // slide_s)])
    out = df.withColumn("_ws", F.explode(starts))
    return (out.withColumn(start, F.timestamp_seconds(F.col("_ws")))
               .withColumn(end, F.timestamp_seconds(F.col("_ws") + F.lit(size_s)))
               .drop("_ws"))


def tumbling_window_seconds(seconds_col: str, size_s: int) -> tuple[Column, Column]:
    """(start, end) timestamps of the tumbling window holding integer seconds."""
    s = floor_seconds(seconds_col, size_s)
    return F.timestamp_seconds(s), F.timestamp_seconds(s + F.lit(size_s))


def tumbling_window_ts(ts_col: str, size_s: int) -> tuple[Column, Column]:
    """(start, end) of the tumbling window holding a microsecond timestamp."""
    start = floor_micros(ts_col, size_s * US_PER_SECOND)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(size_s * US_PER_SECOND))
    return start, end
