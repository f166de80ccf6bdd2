"""Arrival-order scans without a single-task window.

Several jobs need something computed "in arrival order": the previous row
(consecutive-event patterns), a row number (count windows), or a running
maximum (watermarks). A plain ``Window.orderBy(...)`` without a partition, or
partitioned by a hot key, moves all of those rows into one task.

Instead the arrival axis is cut into contiguous *chunks* holding about equal
numbers of rows: approximate quantiles of the arrival time give the cut
points, and ``Bucketizer`` (binary search, JVM side) assigns each row its
chunk. A scan then runs in two parts:

1. within each ``(keys, chunk)``: an ordinary window (row number, lag,
   running maximum), sorted and spilled per task like any window;
2. across chunks: a summary per ``(keys, chunk)`` (row count, last row,
   maximum), turned into a *carry* (rows, last row, maximum of all earlier
   chunks of the same keys) by a window over the summary, and joined back.

The summary has at most ``chunks`` rows per key, so even a key holding a
third of all rows is split across ``chunks`` tasks, and its carry window is
small. Without keys the carry has at most ``chunks`` rows and is broadcast:
that bound is the chunk count, fixed before the job runs.

The chunk cut points are computed once on the driver (a list of ``chunks``
numbers) and embedded in the plan as literals, so a retried task assigns
every row to the same chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.timecols import arrival_key
from streamlens.session import shuffle_partitions

CHUNK = "_chunk"


def default_chunks(df: DataFrame) -> int:
    """Chunks per scan: a few per shuffle partition, so tasks stay balanced."""
    return max(1, 4 * shuffle_partitions(df.sparkSession))


def arrival_chunks(df: DataFrame, ts_col: str, chunks: int | None = None,
                   sample: DataFrame | None = None) -> DataFrame:
    """Add ``_chunk``: contiguous ranges of ``ts_col`` with about equal row counts.

    Rows with equal ``ts_col`` always share a chunk. ``sample`` is any
    DataFrame with the same ``ts_col`` distribution (for example the raw feed
    before parsing), so the quantile pass reads one column of the source
    instead of recomputing ``df``.
    """
    return range_chunks(df, F.unix_micros(F.col(ts_col)).cast("double"), chunks or default_chunks(df), sample)


def range_chunks(df: DataFrame, number: Column, chunks: int, sample: DataFrame | None = None) -> DataFrame:
    """Add ``_chunk``: contiguous ranges of ``number``, a double, with about equal row counts."""
    if chunks <= 1:
        return df.withColumn(CHUNK, F.lit(0))
    source = (sample if sample is not None else df).select(number.alias("_us")).where(F.col("_us").isNotNull())
    probabilities = [i / chunks for i in range(1, chunks)]
    cuts = source.approxQuantile("_us", probabilities, 1.0 / (4 * chunks))
    inner = sorted({c for c in cuts if c == c})
    if not inner:
        return df.withColumn(CHUNK, F.lit(0))
    splits = [float("-inf"), *inner, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_us", outputCol="_chunk_d", handleInvalid="keep")
    out = bucketizer.transform(df.withColumn("_us", number))
    return out.withColumn(CHUNK, F.col("_chunk_d").cast("int")).drop("_us", "_chunk_d")


def _order_key(df: DataFrame, order_by: Sequence[str]) -> Column:
    """A value ordering rows like ``order_by``: one decimal for (timestamp, integer id)."""
    types = dict(df.dtypes)
    if len(order_by) == 2 and types[order_by[0]] == "timestamp" and types[order_by[1]] in ("bigint", "int"):
        return arrival_key(order_by[0], order_by[1])
    return F.struct(*[F.col(c) for c in order_by])


def ordered_scan(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                 lags: Sequence[str] = (), running_max: Sequence[str] = (),
                 max_inclusive: bool = True, number: str | None = None,
                 running_sum: Sequence[str] = ()) -> DataFrame:
    """Per row, in ``order_by`` order within ``partition_by`` (df must carry ``_chunk``).

    - ``lags``: ``prev_<c>`` is ``c`` of the previous row (null for the first);
      ``has_prev`` tells a first row from a previous null value.
    - ``running_max``: ``max_<c>`` is the maximum of ``c`` over the rows up to
      and including this one (``max_inclusive``) or strictly before it.
    - ``number``: a 1-based row number column of that name.
    - ``running_sum``: ``sum_<c>`` is the sum of ``c`` up to and including this row.

    ``order_by`` must order rows totally within a key (for example arrival
    time, then a unique id), and the chunk must be a non-decreasing function
    of the first ordering column.
    """
    keys = [*partition_by, CHUNK]
    order_cols = [F.col(c) for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if max_inclusive else -1)

    local = df.withColumn("_lrn", F.row_number().over(w))
    for c in lags:
        local = local.withColumn(f"_lprev_{c}", F.lag(c).over(w))
    for c in running_max:
        local = local.withColumn(f"_lmax_{c}", F.max(c).over(frame))
    for c in running_sum:
        local = local.withColumn(f"_lsum_{c}", F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    # The last row of each chunk, one max_by per carried column. Ordered by a
    # single fixed-width key where possible, so that the summary keeps hash
    # aggregation when the carried columns are fixed-width too.
    last_key = _order_key(df, order_by)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_cnt")]
    for c in lags:
        aggs.append(F.max_by(F.col(c), last_key).alias(f"_last_{c}"))
    for c in running_max:
        aggs.append(F.max(c).alias(f"_cmax_{c}"))
    for c in running_sum:
        aggs.append(F.sum(c).alias(f"_csum_{c}"))
    summary = df.groupBy(*keys).agg(*aggs)

    ws = Window.partitionBy(*partition_by).orderBy(CHUNK) if partition_by else Window.orderBy(CHUNK)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols: list[Column] = [F.col(k) for k in keys]
    carry_cols.append(F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    for c in lags:
        carry_cols.append(F.lag(f"_last_{c}").over(ws).alias(f"_plast_{c}"))
    for c in running_max:
        carry_cols.append(F.max(f"_cmax_{c}").over(before).alias(f"_pmax_{c}"))
    for c in running_sum:
        carry_cols.append(F.coalesce(F.sum(f"_csum_{c}").over(before), F.lit(0)).alias(f"_psum_{c}"))
    carry = summary.select(*carry_cols)
    if not partition_by:
        carry = F.broadcast(carry)

    out = local.join(carry, on=keys, how="inner")
    first_in_chunk = F.col("_lrn") == 1
    if number:
        out = out.withColumn(number, F.col("_offset") + F.col("_lrn"))
    if lags:
        out = out.withColumn("has_prev", (F.col("_offset") + F.col("_lrn")) > 1)
        for c in lags:
            out = out.withColumn(f"prev_{c}", F.when(first_in_chunk, F.col(f"_plast_{c}"))
                                 .otherwise(F.col(f"_lprev_{c}")))
    for c in running_max:
        out = out.withColumn(f"max_{c}", F.greatest(F.col(f"_lmax_{c}"), F.col(f"_pmax_{c}")))
    for c in running_sum:
        out = out.withColumn(f"sum_{c}", F.coalesce(f"_lsum_{c}", F.lit(0)) + F.col(f"_psum_{c}"))
    internal = ["_lrn", "_offset", *[f"_plast_{c}" for c in lags], *[f"_lprev_{c}" for c in lags],
                *[f"_lmax_{c}" for c in running_max], *[f"_pmax_{c}" for c in running_max],
                *[f"_lsum_{c}" for c in running_sum], *[f"_psum_{c}" for c in running_sum]]
    return out.drop(*[c for c in internal if c in out.columns])
