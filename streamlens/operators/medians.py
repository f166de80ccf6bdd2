"""Exact medians per key, without gathering or sorting the values of a key in one task.

Equal values are counted first. The range of values is then cut into slices that hold about
equally many; the counts per key and slice tell in which slice a key's middle value lies, and
only the values of that slice are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.sequence import CHUNK, default_chunks, range_chunks


def middle_sums(df: DataFrame, keys: Sequence[str], value: str, out: str, chunks: int | None = None) -> DataFrame:
    """Per key, twice its exact median: the sum of the two middle values, or of the middle one with itself.

    ``value`` is an integer or decimal column without nulls; the sum keeps it exact.
    """
    chunks = chunks or default_chunks(df)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    sliced = range_chunks(counts, F.col(value).cast("double"), chunks, sample=df)

    per_slice = sliced.groupBy(*keys, CHUNK).agg(F.sum("_n").alias("_in_slice"))
    by_slice = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_in_slice").over(Window.partitionBy(*keys))
    # Places of the two middle values, from 1; they are one if the number of values is odd.
    middle = per_slice.select(*keys, CHUNK, F.coalesce(F.sum("_in_slice").over(by_slice), F.lit(0)).alias("_before"),
                              "_in_slice", total.alias("_total"))
    middle = (middle.withColumn("_low", F.expr("(_total + 1) div 2")).withColumn("_high", F.expr("_total div 2 + 1"))
              .where("_before < _high and _before + _in_slice >= _low").drop("_total", "_in_slice"))

    in_order = Window.partitionBy(*keys, CHUNK).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = sliced.join(middle, [*keys, CHUNK]).withColumn("_last", F.col("_before") + F.sum("_n").over(in_order))
    holds = [F.when((F.col("_last") - F.col("_n") < F.col(place)) & (F.col(place) <= F.col("_last")), F.col(value))
             for place in ("_low", "_high")]
    return placed.groupBy(*keys).agg((F.max(holds[0]) + F.max(holds[1])).alias(out))
