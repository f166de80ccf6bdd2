"""Keyed reading jobs: averages of every two readings, with and without expiry.

Per key, readings in arrival order are paired; each complete pair emits its
truncated average. With expiry, a reading left waiting for 10 seconds is
discarded when the key's next reading arrives. The pending job lists what is
left waiting at the end of input. The outlier job finds readings that would spoil
the averages of their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.timecols import arrival_key
from streamlens.operators.medians import middle_sums
from streamlens.operators.pairing import count_window_average as pair_averages
from streamlens.operators.routing import equi_join
from streamlens.session import written
from streamlens.sources import load_table

ARRIVAL_ORDER = ["received_at", "seq"]
PAIR = 2
TTL_S = 10
# A reading is an outlier if it is farther from the median than this many times the usual distance.
OUTLIER_FACTOR = 5


def keyed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "keyed_values")


def averages(readings: DataFrame, ttl_s: float | None, chunks: int | None = None,
             sample: DataFrame | None = None) -> DataFrame:
    return pair_averages(readings, ["key_id"], "value", "received_at", ARRIVAL_ORDER, "seq",
                         n=PAIR, ttl_s=ttl_s, chunks=chunks, sample=sample)


def count_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated average of each consecutive pair of a key's readings."""
    readings = keyed_values(spark, tables_dir)
    return averages(readings, None, sample=readings.select("received_at"))


def count_window_average_ttl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As count_window_average, with waiting readings expiring after 10 seconds."""
    readings = keyed_values(spark, tables_dir)
    return averages(readings, TTL_S, sample=readings.select("received_at"))


def pending_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key with an odd count of readings, the last reading (left waiting)."""
    readings = keyed_values(spark, tables_dir).where(F.col("value").isNotNull())
    order = arrival_key("received_at", "seq")
    per_key = readings.groupBy("key_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max_by(c, order).alias(c) for c in ("seq", "value", "received_at")])
    return per_key.where(F.col("_n") % 2 == 1).select("key_id", "seq", "value", "received_at")


def outliers(readings: DataFrame, factor: int = OUTLIER_FACTOR, chunks: int | None = None) -> DataFrame:
    """Readings more than ``factor`` median distances away from their key's median, with both medians."""
    # Doubled values and distances stay whole numbers, also where a median lies between two values.
    present = readings.where("value is not null").withColumn("_twice", F.col("value").cast("decimal(20,0)") * 2)
    levels = written(middle_sums(present.withColumn("_value", F.col("value").cast("decimal(20,0)")), ["key_id"],
                                 "_value", "_middle", chunks), "reading_medians")
    apart = equi_join(present, levels, on="key_id", left_id="seq")
    apart = apart.withColumn("_apart", F.abs(F.col("_twice") - F.col("_middle")))
    usual = written(middle_sums(apart, ["key_id"], "_apart", "_usual", chunks), "reading_distances")
    far = equi_join(apart, usual, on="key_id", left_id="seq").where(F.col("_apart") * 2 > F.col("_usual") * factor)
    return far.select("seq", "key_id", "value", "received_at", (F.col("_middle").cast("double") / 2).alias("median"),
                      (F.col("_usual").cast("double") / 4).alias("mad"))


def reading_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their key's usual level."""
    return outliers(keyed_values(spark, tables_dir))
