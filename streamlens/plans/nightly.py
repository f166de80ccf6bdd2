"""The nightly load of the three line feeds into typed tables.

Each feed is written to a typed table, and its bad lines with a reason to a quarantine. What was
written is then read back and held against the rows received. All tables are written whole, so a
load that is run again, or was cut off and is repeated, leaves the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.plans.orders import write_order_ingest
from streamlens.plans.timed import write_timed_ingest
from streamlens.plans.words import write_text_ingest
from streamlens.session import work_dir
from streamlens.sources import load_table

# Each line feed, the typed table it is loaded into, and the writer of both its tables.
LOADS = {
    "order_lines": ("orders", write_order_ingest),
    "timed_lines": ("timed_events", write_timed_ingest),
    "text_lines": ("texts", write_text_ingest),
}
COUNTS = ["raw_rows", "copies", "loaded", "rejected"]


def load_feeds(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Load all feeds of ``tables_dir`` below ``out``; returns the counts per feed and arrival date.

    ``out`` gets one folder per typed table, and ``quarantine``, split by ``source``. Raises an error if a
    delivery is missing from the written tables or stands there twice.
    """
    counts = []
    for source, (table, write) in LOADS.items():
        loaded, rejected = os.path.join(out, table), os.path.join(out, "quarantine", f"source={source}")
        write(spark, tables_dir, loaded, rejected)
        counts.append(reconciled(load_table(spark, tables_dir, source), spark.read.parquet(loaded),
                                 spark.read.parquet(rejected)).withColumn("source", F.lit(source)))
    result = counts[0].unionByName(counts[1]).unionByName(counts[2]).select("source", "arrival_date", *COUNTS, "wrong")
    # One row per feed and day.
    result = spark.createDataFrame(result.collect(), result.schema)
    wrong = result.where("wrong or copies < 0").drop("wrong").collect()
    if wrong:
        raise RuntimeError(f"written tables do not match the rows received: {wrong}")
    return result.drop("wrong")


def reconciled(raw: DataFrame, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per arrival date: rows received, copies among them, and deliveries found in the written tables.

    ``wrong`` tells that the written deliveries are not the received ones, each once. Their ids are compared
    by number and sum.
    """
    def per_day(rows: DataFrame, count: str) -> DataFrame:
        ids = F.sum(F.xxhash64("line_id").cast("decimal(38,0)"))
        day = F.to_date(F.timestamp_micros(F.unix_micros("received_at")))
        return rows.groupBy(day.alias("arrival_date")).agg(F.count(F.lit(1)).alias(count), ids.alias(f"{count}_ids"))

    received = per_day(raw.select("line_id", "received_at").distinct(), "deliveries")
    days = per_day(raw, "raw_rows").drop("raw_rows_ids")
    for rows, count in ((received, "deliveries"), (per_day(loaded, "loaded"), "loaded"),
                        (per_day(rejected, "rejected"), "rejected")):
        days = days.join(rows, "arrival_date", "full")
    days = days.na.fill(0)
    wrong = ((F.col("deliveries") != F.col("loaded") + F.col("rejected"))
             | (F.col("deliveries_ids") != F.col("loaded_ids") + F.col("rejected_ids")))
    return days.select("arrival_date", "raw_rows", (F.col("raw_rows") - F.col("deliveries")).alias("copies"),
                       "loaded", "rejected", wrong.alias("wrong"))


def nightly_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three line feeds and reconcile the written tables with the rows received."""
    return load_feeds(spark, tables_dir, work_dir(spark, "nightly_feed_load"))
