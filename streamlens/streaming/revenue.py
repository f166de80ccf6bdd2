"""Revenue per minute, kept current while order files land in a folder.

The table has one row per minute of event time. Every micro-batch adds its new deliveries to
their minutes, however old these are, and writes the table anew. Two copies take turns: a batch
reads the copy of the batch before it and overwrites the older one. A batch that is cut off and
run again therefore starts from the same copy and writes the same rows, and readers always find
one whole copy. Which files were read, and which deliveries were seen, is in the checkpoint.

The table grows with the minutes, not with the orders: 1,440 rows a day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.amounts import TOTAL_TYPE, exact_total, total_as_double
from streamlens.functions.timecols import floor_seconds, seconds_to_ts
from streamlens.plans.orders import typed_orders
from streamlens.session import work_dir
from streamlens.sources import load_table
from streamlens.sources.replay import ArrivalReplay, Slices
from streamlens.sources.tables import ORDER_LINES
from streamlens.streaming.orders import parsed_order_stream
from streamlens.streaming.runner import run_replay

MINUTE_S = 60
DEFAULT_SLICES = 4

CURRENT = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("orders", T.LongType()),
    T.StructField("total", TOTAL_TYPE),
    T.StructField("as_of", T.LongType()),
])


class RevenueTable:
    """One current row per minute, in two copies of which the newer one counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        empty = spark.createDataFrame([], CURRENT)
        for copy in (0, 1):
            empty.write.mode("ignore").parquet(self._copy(copy))

    def _copy(self, batch_id: int) -> str:
        return os.path.join(self.path, f"copy={batch_id % 2}")

    def add(self, parsed: DataFrame, batch_id: int) -> None:
        """Correct the minutes that a micro-batch of parsed deliveries belongs to."""
        minute = seconds_to_ts(floor_seconds("event_seconds", MINUTE_S))
        new = (typed_orders(parsed).groupBy(minute.alias("minute"))
               .agg(F.count(F.lit(1)).alias("orders"), exact_total("amt_exact").alias("total")))
        before = (self.spark.read.schema(CURRENT).parquet(self._copy(batch_id - 1))
                  .where(F.col("as_of") == batch_id - 1).drop("as_of"))
        merged = (before.unionByName(new).groupBy("minute")
                  .agg(F.sum("orders").alias("orders"), exact_total("total").alias("total"))
                  .withColumn("as_of", F.lit(batch_id).cast("bigint")))
        # One file, so that readers see all of the copy or nothing of it.
        merged.coalesce(1).write.mode("overwrite").parquet(self._copy(batch_id))

    def read(self) -> DataFrame:
        """``minute``, ``orders`` and ``revenue`` as of the last finished micro-batch."""
        copies = self.spark.read.schema(CURRENT).parquet(self._copy(0), self._copy(1))
        latest = copies.agg(F.max("as_of")).first()[0]
        return (copies.where(F.col("as_of") == F.lit(latest))
                .select("minute", "orders", total_as_double("total").alias("revenue")))


def start_revenue(lines: DataFrame, folder: str) -> StreamingQuery:
    """Keep the revenue table of ``folder`` current from a stream of order lines.

    Started again with the same folder, it goes on where it stopped.
    """
    table = RevenueTable(lines.sparkSession, os.path.join(folder, "revenue"))
    return (parsed_order_stream(lines).writeStream.foreachBatch(table.add)
            .option("checkpointLocation", os.path.join(folder, "checkpoint")).start())


def watch_orders(spark: SparkSession, landing: str, name: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Keep the revenue table called ``name`` current while Parquet files of order lines land in a folder."""
    lines = spark.readStream.schema(ORDER_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return start_revenue(lines, work_dir(spark, "live_revenue", name))


def current_revenue(spark: SparkSession, name: str) -> DataFrame:
    """The revenue table called ``name``, as it stands."""
    return RevenueTable(spark, os.path.join(work_dir(spark, "live_revenue", name), "revenue")).read()


def live_revenue_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                        slices: Slices = DEFAULT_SLICES) -> DataFrame:
    """Revenue per minute after all order lines have landed slice by slice, with a restart after each."""
    folder = folder or work_dir(spark, "live_revenue_stream")
    raw = load_table(spark, tables_dir, "order_lines")
    replay = ArrivalReplay(raw, "received_at", slices, os.path.join(folder, "replay"), sample=raw.select("received_at"))
    run_replay(lambda lines: start_revenue(lines, folder), replay)
    return RevenueTable(spark, os.path.join(folder, "revenue")).read()
