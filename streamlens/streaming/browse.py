"""Hat alerts on the browse stream.

Every micro-batch is searched with the same chunked arrival scan as the stored feed, with earlier
events put in front of it, so a pair split across micro-batches is found and a user with a large
share of a batch is spread over many tasks. Per user, only last events that are hat views are
handed on from batch to batch, as no other can begin a pair. Unkeyed, it is the last event of all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.formatting import HAT
from streamlens.functions.timecols import arrival_key
from streamlens.plans import browse as batch
from streamlens.session import work_dir
from streamlens.sources import load_table
from streamlens.sources.replay import ArrivalReplay, Slices
from streamlens.streaming.runner import BatchTable, CarriedTable, run_replay

DEFAULT_SLICES = 4

USER_ALERTS = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("second_seq", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("alert", T.StringType()),
])
ALERTS = T.StructType([USER_ALERTS["first_seq"], USER_ALERTS["second_seq"], USER_ALERTS["user_name"],
                       USER_ALERTS["n"], USER_ALERTS["alert"]])
LAST_EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("n", T.LongType()),
])


class UserHatAlerts:
    """foreachBatch handler: consecutive hat views of each user, across batches."""

    def __init__(self, spark: SparkSession, folder: str, chunks: int | None = None):
        self.chunks = chunks
        self.alerts = BatchTable(spark, os.path.join(folder, "alerts"), USER_ALERTS)
        self.last = CarriedTable(spark, os.path.join(folder, "last_hats"), LAST_EVENT)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        events = events.select(*LAST_EVENT.fieldNames()).unionByName(self.last.before(batch_id)).persist()
        try:
            self.alerts.write(batch.hat_matches(events, per_user=True, chunks=self.chunks), batch_id)
            newest = events.groupBy("user_name").agg(
                *[F.max_by(c, arrival_key("received_at", "seq")).alias(c) for c in LAST_EVENT.fieldNames() if c != "user_name"])
            self.last.write(newest.where(F.col("product") == HAT), batch_id)
        finally:
            events.unpersist()


def hat_pairs_by_user_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                             slices: Slices = DEFAULT_SLICES) -> DataFrame:
    """Per-user hat alerts from the browse stream, across micro-batch boundaries."""
    folder = folder or work_dir(spark, "hat_pairs_by_user_stream")
    raw = load_table(spark, tables_dir, "browse_events")
    replay = ArrivalReplay(raw, "received_at", slices, os.path.join(folder, "replay"),
                           sample=raw.select("received_at"))
    handler = UserHatAlerts(spark, folder)

    def start(events: DataFrame):
        return (events.writeStream.foreachBatch(handler)
                .option("checkpointLocation", os.path.join(folder, "checkpoint")).start())

    run_replay(start, replay)
    return handler.alerts.read()


class UnkeyedHatAlerts:
    """foreachBatch handler: adjacent hat views over all users, across batches."""

    def __init__(self, spark: SparkSession, folder: str, chunks: int | None = None):
        self.spark = spark
        self.chunks = chunks
        self.alerts = BatchTable(spark, os.path.join(folder, "alerts"), ALERTS)
        self.last = BatchTable(spark, os.path.join(folder, "last_event"), LAST_EVENT)
        # The last event written by the previous batch of this run; after a
        # restart it is read back from the table.
        self._cached: tuple[int, list] | None = None

    def _last_before(self, batch_id: int) -> list:
        if self._cached is not None and self._cached[0] == batch_id - 1:
            return self._cached[1]
        earlier = self.last.read(up_to=batch_id - 1)
        newest = earlier.agg(F.max_by(F.struct(*LAST_EVENT.fieldNames()),
                                      F.struct("received_at", "seq")).alias("e")).select("e.*")
        return [r for r in newest.collect() if r["seq"] is not None]

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        events = events.select(*LAST_EVENT.fieldNames()).persist()
        try:
            carried = self.spark.createDataFrame(self._last_before(batch_id), LAST_EVENT)
            both = (events.withColumn("_carried", F.lit(False))
                          .unionByName(carried.withColumn("_carried", F.lit(True))))
            found = batch.hat_matches(both, per_user=False, chunks=self.chunks).select(*ALERTS.fieldNames())
            self.alerts.write(found, batch_id)
            newest = events.agg(F.max_by(F.struct(*LAST_EVENT.fieldNames()),
                                         F.struct("received_at", "seq")).alias("e")).select("e.*")
            rows = [r for r in newest.collect() if r["seq"] is not None] or self._last_before(batch_id)
            self.last.write(self.spark.createDataFrame(rows, LAST_EVENT), batch_id)
            self._cached = (batch_id, rows)
        finally:
            events.unpersist()


def hat_pair_alert_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          slices: Slices = DEFAULT_SLICES) -> DataFrame:
    """Unkeyed hat alerts from the browse stream, across micro-batch boundaries."""
    folder = folder or work_dir(spark, "hat_pair_alert_stream")
    raw = load_table(spark, tables_dir, "browse_events")
    replay = ArrivalReplay(raw, "received_at", slices, os.path.join(folder, "replay"),
                           sample=raw.select("received_at"))
    handler = UnkeyedHatAlerts(spark, folder)

    def start(events: DataFrame):
        return (events.writeStream.foreachBatch(handler)
                .option("checkpointLocation", os.path.join(folder, "checkpoint")).start())

    run_replay(start, replay)
    return handler.alerts.read()
