"""Count-window averages on the reading stream, with expiring partial state.

Each micro-batch puts the readings that were left waiting in front of its own and pairs them with the
same chunked scan as the batch job, so a key with a large share of a batch is spread over
many tasks. A waiting reading is discarded when the next arrives 10 seconds or more after it. Only
readings from the last 10 seconds are handed on, so the state does not grow with the keys.

The wall-clock variant keeps one waiting reading per key in
``transformWithStateInPandas`` with a processing-time TTL of 10 seconds, so
expiry follows the real time at which Spark processes the readings.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.operators.pairing import group_averages, group_sums
from streamlens.plans.readings import ARRIVAL_ORDER, PAIR, TTL_S
from streamlens.session import work_dir
from streamlens.sources import load_table
from streamlens.sources.replay import ArrivalReplay, Slices
from streamlens.streaming.runner import BatchTable, CarriedTable, run_replay

DEFAULT_SLICES = 4
US = 1_000_000

AVERAGES = T.StructType([
    T.StructField("key_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("average", T.LongType()),
])
READING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key_id", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])


def _truncated_half(a: int, b: int) -> int:
    s = int(a) + int(b)
    q = abs(s) // PAIR
    return q if s >= 0 else -q


def pair_readings(values: np.ndarray, seqs: np.ndarray, times_us: np.ndarray, waiting: tuple | None,
                  ttl_us: int) -> tuple[list[tuple[int, int]], tuple | None]:
    """Pair arrival-ordered readings; returns ((seq, average) per pair, reading left waiting).

    Runs split where a reading arrives ``ttl_us`` or more after the previous
    one; within a run, readings pair up in order.
    """
    if waiting is not None:
        values = np.concatenate([[waiting[0]], values])
        seqs = np.concatenate([[waiting[1]], seqs])
        times_us = np.concatenate([[waiting[2]], times_us])
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = np.diff(times_us) >= ttl_us
    run_first = np.maximum.accumulate(np.where(starts, np.arange(len(values)), 0))
    position = np.arange(len(values)) - run_first
    completes = np.flatnonzero(position % 2 == 1)
    pairs = [(int(seqs[i]), _truncated_half(values[i - 1], values[i])) for i in completes]
    last = len(values) - 1
    left = None if position[last] % 2 == 1 else (int(values[last]), int(seqs[last]), int(times_us[last]))
    return pairs, left


class PairAverages:
    """foreachBatch handler: pair averages of each batch, with the readings left waiting put in front."""

    def __init__(self, spark: SparkSession, folder: str, chunks: int | None = None):
        self.chunks = chunks
        self.averages = BatchTable(spark, os.path.join(folder, "averages"), AVERAGES)
        self.waiting = CarriedTable(spark, os.path.join(folder, "waiting"), READING)

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        readings = readings.select(*READING.fieldNames()).unionByName(self.waiting.before(batch_id)).persist()
        newest = readings.agg(F.max(F.unix_micros("received_at"))).first()[0]
        groups = group_sums(readings, ["key_id"], "value", "received_at", ARRIVAL_ORDER, "seq", n=PAIR, ttl_s=TTL_S,
                            chunks=self.chunks).persist()
        try:
            self.averages.write(group_averages(groups, ["key_id"], "seq", PAIR), batch_id)
            # A reading that has expired for its key is older than this too, as later ones arrive after the newest.
            alive = F.unix_micros("received_at") > F.lit(newest) - TTL_S * US
            left = groups.where((F.col("size") < PAIR) & alive)
            self.waiting.write(left.withColumn("value", F.col("sum").cast("bigint")), batch_id)
        finally:
            groups.unpersist()
            readings.unpersist()


def count_window_average_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                slices: Slices = DEFAULT_SLICES) -> DataFrame:
    """Pair averages per key from the reading stream, waiting readings expiring after 10 s."""
    folder = folder or work_dir(spark, "count_window_average_stream")
    raw = load_table(spark, tables_dir, "keyed_values")
    replay = ArrivalReplay(raw, "received_at", slices, os.path.join(folder, "replay"),
                           sample=raw.select("received_at"))
    handler = PairAverages(spark, folder)

    def start(readings: DataFrame):
        return (readings.writeStream.foreachBatch(handler)
                .option("checkpointLocation", os.path.join(folder, "checkpoint")).start())

    run_replay(start, replay)
    return handler.averages.read()
