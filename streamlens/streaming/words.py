"""Word count per 30-second arrival window, as a Structured Streaming job.

This is Spark's own windowed streaming aggregation: a watermark on the
arrival time, ``groupBy(window, word).count()`` in append mode, and a Parquet
file sink, which together write each window exactly once, after it closes.
Arrival time only grows along the feed, so no line is ever late. At the end
of the replayed feed, the replay's end-of-input marker moves the watermark
past the last windows so they are written too.

The wall-clock variant stamps each line with Spark's processing time when it
is read, the way a socket job without event time counts words.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.text import tokens
from streamlens.plans.words import ARRIVAL_WINDOW_S
from streamlens.session import keep_state_on_disk, work_dir
from streamlens.sources import first_deliveries, load_table
from streamlens.sources.replay import ArrivalReplay, Slices
from streamlens.streaming.runner import BatchTable, run_replay

# How long a redelivered copy may trail its original in arrival time.
REDELIVERY_HORIZON = "10 minutes"
DEFAULT_SLICES = 4


def window_word_counts(lines: DataFrame, ts_col: str = "received_at", size_s: int = ARRIVAL_WINDOW_S,
                       horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Streaming case-kept word count per tumbling window of ``ts_col``."""
    keep_state_on_disk(lines.sparkSession)
    deduped = lines.withWatermark(ts_col, horizon).dropDuplicates(["line_id", ts_col])
    words = deduped.select(ts_col, F.explode(tokens("line")).alias("word"))
    counted = words.groupBy(F.window(ts_col, f"{size_s} seconds").alias("w"), "word").count()
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "word", F.col("count").alias("frequency"))


def run_window_word_count_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 slices: Slices = DEFAULT_SLICES) -> DataFrame:
    folder = folder or work_dir(spark, "arrival_window_word_count_stream")
    raw = load_table(spark, tables_dir, "text_lines")
    replay = ArrivalReplay(raw, "received_at", slices, os.path.join(folder, "replay"),
                           sample=raw.select("received_at"))
    out = os.path.join(folder, "counts")

    def start(lines: DataFrame):
        return (window_word_counts(lines).writeStream.outputMode("append").format("parquet")
                .option("path", out).option("checkpointLocation", os.path.join(folder, "checkpoint"))
                .start())

    # Slices land whole between runs, so no line is read far behind others of its slice.
    run_replay(start, replay)
    replay.publish_end("received_at")
    run_replay(start, replay, slices=[])
    # One more trigger lets the stateful operator evict behind the moved watermark.
    replay.spark.createDataFrame([], replay.schema).write.mode("append").parquet(replay.input)
    run_replay(start, replay, slices=[])
    return spark.read.parquet(out)


def arrival_window_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming word count per 30-second arrival window, each window written once."""
    return run_window_word_count_stream(spark, tables_dir)


def wallclock_window_word_count(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                slices: Slices = DEFAULT_SLICES) -> DataFrame:
    """Word count per 30-second window of Spark's processing time.

    Lines are stamped with ``current_timestamp()`` as they are read and
    counted in update mode; each micro-batch writes the windows it changed,
    and the latest write of each (window, word) is its count. Which window a
    line falls in depends on when the job runs.
    """
    folder = folder or work_dir(spark, "wallclock_window_word_count")
    raw = load_table(spark, tables_dir, "text_lines")
    replay = ArrivalReplay(raw, "received_at", slices, os.path.join(folder, "replay"),
                           sample=raw.select("received_at"))
    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
        T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType()),
    ])
    table = BatchTable(spark, os.path.join(folder, "counts"), schema)

    def start(lines: DataFrame):
        stamped = first_deliveries(lines).withColumn("processed_at", F.current_timestamp())
        words = stamped.select("processed_at", F.explode(tokens("line")).alias("word"))
        counted = (words.groupBy(F.window("processed_at", f"{ARRIVAL_WINDOW_S} seconds").alias("w"), "word")
                        .count()
                        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                "word", F.col("count").alias("frequency")))
        return (counted.writeStream.outputMode("update").foreachBatch(table.write)
                .option("checkpointLocation", os.path.join(folder, "checkpoint")).start())

    run_replay(start, replay)
    written = table.read_all()
    latest = written.groupBy("window_start", "window_end", "word").agg(
        F.max_by("frequency", "batch_id").alias("frequency"))
    return latest
