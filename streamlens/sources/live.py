"""Live stream sources: a landing folder of text lines, and a generated item stream.

``text_line_stream`` reads raw text files dropped into a folder, one row per
line, stamped with the processing time at which Spark read it (the arrival
clock of a feed without its own timestamps). It is how a line feed that was
once read from a network socket is read on a cluster: producers write files,
and the stream picks them up with exactly-once bookkeeping in its checkpoint.

``item_stream`` generates items with ids counting up from 1, using Spark's
``rate-micro-batch`` source so every micro-batch holds a fixed number of
items. The name of an item is a hash of its id, so a re-run micro-batch
produces the same items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The item names the generated stream draws from.
ITEM_NAMES = ("HAT", "TIE", "SHOE")


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``line`` and ``received_at`` (processing time) from text files in ``folder``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder)
    return lines.select(F.col("value").alias("line"), F.current_timestamp().alias("received_at"))


def item_stream(spark: SparkSession, items_per_batch: int, names: Sequence[str] = ITEM_NAMES,
                seed: int = 42) -> DataFrame:
    """Stream of ``item_id``, ``name`` and ``emitted_at``; ids count up from 1."""
    rate = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", items_per_batch)
            .option("numPartitions", max(1, spark.sparkContext.defaultParallelism))
            .load())
    item_id = F.col("value") + F.lit(1)
    pick = F.pmod(F.xxhash64(item_id, F.lit(seed)), F.lit(len(names))) + F.lit(1)
    name = F.element_at(F.array(*[F.lit(n) for n in names]), pick.cast("int"))
    return rate.select(item_id.alias("item_id"), name.alias("name"), F.col("timestamp").alias("emitted_at"))
