"""Replay a table as an arrival-ordered file stream.

The table is cut into contiguous slices of arrival time (the same quantile
chunks the arrival scans use) and staged once, partitioned by slice. Each
``publish(k)`` appends slice ``k`` to the stream's input folder, so a file
stream reading that folder sees the rows in arrival order, slice after slice,
as a landing folder would. Rows with equal arrival times are in one slice.

This is how the streaming jobs are run over a stored feed; in production the
same jobs read the live landing folder instead.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.sequence import CHUNK, arrival_chunks

# A slice count, or the cut times where new slices start.
Slices = int | Sequence[datetime.datetime]

# Arrival time of the end-of-input marker: the last second of year 9999.
END_OF_INPUT = datetime.datetime(9999, 12, 31, 23, 59, 59, tzinfo=datetime.timezone.utc)


class ArrivalReplay:
    """``slices`` is a slice count (cut at arrival quantiles) or a list of cut
    times: each cut starts a new slice, so a test can place micro-batch
    boundaries exactly (inside a pair, a match or a window)."""

    def __init__(self, df: DataFrame, ts_col: str, slices: Slices, folder: str,
                 sample: DataFrame | None = None):
        self.spark: SparkSession = df.sparkSession
        self.schema = df.schema
        self.staged = os.path.join(folder, "staged")
        self.input = os.path.join(folder, "input")
        if isinstance(slices, int):
            chunked = arrival_chunks(df, ts_col, slices, sample)
        else:
            slice_no = sum((F.col(ts_col) >= F.lit(cut)).cast("int") for cut in slices) if slices else F.lit(0)
            chunked = df.withColumn(CHUNK, slice_no)
        chunked.write.mode("overwrite").partitionBy(CHUNK).parquet(self.staged)
        # Slice numbers from the staged folder names; listing files runs no job.
        files = self.spark.read.parquet(self.staged).inputFiles()
        self.slices = sorted({int(part.split("=", 1)[1]) for f in files for part in f.split("/")
                              if part.startswith(f"{CHUNK}=")})
        self._rows: dict[int, int] | None = None
        # An empty input folder with the schema, so a stream can start before
        # the first slice lands.
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self.input)

    def slice_rows(self, k: int) -> int:
        if self._rows is None:
            counts = self.spark.read.parquet(self.staged).groupBy(CHUNK).count().collect()
            self._rows = {r[0]: r[1] for r in counts}
        return self._rows[k]

    def publish(self, k: int) -> None:
        """Append slice ``k`` to the input folder."""
        part = self.spark.read.schema(self.schema).parquet(os.path.join(self.staged, f"{CHUNK}={k}"))
        part.write.mode("append").parquet(self.input)

    def publish_end(self, ts_col: str) -> None:
        """Append the end-of-input marker: a row whose only value is a far-future arrival time.

        It moves an arrival-time watermark past every window so that
        append-mode window aggregations emit the last windows. Every other
        column is null, so the marker contributes nothing to what is counted.
        """
        marker = self.spark.createDataFrame([(END_OF_INPUT,)], f"{ts_col} timestamp")
        row = marker.select(*[F.col(ts_col) if f.name == ts_col else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in self.schema.fields])
        row.write.mode("append").parquet(self.input)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.input)


