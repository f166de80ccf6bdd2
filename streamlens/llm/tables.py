"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import shuffles_freed, work_dir
from streamlens.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read only the named columns of one corpus table."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: work that follows survives lost executors without
    repeating the step, and its row ids stay as they were written.
    """
    path = work_dir(df.sparkSession, job)
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
