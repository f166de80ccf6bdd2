"""Feed validation: deliveries that arrived more than once.

Per table and line_id with more than one row: the copy count and whether all
copies are equal in every column (nulls equal to nulls). Equality is tested
as "one distinct row per line_id": Spark plans the distinct count as hash
aggregations keyed by (line_id, row) and then by line_id, both with a partial
step in every map task, so a line_id redelivered a million times collapses
before any shuffle and is never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sources import load_table

LINE_FEEDS = ["order_lines", "text_lines", "timed_lines"]


def redeliveries(df: DataFrame, source: str, id_col: str = "line_id") -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"),
                                     F.count_distinct(row).alias("_versions"))
    return (grouped.where(F.col("copies") > 1)
                   .select(F.lit(source).alias("source"), F.col(id_col).alias("line_id"), "copies",
                           (F.col("_versions") == 1).alias("identical")))


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery that arrived more than once, per line feed, and whether its copies agree."""
    parts = [redeliveries(load_table(spark, tables_dir, name), name) for name in LINE_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
