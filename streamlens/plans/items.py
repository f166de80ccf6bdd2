"""Item feed jobs: split by id parity and join the two sides on name.

Odd ids go to the main output, even ids to the side output. The unbounded
join pairs every odd item with every even item of the same name, so its
output grows with the square of items per name: a hot name is split across
tasks by adaptive skew-join handling. The bounded variant only pairs items
emitted at most 60 seconds apart and joins on (name, time bucket), so no
task ever forms pairs outside the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.routing import equi_join, equi_join_within, is_even, split_by
from streamlens.sources import load_table

MAIN = "main"
EVEN = "even"
JOIN_BOUND_S = 60


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "item_feed")


def parity_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(main, even): odd ids (also negative ones) to main, ids divisible by 2 to even."""
    return split_by(df, is_even("item_id"))


def item_parity_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item with the branch it is routed to."""
    main, even = parity_split(items(spark, tables_dir))
    return (main.withColumn("branch", F.lit(MAIN))
                .unionByName(even.withColumn("branch", F.lit(EVEN))))


def write_parity_split(spark: SparkSession, tables_dir: str, main_out: str, side_out: str) -> None:
    main, even = parity_split(items(spark, tables_dir))
    main.write.mode("overwrite").parquet(main_out)
    even.write.mode("overwrite").parquet(side_out)


def _sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    main, even = parity_split(df)
    odd = main.select(F.col("item_id").alias("odd_id"), F.col("name"),
                      F.col("name").alias("odd_name"), F.col("emitted_at").alias("odd_emitted_at"))
    ev = even.select(F.col("item_id").alias("even_id"), F.col("name"),
                     F.col("name").alias("even_name"), F.col("emitted_at").alias("even_emitted_at"))
    return odd, ev


def name_join(df: DataFrame) -> DataFrame:
    odd, even = _sides(df)
    return equi_join(odd, even, "name", "odd_id").select("odd_id", "odd_name", "even_id", "even_name")


def name_join_within(df: DataFrame, within_s: int = JOIN_BOUND_S) -> DataFrame:
    odd, even = _sides(df)
    joined = equi_join_within(odd, even, "name", "odd_emitted_at", "even_emitted_at", within_s)
    return joined.select("odd_id", "odd_name", "even_id", "even_name", "odd_emitted_at", "even_emitted_at")


def item_name_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (odd item, even item) pair with exactly equal names."""
    return name_join(items(spark, tables_dir))


def item_name_join_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name pairs emitted at most 60 seconds apart."""
    return name_join_within(items(spark, tables_dir))


def item_join_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: odd items, even items and the pairs the unbounded join makes."""
    df = items(spark, tables_dir)
    even = F.coalesce(is_even("item_id"), F.lit(False))
    counts = df.groupBy("name").agg(F.count(F.when(~even, True)).alias("odd_items"),
                                    F.count(F.when(even, True)).alias("even_items"))
    return counts.withColumn("pairs", F.col("odd_items") * F.col("even_items"))
