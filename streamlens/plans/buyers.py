"""Ranking buyers by revenue, with the share of it that the first ones bring in.

Buyers are sorted over all tasks. Ranks and running totals are then counted within each part of
the sorted table, and the parts before it are added from a summary with one row per part. So
no task sees all buyers, and buyers with equal revenue are spread over the parts as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.amounts import exact_total, sum_of_two, total_as_double
from streamlens.plans.orders import orders_table
from streamlens.session import shuffle_partitions, written


def revenue_share(orders: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per buyer: orders, revenue, rank, and the share of all revenue up to this buyer."""
    by_revenue = [F.col("total").desc(), F.col("user_id").asc()]
    buyers = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), exact_total("amt_exact").alias("total"))
    parts = parts or shuffle_partitions(orders.sparkSession)
    # Written once: a lost task could otherwise cut the parts anew.
    buyers = written(buyers.repartitionByRange(parts, *by_revenue).withColumn("part", F.spark_partition_id()), "buyers")

    within = Window.partitionBy("part").orderBy(*by_revenue)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    ranked = (buyers.withColumn("place", F.row_number().over(within))
              .withColumn("running", exact_total("total", so_far)))

    summary = buyers.groupBy("part").agg(F.count(F.lit(1)).alias("buyers"), exact_total("total").alias("sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select("part", F.coalesce(F.sum("buyers").over(earlier), F.lit(0)).alias("places_before"),
                           exact_total("sum", earlier).alias("before"), exact_total("sum", whole).alias("all"))
    # The summary has at most ``parts`` rows.
    joined = (ranked.join(F.broadcast(carry), "part")
              .withColumn("up_to", sum_of_two("running", "before"))
              .withColumn("of_all", total_as_double("all")))
    return joined.select("user_id", "orders", total_as_double("total").alias("revenue"),
                         (F.col("places_before") + F.col("place")).alias("rank"),
                         F.when(F.col("of_all") != 0, total_as_double("up_to") / F.col("of_all")).alias("running_share"))


def buyer_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All buyers by revenue, with a running share of the total."""
    return revenue_share(orders_table(spark, tables_dir))
