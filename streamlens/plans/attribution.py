"""Crediting orders to the product their buyer viewed last before them.

Views and orders of a user are put on one time line, and the latest view so far is carried
along it with the chunked scan. Each order then knows its view: no pairs of views and orders
are formed, and a buyer with very many orders is spread over the chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.timecols import US_PER_SECOND
from streamlens.operators.sequence import arrival_chunks, ordered_scan
from streamlens.plans.browse import browse_events
from streamlens.plans.orders import orders_table

# A view counts for orders placed less than this long after it.
CREDIT_S = 30 * 60


def last_views(orders: DataFrame, views: DataFrame, within_s: int = CREDIT_S, chunks: int | None = None) -> DataFrame:
    """Every order with ``view_seq`` and ``product`` of its buyer's latest view in the ``within_s`` before it.

    Of views at one time the one with the largest ``seq`` is the latest. Views without a product don't count.
    """
    view = F.struct("received_at", "seq", "product")
    seen = (views.where("product is not null")
            .select(F.col("user_name").alias("user_id"), F.col("received_at").alias("at"), F.lit(0).alias("is_order"),
                    F.col("seq").alias("id"), view.alias("view")))
    placed = orders.select("user_id", F.col("event_time").alias("at"), F.lit(1).alias("is_order"),
                           F.col("line_id").alias("id"), "amt")
    line = arrival_chunks(seen.unionByName(placed, allowMissingColumns=True), "at", chunks,
                          sample=views.select(F.col("received_at").alias("at")).unionAll(orders.select("event_time")))
    carried = ordered_scan(line, ["at", "is_order", "id"], ["user_id"], running_max=["view"]).where("is_order = 1")
    fresh = F.unix_micros("at") - F.unix_micros("max_view.received_at") < within_s * US_PER_SECOND
    return carried.select(F.col("id").alias("line_id"), "user_id", F.col("at").alias("event_time"), "amt",
                          F.when(fresh, F.col("max_view.seq")).alias("view_seq"),
                          F.when(fresh, F.col("max_view.product")).alias("product"))


def order_view_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order, with the product that its buyer viewed last in the half hour before."""
    return last_views(orders_table(spark, tables_dir), browse_events(spark, tables_dir))
