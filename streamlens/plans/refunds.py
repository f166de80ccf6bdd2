"""Finding the sale that each refund pays back.

Sales and refunds of one buyer and one amount are like opening and closing brackets: a refund pays
back the latest sale that is still open. Count up at every sale and down at every refund. A refund
that leaves a level belongs to the sale that last rose to it, and the step before it between these
two levels is that sale, or there is none. So two chunked scans find all matches, no pairs of sales and refunds
are formed, and a buyer with very many orders is spread over the chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.parsing import comma_pieces
from streamlens.functions.timecols import seconds_to_ts
from streamlens.operators.sequence import arrival_chunks, ordered_scan
from streamlens.plans.orders import deliveries, parse_orders
from streamlens.session import written

TIME_ORDER = ["event_time", "line_id"]


def plain_size(amount: Column) -> Column:
    """An amount without its sign and needless zeros: equal texts are equal sizes, of any length; zero is empty."""
    digits = F.regexp_replace(amount, r"^-?0*", "")
    return F.when(digits.contains("."), F.regexp_replace(digits, r"\.?0*\z", "")).otherwise(digits)


def payments(parsed: DataFrame) -> DataFrame:
    """Sales and refunds among parsed order lines, with the ``size`` of their amount and a ``step`` of 1 or -1."""
    amount = F.get(comma_pieces("line"), 1)
    return (parsed.where("reason is null")
            .select("line_id", "user_id", seconds_to_ts("event_seconds").alias("event_time"), "amt",
                    plain_size(amount).alias("size"), F.when(amount.startswith("-"), -1).otherwise(1).alias("step"))
            .where("size <> ''"))


def match_refunds(paid: DataFrame, chunks: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Every refund in ``paid`` (see :func:`payments`) with the sale that it pays back, or nulls."""
    chunked = arrival_chunks(paid, "event_time", chunks, sample)
    counted = ordered_scan(chunked, TIME_ORDER, ["user_id", "size"], running_sum=["step"])
    # The upper of the two levels that a step lies between.
    stepped = counted.withColumn("level", F.col("sum_step") + F.when(F.col("step") < 0, 1).otherwise(0)).drop("sum_step")
    before = ordered_scan(stepped, TIME_ORDER, ["user_id", "size", "level"], lags=["line_id", "event_time"])
    return before.where("step < 0").select("line_id", "user_id", "event_time", "amt",
                                           F.col("prev_line_id").alias("sale_line_id"),
                                           F.col("prev_event_time").alias("sale_time"))


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund with the sale that it pays back; both sale columns are null if there is none."""
    paid = written(payments(parse_orders(deliveries(spark, tables_dir))), "payments")
    return match_refunds(paid, sample=paid.select("event_time"))
