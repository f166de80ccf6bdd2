"""Browse event jobs: two consecutive views of the hat product.

The alert fires when two adjacent events are both views of the hat product
(exact text, no trimming). Unkeyed, adjacency is over all users' events in
arrival order, so two different users can form a match; per user, each
user's own sequence is used and other users' events in between do not break
it. Adjacency comes from the chunked arrival scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.formatting import HAT, alert_text
from streamlens.functions.timecols import US_PER_SECOND
from streamlens.operators.patterns import match_next, with_previous
from streamlens.operators.sequence import arrival_chunks, ordered_scan
from streamlens.session import written
from streamlens.sources import load_table

ARRIVAL_ORDER = ["received_at", "seq"]
# A view this long after the user's previous one starts a new visit.
VISIT_GAP_S = 30 * 60
# Pairs of products of a visit are made in blocks of about this many products.
BLOCK_PRODUCTS = 256


def browse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "browse_events")


def _is_hat(get):
    return get("product") == F.lit(HAT)


def hat_matches(events: DataFrame, per_user: bool, chunks: int | None = None,
                sample: DataFrame | None = None) -> DataFrame:
    """Matches of two adjacent hat views, with the alert text of the second event."""
    partition = ["user_name"] if per_user else []
    carry = ["seq", "product"]
    matches = match_next(events, "received_at", ARRIVAL_ORDER, carry, _is_hat, _is_hat,
                         partition_by=partition, chunks=chunks, sample=sample)
    out = matches.select(F.col("prev_seq").alias("first_seq"), F.col("seq").alias("second_seq"),
                         "user_name", "n", alert_text(F.col("user_name"), F.col("n")).alias("alert"))
    if per_user:
        return out.select("user_name", "first_seq", "second_seq", "n", "alert")
    return out


def hat_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent hat views over all users together."""
    events = browse_events(spark, tables_dir)
    return hat_matches(events, per_user=False, sample=events.select("received_at"))


def hat_pairs_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive hat views within each user's own sequence."""
    events = browse_events(spark, tables_dir)
    return hat_matches(events, per_user=True, sample=events.select("received_at"))


def hat_pair_counts_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: number of hat matches and their first and last second_seq."""
    matches = hat_pairs_by_user(spark, tables_dir)
    return (matches.groupBy("user_name")
                   .agg(F.count(F.lit(1)).alias("matches"),
                        F.min("second_seq").alias("first_match_seq"),
                        F.max("second_seq").alias("last_match_seq")))


def repeat_view_pairs_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: consecutive same-product view pairs in users' sequences, and users with one."""
    events = browse_events(spark, tables_dir)
    scanned = with_previous(events, "received_at", ARRIVAL_ORDER, ["product"], ["user_name"],
                            sample=events.select("received_at"))
    pairs = scanned.where(F.col("has_prev") & (F.col("product") == F.col("prev_product")))
    per_user = pairs.groupBy("product", "user_name").agg(F.count(F.lit(1)).alias("_pairs"))
    return per_user.groupBy("product").agg(F.sum("_pairs").alias("pairs"),
                                           F.count(F.lit(1)).alias("users"))


def visit_products(events: DataFrame, gap_s: int = VISIT_GAP_S, chunks: int | None = None,
                   sample: DataFrame | None = None) -> DataFrame:
    """How often each visit viewed each product (``seen``), and when ``last``.

    Each user's views are cut into visits at gaps of ``gap_s`` seconds or more. A visit is known by its
    ``user``, a struct, and ``visit_start``. Users without a name form one sequence.
    """
    # As a struct, a missing name equals another missing name when rows are joined.
    named = events.select(F.struct("user_name").alias("user"), "received_at", "seq", "product")
    seen = ordered_scan(arrival_chunks(named, "received_at", chunks, sample), ARRIVAL_ORDER, ["user"],
                        lags=["received_at"])
    gap_us = F.unix_micros("received_at") - F.unix_micros("prev_received_at")
    starts = seen.withColumn("start", F.when(~F.col("has_prev") | (gap_us >= gap_s * US_PER_SECOND),
                                             F.col("received_at")))
    placed = ordered_scan(starts, ARRIVAL_ORDER, ["user"], running_max=["start"])
    return (placed.groupBy("user", F.col("max_start").alias("visit_start"), "product")
                  .agg(F.count(F.lit(1)).alias("seen"), F.max("received_at").alias("last")))


def visits(events: DataFrame, gap_s: int = VISIT_GAP_S, chunks: int | None = None,
           sample: DataFrame | None = None) -> DataFrame:
    """Each user's visits: how long they last, and how often they return to one product.

    Views are counted per visit and product first, so a long visit is never
    gathered in one task.
    """
    named_views = F.when(F.col("product").isNotNull(), F.col("seen"))
    return (visit_products(events, gap_s, chunks, sample).groupBy("user", "visit_start")
                      .agg(F.max("last").alias("visit_end"),
                           F.sum("seen").alias("views"),
                           F.count("product").alias("products"),
                           F.coalesce(F.sum(F.when(F.col("product") == HAT, F.col("seen"))), F.lit(0)).alias("hat_views"),
                           F.coalesce(F.max(named_views), F.lit(0)).alias("most_views"))
                      .select("user.user_name", "visit_start", "visit_end", "views", "products", "hat_views",
                              "most_views"))


def browse_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and visit: how long it lasts, and how often it returns to one product."""
    events = browse_events(spark, tables_dir)
    return visits(events, sample=events.select("received_at"))


def viewed_together(seen: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For every two products that a visit viewed: how many visits viewed both, each, and the lift over chance.

    ``seen`` has one row per visit and product, as made by :func:`visit_products`. The products of a long
    visit are dealt into blocks, and each two blocks are paired by themselves, so its pairs are made in many tasks.
    """
    visit = ["user", "visit_start"]
    products = seen.where("product is not null").select(*visit, "product")
    total = seen.select(*visit).distinct().count()
    held = products.groupBy("product").agg(F.count(F.lit(1)).alias("held"))

    blocks = products.groupBy(*visit).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).alias("blocks"))
    dealt = products.join(blocks, visit).withColumn("own", F.pmod(F.xxhash64("product"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    a = dealt.select(*visit, F.col("product").alias("product_a"), F.col("own").alias("i"), others.alias("j"))
    b = dealt.select(*visit, F.col("product").alias("product_b"), F.col("own").alias("j"), others.alias("i"))
    pairs = (a.join(b, [*visit, "i", "j"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("visits")))
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{side}"), F.col("held").alias(f"visits_{side}")),
                           f"product_{side}")
    lift = F.col("visits") * F.lit(float(total)) / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return pairs.select("product_a", "product_b", "visits", "visits_a", "visits_b", lift.alias("lift"))


def products_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two products, how many visits viewed both and how far that exceeds chance."""
    events = browse_events(spark, tables_dir)
    return viewed_together(written(visit_products(events, sample=events.select("received_at")), "visit_products"))
