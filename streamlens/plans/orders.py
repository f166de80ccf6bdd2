"""Order feed jobs: ingest, sliding-window totals, top spenders, lateness audits.

The order feed delivers ``user,amount,seconds`` lines. Ingest turns them into
typed orders (one row per delivery) and a quarantine of malformed lines.
Orders are summed per buyer in 10-second windows sliding every 5 seconds;
the two largest totals of each window are the window's top spenders, shown
with the 5-second window they are reported in. Lateness audits replay the
stream job's watermark exactly, per delivery, to show which orders a given
watermark delay would drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.amounts import exact_total, total_as_double
from streamlens.functions.formatting import ranked_label
from streamlens.functions.parsing import parse_order_line
from streamlens.functions.timecols import US_PER_SECOND, arrival_key, epoch_ms, floor_seconds, hour_of, seconds_to_ts
from streamlens.operators.lateness import max_event_before
from streamlens.operators.ranking import top_n, top_n_distinct
from streamlens.operators.windows import sliding_windows
from streamlens.session import written
from streamlens.sources import load_table, one_per_delivery

WINDOW_SIZE_S = 10
WINDOW_SLIDE_S = 5
TOP_N = 2
# Watermark delay of the top spenders stream job, and the short alternative.
LONG_DELAY_S = 5000
SHORT_DELAY_S = 5

ARRIVAL_ORDER = ["received_at", "line_id"]

TOTALS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("orders", T.LongType()),
    T.StructField("time", T.LongType()),
])
RANKED_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("time", T.LongType()),
    T.StructField("label_start", T.TimestampType()),
    T.StructField("label_end", T.TimestampType()),
])

ORDER_COLUMNS = ["line_id", "received_at", "user_id", "amt", "event_seconds", "event_time"]
REJECT_COLUMNS = ["line_id", "received_at", "line", "reason"]
TOTAL_COLUMNS = ["window_start", "window_end", "user_id", "amt", "orders", "time"]
RANKED_COLUMNS = ["window_start", "window_end", "rank", "user_id", "amt", "time", "label_start", "label_end"]


# ---------------------------------------------------------------- ingest

def parse_orders(lines: DataFrame) -> DataFrame:
    """Every delivery with its parsed fields and ``reason`` (null when valid).

    ``inline`` keeps Spark from parsing a line again for every filter and column that follows.
    """
    return lines.select("line_id", "received_at", "line", F.inline(F.array(parse_order_line("line"))))


def typed_orders(parsed: DataFrame) -> DataFrame:
    """Valid deliveries as typed orders (keeps ``amt_exact`` for exact sums)."""
    return (parsed.where(F.col("reason").isNull())
                  .withColumn("event_time", seconds_to_ts("event_seconds"))
                  .select(*ORDER_COLUMNS, "amt_exact"))


def rejected_orders(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_delivery(load_table(spark, tables_dir, "order_lines"))


def orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_orders(parse_orders(deliveries(spark, tables_dir)))


def order_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders, one row per valid delivery."""
    return orders_table(spark, tables_dir).select(*ORDER_COLUMNS)


def order_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed deliveries with the first check they fail."""
    return rejected_orders(parse_orders(deliveries(spark, tables_dir)))


def write_order_ingest(spark: SparkSession, tables_dir: str, orders_out: str, rejects_out: str) -> None:
    """Ingest the feed once and write the typed orders and the quarantine.

    The parsed deliveries are persisted so the feed is read and deduplicated
    once for both outputs.
    """
    parsed = parse_orders(deliveries(spark, tables_dir)).persist()
    try:
        typed_orders(parsed).select(*ORDER_COLUMNS).write.mode("overwrite").parquet(orders_out)
        rejected_orders(parsed).write.mode("overwrite").parquet(rejects_out)
    finally:
        parsed.unpersist()


# ---------------------------------------------------------------- windows and ranking

def window_totals(pairs: DataFrame) -> DataFrame:
    """Sum (order, window) pairs per window and buyer: exact total, count, first-arrived time."""
    return (pairs.groupBy("window_start", "window_end", "user_id")
                 .agg(exact_total("amt_exact").alias("amt_exact"),
                      F.count(F.lit(1)).alias("orders"),
                      F.min_by("event_seconds", arrival_key("received_at", "line_id")).alias("time")))


def user_window_totals(orders: DataFrame, size_s: int = WINDOW_SIZE_S,
                       slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Per window and buyer: exact total, order count, first-arrived order's time."""
    return window_totals(sliding_windows(orders, "event_seconds", size_s, slide_s))


def totals_output(totals: DataFrame) -> DataFrame:
    return totals.withColumn("amt", total_as_double("amt_exact")).select(*TOTAL_COLUMNS)


def _with_labels(ranked: DataFrame, slide_s: int) -> DataFrame:
    end_us = F.unix_micros("window_end")
    return (ranked.withColumn("amt", total_as_double("amt_exact"))
                  .withColumn("rank", F.col("rank").cast("int"))
                  .withColumn("label_start", F.timestamp_micros(end_us - F.lit(slide_s * US_PER_SECOND)))
                  .withColumn("label_end", F.col("window_end"))
                  .select(*RANKED_COLUMNS))


def top_spenders(totals: DataFrame, n: int = TOP_N, ties: str = "distinct",
                 slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Top ``n`` buyers per window.

    ``ties="distinct"`` ranks distinct totals, each held by the smallest
    user_id with it; ``ties="rows"`` ranks buyers, breaking ties by user_id.
    """
    group = ["window_start", "window_end"]
    if ties == "distinct":
        ranked = top_n_distinct(totals, group, "amt_exact", n, holder=["user_id", "time"])
    elif ties == "rows":
        ranked = top_n(totals, group, [F.col("amt_exact").desc(), F.col("user_id").asc()], n)
    else:
        raise ValueError(f"ties must be 'distinct' or 'rows', not {ties!r}")
    return _with_labels(ranked, slide_s)


def sliding_user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer and sliding window: total, order count and first-arrived time."""
    return totals_output(user_window_totals(orders_table(spark, tables_dir)))


def sliding_top_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two largest distinct totals per sliding window, one buyer each."""
    return top_spenders(user_window_totals(orders_table(spark, tables_dir)), ties="distinct")


def sliding_top_two_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two top buyers per sliding window as ordinary rows (equal totals kept)."""
    return top_spenders(user_window_totals(orders_table(spark, tables_dir)), ties="rows")


def window_labels(ranked: DataFrame) -> DataFrame:
    label = ranked_label(F.col("user_id"), epoch_ms("label_start"), epoch_ms("label_end"))
    return ranked.select("window_start", "rank", label.alias("label"))


def top_two_window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of each top-two row: buyer and the 5-second report window."""
    return window_labels(sliding_top_two(spark, tables_dir))


def top_spender_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: windows in the top two, first places, best total."""
    ranked = sliding_top_two(spark, tables_dir)
    return (ranked.groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("windows"),
                       F.count(F.when(F.col("rank") == 1, True)).alias("first_places"),
                       F.max("amt").alias("best_amt")))


# ---------------------------------------------------------------- lateness

def with_watermark_before(orders: DataFrame, sample: DataFrame | None = None,
                          chunks: int | None = None) -> DataFrame:
    """Add ``max_before_ms``: largest event time (ms) over deliveries that arrived earlier."""
    ms = orders.withColumn("_event_ms", F.col("event_seconds") * F.lit(1000))
    out = max_event_before(ms, "_event_ms", "received_at", ARRIVAL_ORDER, "max_before_ms",
                           chunks=chunks, sample=sample)
    return out.drop("_event_ms")


def judged_windows(marked: DataFrame, delay_s: int) -> DataFrame:
    """The windows of deliveries from :func:`with_watermark_before`; ``late`` ones are dropped with ``delay_s``."""
    marked = marked.withColumn("watermark_ms", F.col("max_before_ms") - F.lit(delay_s * 1000))
    windows = sliding_windows(marked, "event_seconds", WINDOW_SIZE_S, WINDOW_SLIDE_S)
    return windows.withColumn("late", F.coalesce(epoch_ms("window_end") <= F.col("watermark_ms"), F.lit(False)))


def late_pairs(orders: DataFrame, delay_s: int, sample: DataFrame | None = None,
               chunks: int | None = None) -> DataFrame:
    """(delivery, window) pairs a watermark with ``delay_s`` drops."""
    return judged_windows(with_watermark_before(orders, sample, chunks), delay_s).where("late").drop("late")


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which deliveries the 5000-second watermark drops from which sliding windows."""
    raw = load_table(spark, tables_dir, "order_lines")
    orders = orders_table(spark, tables_dir)
    late = late_pairs(orders, LONG_DELAY_S, sample=raw.select("received_at"))
    return late.select("line_id", "user_id", "event_seconds", "window_start", "window_end", "watermark_ms")


def corrected_places(pairs: DataFrame) -> DataFrame:
    """Top places that change once late orders count too, from :func:`judged_windows`.

    Only windows with a late order can change, so only these are summed up: once, for both totals of a buyer.
    """
    # Few bytes beside the pairs; once written, Spark can send them to all tasks instead of moving the pairs.
    late = written(pairs.where("late").select("window_start").distinct(), "late_windows")
    touched = pairs.join(late, "window_start", "left_semi")
    totals = (touched.withColumn("on_time", F.when(~F.col("late"), F.col("amt_exact")))
              .groupBy("window_start", "user_id")
              .agg(exact_total("on_time").alias("published"), exact_total("amt_exact").alias("complete"),
                   F.count_if(~F.col("late")).alias("orders_on_time")))
    either = F.array(F.struct(F.lit(False).alias("complete"), F.col("published").alias("total")),
                     F.struct(F.lit(True).alias("complete"), F.col("complete").alias("total")))
    ranked = top_n_distinct(
        totals.select("window_start", "user_id", "orders_on_time", F.inline(either))
        .where("complete or orders_on_time > 0"),
        ["window_start", "complete"], "total", TOP_N, holder=["user_id"])
    ranked = ranked.withColumn("amt", total_as_double("total"))
    places = ranked.groupBy("window_start", "rank").agg(
        *[F.max(F.when(F.col("complete") == complete, F.col(value))).alias(f"{name}_{shown}")
          for name, complete in (("published", False), ("complete", True))
          for value, shown in (("user_id", "user"), ("amt", "amt"))])
    same = (F.col("published_user").eqNullSafe(F.col("complete_user"))
            & F.col("published_amt").eqNullSafe(F.col("complete_amt")))
    return places.where(~same)


def top_two_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published top-two place that late orders change, with who held it and who should have."""
    raw = load_table(spark, tables_dir, "order_lines")
    # Written per delivery; its windows are made again by each step that needs them.
    marked = written(with_watermark_before(orders_table(spark, tables_dir), sample=raw.select("received_at"))
                     .select("user_id", "amt_exact", "event_seconds", "max_before_ms"), "judged_orders")
    return corrected_places(judged_windows(marked, LONG_DELAY_S))


def late_under(delay_s: int) -> Column:
    """Whether a watermark with ``delay_s`` drops a delivery from at least one window.

    The earlier of a delivery's two windows ends first, so it is late exactly
    when that window is dropped.
    """
    first_end_ms = (floor_seconds("event_seconds", WINDOW_SLIDE_S)
                    + F.lit(WINDOW_SIZE_S - WINDOW_SLIDE_S)) * F.lit(1000)
    return F.coalesce(first_end_ms <= F.col("max_before_ms") - F.lit(delay_s * 1000), F.lit(False))


def late_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: deliveries, and how many a 5 s and a 5000 s delay make late."""
    raw = load_table(spark, tables_dir, "order_lines")
    marked = with_watermark_before(orders_table(spark, tables_dir), sample=raw.select("received_at"))
    return (marked.groupBy(hour_of("received_at").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("deliveries"),
                       F.count(F.when(late_under(SHORT_DELAY_S), True)).alias("late_5s"),
                       F.count(F.when(late_under(LONG_DELAY_S), True)).alias("late_5000s")))


def lateness_by_buyer(orders: DataFrame, sample: DataFrame | None = None, chunks: int | None = None) -> DataFrame:
    """Per buyer: deliveries, and how many of them the 5000-second watermark makes late."""
    return (with_watermark_before(orders, sample, chunks).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(late_under(LONG_DELAY_S)).alias("late")))


def order_lateness_by_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which buyers' devices send late: deliveries and late deliveries per buyer."""
    raw = load_table(spark, tables_dir, "order_lines")
    return lateness_by_buyer(orders_table(spark, tables_dir), sample=raw.select("received_at"))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per arrival hour: deliveries and approximate lag percentiles (seconds)."""
    orders = orders_table(spark, tables_dir)
    lag = (F.unix_micros("received_at") - F.col("event_seconds") * F.lit(US_PER_SECOND)) / F.lit(float(US_PER_SECOND))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(hour_of("received_at").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
                  .select("hour", "deliveries",
                          F.col("_q")[0].alias("lag_p50"),
                          F.col("_q")[1].alias("lag_p90"),
                          F.col("_q")[2].alias("lag_p99")))


def order_rejects_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour and reject reason: how many order deliveries were quarantined."""
    rejects = order_line_rejects(spark, tables_dir)
    return (rejects.groupBy(hour_of("received_at").alias("hour"), "reason")
                   .agg(F.count(F.lit(1)).alias("deliveries")))


def top_spenders_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of window start: sliding windows, and distinct buyers that reached their top two."""
    ranked = sliding_top_two(spark, tables_dir)
    return (ranked.groupBy(hour_of("window_start").alias("hour"))
                  .agg(F.count_distinct("window_start").alias("windows"),
                       F.count_distinct("user_id").alias("buyers")))
