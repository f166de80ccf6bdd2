"""Word count jobs over the text line feed.

Tokens are the pieces of a line split at single spaces (empty pieces kept).
Counting is ``explode`` then ``groupBy(word).count()``: the partial aggregate
runs before the shuffle, so a very frequent word is combined in every map
task and only one row per word and task crosses the network.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.text import tokens, word
from streamlens.functions.timecols import hour_of
from streamlens.operators.ranking import top_n
from streamlens.operators.windows import tumbling_window_ts
from streamlens.sources import load_table, one_per_delivery

ARRIVAL_WINDOW_S = 30
TOP_WORDS = 2
KEYWORDS = 10
NO_TEXT = "no_text"

# The declared record type of a word count: word and a 64-bit frequency.
WORD_COUNT = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("frequency", T.LongType()),
])


def text_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per text delivery with a non-null line."""
    lines = one_per_delivery(load_table(spark, tables_dir, "text_lines"))
    return lines.where(F.col("line").isNotNull())


def write_text_ingest(spark: SparkSession, tables_dir: str, texts_out: str, rejects_out: str) -> None:
    """Write one row per text delivery, and set deliveries without a line aside."""
    lines = one_per_delivery(load_table(spark, tables_dir, "text_lines")).persist()
    try:
        lines.where("line is not null").write.mode("overwrite").parquet(texts_out)
        (lines.where("line is null").withColumn("reason", F.lit(NO_TEXT))
              .write.mode("overwrite").parquet(rejects_out))
    finally:
        lines.unpersist()


def line_tokens_of(lines: DataFrame) -> DataFrame:
    """line_id, 1-based position and token of every token."""
    exploded = lines.select("line_id", F.posexplode(tokens("line")).alias("pos", "token"))
    return exploded.select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "token")


def word_pairs(lines: DataFrame, lowercase: bool = False) -> DataFrame:
    """(word, 1) for every token."""
    exploded = lines.select(F.explode(tokens("line")).alias("token"))
    return exploded.select(word(F.col("token"), lowercase).alias("word"),
                           F.lit(1).cast("bigint").alias("frequency"))


def count_words(lines: DataFrame, lowercase: bool) -> DataFrame:
    pairs = word_pairs(lines, lowercase)
    return pairs.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its position."""
    return line_tokens_of(text_deliveries(spark, tables_dir))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word count over all lines."""
    return count_words(text_deliveries(spark, tables_dir), lowercase=True)


def word_count_sql(spark: SparkSession, lines: DataFrame, view: str | None = None) -> DataFrame:
    """Case-kept word count as a SQL grouped sum over a named view of (word, frequency).

    The view gets a name of its own per call unless one is given, so runs
    sharing a session never read each other's view.
    """
    view = view or f"word_pairs_{uuid.uuid4().hex[:8]}"
    word_pairs(lines, lowercase=False).createOrReplaceTempView(view)
    counted = spark.sql(f"SELECT word, SUM(frequency) AS frequency FROM {view} GROUP BY word")
    return counted.to(WORD_COUNT)


def word_count_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-kept word count, aggregated in SQL and returned in the declared record type."""
    return word_count_sql(spark, text_deliveries(spark, tables_dir))


def write_word_counts(counts: DataFrame, out: str) -> None:
    counts.write.mode("overwrite").parquet(out)


def arrival_window_counts(lines: DataFrame, size_s: int = ARRIVAL_WINDOW_S) -> DataFrame:
    """Case-kept word count per tumbling window of arrival time."""
    start, end = tumbling_window_ts("received_at", size_s)
    exploded = lines.select(start.alias("window_start"), end.alias("window_end"),
                            F.explode(tokens("line")).alias("word"))
    return (exploded.groupBy("window_start", "window_end", "word")
                    .agg(F.count(F.lit(1)).alias("frequency")))


def arrival_window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count per 30-second tumbling window of arrival time, case kept."""
    return arrival_window_counts(text_deliveries(spark, tables_dir))


def window_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two most frequent words of each 30-second arrival window."""
    counts = arrival_window_word_count(spark, tables_dir)
    ranked = top_n(counts, ["window_start", "window_end"],
                   [F.col("frequency").desc(), F.col("word").asc()], TOP_WORDS)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "word", "frequency")


def keywords(counts: DataFrame, group: str, n: int = KEYWORDS) -> DataFrame:
    """The words that most set each group apart from all others together.

    ``counts`` has ``group``, ``word`` and ``frequency``, one row per group and word. A word's score is the
    log-likelihood ratio of its frequency in the group and elsewhere; only words that are more frequent in
    the group, by share, are ranked. Equal scores go by word.
    """
    words = counts.groupBy("word").agg(F.sum("frequency").alias("_everywhere"))
    # One row per group, so the sum over all groups is small.
    sizes = counts.groupBy(group).agg(F.sum("frequency").alias("_size"))
    sizes = sizes.withColumn("_all", F.sum("_size").over(Window.partitionBy()))
    wide = {name: F.col(column).cast("decimal(19,0)") for name, column in
            (("a", "frequency"), ("c", "_size"), ("b", "_rest"), ("d", "_others"))}
    both = (counts.join(words, "word").join(sizes, group)
            .withColumn("_rest", F.col("_everywhere") - F.col("frequency"))
            .withColumn("_others", F.col("_all") - F.col("_size"))
            .where(wide["a"] * wide["d"] > wide["b"] * wide["c"]))
    a, b, c, d = (F.col(x).cast("double") for x in ("frequency", "_rest", "_size", "_others"))
    here, elsewhere = c * (a + b) / (c + d), d * (a + b) / (c + d)
    score = 2 * (a * F.ln(a / here) + F.when(b == 0, 0.0).otherwise(b * F.ln(b / elsewhere)))
    ranked = top_n(both.withColumn("score", score), [group], [F.col("score").desc(), F.col("word").asc()], n)
    return ranked.select(group, F.col("rank").cast("int"), "word", "frequency", "score")


def hourly_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each hour's text apart from all other hours."""
    lines = text_deliveries(spark, tables_dir).select(hour_of("received_at").alias("hour"),
                                                      F.explode(tokens("line")).alias("token"))
    counts = (lines.where("token <> ''").groupBy("hour", word(F.col("token"), lowercase=True).alias("word"))
              .agg(F.count(F.lit(1)).alias("frequency")))
    return keywords(counts, "hour")
