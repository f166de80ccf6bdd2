"""Allow and block rules for web addresses, found through a blocked Bloom filter.

A rule is a host and the start of a path; it fits the host, all its subdomains
and every path that starts so. Each address is cut into the rule keys that
could fit it. A blocked Bloom filter of the listed keys passes the possible
hits, and an exact join with the list removes its false positives.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.bloom import with_possible_hits
from streamlens.llm.tables import corpus_table

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """The host, its ASCII capitals lowered; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule that is listed twice
    with both verdicts blocks. Of several rules that fit, the one with the
    longest host and path wins, then the one with the longer host. Without a
    rule the verdict is ``default``. Columns of the added names are replaced;
    repeated pages stay repeated. An empty rule list leaves all to the default.
    """
    rules = (rules.where("host is not null and path is not null")
             .groupBy(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"),
                      F.length("path").alias("path_length")).agg(F.max("verdict").alias("rule_verdict")))
    shape = rules.agg(F.count("*").alias("n"), F.collect_set("path_length").alias("lengths")).first()
    pages = pages.drop("rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in sorted(shape["lengths"])]).cast("array<int>")
    starts = F.filter(lengths, lambda n: n <= F.length("path"))
    # Each distinct address once; only those that may fit a rule reach the exact join.
    candidates = (pages.select("host", "path").where("host <> ''").distinct()
                  .select("host", "path", F.explode(suffixes).alias("suffix"))
                  .select("host", "path", "suffix", F.explode(starts).alias("path_length"))
                  .select("host", "path", F.length("suffix").alias("host_length"), "path_length",
                          F.concat("suffix", F.expr("substring(path, 1, path_length)")).alias("key")))
    hits = (with_possible_hits(candidates, rules.select("key"), "key", shape["n"]).where("possible")
            .join(rules, ["key", "host_length", "path_length"]))
    best = (hits.groupBy("host", "path")
            .agg(F.max(F.struct(F.length("key").alias("length"), "host_length", "key", "rule_verdict")).alias("best"))
            .select("host", "path", F.col("best.key").alias("rule"), "best.rule_verdict"))
    return (pages.join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("rule_verdict", F.lit(default))).drop("rule_verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page by the crawl's allow and block rules."""
    pages = corpus_table(spark, tables_dir, "pages", "page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
