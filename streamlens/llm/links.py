"""From shared keys to candidate pairs, and from verified pairs to classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import stored

SMALL_BUCKET = 8


def shared_buckets(members: DataFrame, hot: bool = False) -> DataFrame:
    """Members of buckets that hold more than one, with the ``size`` of their bucket.

    With ``hot``, sizes are written first. Spark can then split a bucket that holds a large share of all
    members over many tasks, which it cannot do while it still counts.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return stored(members.join(stored(sizes, "sizes") if hot else sizes, "bucket"), "buckets")


def all_pairs(shared: DataFrame) -> DataFrame:
    """Every pair ``a`` - ``b`` within each bucket; only for buckets of a few members."""
    return (shared.groupBy("bucket").agg(F.collect_list("member").alias("all"))
            .select("bucket", F.explode("all").alias("a"), "all")
            .select("bucket", "a", F.explode("all").alias("b"), F.lit(None).cast("long").alias("leader_id"))
            .where("a.id < b.id"))


def pairs_with_leaders(shared: DataFrame, leaders: DataFrame) -> DataFrame:
    """Each member paired with the ``leader`` of its ``bucket``; ``a`` has the smaller id."""
    led = shared.join(leaders, "bucket").where("member.id <> leader.id")
    first = F.col("member.id") < F.col("leader.id")
    return led.select("bucket", F.when(first, F.col("member")).otherwise(F.col("leader")).alias("a"),
                      F.when(first, F.col("leader")).otherwise(F.col("member")).alias("b"),
                      F.col("leader.id").alias("leader_id"))


def candidate_pairs(members: DataFrame, small: int = SMALL_BUCKET, finer: str | None = None) -> DataFrame:
    """``bucket``, ``a``, ``b`` and ``leader_id`` for pairs of members that share a bucket, in number linear in the members.

    ``members`` has ``bucket`` and ``member``, a struct that begins with a long ``id``.
    In buckets of up to ``small`` members all pairs are made. In a larger one each
    member is paired with its leader: the one that meets the most others over
    all buckets. In a group of copies of one text that is the original, which all
    copies resemble, even if they differ more from each other. ``leader_id`` tells which of the two it is.

    ``finer`` names a field of ``member``, a second key. Large buckets are then also
    divided by it, and the parts paired in the same way, with leaders drawn by
    hash. So copies of copies meet, even if they no longer resemble the original.
    """
    shared = shared_buckets(members, hot=finer is not None)
    many = shared.where(F.col("size") > small)
    met = many.groupBy(F.col("member.id").alias("id")).agg(F.sum("size").alias("met"))
    # Ties are broken by a hash, as a fraction below one.
    rank = F.col("met") + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 21)
    leaders = (many.withColumn("id", F.col("member.id")).join(met, "id")
               .groupBy("bucket").agg(F.max_by("member", rank).alias("leader")))
    if finer is None:
        return all_pairs(shared.where(F.col("size") <= small)).unionAll(pairs_with_leaders(many, leaders))

    parts = shared_buckets(many.select(F.xxhash64("bucket", f"member.{finer}").alias("bucket"), "member"), hot=True)
    drawn = (parts.where(F.col("size") > small).groupBy("bucket")
             .agg(F.max_by("member", F.xxhash64("bucket", "member.id")).alias("leader")))
    few = shared.drop("size").where(shared["size"] <= small).unionAll(parts.drop("size").where(parts["size"] <= small))
    return (all_pairs(few).unionAll(pairs_with_leaders(many, stored(leaders, "leaders")))
            .unionAll(pairs_with_leaders(parts.where(F.col("size") > small), stored(drawn, "leaders"))))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in links ``a`` - ``b``.

    Each round hangs all neighbours of a node below their smallest one, first the
    larger neighbours, then the smaller. The number of rounds grows with the
    logarithm of the longest path. No node's neighbours are ever gathered.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionAll(least.select("a", F.col("least").alias("b"))))
        links = stored(smaller.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
