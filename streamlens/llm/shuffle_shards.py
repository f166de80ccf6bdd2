"""Uniform shuffle of a corpus into shards whose sizes are exact.

How many rows of each partition go to each shard is drawn first, from the law
that a uniform shuffle would follow (multivariate hypergeometric). Each
partition is then permuted by itself and cut at these counts, the parts are
exchanged, and each shard is permuted again. No global sort is needed, and no
shard differs from another by more than one row.

Rows are handled by DataFrame expressions alone; the driver draws the counts.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tables import corpus_table, stored

SHARDS = 24
ROWS_PER_BLOCK = 100_000


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def draw_hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken from ``good + bad`` without return, are good.

    Inverts the distribution outwards from its mode, so a draw takes about as
    many steps as the standard deviation, for totals of any size.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    chance = math.exp(_log_choose(good, mode) + _log_choose(bad, drawn - mode) - _log_choose(good + bad, drawn))
    left, below, above, up, down = rng.random() - chance, mode, mode, chance, chance
    while left > 0 and (below > low or above < high):
        if above < high:
            up *= (good - above) * (drawn - above) / ((above + 1) * (bad - drawn + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (bad - drawn + below) / ((good - below + 1) * (drawn - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
        if up < 1e-300 and down < 1e-300:
            break
    return mode


def communication_matrix(part_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, as a uniform shuffle would send them."""
    rng = random.Random(seed)
    free = list(shard_sizes)
    matrix = []
    for size in part_sizes:
        rest, row = sum(free), []
        for i, room in enumerate(free):
            taken = draw_hypergeometric(rng, room, rest - room, size) if size and rest else 0
            row.append(taken)
            free[i] -= taken
            rest -= room
            size -= taken
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 17,
                        rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps) to every row.

    Shard sizes differ by one row at most. Nulls and repeated rows are dealt like
    any other row; an empty table stays empty. ``shard`` and ``slot`` columns are
    replaced. A shard is ordered in blocks of about ``rows_per_block`` rows, so
    it never has to fit into one task. Give narrow rows (keys, not texts): they
    are written once to the shared folder, which fixes the partitions.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    order = F.xxhash64(F.lit(seed), *columns)
    local = (rows.sortWithinPartitions(order, *columns).withColumn("_at", F.monotonically_increasing_id())
             .withColumns({"_part": F.shiftright("_at", 33), "_place": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))}))
    local = stored(local.drop("_at"), "shuffle")

    parts = local.groupBy("_part").count().orderBy("_part").collect()  # one row per partition
    total = sum(p["count"] for p in parts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([p["count"] for p in parts], sizes, seed)
    ends = [(p["_part"], [sum(row[:i + 1]) for i in range(shards)]) for p, row in zip(parts, matrix)]
    cuts = local.sparkSession.createDataFrame(ends, "_part long, _ends array<long>")

    # One array of shard bounds for each partition of the input.
    dealt = local.join(F.broadcast(cuts), "_part").select(
        *columns, F.size(F.filter("_ends", lambda end: end <= F.col("_place"))).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "_part", "_place").alias("_order"), "_part", "_place")

    blocks = max(1, math.ceil(total / shards / rows_per_block))
    dealt = dealt.withColumn("_block", F.pmod(F.shiftright("_order", 20), F.lit(blocks)).cast("int"))
    starts, shard, start = [], None, 0
    for cell in dealt.groupBy("shard", "_block").count().orderBy("shard", "_block").collect():
        start = start if cell["shard"] == shard else 0
        shard = cell["shard"]
        starts.append((shard, cell["_block"], start))
        start += cell["count"]
    # One row for about every ``rows_per_block`` rows of the input.
    offsets = F.broadcast(local.sparkSession.createDataFrame(starts, "shard int, _block int, _start long"))
    in_block = F.expr("row_number() over (partition by shard, _block order by _order, _part, _place) - 1")
    slots = (dealt.withColumn("slot", in_block).join(offsets, ["shard", "_block"])
             .withColumn("slot", F.col("slot") + F.col("_start")))
    return slots.select(*columns, "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents at random into training shards of equal row counts."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    keys = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(keys).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
