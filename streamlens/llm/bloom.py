"""A blocked Bloom filter as DataFrame expressions, to spare rows a shuffle.

Each key sets a few bits in the 64-bit word of one block. The words are
broadcast: at most ``MAX_BLOCKS`` rows of 16 bytes, however many keys there are.
More keys share blocks, so more rows pass that are not listed; none that is
listed is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 20
BITS_PER_KEY = 4


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits that a key sets in the word of its block."""
    second = F.xxhash64(key, F.lit("bits"))
    word = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def with_possible_hits(rows: DataFrame, keys: DataFrame, key: str, listed: int) -> DataFrame:
    """Add ``possible``: true for every row whose ``key`` is among ``keys``, and for a few others.

    Both tables have the column ``key``, of the same type. ``listed`` is about the number of keys.
    """
    blocks = min(MAX_BLOCKS, max(1, listed // KEYS_PER_BLOCK))
    words = keys.groupBy(_block(F.col(key), blocks).alias("_block")).agg(F.bit_or(_bits(F.col(key))).alias("_word"))
    bits = _bits(F.col(key))
    return (rows.withColumn("_block", _block(F.col(key), blocks)).join(F.broadcast(words), "_block", "left")
            .withColumn("possible", F.coalesce(F.col("_word").bitwiseAND(bits) == bits, F.lit(False)))
            .drop("_block", "_word"))
