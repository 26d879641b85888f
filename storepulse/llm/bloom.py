"""Blocked Bloom filters as tables: one 64-bit word of bits per block, built and tested with column functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ITEM = 16
#: Tables of one or two numbers a row, such as filters, are broadcast up to this many rows (about 100 MB in memory).
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(rows: DataFrame, most: int | None = None) -> DataFrame:
    """Mark a narrow table for broadcast if it has few rows; otherwise Spark joins it by shuffle.

    ``most`` bounds the number of rows where that is known without counting.
    """
    return F.broadcast(rows) if (rows.count() if most is None else most) <= BROADCAST_ROWS else rows


def block_count(items: int) -> int:
    """Blocks of 64 bits for ``items`` items at ``BITS_PER_ITEM`` bits each."""
    return max(1, items * BITS_PER_ITEM // 64)


def block_of(hashed: Column, blocks: int) -> Column:
    return F.pmod(hashed, F.lit(blocks))


def bits_of(hashed: Column) -> Column:
    """Two different bit numbers from 0 to 63, from the hash's upper part."""
    first = F.shiftrightunsigned(hashed, 40).bitwiseAND(F.lit(63))
    step = F.pmod(F.shiftrightunsigned(hashed, 46), F.lit(63)) + 1
    return F.array(first, F.pmod(first + step, F.lit(64)))


def word_of(bits: Column) -> Column:
    """The word in which just these bits are set."""
    return F.aggregate(bits, F.lit(0).cast("long"), lambda word, bit: word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))))


def may_hold(rows: DataFrame, hashed: str, words: DataFrame, blocks: int, name: str) -> DataFrame:
    """Add ``name``: whether the filter ``words`` (``block``, ``word``) may hold the row's hash; false for a null hash."""
    mask = word_of(bits_of(F.col(hashed)))
    found = F.coalesce(F.col("word").bitwiseAND(mask) == mask, F.lit(False))
    return rows.withColumn("block", block_of(F.col(hashed), blocks)).join(broadcast_if_small(words, blocks), "block", "left").withColumn(name, found).drop("block", "word")
