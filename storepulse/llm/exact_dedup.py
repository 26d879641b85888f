"""Exact duplicates: a Bloom filter finds the texts that may occur more than once, and only those rows are shuffled.

The first pass over the table counts how often each bit of the filter is set
and keeps the bits set at least twice.  In the second pass, a text whose bits
are not all among them occurs once and passes straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.bloom import bits_of, block_count, block_of, may_hold, word_of
from storepulse.llm.shared import stored


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def with_repeat_flag(docs: DataFrame, *kept: Column | str) -> DataFrame:
    """The ``kept`` columns of ``docs`` with ``may_repeat``: false only where no other row has the same text.

    A filter too large to be broadcast shuffles these columns.
    """
    blocks = block_count(docs.count())
    hashed = docs.select(F.xxhash64(text_or_empty()).alias("hashed"))
    bits = hashed.select(block_of(F.col("hashed"), blocks).alias("block"), F.explode(bits_of(F.col("hashed"))).alias("bit"))
    repeated = bits.groupBy("block", "bit").count().where("count > 1")
    words = repeated.groupBy("block").agg(F.bit_or(word_of(F.array("bit"))).alias("word"))
    flagged = docs.select(*kept, F.xxhash64(text_or_empty()).alias("hashed"))
    return may_hold(flagged, "hashed", stored(words, "repeated-bits"), blocks, "may_repeat").drop("hashed")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its ``doc_id``, the group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical; null counts as empty.  The
    largest ``doc_id`` of a group stays, so rows that repeat a document with
    its id are all marked as kept.  A row without an id is never kept beside
    one that has an id.  Other columns are not read.
    """
    rows = with_repeat_flag(docs, "doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    alone = rows.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    repeats = rows.where("may_repeat").drop("may_repeat")
    groups = stored(repeats.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    grouped = repeats.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the largest ``doc_id``, with all its columns.

    Of rows with equal text and id, any one stays.  Only rows whose text may
    be repeated are shuffled, combined before they are sent.
    """
    rows = with_repeat_flag(docs.select(F.struct("*").alias("row"), "doc_id", "text"), "row", "doc_id", "text")
    alone = rows.where(~F.col("may_repeat")).select("row.*")
    repeats = rows.where("may_repeat").groupBy(F.sha2(text_or_empty(), 256)).agg(F.max_by("row", F.struct("doc_id")).alias("row"))
    return alone.unionByName(repeats.select("row.*"))
