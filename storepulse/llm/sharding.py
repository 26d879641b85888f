"""Shards of nearly equal bytes in which all copies of a text stay together.

The differencing method deals out groups of equal texts.  A group that holds a
fair share of the corpus is dealt by itself; the many small ones are gathered
by their hash into cells, so the sizes to be dealt are few at any corpus size.
Texts are shuffled once, to be written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from storepulse.llm.bloom import broadcast_if_small
from storepulse.llm.differencing import differenced
from storepulse.llm.shared import stored

#: Cells for small groups.  A group is dealt by itself from an average cell's bytes on, so there are no more such groups than cells.
CELLS = 1 << 14
#: Documents that one task writes, about.
CHUNK_ROWS = 50_000


def size_of(text: Column) -> Column:
    """UTF-8 bytes of a text, and one for its end; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def group_of(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shard_map(groups: DataFrame, shards: int) -> DataFrame:
    """Where groups of equal texts (``hashed``, ``size``) go: ``item``, ``heavy`` and ``shard``.

    ``item`` is a heavy group's hash, or a cell's number where ``heavy`` is false.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    heavy = F.col("size") * CELLS >= total
    items = groups.select(F.when(heavy, F.col("hashed")).otherwise(F.pmod("hashed", F.lit(CELLS))).alias("item"), heavy.alias("heavy"), "size")
    items = items.groupBy("item", "heavy").agg(F.sum("size").alias("size")).toPandas().sort_values(["size", "item", "heavy"], ascending=False)
    items["shard"] = differenced(items["size"].to_numpy(), shards)
    return groups.sparkSession.createDataFrame(items[["item", "heavy", "shard"]], "item long, heavy boolean, shard int")


def placed(docs: DataFrame, shards: int) -> DataFrame:
    """``document`` (a row of ``docs`` as a struct), ``shard`` and ``slot``, its number in the shard, gapless from 0."""
    own, spread = group_of(F.col("text")).alias("hashed"), F.xxhash64("doc_id", "text").alias("spread")
    narrow = stored(docs.select(own, spread, size_of(F.col("text")).alias("size")), "text-sizes")
    found = shard_map(stored(narrow.groupBy("hashed").agg(F.sum("size").alias("size")), "text-groups"), shards)
    heavy = F.broadcast(found.where("heavy").select(F.col("item").alias("hashed"), F.col("shard").alias("own_shard")))
    cells = F.broadcast(found.where("not heavy").select(F.col("item").alias("cell"), F.col("shard").alias("cell_shard")))
    chunks = max(1, narrow.count() // (shards * CHUNK_ROWS))

    def dealt(rows: DataFrame, *kept: str) -> DataFrame:
        rows = rows.withColumn("cell", F.pmod("hashed", F.lit(CELLS))).join(heavy, "hashed", "left").join(cells, "cell", "left")
        return rows.select(F.coalesce("own_shard", "cell_shard").alias("shard"), F.pmod("spread", F.lit(chunks)).alias("chunk"), *kept)

    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt(narrow).groupBy("shard", "chunk").count().select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("document.doc_id")) - 1
    rows = dealt(docs.select(own, spread, F.struct("*").alias("document")), "document").withColumn("inside", inside)
    rows = rows.join(broadcast_if_small(stored(bases, "shard-chunks"), shards * chunks), ["shard", "chunk"])
    return rows.select("document", "shard", (F.col("base") + F.col("inside")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write ``docs`` to ``shards`` sub-folders of Parquet files, ``shard=0`` and so on, with nearly equal bytes of text.

    Each row keeps all its columns in the struct ``document`` and has its
    ``slot``, a number in the shard, gapless from 0.  Rows with equal texts go
    to one shard, null counting as empty, so a shard is larger than the others
    where one text's copies are.  Repeated rows have slots of their own.  With
    fewer distinct texts than shards, some sub-folders are missing; an empty
    table has none.
    """
    placed(docs, shards).write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_shards` wrote: ``document``, ``slot`` and ``shard``; ``schema`` is that of the documents."""
    fields = [StructField("document", schema), StructField("slot", LongType()), StructField("shard", IntegerType())]
    return spark.read.schema(StructType(fields)).parquet(folder)
