"""Store-day pick rates kept current as picking rows arrive.

Each micro-batch is stored as it came (one folder per batch id, replaced if
the batch is replayed after a restart), then every store-day the batch
touched is recomputed from all stored rows of those days and the day
partitions of the result are replaced.  Late rows therefore revise earlier
days, and a replayed batch can neither lose nor double-count a row.  Work per
batch grows with the days it touches, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from storepulse.operators.picking import pick_rate_store
from storepulse.sources.schemas import PICKING


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def store_batch(batch: DataFrame, batch_id: int, facts_path: str) -> DataFrame:
    """Keep one micro-batch of raw rows by day and batch id; a replay of the batch replaces exactly its folders."""
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("date", "batch_id").parquet(facts_path)
    return batch


def touched_days(batch: DataFrame, day_col: str = "date") -> list:
    """The distinct days of one micro-batch: a handful (a day and its late stragglers), used to prune the store."""
    return [r[0] for r in batch.select(day_col).distinct().collect()]


def recompute_days(spark: SparkSession, facts_path: str, stores: DataFrame, days: list) -> DataFrame:
    """Pick rates of the given days from every stored row of those days."""
    schema = StructType(list(PICKING.fields) + [StructField("batch_id", LongType())])
    facts = spark.read.schema(schema).parquet(facts_path).where(F.col("date").isin(days))
    return pick_rate_store(facts.drop("batch_id"), stores)


def pick_rate_batch(spark: SparkSession, stores: DataFrame, facts_path: str, result_path: str):
    """The ``foreachBatch`` function: store the batch, recompute its days, replace their partitions."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store_batch(batch, batch_id, facts_path)
        days = touched_days(batch)
        batch.unpersist()
        if days:
            _replace_partitions(recompute_days(spark, facts_path, stores, days), result_path, "day")

    return run


def start_pick_rate_stream(
    picking_stream: DataFrame,
    stores: DataFrame,
    facts_path: str,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; the result table at ``result_path`` holds one row per country, day and store."""
    spark = picking_stream.sparkSession
    writer = picking_stream.writeStream.foreachBatch(pick_rate_batch(spark, stores, facts_path, result_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
