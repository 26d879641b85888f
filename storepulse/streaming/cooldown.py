"""The 48-hour alert cooldown over a stream of candidates.

A candidate that arrives late can change which later ones of its key are
emitted, so no decision is final while rows may still come.  What came before
it stays as it is, though.  A micro-batch therefore replays each key that it
touches from the batch's first candidate of that key on, starting from the
candidate emitted last before it, and logs what has changed: candidates that
are emitted from now on, and earlier ones that no longer are.

Candidates and changes are stored by the week they were drafted in.  A batch
reads no week before its own first candidate's but those within the cooldown, so
its work doesn't grow with the stored history while rows come about in order;
a late row costs the weeks since.  The result equals the batch replay whatever
the arrival order.  A restarted query finds the stored tables again, and a
batch that is run again replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse import config
from storepulse.operators.alerts import MICROS_PER_HOUR, cooldown_replay
from storepulse.plans.branches import stored

CANDIDATE = "id long, row_key string, tier int, drafted_at timestamp"
STORED = f"{CANDIDATE}, batch_id long, drafted_week int"
CHANGES = f"{CANDIDATE}, emitted boolean, batch_id long, drafted_week int"
COLUMNS = ["id", "row_key", "tier", "drafted_at"]
MICROS_PER_WEEK = 7 * 24 * MICROS_PER_HOUR


def _write_weeks(rows: DataFrame, path: str, batch_id: int) -> None:
    week = F.floor(F.unix_micros("drafted_at") / MICROS_PER_WEEK).cast("int")
    # A week has one file a batch.
    rows.withColumn("drafted_week", week).repartition("drafted_week").write.mode("overwrite").partitionBy("drafted_week").parquet(f"{path}/batch_id={batch_id}")


def _newest(changes: DataFrame) -> DataFrame:
    """The candidates whose newest change says that they are emitted."""
    newest = changes.groupBy("id").agg(F.max_by(F.struct(*COLUMNS, "emitted"), "batch_id").alias("row"))
    return newest.select("row.*").where("emitted").drop("emitted")


def stored_since(spark: SparkSession, path: str, schema: str, micros: int) -> DataFrame:
    """Rows of a stored table from the week of ``micros`` on; earlier weeks' files are not read."""
    return spark.read.schema(schema).parquet(path).where(F.col("drafted_week") >= micros // MICROS_PER_WEEK)


def cooldown_batch(spark: SparkSession, candidates_path: str, changes_path: str, hours: float = config.COOLDOWN_HOURS):
    """The ``foreachBatch`` function: store the batch, replay what follows it in the keys that it touches, and log the changes."""
    wait = int(hours * MICROS_PER_HOUR)

    def run(batch: DataFrame, batch_id: int) -> None:
        usable = batch.select(*COLUMNS).where("row_key is not null and drafted_at is not null")
        _write_weeks(usable, candidates_path, batch_id)
        arrived = spark.read.schema(STORED).parquet(candidates_path).where(F.col("batch_id") == batch_id)
        touched = stored(arrived.groupBy("row_key").agg(F.min("drafted_at").alias("since")), "touched-keys")
        first = touched.agg(F.min(F.unix_micros("since"))).first()[0]
        if first is None:
            _write_weeks(usable.withColumn("emitted", F.lit(True)), changes_path, batch_id)
            return
        follows = F.col("drafted_at") >= F.col("since")
        rows = stored_since(spark, candidates_path, STORED, first).where(F.col("batch_id") <= batch_id)
        rows = rows.join(touched, "row_key").where(follows).select(*COLUMNS)
        if batch_id == 0:
            before = spark.createDataFrame([], f"{CANDIDATE}, since timestamp")
        else:
            changes = stored_since(spark, changes_path, CHANGES, first - wait).where(F.col("batch_id") < batch_id)
            before = stored(_newest(changes.join(touched.select("row_key"), "row_key", "left_semi")).join(touched, "row_key"), "emitted-before")
        # Of what was emitted before the batch's first candidate, only the last can suppress one.
        last = before.where(~follows).groupBy("row_key").agg(F.max_by(F.struct(*COLUMNS), F.struct("drafted_at", "id")).alias("row")).select("row.*")
        replayed = cooldown_replay(stored(rows.unionByName(last), "replayed-candidates"), hours)
        replayed = stored(replayed.join(touched, "row_key").where(follows).select(*COLUMNS), "replayed")
        standing = before.where(follows).select(*COLUMNS)
        added = replayed.join(standing, "id", "left_anti").withColumn("emitted", F.lit(True))
        revoked = standing.join(replayed, "id", "left_anti").withColumn("emitted", F.lit(False))
        _write_weeks(added.unionByName(revoked), changes_path, batch_id)

    return run


def emitted_candidates(spark: SparkSession, changes_path: str) -> DataFrame:
    """The emitted candidates as of the last finished batch."""
    return _newest(spark.read.schema(CHANGES).parquet(changes_path))


def start_cooldown_stream(
    candidates: DataFrame,
    candidates_path: str,
    changes_path: str,
    checkpoint: str,
    hours: float = config.COOLDOWN_HOURS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the cooldown over a stream of (id, row_key, tier, drafted_at); read it with :func:`emitted_candidates`."""
    run = cooldown_batch(candidates.sparkSession, candidates_path, changes_path, hours)
    writer = candidates.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
