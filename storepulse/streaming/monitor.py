"""The pick-rate monitor on a stream of picking rows.

The monitor runs once for every night on which rows arrived, however many
nights a micro-batch brings.  A night's run sees what had arrived by its
midnight: it grades today (the newest day with rates so far) and yesterday
where the night's rows touched them, against the cuts as they stood then.
Late rows thus revise both days, and older ones are left alone.

Each micro-batch is stored as it came.  Its nights are then graded in one
plan over the stored rows of the days that they look back on, and their
alerts pass the 48-hour cooldown together.  A night that is graded again,
because a batch is replayed or brings more of its rows, replaces its alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from storepulse.functions.columns import utc_day
from storepulse.operators import alerts as al
from storepulse.operators import tiering as tr
from storepulse.operators.arrivals import cuts_as_of, rate_versions
from storepulse.plans.branches import stored
from storepulse.plans.monitors import MONITORS, alert_records
from storepulse.plans.sweep import read_if_there
from storepulse.sources.schemas import ALERT_LEDGER, PICKING
from storepulse.sources.tables import bounded_broadcast, store_dim
from storepulse.streaming.pick_rates import store_batch

FACTS = StructType([*PICKING.fields, StructField("batch_id", LongType())])
LOG = StructType([*ALERT_LEDGER.fields, StructField("night", DateType())])
PICK_RATE = next(m for m in MONITORS if m.agent == "pick_rate")


def graded_nights(picking: DataFrame, stores: DataFrame, nights: list[dt.date]) -> DataFrame:
    """Store-days that breach their cuts, as the runs at the midnights of ``nights`` would find them.

    ``picking`` holds all rows that arrived before the last of them, of the days that the runs look at.
    """
    versions = stored(rate_versions(picking, stores), "rate-versions")
    # Today, for each night: the newest day with rates so far.  One row for each night with arrivals.
    newest = versions.groupBy("since").agg(F.max("day").alias("day"))
    today = newest.select(F.col("since").alias("night"), F.max("day").over(Window.orderBy("since")).alias("today"))
    fresh = versions.where(F.col("since").isin(nights)).withColumnRenamed("since", "night").join(F.broadcast(today), "night")
    age = F.datediff("today", "day")
    asked = fresh.where(age.isin(0, 1)).select("country", F.col("day").alias("report_day"), "night", "today").distinct()
    cuts = cuts_as_of(versions, asked.drop("today"))
    rates = versions.join(asked.withColumnRenamed("report_day", "day"), ["country", "day"]).where("night >= since and night < until")
    view = F.concat(F.lit("store_"), F.when(age == 0, "today").otherwise("yesterday"))
    return tr.graded_by_peers(
        rates.withColumn("sub_tab", view), cuts.withColumnRenamed("report_day", "day"), keys=("country", "day", "night"),
        qty="outbound_qty", seconds="outbound_time", grain=("ds_code", "sub_tab", "night"),
    )


def monitor_batch(spark: SparkSession, stores: DataFrame, ledger: DataFrame, facts_path: str, alerts_path: str, hours: float):
    """The ``foreachBatch`` function of the streaming pick-rate monitor."""
    names = bounded_broadcast(store_dim(stores).select("ds_code", "ds_name"))

    def run(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, facts_path)
        facts = spark.read.schema(FACTS).parquet(facts_path)
        night = F.date_add(utc_day("loaded_at"), 1)
        # A batch brings a few nights, and a night's runs look at nine days: today, yesterday and its week.
        nights = [r[0] for r in facts.where(F.col("batch_id") == batch_id).select(night.alias("night")).distinct().collect() if r[0]]
        if not nights:
            return
        # The newest day of earlier batches, from the folders' names alone.
        newest = facts.where(F.col("batch_id") != batch_id).agg(F.max("date")).first()[0] or min(nights)
        first = min(newest, min(nights)) - dt.timedelta(days=8)
        rows = facts.where((F.col("date") >= F.lit(first)) & (night <= F.lit(max(nights)))).drop("batch_id")
        found = graded_nights(rows, stores, nights).withColumn("report_day", F.col("night"))
        times = [dt.datetime.combine(x, dt.time()) for x in nights]
        records = alert_records(found.withColumn("worker", F.lit(None).cast("string")), PICK_RATE, names).withColumnRenamed("report_day", "night")
        records = stored(records.withColumn("now", F.timestamp_micros(F.unix_date("night").cast("long") * al.MICROS_PER_HOUR * 24)), "stream-candidates")
        earlier = read_if_there(spark, LOG, alerts_path).where(F.col("id").isNotNull() & ~F.col("night").isin(nights))
        state = ledger.select("row_key", "drafted_at").unionByName(earlier.select("row_key", "drafted_at"))
        new = al.cooldown_of_runs(records, state, times, hours).select(
            F.xxhash64(F.lit("stream"), "night", "row_key").alias("id"),
            "agent", "sub_tab", "ds_code", "vendor_shortcode", "row_key", "tier", "metric_name", "metric_value", "contribution_pct", "payload_json",
            F.col("now").alias("drafted_at"), F.lit(None).cast("string").alias("draft_id"), F.lit("breach").alias("status"), "night",
        )
        # A row without an id marks each night, so that one without alerts replaces its earlier ones too.
        marks = spark.createDataFrame([(x,) for x in nights], "night date")
        out = stored(new, "stream-alerts").unionByName(marks, allowMissingColumns=True)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("night").parquet(alerts_path)

    return run


def monitor_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts of all nights so far, with the ``night`` at whose midnight each was raised."""
    return read_if_there(spark, LOG, alerts_path).where(F.col("id").isNotNull())


def start_stream_monitor(
    picking_stream: DataFrame,
    stores: DataFrame,
    ledger: DataFrame,
    facts_path: str,
    alerts_path: str,
    checkpoint: str,
    hours: float = 48,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the monitor; read its alerts with :func:`monitor_alerts`."""
    fn = monitor_batch(picking_stream.sparkSession, stores, ledger, facts_path, alerts_path, hours)
    writer = picking_stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
