"""Streaming daily rollup of activity events with a watermark.

Events arrive as Parquet files in a folder. Windows are UTC calendar days of
``ts``; a window is emitted once, in append mode, when the watermark (latest
event time seen minus the allowed lateness) passes its end. Distinct users
per window need a second stateful step: the stream is first aggregated per
(day, event_type, user_id) and that result re-aggregated per (day,
event_type) on the window's event time (``window_time``), both steps bounded
by the same watermark so state is dropped once a day is final. The sink is a
Parquet table with its own commit log, so a restart from the checkpoint
resumes without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.functions.time import utc_day, utc_instant
from fieldwork.sources.tables import SCHEMAS


def daily_rollup(events: DataFrame, allowed_lateness: str = "2 days") -> DataFrame:
    """Per (UTC day, event_type): events, distinct users and value sum."""
    # watermarks need TIMESTAMP; event times are wall-clock UTC
    per_user = (
        events.withColumn("ts", utc_instant("ts"))
        .withWatermark("ts", allowed_lateness)
        .groupBy(F.window("ts", "1 day").alias("w"), "event_type", "user_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("value").alias("_s"),
            F.count("value").alias("_nv"),
        )
    )
    per_day = per_user.groupBy(F.window(F.window_time("w"), "1 day").alias("d"), "event_type").agg(
        F.sum("_n").alias("n_events"),
        F.count("user_id").alias("n_users"),  # a null user_id is no user
        F.sum("_s").alias("_s"),
        F.sum("_nv").alias("_nv"),
    )
    return per_day.select(
        utc_day(F.col("d.start")).alias("day"),
        "event_type",
        F.col("n_events").cast("long").alias("n_events"),
        F.col("n_users").cast("long").alias("n_users"),
        F.when(F.col("_nv") > 0, F.col("_s")).alias("value_sum"),
    )


def start_daily_rollup(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    allowed_lateness: str = "2 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    closing: str | None = None,
) -> StreamingQuery:
    """Run the rollup from Parquet files under ``source`` into ``output``.

    ``closing`` is a second folder of event files. A row far in the future put
    there after the last real event closes the days still open.
    """
    reader = spark.readStream.schema(SCHEMAS["events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source)
    if closing:
        events = events.unionByName(spark.readStream.schema(SCHEMAS["events"]).parquet(closing))
    writer = (
        daily_rollup(events, allowed_lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_untimed(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Set aside the events without a time, which belong to no day, in ``output``."""
    untimed = spark.readStream.schema(SCHEMAS["events"]).parquet(source).where("ts is null")
    writer = untimed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return writer.trigger(availableNow=True).start()


def batch_daily_rollup(events: DataFrame) -> DataFrame:
    """The same rollup over a static table (the answer a finished stream must give)."""
    day = utc_day(utc_instant("ts"))
    return events.groupBy(day.alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("user_id").alias("n_users"),
        F.sum("value").alias("value_sum"),
    )
