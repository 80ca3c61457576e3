"""Streaming early-warning monitor of missing user-day logs per day and arm.

User-day rows stream in as Parquet files; units (assigned users and their
arm) are a static table joined to the stream. A unit counts as logged on a
day once, the first time a usable row (logging succeeded, ``active``
present) arrives for that (user, day) - a streaming ``dropDuplicates`` keyed
by (user_id, day), so late and repeated deliveries never double count. The
per-(day, arm) counts are kept in complete mode (at most 14 x 2 rows), and
every trigger rewrites the small monitor table from the state. State lives in
the checkpoint, so a restart continues where the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.plans.experiment import WINDOW_DAYS
from fieldwork.sources.tables import SCHEMAS


def arm_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("user_id").agg(F.min("treat").alias("treat"))


def monitor_grid(units: DataFrame) -> DataFrame:
    """Every (day, treat) with the arm's unit count."""
    sizes = units.groupBy("treat").agg(F.count(F.lit(1)).alias("n_units"))
    return sizes.select("treat", "n_units", F.explode(F.sequence(F.lit(1), F.lit(WINDOW_DAYS))).alias("day"))


def logged_counts(user_days: DataFrame, units: DataFrame) -> DataFrame:
    usable = user_days.where(
        F.col("day").between(1, WINDOW_DAYS) & (F.col("logged_ok") == 1) & F.col("active").isNotNull()
    ).select("user_id", "day")
    first_seen = usable.dropDuplicates(["user_id", "day"])
    return first_seen.join(units, "user_id").groupBy("day", "treat").agg(F.count(F.lit(1)).alias("n_logged"))


def monitor_table(grid: DataFrame, counts: DataFrame) -> DataFrame:
    return grid.join(counts, ["day", "treat"], "left").select(
        F.col("day").cast("int").alias("day"),
        F.col("treat").cast("int").alias("treat"),
        F.col("n_units").cast("long").alias("n_units"),
        F.coalesce("n_logged", F.lit(0)).cast("long").alias("n_logged"),
        (1 - F.coalesce("n_logged", F.lit(0)) / F.col("n_units")).alias("missing_share"),
    )


def start_attrition_monitor(
    spark: SparkSession,
    source: str,
    assignments: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    units = arm_sizes(assignments).cache()
    grid = monitor_grid(units).cache()
    reader = spark.readStream.schema(SCHEMAS["user_days"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    counts = logged_counts(stream, units)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        # complete mode: each batch holds the full current counts; the
        # snapshot overwrite is idempotent when a batch is replayed
        fresh = batch.toDF("day", "treat", "n_logged")  # new attribute ids for the self-join with grid
        monitor_table(grid, fresh).write.mode("overwrite").parquet(output)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_snapshot)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
