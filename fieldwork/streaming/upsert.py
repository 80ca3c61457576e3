"""Restartable merge of arriving user-day rows into a de-duplicated table.

Each delivery is a partition named by its id, reduced to one row per (user_id,
day), and written with Spark's dynamic partition overwrite. A replayed delivery
is recognised by what it holds and skipped, one that has grown replaces itself,
and one that lacks rows stored under its id is refused. The current table is one
``groupBy`` over all deliveries: the row with the latest ``ingested_at`` and the
number of rows received for each key. It equals one pass over all rows, whatever
the cuts between deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources.tables import SCHEMAS

KEY = ["user_id", "day"]
VALUE_COLUMNS = ["log_date", "cluster_id", "logged_ok", "clicks", "purchase", "active", "source", "ingested_at"]


class IncompleteDelivery(ValueError):
    """A delivery reuses an id but lacks rows that are stored under it."""


def merge_rows(rows: DataFrame) -> DataFrame:
    """One row per key: the latest delivery's, with ``arrivals``, the number of rows of the key."""
    rows = rows if "arrivals" in rows.columns else rows.withColumn("arrivals", F.lit(1).cast("long"))
    latest = F.max_by(F.struct(*VALUE_COLUMNS), "ingested_at")
    return (
        rows.groupBy(*KEY)
        .agg(latest.alias("r"), F.sum("arrivals").alias("arrivals"))
        .select(*KEY, *(F.col(f"r.{c}").alias(c) for c in VALUE_COLUMNS), "arrivals")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _stored(spark: SparkSession, target: str) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["user_days"].fields)
    return spark.read.schema(f"{columns}, arrivals bigint, delivery bigint").parquet(target)


def _grown(rows: DataFrame, before: DataFrame) -> bool:
    """Whether a delivery holds more than what is stored under its id; raises if it holds less."""
    old = before.select(*KEY, F.col("arrivals").alias("old"), F.col("ingested_at").alias("old_time"))
    both = rows.select(*KEY, "arrivals", "ingested_at").join(old, KEY, "full")
    new, stored = F.coalesce("arrivals", F.lit(0)), F.coalesce("old", F.lit(0))
    lost = (new < stored) | F.coalesce(F.col("ingested_at") < F.col("old_time"), F.lit(False))
    lacking, more = both.agg(F.count_if(lost), F.count_if(new > stored)).first()
    if lacking:
        raise IncompleteDelivery(f"{lacking} user-days are stored under this delivery's id with rows that it lacks")
    return more > 0


def upsert(spark: SparkSession, deliveries: Iterable[tuple[int, DataFrame]], target: str) -> DataFrame:
    """Store numbered deliveries and return the current table.

    Late rows come either under an id of their own or with all rows of the
    delivery that they belong to.
    """
    known = set()
    if _exists(spark, target):
        known = {row.delivery for row in _stored(spark, target).select("delivery").distinct().collect()}
    for number, rows in deliveries:
        rows = merge_rows(rows)
        if number in known and not _grown(rows, _stored(spark, target).where(F.col("delivery") == number)):
            continue
        writer = rows.withColumn("delivery", F.lit(number).cast("long")).write.partitionBy("delivery")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    return current_table(spark, target)


def current_table(spark: SparkSession, target: str) -> DataFrame:
    return merge_rows(_stored(spark, target))


def arrival_batches(user_days: DataFrame) -> list[tuple[int, DataFrame]]:
    """Cut the log into one delivery per arrival day, numbered by the day itself (days since 1970)."""
    day = F.unix_date(F.to_date("ingested_at"))
    days = sorted(row[0] for row in user_days.select(day).distinct().collect())

    def start(number: int) -> Column:
        return F.date_from_unix_date(F.lit(number)).cast("timestamp")

    arrived = F.col("ingested_at")
    return [(d, user_days.where((arrived >= start(d)) & (arrived < start(d + 1)))) for d in days]
