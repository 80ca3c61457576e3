"""Streams resume where they stopped, and days are UTC days whatever the session time zone."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from fieldwork.sources import read_table
from fieldwork.sources.tables import SCHEMAS
from fieldwork.streaming.attrition import start_attrition_monitor
from fieldwork.streaming.events import batch_daily_rollup, start_daily_rollup, start_untimed
from tests.conftest import data_root


def test_rollup_days_do_not_depend_on_session_zone(spark):
    events = read_table(spark, os.path.join(data_root(), "sf0.01"), "events")
    cols = ["day", "event_type", "n_events", "n_users"]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in batch_daily_rollup(events).select(*cols).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    # ts holds wall-clock UTC times, so its own date is the UTC day
    direct = events.groupBy(F.to_date("ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")
    )
    assert results[0] == sorted(tuple(r) for r in direct.select(*cols).collect())


def test_attrition_monitor_resumes_after_a_stop(spark, tmp_path):
    schema = "user_id bigint, day int, logged_ok int, active int"
    units = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "user_id bigint, treat int")
    first, late = [(1, 1, 1, 1), (2, 1, 1, 0)], [(1, 1, 1, 1), (3, 1, 1, 1), (9, 1, 1, 1), (2, 2, 0, 1)]
    for name, rows in (("first", first), ("late", late)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        start_attrition_monitor(spark, f"{tmp_path}/in/*", units, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    logged = {(r["day"], r["treat"]): r["n_logged"] for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert len(logged) == 28
    assert {k: n for k, n in logged.items() if n} == {(1, 0): 1, (1, 1): 2}


def test_daily_rollup_resumes_without_double_counting(spark, tmp_path):
    schema = SCHEMAS["events"]
    day = dt.datetime(2024, 3, 1)
    row = lambda i, ts, user: (i, ts, user, "click", 1.0, None)
    parts = [[row(1, day, 7), row(2, None, 7)], [row(3, day, 7), row(4, day, 8)], [row(5, day + dt.timedelta(days=30), 1)]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/part{i}")
        start_daily_rollup(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        start_untimed(spark, f"{tmp_path}/in/*", f"{tmp_path}/untimed", f"{tmp_path}/untimed_state").awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert got == [(day.date(), "click", 3, 2, 3.0)]
    assert [r["event_id"] for r in spark.read.parquet(f"{tmp_path}/untimed").collect()] == [2]
