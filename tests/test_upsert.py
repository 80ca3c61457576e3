"""The restartable user-day merge equals one pass over all rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldwork.sources.tables import SCHEMAS
from fieldwork.streaming import upsert as up


def _rows():
    # made-up deliveries: copies, a later re-delivery with other values, late rows
    t0 = dt.datetime(2026, 4, 16, 10)
    d = dt.date(2026, 4, 16)
    out = []
    for user in range(1, 7):
        for day in range(1, 4):
            late = dt.timedelta(days=(user + day) % 3)
            out.append((user, day, d, 1, 1, day, 0, 1, "app", t0 + dt.timedelta(days=day - 1) + late))
    out.append(out[0])  # exact copy
    out.append(out[1])
    out.append((2, 2, d, 1, 0, None, None, None, "backfill", t0 + dt.timedelta(days=5)))  # latest wins
    out.append((3, 1, d, 1, 1, 9, 1, 1, "web", t0 + dt.timedelta(days=4)))
    return out


def _frame(spark):
    return spark.createDataFrame(_rows(), SCHEMAS["user_days"])


def _sorted(df):
    return sorted(tuple(r) for r in df.orderBy("user_id", "day").collect())


def test_replayed_deliveries_change_nothing(spark, tmp_path):
    data = _frame(spark)
    want = _sorted(up.merge_rows(data))
    target = str(tmp_path / "target")
    batches = up.arrival_batches(data)
    assert len(batches) > 3
    # stopped after two deliveries; the restart brings them again
    up.upsert(spark, batches[:2], target)
    files = sorted(str(p) for p in (tmp_path / "target").rglob("*.parquet"))
    final = up.upsert(spark, batches, target)
    assert _sorted(final) == want
    assert set(files) <= {str(p) for p in (tmp_path / "target").rglob("*.parquet")}
    assert _sorted(up.upsert(spark, reversed(batches), target)) == want
    arrivals = dict(((r["user_id"], r["day"]), r["arrivals"]) for r in final.collect())
    assert arrivals[(1, 1)] == 2 and arrivals[(2, 2)] == 2 and arrivals[(3, 1)] == 2


def test_rows_that_arrive_for_a_stored_day_are_merged(spark, tmp_path):
    data = _frame(spark)
    want = _sorted(up.merge_rows(data))
    late = (F.col("user_id") == 3) & (F.col("day") == 1)
    # with all rows of their day
    target = str(tmp_path / "grown")
    up.upsert(spark, up.arrival_batches(data.where(~late)), target)
    assert _sorted(up.upsert(spark, up.arrival_batches(data), target)) == want
    assert _sorted(up.current_table(spark, target)) == want
    # under an id of their own
    target = str(tmp_path / "own")
    up.upsert(spark, up.arrival_batches(data.where(~late)), target)
    assert _sorted(up.upsert(spark, [(-1, data.where(late))], target)) == want


def test_a_delivery_that_lacks_stored_rows_is_refused(spark, tmp_path):
    data = _frame(spark)
    target = str(tmp_path / "target")
    number, rows = up.arrival_batches(data)[0]
    want = _sorted(up.upsert(spark, [(number, rows)], target))
    user = rows.first()["user_id"]
    with pytest.raises(up.IncompleteDelivery):
        up.upsert(spark, [(number, rows.where(F.col("user_id") == user))], target)
    assert _sorted(up.current_table(spark, target)) == want
