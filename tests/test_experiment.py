"""Experiment replicate jobs against brute-force versions on small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldwork.plans import effects as eff
from fieldwork.plans import experiment as exp
from tests.conftest import data_root


@pytest.fixture(scope="module")
def analysis(spark):
    return exp.load_analysis_table(spark, os.path.join(data_root(), "sf0.01")).cache()


def test_aa_test_matches_full_sort(spark, analysis):
    iters, salt = 30, "aa-check"
    got = eff.aa_test(analysis, iters=iters, salt=salt).toPandas().set_index("iter")["aa_effect"]
    ctrl = analysis.where(F.col("treat") == 0).select("user_id", F.col("converted").cast("double").alias("y"))
    keyed = ctrl.select(
        "user_id", "y", F.explode(F.sequence(F.lit(1), F.lit(iters))).alias("iter")
    ).select(
        "user_id", "y", "iter",
        F.shiftrightunsigned(F.xxhash64(F.col("user_id"), F.col("iter"), F.lit(salt)), 32).alias("h"),
    ).toPandas()
    for it, grp in keyed.groupby("iter"):
        grp = grp.sort_values(["h", "user_id"])
        half = len(grp) // 2
        want = grp["y"].iloc[:half].mean() - grp["y"].iloc[half:].mean()
        assert got[it] == pytest.approx(want, abs=1e-12)
    assert len(got) == iters


def test_randomization_inference_observed_and_range(spark, analysis):
    row = eff.randomization_inference(spark, analysis).first()
    pdf = analysis.select("treat", "converted").toPandas()
    observed = pdf[pdf.treat == 1].converted.mean() - pdf[pdf.treat == 0].converted.mean()
    assert row["observed"] == pytest.approx(observed, abs=1e-12)
    assert 0.0 <= row["p_value"] <= 1.0 and row["n_perm"] == 1000


def test_randomization_inference_p_value_near_monte_carlo(spark, analysis):
    import numpy as np

    row = eff.randomization_inference(spark, analysis).first()
    pdf = analysis.select("treat", "converted", "block").toPandas()
    rng = np.random.default_rng(0)
    y = pdf["converted"].to_numpy(dtype=float)
    t = pdf["treat"].to_numpy()
    blocks = [np.where(pdf["block"].to_numpy() == b)[0] for b in np.unique(pdf["block"])]
    observed = y[t == 1].mean() - y[t == 0].mean()
    hits = 0
    perms = 20000
    for _ in range(perms):
        tp = t.copy()
        for idx in blocks:
            tp[idx] = rng.permutation(t[idx])
        hits += abs(y[tp == 1].mean() - y[tp == 0].mean()) >= abs(observed) - 1e-12
    assert abs(row["p_value"] - hits / perms) <= 0.03


def test_replicate_jobs_rerun_identically(spark, analysis):
    first = sorted(tuple(r) for r in eff.aa_test(analysis, iters=40).collect())
    again = sorted(tuple(r) for r in eff.aa_test(analysis.repartition(3), iters=40).collect())
    assert first == again
    ri = tuple(eff.randomization_inference(spark, analysis).first())
    assert ri == tuple(eff.randomization_inference(spark, analysis.repartition(5)).first())


def test_half_splits_broadcast_the_split_points(spark):
    units = spark.range(50).select(F.col("id").alias("user_id"), F.lit(0).alias("treat"), (F.col("id") % 2).alias("converted"))
    plan = eff.aa_test(units, iters=3)._jdf.queryExecution().analyzed().toString()
    assert plan.count("strategy=broadcast") == 1


def test_user_days_are_merged_in_bounded_parts(spark, monkeypatch):
    # made-up log: 3,000 user-days, each delivered twice; small files would otherwise end in one task
    monkeypatch.setattr(exp, "TASK_ROWS", 500)
    when = F.timestamp_seconds(F.col("id"))
    log = spark.range(6000).select(
        (F.col("id") % 3000 % 300).alias("user_id"), (F.floor(F.col("id") % 3000 / 300) + 1).cast("int").alias("day"),
        F.current_date().alias("log_date"), F.lit(1).alias("cluster_id"), F.lit(1).alias("logged_ok"),
        F.col("id").cast("int").alias("clicks"), F.lit(0).alias("purchase"), F.lit(1).alias("active"), when.alias("ingested_at"),
    )
    merged = exp.latest_user_days(log)
    parts = merged.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 12 and max(r["count"] for r in parts) <= 500
    assert merged.where("clicks >= 3000 and arrivals = 2").count() == merged.count() == 3000
