"""Running effects, bounds for missing users, exposure weights and page versions, against plain versions.

All rows are made up here.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from fieldwork import jobs
from fieldwork.plans.clusters import EXACT_PEERS, chance_of_half, exposure_effects
from fieldwork.plans.monitoring import cumulative_effects, logging_drift
from fieldwork.plans.web import page_versions
from fieldwork.sources import read_table


def test_later_days_change_nothing_before_them(spark, sf0001):
    a, u, d = (read_table(spark, sf0001, name) for name in ("assignments", "exp_users", "user_days"))
    whole = {(r.outcome, r.day): r for r in cumulative_effects(a, u, d).collect()}
    early = {(r.outcome, r.day): r for r in cumulative_effects(a, u, d.where("day <= 6")).collect()}
    assert len(whole) == len(early) == 28
    assert all(early[key] == whole[key] for key in whole if key[1] <= 6)
    assert all(early[o, day].effect == early[o, 6].effect for o, day in early if day > 6)
    last = d.agg(F.max("log_date")).first()[0] - dt.timedelta(days=5)
    # user-days of one key may fall on several dates; keep those that don't
    d = d.groupBy("user_id", "day").agg(F.max_by(F.struct(*d.columns), "ingested_at").alias("r")).select("r.*")
    whole = {(r.source, r.log_date): r for r in logging_drift(d).collect()}
    early = {(r.source, r.log_date): r for r in logging_drift(d.where(F.col("log_date") <= last)).collect()}
    assert early and all(whole[key] == row for key, row in early.items())


def slow_trimmed(values: list[int], share: float, top: bool) -> float:
    """Mean of the lowest (or highest) ``share`` of values, of which the last may count in part."""
    left, total = share * len(values), 0.0
    for value in sorted(values, reverse=top):
        taken = min(1.0, max(0.0, left))
        total, left = total + taken * value, left - taken
    return total / (share * len(values))


def test_bounds_equal_user_by_user_trimming(spark, sf0001):
    panel = jobs.user_day_panel(spark, sf0001).collect()
    got = {(r.outcome, r.day): r for r in jobs.attrition_bounds(spark, sf0001).collect()}
    assert len(got) == 42
    for (outcome, day), row in got.items():
        arms = {t: [r[outcome] for r in panel if r.day == day and r.treat == t] for t in (1, 0)}
        seen = {t: [v for v in arms[t] if v is not None] for t in arms}
        share = {t: len(seen[t]) / len(arms[t]) for t in arms}
        mean = {t: sum(seen[t]) / len(seen[t]) for t in arms}
        more = 1 if share[1] > share[0] else 0
        effects = []
        for top in (False, True):
            own = mean | {more: slow_trimmed(seen[more], share[1 - more] / share[more], top)}
            effects.append(own[1] - own[0])
        want = (share[1], share[0], mean[1] - mean[0], min(effects), max(effects))
        found = (row.observed_treat, row.observed_control, row.effect, row.lower, row.upper)
        assert all(abs(x - y) < 1e-9 for x, y in zip(found, want))
        assert row.lower <= row.effect + 1e-12 and row.effect <= row.upper + 1e-12


def test_chance_of_half_is_the_binomial_one(spark):
    peers = [1, 2, 3, 10, 101, 400, 2 * EXACT_PEERS, 2 * EXACT_PEERS + 2]
    rows = spark.createDataFrame([(p,) for p in peers], "p bigint").select("p", chance_of_half(F.col("p")).alias("c")).collect()
    for row in rows:
        want = sum(math.comb(row.p, k) for k in range((row.p + 1) // 2, row.p + 1)) * 10**20 // 2**row.p / 10**20
        assert abs(row.c - want) < 1e-12


def test_exposure_effects_are_unbiased_over_all_assignments(spark):
    """Every assignment of two clusters (and a unit alone); outcomes depend on treatment and exposure."""
    clusters = [0, 0, 0, 1, 1, 2]
    truth = {(t, h): [3 + i + (5 + i) * t + (2 * i + 1) * h for i in range(6)] for t in (0, 1) for h in (False, True)}
    rows = []
    for run, treats in enumerate(itertools.product((0, 1), repeat=6)):
        for i, c in enumerate(clusters):
            peers = [treats[j] for j in range(6) if clusters[j] == c and j != i]
            high = bool(peers) and 2 * sum(peers) >= len(peers)
            rows.append((run, c, treats[i], truth[treats[i], high][i]))
    table = spark.createDataFrame(rows, "run int, cluster_id int, treat int, y int").cache()
    total = {"direct": 0.0, "spillover": 0.0, "total": 0.0}
    # every assignment is one experiment: its clusters get numbers of their own, and all runs weigh the same
    for row in exposure_effects(table.withColumn("cluster_id", F.col("run") * 3 + F.col("cluster_id")), ["y"]).collect():
        total[row.effect] = row.estimate
    units = [i for i in range(6) if clusters[i] != 2]
    for effect, (t, h) in {"direct": (1, False), "spillover": (0, True), "total": (1, True)}.items():
        want = sum(truth[t, h][i] - truth[0, False][i] for i in units) / len(units)
        assert abs(total[effect] - want) < 1e-9


def test_page_versions_are_runs_of_equal_content(spark):
    rng = random.Random(4)
    rows = []
    for page in range(400):
        url = rng.choice(["https://a.org/x", "HTTPS://A.org/x?ref=dir", "https://a.org/Y/", "not an address", None])
        when = dt.datetime(2026, 1, 1) + dt.timedelta(hours=6 * rng.randrange(600))
        rows.append((page, url, when, rng.choice([200, 200, 200, 503]), rng.choice(["<p>a", "<p>a", "<p>A", "<p>a ", None])))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, http_status int, html string")
    names = {"https://a.org/x": "https://a.org/x", "HTTPS://A.org/x?ref=dir": "https://a.org/x", "https://a.org/Y/": "https://a.org/Y"}
    want, last = {}, {}
    for page, url, when, status, html in sorted(rows, key=lambda r: (r[2], r[0])):
        url = names.get(url)
        number, content = last.get(url, (0, None))
        if content != (status, html):
            number += 1
            want[url, number] = [status, page, when, when, 0]
        want[url, number][3] = when
        want[url, number][4] += 1
        last[url] = (number, (status, html))
    got = page_versions(pages).collect()
    assert len(got) == len(want) and sum(r.n_fetches for r in got) == 400
    for r in got:
        assert want[r.norm_url, r.version_no] == [r.http_status, r.first_page_id, r.first_fetched_at, r.last_fetched_at, r.n_fetches]
        assert r.is_current == (r.version_no == last[r.norm_url][0])


@pytest.mark.parametrize("job", ["user_day_panel", "daily_arm_metrics"])
def test_days_stay_with_their_user(spark, sf0001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # user-days are dealt by user, in parts of bounded size, and not once more by user and day
    assert re.search(r"hashpartitioning\(user_id#\w+, \d+\)", plan) and not re.search(r"hashpartitioning\(user_id#\w+, day#", plan)
