"""Exact quantiles against numpy, and which groups of a match took part."""

from __future__ import annotations

import numpy as np

from fieldwork.functions.patterns import match_groups
from fieldwork.operators.ordering import exact_quantiles

PROBS = [0.0, 0.001, 0.25, 0.5, 0.99, 1.0]


def test_quantiles_match_numpy_with_a_value_that_fills_half_the_table(spark):
    rng = np.random.default_rng(3)
    values = {"hot": np.where(rng.random(60_000) < 0.5, 7.0, rng.normal(5, 9, 60_000)), "few": np.array([1.0, 2.0, 4.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("few", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, "v", PROBS, ["g"]).collect()}
    assert set(got) == {(g, p) for g in values for p in PROBS}
    for (g, p), found in got.items():
        np.testing.assert_allclose(found, np.quantile(values[g], p), rtol=1e-12)
    every = np.concatenate(list(values.values()))
    for row in exact_quantiles(df, "v", PROBS).collect():
        np.testing.assert_allclose(row["quantile"], np.quantile(every, row["prob"]), rtol=1e-12)
    assert exact_quantiles(df.where("v is null"), "v", PROBS).count() == 0


def test_empty_and_absent_groups_differ(spark):
    df = spark.createDataFrame([("k=",), ("k",), ("k=v",), ("none",)], "s string")
    got = [r[0] for r in df.select(match_groups("s", "k(=([a-z]*))?$")).collect()]
    assert got == [["k=", "=", ""], ["k", None, None], ["k=v", "=v", "v"], None]
