"""Least-squares fits against numpy closed forms on small made-up designs."""

from __future__ import annotations

import numpy as np
import pytest

from fieldwork.functions.stats import f_sf, t_ppf, t_sf_two_sided
from fieldwork.operators.linear import ols, ols_cr2, tsls


def _design(n=400, seed=0):
    rng = np.random.default_rng(seed)
    g = rng.integers(0, 25, n)
    x1 = rng.normal(1000, 50, n)  # large-valued column: tests the centred moments
    x2 = rng.integers(0, 2, n).astype(float)
    y = 3 + 0.02 * x1 - 1.5 * x2 + rng.normal(0, 1, n) + 0.3 * (g % 3)
    return g, x1, x2, y


def _frame(spark, g, x1, x2, y):
    rows = [(int(a), float(b), float(c), float(d)) for a, b, c, d in zip(g, x1, x2, y)]
    return spark.createDataFrame(rows, "g int, x1 double, x2 double, y double")


def test_classical_matches_numpy(spark):
    g, x1, x2, y = _design()
    fit = ols(_frame(spark, g, x1, x2, y), "y", ["x1", "x2"])
    X = np.column_stack([np.ones_like(x1), x1, x2])
    b = np.linalg.solve(X.T @ X, X.T @ y)
    u = y - X @ b
    s2 = u @ u / (len(y) - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    assert np.allclose(fit.coef, b, rtol=1e-9)
    assert np.allclose(fit.std_error, se, rtol=1e-8)
    assert fit.r_squared == pytest.approx(1 - u @ u / ((y - y.mean()) @ (y - y.mean())), rel=1e-9)


def test_cluster_robust_matches_numpy(spark):
    g, x1, x2, y = _design(seed=1)
    fit = ols(_frame(spark, g, x1, x2, y), "y", ["x1", "x2"], errors="cluster", cluster="g")
    X = np.column_stack([np.ones_like(x1), x1, x2])
    n, k = X.shape
    b = np.linalg.solve(X.T @ X, X.T @ y)
    u = y - X @ b
    bread = np.linalg.inv(X.T @ X)
    meat = np.zeros((k, k))
    for c in np.unique(g):
        s = X[g == c].T @ u[g == c]
        meat += np.outer(s, s)
    G = len(np.unique(g))
    v = G / (G - 1) * (n - 1) / (n - k) * bread @ meat @ bread
    assert np.allclose(fit.std_error, np.sqrt(np.diag(v)), rtol=1e-7)


def test_hc2_matches_numpy(spark):
    g, x1, x2, y = _design(seed=2)
    fit = ols(_frame(spark, g, x1, x2, y), "y", ["x1", "x2"], errors="hc2")
    X = np.column_stack([np.ones_like(x1), x1, x2])
    bread = np.linalg.inv(X.T @ X)
    b = bread @ X.T @ y
    u = y - X @ b
    h = np.einsum("ij,jk,ik->i", X, bread, X)
    v = bread @ (X.T * (u**2 / (1 - h))) @ X @ bread
    assert np.allclose(fit.std_error, np.sqrt(np.diag(v)), rtol=1e-7)


def test_two_stage_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n = 500
    z = rng.integers(0, 2, n).astype(float)
    w = rng.normal(size=n)
    d = ((z * 0.8 + rng.normal(0, 0.3, n)) > 0.5).astype(float)
    g = rng.integers(0, 30, n)
    y = 1 + 2 * d + 0.5 * w + rng.normal(size=n)
    rows = [(int(a), float(b), float(c), float(e), float(f)) for a, b, c, e, f in zip(g, z, w, d, y)]
    df = spark.createDataFrame(rows, "g int, z double, w double, d double, y double")
    fit = tsls(df, "y", endog=["d"], instruments=["z"], exog=["w"], cluster="g")
    X = np.column_stack([np.ones(n), w, d])
    Z = np.column_stack([np.ones(n), w, z])
    P = Z @ np.linalg.solve(Z.T @ Z, Z.T @ X)
    b = np.linalg.solve(P.T @ X, P.T @ y)
    u = y - X @ b
    bread = np.linalg.inv(P.T @ P)
    meat = sum(np.outer(P[g == c].T @ u[g == c], P[g == c].T @ u[g == c]) for c in np.unique(g))
    G, k = len(np.unique(g)), 3
    v = G / (G - 1) * (n - 1) / (n - k) * bread @ meat @ bread
    assert np.allclose(fit.coef, b, rtol=1e-8)
    assert np.allclose(fit.std_error, np.sqrt(np.diag(v)), rtol=1e-6)


def test_distribution_tails():
    # reference values of the Student t and F laws (standard tables)
    assert t_sf_two_sided(2.0, 10) == pytest.approx(0.07338803477074, rel=1e-9)
    assert t_ppf(0.975, 93) == pytest.approx(1.985802, rel=1e-6)
    assert f_sf(5.771, 1, 93) == pytest.approx(0.0183, abs=1e-4)
    assert t_sf_two_sided(40.0, 93) < 1e-50


def test_cr2_matches_full_hat_matrix(spark):
    # made-up clustered data; one cluster holds a quarter of the rows
    rng = np.random.default_rng(3)
    n, groups = 300, 12
    g = rng.integers(0, groups, n)
    g[:80] = 0
    x1 = rng.normal(size=n)
    x2 = (rng.random(n) < 0.5).astype(float)
    y = 1 + 0.5 * x1 + 0.3 * x2 + rng.normal(size=n) + 0.3 * g / groups
    df = spark.createDataFrame(
        [(float(a), float(b), float(c), int(d)) for a, b, c, d in zip(y, x1, x2, g)],
        "y double, x1 double, x2 double, g int",
    )
    fit, dfs = ols_cr2(df, "y", ["x1", "x2"], "g")

    x = np.column_stack([np.ones(n), x1, x2])
    m = np.linalg.inv(x.T @ x)
    beta = m @ x.T @ y
    e = y - x @ beta
    h = x @ m @ x.T
    meat = np.zeros((3, 3))
    adjust = {}
    for c in np.unique(g):
        idx = np.where(g == c)[0]
        w, v = np.linalg.eigh(np.eye(len(idx)) - h[np.ix_(idx, idx)])
        adjust[c] = v @ np.diag(w**-0.5) @ v.T
        s = x[idx].T @ adjust[c] @ e[idx]
        meat += np.outer(s, s)
    se = np.sqrt(np.diag(m @ meat @ m))
    np.testing.assert_allclose(fit.coef, beta, rtol=1e-9)
    np.testing.assert_allclose(fit.std_error, se, rtol=1e-9)
    resid_maker = np.eye(n) - h
    for j in range(3):
        unit = np.zeros(3)
        unit[j] = 1.0
        cols = []
        for c in np.unique(g):
            idx = np.where(g == c)[0]
            cols.append(resid_maker[:, idx] @ adjust[c] @ x[idx] @ m @ unit)
        gm = np.column_stack(cols)
        lam = np.linalg.eigvalsh(gm.T @ gm)
        assert dfs[j] == pytest.approx(lam.sum() ** 2 / (lam**2).sum(), rel=1e-9)
