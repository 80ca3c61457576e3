"""Least squares at any scale from one or two aggregation passes.

Every fit reduces the data to small matrices inside Spark and solves on the
driver, which only ever sees p x p numbers:

1. **Moment passes** - an ``agg`` of means, then an ``agg`` of sums of
   products of the mean-shifted columns (the two-pass algorithm, accurate
   for large-valued columns); both combine map-side.
2. **Score pass** (cluster-robust or HC2 errors only) - residuals are column
   expressions with the fitted coefficients as literals; per-cluster score
   sums are a ``groupBy(cluster)`` with map-side partials, so a cluster that
   holds a tenth of the rows costs no more than any other, and the meat
   matrix is a second aggregate over the per-cluster sums.

Fits are parameterised in centred coordinates z = (1, x - mean(x)), where
Z'Z is block diagonal; coefficients and covariances are mapped back to the
usual (intercept, slopes) form by a fixed linear transform.
Several outcomes that share one design are fitted in the same passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions.stats import normal_sf_two_sided, t_sf_two_sided

INTERCEPT = "(Intercept)"


@dataclass
class Fit:
    """Result of one least-squares fit (all numbers are small driver-side)."""

    outcome: str
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    n: int
    k: int
    sse: float
    sst: float
    errors: str
    n_clusters: int | None = None
    x_means: np.ndarray = field(default=None, repr=False)
    sxx_inv: np.ndarray = field(default=None, repr=False)

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def std_error(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    @property
    def sigma(self) -> float:
        return float(np.sqrt(self.sse / self.df_resid)) if self.df_resid > 0 else float("nan")

    @property
    def r_squared(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    def p_values(self, dist: str = "t") -> list[float]:
        se = self.std_error
        out = []
        for b, s in zip(self.coef, se):
            stat = b / s if s > 0 else float("nan")
            out.append(normal_sf_two_sided(stat) if dist == "normal" else t_sf_two_sided(stat, self.df_resid))
        return out

    def term(self, name: str) -> tuple[float, float]:
        i = self.terms.index(name)
        return float(self.coef[i]), float(self.std_error[i])

    def rows(self, dist: str = "t") -> list[tuple]:
        """(term, estimate, std_error, statistic, p_value) per term."""
        se = self.std_error
        ps = self.p_values(dist)
        return [
            (t, float(b), float(s), float(b / s) if s > 0 else float("nan"), float(p))
            for t, b, s, p in zip(self.terms, self.coef, se, ps)
        ]


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(a) @ b


def _inv(a: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.inv(a)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(a)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every named column is non-null and, if floating, finite."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
    return df.where(cond)


def moments(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """n, means and centred cross-product matrix sum (x - mean)(x - mean)'.

    Two cheap passes (the classic two-pass algorithm): means first, then sums
    of products of the mean-shifted columns, which keeps full precision for
    large-valued columns. Both are plain ``sum``/``avg`` aggregates that stay
    inside whole-stage code generation and combine map-side.
    """
    cols = list(cols)
    p = len(cols)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    means = np.array([first[f"m{i}"] or 0.0 for i in range(p)], dtype=float)
    shifted = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(cols, means)]
    aggs = [
        F.sum(shifted[i] * shifted[j]).alias(f"c{i}_{j}")
        for i in range(p)
        for j in range(i, p)
    ]
    row = df.agg(*aggs).first() if n else None
    cross = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c{i}_{j}"] if row is not None else 0.0
            cross[i, j] = cross[j, i] = v or 0.0
    return n, means, cross


def _score_meat(
    df: DataFrame,
    xs: list[str],
    x_means: np.ndarray,
    resid: dict[str, Column],
    cluster: str | None,
    weight: Column | None,
) -> tuple[dict[str, np.ndarray], int | None]:
    """Meat matrices sum_g s_g s_g' (cluster) or sum_i w_i z_i z_i' u_i^2."""
    z = [F.lit(1.0)] + [F.col(x) - F.lit(float(m)) for x, m in zip(xs, x_means)]
    p = len(z)
    outcomes = list(resid)
    if cluster is not None:
        sums = [
            F.sum(z[j] * resid[y]).alias(f"s{k}_{j}")
            for k, y in enumerate(outcomes)
            for j in range(p)
        ]
        per_cluster = df.groupBy(cluster).agg(*sums)
        # the meat sum_g s_g s_g' per outcome: numpy cross-products of the
        # per-cluster score rows inside each partition, summed by Spark
        q = len(outcomes)
        packed = per_cluster.select(F.array(*[F.col(f"s{k}_{j}") for k in range(q) for j in range(p)]).alias("_s"))
        parts = packed.mapInPandas(_meat_partials(q, p), _MEAT_PARTIAL)
        total = parts.select(array_to_vector("partial").alias("v")).agg(Summarizer.sum(F.col("v")).alias("t")).first()
        flat = total["t"].toArray() if total is not None and total["t"] is not None else np.zeros(1 + q * p * p)
        g = int(round(flat[0]))
        blocks = flat[1:].reshape(q, p, p)
        row = {f"m{k}_{i}_{j}": float(blocks[k, i, j]) for k in range(q) for i in range(p) for j in range(i, p)}
    else:
        aggs = []
        for k, y in enumerate(outcomes):
            u2 = resid[y] * resid[y] * (weight if weight is not None else F.lit(1.0))
            for i in range(p):
                for j in range(i, p):
                    aggs.append(F.sum(z[i] * z[j] * u2).alias(f"m{k}_{i}_{j}"))
        row = df.agg(*aggs).first()
        g = None
    out = {}
    for k, y in enumerate(outcomes):
        m = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                m[i, j] = m[j, i] = row[f"m{k}_{i}_{j}"] or 0.0
        out[y] = m
    return out, g


_MEAT_PARTIAL = T.StructType([T.StructField("partial", T.ArrayType(T.DoubleType()))])


def _meat_partials(q: int, p: int):
    """Per partition: number of clusters and sum of s s' for each of q outcomes."""

    def run(batches):
        g = 0
        meat = np.zeros((q, p, p))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            s = np.nan_to_num(np.stack(pdf["_s"].to_numpy()).astype(np.float64)).reshape(len(pdf), q, p)
            meat += np.einsum("gqi,gqj->qij", s, s)
            g += len(pdf)
        if g:
            yield pd.DataFrame({"partial": [np.concatenate([[g], meat.ravel()])]})

    return run


def _to_beta(x_means: np.ndarray) -> np.ndarray:
    """Map centred coordinates (a, b) to (intercept, b): intercept = a - xbar'b."""
    p = len(x_means) + 1
    t = np.eye(p)
    t[0, 1:] = -x_means
    return t


def ols(
    df: DataFrame,
    ys: str | Sequence[str],
    xs: Sequence[str],
    errors: str = "classical",
    cluster: str | None = None,
    term_names: Sequence[str] | None = None,
    intercept_name: str = INTERCEPT,
) -> Fit | dict[str, Fit]:
    """Least squares of each outcome in ``ys`` on an intercept and ``xs``.

    ``errors``: 'classical', 'cluster' (needs ``cluster``; small-sample factor
    G/(G-1)*(N-1)/(N-K)), 'hc2' or 'hc1'. Rows with a null or non-finite value
    in any used column are dropped. Returns one Fit, or a dict when ``ys`` is
    a list.
    """
    single = isinstance(ys, str)
    ys = [ys] if single else list(ys)
    xs = list(xs)
    used = [*ys, *xs] + ([cluster] if cluster else [])
    data = complete_rows(df.select(*used), used)
    cols = [*xs, *ys]
    n, means, cross = moments(data, cols)
    p = len(xs)
    k = p + 1
    sxx = cross[:p, :p]
    sxx_inv = _inv(sxx) if p else np.zeros((0, 0))
    x_means = means[:p]
    fits: dict[str, Fit] = {}
    coefs: dict[str, tuple[float, np.ndarray]] = {}
    for idx, y in enumerate(ys):
        yi = p + idx
        sxy = cross[:p, yi]
        syy = cross[yi, yi]
        b = _solve(sxx, sxy) if p else np.zeros(0)
        a = means[yi]
        sse = max(float(syy - b @ sxy), 0.0)
        coefs[y] = (a, b)
        fits[y] = Fit(
            outcome=y,
            terms=[intercept_name, *(term_names or xs)],
            coef=np.concatenate([[a - x_means @ b], b]),
            cov=np.zeros((k, k)),
            n=n,
            k=k,
            sse=sse,
            sst=float(syy),
            errors=errors,
            x_means=x_means,
            sxx_inv=sxx_inv,
        )
    bread = np.zeros((k, k))
    bread[0, 0] = 1.0 / n if n else float("nan")
    bread[1:, 1:] = sxx_inv
    t = _to_beta(x_means)
    if errors == "classical":
        for y, fit in fits.items():
            s2 = fit.sse / fit.df_resid if fit.df_resid > 0 else float("nan")
            fit.cov = t @ (s2 * bread) @ t.T
        return fits[ys[0]] if single else fits

    resid = {}
    for y in ys:
        a, b = coefs[y]
        pred = F.lit(float(a))
        for x, m, bj in zip(xs, x_means, b):
            pred = pred + F.lit(float(bj)) * (F.col(x) - F.lit(float(m)))
        resid[y] = F.col(y) - pred
    weight = None
    if errors == "hc2":
        h = F.lit(1.0 / n)
        for i in range(p):
            for j in range(p):
                if sxx_inv[i, j] != 0.0:
                    h = h + F.lit(float(sxx_inv[i, j])) * (F.col(xs[i]) - F.lit(float(x_means[i]))) * (
                        F.col(xs[j]) - F.lit(float(x_means[j]))
                    )
        weight = F.lit(1.0) / (F.lit(1.0) - h)
    meats, g = _score_meat(data, xs, x_means, resid, cluster if errors == "cluster" else None, weight)
    for y, fit in fits.items():
        v = bread @ meats[y] @ bread
        if errors == "cluster":
            c = (g / (g - 1)) * ((n - 1) / (n - k)) if g and g > 1 and n > k else float("nan")
            v = c * v
            fit.n_clusters = g
        elif errors == "hc1":
            v = v * n / (n - k)
        fit.cov = t @ v @ t.T
    return fits[ys[0]] if single else fits


def tsls(
    df: DataFrame,
    y: str | Sequence[str],
    endog: Sequence[str],
    instruments: Sequence[str],
    exog: Sequence[str] = (),
    cluster: str | None = None,
    intercept_name: str = INTERCEPT,
) -> Fit | dict[str, Fit]:
    """Two-stage least squares with an intercept and exogenous regressors.

    Regressors X = (1, exog, endog), instruments Z = (1, exog, instruments).
    With cluster-robust errors the scores use the projected regressors
    Z (Z'Z)^-1 Z'X and structural residuals y - X b. Several outcomes ``y``
    sharing one design are fitted together: one moment pass, one pass for
    the residual sums of squares and one grouped score pass serve them all.
    Returns one Fit, or a dict when ``y`` is a list.
    """
    single = isinstance(y, str)
    ys = [y] if single else list(y)
    endog, instruments, exog = list(endog), list(instruments), list(exog)
    xs = [*exog, *endog]
    zs = [*exog, *instruments]
    used = list(dict.fromkeys([*ys, *xs, *zs] + ([cluster] if cluster else [])))
    data = complete_rows(df.select(*used), used)
    cols = list(dict.fromkeys([*xs, *zs, *ys]))
    n, means, cross = moments(data, cols)
    ix = [cols.index(c) for c in xs]
    iz = [cols.index(c) for c in zs]
    szz = cross[np.ix_(iz, iz)]
    szx = cross[np.ix_(iz, ix)]
    pi = _solve(szz, szx)  # first-stage coefficients, centred
    a_mat = szx.T @ pi  # X' Pz X (centred)
    x_means = means[ix]
    z_means = means[iz]
    k = len(xs) + 1
    bread = np.zeros((k, k))
    bread[0, 0] = 1.0 / n
    bread[1:, 1:] = _inv(a_mat)
    t = _to_beta(x_means)
    coefs: dict[str, np.ndarray] = {}
    resid: dict[str, Column] = {}
    for out in ys:
        iy = cols.index(out)
        b = _solve(a_mat, szx.T @ _solve(szz, cross[iz, iy]))
        a = means[iy]
        coefs[out] = np.concatenate([[a - x_means @ b], b])
        pred = F.lit(float(a))
        for x, m, bj in zip(xs, x_means, b):
            pred = pred + F.lit(float(bj)) * (F.col(x) - F.lit(float(m)))
        resid[out] = F.col(out) - pred
    # projected, centred regressors: xhat_j = sum_l (z_l - zbar_l) pi[l, j]
    proj_names = []
    proj_cols = []
    for j, _ in enumerate(xs):
        e = F.lit(0.0)
        for l_, zc in enumerate(zs):
            e = e + F.lit(float(pi[l_, j])) * (F.col(zc) - F.lit(float(z_means[l_])))
        proj_names.append(f"_xhat{j}")
        proj_cols.append(e.alias(f"_xhat{j}"))
    u_names = {out: f"_u{i}" for i, out in enumerate(ys)}
    scored = data.select("*", *proj_cols, *[resid[out].alias(u_names[out]) for out in ys])
    sse_row = scored.agg(*[F.sum(F.col(u) * F.col(u)).alias(u) for u in u_names.values()]).first()
    fits: dict[str, Fit] = {}
    for out in ys:
        fits[out] = Fit(
            outcome=out,
            terms=[intercept_name, *xs],
            coef=coefs[out],
            cov=np.zeros((k, k)),
            n=n,
            k=k,
            sse=float(sse_row[u_names[out]] or 0.0),
            sst=float(cross[cols.index(out), cols.index(out)]),
            errors="cluster" if cluster else "classical",
        )
    if cluster:
        meats, g = _score_meat(
            scored, proj_names, np.zeros(len(proj_names)), {out: F.col(u_names[out]) for out in ys}, cluster, None
        )
        c = (g / (g - 1)) * ((n - 1) / (n - k)) if g > 1 else float("nan")
        for out in ys:
            fits[out].cov = t @ (c * bread @ meats[out] @ bread) @ t.T
            fits[out].n_clusters = g
    else:
        for out in ys:
            s2 = fits[out].sse / (n - k)
            fits[out].cov = t @ (s2 * bread) @ t.T
    return fits[ys[0]] if single else fits


def indicator_columns(df: DataFrame, col: str, prefix: str | None = None, drop_first: bool = True):
    """Dummy columns for the levels of ``col`` present, the smallest dropped.

    Returns (frame with the indicators added, indicator column names, levels).
    Levels are read with one distinct aggregation (a categorical's
    cardinality, never the table).
    """
    levels = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
    kept = levels[1:] if drop_first else levels
    names = [f"{prefix or col}_{lvl}" for lvl in kept]
    out = df.select(
        "*",
        *[
            F.when(F.col(col).isNull(), None).otherwise((F.col(col) == F.lit(lvl)).cast("double")).alias(nm)
            for lvl, nm in zip(kept, names)
        ],
    )
    return out, names, levels


_CR2_PARTIAL = T.StructType([T.StructField("partial", T.ArrayType(T.DoubleType()))])


def _cr2_partials(k: int, m: np.ndarray, m_half: np.ndarray, contrasts: np.ndarray):
    """Per-partition sums of the CR2 meat and of the Satterthwaite pieces.

    Each input row is one cluster's Gram block S = Z_g'Z_g (upper triangle)
    and score Z_g'e_g. With B = M^1/2 S M^1/2 = U diag(l) U', the cluster's
    adjustment (I - H_gg)^-1/2 acts on Z_g only through
    Z_g'A_g Z_g = S + S M^1/2 U diag(f(l)) U' M^1/2 S, f(l) = ((1-l)^-1/2 - 1)/l,
    and Z_g'(I - H_gg)^-1 Z_g likewise with f(l) = 1/(1-l); so a cluster of
    any size needs only its k x k block.
    """
    iu = np.triu_indices(k)
    q = contrasts.shape[1]
    c = m @ contrasts  # k x q

    def run(batches):
        meat = np.zeros((k, k))
        sum_d = np.zeros(q)
        sum_d2 = np.zeros(q)
        sum_wmw = np.zeros(q)
        sum_dwmw = np.zeros(q)
        cc = np.zeros((q, k, k))
        seen = 0
        for pdf in batches:
            for s_flat, u in zip(pdf["_s"], pdf["_u"]):
                s = np.zeros((k, k))
                s[iu] = s_flat
                s = s + s.T - np.diag(np.diag(s))
                u = np.asarray(u, dtype=float)
                lam, vec = np.linalg.eigh(m_half @ s @ m_half)
                lam = np.clip(lam, 0.0, 1.0 - 1e-12)
                small = lam < 1e-12
                safe = np.where(small, 1.0, lam)
                f_half = np.where(small, 0.5, (1.0 / np.sqrt(1.0 - lam) - 1.0) / safe)
                f_inv = 1.0 / (1.0 - lam)
                r_half = m_half @ (vec * f_half) @ vec.T @ m_half
                r_inv = m_half @ (vec * f_inv) @ vec.T @ m_half
                score = u + s @ (r_half @ u)
                meat += np.outer(score, score)
                za_z = s + s @ r_half @ s
                zi_z = s + s @ r_inv @ s
                w = za_z @ c  # k x q
                d = np.einsum("kq,kl,lq->q", c, zi_z, c)
                wmw = np.einsum("kq,kl,lq->q", w, m, w)
                sum_d += d
                sum_d2 += d * d
                sum_wmw += wmw
                sum_dwmw += d * wmw
                cc += np.einsum("kq,lq->qkl", w, w)
                seen += 1
        if seen:
            yield pd.DataFrame(
                {"partial": [np.concatenate([[seen], meat.ravel(), sum_d, sum_d2, sum_wmw, sum_dwmw, cc.ravel()])]}
            )

    return run


def ols_cr2(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    cluster: str,
    term_names: Sequence[str] | None = None,
    intercept_name: str = INTERCEPT,
) -> tuple[Fit, np.ndarray]:
    """Least squares with CR2 cluster-robust errors and Satterthwaite df.

    CR2 (Bell and McCaffrey) scales each cluster's residuals by
    (I - H_gg)^-1/2 before forming the sandwich meat; no G/(G-1) factor is
    applied. The degrees of freedom of each coefficient are
    (sum l)^2 / sum l^2 over the eigenvalues l of G'G, where
    G'G = diag(d_g) - W'MW, and both sums reduce to sums over clusters of
    scalars and k x k matrices. Three passes: moments, one grouped
    aggregate of per-cluster Gram blocks and scores (map-side partials, so a
    hot cluster is no special case), and one partition-wise numpy pass over
    the per-cluster rows whose partial sums Spark adds up.

    Returns the fit (t p-values need the returned per-term df).
    """
    xs = list(xs)
    used = list(dict.fromkeys([y, *xs, cluster]))
    data = complete_rows(df.select(*used), used)
    n, means, cross = moments(data, [*xs, y])
    p = len(xs)
    k = p + 1
    sxx = cross[:p, :p]
    b = _solve(sxx, cross[:p, p]) if p else np.zeros(0)
    a = float(means[p])
    x_means = means[:p]
    m = np.zeros((k, k))
    m[0, 0] = 1.0 / n
    m[1:, 1:] = _inv(sxx)
    evals, evecs = np.linalg.eigh(m)
    m_half = (evecs * np.sqrt(np.clip(evals, 0.0, None))) @ evecs.T
    z = [F.lit(1.0)] + [F.col(x).cast("double") - F.lit(float(mu)) for x, mu in zip(xs, x_means)]
    pred = F.lit(a)
    for zj, bj in zip(z[1:], b):
        pred = pred + F.lit(float(bj)) * zj
    resid = F.col(y).cast("double") - pred
    iu = list(zip(*np.triu_indices(k)))
    per_cluster = data.groupBy(cluster).agg(
        *[F.sum(z[i] * z[j]).alias(f"s{i}_{j}") for i, j in iu],
        *[F.sum(z[i] * resid).alias(f"u{i}") for i in range(k)],
    )
    packed = per_cluster.select(
        F.array(*[F.col(f"s{i}_{j}") for i, j in iu]).alias("_s"),
        F.array(*[F.col(f"u{i}") for i in range(k)]).alias("_u"),
    )
    t = _to_beta(x_means)
    contrasts = t.T  # column j maps coefficient j of (intercept, slopes) to centred coordinates
    q = k
    parts = packed.mapInPandas(_cr2_partials(k, m, m_half, contrasts), _CR2_PARTIAL)
    total = parts.select(array_to_vector("partial").alias("p")).agg(Summarizer.sum(F.col("p")).alias("s")).first()
    if total is None or total["s"] is None:
        raise ValueError("no rows to fit")
    s = total["s"].toArray()
    g = int(round(s[0]))
    pos = 1
    meat = s[pos : pos + k * k].reshape(k, k)
    pos += k * k
    sum_d, sum_d2, sum_wmw, sum_dwmw = (s[pos + i * q : pos + (i + 1) * q] for i in range(4))
    pos += 4 * q
    cc = s[pos : pos + q * k * k].reshape(q, k, k)
    df_terms = np.empty(q)
    for j in range(q):
        mc = m @ cc[j]
        trace = sum_d[j] - sum_wmw[j]
        frob = sum_d2[j] - 2.0 * sum_dwmw[j] + float(np.trace(mc @ mc))
        df_terms[j] = trace * trace / frob if frob > 0 else float("nan")
    sse_row = data.agg(F.sum(resid * resid).alias("sse")).first()
    coef = np.concatenate([[a - x_means @ b], b])
    fit = Fit(
        outcome=y,
        terms=[intercept_name, *(term_names or xs)],
        coef=coef,
        cov=t @ (m @ meat @ m) @ t.T,
        n=n,
        k=k,
        sse=float(sse_row["sse"] or 0.0),
        sst=float(cross[p, p]),
        errors="cr2",
        n_clusters=g,
        x_means=x_means,
        sxx_inv=m[1:, 1:],
    )
    return fit, df_terms
