"""Treatment-effect estimates and randomisation checks on the analysis table.

Every estimate here is one or two aggregation passes over the unit table:
conditional averages for differences in means, the moment / score passes of
:mod:`fieldwork.operators.linear` for regressions, and replicate expansion
for A/A splits. Results are a few rows per outcome and are assembled into
DataFrames at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions.random import hash_normal
from fieldwork.functions.stats import Z_80, Z_975, normal_sf_two_sided, t_ppf, t_sf_two_sided
from fieldwork.operators.linear import indicator_columns, ols, ols_cr2, tsls
from fieldwork.plans.experiment import OUTCOMES


def _rows_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def diff_in_means(table: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Per outcome: arm sizes, arm means and their difference, one pass."""
    t1 = F.col("treat") == 1
    t0 = F.col("treat") == 0
    aggs = [F.count(F.when(t1, 1)).alias("n_treat"), F.count(F.when(t0, 1)).alias("n_control")]
    for y in outcomes:
        aggs += [F.avg(F.when(t1, F.col(y))).alias(f"{y}__t"), F.avg(F.when(t0, F.col(y))).alias(f"{y}__c")]
    wide = table.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(y).alias("outcome"),
                        F.col("n_treat"),
                        F.col("n_control"),
                        F.col(f"{y}__t").alias("mean_treat"),
                        F.col(f"{y}__c").alias("mean_control"),
                        (F.col(f"{y}__t") - F.col(f"{y}__c")).alias("ate"),
                    )
                    for y in outcomes
                ]
            )
        ).alias("r")
    ).select("r.*")


def balance_means(table: DataFrame) -> DataFrame:
    return (
        table.groupBy("treat")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("baseline_activity").alias("mean_baseline_activity"),
            F.avg("pre_metric").alias("mean_pre_metric"),
            F.avg(F.when(F.col("platform").isNotNull(), (F.col("platform") == "ios").cast("double"))).alias(
                "share_ios"
            ),
        )
    )


def balance_smd(table: DataFrame, variables: Sequence[str] = ("baseline_activity", "pre_metric")) -> DataFrame:
    t1 = F.col("treat") == 1
    t0 = F.col("treat") == 0
    aggs = []
    for v in variables:
        aggs += [
            F.avg(F.when(t1, F.col(v))).alias(f"{v}__mt"),
            F.avg(F.when(t0, F.col(v))).alias(f"{v}__mc"),
            F.var_samp(F.when(t1, F.col(v))).alias(f"{v}__vt"),
            F.var_samp(F.when(t0, F.col(v))).alias(f"{v}__vc"),
        ]
    wide = table.agg(*aggs)

    def smd(v):
        den = F.sqrt((F.col(f"{v}__vc") + F.col(f"{v}__vt")) / 2)
        return F.when(den > 0, (F.col(f"{v}__mt") - F.col(f"{v}__mc")) / den)

    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), smd(v).alias("smd")) for v in variables])).alias("r")
    ).select("r.*")


def block_design(table: DataFrame, block_col: str = "block"):
    """Add block indicators (smallest level dropped) named C(block)[T.k]."""
    with_dummies, names, levels = indicator_columns(table, block_col, prefix="_blk")
    labels = [f"C({block_col})[T.{lvl}]" for lvl in levels[1:]]
    return with_dummies, names, labels


REGRESSION_COVARIATES = ["treat", "baseline_activity", "pre_metric"]


def adjusted_effects(table: DataFrame, outcomes: Sequence[str], covariates=REGRESSION_COVARIATES):
    """Cluster-robust fits of each outcome on covariates and block effects.

    One moment pass and one score pass serve all outcomes.
    """
    design, dummies, labels = block_design(table)
    xs = [*covariates, *dummies]
    fits = ols(
        design.withColumn("treat", F.col("treat").cast("double")),
        list(outcomes),
        xs,
        errors="cluster",
        cluster="cluster_id",
        term_names=[*covariates, *labels],
        intercept_name="Intercept",
    )
    return fits


def ols_cluster_table(spark: SparkSession, table: DataFrame, outcome: str = "converted") -> DataFrame:
    fit = adjusted_effects(table, [outcome])[outcome]
    rows = []
    for term, b, se in zip(fit.terms, fit.coef, fit.std_error):
        z = b / se if se > 0 else float("nan")
        rows.append((term, float(b), float(se), float(z), normal_sf_two_sided(z), float(b - Z_975 * se), float(b + Z_975 * se)))
    return _rows_df(
        spark, rows, "term string, coef double, std_err double, z double, p double, ci_low double, ci_high double"
    )


def ols_cluster_cr2_table(spark: SparkSession, table: DataFrame, outcome: str = "converted") -> DataFrame:
    """CR2 cluster-robust fit of an outcome on treatment, covariates and block effects.

    Errors follow the small-cluster correction of Bell and McCaffrey; each
    coefficient gets its own Satterthwaite degrees of freedom, which set its
    t p-value and 95% interval. Clusters are ``cluster_id``.
    """
    design, dummies, labels = block_design(table)
    fit, dfs = ols_cr2(
        design.withColumn("treat", F.col("treat").cast("double")),
        outcome,
        [*REGRESSION_COVARIATES, *dummies],
        "cluster_id",
        term_names=[*REGRESSION_COVARIATES, *labels],
        intercept_name="(Intercept)",
    )
    rows = []
    for term, b, se, d in zip(fit.terms, fit.coef, fit.std_error, dfs):
        stat = b / se if se > 0 else float("nan")
        ok = se > 0 and d > 0 and math.isfinite(d)
        p = t_sf_two_sided(stat, d) if ok else float("nan")
        half = t_ppf(0.975, d) * se if ok else float("nan")
        rows.append((term, float(b), float(se), float(stat), float(p), float(b - half), float(b + half), float(d), outcome))
    return _rows_df(
        spark,
        rows,
        "term string, estimate double, std_error double, statistic double, p_value double, "
        "conf_low double, conf_high double, df double, outcome string",
    )


def effect_report(spark: SparkSession, table: DataFrame, outcomes=("converted", "post_clicks", "retained_any")) -> DataFrame:
    dim = {r["outcome"]: r["ate"] for r in diff_in_means(table, outcomes).collect()}
    fits = adjusted_effects(table, outcomes)
    rows = []
    for y in outcomes:
        b, se = fits[y].term("treat")
        rows.append((y, dim[y], b, se, normal_sf_two_sided(b / se) if se > 0 else float("nan")))
    return _rows_df(
        spark, rows, "outcome string, ate_diff_in_means double, ate_regression double, se_clustered double, p_value double"
    )


def bh_adjust_values(pvals: Sequence[float]) -> list[float]:
    """Benjamini-Hochberg adjusted values of a short list (driver-side)."""
    m = len(pvals)
    order = sorted(range(m), key=lambda i: (pvals[i], i))
    adj = [0.0] * m
    running = 1.0
    for rank in range(m, 0, -1):
        i = order[rank - 1]
        running = min(running, pvals[i] * m / rank)
        adj[i] = min(running, 1.0)
    return adj


MULTIPLE_OUTCOMES = ["post_clicks", "post_purchases", "converted", "days_active", "retained_any", "days_observed"]


def multiple_testing(spark: SparkSession, table: DataFrame, outcomes=MULTIPLE_OUTCOMES, q: float = 0.05) -> DataFrame:
    fits = adjusted_effects(table, outcomes)
    taus, ps = [], []
    for y in outcomes:
        b, se = fits[y].term("treat")
        taus.append(b)
        ps.append(normal_sf_two_sided(b / se) if se > 0 else float("nan"))
    adj = bh_adjust_values(ps)
    rows = [(y, t, p, a, int(a <= q)) for y, t, p, a in zip(outcomes, taus, ps, adj)]
    return _rows_df(
        spark, rows, "outcome string, tau_hat double, p_value double, bh_p_value double, significant_q05 int"
    )


def placebo_test(spark: SparkSession, table: DataFrame) -> DataFrame:
    design, dummies, labels = block_design(table.where(F.col("pre_metric").isNotNull() & F.col("block").isNotNull()))
    fit = ols(
        design.withColumn("treat", F.col("treat").cast("double")),
        "pre_metric",
        ["treat", *dummies],
        term_names=["treat", *labels],
        intercept_name="Intercept",
    )
    rows = [(t, b, s, st, p) for t, b, s, st, p in fit.rows("t")]
    return _rows_df(spark, rows, "term string, coef double, std_err double, t double, p double")


def placebo_outcome_columns(salt: str = "placebo-v1"):
    """Nine pre-treatment placebo outcomes: covariate combinations, one with noise per unit."""
    noise = hash_normal(F.col("user_id"), F.lit(salt))
    b = F.coalesce(F.col("baseline_activity"), F.lit(0.0))
    m = F.coalesce(F.col("pre_metric"), F.lit(0.0))
    ios = (F.col("platform") == "ios").cast("double")
    web = (F.col("platform") == "web").cast("double")
    return {
        "placebo_baseline": b,
        "placebo_pre_metric": m,
        "placebo_log_baseline": F.log1p(F.greatest(b, F.lit(0.0))),
        "placebo_sum": b + m,
        "placebo_product": b * m,
        "placebo_ios": F.coalesce(ios, F.lit(0.0)),
        "placebo_web": F.coalesce(web, F.lit(0.0)),
        "placebo_gap": b - m,
        "placebo_mixed": 0.5 * b - 0.3 * m + noise,
    }


def placebo_outcomes(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Placebo outcomes and the real outcome, each regressed on treatment."""
    cols = placebo_outcome_columns()
    data = table.select("*", *[c.alias(n) for n, c in cols.items()])
    outcomes = ["converted", *cols]
    # covariates are the raw material of the placebos, so only treat and blocks enter
    fits = adjusted_effects(data, outcomes, covariates=["treat"])
    ps, rows = [], []
    for y in outcomes:
        b, se = fits[y].term("treat")
        p = normal_sf_two_sided(b / se) if se > 0 else float("nan")
        ps.append(p)
        rows.append([y, "real" if y == "converted" else "placebo", b, se, p])
    adj = bh_adjust_values(ps)
    out = [tuple(r + [a]) for r, a in zip(rows, adj)]
    return _rows_df(
        spark, out, "outcome string, kind string, tau_hat double, std_err double, p_value double, bh_p_value double"
    )


def ate_blocked(table: DataFrame, outcome: str = "converted") -> DataFrame:
    per_block = (
        table.where(F.col("block").isNotNull())
        .groupBy("block")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.avg(F.when(F.col("treat") == 1, F.col(outcome))).alias("_mt"),
            F.avg(F.when(F.col("treat") == 0, F.col(outcome))).alias("_mc"),
        )
        .where(F.col("_mt").isNotNull() & F.col("_mc").isNotNull())
        .select("block", "n_units", (F.col("_mt") - F.col("_mc")).alias("ate"))
    )
    total = per_block.agg(F.sum("n_units")).first()[0] or 0
    weighted = per_block.select("block", "n_units", "ate", (F.col("n_units") / F.lit(total)).alias("weight"))
    overall = weighted.agg(
        F.lit(None).cast("int").alias("block"),
        F.sum("n_units").cast("long").alias("n_units"),
        F.sum(F.col("weight") * F.col("ate")).alias("ate"),
        F.lit(1.0).alias("weight"),
    )
    return weighted.unionByName(overall)


def hte_subgroups(table: DataFrame, outcome: str = "converted") -> DataFrame:
    dims = table.select(
        "treat",
        F.col(outcome).alias("_y"),
        F.explode(
            F.array(
                F.struct(F.lit("platform").alias("dimension"), F.col("platform").alias("level")),
                F.struct(F.lit("signup_cohort").alias("dimension"), F.col("signup_cohort").alias("level")),
            )
        ).alias("d"),
    ).select("treat", "_y", "d.dimension", "d.level")
    t1, t0 = F.col("treat") == 1, F.col("treat") == 0
    g = (
        dims.where(F.col("level").isNotNull())
        .groupBy("dimension", "level")
        .agg(
            F.count(F.when(t1, 1)).alias("n_treat"),
            F.count(F.when(t0, 1)).alias("n_control"),
            F.avg(F.when(t1, F.col("_y"))).alias("_mt"),
            F.avg(F.when(t0, F.col("_y"))).alias("_mc"),
            F.var_samp(F.when(t1, F.col("_y"))).alias("_vt"),
            F.var_samp(F.when(t0, F.col("_y"))).alias("_vc"),
        )
    )
    return g.select(
        "dimension",
        "level",
        "n_treat",
        "n_control",
        (F.col("_mt") - F.col("_mc")).alias("ate"),
        F.sqrt(F.col("_vt") / F.col("n_treat") + F.col("_vc") / F.col("n_control")).alias("se"),
    )


def attrition_check(table: DataFrame) -> DataFrame:
    rows = table.select(
        "treat",
        "missing_share",
        F.explode(F.array(F.struct(F.col("platform").alias("p")), F.struct(F.lit("all").alias("p")))).alias("g"),
    ).select("treat", "missing_share", F.col("g.p").alias("platform"))
    g = rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.avg(F.when(F.col("treat") == 1, F.col("missing_share"))).alias("mean_missing_treat"),
        F.avg(F.when(F.col("treat") == 0, F.col("missing_share"))).alias("mean_missing_control"),
    )
    return g.select(
        "platform", "n_units", "mean_missing_treat", "mean_missing_control",
        (F.col("mean_missing_treat") - F.col("mean_missing_control")).alias("diff"),
    )


def mde(table: DataFrame, outcomes=("post_clicks", "converted", "retained_any")) -> DataFrame:
    t1, t0 = F.col("treat") == 1, F.col("treat") == 0
    aggs = [F.count(F.when(t1, 1)).alias("n_treat"), F.count(F.when(t0, 1)).alias("n_control")]
    for y in outcomes:
        aggs += [F.stddev_samp(F.col(y)).alias(f"{y}__sd"), F.avg(F.when(t0, F.col(y))).alias(f"{y}__mc")]
    wide = table.agg(*aggs)
    k = Z_975 + Z_80

    def row(y):
        m = F.lit(k) * F.col(f"{y}__sd") * F.sqrt(1.0 / F.col("n_treat") + 1.0 / F.col("n_control"))
        return F.struct(
            F.lit(y).alias("outcome"),
            F.col("n_treat"),
            F.col("n_control"),
            F.col(f"{y}__sd").alias("sd"),
            m.alias("mde"),
            F.when(F.col(f"{y}__mc") != 0, m / F.col(f"{y}__mc")).alias("relative_mde"),
        )

    return wide.select(F.explode(F.array(*[row(y) for y in outcomes])).alias("r")).select("r.*")


def histogram_bins(table: DataFrame, value: str = "post_clicks", bins: int = 60) -> DataFrame:
    """Equal-width histogram by arm, every bin listed, empty bins with count 0."""
    lo, hi = table.agg(F.min(value).cast("double"), F.max(value).cast("double")).first()
    lo = 0.0 if lo is None else lo
    hi = lo if hi is None else hi
    w = (hi - lo) / bins if hi > lo else 1.0
    binned = table.select("treat", F.col(value).cast("double").alias("_x"))
    span = F.lit(hi - lo if hi > lo else float(bins))
    raw_bin = F.floor((F.col("_x") - F.lit(lo)) * bins / span).cast("int") + 1
    counts = (
        binned.where(F.col("_x").isNotNull())
        .select("treat", F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).alias("bin"))
        .groupBy("treat", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    arms = table.groupBy("treat").agg(F.count(F.lit(1)).alias("_n"))
    grid = arms.select(
        "treat", "_n", F.lit(lo).alias("_lo"), F.lit(w).alias("_w"),
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
    )
    return grid.join(counts, ["treat", "bin"], "left").select(
        "treat",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def spillover_effect(spark: SparkSession, table: DataFrame, exposure: DataFrame) -> DataFrame:
    data = (
        table.join(exposure.select("user_id", "peer_share"), "user_id")
        .where(F.col("peer_share").isNotNull())
        .withColumn("treat", F.col("treat").cast("double"))
    )
    naive = ols(data, "converted", ["treat"], errors="cluster", cluster="cluster_id")
    adj = ols(data, "converted", ["treat", "peer_share"], errors="cluster", cluster="cluster_id")
    rows = [
        ("naive", *naive.term("treat"), None, naive.n),
        ("exposure_adjusted", *adj.term("treat"), adj.term("peer_share")[0], adj.n),
    ]
    return _rows_df(spark, rows, "model string, treat_coef double, treat_se double, peer_coef double, n bigint")


def first_stage_table(assignments: DataFrame) -> DataFrame:
    d = assignments.select("user_id", "treat", "received").distinct().where(F.col("received").isNotNull())
    return d.agg(
        F.avg(F.when(F.col("treat") == 1, F.col("received"))).alias("received_treat"),
        F.avg(F.when(F.col("treat") == 0, F.col("received"))).alias("received_control"),
        F.count(F.when((F.col("treat") == 0) & (F.col("received") == 1), 1)).alias("n_contaminated"),
    ).select(
        "received_treat",
        "received_control",
        (F.col("received_treat") - F.col("received_control")).alias("first_stage"),
        "n_contaminated",
    )


def noncompliance_report(spark: SparkSession, table: DataFrame, outcomes=("converted", "post_clicks", "retained_any")) -> DataFrame:
    data = table.where(F.col("received").isNotNull()).withColumn("treat", F.col("treat").cast("double")).withColumn(
        "received", F.col("received").cast("double")
    )
    design, dummies, _ = block_design(data)
    itt = ols(design, [*outcomes, "received"], ["treat", *dummies], errors="cluster", cluster="cluster_id")
    fs = itt["received"].term("treat")[0]
    ivs = tsls(design, list(outcomes), endog=["received"], instruments=["treat"], exog=dummies, cluster="cluster_id")
    rows = []
    for y in outcomes:
        b_itt, se_itt = itt[y].term("treat")
        b_tot, se_tot = ivs[y].term("received")
        rows.append((y, b_itt, se_itt, fs, b_tot, se_tot, normal_sf_two_sided(b_tot / se_tot) if se_tot > 0 else float("nan")))
    return _rows_df(
        spark,
        rows,
        "outcome string, itt double, itt_se double, first_stage double, tot double, tot_se double, tot_p double",
    )


def itt_table(spark: SparkSession, table: DataFrame, outcomes=("converted", "post_clicks", "retained_any")) -> DataFrame:
    """Intention-to-treat: each outcome on treat and block effects, cluster-robust errors.

    All outcomes share one moment pass and one score pass; p-values are
    two-sided normal.
    """
    data = table.withColumn("treat", F.col("treat").cast("double"))
    design, dummies, _ = block_design(data)
    fits = ols(design, list(outcomes), ["treat", *dummies], errors="cluster", cluster="cluster_id")
    rows = []
    for y in outcomes:
        b, se = fits[y].term("treat")
        z = b / se if se > 0 else float("nan")
        rows.append((y, b, se, z, normal_sf_two_sided(z), fits[y].n, fits[y].n_clusters))
    return _rows_df(
        spark, rows, "outcome string, itt double, std_err double, z double, p_value double, n bigint, n_clusters bigint"
    )


def tot_2sls_table(spark: SparkSession, table: DataFrame, outcomes=("converted", "post_clicks", "retained_any")) -> DataFrame:
    """Treatment-on-treated by two-stage least squares per outcome.

    ``received`` is instrumented by ``treat``; block indicators enter both
    stages; errors are cluster-robust by cluster_id with projected regressors
    and structural residuals. Units with unknown receipt are dropped.
    """
    data = table.where(F.col("received").isNotNull()).select(
        "*", F.col("treat").cast("double").alias("_z"), F.col("received").cast("double").alias("_d")
    )
    design, dummies, _ = block_design(data)
    first = ols(design, "_d", ["_z", *dummies])
    ivs = tsls(design, list(outcomes), endog=["_d"], instruments=["_z"], exog=dummies, cluster="cluster_id")
    rows = []
    for y in outcomes:
        iv = ivs[y]
        b, se = iv.term("_d")
        z = b / se if se > 0 else float("nan")
        rows.append((y, b, se, z, normal_sf_two_sided(z), first.term("_z")[0], iv.n))
    return _rows_df(
        spark,
        rows,
        "outcome string, tot double, std_err double, z double, p_value double, first_stage double, n bigint",
    )


def multi_outcome_fit(spark: SparkSession, table: DataFrame, outcomes=MULTIPLE_OUTCOMES) -> DataFrame:
    """Treatment coefficient of many outcomes from one shared regression pass.

    Design as in the effect report (treat, baseline_activity, pre_metric,
    block effects); one moment pass and one cluster score pass serve every
    outcome, instead of one job per outcome.
    """
    fits = adjusted_effects(table, outcomes)
    rows = []
    for y in outcomes:
        b, se = fits[y].term("treat")
        z = b / se if se > 0 else float("nan")
        rows.append((y, b, se, z, normal_sf_two_sided(z), fits[y].n, float(fits[y].r_squared)))
    return _rows_df(
        spark,
        rows,
        "outcome string, tau_hat double, std_err double, z double, p_value double, n bigint, r_squared double",
    )


# --- A/A splits ------------------------------------------------------------------

_BUCKET_BITS = 20  # upper bound on hash-bucket bits per replicate


def aa_test(table: DataFrame, iters: int = 200, salt: str = "aa-v1", outcome: str = "converted") -> DataFrame:
    """Difference in mean outcome between two halves of control, per replicate.

    Replicate ``iter`` ranks control units by a hash of (user_id, iter, salt) and
    puts the first floor(n/2) in group A. Instead of sorting iters x units,
    the rank threshold is found by selection: counts per (iter, hash bucket)
    locate the bucket holding the split point, and only units of that bucket
    are ranked exactly. Expansion to replicates is a generator, not a join.
    """
    ctrl = table.where(F.col("treat") == 0).select("user_id", F.col(outcome).cast("double").alias("_y"))
    n_ctrl, s_ctrl = ctrl.agg(F.count(F.lit(1)), F.sum("_y")).first()
    s_ctrl = s_ctrl or 0.0
    # about sqrt(n) buckets per replicate balances the per-bucket table (iters x buckets)
    # against the boundary bucket ranked exactly (iters x n / buckets)
    bits = min(_BUCKET_BITS, max(4, round(math.log2(max(n_ctrl, 1)) / 2)))
    # 32-bit key from a JVM-side 64-bit hash of (user_id, iter, salt): no string building per row
    h = F.shiftrightunsigned(F.xxhash64(F.col("user_id"), F.col("iter"), F.lit(salt)), 32)
    rep = ctrl.select("user_id", "_y", F.explode(F.sequence(F.lit(1), F.lit(iters))).alias("iter")).select(
        "user_id", "_y", "iter", h.alias("_h")
    ).withColumn("_b", F.shiftright("_h", 32 - bits))
    per_bucket = rep.groupBy("iter", "_b").agg(F.count(F.lit(1)).alias("_c"), F.sum("_y").alias("_sy"))
    from pyspark.sql import Window

    cum = F.sum("_c").over(Window.partitionBy("iter").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    located = (
        per_bucket.withColumn("_k", F.lit(n_ctrl // 2))
        .withColumn("_cum", cum)
        .withColumn("_before", F.col("_cum") - F.col("_c"))
    )
    # buckets fully inside group A, and the one bucket holding the split point
    full = located.where(F.col("_cum") <= F.col("_k")).groupBy("iter").agg(
        F.sum("_c").alias("_na_full"), F.sum("_sy").alias("_sa_full")
    )
    edge = located.where((F.col("_before") < F.col("_k")) & (F.col("_cum") > F.col("_k"))).select(
        "iter", "_b", (F.col("_k") - F.col("_before")).alias("_need")
    )
    # one row per replicate; by its size on file the expanded table would look small enough to broadcast instead
    edge_rows = rep.join(F.broadcast(edge), ["iter", "_b"])
    ranked = edge_rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy("iter").orderBy("_h", "user_id"))
    ).where(F.col("_r") <= F.col("_need"))
    part = ranked.groupBy("iter").agg(F.count(F.lit(1)).alias("_na_edge"), F.sum("_y").alias("_sa_edge"))
    iters_df = rep.sparkSession.range(1, iters + 1).select(F.col("id").cast("int").alias("iter"))
    res = (
        iters_df.join(full, "iter", "left")
        .join(part, "iter", "left")
        .select(
            "iter",
            (F.coalesce("_na_full", F.lit(0)) + F.coalesce("_na_edge", F.lit(0))).alias("_na"),
            (F.coalesce("_sa_full", F.lit(0.0)) + F.coalesce("_sa_edge", F.lit(0.0))).alias("_sa"),
            F.lit(n_ctrl).alias("_n"),
            F.lit(float(s_ctrl)).alias("_s"),
        )
    )
    return res.select(
        F.col("iter").cast("int").alias("iter"),
        (F.col("_sa") / F.col("_na") - (F.col("_s") - F.col("_sa")) / (F.col("_n") - F.col("_na"))).alias(
            "aa_effect"
        ),
    )


# --- randomisation inference -------------------------------------------------------

_HYPER_SCHEMA = T.StructType(
    [T.StructField("perm", T.IntegerType()), T.StructField("treated_successes", T.LongType())]
)


def _hypergeometric_batches(seed: int):
    def draw(batches):
        import pandas as pd

        for pdf in batches:
            out = np.empty(len(pdf), dtype=np.int64)
            for i, (perm, block, n, k, c) in enumerate(
                zip(pdf["perm"], pdf["block"], pdf["n"], pdf["k"], pdf["c"])
            ):
                rng = np.random.default_rng([seed, int(perm), int(block) & 0x7FFFFFFF])
                out[i] = rng.hypergeometric(int(c), int(n - c), int(k)) if k > 0 and n > 0 else 0
            yield pd.DataFrame({"perm": pdf["perm"].astype("int32"), "treated_successes": out})

    return draw


def randomization_inference(
    spark: SparkSession, table: DataFrame, n_perm: int = 1000, seed: int = 20260416, outcome: str = "converted"
) -> DataFrame:
    """Permutation p-value of the difference in means, treatment permuted in blocks.

    With arm sizes fixed per block, the permuted difference depends only on
    how many units with outcome 1 land in treatment in each block, which is
    hypergeometric in (block size, block successes, block treated). The data
    pass reduces the table to those per-block counts; each (permutation,
    block) draw is then a seeded hypergeometric variate, so the null
    distribution is exact for a 0/1 outcome and costs perms x blocks, not
    perms x units.
    """
    data = table.where(F.col("block").isNotNull()).select("block", "treat", F.col(outcome).alias("_y"))
    binary = data.where(~F.col("_y").isin(0, 1)).limit(1).count() == 0
    if not binary:
        raise ValueError("randomization_inference expects a 0/1 outcome")
    blocks = data.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("treat")).alias("k"),
        F.sum("_y").alias("c"),
        F.sum(F.when(F.col("treat") == 1, F.col("_y"))).alias("c_t"),
    )
    totals = blocks.agg(
        F.sum("n").alias("N"), F.sum("k").alias("K"), F.sum("c").alias("C"), F.sum("c_t").alias("CT")
    ).first()
    n_all, k_all, c_all = int(totals["N"]), int(totals["K"]), int(totals["C"])

    def diff(ct):
        return ct / k_all - (c_all - ct) / (n_all - k_all)

    observed = diff(float(totals["CT"] or 0))
    perms = blocks.select(
        F.explode(F.sequence(F.lit(1), F.lit(n_perm))).alias("perm"), "block", "n", "k", "c"
    ).repartition(max(1, min(64, n_perm // 50)), "perm")
    draws = perms.mapInPandas(_hypergeometric_batches(seed), _HYPER_SCHEMA)
    per_perm = draws.groupBy("perm").agg(F.sum("treated_successes").alias("ct"))
    d = (F.col("ct") / F.lit(k_all)) - (F.lit(c_all) - F.col("ct")) / F.lit(n_all - k_all)
    tol = 1e-12
    return per_perm.agg(
        F.lit(observed).alias("observed"),
        F.avg((F.abs(d) >= F.lit(abs(observed) - tol)).cast("double")).alias("p_value"),
        F.lit(n_perm).cast("int").alias("n_perm"),
    )
