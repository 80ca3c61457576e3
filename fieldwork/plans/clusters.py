"""What clusters do to an experiment: power, effects per cluster, and spillover between peers.

Every statistic starts from sums per cluster, so the units of a large cluster
are added up where they are read and never meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.plans.monitoring import HALF_WIDTH, sample_variance

OUTCOMES = ("post_clicks", "converted", "retained_any")
#: Normal quantile for a power of 80 %, to six digits.
POWER = 0.841621
#: Peers up to which the chance of a tie is multiplied out; beyond, a series is as exact as a double.
EXACT_PEERS = 2000


def _long(outcomes: Sequence[str]) -> Column:
    """One row per outcome: outcome and y."""
    return F.inline(F.array(*(F.struct(F.lit(c).alias("outcome"), F.col(c).cast("long").alias("y")) for c in outcomes)))


def cluster_power(table: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Intra-cluster correlation, design effect and minimum detectable effects per outcome.

    ``table`` has one row per unit with cluster_id and whole-number outcomes.
    """
    clusters = table.select("cluster_id", _long(outcomes)).groupBy("outcome", "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"), F.sum(F.col("y") * F.col("y")).alias("squares")
    )
    n, k, total, squares = (F.col(c) for c in ("n_units", "n_clusters", "total", "squares"))
    sums = clusters.groupBy("outcome").agg(
        F.sum("n").alias("n_units"),
        F.count(F.lit(1)).alias("n_clusters"),
        F.sum("total").alias("total"),
        F.sum("squares").alias("squares"),
        F.sum(F.col("total") * F.col("total") / F.col("n")).alias("between"),
        (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("mean_size"),
    )
    msb = (F.col("between") - total * total / n) / (k - 1)
    msw = (squares - F.col("between")) / (n - k)
    size = (n - F.col("mean_size")) / (k - 1)
    variance = sample_variance(n, total, squares)
    possible = (k > 1) & (k < n) & (variance > 0)
    icc = F.when(possible, F.greatest(F.lit(0.0), (msb - msw) / (msb + (size - 1) * msw)))
    result = sums.select("outcome", "n_units", "n_clusters", icc.alias("icc"), "mean_size", variance.alias("variance"))
    effect = F.lit(1.0) + (F.col("mean_size") - 1) * F.col("icc")
    user = F.lit(HALF_WIDTH + POWER) * F.sqrt("variance") * F.sqrt(F.lit(4.0) / F.col("n_units"))
    return result.select(
        "outcome",
        "n_units",
        "n_clusters",
        "icc",
        effect.alias("design_effect"),
        user.alias("mde_user"),
        (user * F.sqrt(effect)).alias("mde_cluster"),
    )


def pooled_cluster_effects(table: DataFrame, outcome: str = "post_clicks") -> DataFrame:
    """Effect in every cluster, pulled towards the overall effect as far as its noise demands.

    The variance between clusters is estimated by moments: the spread of the
    effects beyond what their standard errors explain.
    """
    y = F.col(outcome).cast("long")
    sums = []
    for treat, arm in ((1, "treat"), (0, "control")):
        own = F.when(F.col("treat") == treat, y)
        sums += [
            F.count(F.when(F.col("treat") == treat, 1)).alias(f"n_{arm}"),
            F.coalesce(F.sum(own), F.lit(0)).alias(f"total_{arm}"),
            F.coalesce(F.sum(own * own), F.lit(0)).alias(f"squares_{arm}"),
        ]
    # one row per cluster, read several times below
    clusters = table.groupBy("cluster_id").agg(*sums).checkpoint()
    whole = clusters.agg(*(F.sum(c).alias(c) for c in clusters.columns[1:])).select(
        *(sample_variance(*(F.col(f"{c}_{arm}") for c in ("n", "total", "squares"))).alias(arm) for arm in ("treat", "control"))
    )
    spread = whole.first()
    n1, n0 = F.col("n_treat"), F.col("n_control")
    both = (n1 > 0) & (n0 > 0)
    noise = F.lit(spread.treat).cast("double") / n1 + F.lit(spread.control).cast("double") / n0
    clusters = clusters.select(
        "cluster_id",
        "n_treat",
        "n_control",
        F.when(both, F.col("total_treat") / n1 - F.col("total_control") / n0).alias("effect"),
        F.when(both, noise).alias("v"),
    )
    e, w = F.col("effect"), F.try_divide(F.lit(1.0), F.col("v"))
    first = clusters.agg(
        F.count("effect").alias("k"), F.sum(w).alias("w"), F.sum(w * w).alias("w2"), F.try_divide(F.sum(w * e), F.sum(w)).alias("m")
    ).first()
    between = 0.0
    if first.k > 1 and first.w:
        q = clusters.agg(F.sum(w * (e - first.m) * (e - first.m))).first()[0]
        between = max(0.0, (q - (first.k - 1)) / (first.w - first.w2 / first.w))
    share = F.try_divide(F.lit(1.0), F.col("v") + between)
    overall = clusters.agg(F.try_divide(F.sum(share * e), F.sum(share))).first()[0]
    pull = F.try_divide(F.lit(between) * e + F.col("v") * F.lit(overall).cast("double"), F.col("v") + between)
    return clusters.select(
        "cluster_id",
        "n_treat",
        "n_control",
        "effect",
        F.sqrt("v").alias("std_error"),
        F.lit(overall).cast("double").alias("overall_effect"),
        F.when(F.col("effect").isNull(), F.lit(overall).cast("double")).otherwise(pull).alias("pooled_effect"),
    )


def chance_of_half(peers: Column) -> Column:
    """The chance that at least half of ``peers`` units are treated, each with probability one half.

    It is one half, and for an even number also half the chance of a tie.
    """
    m = (peers / 2).cast("long")
    near = F.aggregate(F.sequence(F.lit(1), F.least(m, F.lit(EXACT_PEERS))), F.lit(1.0), lambda p, i: p * (2 * i - 1) / (2 * i))
    x = 1.0 / m
    far = (1 - x / 8 + x * x / 128 + 5 * x * x * x / 1024) / F.sqrt(F.lit(3.141592653589793) * m)
    tie = F.when(m <= EXACT_PEERS, near).otherwise(far)
    return F.when(peers % 2 == 1, F.lit(0.5)).otherwise(0.5 + tie / 2)


def exposure_effects(table: DataFrame, outcomes: Sequence[str] = ("converted", "post_clicks", "retained_any")) -> DataFrame:
    """Direct, spillover and total effect, each unit weighted by how rare its own exposure was.

    ``table`` has one row per unit with treat, cluster_id and outcomes. A unit's
    exposure is high if at least half of its cluster peers are treated. Units
    without peers take no part.
    """
    sizes = table.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"), F.sum("treat").alias("treated")).where("size > 1")
    sizes = sizes.withColumn("chance", chance_of_half(F.col("size") - 1))
    high = 2 * (F.col("treated") - F.col("treat")) >= F.col("size") - 1
    weight = 2 / F.when(high, F.col("chance")).otherwise(1 - F.col("chance"))
    units = table.join(sizes, "cluster_id").select("cluster_id", "treat", high.alias("high"), weight.alias("w"), _long(outcomes))
    conditions = {"treated_low": (1, False), "control_low": (0, False), "control_high": (0, True), "treated_high": (1, True)}
    sums = [F.count(F.lit(1)).alias("n")]
    for name, (treat, exposed) in conditions.items():
        own = (F.col("treat") == treat) & (F.col("high") == exposed)
        sums += [
            F.coalesce(F.sum(F.when(own, F.col("w") * F.col("y"))), F.lit(0.0)).alias(name),
            F.coalesce(F.sum(F.when(own, F.col("w"))), F.lit(0.0)).alias(f"w_{name}"),
        ]
    clusters = units.groupBy("outcome", "cluster_id").agg(*sums)
    effects = {"direct": "treated_low", "spillover": "control_high", "total": "treated_high"}
    contrasts = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(effect).alias("effect"),
                    *(F.col(p + a).alias(c) for p, a, c in (("", name, "a"), ("w_", name, "wa"), ("", "control_low", "b"), ("w_", "control_low", "wb"))),
                )
                for effect, name in effects.items()
            )
        )
    )
    part = F.col("a") - F.col("b")
    groups = F.count(F.lit(1))
    return clusters.select("outcome", "n", contrasts).groupBy("outcome", "effect").agg(
        (F.sum(part) / F.sum("n")).alias("estimate"),
        (F.sqrt(groups * F.var_samp(part)) / F.sum("n")).alias("std_error"),
        (F.try_divide(F.sum("a"), F.sum("wa")) - F.try_divide(F.sum("b"), F.sum("wb"))).alias("ratio_estimate"),
    )
