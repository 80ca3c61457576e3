"""Watching an experiment as it runs: effects up to each day, logging drift, and bounds for missing users.

Whatever depends on all earlier days is carried by sums that merge along the
date axis. User-days are read and shuffled once; the running totals that follow
work on a few rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.plans.experiment import WINDOW_DAYS, by_user, experiment_units, latest_user_days, user_day_panel

#: Half-width of a 95 % interval in standard errors, to six digits.
HALF_WIDTH = 1.959964


def sample_variance(n: Column, total: Column, squares: Column) -> Column:
    """Sample variance from exact sums of whole numbers; null below two values."""
    wide = "decimal(38,0)"
    spread = n.cast(wide) * squares.cast(wide) - total.cast(wide) * total.cast(wide)
    return F.when(n > 1, spread.cast("double") / n / (n - 1))


def cumulative_effects(assignments: DataFrame, users: DataFrame, user_days: DataFrame) -> DataFrame:
    """Treatment effect on clicks and conversion accumulated up to each day of the window.

    A unit's squared total grows by a known amount on each day it was seen. Those
    amounts are summed per day and arm and then accumulated over the days, so no
    day is paired with the ones before it.
    """
    units = experiment_units(assignments, users).select("user_id", "treat")
    seen = latest_user_days(user_days).where("active is not null").join(units, "user_id")
    clicks, bought = F.coalesce("clicks", F.lit(0)), F.coalesce("purchase", F.lit(0))
    upto = Window.partitionBy("user_id").orderBy("day")
    total = F.sum(clicks).over(upto)
    converted = (F.sum(bought).over(upto) > 0).cast("long")
    before = (F.sum(bought).over(upto) - bought > 0).cast("long")
    steps = seen.select(
        "day",
        "treat",
        clicks.alias("clicks"),
        (total * total - (total - clicks) * (total - clicks)).alias("squares"),
        (converted - before).alias("converted"),
    )
    daily = steps.groupBy("day", "treat").agg(*(F.sum(c).alias(c) for c in ("clicks", "squares", "converted")))
    arms = units.groupBy("treat").agg(F.count(F.lit(1)).alias("n"))
    spine = arms.select("treat", "n", F.explode(F.sequence(F.lit(1), F.lit(WINDOW_DAYS))).alias("day"))
    days = Window.partitionBy("treat").orderBy("day")

    def running(name: str) -> Column:
        return F.sum(F.coalesce(name, F.lit(0))).over(days)

    sums = ("clicks", "squares", "converted")
    spine = spine.join(daily, ["day", "treat"], "left").select("day", "treat", "n", *(running(c).alias(c) for c in sums))
    outcomes = {"post_clicks": ("clicks", "squares"), "converted": ("converted", "converted")}
    rows = [
        F.struct(F.lit(name).alias("outcome"), F.col(total).alias("total"), F.col(squares).alias("squares"))
        for name, (total, squares) in outcomes.items()
    ]
    long = spine.select("day", "treat", "n", F.inline(F.array(*rows)))
    mean, variance = F.col("total") / F.col("n"), sample_variance(F.col("n"), F.col("total"), F.col("squares"))
    long = long.select("outcome", "day", "treat", "n", mean.alias("mean"), (variance / F.col("n")).alias("error"))

    def arm(treat: int, name: str) -> Column:
        return F.max(F.when(F.col("treat") == treat, F.col(name)))

    wide = long.groupBy("outcome", "day").agg(
        F.coalesce(arm(1, "n"), F.lit(0)).alias("n_treat"),
        F.coalesce(arm(0, "n"), F.lit(0)).alias("n_control"),
        (arm(1, "mean") - arm(0, "mean")).alias("effect"),
        F.sqrt(arm(1, "error") + arm(0, "error")).alias("std_error"),
    )
    return wide.withColumns(
        {
            "ci_low": F.col("effect") - HALF_WIDTH * F.col("std_error"),
            "ci_high": F.col("effect") + HALF_WIDTH * F.col("std_error"),
        }
    )


def logging_drift(user_days: DataFrame) -> DataFrame:
    """Failed logging and mean clicks per source and log date, against all earlier dates of the source.

    Each date is reduced to exact sums first; the sums of earlier dates are
    running totals over them, so later dates change nothing before them.
    """
    latest = by_user(user_days).groupBy("user_id", "day").agg(
        F.max_by(F.struct("source", "log_date", "logged_ok", "clicks"), "ingested_at").alias("row")
    )
    clicks = F.col("row.clicks").cast("long")
    dates = latest.groupBy("row.source", "row.log_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("row.logged_ok") == 0).cast("double")).alias("failed_share"),
        F.count(clicks).alias("n"),
        F.coalesce(F.sum(clicks), F.lit(0)).alias("total"),
        F.coalesce(F.sum(clicks * clicks), F.lit(0)).alias("squares"),
    )
    earlier = Window.partitionBy("source").orderBy("log_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.select("*", *(F.sum(c).over(earlier).alias(f"{c}0") for c in ("n", "total", "squares")))
    mean, before = (F.when(F.col(f"n{i}") > 0, F.col(f"total{i}") / F.col(f"n{i}")) for i in ("", "0"))
    errors = [sample_variance(*(F.col(f"{c}{i}") for c in ("n", "total", "squares"))) / F.col(f"n{i}") for i in ("", "0")]
    error = F.sqrt(errors[0] + errors[1])
    return dates.select(
        "source",
        "log_date",
        "n_rows",
        "failed_share",
        mean.alias("mean_clicks"),
        (mean - before).alias("click_change"),
        F.when(error > 0, (mean - before) / error).alias("z"),
    )


def attrition_bounds(
    assignments: DataFrame,
    users: DataFrame,
    user_days: DataFrame,
    outcomes: Sequence[str] = ("clicks", "purchase", "active"),
) -> DataFrame:
    """Lowest and highest effect of each day that users missing from the log allow.

    The arm that is observed more often is trimmed to the other arm's share, once
    from above and once from below. Users are counted per value first, so the
    trimming runs over different values, not over users.
    """
    panel = user_day_panel(assignments, users, user_days)
    values = F.inline(F.array(*(F.struct(F.lit(c).alias("outcome"), F.col(c).cast("long").alias("value")) for c in outcomes)))
    counts = panel.select("day", "treat", values).groupBy("outcome", "day", "treat", "value").agg(F.count(F.lit(1)).alias("n"))
    cell = ["outcome", "day"]
    arm = Window.partitionBy(*cell, "treat")
    counts = counts.select(
        "*",
        F.sum("n").over(arm).alias("units"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).over(arm).alias("seen"),
    )
    share = F.col("seen") / F.col("units")
    counts = counts.withColumn("share", share).withColumn("least", F.min("share").over(Window.partitionBy(*cell)))
    # how many of the arm's observed users stay, which need not be a whole number
    kept = F.when(F.col("share") > F.col("least"), F.col("units") * F.col("least")).otherwise(F.col("seen").cast("double"))
    known = F.col("value").isNotNull()
    counts = counts.select(
        "*",
        kept.alias("kept"),
        (F.sum(F.when(known, F.col("n"))).over(arm.orderBy("value")) - F.col("n")).alias("below"),
        (F.sum(F.when(known, F.col("n"))).over(arm.orderBy(F.desc("value"))) - F.col("n")).alias("above"),
    )

    def mean(before: str) -> Column:
        """Mean of the users that stay, in order after the ones counted in ``before``."""
        taken = F.greatest(F.lit(0.0), F.least(F.col("n").cast("double"), F.col("kept") - F.col(before)))
        return F.try_divide(F.sum(taken * F.col("value")), F.max("kept"))

    arms = counts.groupBy(*cell, "treat").agg(
        F.max("share").alias("share"),
        F.try_divide(F.sum(F.col("n") * F.col("value")), F.max("seen")).alias("mean"),
        mean("below").alias("low"),
        mean("above").alias("high"),
    )

    def of(treat: int, name: str) -> Column:
        return F.max(F.when(F.col("treat") == treat, F.col(name)))

    return arms.groupBy(*cell).agg(
        of(1, "share").alias("observed_treat"),
        of(0, "share").alias("observed_control"),
        (of(1, "mean") - of(0, "mean")).alias("effect"),
        (of(1, "low") - of(0, "high")).alias("lower"),
        (of(1, "high") - of(0, "low")).alias("upper"),
    )
