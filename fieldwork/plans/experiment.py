"""The experiment analysis table and the unit-level views built on it.

Inputs are the stored assignment log, the user table and the user-day
activity log as delivered (copies, re-deliveries, late rows, rows outside the
window, failed logging). The analysis table has one row per unit with its
post-assignment outcomes; every effect estimate in the experiment jobs starts
from it.

Plan shape: the user-day log is hash-partitioned on ``user_id`` once; the
(user, day) de-duplication, the per-unit aggregation and the join to the
units all reuse that partitioning, so the largest table is shuffled exactly
once. Cluster skew does not matter here because nothing is keyed by cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources import read_table

WINDOW_DAYS = 14
ASSIGNMENT_DATE = dt.date(2026, 4, 16)
OUTCOMES = ["post_clicks", "post_purchases", "converted", "days_active", "retained_any"]


class ContractViolation(RuntimeError):
    """Raised when input data breaks a rule a job depends on."""


def clean_platform(col: str = "platform"):
    """Platform folded to lower case with surrounding spaces removed."""
    return F.lower(F.trim(F.col(col)))


#: Rows that one task merges, which bounds its memory.
TASK_ROWS = 250_000


def by_user(rows: DataFrame) -> DataFrame:
    """Deal rows to partitions by user_id, as many as keep each near ``TASK_ROWS`` rows.

    The number is set because sizes in bytes mislead here: stored and shuffled
    rows are compressed well, and merging them takes many times their size.
    """
    return rows.repartition(max(1, -(-rows.count() // TASK_ROWS)), "user_id")


def assignment_units(assignments: DataFrame) -> DataFrame:
    """One row per assigned user_id: treat, block, received (copies count once)."""
    return by_user(assignments).groupBy("user_id").agg(
        F.min("treat").alias("treat"),
        F.min("block").alias("block"),
        F.max("received").alias("received"),
        F.min("assigned_at").alias("assigned_at"),
    )


def assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """user_ids whose assignment rows are not all identical."""
    return (
        assignments.distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )


def check_assignments(assignments: DataFrame) -> None:
    """Fail when a user_id has assignment rows that differ."""
    bad = assignment_conflicts(assignments).limit(5).collect()
    if bad:
        ids = ", ".join(str(r["user_id"]) for r in bad)
        raise ContractViolation(f"assignment rows differ for user_id(s): {ids}")


LATEST_COLUMNS = ("log_date", "cluster_id", "logged_ok", "clicks", "purchase", "active", "ingested_at")


def latest_user_days(user_days: DataFrame, window_only: bool = True, columns=LATEST_COLUMNS) -> DataFrame:
    """One row per (user_id, day): the delivery with the latest ingested_at.

    Outcomes of days whose logging failed are blanked (null), so they count as
    missing rather than zero. ``arrivals`` counts deliveries of the key.

    Rows equal in (user_id, day, ingested_at) are copies, so taking each
    column's value at the latest ingested_at (one ``max_by`` per column)
    picks one delivery. Every buffer is fixed-width, which keeps the
    de-duplication a hash aggregate: no sort of the largest table. Variable
    width columns (``source``) may be asked for in ``columns`` at the price
    of a sort-based aggregate.
    """
    src = by_user(user_days)
    if window_only:
        src = src.where(F.col("day").between(1, WINDOW_DAYS))
    picked = [F.max_by(c, "ingested_at").alias(c) for c in columns if c != "ingested_at"]
    outcome = {"clicks", "purchase", "active"}
    deduped = (
        src.groupBy("user_id", "day")
        .agg(*picked, F.max("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("arrivals"))
    )
    return deduped.select(
        "user_id",
        "day",
        *[
            F.when(F.col("logged_ok") == 1, F.col(c)).alias(c) if c in outcome else F.col(c)
            for c in columns
        ],
        "arrivals",
    )


def experiment_units(assignments: DataFrame, users: DataFrame) -> DataFrame:
    """Units: user_ids present in both the assignment log and the user table."""
    return assignment_units(assignments).join(
        users.select(
            "user_id",
            clean_platform().alias("platform"),
            "cluster_id",
            "baseline_activity",
            "pre_metric",
            "signup_cohort",
        ),
        "user_id",
    )


def analysis_table_from(assignments: DataFrame, users: DataFrame, user_days: DataFrame) -> DataFrame:
    """One row per unit with post-assignment outcomes over days 1..14."""
    units = experiment_units(assignments, users)
    daily = latest_user_days(user_days)
    observed = F.col("active").isNotNull()
    per_unit = daily.groupBy("user_id").agg(
        F.sum(F.when(observed, F.col("clicks"))).alias("post_clicks"),
        F.sum(F.when(observed, F.col("purchase"))).alias("post_purchases"),
        F.count("active").alias("days_observed"),
        F.sum("active").alias("days_active"),
    )
    t = units.join(per_unit, "user_id", "left")
    return t.select(
        "user_id",
        "treat",
        "block",
        "platform",
        "cluster_id",
        "baseline_activity",
        "pre_metric",
        F.coalesce("post_clicks", F.lit(0)).cast("long").alias("post_clicks"),
        F.coalesce("post_purchases", F.lit(0)).cast("long").alias("post_purchases"),
        F.coalesce("days_observed", F.lit(0)).cast("long").alias("days_observed"),
        ((F.lit(WINDOW_DAYS) - F.coalesce("days_observed", F.lit(0))) / F.lit(float(WINDOW_DAYS))).alias(
            "missing_share"
        ),
        (F.coalesce("post_purchases", F.lit(0)) > 0).cast("int").alias("converted"),
        F.coalesce("days_active", F.lit(0)).cast("long").alias("days_active"),
        (F.coalesce("days_active", F.lit(0)) >= 1).cast("int").alias("retained_any"),
        "signup_cohort",
        "received",
    )


USER_OUTCOME_COLUMNS = [
    "user_id", "treat", "block", "platform", "cluster_id", "post_clicks", "post_purchases",
    "days_observed", "missing_share", "converted",
]
ANALYSIS_COLUMNS = [
    "user_id", "treat", "block", "platform", "cluster_id", "baseline_activity", "pre_metric",
    "post_clicks", "post_purchases", "days_observed", "missing_share", "converted", "days_active",
    "retained_any",
]


def load_analysis_table(spark: SparkSession, root: str) -> DataFrame:
    """Analysis table (with signup_cohort and received kept) from a table folder."""
    return analysis_table_from(
        read_table(spark, root, "assignments"),
        read_table(spark, root, "exp_users"),
        read_table(spark, root, "user_days"),
    )


def ignored_user_days(assignments: DataFrame, users: DataFrame, user_days: DataFrame) -> DataFrame:
    """Counts of user-day rows the analysis table ignores, by reason."""
    units = experiment_units(assignments, users).select("user_id", F.lit(1).alias("_unit"))
    tagged = user_days.join(units, "user_id", "left").select(
        "user_id",
        "day",
        F.col("day").between(1, WINDOW_DAYS).alias("in_window"),
        F.col("_unit").isNotNull().alias("is_unit"),
    )
    per_key = tagged.groupBy("user_id", "day", "in_window", "is_unit").agg(F.count(F.lit(1)).alias("n"))
    kept = F.col("in_window") & F.col("is_unit")
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(~F.col("in_window"), F.col("n"))), F.lit(0)).alias("day_out_of_window"),
        F.coalesce(F.sum(F.when(F.col("in_window") & ~F.col("is_unit"), F.col("n"))), F.lit(0)).alias("not_a_unit"),
        F.coalesce(F.sum(F.when(kept, F.col("n") - 1)), F.lit(0)).alias("repeated_delivery"),
    )
    reasons = ["day_out_of_window", "not_a_unit", "repeated_delivery"]
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("rows")) for r in reasons])
        ).alias("r")
    ).select("r.reason", "r.rows")


# --- unit-day panel and calendar ------------------------------------------------


def calendar_columns(day_col: str = "day", start: dt.date = ASSIGNMENT_DATE):
    calc = F.date_add(F.lit(start), F.col(day_col) - 1)
    dow = F.weekday(calc) + 1  # weekday() is Monday=0; ISO wants Monday=1
    return calc, dow


def user_day_panel(assignments: DataFrame, users: DataFrame, user_days: DataFrame) -> DataFrame:
    """Every unit times days 1..14 with calendar fields and the day's outcomes."""
    units = experiment_units(assignments, users).select("user_id", "treat")
    outcomes = ("clicks", "purchase", "active")
    # the days of a user, 14 at most, travel as one row: a join by user and day would deal all days anew, to few large tasks
    logged = latest_user_days(user_days).groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct(*outcomes)))).alias("_days")
    )
    panel = units.join(logged, "user_id", "left").select(
        "user_id", "treat", "_days", F.explode(F.sequence(F.lit(1), F.lit(WINDOW_DAYS))).alias("day")
    )
    calc, dow = calendar_columns()
    return panel.select(
        "user_id",
        "treat",
        "day",
        calc.alias("log_date"),
        dow.alias("dow"),
        dow.isin(6, 7).cast("int").alias("weekend"),
        *[F.try_element_at("_days", F.col("day"))[c].alias(c) for c in outcomes],
    )


def calendar_fields(user_days: DataFrame) -> DataFrame:
    calc, dow = calendar_columns()
    return user_days.select(
        "user_id",
        "day",
        calc.alias("calc_date"),
        dow.alias("dow"),
        dow.isin(6, 7).alias("weekend"),
        (calc == F.col("log_date")).alias("date_matches"),
    )


def mask_unlogged(user_days: DataFrame) -> DataFrame:
    ok = F.col("logged_ok") == 1
    return user_days.select(
        "user_id",
        "day",
        "logged_ok",
        *[F.when(ok, F.col(c)).alias(c) for c in ("clicks", "purchase", "active")],
    )


def daily_arm_metrics(assignments: DataFrame, users: DataFrame, user_days: DataFrame) -> DataFrame:
    """Per (day, arm): purchase rate, mean clicks and missing share of the panel."""
    panel = user_day_panel(assignments, users, user_days)
    return (
        panel.groupBy("day", "treat")
        .agg(
            F.avg("purchase").alias("purchase_rate"),
            F.avg("clicks").alias("mean_clicks"),
            F.avg(F.col("active").isNull().cast("double")).alias("missing_share"),
        )
        .select(
            F.date_add(F.lit(ASSIGNMENT_DATE), F.col("day") - 1).alias("log_date"),
            "day",
            "treat",
            "purchase_rate",
            "mean_clicks",
            "missing_share",
        )
    )


def late_arrival_report(user_days: DataFrame) -> DataFrame:
    """Per log date: rows, late rows (> 24 h after the day ended) and delay profile."""
    from fieldwork.operators.ordering import exact_quantiles

    # end of the log date as UTC epoch microseconds: independent of the session time zone
    day_end_us = F.unix_date(F.date_add("log_date", 1)).cast("long") * F.lit(86_400_000_000)
    delay_h = (F.unix_micros("ingested_at") - day_end_us) / F.lit(3.6e9)
    rows = user_days.select("log_date", delay_h.alias("delay_h"))
    base = rows.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay_h") > 24.0, F.lit(1))).alias("n_late"),
        F.max("delay_h").alias("max_delay_hours"),
    )
    p99 = exact_quantiles(rows, "delay_h", [0.99], ["log_date"]).select(
        "log_date", F.col("quantile").alias("p99_delay_hours")
    )
    return base.join(p99, "log_date", "left").select(
        "log_date",
        "n_rows",
        "n_late",
        (F.col("n_late") / F.col("n_rows")).alias("share_late"),
        "max_delay_hours",
        "p99_delay_hours",
    )


def cluster_daily_activity(user_days: DataFrame) -> DataFrame:
    """Per (cluster, day): rows, active rows, clicks and users after de-duplication.

    After keeping one row per (user_id, day) every row of a (cluster, day)
    group is a different user, so n_users equals n_rows without a distinct
    aggregate. The grouping uses map-side partial aggregation, so the hot
    cluster costs the same as the others.
    """
    daily = latest_user_days(user_days)
    return daily.groupBy("cluster_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("active") == 1, F.lit(1))).alias("n_active"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
        F.count(F.lit(1)).alias("n_users"),
    )


def semi_anti_split(users: DataFrame, user_days: DataFrame) -> DataFrame:
    """has_activity = 1 for users with a logged active day in the window."""
    active_users = (
        user_days.where(F.col("day").between(1, WINDOW_DAYS) & (F.col("active") == 1))
        .select("user_id")
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    return users.select("user_id").join(active_users, "user_id", "left").select(
        "user_id", F.coalesce("_hit", F.lit(0)).alias("has_activity")
    )


def join_many_to_one(user_days: DataFrame, assignments: DataFrame) -> DataFrame:
    """Left join of the log to assignments; fails if a right key repeats."""
    right = assignments.distinct()
    dup = right.groupBy("user_id").count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ContractViolation(
            "right side of a many-to-one join repeats user_id(s): " + ", ".join(str(r["user_id"]) for r in dup)
        )
    return user_days.select("user_id", "day", "clicks", "ingested_at").join(
        right.select("user_id", "treat", "block"), "user_id", "left"
    )


def cluster_exposure(assignments: DataFrame, users: DataFrame) -> DataFrame:
    """Treated share of each unit's cluster and the leave-one-out peer share.

    Cluster totals come from a partial aggregation joined back on cluster_id,
    not from a window, so the hot cluster is never processed by one task.
    """
    units = experiment_units(assignments, users).select("user_id", "cluster_id", "treat")
    totals = units.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.sum("treat").alias("_treated")
    )
    return units.join(totals, "cluster_id").select(
        "user_id",
        "cluster_id",
        "treat",
        "cluster_size",
        (F.col("_treated") / F.col("cluster_size")).alias("cluster_share"),
        F.when(
            F.col("cluster_size") > 1,
            (F.col("_treated") - F.col("treat")) / (F.col("cluster_size") - 1),
        ).alias("peer_share"),
    )
