"""Blocking and randomised assignment of experiment users.

Blocks come from the distribution of ``baseline_activity``: either cut at
exact, linearly interpolated decile edges (ties share a block) or split into
ten equal-count groups by rank. Treatment is a salted hash of the user id, so
a user's arm never depends on which other users are present, and the stored
assignment is written once and only extended afterwards.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.random import bernoulli
from fieldwork.operators.ordering import exact_quantiles, with_row_number
from fieldwork.session import shared_dir

DECILES = [k / 10 for k in range(1, 10)]


def decile_edges(users: DataFrame, value: str = "baseline_activity") -> list[float]:
    """The nine exact decile edges (interpolated), in increasing order."""
    q = exact_quantiles(users, value, DECILES).collect()
    return [r["quantile"] for r in sorted(q, key=lambda r: r["prob"])]


def block_quantile(users: DataFrame, value: str = "baseline_activity") -> DataFrame:
    """block = 1 + number of decile edges strictly below the value."""
    edges = decile_edges(users, value)
    block = F.lit(1)
    for e in edges:
        block = block + (F.col(value) > F.lit(float(e))).cast("int")
    return users.where(F.col(value).isNotNull()).select("user_id", value, block.alias("block"))


def block_ntile(users: DataFrame, value: str = "baseline_activity", n_blocks: int = 10) -> DataFrame:
    """Ten equal-count blocks by rank (ties split by user_id); larger blocks first."""
    data = users.where(F.col(value).isNotNull()).select("user_id", value)
    n = data.count()
    ranked = with_row_number(data, [value, "user_id"], "_rk")
    q, r = divmod(n, n_blocks)
    big = r * (q + 1)
    k = F.col("_rk")
    if q == 0:
        block = k.cast("int")
    else:
        block = F.when(k <= big, F.floor((k - 1) / (q + 1)) + 1).otherwise(
            F.lit(r) + F.floor((k - big - 1) / q) + 1
        )
    return ranked.select("user_id", block.cast("int").alias("block"))


def assign_within_block(
    users: DataFrame,
    salt: str = "assign-v1",
    assignment_date: dt.date = dt.date(2026, 4, 16),
    p: float = 0.5,
) -> DataFrame:
    """Bernoulli(p) treatment per user from md5(user_id, salt), with its block."""
    blocks = block_quantile(users)
    full = users.select("user_id").join(blocks.select("user_id", "block"), "user_id", "left")
    return full.select(
        "user_id",
        "block",
        bernoulli(p, F.col("user_id"), F.lit(salt)).alias("treat"),
        F.lit(assignment_date).alias("assignment_date"),
    )


def store_assignment(spark: SparkSession, fresh: DataFrame, path: str) -> DataFrame:
    """Write the assignment once; later runs only append users not yet stored.

    Existing rows are never rewritten, so a rerun (or a run with more users)
    leaves every stored user's block, arm and date unchanged.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        stored = spark.read.parquet(path)
        new = fresh.join(stored.select("user_id"), "user_id", "left_anti")
        new.write.mode("append").parquet(path)
    else:
        fresh.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def assignment_store_path(spark: SparkSession, source_root: str, salt: str) -> str:
    """Stable location of the stored assignment for one source and salt."""
    tag = hashlib.md5(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/fieldwork/assignment/{tag}-{salt}"


def assign_receipt(assignments: DataFrame, p: float = 0.8, salt: str = "receipt-v1") -> DataFrame:
    """Non-compliance: control never receives; treated receive with probability p."""
    units = assignments.groupBy("user_id").agg(F.min("treat").alias("treat"))
    return units.select(
        "user_id",
        "treat",
        F.when(F.col("treat") == 1, bernoulli(p, F.col("user_id"), F.lit(salt))).otherwise(F.lit(0)).alias(
            "received"
        ),
    )
