"""General table operators: profiles, counts, stacking, designs, checks.

Each is a DataFrame-to-DataFrame function over any table with the named
columns; aggregates combine map-side and global orderings use the
distributed numbering of :mod:`fieldwork.operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.ordering import exact_quantiles, with_row_number, with_suffix_min


class RuleViolation(RuntimeError):
    """Raised by a strict data-contract gate."""


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std (n-1), min, exact quartiles and max per numeric column."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])).alias("e")
    ).select("e.column", "e.v")
    base = long.groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column"])
    wide = q.groupBy("column").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q25"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q75"),
    )
    return base.join(wide, "column", "left").select("column", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def value_counts(df: DataFrame, column: str, include_null: bool = True) -> DataFrame:
    """Frequency of each value, most frequent first (ties by value, null last).

    Ranks are global positions over the grouped result computed with range
    partitions (``with_row_number``), so a long-tailed column with many
    distinct values is never ranked inside one task.
    """
    src = df if include_null else df.where(F.col(column).isNotNull())
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = src.count()
    ranked = with_row_number(counts, [F.desc("count"), F.asc_nulls_last(column)], "_rank")
    return ranked.select(
        column,
        "count",
        (F.col("count") / F.lit(float(total) if total else None)).alias("share"),
        F.col("_rank").cast("int").alias("rank"),
    )


def union_tagged(parts: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack tables by column name, tagging each row with its part's name."""
    out = None
    for name, part in parts.items():
        tagged = part.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def one_hot(df: DataFrame, key: str, column: Column, prefix: str = "is_") -> DataFrame:
    """Indicators for each level present except the first (sorted); null -> null."""
    lv = df.select(column.alias("_lvl")).where(F.col("_lvl").isNotNull()).distinct().collect()
    levels = sorted(r["_lvl"] for r in lv)
    base = df.select(key, column.alias("_lvl"))
    return base.select(
        key,
        *[
            F.when(F.col("_lvl").isNull(), None).otherwise((F.col("_lvl") == lvl).cast("int")).alias(f"{prefix}{lvl}")
            for lvl in levels[1:]
        ],
    )


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
    return df.where(cond).select(*columns)


def table_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-independent 64-bit checksum of the row multiset.

    Each row hashes all its values together with a null flag per column (so
    null and empty text differ); row hashes are summed as decimals and
    reduced modulo 2^64, so the result is independent of order and
    partitioning, and a duplicated row changes it.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    h = F.xxhash64(*parts).cast("decimal(20,0)")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h).alias("_s"))
    two64 = F.lit("18446744073709551616").cast("decimal(38,0)")
    two63 = F.lit("9223372036854775808").cast("decimal(38,0)")
    m = F.pmod(F.coalesce(F.col("_s"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)"), two64)
    signed = F.when(m >= two63, m - two64).otherwise(m)
    return agg.select("rows", signed.cast("long").alias("checksum"))


def bh_adjust(df: DataFrame, key: str, p: str = "p", q: float = 0.05) -> DataFrame:
    """Benjamini-Hochberg over a p-value column of any size.

    rank by (p, key); bh = min over later ranks of p*m/rank, capped at 1 -
    a distributed global numbering followed by a distributed suffix minimum.
    """
    m = df.count()
    ranked = with_row_number(df.select(key, p), [p, key], "rank")
    raw = ranked.withColumn("_raw", F.col(p) * F.lit(float(m)) / F.col("rank"))
    adj = with_suffix_min(raw, [p, key], "_raw", "_bh")
    return adj.select(
        key,
        p,
        F.col("rank").cast("int").alias("rank"),
        F.least(F.lit(1.0), F.col("_bh")).alias("bh_p"),
    ).withColumn("reject", F.col("bh_p") <= q)


def json_long_field(props: str, field: str, default: int = 0) -> Column:
    """Integer field of a JSON object text; ``default`` when absent or not integral."""
    parsed = F.from_json(F.col(props), f"`{field}` BIGINT", {"mode": "PERMISSIVE"})
    return F.coalesce(parsed[field], F.lit(default).cast("long"))


def check_rules(spark, rules: dict[str, int], strict: bool = False) -> DataFrame:
    """Rule table (rule, violations, failed); raise when strict and any rule fails."""
    rows = [(name, int(v), int(v) > 0) for name, v in rules.items()]
    failed = [r[0] for r in rows if r[2]]
    if strict and failed:
        raise RuleViolation("data contract broken: " + ", ".join(failed))
    return spark.createDataFrame(rows, "rule string, violations bigint, failed boolean")
