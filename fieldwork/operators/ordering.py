"""Global positions and exact quantiles without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
task, and the exact ``percentile`` aggregate holds every distinct value of a
group in one buffer. Both break on large tables or on a group that holds a
third of all rows. Here instead:

* rows are range-partitioned on the ordering keys (so one hot group spans
  several partitions), numbered inside each partition, and shifted by the
  sizes of the preceding partitions - a tiny table with one row per partition;
* exact quantiles rank only the few values that a sketch can't rule out, from
  counts per value, so neither a hot group nor a hot value is gathered.

The range-partitioned frame is checkpointed to the shared folder before it is
numbered, so partition bounds cannot change between the counting job and the
numbering job, and an executor loss recomputes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import ensure_checkpoint_dir


#: Rows of a group are told apart by rank to one part in this many before any is sorted.
SKETCH_ACCURACY = 10_000


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_by``.

    ``order_by`` should end with a unique tie-break so positions are
    deterministic. Sort directions (``F.desc``) are honoured.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _as_cols(order_by)
    ranged = (
        df.repartitionByRange(n_parts, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_size")
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Nulls in ``value`` are skipped. Returns one row per (group, prob) with
    columns ``*group_by, prob, quantile`` (same rule as numpy's default and
    the SQL ``quantile_cont``).

    A sketch per group first brackets each order statistic between two values
    of the table. Only the rows inside the bracket, added up by value, are then
    ranked, from the number of rows below it.
    """
    groups = list(group_by)
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"))
    # the sketch errs by n / SKETCH_ACCURACY ranks at most; the rest covers rounding and the next value
    slack = 3.0 / SKETCH_ACCURACY
    sides = [F.lit(min(1.0, max(0.0, p + side))) for p in probs for side in (-slack, slack)]
    sketch = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", F.array(*sides), SKETCH_ACCURACY).alias("_sides"),
    )
    wide = F.col("_n") <= SKETCH_ACCURACY  # here the slack is less than a few rows: rank the whole group
    brackets = [
        F.struct(
            F.lit(float(p)).alias("prob"),
            F.when(wide, F.col("_min")).otherwise(F.col("_sides")[2 * i]).alias("_from"),
            F.when(wide, F.col("_max")).otherwise(F.col("_sides")[2 * i + 1]).alias("_to"),
        )
        for i, p in enumerate(probs)
    ]
    points = sketch.select(*groups, "_n", F.inline(F.array(*brackets)))
    if groups:
        joined = vals.join(points, groups)
    else:  # one row per probability
        rows = [F.struct(*[F.lit(row[c]).alias(c) for c in points.columns]) for row in points.collect()]
        joined = vals.select("_v", F.inline(F.array(*rows)))
    # one row stands for all rows below the bracket, one for each value inside it
    inside = F.when(F.col("_v") >= F.col("_from"), F.col("_v"))
    counts = joined.where(F.col("_v") <= F.col("_to")).groupBy(*groups, "prob", "_n", inside.alias("_v")).count()
    upto = F.sum("count").over(Window.partitionBy(*groups, "prob").orderBy(F.asc_nulls_first("_v")))
    h = (F.col("_n") - 1) * F.col("prob")

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col("_v")))

    return (
        counts.withColumn("_upto", upto)
        .groupBy(*groups, "prob", "_n")
        .agg(at(F.floor(h)).alias("_lo"), at(F.ceil(h)).alias("_hi"))
        .select(*groups, "prob", (F.col("_lo") + (h - F.floor(h)) * (F.col("_hi") - F.col("_lo"))).alias("quantile"))
    )


def with_suffix_min(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """min(value) over this row and every later row in the order ``order_by``.

    Range partitions compute their local suffix minima; each partition then
    takes the minimum of all later partitions from a one-row-per-partition
    table, so no window spans the whole table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _as_cols(order_by)
    ranged = (
        df.repartitionByRange(n_parts, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = F.min(value).over(
        Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(0, Window.unboundedFollowing)
    )
    part_min = ranged.groupBy("_part").agg(F.min(value).alias("_pmin"))
    later = part_min.select(
        "_part",
        F.min("_pmin").over(Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(later), "_part")
        .withColumn(name, F.least(F.col("_local"), F.coalesce(F.col("_later"), F.col("_local"))))
        .drop("_part", "_local", "_later")
    )
