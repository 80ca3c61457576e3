"""User groups whose treatment effects differ, found on one half of users and measured on the other.

A search over many groups finds large differences by chance alone. Here one half
of the users chooses the groups and the other half measures their effects, which
are therefore unbiased. All units are first added up by the traits that tests ask
for; every later step works on that small table of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAITS = ("platform", "signup_cohort")


def _cells(units: DataFrame, outcome: str) -> DataFrame:
    """Counts and sums of the outcome per traits, block, half and arm."""
    y = F.col(outcome).cast("long")
    traits = [F.coalesce(trait, F.lit("unknown")).alias(trait) for trait in TRAITS]
    return units.groupBy(*traits, "block", (F.col("user_id") % 2 == 0).alias("chooses"), "treat").agg(
        F.count(y).alias("n"), F.sum(y).alias("total"), F.sum(y * y).alias("squares")
    )


def _arms(where: Column) -> list[Column]:
    """Units and outcome sums of both arms over some cells."""
    return [
        F.coalesce(F.sum(F.when(where & (F.col("treat") == arm), F.col(value))), F.lit(0)).alias(f"{value}_{arm}")
        for arm in (1, 0)
        for value in ("n", "total", "squares")
    ]


def _mean(part: str, arm: int) -> Column:
    n = F.col(f"{part}n_{arm}")
    return F.when(n > 0, F.col(f"{part}total_{arm}") / n)


def _effect(part: str = "") -> Column:
    return _mean(part, 1) - _mean(part, 0)


def _best_tests(cells: DataFrame, least: int) -> DataFrame:
    """The test that splits each group best: conditions, kind, level, highest and its label."""
    tests = [F.struct(F.lit(i).alias("kind"), F.col(t).alias("level"), F.lit(None).cast("int").alias("highest")) for i, t in enumerate(TRAITS)]
    tests.append(F.struct(F.lit(len(TRAITS)).alias("kind"), F.lit("").alias("level"), F.col("block").cast("int").alias("highest")))
    sides = cells.select("*", F.inline(F.array(*tests))).groupBy("conditions", "kind", "level", "highest").agg(*_arms(F.col("chooses")))
    # a block test holds for all lower blocks too
    lower = Window.partitionBy("conditions", "kind").orderBy(F.asc_nulls_last("highest")).rowsBetween(Window.unboundedPreceding, 0)
    group = Window.partitionBy("conditions")
    for column in [f"{value}_{arm}" for arm in (1, 0) for value in ("n", "total")]:
        whole = F.sum(F.when(F.col("kind") == 0, F.col(column))).over(group)
        yes = F.when(F.col("kind") == len(TRAITS), F.sum(column).over(lower)).otherwise(F.col(column))
        sides = sides.withColumn(f"yes_{column}", yes).withColumn(f"no_{column}", whole - F.col(f"yes_{column}"))
    enough = F.least(*(f"{part}_n_{arm}" for part in ("yes", "no") for arm in (1, 0))) >= least
    units = [F.col(f"{part}_n_1") + F.col(f"{part}_n_0") for part in ("yes", "no")]
    gain = units[0] * units[1] * F.pow(_effect("yes_") - _effect("no_"), F.lit(2))
    names = F.element_at(F.array(*(F.lit(f"{trait} = ") for trait in TRAITS), F.lit("block <= ")), F.col("kind") + 1)
    label = F.concat(names, F.coalesce(F.col("highest").cast("string"), F.col("level")))
    asked = (F.col("kind") < len(TRAITS)) | F.col("highest").isNotNull()
    test = F.struct("kind", "level", "highest", label.alias("label"))
    return sides.where(enough & asked).groupBy("conditions").agg(
        F.min_by(test, F.struct(-gain, "kind", "level", "highest")).alias("test")
    )


def honest_effect_tree(units: DataFrame, outcome: str = "converted", splits: int = 3, least: int = 20) -> DataFrame:
    """Groups by effect, with the effect that users who did not choose the groups show.

    ``units`` has one row per user: user_id, treat, block, the traits and a
    whole-number outcome. Every group is split up to ``splits`` times, each time by
    the test whose two parts differ most for their sizes. Both parts need ``least``
    choosing units per arm.
    """
    cells = _cells(units, outcome).withColumn("conditions", F.array().cast("array<string>")).checkpoint()
    for _ in range(splits):
        best = _best_tests(cells, least)
        own = F.element_at(F.array(*TRAITS), F.least(F.col("test.kind") + 1, F.lit(len(TRAITS))))
        holds = F.when(F.col("test.kind") == len(TRAITS), F.col("block") <= F.col("test.highest")).otherwise(own == F.col("test.level"))
        label = F.when(F.coalesce(holds, F.lit(False)), F.col("test.label")).otherwise(F.concat(F.lit("not "), "test.label"))
        grown = F.when(F.col("test").isNull(), F.col("conditions")).otherwise(F.concat("conditions", F.array(label)))
        cells = cells.join(best, "conditions", "left").withColumn("conditions", grown).drop("test").checkpoint()
    measured = cells.groupBy("conditions").agg(*_arms(~F.col("chooses")))
    chosen = cells.groupBy("conditions").agg(*_arms(F.col("chooses"))).select("conditions", _effect().alias("chosen_effect"))
    spread = F.lit(0.0)
    for arm in (1, 0):
        n, total, squares = (F.col(f"{value}_{arm}") for value in ("n", "total", "squares"))
        spread = spread + F.when(n > 1, (n * squares - total * total) / (n * (n - 1)) / n)
    return measured.join(chosen, "conditions").select(
        "conditions",
        (F.col("n_1") + F.col("n_0")).alias("n_units"),
        _effect().alias("effect"),
        F.sqrt(spread).alias("std_error"),
        "chosen_effect",
    )
