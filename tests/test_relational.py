"""Laws of the table checksum on a small made-up table."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork.operators.relational import table_checksum


def _rows():
    # made-up rows, including a null and an empty text
    return [(1, "a", 2.5), (2, "", None), (3, None, 1.0), (4, "d", -0.0), (5, "e", 7.25)]


def _sum(df):
    r = table_checksum(df).first()
    return r["rows"], r["checksum"]


def test_checksum_laws(spark):
    schema = "id int, s string, x double"
    base = spark.createDataFrame(_rows(), schema)
    rows, check = _sum(base)
    assert rows == 5
    shuffled = base.repartition(3).orderBy(F.desc("id"))
    assert _sum(shuffled) == (rows, check)
    assert _sum(base.coalesce(1)) == (rows, check)
    doubled = base.unionByName(base.where(F.col("id") == 1))
    assert _sum(doubled)[1] != check
    changed = spark.createDataFrame([(1, "a", 2.5), (2, "", None), (3, None, 1.0), (4, "d", -0.0), (5, "e", 7.5)], schema)
    assert _sum(changed)[1] != check
    swapped = spark.createDataFrame([(1, "a", 2.5), (2, None, None), (3, "", 1.0), (4, "d", -0.0), (5, "e", 7.25)], schema)
    assert _sum(swapped)[1] != check
