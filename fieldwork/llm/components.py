"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.store import stored


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour.

    A large star moves the neighbours above the node, a small star those below
    it and the node itself.
    """
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    ends = (links.unionByName(back) if not small else links.unionByName(back).where("b < a")).distinct()
    ends = stored(ends, "star_links")
    least = stored(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "star_centres")
    joined = ends.join(least, "a")
    moved = joined.where("b > a" if not small else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if small:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return stored(moved.where("a <> b").distinct(), "star_round")


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, component (its smallest node).

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    loops don't matter. The rounds needed grow with the logarithm of the
    longest chain.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "star_round")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            break
        state = now
        links = _star(_star(links, small=False), small=True)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
