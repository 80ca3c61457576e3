"""Shards by descent of a weighted hash tree.

The tree has regions, racks in a region and shards in a rack. At each level a
document draws one pseudo-random number per child from a hash of its id and
the child's path; the child with the smallest ``-ln(draw) / weight`` wins. A
child wins in proportion to its weight, and a change of weights moves rows
only into or out of the subtrees whose weights changed. A new shard opens a
region of its own, so that it takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict[str, dict[str, dict[int, float]]]

#: Hash buckets for numbering the rows of a shard, so that no task sorts a whole shard.
SLOT_BUCKETS = 1024


def even_tree(shards: int, regions: int = 2, racks: int = 3) -> Tree:
    """``shards`` equal shards, numbered from 0, dealt in runs over regions and their racks."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard * regions * racks // shards
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack % racks}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region."""
    if any(shard in rack for region in tree.values() for rack in region.values()):
        raise ValueError(f"shard {shard} is in the tree already")
    return {**tree, f"region of {shard}": {"rack": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` descends to. Shards of weight 0 take no rows."""

    def descend(node: dict, path: str) -> Column:
        children = [(label, child) for label, child in node.items() if _weight(child) > 0]
        if not children:
            raise ValueError(f"no weight below '{path}'")
        if len(children) == 1:
            won = None
        else:
            costs = []
            for i, (label, child) in enumerate(children):
                bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{label}")), 11)
                draw = (bits + F.lit(0.5)) / F.lit(float(2**53))
                costs.append(F.struct((-F.log(draw) / F.lit(_weight(child))).alias("cost"), F.lit(i).alias("child")))
            won = F.array_min(F.array(*costs))["child"]
        below = [
            descend(child, f"{path}/{label}") if isinstance(child, dict) else F.lit(int(label))
            for label, child in children
        ]
        if won is None:
            return below[0]
        return F.element_at(F.array(*below), won + 1) if not isinstance(children[0][1], dict) else _pick(won, below)

    return descend(tree, "")


def _pick(won: Column, below: list[Column]) -> Column:
    """The column of the child that won; the others are not evaluated."""
    chosen = F.when(won == 0, below[0])
    for i, column in enumerate(below[1:-1], 1):
        chosen = chosen.when(won == i, column)
    return chosen.otherwise(below[-1])


def assign_shards(docs: DataFrame, tree: Tree, larger: Tree | None = None) -> DataFrame:
    """Every row of ``docs`` with its shard and a slot there, gapless from 0.

    ``docs`` needs doc_id; its other columns are returned too, and must not be
    named shard, slot or grown_shard. Rows with equal doc_id, null included,
    share a shard and get separate slots. ``larger`` adds grown_shard: where
    the row lies in that tree.
    """
    # the row travels as one value, so that its columns may have any names
    rows = docs.select(
        F.struct("*").alias("row"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).alias("bucket"),
        *([shard_of(F.col("doc_id"), larger).alias("grown_shard")] if larger else []),
    )
    sizes = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "bucket").orderBy("row")
    slot = (F.col("offset") + F.row_number().over(within) - 1).cast("long").alias("slot")
    found = rows.join(offsets, ["shard", "bucket"]).select("row", "shard", slot, *(["grown_shard"] if larger else []))
    return found.select("row.*", *found.columns[1:])
