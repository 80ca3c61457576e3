"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed number of bytes. The distinct blocks are
sorted and numbered, so equal blocks share an integer name and different
blocks never do. Adjacent names are then paired and the distinct pairs are
named in the same way, again and again, until each document is left with one
name. Two documents have the same (depth, name) exactly when their texts are
equal: names stand for compared contents, not for hashes.

The blocks cross the network once, to be compared. What is joined back to the
documents is the name of each block under a 64-bit key; should two different
blocks ever share a key, the join compares the blocks themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.store import stored

BLOCK_BYTES = 4096


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct combinations of ``keys`` in sorted order, each with an integer name."""
    return (
        rows.select(*keys)
        .distinct()
        .sortWithinPartitions(*keys)
        .withColumn("name", F.monotonically_increasing_id())
    )


def _blocks(docs: DataFrame, block_bytes: int, key_of) -> DataFrame:
    """One row per block: doc_id, digest, parts (blocks of the text), part, key, block."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.cast("binary").alias("bytes"),
        F.greatest(F.ceil(F.octet_length(text) / block_bytes), F.lit(1)).cast("long").alias("parts"),
    )
    cut = F.transform(
        F.sequence(F.lit(0), F.col("parts").cast("int") - 1),
        lambda i: F.substring(F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)),
    )
    return rows.select("doc_id", "digest", "parts", F.posexplode(cut).alias("part", "block")).select(
        "doc_id", "digest", "parts", F.col("part").cast("long"), key_of(F.col("block")).alias("key"), "block"
    )


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES, key_of=F.xxhash64) -> DataFrame:
    """One row per document with its identity: doc_id, digest, depth, name.

    ``docs`` needs doc_id and text; other columns are ignored. A null text
    counts as empty. Rows that repeat both doc_id and text are one document. A
    null doc_id is a value like any other. ``key_of`` gives the join key of a
    block; any function yields the same groups.
    """
    blocks = _blocks(docs, block_bytes, key_of)
    names = stored(_named(blocks, ["key", "block"]).select("key", "name"), "block_names")
    on = ["key"]
    if not names.groupBy("key").count().where("count > 1").isEmpty():
        names, on = stored(_named(blocks, ["key", "block"]), "block_names"), ["key", "block"]
    address = ["doc_id", "digest", "parts"]
    level = stored(blocks.join(names, on).select(*address, "part", "name"), "block_level")
    longest = level.agg(F.max("parts")).first()[0] or 0
    done, depth = [], 0
    while True:
        done.append(level.where("parts = 1").select("doc_id", "digest", F.lit(depth).alias("depth"), "name"))
        if longest <= 1:
            break
        half = F.floor(F.col("part") / 2)

        def side(odd: int) -> Column:
            return F.coalesce(F.max(F.when(F.col("part") % 2 == odd, F.col("name"))), F.lit(-1))

        pairs = (
            level.where("parts > 1")
            .groupBy(*address, half.alias("part"))
            .agg(side(0).alias("left"), side(1).alias("right"))
        )
        pairs = stored(pairs, "block_pairs")
        names = stored(_named(pairs, ["left", "right"]), "pair_names")
        level = stored(
            pairs.join(names, ["left", "right"]).select(
                "doc_id", "digest", F.ceil(F.col("parts") / 2).alias("parts"), "part", "name"
            ),
            "block_level",
        )
        longest, depth = (longest + 1) // 2, depth + 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.distinct()


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    One row per document, kept or not. The largest doc_id of a group stays (a
    null doc_id only in a group without any other). An empty table gives an
    empty result.
    """
    found = stored(text_identities(docs, block_bytes), "text_identities")
    groups = stored(
        found.groupBy("depth", "name").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        ),
        "text_groups",
    )
    return found.join(groups, ["depth", "name"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns.

    Of rows that repeat doc_id and text, one stays.
    """
    def address(digest: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("string"), digest)

    kept = exact_groups(docs, block_bytes).where("kept").select(address(F.col("text_sha256")).alias("_address"))
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return (
        docs.withColumn("_address", address(digest))
        .join(kept, "_address", "left_semi")
        .dropDuplicates(["_address"])
        .drop("_address")
    )
