"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one line of words, which is cut into
blocks of equally many words and may be read more than once. Slot i of the
schedule takes the i-th point of the golden-ratio sequence, maps it through
the sources' cumulative targets and so names a source; the k-th slot of a
source takes its k-th block. The points spread evenly, so every stretch of the
schedule holds the sources close to their shares, and each source ends exactly
at its target.

All functions use built-in DataFrame operations only. A large source is never
gathered: lines and ranks are numbered in buckets, whose offsets are summed
separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.store import stored

#: Fractional part of the golden ratio.
GOLDEN = 0.6180339887498949
#: Slots are ranked in runs of this length.
RUN = 1 << 16
#: Equal cells of [0, 1) that lead from a point to the sources around it.
CELLS = 4096
#: Hash buckets of a source's line.
LINE_BUCKETS = 4096
#: A word with the white space before it; the last one also has what follows it.
WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeat: float = 2.0
) -> DataFrame:
    """Words to take from each source: source, source_no, source_size, target.

    ``sizes`` has source and size. The sources share ``share`` times all words
    by weight; ``weights`` repeat over the sources in code point order, null
    last. No target exceeds ``repeat`` times its source's words; what is above
    goes to the other sources by weight. One row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    rows = (
        totals.withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(repeat)))
    )
    # With the sources in the order in which they fill up, the level of the rest is
    # (words left) / (weight left), largest where exactly the full ones are left out.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / F.sum("weight").over(after)
    return (
        rows.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source", "source_no", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
        )
    )


def shuffled_lines(sizes: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """Every row of ``sizes`` (doc_id, source, size) with its place in its source's line of words.

    Adds the columns of ``source_targets``, ``line_bucket``, ``line_key`` and
    ``start``, the number of words before it. The order is a hash of doc_id and
    size, so reruns agree.
    """
    rows = (
        sizes.withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .drop("_source")
        .withColumn("line_key", F.xxhash64("doc_id", "size", F.lit(seed)))
        .withColumn("line_bucket", F.pmod("line_key", F.lit(LINE_BUCKETS)))
    )
    bucket = ["source_no", "line_bucket"]
    before = Window.partitionBy("source_no").orderBy("line_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*bucket)
        .agg(F.sum("size").alias("_words"))
        .select(*bucket, F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(*bucket).orderBy("line_key", "doc_id", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.join(offsets, bucket)
        .withColumn("start", F.col("_offset") + running - F.col("size"))
        .drop("_offset")
    )


def source_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """The schedule: slot, source_no, block. Each source gets just the blocks that its target needs."""
    spark = sources.sparkSession
    needs = sources.select(
        "source_no", "target", F.ceil(F.round("target") / block_words).cast("long").alias("blocks")
    ).where("blocks > 0")
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy())
    spans = needs.withColumn("high", high).withColumn(
        "low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0))
    )
    cells = spans.withColumn(
        "cell",
        F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))),
    )
    slots = needs.agg(F.sum("blocks")).first()[0] or 0
    # i * GOLDEN in two parts, which keeps its fraction exact for large i
    i, step = F.col("slot"), 1 << 20
    point = (F.floor(i / step) * F.lit(GOLDEN * step % 1) + i % step * F.lit(GOLDEN)) % 1
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(cells, "cell").where("point >= low and point < high")
    drawn = stored(drawn.select("slot", "source_no", F.floor(i / RUN).alias("run")), "slots_drawn")
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = drawn.groupBy("source_no", "run").agg(F.count(F.lit(1)).alias("_slots"))
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_slots").over(before), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot")) - 1
    ranked = (
        drawn.join(offsets, ["source_no", "run"])
        .withColumn("block", F.col("_offset") + rank)
        .join(needs, "source_no")
        .where("block < blocks")
        .select("slot", "source_no", "block")
    )
    # Sources that the points left a few blocks short get them at the end.
    short = (
        needs.join(runs.groupBy("source_no").agg(F.sum("_slots").alias("_slots")), "source_no", "left")
        .withColumn("_slots", F.coalesce("_slots", F.lit(0)))
        .where("_slots < blocks")
        .withColumn("block", F.explode(F.sequence("_slots", F.col("blocks") - 1)))
    )
    late = F.row_number().over(Window.orderBy("block", "source_no")) + F.lit(slots - 1)
    return ranked.unionByName(short.select(late.alias("slot"), "source_no", "block"))


def mix_schedule(lines: DataFrame, sources: DataFrame, block_words: int = 256) -> DataFrame:
    """What each slot of the mix holds: slot, source_no, block, start, doc_id, from_word, words.

    One row per document piece: ``words`` words of the document from
    ``from_word`` on. ``start`` is the document's place in its source's line.
    """
    length = F.round("target").cast("long")
    passes = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    low, high = F.col("_low"), F.col("_high")
    pieces = (
        lines.where("size > 0 and target >= 0.5")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), passes - 1)))
        .withColumn("_low", F.col("start") + F.col("_pass") * F.col("source_size"))
        .withColumn("_high", F.least(F.col("_low") + F.col("size"), length))
        .where("_low < _high")
        .withColumn(
            "block", F.explode(F.sequence(F.floor(low / block_words), F.floor((high - 1) / block_words)))
        )
        .withColumn("_from", F.greatest(low, F.col("block") * block_words))
        .select(
            "source_no",
            "block",
            "start",
            "doc_id",
            (F.col("_from") - low).alias("from_word"),
            (F.least(high, (F.col("block") + 1) * block_words) - F.col("_from")).alias("words"),
        )
    )
    return source_slots(sources, block_words).join(pieces, ["source_no", "block"])


def _sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")


def mix_documents(docs: DataFrame, block_words: int = 256, seed: int = 0, **targets) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target, taken.

    One row per row of ``docs`` (doc_id, text, source; null text: no words).
    ``targets`` are the options of ``source_targets``.
    """
    sizes = _sizes(docs)
    sources = stored(source_targets(sizes, **targets), "mix_sources")
    lines = stored(shuffled_lines(sizes, sources, seed), "mix_lines")
    taken = (
        mix_schedule(lines, sources, block_words)
        .groupBy("source_no", F.col("start").alias("_at"))
        .agg(F.sum("words").alias("taken"))
    )
    place = F.when(F.col("size") > 0, F.col("start"))
    return (
        lines.withColumn("_at", place)
        .join(taken, ["source_no", "_at"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_corpus(docs: DataFrame, block_words: int = 256, seed: int = 0, **targets) -> DataFrame:
    """The mix itself, sorted by slot: the columns of ``docs``, slot and from_word.

    One row per document piece that ``mix_schedule`` places. Its ``text`` is cut
    out of the document from word ``from_word`` on, with the white space before
    each word, so a document's pieces in order give its text again. Documents
    without words are left out. Of rows that agree in doc_id, source and text,
    any may lend its further columns to a piece.
    """
    identity = F.struct("doc_id", "source", F.xxhash64("text").alias("digest"))
    sizes = _sizes(docs.select(identity.alias("doc_id"), "source", "text"))
    sources = stored(source_targets(sizes, **targets), "mix_sources")
    pieces = (
        mix_schedule(shuffled_lines(sizes, sources, seed), sources, block_words)
        .groupBy(F.col("doc_id").alias("_identity"))
        .agg(F.collect_list(F.struct("slot", "start", "from_word", "words")).alias("_pieces"))
    )
    # Equal rows have a place in the line each: the n-th of them takes the pieces of the n-th place.
    # They are numbered before the join, which then finds the texts where it needs them. That takes
    # identities of exactly one type on both sides, down to which fields may be null.
    places = F.array_sort(F.array_distinct(F.col("_pieces.start")))
    copy = F.row_number().over(Window.partitionBy("_identity").orderBy("_identity"))
    own = F.filter("_pieces", lambda p: p["start"] == F.get(places, F.col("_copy") - 1))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))

    def cut(split: Column) -> Column:
        def piece(p: Column) -> Column:
            held = F.slice(split, (p["from_word"] + 1).cast("int"), p["words"].cast("int"))
            place = [p[name].alias(name) for name in ("slot", "start", "from_word")]
            return F.struct(*place, F.array_join(held, "").alias("text"))

        return F.transform(own, piece)

    # As the variable of an outer transform the words are split once per document, not once per piece.
    texts = F.flatten(F.transform(F.array(words), cut))
    rest = [c for c in docs.columns if c != "text"]
    columns = [F.col("_piece.text") if c == "text" else F.col(c) for c in docs.columns]
    # Slots fill the schedule evenly, so equal ranges of them make equal partitions, without a sample of the texts.
    slots = sources.agg(F.sum(F.ceil(F.round("target") / block_words))).first()[0] or 1
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.least(F.floor(F.col("_piece.slot") * count / F.lit(int(slots))), F.lit(count - 1)).cast("int")
    return (
        docs.withColumn("_identity", identity.cast(sizes.schema["doc_id"].dataType))
        .withColumn("_copy", copy)
        .join(pieces, "_identity")
        .select(*rest, F.explode(texts).alias("_piece"))
        .repartitionById(count, part)
        .sortWithinPartitions("_piece.slot", "_piece.start", "_piece.from_word")
        .select(*columns, "_piece.slot", "_piece.from_word")
    )
