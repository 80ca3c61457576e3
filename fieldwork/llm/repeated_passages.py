"""Passages that repeat across documents, from a sparse set of their suffixes.

Only some suffixes of each text are retained: those that begin at a minimiser,
the position whose next ``HEAD`` words have the smallest hash among its
neighbours. Which positions these are depends on the words alone, so a passage
has the same ones wherever it stands, and one lies in every stretch of
``least`` words. The retained suffixes are grouped by a hash of their first
words; those that stand in one document only are dropped.

From each suffix that is left, the match is extended to both sides: of the
stretches of ``least`` words around it, those that another document holds too
are joined into passages. Every passage of at least ``least`` words that two
documents share is found, and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.store import stored

#: Words at the start of a suffix that are compared first.
HEAD = 20
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hash values with their bits spread."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(29))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word; words are runs without ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    letter = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = _sums((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)))
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])


def stretches(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each stretch of ``size`` words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = _sums(words * _powers(_BASE, len(words)))
    return _mixed((sums[size:] - sums[:count]) * _powers(_INVERSE, count))


def minimisers(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Heads by position, and for each stretch of ``least`` words the position of its smallest head."""
    heads = stretches(words, HEAD)
    width = least - HEAD + 1
    if len(heads) < width:
        return heads, np.empty(0, np.int64)
    own = np.lib.stride_tricks.sliding_window_view(heads, width).argmin(axis=1)
    return heads, own + np.arange(len(own))


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that another document holds too.

    Columns: doc_id, from_word, to_word (end exclusive, counted from 0); one
    row per passage, neighbouring and overlapping ones joined. ``docs`` needs
    doc_id and text; null and short texts have none. Rows with one doc_id,
    null included, are one document, whose repeats of itself don't count.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())

    def retained(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            heads = []
            for text in frame["text"]:
                every, own = minimisers(word_hashes(text), least)
                heads.append(np.unique(every[np.unique(own)]).view(np.int64))
            sizes = [len(x) for x in heads]
            yield pd.DataFrame({"doc_id": frame["doc_id"].repeat(sizes).array, "head": np.concatenate(heads)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    suffixes = stored(texts.mapInPandas(retained, f"doc_id {kind}, head bigint"), "retained_suffixes")
    shared = stored(_in_several(suffixes, "head"), "shared_heads")
    wanted = suffixes.join(shared, "head").groupBy("doc_id").agg(F.collect_set("head").alias("heads"))
    matched = texts.withColumnRenamed("doc_id", "_id").join(wanted, F.col("_id").eqNullSafe(F.col("doc_id")))

    def extended(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, heads in zip(frame["doc_id"], frame["text"], frame["heads"]):
                words = word_hashes(text)
                every, own = minimisers(words, least)
                at = np.flatnonzero(np.isin(every[own].view(np.int64), heads))
                yield pd.DataFrame(
                    {"doc_id": pd.Series([doc_id] * len(at), dtype=frame["doc_id"].dtype), "at": at, "stretch": stretches(words, least)[at].view(np.int64)}
                )

    around = stored(
        matched.select("doc_id", "text", "heads").mapInPandas(extended, f"doc_id {kind}, at int, stretch bigint"),
        "stretches",
    )
    repeated = around.join(stored(_in_several(around, "stretch"), "shared_stretches"), "stretch").select("doc_id", "at")
    return _joined(repeated.distinct(), least)


def _in_several(rows: DataFrame, value: str) -> DataFrame:
    """The values that occur with more than one doc_id."""
    ids = F.min("doc_id") != F.max("doc_id")
    with_null = (F.count("doc_id") < F.count(F.lit(1))) & (F.count("doc_id") > 0)
    return rows.groupBy(value).agg((F.coalesce(ids, F.lit(False)) | with_null).alias("several")).where("several").select(value)


def _joined(starts: DataFrame, least: int) -> DataFrame:
    """Passages from the first words of their stretches."""
    order = Window.partitionBy("doc_id").orderBy("at")
    gap: Column = F.coalesce(F.col("at") - F.lag("at").over(order) > least, F.lit(True))
    return (
        starts.withColumn("gap", gap.cast("int"))
        .withColumn("passage", F.sum("gap").over(order))
        .groupBy("doc_id", "passage")
        .agg(F.min("at").alias("from_word"), (F.max("at") + least).alias("to_word"))
        .drop("passage")
    )
