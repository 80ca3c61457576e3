"""Near-duplicates by SimHash and a self-join of a binary trie.

A fingerprint's 64 bits are a path in a binary trie. The join walks pairs of
nodes from the top, adds up the bits in which their paths differ and drops a
pair once it exceeds the allowed distance. To spread the walk over tasks, the
bits are cut into ``distance + agreeing`` blocks: two fingerprints within the
distance agree in at least ``agreeing`` of them. For every choice of that many
blocks, fingerprints that are equal there share a subtrie, which one task
walks.

A subtrie hands back links that connect its close fingerprints, not all close
pairs: neighbours in sorted order that are close form a run, and two runs need
one link. A group of many near copies therefore costs a few links per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import components
from fieldwork.llm.store import stored

#: White space in ASCII, which separates words.
SPACES = bytes(range(0x09, 0x0E)) + b"\x20"
_TO_SPACE = bytes.maketrans(SPACES, b" " * len(SPACES))
#: Shingles hashed at a time, which bounds memory on very long texts.
SLICE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text; 0 without words.

    A-Z count as a-z. A text of fewer words is one shingle.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE).strip(b" ")
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    total = max(len(starts) - shingle + 1, 1)
    starts, ends = starts[:total], ends[-total:]
    counts = np.zeros(64, np.int64)
    for at in range(0, total, SLICE):
        spans = map(slice, starts[at : at + SLICE].tolist(), ends[at : at + SLICE].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(data.__getitem__, spans), repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (bigint with the 64 bits) of every row; a null text counts as empty."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.array([fingerprint(t, shingle) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": found.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(hashed, f"doc_id {kind}, fingerprint bigint")


def _masks(distance: int, agreeing: int) -> list[int]:
    """For every choice of ``agreeing`` blocks of the 64 bits, the bits in them."""
    edges = np.linspace(0, 64, distance + agreeing + 1).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(choice) for choice in combinations(blocks, agreeing)]


def walk_trie(prints: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group within ``distance`` bits, as two index arrays.

    ``prints`` (uint64) is ascending within each group, and equal ``groups``
    are adjacent. Each group is a trie whose nodes are ranges of the array.
    """
    n = len(prints)
    near = (groups[1:] == groups[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= distance)
    run = np.concatenate(([0], np.cumsum(~near)))
    run_end = np.searchsorted(run, run, side="right")
    links = [(np.flatnonzero(near), np.flatnonzero(near) + 1)]
    heads = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    tails = np.append(heads[1:], n)
    ones = np.zeros(n + 1, np.int64)

    def keep(pairs: np.ndarray) -> np.ndarray:
        """Without empty nodes, too many differing bits, and pairs that one run covers."""
        a, a_end, b, b_end, differ = pairs
        alive = (a < a_end) & (b < b_end) & (differ <= distance)
        pairs = pairs[:, alive]
        a, a_end, b, b_end, differ = pairs
        whole = (run_end[a] >= a_end) & (run_end[b] >= b_end) & (run[a] == run[b])
        return pairs[:, ~whole]

    # one entry of the stack: a bit and the node pairs to split there
    stack = [(63, keep(np.stack([heads, tails, heads, tails, np.zeros_like(heads)])))] if n else []
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > 1 << 20:
            stack += [(bit, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        a, b = a[close], b[close]
        _, first = np.unique(run[a] * n + run[b], return_index=True)
        links.append((a[first], b[first]))
        pairs = pairs[:, ~single]
        if bit < 0 or not pairs.shape[1]:
            continue
        np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), out=ones[1:], dtype=np.int64)
        a, a_end, b, b_end, differ = pairs
        a_mid = a_end - (ones[a_end] - ones[a])
        b_mid = b_end - (ones[b_end] - ones[b])
        same = a == b
        children = [
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
        ]
        stack.append((bit - 1, keep(np.concatenate(children, axis=1))))
    return np.concatenate([x for x, _ in links]), np.concatenate([y for _, y in links])


def close_links(prints: DataFrame, distance: int, agreeing: int = 2) -> DataFrame:
    """Links between distinct fingerprints: a, b. All within ``distance`` bits are connected.

    ``prints`` has one bigint column ``fingerprint``, without repeats.
    """
    tries = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) * (m >> 63))).alias("shared"))
        for i, m in enumerate(_masks(distance, agreeing))
    ]
    rows = prints.select("fingerprint", F.explode(F.array(*tries)).alias("t")).select("t.*", "fingerprint")
    dealt = rows.repartition("choice", "shared").sortWithinPartitions("choice", "shared", "fingerprint")

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"choice": [], "shared": [], "fingerprint": []}, dtype=np.int64)

        def walk(frame: pd.DataFrame) -> pd.DataFrame:
            values = frame["fingerprint"].to_numpy(np.int64)
            fresh = (frame["choice"].diff() != 0) | (frame["shared"] != frame["shared"].shift())
            # the sign bit is turned, as signed values put it first
            a, b = walk_trie(values.view(np.uint64) ^ np.uint64(1 << 63), np.cumsum(fresh.to_numpy()), distance)
            return pd.DataFrame({"a": values[a], "b": values[b]})

        for frame in frames:
            rest = pd.concat([rest, frame], ignore_index=True)
            last = (rest["choice"] == rest["choice"].iloc[-1]) & (rest["shared"] == rest["shared"].iloc[-1])
            if len(rest) >= 1 << 18 and not last.all():
                yield walk(rest[~last])
                rest = rest[last].reset_index(drop=True)
        if len(rest):
            yield walk(rest)

    return dealt.mapInPandas(linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of near-duplicates: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; component_id is the smallest doc_id that links lead to. One row per
    row of ``docs`` (doc_id, text). Texts without words have fingerprint 0. A
    null doc_id gets a component but never names one that has another id.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct_prints")
    groups = components(close_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    rooted = stored(rooted, "print_roots")
    named = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root_names")
    by_print = stored(rooted.join(named, "root").select("fingerprint", "component_id"), "print_components")
    return found.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept: the smallest doc_id.

    Rows without a doc_id can't be told apart and all stay. So do rows that share
    a doc_id, unless all of them are copies of others.
    """
    copy = F.col("doc_id") != F.col("component_id")
    copies = near_duplicates(docs, shingle, distance).groupBy("doc_id").agg(F.min(copy).alias("copy")).where("copy").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
