"""Exact and near-duplicates and repeated passages against brute force, on rows made up here."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fieldwork.llm.components import components
from fieldwork.llm.exact_dedup import drop_exact_copies, exact_groups, text_identities
from fieldwork.llm.repeated_passages import repeated_passages
from fieldwork.llm.simhash import close_links, drop_near_copies, fingerprint, near_duplicates

SCHEMA = "doc_id bigint, text string, name string, depth int"


def made_up_words(seed, count, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def odd_docs(spark, more=()):
    """Null, empty, long, tied and repeated texts; columns named like those used inside."""
    long = "abcdefgh" * 50
    texts = [None, "", "a", "a", long, long, long + "x", "x" + long, "ü" * 30, *more]
    rows = [(i, text, "n", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "a", None, None), (None, "only", None, None)], SCHEMA)


def test_exact_groups_match_equal_texts(spark):
    docs = odd_docs(spark)
    found = {(r.doc_id, r.text_sha256): r for r in exact_groups(docs, block_bytes=16).collect()}
    groups = defaultdict(set)
    for row in docs.collect():
        groups[row.text or ""].add(row.doc_id)
    assert len(found) == sum(map(len, groups.values()))
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            row = found[i, hashlib.sha256(text.encode()).hexdigest()]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), i == keep)


def test_names_stay_collision_free_when_block_keys_collide(spark):
    docs = odd_docs(spark, [f"text {i}" * 9 for i in range(40)])
    found = text_identities(docs, block_bytes=16, key_of=lambda block: F.length(block) % 3)
    assert found.select("depth", "name").distinct().count() == len({r.text or "" for r in docs.collect()})


def test_one_row_of_each_text_stays(spark):
    docs = odd_docs(spark)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({r.text or "" for r in docs.collect()})
    assert exact_groups(docs.limit(0)).count() == 0


def slow_fingerprint(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in [None, "", " \n", "One", "one two  three", "A b\tc D e f g", "É è à ü ß", "x " * 50]:
        assert fingerprint(text, 4) == slow_fingerprint(text, 4)


def test_trie_join_connects_all_close_fingerprints(spark):
    rng = np.random.default_rng(1)
    values = set()
    for centre in rng.integers(0, 1 << 63, 30, dtype=np.uint64):
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            values.add(int(centre) ^ sum(1 << int(b) for b in flips))
    values = sorted(values)
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    found = {r.node: r.component for r in components(close_links(prints, 4)).collect()}
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4:
                parent[max(root(signed[i]), root(signed[j]))] = min(root(signed[i]), root(signed[j]))
    assert {v: found.get(v, v) for v in signed} == {v: root(v) for v in signed}


def test_near_duplicates_of_odd_rows(spark):
    base = made_up_words(3, 400)
    changed = [*base[:200], "other", *base[201:]]
    docs = odd_docs(spark, [" ".join(base), " ".join(changed), " ".join(made_up_words(4, 400))])
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect() if r.doc_id is not None}
    assert found[0] == found[1] == 0
    assert found[9] == found[10] == 9 and found[11] == 11
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and {9, 11} <= {r.doc_id for r in kept.collect()}
    assert 10 not in {r.doc_id for r in kept.collect()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(spark):
    shared, short = made_up_words(5, 75), made_up_words(6, 49)
    texts = [
        made_up_words(7, 90) + shared + made_up_words(8, 60),
        made_up_words(9, 10) + shared[5:60],
        made_up_words(10, 80) + short,
        short + made_up_words(11, 80),
        ["same"] * 120,
        ["same"] * 70 + ["end"],
        made_up_words(12, 60) * 2,
    ]
    docs = odd_docs(spark, [" ".join(t) for t in texts])
    words = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    holders = defaultdict(set)
    for doc_id, own in words.items():
        for i in range(len(own) - 49):
            holders[tuple(own[i : i + 50])].add(doc_id)
    want = {(d, i + k) for d, own in words.items() for i in range(len(own) - 49) if len(holders[tuple(own[i : i + 50])]) > 1 for k in range(50)}
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.from_word, r.to_word)} == want
    assert len(want) > 200 and repeated_passages(docs.limit(0)).count() == 0
