"""Shards, source mixes, neighbours and preference examples, on rows made up here."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from fieldwork.llm.mixing import mix_documents, mixed_corpus, source_targets
from fieldwork.llm.neighbours import nearest
from fieldwork.llm.preferences import preference_examples
from fieldwork.llm.sharding import assign_shards, even_tree, grown


def test_shards_follow_weights_and_a_new_one_only_takes(spark):
    docs = spark.range(20000).select(F.when(F.col("id") > 2, F.col("id")).alias("doc_id"), F.lit("x").alias("_bucket1"))
    tree = even_tree(24)
    tree["region0"]["rack0"][0] = 5.0
    rows = assign_shards(docs, tree, grown(tree, 24)).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == 20000 and set(counts) == set(range(24))
    assert abs(counts[0] / 20000 - 5 / 28) < 0.01
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {24}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_changed_weight_moves_rows_only_within_its_subtree(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"))
    before, after = even_tree(24), even_tree(24)
    after["region1"]["rack2"][20], after["region1"]["rack2"][21] = 0.5, 1.5
    rows = assign_shards(docs, before, after).where("shard <> grown_shard").collect()
    assert rows and all(r.shard >= 20 and r.grown_shard >= 20 for r in rows)


def slow_targets(sizes, weights=(3, 1, 2), share=1.5, repeat=2.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= repeat * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: repeat * sizes[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    return target


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 97), ["b", "a", None, "é", "hot"][min(i % 9, 4)], i) for i in range(600)]
    rows += [(600, None, "b", 0), (601, "", "empty", 0), rows[40], (None, "one two", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = slow_targets(sizes)
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
    assert {r.source: round(r.target, 6) for r in source_targets(table).collect()} == {
        s: round(t, 6) for s, t in want.items()
    }
    found = mix_documents(docs, block_words=16).collect()
    taken = Counter()
    for r in found:
        taken[r.target] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    by_target = Counter(want.values())
    assert len(found) == len(rows)
    assert all(abs(taken[t] - t * n) <= n for t, n in by_target.items())
    assert sorted(found, key=str) == sorted(mix_documents(docs.repartition(5), block_words=16).collect(), key=str)
    whole = Counter()
    for r in mixed_corpus(docs).collect():
        whole[r.source] += len(r.text.split())
    assert all(t - 1 <= whole[s] <= t + 97 for s, t in want.items())
    assert mix_documents(docs.limit(0)).count() == 0


def test_mixed_rows_follow_the_schedule(spark):
    rows = [(i, f" a{i}\t" + f"w{i}  " * (i % 97), ["b", "a", None][i % 3]) for i in range(300)]
    rows += [(300, " long" * 9000 + "\n", "b"), (301, None, "b"), (302, " ", "a"), rows[40], rows[40], (None, "one two", "a"), (7, "other", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    found = mixed_corpus(docs, block_words=16).collect()
    assert [r.slot for r in found] == sorted(r.slot for r in found)
    taken, slots, starts = Counter(), Counter(), defaultdict(Counter)
    for r in found:
        n = len(r.text.split())
        taken[r.source] += n
        slots[r.slot] += n
        starts[r.doc_id, r.source][r.from_word, r.text] += 1
    want = slow_targets(sizes)
    assert all(abs(taken[s] - t) <= 1 for s, t in want.items())
    assert max(slots.values()) == 16 and sum(n < 16 for n in slots.values()) <= len(want)
    # every stretch of the schedule holds the sources close to their shares
    head = Counter()
    for r in found:
        head[r.source] += len(r.text.split()) * (r.slot < len(slots) // 4)
    assert all(abs(head[s] / sum(head.values()) - t / sum(want.values())) < 0.02 for s, t in want.items())
    # where a source is read whole, the pieces of a document hold all its words
    whole = {s for s, t in want.items() if t >= sizes[s]}
    assert whole
    for doc_id, text, source in rows:
        if source in whole and doc_id not in (7, None) and (text or "").split():
            words, pieces = text.split(), starts[doc_id, source]
            assert {w for _, piece in pieces for w in piece.split()} == set(words)
            assert all(piece in text and piece.split() == words[at:][: len(piece.split())] for at, piece in pieces)
    assert mixed_corpus(docs.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 16)) * rng.uniform(0.5, 2, (400, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 16), (940, [None] * 16), (960, [float("nan")] * 16), (980, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame([*rows, rows[5], *odd], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 400, 20))
    hits = 0
    for query, own in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-scores[i], i))[:10]
        hits += len({i for i, _ in own} & set(best))
        assert own == sorted(own, key=lambda x: (-x[1], x[0])) and np.allclose([s for _, s in own], scores[[i for i, _ in own]])
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_small_tables_give_every_query_all_it_should_have(spark):
    rng = np.random.default_rng(6)
    for count in (1, 2, 15, 21, 40):
        vectors = rng.standard_normal((count, 8)).astype(np.float32)
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
        found = defaultdict(set)
        for r in nearest(table, F.col("vec_id") % 3 == 0, k=20).collect():
            found[r.query_id].add(r.vec_id)
        queries = range(0, count, 3) if count > 1 else ()
        assert set(found) == set(queries) and all(len(own) == min(20, count - 1) for own in found.values()), count


def test_shards_take_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, 2, 3, 4, "x.y")], "doc_id long, _bucket int, _offset int, row int, `a.b` string")
    (found,) = assign_shards(docs, even_tree(24)).collect()
    assert tuple(found)[:5] == (1, 2, 3, 4, "x.y") and found.slot == 0


def test_preference_examples_share_a_prompt(spark):
    """The chat turns are made up for this test."""
    schema = "conv_id bigint, turn bigint, role string, text string, good int"
    start = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "hello", 0), (1, 2, "user", "2+2?", 0)]
    chosen = [*start, (1, 3, "assistant", "4", 0), (1, 4, "user", "ok", 0), (2, 0, "user", None, 0), (3, 0, None, "x", 0)]
    rejected = [*start, start[0], (1, 3, "assistant", "fünf", 0), (2, 0, "user", "", 0), (4, 0, "user", "y", 0), (None, 0, "user", "z", 0)]
    found = {r.conv_id: r for r in preference_examples(*(spark.createDataFrame(x, schema) for x in (chosen, rejected))).collect()}
    assert set(found) == {1, 2}
    one = found[1]
    assert one.shared_turns == 3
    assert one.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n2+2?<|end|>\n"
    assert one.chosen == "<|assistant|>\n4<|end|>\n<|user|>\nok<|end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_mask] == ["4<|end|>\n"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_mask] == ["fünf<|end|>\n"]
    assert (found[2].shared_turns, found[2].chosen, found[2].rejected_mask) == (1, "", [])


def test_a_mix_shuffles_texts_once_to_number_and_join_them(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 20, "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mixed_corpus(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # the join uses the partitions in which equal rows were numbered
    above = plan[: plan.index("Window [row_number() windowspecdefinition(_identity")]
    assert above.count("Exchange ") == 1
