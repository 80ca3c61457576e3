"""The merge tree of topics against a version that recomputes everything in each step."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from fieldwork import jobs
from fieldwork.plans.topics import topic_hierarchy


def slow_tree(counts: dict[str, Counter]):
    """Merges of groups of topics, with distances kept by pairs of groups."""
    total, terms = {t: sum(c.values()) for t, c in counts.items()}, Counter()
    for c in counts.values():
        terms.update(c)
    mean = sum(total.values()) / len(total)
    weight = {t: {w: n / total[t] * math.log(1 + mean / terms[w]) for w, n in c.items()} for t, c in counts.items()}

    def far(a, b):
        dot = sum(x * weight[b].get(w, 0) for w, x in weight[a].items())
        return 1 - dot / math.sqrt(sum(x * x for x in weight[a].values()) * sum(x * x for x in weight[b].values()))

    groups = [(t,) for t in sorted(counts)]
    distance = {frozenset((a, b)): far(a[0], b[0]) for a in groups for b in groups if a != b}
    while len(groups) > 1:
        d, a, b = min((round(distance[frozenset((a, b))], 12), a, b) for a in groups for b in groups if a[0] < b[0])
        d, new = distance[frozenset((a, b))], tuple(sorted(a + b))
        groups = [g for g in groups if g not in (a, b)]
        for c in groups:
            na, nb, nc = len(a), len(b), len(c)
            ac, bc = distance[frozenset((a, c))], distance[frozenset((b, c))]
            distance[frozenset((new, c))] = math.sqrt(((na + nc) * ac**2 + (nb + nc) * bc**2 - nc * d**2) / (na + nb + nc))
        groups.append(new)
        yield list(a), list(b), d


def test_tree_of_thirty_topics_equals_a_plain_one(spark):
    rng = random.Random(5)
    counts = defaultdict(Counter)
    for i in range(30):
        for _ in range(rng.randrange(5, 200)):
            counts[f"t{i:02}"][f"w{int(rng.expovariate(0.05)) + 3 * (i % 7)}"] += 1
    counts["t30"], counts["t31"] = Counter(counts["t05"]), Counter({"other": 3})
    rows = [(t, w, n) for t, c in counts.items() for w, n in c.items()]
    got = topic_hierarchy(spark.createDataFrame(rows, "topic string, term string, count bigint")).orderBy("step").collect()
    want = list(slow_tree(counts))
    assert [(r.group_a, r.group_b) for r in got] == [(a, b) for a, b, _ in want]
    assert all(abs(r.distance - d) < 1e-9 for r, (_, _, d) in zip(got, want))
    assert [r.step for r in got] == list(range(1, 32))


def test_genres_end_in_one_group(spark, sf0001):
    rows = jobs.topic_hierarchy(spark, sf0001).orderBy("step").collect()
    assert len(rows[-1].group_a) + len(rows[-1].group_b) == len(rows) + 1
    assert all(x.distance <= y.distance + 1e-9 for x, y in zip(rows, rows[1:]))


def test_no_topics_give_no_merges(spark):
    assert topic_hierarchy(spark.createDataFrame([], "topic string, term string, count bigint")).count() == 0
