"""Word vectors from context: words of a theme come out alike, and reruns agree."""

from __future__ import annotations

import numpy as np
import pytest
from fieldwork.plans.topics import doc_vectors, word_vectors


def _texts():
    """Made-up texts, each about one of two themes, with words common to both."""
    rng = np.random.default_rng(1)
    themes = [[f"{name}{chr(97 + i)}" for i in range(20)] for name in ("sea", "hill")]
    for i in range(400):
        yield i, " ".join(rng.choice(themes[i % 2] + ["the", "and"], 60))


def test_skip_gram_of_several_shards(spark):
    docs = spark.createDataFrame([*_texts()], "wikipedia_movie_id long, plot_text string")
    runs = [{r.word: r.vector for r in word_vectors(d, partitions=3).collect()} for d in (docs, docs.repartition(3))]
    assert runs[0] == runs[1] and len(runs[0]) == 42
    vectors = {word: np.array(vector) / np.linalg.norm(vector) for word, vector in runs[0].items()}
    sea, hill = (np.array([v for w, v in vectors.items() if w.startswith(name)]) for name in ("sea", "hill"))
    assert (sea @ sea.T).mean() > (sea @ hill.T).mean() + 0.3


def test_texts_are_averaged_without_a_vector_for_each_word(spark):
    # made-up vectors and texts: one id twice, one missing, one text without known words
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 4.0])], "word string, vector array<float>")
    rows = [(1, "A a b x"), (2, "b"), (2, "a a a"), (3, "x"), (4, None), (None, "a")]
    means = doc_vectors(spark.createDataFrame(rows, "wikipedia_movie_id long, plot_text string"), vectors)
    found = sorted((r.wikipedia_movie_id or 0, r.n_in_vocab, r.vector) for r in means.collect())
    both = (2, 4, [0.75, 1.0])
    assert found == [(0, 0, [0, 0]), (1, 3, [pytest.approx(2 / 3), pytest.approx(4 / 3)]), both, both, (3, 0, [0, 0]), (4, 0, [0, 0])]
    plan = means._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan[: plan.index("Join")]


def _slow_changes(words, texts, inside, outside, reach):
    """Skip-gram changes of a run without wrong answers, pair by pair."""
    back, forth = np.zeros_like(inside), np.zeros_like(outside)
    for i, word in enumerate(words):
        for j in range(max(0, i - reach), min(len(words), i + reach + 1)):
            if i != j and texts[i] == texts[j]:
                error = 1 / (1 + np.exp(inside[word] @ outside[words[j]]))
                back[word] += error * outside[words[j]]
                forth[words[j]] += error * inside[word]
    return back, forth
