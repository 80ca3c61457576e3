"""Laws of the text models: word vectors, document vectors and LDA shares."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.plans import corpus as cor
from fieldwork.plans import topics as top
from fieldwork.sources import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def docs(spark):
    root = os.path.join(data_root(), "sf0.01")
    return cor.corpus_documents(read_table(spark, root, "plot_summaries")).cache()


@pytest.fixture(scope="module")
def vectors(docs):
    return top.word_vectors(docs, seed=11).cache()


def test_word_vectors_of_one_shard_rerun_identical(docs):
    a, b = (
        {r["word"]: list(r["vector"]) for r in top.word_vectors(docs, seed=11, partitions=1).collect()} for _ in range(2)
    )
    assert a == b and len(a) > 100
    assert all(len(v) == 100 for v in a.values())


def test_cooccurring_pairs_are_more_similar(spark):
    # the larger corpus: a few hundred short plots are too few to train on
    root = os.path.join(data_root(), "sf0.1")
    docs = cor.corpus_documents(read_table(spark, root, "plot_summaries")).cache()
    vec = {r["word"]: np.asarray(r["vector"], dtype=float) for r in top.word_vectors(docs, seed=11).collect()}
    texts = [r["plot_text"] for r in docs.select("plot_text").collect()]
    pairs: dict[tuple[str, str], int] = {}
    freq: dict[str, int] = {}
    for text in texts:
        toks = re.findall("[a-z]+", text.lower())
        for i, w in enumerate(toks):
            freq[w] = freq.get(w, 0) + 1
            for v in toks[i + 1 : i + 6]:
                if v != w:
                    key = (min(w, v), max(w, v))
                    pairs[key] = pairs.get(key, 0) + 1
    total = sum(freq.values())
    lift = {
        k: n * total / (freq[k[0]] * freq[k[1]])
        for k, n in pairs.items()
        if n >= 5 and k[0] in vec and k[1] in vec
    }
    strong = sorted(lift, key=lambda k: -lift[k])[:200]

    def cos(a, b):
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))

    words = sorted(vec)
    rng = np.random.default_rng(0)
    random_pairs = [(words[i], words[j]) for i, j in rng.integers(0, len(words), (400, 2)) if i != j]
    assert np.mean([cos(vec[a], vec[b]) for a, b in strong]) > np.mean([cos(vec[a], vec[b]) for a, b in random_pairs])


def test_doc_vectors_are_in_vocabulary_means(docs, vectors):
    got = {r["wikipedia_movie_id"]: (r["n_in_vocab"], np.asarray(r["vector"])) for r in top.doc_vectors(docs, vectors).collect()}
    vec = {r["word"]: np.asarray(r["vector"], dtype=float) for r in vectors.collect()}
    for r in docs.limit(40).collect():
        toks = [t for t in re.findall("[a-z]+", r["plot_text"].lower()) if t in vec]
        n, v = got[r["wikipedia_movie_id"]]
        assert n == len(toks)
        want = np.mean([vec[t] for t in toks], axis=0) if toks else np.zeros(100)
        np.testing.assert_allclose(v, want, rtol=1e-5, atol=1e-6)


def test_lda_shares_and_dominant_topic(docs):
    small = docs.where(F.col("wikipedia_movie_id") % 3 == 0)
    shares, words, _ = top.lda_topics(small, k=4, seed=5, max_iter=10)
    pdf = shares.toPandas()
    assert ((pdf["share"] >= 0) & (pdf["share"] <= 1)).all()
    sums = pdf.groupby("wikipedia_movie_id")["share"].sum()
    assert np.allclose(sums, 1.0, atol=1e-6)
    for _, g in pdf.groupby("wikipedia_movie_id"):
        g = g.sort_values("topic")
        assert g["dominant_topic"].iloc[0] == int(np.argmax(g["share"].to_numpy()))
    again, _, _ = top.lda_topics(small, k=4, seed=5, max_iter=10)
    a = sorted(map(tuple, pdf[["wikipedia_movie_id", "topic", "share"]].itertuples(index=False)))
    b = sorted(map(tuple, again.select("wikipedia_movie_id", "topic", "share").toPandas().itertuples(index=False)))
    assert a == b


def test_lda_shares_of_a_text_without_known_words(spark):
    # made-up texts, the last of which has no word in common with the others
    texts = [(i, "ship sea wave" if i % 2 else "hill tree stone") for i in range(20)] + [(20, "unheard")]
    shares, _, model = top.lda_topics(spark.createDataFrame(texts, "wikipedia_movie_id long, plot_text string"), k=2)
    found = {(r.wikipedia_movie_id, r.topic): r.share for r in shares.collect()}
    assert len(found) == 42 and len(model.terms) == 6
    assert (found[20, 0], found[20, 1]) == (0.5, 0.5)
    assert abs(found[0, 0] - found[1, 0]) > 0.5


def _log_mean(x):
    """exp(digamma(x)), by the series for large x."""
    shifted = x + 6
    series = np.log(shifted) - 1 / (2 * shifted) - 1 / (12 * shifted**2) + 1 / (120 * shifted**4)
    return np.exp(series - sum(1 / (x + i) for i in range(6)))


def _batch_lda(counts, k, rng, rounds=60, inner=20):
    """Topic-word weights of a standard batch variational fit."""
    weights = rng.gamma(100, 0.01, (k, counts.shape[1]))
    shares = np.ones((len(counts), k))
    for _ in range(rounds):
        words = _log_mean(weights) / _log_mean(weights.sum(axis=1, keepdims=True))
        for _ in range(inner):
            topics = _log_mean(shares)
            shares = 1 / k + topics * ((counts / (topics @ words + 1e-100)) @ words.T)
        topics = _log_mean(shares)
        weights = 1 / k + words * (topics.T @ (counts / (topics @ words + 1e-100)))
    return weights


def _perplexity(weights, known, hidden):
    """Perplexity of some words of each text, whose topic shares come from its other words."""
    words = (weights + 1e-12) / (weights + 1e-12).sum(axis=1, keepdims=True)
    shares = np.full((len(known), len(words)), 1 / len(words))
    for _ in range(100):
        shares = 0.1 + shares * ((known / (shares @ words)) @ words.T)
        shares /= shares.sum(axis=1, keepdims=True)
    return np.exp(-(hidden * np.log(shares @ words)).sum() / hidden.sum())


def test_lda_predicts_new_texts_as_well_as_a_batch_fit(docs):
    held_out = F.col("wikipedia_movie_id") % 5 == 0
    _, words, _ = top.lda_topics(docs.where(~held_out))
    table = words.toPandas().pivot(index="topic", columns="term", values="weight")
    long = top.term_counts(docs).where(F.col("term").isin(list(table.columns))).toPandas()
    counts = long.pivot(index="wikipedia_movie_id", columns="term", values="n").reindex(columns=table.columns).fillna(0)
    new = counts.index.to_numpy() % 5 == 0
    rng = np.random.default_rng(0)
    known = rng.binomial(counts[new].to_numpy(int), 0.5)
    hidden = counts[new].to_numpy() - known
    ours = _perplexity(table.to_numpy(), known, hidden)
    standard = _perplexity(_batch_lda(counts[~new].to_numpy(), len(table), rng), known, hidden)
    assert ours <= 1.1 * standard
