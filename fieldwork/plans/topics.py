"""Document-term tables, term weights and topic models over the film corpus.

The long table (document, term, n) is the working representation: it is a
``groupBy`` of exploded tokens, the vocabulary filter is a join against the
terms with enough documents (AQE broadcasts it when small and splits a hot
term's rows when it is not), and every weight (TF-IDF, class TF-IDF,
relevance) is an aggregate plus a join. Vectors appear only at the model
boundary (LDA, word vectors), built from token arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.text import letter_run_tokens, vectorizer_tokens
from fieldwork.operators.ordering import with_row_number
from fieldwork.plans.context_vectors import context_word_vectors, text_means
from fieldwork.plans.topic_model import fit_topics

MIN_DF = 5
#: Parts into which terms are cut when topics are compared.
TERM_BUCKETS = 256


def tokenize(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, position, token) under the vectoriser rule, stop words removed."""
    return docs.select(id_col, F.posexplode(vectorizer_tokens(text_col)).alias("pos", "token")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def term_counts(docs: DataFrame, id_col: str = "wikipedia_movie_id", text_col: str = "plot_text") -> DataFrame:
    """(document, term, n) over all tokens of each document."""
    return (
        docs.select(id_col, F.explode(vectorizer_tokens(text_col)).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vocabulary(counts: DataFrame, id_col: str = "wikipedia_movie_id", min_df: int = MIN_DF) -> DataFrame:
    """Terms in at least ``min_df`` documents, sorted, with 0-based term_index."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")).where(F.col("doc_freq") >= min_df)
    return with_row_number(df, ["term"], "_r").select("term", (F.col("_r") - 1).cast("int").alias("term_index"), "doc_freq")


def dtm(docs: DataFrame, id_col: str = "wikipedia_movie_id", text_col: str = "plot_text", min_df: int = MIN_DF):
    """(long document-term table, vocabulary)."""
    counts = term_counts(docs, id_col, text_col)
    vocab = vocabulary(counts, id_col, min_df)
    long = counts.join(vocab.select("term", "term_index"), "term").select(id_col, "term", "term_index", "n")
    return long, vocab


def term_totals(long: DataFrame) -> DataFrame:
    return long.groupBy("term").agg(F.sum("n").cast("long").alias("total_count"), F.count(F.lit(1)).alias("doc_freq"))


def top_terms(totals: DataFrame, k: int = 15) -> DataFrame:
    top = totals.orderBy(F.desc("total_count"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "total_count")


def tfidf(long: DataFrame, n_docs: int, id_col: str = "wikipedia_movie_id") -> DataFrame:
    df = long.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    return long.join(df, "term").select(
        id_col, "term", "n", (F.col("n") * F.log(F.lit(float(n_docs)) / F.col("_df"))).alias("tfidf")
    )


def topk_per_group(weights: DataFrame, group: str, k: int = 10) -> DataFrame:
    """k largest weights per group, ties by term; the window is bounded by the
    vocabulary of one group, not by the number of documents."""
    w = Window.partitionBy(group).orderBy(F.desc("weight"), F.asc("term"))
    return weights.select(group, F.row_number().over(w).cast("int").alias("rank"), "term", "weight").where(
        F.col("rank") <= k
    )


def topic_term_counts(labelled: DataFrame, id_col: str = "wikipedia_movie_id") -> DataFrame:
    """(topic, term, count) over all tokens of each topic's documents."""
    return (
        labelled.select(F.col("true_topic").alias("topic"), F.explode(vectorizer_tokens("plot_text")).alias("term"))
        .groupBy("topic", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def class_tfidf(counts: DataFrame) -> DataFrame:
    """tf(t, c) * ln(1 + A / f(t)): A mean tokens per topic, f(t) term total."""
    totals = counts.groupBy("topic").agg(F.sum("count").alias("_tot"))
    stats = totals.agg(F.avg("_tot").alias("a")).first()
    f = counts.groupBy("term").agg(F.sum("count").alias("_f"))
    tf = F.col("count") / F.col("_tot")
    return (
        counts.join(totals, "topic")
        .join(f, "term")
        .select("topic", "term", tf.alias("tf"), (tf * F.log1p(F.lit(stats["a"]) / F.col("_f"))).alias("weight"))
    )


def topic_info(labelled: DataFrame, weights: DataFrame, outlier: str = "other", n_words: int = 4) -> DataFrame:
    sizes = labelled.groupBy(F.col("true_topic").alias("topic")).agg(F.count(F.lit(1)).alias("count"))
    total = sizes.agg(F.sum("count")).first()[0] or 0
    n_out = sizes.where(F.col("topic") == outlier).agg(F.sum("count")).first()[0] or 0
    rounded = weights.select("topic", "term", F.round("weight", 12).alias("weight"))
    top = topk_per_group(rounded, "topic", n_words)
    words = top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]).alias("words")
    )
    kept = sizes.where(F.col("topic") != outlier).join(words, "topic", "left")
    n_topics = kept.count()
    return kept.select(
        "topic",
        "count",
        F.concat_ws("_", F.col("topic"), F.array_join(F.coalesce("words", F.array()), "_")).alias("name"),
        F.coalesce("words", F.array().cast("array<string>")).alias("words"),
        F.lit(n_topics).cast("int").alias("n_topics"),
        F.lit(n_out / total if total else None).cast("double").alias("outlier_share"),
    )


def genre_term_counts(counts: DataFrame, genres: DataFrame, id_col: str = "wikipedia_movie_id") -> DataFrame:
    """(topic, term, count) where a document counts in full under each of its topics (id, topic)."""
    labelled = counts.join(genres, id_col)
    return labelled.groupBy("topic", "term").agg(F.sum("n").alias("count"))


def topic_products(weights: DataFrame) -> tuple[list[str], np.ndarray]:
    """Topics in ascending order and the inner products of their word weights, from (topic, term, weight).

    The terms are cut into buckets; a task multiplies the topics' weights in one
    bucket as a matrix, so a term that all topics share makes no pairs of rows.
    """
    names = [r.topic for r in weights.select("topic").distinct().orderBy("topic").collect()]
    place = weights.sparkSession.sparkContext.broadcast({name: i for i, name in enumerate(names)})

    def products(rows: pa.Table) -> pa.Table:
        terms, column = np.unique(rows["term"].to_numpy(zero_copy_only=False), return_inverse=True)
        matrix = np.zeros((len(names), len(terms)))
        matrix[[place.value[x] for x in rows["topic"].to_pylist()], column] = rows["weight"].to_numpy()
        dots = matrix @ matrix.T
        i, j = np.nonzero(np.triu(dots))
        return pa.table({"i": i.astype(np.int32), "j": j.astype(np.int32), "dot": dots[i, j]})

    bucket = F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS)).alias("bucket")
    dots = weights.select(bucket, "topic", "term", "weight").groupBy("bucket").applyInArrow(products, "i int, j int, dot double")
    total = np.zeros((len(names), len(names)))
    for row in dots.groupBy("i", "j").agg(F.sum("dot").alias("dot")).toLocalIterator():
        total[row.i, row.j] = total[row.j, row.i] = row.dot
    return names, total


def merge_tree(names: Sequence[str], distance: np.ndarray) -> list[tuple[int, list[str], list[str], float]]:
    """Join the two nearest groups until one is left; distances to a new group follow Ward's rule.

    In each step the pair with the smallest distance is joined, of equal ones the
    pair whose first names come first. ``names`` are in ascending order.
    """
    far = np.where(np.eye(len(names), dtype=bool), np.inf, distance)
    groups, steps = [[name] for name in names], []
    for step in range(1, len(names)):
        a, b = divmod(int(np.argmin(np.round(far, 12))), len(names))
        na, nb, n = len(groups[a]), len(groups[b]), np.array([len(g) for g in groups])
        steps.append((step, sorted(groups[a]), sorted(groups[b]), float(far[a, b])))
        with np.errstate(invalid="ignore"):
            joined = np.sqrt(((na + n) * far[a] ** 2 + (nb + n) * far[b] ** 2 - n * far[a, b] ** 2) / (na + nb + n))
        # the group keeps the place of its first name
        groups[a], groups[b] = groups[a] + groups[b], []
        joined[[a, b]] = np.inf
        far[a], far[:, a] = joined, joined
        far[b], far[:, b] = np.inf, np.inf
    return steps


def topic_hierarchy(counts: DataFrame) -> DataFrame:
    """Merge tree of topics by their class-based word weights, one row per merge.

    Only the distances between topics, which are few, come to the driver.
    """
    names, dots = topic_products(class_tfidf(counts))
    length = np.sqrt(np.diag(dots))
    steps = merge_tree(names, 1 - dots / np.outer(length, length)) if names else []
    return counts.sparkSession.createDataFrame(steps, "step int, group_a array<string>, group_b array<string>, distance double")


def topic_relevance(counts: DataFrame, lam: float = 0.6) -> DataFrame:
    topic_tot = counts.groupBy("topic").agg(F.sum("count").alias("_tt"))
    term_tot = counts.groupBy("term").agg(F.sum("count").alias("_wt"))
    corpus = counts.agg(F.sum("count")).first()[0]
    p_tw = F.col("count") / F.col("_tt")
    lift = p_tw / (F.col("_wt") / F.lit(float(corpus)))
    rel = F.lit(lam) * F.log(p_tw) + F.lit(1.0 - lam) * F.log(lift)
    scored = counts.join(topic_tot, "topic").join(term_tot, "term").select(
        "topic", "term", p_tw.alias("p_tw"), lift.alias("lift"), rel.alias("relevance")
    )
    # mathematically equal scores can differ in the last bits; rank on a
    # rounded score so such ties fall back to the term order
    # numbering all rows at once keeps a large vocabulary out of a single task
    numbered = with_row_number(scored, ["topic", F.desc(F.round("relevance", 10)), "term"], "_row")
    first = numbered.groupBy("topic").agg(F.min("_row").alias("_first"))
    rank = (F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.join(first, "topic").select(*scored.columns, rank.alias("rank"))


def topic_similarity(weights: DataFrame) -> DataFrame:
    """Cosine between topic weight vectors, every ordered pair and the diagonal.

    Topics are pivoted into columns (one row per term), so all dot products
    are one aggregation; no term-level pairing of topics is materialised.
    """
    topics = sorted(r[0] for r in weights.select("topic").distinct().collect())
    wide = weights.groupBy("term").pivot("topic", topics).agg(F.first("weight"))
    cols = {t: F.coalesce(F.col(f"`{t}`"), F.lit(0.0)) for t in topics}
    aggs = []
    for i, a in enumerate(topics):
        for b in topics[i:]:
            aggs.append(F.sum(cols[a] * cols[b]).alias(f"d{i}_{topics.index(b)}"))
    row = wide.agg(*aggs).first()
    dots = {}
    for i, a in enumerate(topics):
        for j in range(i, len(topics)):
            dots[(i, j)] = dots[(j, i)] = row[f"d{i}_{j}"] or 0.0
    rows = []
    for i, a in enumerate(topics):
        for j, b in enumerate(topics):
            na, nb = dots[(i, i)] ** 0.5, dots[(j, j)] ** 0.5
            rows.append((a, b, dots[(i, j)] / (na * nb) if na > 0 and nb > 0 else None))
    return weights.sparkSession.createDataFrame(rows, "topic_a string, topic_b string, cosine double")


def term_trends(long: DataFrame, years: DataFrame, id_col: str = "wikipedia_movie_id") -> DataFrame:
    """Rate of each term per decade, and its change from the decade before.

    ``long`` is a document-term table; ``years`` gives documents' release_year.
    """
    dated = years.where(F.col("release_year").isNotNull())
    dated = dated.select(id_col, (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"))
    counts = long.join(dated, id_col).groupBy("decade", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_documents"))
    counts = counts.checkpoint()
    totals = counts.groupBy("decade").agg(F.sum("n").alias("total"))
    rated = counts.join(totals, "decade").withColumn("per_million", F.col("n") * 1_000_000.0 / F.col("total"))
    # each rate also stands for "the decade before" in the next one
    own = F.struct("decade", "n", "n_documents", "per_million", F.lit(None).cast("double").alias("before"))
    none = F.lit(None)
    later = F.struct(
        (F.col("decade") + 10).alias("decade"), none.cast("long").alias("n"), none.cast("long").alias("n_documents"),
        none.cast("double").alias("per_million"), F.col("per_million").alias("before"),
    )
    merged = rated.select("term", F.inline(F.array(own, later))).groupBy("decade", "term").agg(
        *(F.max(column).alias(column) for column in ("n", "n_documents", "per_million", "before"))
    )
    follows = totals.select((F.col("decade") + 10).alias("decade"), F.lit(0.0).alias("base"))
    return merged.where(F.col("n").isNotNull()).join(follows, "decade", "left").select(
        "decade", "term", "n", "n_documents", "per_million",
        (F.col("per_million") - F.coalesce("before", "base")).alias("rate_change"),
    )


# --- latent Dirichlet allocation ---------------------------------------------------


def lda_topics(
    docs: DataFrame,
    k: int = 6,
    seed: int = 123,
    max_iter: int = 30,
    id_col: str = "wikipedia_movie_id",
    text_col: str = "plot_text",
    min_df: int = MIN_DF,
):
    """Fit LDA on the document-term counts; return (doc shares, topic words, model).

    The model's terms are the dtm vocabulary (sorted, min_df) in order of term_index.
    """
    vocab = vocabulary(term_counts(docs, id_col, text_col), id_col, min_df)
    found = vocab.orderBy("term_index").select("term", "doc_freq").collect()
    terms, n_counts = [r["term"] for r in found], sum(r["doc_freq"] for r in found)
    model, counted = fit_topics(docs, terms, n_counts, k, seed, max_iter, id_col, text_col)
    top = F.array_max("shares")
    shares = model.shares(counted, id_col).select(
        id_col,
        (F.array_position("shares", top) - 1).cast("int").alias("dominant_topic"),
        F.posexplode("shares").alias("topic", "share"),
    ).select(id_col, F.col("topic").cast("int").alias("topic"), "share", "dominant_topic")
    rows = [(t, term, float(weight)) for t in range(k) for term, weight in zip(terms, model.weights[t])]
    words = docs.sparkSession.createDataFrame(rows, "topic int, term string, weight double")
    return shares, words, model


def lda_job(docs: DataFrame, out: str, k: int = 6, seed: int = 123) -> DataFrame:
    spark = docs.sparkSession
    shares, words, _ = lda_topics(docs, k, seed)
    shares.write.mode("overwrite").parquet(f"{out}/doc_topics")
    words.write.mode("overwrite").parquet(f"{out}/topic_words")
    topk_per_group(words, "topic", 10).write.mode("overwrite").parquet(f"{out}/top_words")
    stored = spark.read.parquet(f"{out}/doc_topics")
    stored.select("wikipedia_movie_id", "dominant_topic").distinct().groupBy("dominant_topic").agg(
        F.count(F.lit(1)).alias("n_docs")
    ).write.mode("overwrite").parquet(f"{out}/topic_counts")
    return stored


# --- word vectors ----------------------------------------------------------------


def word_vectors(
    docs: DataFrame,
    seed: int = 123,
    dim: int = 100,
    window: int = 5,
    min_count: int = 2,
    partitions: int = 8,
    epochs: int = 5,
    id_col: str = "wikipedia_movie_id",
    text_col: str = "plot_text",
) -> DataFrame:
    """Skip-gram vectors: word, vector.

    ``partitions`` shards of the corpus, or more if those would be too large, train
    side by side and are averaged after each of the ``epochs`` passes. Documents are
    dealt by a hash, and a rerun gives the same rows.
    """
    vectors = context_word_vectors(docs, dim, window, min_count, epochs, seed, id_col, text_col, skip_gram=True, fewest=partitions)
    return vectors.select("word", "vector")


def doc_vectors(docs: DataFrame, vectors: DataFrame, id_col: str = "wikipedia_movie_id", text_col: str = "plot_text") -> DataFrame:
    """Mean of in-vocabulary token vectors per document (zeros when none), each occurrence counted."""
    dim = len(vectors.select("vector").first()["vector"])
    return text_means(docs, vectors, dim, id_col, text_col)


def project_2d(docs: DataFrame, vectors: DataFrame, n_words: int = 500, text_col: str = "plot_text") -> DataFrame:
    """2-D principal-component map of the most frequent words' vectors."""
    freq = docs.select(F.explode(letter_run_tokens(text_col)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("freq")
    )
    top = freq.join(vectors, "word").orderBy(F.desc("freq"), F.asc("word")).limit(n_words)
    feats = top.select("word", "freq", array_to_vector("vector").alias("_v"))
    pca = PCA(k=2, inputCol="_v", outputCol="_p").fit(feats)
    return pca.transform(feats).select(
        "word", "freq", vector_to_array("_p").alias("_xy")
    ).select("word", "freq", F.col("_xy")[0].alias("x"), F.col("_xy")[1].alias("y"))
