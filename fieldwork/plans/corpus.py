"""Film corpus: plots joined to metadata, genre labels, samples and splits.

Genre mappings arrive as text literals of code-to-name pairs; they are read
with a full-literal pattern check, and their values as JSON strings (malformed
or cut-off text gives null, never an error). Samples and splits rank rows by an
md5 digest of (seed, key), so they are uniform, exact in size and identical
on rerun whatever the partitioning; exact-size selection is a distributed
top-n or a distributed global rank, never a collect.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.ordering import with_row_number

# A complete mapping literal {"code": "name", ...}, possibly empty, in double or single quotes.
# Possessive repeats keep the match from nesting once per pair, so long mappings are safe.
_STRING = r"""(?:"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')"""
_PAIR = rf"{_STRING}\s*:\s*{_STRING}"
MAP_LITERAL = rf"^\s*\{{\s*(?:{_PAIR}(?:\s*,\s*{_PAIR})*+)?\s*\}}\s*$"
MAP_VALUE = rf"{_STRING}\s*:\s*({_STRING})"
LABEL_ORDER = ["action", "comedy", "drama", "horror"]
MIN_CHARS = 200


def map_values(text_col: str = "genres_raw"):
    """Values of a mapping literal in literal order; [] for '{}'; null if malformed."""
    t = F.col(text_col)

    def in_double_quotes(value: Column) -> Column:
        inner = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit("\\'"), F.lit("'"))
        return F.when(
            value.startswith("'"), F.concat(F.lit('"'), F.replace(inner, F.lit('"'), F.lit('\\"')), F.lit('"'))
        ).otherwise(value)

    values = F.transform(F.regexp_extract_all(t, F.lit(MAP_VALUE), 1), in_double_quotes)
    listed = F.concat(F.lit("["), F.array_join(values, ","), F.lit("]"))
    lenient = {"allowUnquotedControlChars": "true", "allowBackslashEscapingAnyCharacter": "true"}
    return F.when(t.rlike(MAP_LITERAL), F.from_json(listed, "array<string>", lenient))


def parse_map_values(meta: DataFrame) -> DataFrame:
    g = map_values()
    return meta.select("wikipedia_movie_id", g.alias("genres")).select(
        "wikipedia_movie_id", "genres", F.when(F.col("genres").isNotNull(), F.size("genres")).cast("int").alias("n_genres")
    )


def label_columns(genres: str = "genres_raw"):
    """(true_topic, y_outcome) from a genre mapping literal, by substring priority."""
    vals = map_values(genres)
    text = F.lower(F.array_join(vals, " "))
    topic = F.lit("other")
    for name in reversed(LABEL_ORDER):
        topic = F.when(text.contains(name), F.lit(name)).otherwise(topic)
    topic = F.when(vals.isNull(), F.lit("other")).otherwise(topic)
    y = F.when(vals.isNotNull() & text.contains("action"), F.lit(1)).otherwise(F.lit(0))
    return topic, y


def topic_label(meta: DataFrame) -> DataFrame:
    topic, y = label_columns()
    return meta.select("wikipedia_movie_id", topic.alias("true_topic"), y.alias("y_outcome"))


def release_year(meta: DataFrame) -> DataFrame:
    d = F.col("release_date")
    precision = (
        F.when(d.rlike(r"^[0-9]{4}$"), F.lit("year"))
        .when(d.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.lit("month"))
        .when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit("day"))
    )
    return meta.select(
        "wikipedia_movie_id",
        F.when(precision.isNotNull(), F.substring(d, 1, 4).cast("int")).alias("release_year"),
        precision.alias("precision"),
        F.when(precision == "day", F.try_to_date(d, "yyyy-MM-dd")).alias("release_day"),
    )


def min_length_docs(plots: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    n = F.char_length("plot_text")
    return plots.where(F.col("plot_text").isNotNull() & (n >= min_chars)).select(
        "wikipedia_movie_id", n.cast("int").alias("text_len")
    )


def left_join_enrich(plots: DataFrame, meta: DataFrame) -> DataFrame:
    m = meta.select("wikipedia_movie_id", F.regexp_replace("movie_name", r"(?U)^\s+|\s+$", "").alias("movie_name"), "release_date")
    return plots.join(m, "wikipedia_movie_id", "left").select(
        "wikipedia_movie_id", "movie_name", "release_date", F.char_length("plot_text").cast("int").alias("text_len")
    )


def corpus_documents(plots: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Distinct plot rows with at least ``min_chars`` characters (no sampling)."""
    return (
        plots.where(F.col("plot_text").isNotNull() & (F.char_length("plot_text") >= min_chars))
        .select("wikipedia_movie_id", "plot_text")
        .distinct()
    )


def labelled_documents(plots: DataFrame, meta: DataFrame) -> DataFrame:
    """Corpus documents with true_topic / y_outcome ('other' / 0 without metadata)."""
    labels = topic_label(meta)
    return corpus_documents(plots).join(labels, "wikipedia_movie_id", "left").select(
        "wikipedia_movie_id",
        "plot_text",
        F.coalesce("true_topic", F.lit("other")).alias("true_topic"),
        F.coalesce("y_outcome", F.lit(0)).alias("y_outcome"),
    )


def _row_digest(seed: int, *cols) -> F.Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]))


def sample_n(df: DataFrame, n: int = 800, seed: int = 123) -> DataFrame:
    """Exactly n rows without replacement (all rows when there are at most n).

    Identical rows are distinct draws: rows are grouped by content (partial
    aggregation), each copy k gets its own digest md5(seed, row, k), and the n
    smallest digests are taken with a distributed top-n.
    """
    cols = df.columns
    if df.limit(n + 1).count() <= n:
        return df
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    expanded = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_k"))
    ranked = expanded.withColumn("_h", _row_digest(seed, *cols, "_k"))
    return ranked.orderBy("_h").limit(n).select(*cols)


def train_test_split(docs: DataFrame, key: str = "wikipedia_movie_id", test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """split = 'test' for exactly ceil(test_share * n) documents, chosen by digest rank."""
    keyed = docs.select(key).distinct().withColumn("_h", _row_digest(seed, key))
    n = keyed.count()
    n_test = math.ceil(test_share * n)
    ranked = with_row_number(keyed, ["_h", key], "_rk")
    return ranked.select(key, F.when(F.col("_rk") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def corpus_build(plots: DataFrame, meta: DataFrame, n: int = 800, seed: int = 123):
    """Corpus table plus a report of rows dropped per filter and label counts."""
    distinct = plots.distinct()
    m = meta.select("wikipedia_movie_id", "movie_name", "release_date", "genres_raw")
    joined = distinct.join(m, "wikipedia_movie_id", "left")
    not_null = joined.where(F.col("plot_text").isNotNull())
    long_enough = not_null.where(F.char_length("plot_text") >= MIN_CHARS)
    topic, y = label_columns()
    labelled = long_enough.select(
        "wikipedia_movie_id",
        "movie_name",
        "release_date",
        F.col("plot_text").alias("text"),
        F.when(F.col("genres_raw").isNull(), F.lit("other")).otherwise(topic).alias("true_topic"),
        F.when(F.col("genres_raw").isNull(), F.lit(0)).otherwise(y).alias("y_outcome"),
    )
    sampled = sample_n(labelled, n, seed)
    numbered = with_row_number(sampled, ["wikipedia_movie_id", "text"], "_doc")
    corpus = numbered.select(
        F.col("_doc").cast("int").alias("doc_id"),
        "wikipedia_movie_id",
        "movie_name",
        "release_date",
        "text",
        "true_topic",
        "y_outcome",
    )
    counts = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("plot_text").isNull(), 1)).alias("null_text"),
        F.count(F.when(F.col("plot_text").isNotNull() & (F.char_length("plot_text") < MIN_CHARS), 1)).alias("too_short"),
    ).first()
    report = {
        "input_rows": plots.count(),
        "after_distinct": counts["rows"],
        "dropped_null_text": counts["null_text"],
        "dropped_too_short": counts["too_short"],
    }
    return corpus, report


def corpus_build_job(plots: DataFrame, meta: DataFrame, out: str, n: int = 800, seed: int = 123) -> DataFrame:
    spark = plots.sparkSession
    corpus, report = corpus_build(plots, meta, n, seed)
    corpus.write.mode("overwrite").parquet(f"{out}/corpus")
    stored = spark.read.parquet(f"{out}/corpus")
    labels = stored.groupBy("true_topic").agg(F.count(F.lit(1)).alias("n_docs"))
    labels.write.mode("overwrite").parquet(f"{out}/label_counts")
    spark.createDataFrame(sorted(report.items()), "step string, rows bigint").write.mode("overwrite").parquet(
        f"{out}/filter_report"
    )
    return stored
