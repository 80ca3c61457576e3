"""Scholar citation records: long series, medians, h-index and flat tables.

Each scholar's nested lists live in one row, so per-person statistics
(medians, totals, h-index) are array expressions evaluated in place - no
shuffle at all. Only statistics across people (the common year spine, the
top authors) need a global aggregate, and those return a few scalars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.text import vectorizer_tokens


def _years(col: str = "cites_per_year") -> Column:
    return F.filter(F.col(col), lambda e: e["year"].isNotNull())


def array_median(sorted_values: Column) -> Column:
    """Median of an ascending array: middle value, or mean of the two middle ones."""
    n = F.size(sorted_values)
    mid_lo = F.element_at(sorted_values, ((n + 1) / 2).cast("int"))
    mid_hi = F.element_at(sorted_values, (n / 2 + 1).cast("int"))
    return F.when(n == 0, F.lit(None).cast("double")).when(
        n % 2 == 1, mid_lo.cast("double")
    ).otherwise((mid_lo.cast("double") + mid_hi.cast("double")) / 2)


def citation_series(records: DataFrame) -> DataFrame:
    return records.select("author_id", "name", F.explode(_years()).alias("e")).select(
        "author_id", "name", F.col("e.year").alias("year"), F.col("e.cites").alias("cites")
    )


def median_per_key(records: DataFrame) -> DataFrame:
    cites = F.array_sort(F.transform(_years(), lambda e: e["cites"]))
    return records.where(F.size(_years()) > 0).select("author_id", array_median(cites).alias("median_cites"))


def _zero_filled_median(years: Column, lo: Column, hi: Column) -> Column:
    """Median over every year lo..hi, years without an entry counted as 0."""
    inside = F.filter(years, lambda e: (e["year"] >= lo) & (e["year"] <= hi))
    observed = F.transform(inside, lambda e: e["cites"].cast("long"))
    n_missing = F.greatest(hi - lo + 1 - F.size(observed), F.lit(0))
    filled = F.array_sort(F.concat(F.array_repeat(F.lit(0).cast("long"), n_missing), observed))
    return array_median(filled)


def median_zero_filled(records: DataFrame) -> DataFrame:
    """Zero-filled median per author on the spine of all authors' years."""
    spine = records.select(F.explode(_years()).alias("e")).agg(
        F.min("e.year").alias("lo"), F.max("e.year").alias("hi")
    ).first()
    lo, hi = spine["lo"], spine["hi"]
    if lo is None:
        return records.sparkSession.createDataFrame([], "author_id bigint, n_years int, median_cites double")
    med = _zero_filled_median(_years(), F.lit(lo), F.lit(hi))
    return records.where(F.size(_years()) > 0).select(
        "author_id", F.lit(hi - lo + 1).cast("int").alias("n_years"), med.alias("median_cites")
    )


def citation_summary(records: DataFrame) -> DataFrame:
    """Per author: years observed, total, observed and own-span zero-filled medians."""
    ys = _years()
    cites = F.transform(ys, lambda e: e["cites"])
    first_year = F.array_min(F.transform(ys, lambda e: e["year"]))
    last_year = F.array_max(F.transform(ys, lambda e: e["year"]))
    total = F.aggregate(cites, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("long"))
    return records.select(
        "author_id",
        "name",
        F.size(ys).cast("int").alias("years_observed"),
        total.alias("total_cites"),
        array_median(F.array_sort(cites)).alias("median_cites"),
        F.when(F.size(ys) > 0, _zero_filled_median(ys, first_year, last_year)).alias("median_zero_filled"),
        first_year.alias("first_year"),
        last_year.alias("last_year"),
    )


def citation_report_job(records: DataFrame, out: str) -> DataFrame:
    """Write the long yearly series and the per-person summary; return the summary."""
    spark = records.sparkSession
    citation_series(records).write.mode("overwrite").parquet(f"{out}/series")
    citation_summary(records).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def pivot_series(records: DataFrame, k: int = 5) -> DataFrame:
    """Years x the k most cited authors (a1..ak), cells are cites."""
    totals = citation_summary(records).select("author_id", "total_cites")
    top = totals.orderBy(F.desc("total_cites"), F.asc("author_id")).limit(k).collect()
    slots = {r["author_id"]: f"a{i}" for i, r in enumerate(top, start=1)}
    names = [f"a{i}" for i in range(1, k + 1)]
    slot = F.create_map(*[x for aid, s in slots.items() for x in (F.lit(aid), F.lit(s))]) if slots else None
    series = citation_series(records).where(F.col("author_id").isin(list(slots)))
    series = series.select("year", "cites", slot[F.col("author_id")].alias("slot")) if slot is not None else series
    dup = series.groupBy("year", "slot").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"year {dup[0]['year']} appears twice for author slot {dup[0]['slot']}")
    wide = series.groupBy("year").pivot("slot", names).agg(F.first("cites"))
    return wide.select("year", *[F.col(n).cast("long").alias(n) for n in names])


def h_index(records: DataFrame) -> DataFrame:
    cites = F.transform(F.col("publications"), lambda p: F.coalesce(p["num_citations"], F.lit(0)))
    desc = F.reverse(F.array_sort(cites))
    h = F.size(F.filter(F.transform(desc, lambda x, i: x >= i + 1), lambda b: b))
    i10 = F.size(F.filter(cites, lambda x: x >= 10))
    total = F.aggregate(cites, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))
    return records.select(
        "author_id",
        F.size("publications").cast("int").alias("n_pubs"),
        total.alias("pub_cites"),
        h.cast("int").alias("h"),
        i10.cast("int").alias("i10"),
        "hindex",
        "i10index",
    ).select(
        "author_id",
        "n_pubs",
        "pub_cites",
        "h",
        "i10",
        ((F.col("h") == F.col("hindex")) & (F.col("i10") == F.col("i10index"))).cast("int").alias("matches_service"),
    )


def first_n_per_key(records: DataFrame, n: int = 5) -> DataFrame:
    first = F.slice(F.col("publications"), 1, n)
    e = records.select("author_id", F.posexplode(first).alias("pos", "p"))
    year = F.col("p.bib.pub_year")
    return e.select(
        "author_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.bib.title").alias("title"),
        F.when(year.rlike(r"^[0-9]{4}$"), year.cast("int")).alias("pub_year"),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    e = records.select("author_id", F.posexplode("publications").alias("pos", "p"))
    return e.select(
        "author_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.bib.title").alias("bib_title"),
        F.col("p.bib.pub_year").alias("bib_pub_year"),
        F.col("p.num_citations").alias("num_citations"),
    )


def person_key(col: str = "name") -> Column:
    """Name matching key: white space collapsed, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")))


def publication_keywords(records: DataFrame, n: int = 10) -> DataFrame:
    """The words in most of each scholar's publication titles, and how many scholars use each."""
    titles = records.select("author_id", F.explode("publications.bib.title").alias("title"))
    words = titles.select("author_id", F.explode(F.array_distinct(vectorizer_tokens("title"))).alias("keyword"))
    counts = words.groupBy("author_id", "keyword").agg(F.count(F.lit(1)).alias("n_titles"))
    order = Window.partitionBy("author_id").orderBy(F.desc("n_titles"), "keyword")
    top = counts.withColumn("keyword_rank", F.row_number().over(order)).where(F.col("keyword_rank") <= n)
    shared = counts.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_scholars"))
    return top.join(shared, "keyword").select("author_id", "keyword", "keyword_rank", "n_titles", "n_scholars")
