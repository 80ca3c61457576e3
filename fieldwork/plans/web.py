"""Web pages as data: sections, tables, links and scraped profile rows.

All navigation happens on the element table of
:func:`fieldwork.operators.html.html_nodes`: "the list after a heading" is a
self-join on (page_id, parent_no) with a sibling-position condition, "rows of
a table" is a range condition on nested-set numbers, and per-page ordering is
a window partitioned by page - a page is small, so no partition is hot. URL
normalisation is pure Spark SQL on the parts of the address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.patterns import collapse_ws
from fieldwork.operators.html import html_nodes, page_texts
from fieldwork.operators.ordering import with_row_number

INTEREST_HEADINGS = ["Research Interests", "Areas of Interest"]
# optional honorific, optional rank word, 'Professor' and the rest of the line
PROFILE_TITLE = r"(?:Dr\. )?(?:Associate |Assistant )?Professor[^\n\r]{0,120}"
TITLE_LINE = r"(?:Dr\. |Prof\. )?(?:Associate |Assistant )?Professor[^\n\r]{0,120}"
# addresses at the university domain
UNIV_EMAIL = r"[A-Za-z0-9._%+-]+@univ-example\.edu"
URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"


# --- URL normalisation --------------------------------------------------------------


def normalize_url(url: Column | str) -> Column:
    """Lower-case scheme and host, drop default port, fragment, ref/utm_* keys;
    keep path case; empty path becomes '/', other trailing slashes go."""
    u = F.col(url) if isinstance(url, str) else url
    scheme = F.lower(F.regexp_extract(u, URL_PARTS, 1))
    authority = F.lower(F.regexp_extract(u, URL_PARTS, 2))
    host = F.when(scheme == "http", F.regexp_replace(authority, r":80$", "")).when(
        scheme == "https", F.regexp_replace(authority, r":443$", "")
    ).otherwise(authority)
    path = F.regexp_extract(u, URL_PARTS, 3)
    path = F.when(path == "", F.lit("/")).otherwise(
        F.when(F.regexp_replace(path, "/+$", "") == "", F.lit("/")).otherwise(F.regexp_replace(path, "/+$", ""))
    )
    query = F.regexp_extract(u, URL_PARTS, 4)
    params = F.filter(
        F.split(F.regexp_replace(query, r"^\?", ""), "&"),
        lambda kv: (kv != "") & ~kv.rlike(r"^(ref|utm_[^=]*)(=.*)?$"),
    )
    q = F.array_join(params, "&")
    norm = F.concat(scheme, F.lit("://"), host, path, F.when(q != "", F.concat(F.lit("?"), q)).otherwise(F.lit("")))
    return F.when(u.rlike(URL_PARTS), norm)


def url_host(url: Column | str) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.lower(F.regexp_replace(F.regexp_extract(u, URL_PARTS, 2), r":[0-9]+$", ""))


def dedupe_urls(pages: DataFrame) -> DataFrame:
    keyed = pages.select("page_id", "fetched_at", normalize_url("url").alias("norm_url"))
    return keyed.groupBy("norm_url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("page_id", F.struct("fetched_at", "page_id")).alias("first_page_id"),
        F.max("fetched_at").alias("latest_fetched_at"),
    )


#: Elements that lists under a heading need, and those of tables.
LIST_TAGS = ("h2", "h3", "ul", "li")
TABLE_TAGS = ("table", "tr", "td", "th")

# --- element-table navigation ---------------------------------------------------------


def tag_text(nodes: DataFrame, tag: str = "h2") -> DataFrame:
    hits = nodes.where(F.col("tag") == tag.lower())
    w = Window.partitionBy("page_id").orderBy("node_no")
    return hits.select("page_id", F.row_number().over(w).cast("int").alias("ordinal"), F.col("text"))


def _headings(nodes: DataFrame, headings: Sequence[str]) -> DataFrame:
    return nodes.where(F.col("tag").isin("h2", "h3") & F.col("text").isin(list(headings))).select(
        "page_id", F.col("node_no").alias("h_no"), F.col("parent_no").alias("h_parent"), F.col("sib_pos").alias("h_pos")
    )


def first_list_after(nodes: DataFrame, headings: Sequence[str]) -> DataFrame:
    """(page_id, ul_no) of the first ul sibling after the page's first matching heading."""
    first = _headings(nodes, headings).groupBy("page_id").agg(F.min_by(F.struct("h_parent", "h_pos"), "h_no").alias("h"))
    uls = nodes.where(F.col("tag") == "ul").select("page_id", "node_no", "parent_no", "sib_pos")
    cand = first.join(uls, "page_id").where(
        (F.col("parent_no") == F.col("h.h_parent")) & (F.col("sib_pos") > F.col("h.h_pos"))
    )
    return cand.groupBy("page_id").agg(F.min_by("node_no", "sib_pos").alias("ul_no"))


def list_items(nodes: DataFrame, headings: Sequence[str]) -> DataFrame:
    """(page_id, position, item) of the li children of that list, collapsed."""
    uls = first_list_after(nodes, headings)
    lis = nodes.where(F.col("tag") == "li").select("page_id", "parent_no", "node_no", "text")
    items = lis.join(uls, (lis.page_id == uls.page_id) & (lis.parent_no == uls.ul_no)).select(
        lis.page_id, lis.node_no, lis.text
    )
    w = Window.partitionBy("page_id").orderBy("node_no")
    return items.select("page_id", F.row_number().over(w).cast("int").alias("position"), F.col("text").alias("item"))


def section_next_block(nodes: DataFrame, heading: str = "Areas of Interest") -> DataFrame:
    hs = _headings(nodes, [heading])
    sib = nodes.select(
        "page_id",
        F.col("parent_no").alias("s_parent"),
        F.col("sib_pos").alias("s_pos"),
        F.col("spaced_text").alias("block_text"),
    )
    joined = hs.join(
        sib,
        (hs.page_id == sib.page_id) & (sib.s_parent == hs.h_parent) & (sib.s_pos == hs.h_pos + 1),
        "left",
    ).select(hs.page_id, "h_no", "block_text")
    w = Window.partitionBy("page_id").orderBy("h_no")
    return joined.select("page_id", F.row_number().over(w).cast("int").alias("ordinal"), "block_text")


def html_table(nodes: DataFrame, css_class: str = "infobox") -> DataFrame:
    tables = (
        nodes.where((F.col("tag") == "table") & F.array_contains("class_list", css_class))
        .groupBy("page_id")
        .agg(F.min_by(F.struct("node_no", "last_no"), "node_no").alias("t"))
    )
    trs = nodes.where(F.col("tag") == "tr").select("page_id", F.col("node_no").alias("tr_no"))
    rows = tables.join(trs, "page_id").where((F.col("tr_no") > F.col("t.node_no")) & (F.col("tr_no") <= F.col("t.last_no")))
    w = Window.partitionBy("page_id").orderBy("tr_no")
    rows = rows.select("page_id", "tr_no", F.row_number().over(w).cast("int").alias("row_no"))
    cells = nodes.where(F.col("tag").isin("td", "th")).select(
        "page_id", F.col("parent_no").alias("tr_no"), "node_no", "text"
    )
    wc = Window.partitionBy("page_id", "tr_no").orderBy("node_no")
    ranked = cells.select("page_id", "tr_no", "text", F.row_number().over(wc).alias("cell"))
    pivot = ranked.where(F.col("cell") <= 2).groupBy("page_id", "tr_no").agg(
        F.max(F.when(F.col("cell") == 1, F.col("text"))).alias("key"),
        F.max(F.when(F.col("cell") == 2, F.col("text"))).alias("value"),
    )
    return (
        rows.join(pivot, ["page_id", "tr_no"])
        .where(F.col("key").isNotNull() & F.col("value").isNotNull() & (F.col("value") != ""))
        .select("page_id", "row_no", "key", "value")
    )


def page_links(nodes: DataFrame) -> DataFrame:
    a = nodes.where((F.col("tag") == "a") & F.col("href").isNotNull())
    a = a.where(~F.trim("href").startswith("#"))
    scheme = F.lower(F.regexp_extract("link", URL_PARTS, 1))
    kept = a.where(scheme.isin("http", "https")).select("page_id", normalize_url("link").alias("link"))
    return kept.where(F.col("link").isNotNull()).groupBy("page_id", "link").agg(F.count(F.lit(1)).alias("n"))


#: The most listing pages that a directory may have.
MOST_LISTING_PAGES = 1_000_000


def listing_links(nodes: DataFrame) -> DataFrame:
    """Links to numbered listing pages: host, page_no (null if the number is no bigint), plausible."""
    pattern = r"(?i)^https://([^/?#]+)/people/\?page=([0-9]+)$"
    links = nodes.where((F.col("tag") == "a") & F.col("link").rlike(pattern)).select(
        F.lower(F.regexp_extract("link", pattern, 1)).alias("host"),
        F.regexp_extract("link", pattern, 2).try_cast("bigint").alias("page_no"),
    )
    plausible = F.coalesce(F.col("page_no").between(1, MOST_LISTING_PAGES), F.lit(False))
    return links.withColumn("plausible", plausible)


def page_sequence(nodes: DataFrame) -> DataFrame:
    """Expected listing pages 1..max N per host, and which of them are linked.

    Links with an impossible number don't count; ``listing_links`` marks them.
    """
    seen = listing_links(nodes).where("plausible").select("host", F.col("page_no").cast("int").alias("page_no")).distinct()
    top = seen.groupBy("host").agg(F.max("page_no").alias("max_n"))
    grid = top.select("host", F.explode(F.sequence(F.lit(1), F.col("max_n"))).alias("page_no"))
    return grid.join(seen.withColumn("linked", F.lit(1)), ["host", "page_no"], "left").select(
        "host",
        "page_no",
        F.concat(F.lit("https://"), F.col("host"), F.lit("/people/?page="), F.col("page_no").cast("string")).alias("url"),
        F.coalesce("linked", F.lit(0)).alias("linked"),
    )


# --- profile pages ------------------------------------------------------------------


def ok_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def profile_rows(pages: DataFrame) -> DataFrame:
    """One profile row per fetched page: name, title, e-mail and interests.

    Pages are parsed once; the few elements that matter are written and read again.
    """
    good = ok_pages(pages).select("page_id", "url", "html")
    nodes = html_nodes(good, ("body", "h1", *LIST_TAGS)).checkpoint()
    texts = nodes.where(F.col("tag") == "body").select("page_id", F.col("spaced_text").alias("body_text"))
    names = nodes.where(F.col("tag") == "h1").groupBy("page_id").agg(F.min_by("text", "node_no").alias("name"))
    items = list_items(nodes, INTEREST_HEADINGS).select(
        "page_id", "position", F.lower(collapse_ws("item")).alias("item")
    ).where(F.col("item") != "")
    joined_items = items.groupBy("page_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "item"))), lambda s: s["item"]), "; ").alias(
            "scraped_interests"
        ),
        F.count(F.lit(1)).cast("int").alias("n_interest_items"),
    )
    host = url_host("url")
    title = F.regexp_extract("body_text", PROFILE_TITLE, 0)
    email = F.regexp_extract("body_text", UNIV_EMAIL, 0)
    base = good.select("page_id", "url").join(texts, "page_id", "left")
    return (
        base.join(names, "page_id", "left")
        .join(joined_items, "page_id", "left")
        .select(
            "page_id",
            "url",
            "name",
            F.when(host != "", F.split(host, r"\.").getItem(0)).alias("department"),
            F.when(title != "", F.trim(title)).alias("scraped_title"),
            F.when(email != "", email).alias("scraped_email"),
            F.coalesce("scraped_interests", F.lit("")).alias("scraped_interests"),
            F.coalesce("n_interest_items", F.lit(0)).cast("int").alias("n_interest_items"),
        )
    )


def split_items(profiles: DataFrame) -> DataFrame:
    pieces = F.filter(F.transform(F.split("scraped_interests", ";"), lambda s: F.lower(F.trim(s))), lambda s: s != "")
    return profiles.select("page_id", F.posexplode(pieces).alias("pos", "item")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "item"
    )


def person_items(pages: DataFrame, profiles: DataFrame | None = None, everyone: bool = False) -> DataFrame:
    """Distinct (person, item): person = normalised url, latest fetched ok page.

    With ``everyone``, a person without items has one row with a null item.
    """
    profiles = profiles if profiles is not None else profile_rows(pages)
    good = ok_pages(pages).select("page_id", "fetched_at", normalize_url("url").alias("person"))
    latest = good.groupBy("person").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    items = split_items(profiles).select("page_id", "item")
    return latest.join(items, "page_id", "left" if everyone else "inner").select("person", "item").distinct()


def interest_counts(pages: DataFrame) -> DataFrame:
    counts = person_items(pages).groupBy("item").agg(F.count(F.lit(1)).alias("n_people"))
    ranked = with_row_number(counts, [F.desc("n_people"), F.asc("item")], "_rank")
    return ranked.select("item", "n_people", F.col("_rank").cast("int").alias("rank"))


def join_items(pages: DataFrame) -> DataFrame:
    nodes = html_nodes(pages.where(F.col("html").isNotNull()).select("page_id", "html"), LIST_TAGS).checkpoint()
    items = list_items(nodes, ["Research Interests"]).select(
        "page_id", "position", F.lower(F.trim("item")).alias("item")
    ).where(F.col("item") != "")
    return items.groupBy("page_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "item"))), lambda s: s["item"]), "; ").alias(
            "joined"
        ),
        F.count(F.lit(1)).cast("int").alias("n_items"),
    )


def scrape_health(pages: DataFrame) -> DataFrame:
    profiles = profile_rows(pages).select("page_id", "scraped_title", "scraped_email", "n_interest_items")
    host = url_host("url")
    allp = pages.select(
        "page_id",
        "fetched_at",
        F.when(host != "", F.split(host, r"\.").getItem(0)).alias("department"),
        ((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
    ).join(profiles, "page_id", "left")
    ok = F.col("ok")
    return allp.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        (F.count(F.lit(1)) - F.count(F.when(ok, 1))).alias("n_failed"),
        F.avg(F.when(ok, F.col("scraped_title").isNull().cast("double"))).alias("share_no_title"),
        F.avg(F.when(ok, F.col("scraped_email").isNull().cast("double"))).alias("share_no_email"),
        F.avg(F.when(ok, (F.col("n_interest_items") == 0).cast("double"))).alias("share_no_interests"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def extract_title_line(pages: DataFrame) -> DataFrame:
    texts = page_texts(pages.where(F.col("html").isNotNull()))
    t = F.regexp_extract("body_lines", TITLE_LINE, 0)
    return texts.select("page_id", F.when(t != "", F.trim(t)).alias("title"))


# --- versions of saved pages ------------------------------------------------------------


def page_versions(pages: DataFrame) -> DataFrame:
    """Unbroken runs of equal content per normalised address, in the order of the fetches.

    Content is compared by status and a digest. An address may have been fetched
    any number of times, so its fetches are compared within each month first;
    the months of an address are then joined up by their first and last content
    and by how many changes came before.
    """
    content = F.struct("http_status", F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
    keyed = pages.select(
        normalize_url("url").alias("norm_url"),
        F.date_trunc("month", "fetched_at").alias("month"),
        "fetched_at",
        "page_id",
        content.alias("content"),
    )
    within = Window.partitionBy("norm_url", "month").orderBy("fetched_at", "page_id")
    marked = keyed.withColumn("previous", F.lag("content").over(within))
    changed = F.when(F.col("previous").isNotNull() & ~F.col("previous").eqNullSafe(F.col("content")), 1).otherwise(0)
    marked = marked.withColumn("changes", F.sum(changed).over(within))
    when = F.struct("fetched_at", "page_id")
    months = marked.groupBy("norm_url", "month").agg(
        F.min_by("content", when).alias("first"), F.max_by("content", when).alias("last"), F.max("changes").alias("changes")
    )
    history = Window.partitionBy("norm_url").orderBy("month")
    before = F.lag("last").over(history)
    months = months.withColumn("new", F.when(before.isNull() | ~before.eqNullSafe(F.col("first")), 1).otherwise(0))
    months = months.select("norm_url", "month", (F.sum(F.col("new") + F.col("changes")).over(history) - F.col("changes")).alias("base"))
    numbered = marked.join(
        months.withColumnsRenamed({"norm_url": "address", "month": "own_month"}),
        F.col("norm_url").eqNullSafe(F.col("address")) & (F.col("month") == F.col("own_month")),
    )
    versions = numbered.groupBy("norm_url", (F.col("base") + F.col("changes")).cast("int").alias("version_no")).agg(
        F.min("content.http_status").alias("http_status"),
        F.min_by("page_id", when).alias("first_page_id"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    latest = F.max("version_no").over(Window.partitionBy("norm_url"))
    return versions.withColumn("is_current", (F.col("version_no") == latest).cast("int"))


# --- what a crawl still has to fetch ----------------------------------------------------


def crawl_frontier(pages: DataFrame) -> DataFrame:
    """Addresses without a good fetch that good pages link to or that were tried in vain.

    One row per normalised address: url, host, n_linking (distinct addresses that
    link to it), n_failed (fetches of it) and last_status.
    """
    good = ok_pages(pages)
    sources = good.select("page_id", normalize_url("url").alias("source"))
    links = page_links(html_nodes(good.select("page_id", "url", "html"), ["a"])).select("page_id", F.col("link").alias("url"))
    # equal pairs go first, so that a link on every page is counted from partial sums
    pairs = links.join(sources, "page_id").select("url", "source").distinct()
    linked = pairs.groupBy("url").agg(F.count("source").alias("n_linking"))
    is_good = (F.col("http_status") == 200) & F.col("html").isNotNull()
    tried = pages.select(normalize_url("url").alias("url"), "fetched_at", "page_id", "http_status", is_good.alias("good"))
    tried = tried.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status"),
        F.max(F.coalesce("good", F.lit(False))).alias("good"),
    )
    return linked.join(tried, "url", "full").where(~F.coalesce("good", F.lit(False))).select(
        "url",
        url_host("url").alias("host"),
        F.coalesce("n_linking", F.lit(0)).cast("long").alias("n_linking"),
        F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"),
        "last_status",
    )
