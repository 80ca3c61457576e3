"""Runnable jobs: each takes a SparkSession and a folder of input tables.

Every function here reads the tables it needs with their declared schemas,
runs one of the library's plans over the whole tables and returns the result
DataFrame (lazily where the plan allows). Jobs that must persist results
write under the session's shared folder (``spark.checkpoint.dir``) in a
fresh run folder and return the table read back from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.time import utc_instant
from fieldwork.operators import relational as rel
from fieldwork.operators.html import html_nodes as _html_nodes, page_texts
from fieldwork.operators.similarity import shared_item_counts
from fieldwork.plans import assignment as asg
from fieldwork.plans import citations as cit
from fieldwork.plans import clusters as clu
from fieldwork.plans import contacts as con
from fieldwork.plans import context_vectors as ctx
from fieldwork.plans import corpus as cor
from fieldwork.plans import effect_tree as tree
from fieldwork.plans import effects as eff
from fieldwork.plans import embedding_map as emb
from fieldwork.plans import experiment as exp
from fieldwork.plans import monitoring as mon
from fieldwork.plans import prediction as pred
from fieldwork.plans import stability as stab
from fieldwork.plans import survey as sur
from fieldwork.plans import topics as top
from fieldwork.plans import web
from fieldwork.session import ensure_checkpoint_dir, output_dir
from fieldwork.sources import read_table
from fieldwork.sources.files import read_csv, read_json_arrays, read_tab_lines, write_csv, write_json_arrays


#: Fields of a film metadata file, in order.
FILM_FIELDS = (
    "wikipedia_movie_id bigint, freebase_movie_id string, movie_name string, release_date string,"
    " box_office_revenue double, runtime_minutes double, languages_raw string, countries_raw string, genres_raw string"
)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, root, name)


def _analysis(spark, root, passes: int = 1):
    """The unit table; materialised in the shared folder when a job reads it
    several times, so the user-day log is aggregated once per job."""
    table = exp.load_analysis_table(spark, root)
    return table.checkpoint(eager=True) if passes > 1 else table


def _experiment(spark, root):
    return tuple(_t(spark, root, name) for name in ("assignments", "exp_users", "user_days"))


# --- experiment ---------------------------------------------------------------------


def experiment_analysis_table(spark: SparkSession, root: str) -> DataFrame:
    a, u, d = _t(spark, root, "assignments"), _t(spark, root, "exp_users"), _t(spark, root, "user_days")
    exp.check_assignments(a)
    out = output_dir(spark, "experiment_analysis_table")
    exp.analysis_table_from(a, u, d).select(*exp.ANALYSIS_COLUMNS).write.parquet(f"{out}/analysis")
    exp.ignored_user_days(a, u, d).write.parquet(f"{out}/ignored_user_days")
    return spark.read.parquet(f"{out}/analysis")


def experiment_effect_report(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, "experiment_effect_report")
    table = experiment_analysis_table(spark, root)
    eff.balance_means(table).write.parquet(f"{out}/balance_means")
    eff.balance_smd(table).write.parquet(f"{out}/balance_smd")
    eff.effect_report(spark, table).write.parquet(f"{out}/effects")
    stages = [("analysis_table", table.count())]
    for stage in ("balance_means", "balance_smd", "effects"):
        stages.append((stage, spark.read.parquet(f"{out}/{stage}").count()))
    spark.createDataFrame(
        [(i + 1, s, n, out) for i, (s, n) in enumerate(stages)], "stage_no int, stage string, rows bigint, path string"
    ).write.parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/effects")


def user_outcomes(spark, root):
    """Per unit: post-assignment clicks, purchases, observed days, missing share, conversion."""
    return _analysis(spark, root).select(*exp.USER_OUTCOME_COLUMNS)


def retention(spark, root):
    """Per unit: active days in the window and whether the unit came back at all."""
    return _analysis(spark, root).select("user_id", "treat", "days_active", "retained_any")


def itt(spark, root):
    return eff.itt_table(spark, _analysis(spark, root, passes=3))


def tot_2sls(spark, root):
    return eff.tot_2sls_table(spark, _analysis(spark, root, passes=3))


def multi_outcome_fit(spark, root):
    return eff.multi_outcome_fit(spark, _analysis(spark, root, passes=3))


def ate_diff_in_means(spark, root):
    return eff.diff_in_means(_analysis(spark, root))


def balance_means(spark, root):
    units = exp.experiment_units(_t(spark, root, "assignments"), _t(spark, root, "exp_users"))
    return eff.balance_means(units)


def balance_smd(spark, root):
    units = exp.experiment_units(_t(spark, root, "assignments"), _t(spark, root, "exp_users"))
    return eff.balance_smd(units)


def daily_arm_metrics(spark, root):
    return exp.daily_arm_metrics(_t(spark, root, "assignments"), _t(spark, root, "exp_users"), _t(spark, root, "user_days"))


def attrition_check(spark, root):
    return eff.attrition_check(_analysis(spark, root))


def ols_cluster(spark, root):
    return eff.ols_cluster_table(spark, _analysis(spark, root, passes=3))


def ols_cluster_cr2(spark, root):
    return eff.ols_cluster_cr2_table(spark, _analysis(spark, root, passes=3))


def multiple_testing(spark, root):
    return eff.multiple_testing(spark, _analysis(spark, root, passes=3))


def cumulative_effects(spark, root):
    """Treatment effect on outcomes accumulated up to each day of the experiment."""
    return mon.cumulative_effects(*_experiment(spark, root))


def logging_drift(spark, root):
    """Failed logging and mean clicks per log source and date, against all earlier dates."""
    return mon.logging_drift(_t(spark, root, "user_days"))


def attrition_bounds(spark, root):
    """Lowest and highest effect of each day that users missing from the log allow."""
    return mon.attrition_bounds(*_experiment(spark, root))


def cluster_power(spark, root):
    """What randomising whole clusters instead of users would cost."""
    return clu.cluster_power(_analysis(spark, root))


def pooled_cluster_effects(spark, root):
    """Effect on clicks in every cluster, partially pooled towards the overall effect."""
    return clu.pooled_cluster_effects(_analysis(spark, root))


def exposure_effects(spark, root):
    """Direct, spillover and total effect of treatment, weighted by the chance of each unit's exposure."""
    return clu.exposure_effects(_analysis(spark, root))


def honest_effect_tree(spark, root):
    """User groups whose effects differ most on one half of users, measured on the other half."""
    return tree.honest_effect_tree(_analysis(spark, root))


def page_versions(spark, root):
    """When the content of each saved page address changed, and which version is current."""
    return web.page_versions(_profiles(spark, root))


def placebo_test(spark, root):
    units = exp.experiment_units(_t(spark, root, "assignments"), _t(spark, root, "exp_users"))
    return eff.placebo_test(spark, units)


def placebo_outcomes(spark, root):
    return eff.placebo_outcomes(spark, _analysis(spark, root, passes=3))


def aa_test(spark, root):
    return eff.aa_test(_analysis(spark, root, passes=3))


def randomization_inference(spark, root):
    return eff.randomization_inference(spark, _analysis(spark, root, passes=3))


def ate_blocked(spark, root):
    return eff.ate_blocked(_analysis(spark, root, passes=3))


def hte_subgroups(spark, root):
    return eff.hte_subgroups(_analysis(spark, root))


def cluster_exposure(spark, root):
    return exp.cluster_exposure(_t(spark, root, "assignments"), _t(spark, root, "exp_users"))


def spillover_effect(spark, root):
    a, u = _t(spark, root, "assignments"), _t(spark, root, "exp_users")
    return eff.spillover_effect(spark, _analysis(spark, root, passes=3), exp.cluster_exposure(a, u))


def mde(spark, root):
    return eff.mde(_analysis(spark, root))


def histogram_bins(spark, root):
    return eff.histogram_bins(_analysis(spark, root))


def noncompliance_report(spark, root):
    a = _t(spark, root, "assignments")
    dup = a.select("user_id", "treat", "block", "received").distinct().groupBy("user_id").count()
    if dup.where(F.col("count") > 1).limit(1).count():
        raise exp.ContractViolation("assignment join to units is not many-to-one")
    out = output_dir(spark, "noncompliance_report")
    a.select("user_id", "treat", "received").distinct().where(
        (F.col("treat") == 0) & (F.col("received") == 1)
    ).write.parquet(f"{out}/contaminated_controls")
    return eff.noncompliance_report(spark, _analysis(spark, root, passes=3))


def first_stage(spark, root):
    return eff.first_stage_table(_t(spark, root, "assignments"))


def assign_receipt(spark, root):
    return asg.assign_receipt(_t(spark, root, "assignments"))


def assign_within_block(spark, root):
    fresh = asg.assign_within_block(_t(spark, root, "exp_users"))
    return asg.store_assignment(spark, fresh, asg.assignment_store_path(spark, root, "assign-v1"))


def block_quantile(spark, root):
    return asg.block_quantile(_t(spark, root, "exp_users"))


def block_ntile(spark, root):
    return asg.block_ntile(_t(spark, root, "exp_users"))


def user_day_panel(spark, root):
    return exp.user_day_panel(_t(spark, root, "assignments"), _t(spark, root, "exp_users"), _t(spark, root, "user_days"))


def calendar_fields(spark, root):
    return exp.calendar_fields(_t(spark, root, "user_days"))


def mask_unlogged(spark, root):
    return exp.mask_unlogged(_t(spark, root, "user_days"))


def late_arrivals(spark, root):
    return exp.late_arrival_report(_t(spark, root, "user_days"))


def cluster_daily_activity(spark, root):
    return exp.cluster_daily_activity(_t(spark, root, "user_days"))


def semi_anti_split(spark, root):
    return exp.semi_anti_split(_t(spark, root, "exp_users"), _t(spark, root, "user_days"))


def join_many_to_one(spark, root):
    return exp.join_many_to_one(_t(spark, root, "user_days"), _t(spark, root, "assignments"))


def complete_cases(spark, root):
    cols = ["user_id", "converted", "treat", "baseline_activity", "pre_metric", "block", "cluster_id"]
    return rel.complete_cases(_analysis(spark, root), cols)


def one_hot(spark, root):
    u = _t(spark, root, "exp_users")
    return rel.one_hot(u, "user_id", exp.clean_platform())


def union_tagged(spark, root):
    a = _t(spark, root, "assignments")
    treated = a.where(F.col("treat") == 1).select("user_id", "treat", "block")
    control = a.where(F.col("treat") == 0).select("block", "user_id", "treat")
    return rel.union_tagged({"treated": treated, "control": control}).select("user_id", "treat", "block", "source")


def describe(spark, root):
    return rel.describe(_t(spark, root, "exp_users"), ["cluster_id", "baseline_activity", "pre_metric"])


def value_counts(spark, root):
    return rel.value_counts(_t(spark, root, "exp_users"), "platform", include_null=True)


def assert_contract(spark, root, strict: bool = False):
    a = _t(spark, root, "assignments")
    d = _t(spark, root, "user_days")
    da = a.distinct()
    a_stats = da.agg(F.count(F.when((F.col("treat") == 0) & (F.col("received") == 1), 1)).alias("cr")).first()
    conflicts = exp.assignment_conflicts(a).count()
    ids = a.select("user_id").distinct().withColumn("_known", F.lit(1))
    unlogged_outcome = (F.col("logged_ok") == 0) & (
        F.col("clicks").isNotNull() | F.col("purchase").isNotNull() | F.col("active").isNotNull()
    )
    d_stats = d.join(ids, "user_id", "left").agg(
        F.count(F.when(F.col("_known").isNull(), 1)).alias("orphan"),
        F.count(F.when(~F.col("day").between(1, exp.WINDOW_DAYS), 1)).alias("window"),
        F.count(F.when(unlogged_outcome, 1)).alias("unlogged"),
    ).first()
    rules = {
        "control_received": a_stats["cr"],
        "assignment_conflict": conflicts,
        "orphan_log": d_stats["orphan"],
        "day_out_of_window": d_stats["window"],
        "outcome_when_unlogged": d_stats["unlogged"],
    }
    return rel.check_rules(spark, rules, strict=strict)


def table_checksum(spark, root):
    return rel.table_checksum(_t(spark, root, "user_days"))


def bh_adjust(spark, root):
    li = _t(spark, root, "lineitem")
    # rows with an unknown discount count as not above the threshold
    above = F.coalesce(F.col("l_discount") > 0.05, F.lit(False)).cast("double")
    p = li.groupBy("l_suppkey").agg(F.avg(above).alias("p"))
    return rel.bh_adjust(p, "l_suppkey", "p")


def ols_fit(spark, root):
    from fieldwork.operators.linear import ols

    li = _t(spark, root, "lineitem")
    fit = ols(li, "l_extendedprice", ["l_quantity", "l_discount"])
    rows = [(t, b, s, st, p, fit.n, fit.r_squared) for t, b, s, st, p in fit.rows("t")]
    return spark.createDataFrame(
        rows,
        "term string, estimate double, std_error double, statistic double, p_value double, n bigint, r_squared double",
    )


def events_after_assignment(spark, root, days: int = 14):
    ev = _t(spark, root, "events")
    start = ev.where(F.col("event_type") == "signup").groupBy("user_id").agg(F.min("ts").alias("assigned_at"))
    j = ev.select("user_id", "ts", "event_type").join(start, "user_id")
    in_win = (F.col("ts") >= F.col("assigned_at")) & (F.col("ts") < F.col("assigned_at") + F.expr(f"INTERVAL {days} DAYS"))
    agg = j.where(in_win).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events_window"),
        F.min(F.when(F.col("event_type") != "signup", F.col("ts"))).alias("first_other_ts"),
    )
    return start.join(agg, "user_id", "left").select(
        "user_id",
        utc_instant("assigned_at").alias("assigned_at"),
        F.coalesce("n_events_window", F.lit(0)).cast("long").alias("n_events_window"),
        utc_instant("first_other_ts").alias("first_other_ts"),
    )


def json_props(spark, root):
    ev = _t(spark, root, "events")
    return ev.select("event_id", rel.json_long_field("props", "k", 0).alias("k"))


# --- survey -------------------------------------------------------------------------


def _clean(spark, root):
    return sur.clean_rows(_t(spark, root, "survey_income"))


def survey_regression_report(spark, root):
    return sur.regression_report_job(spark, _t(spark, root, "survey_income"), output_dir(spark, "survey_regression_report"))


def coerce_numeric(spark, root, mode: str = "lenient"):
    return sur.coerce_numeric(_t(spark, root, "survey_income"), mode)


def finite_log(spark, root):
    return sur.finite_log(_t(spark, root, "survey_income"))


def drop_missing(spark, root):
    return sur.drop_missing(_t(spark, root, "survey_income"))


def model_summary(spark, root):
    return sur.model_summary(spark, _clean(spark, root))


def ols_hc2(spark, root):
    return sur.ols_hc2(spark, _clean(spark, root))


def bootstrap_ols(spark, root):
    return sur.bootstrap_ols(spark, _clean(spark, root))


def ols_diagnostics(spark, root):
    return sur.ols_diagnostics(_clean(spark, root))


def fit_band(spark, root):
    return sur.fit_band(spark, _clean(spark, root))


def run_manifest(spark, root):
    return sur.run_stages(spark, _t(spark, root, "survey_income"), output_dir(spark, "run_manifest"), {"source": root})


# --- contact lines ------------------------------------------------------------------


def _lines(spark, root):
    return _t(spark, root, "contact_lines")


def contact_extract(spark, root):
    return con.contact_extract_job(_lines(spark, root), output_dir(spark, "contact_extract"))


def regex_detect(spark, root):
    return con.regex_detect(_lines(spark, root))


def regex_extract_all(spark, root):
    return con.regex_extract_all(_lines(spark, root))


def regex_match_groups(spark, root):
    return con.regex_match_groups(_lines(spark, root))


def regex_replace_backref(spark, root):
    return con.regex_replace_backref(_lines(spark, root))


def regex_first(spark, root):
    return con.regex_first(_lines(spark, root))


def validate_email(spark, root):
    return con.validate_email(_lines(spark, root))


def extract_urls(spark, root):
    return con.extract_urls(_lines(spark, root))


def extract_domain_email(spark, root):
    return con.extract_domain_email(_lines(spark, root))


def format_phone(spark, root):
    return con.format_phone(_lines(spark, root))


def password_strength(spark, root):
    return con.password_strength(_lines(spark, root))


# --- citations ----------------------------------------------------------------------


def _scholars(spark, root):
    return _t(spark, root, "scholar_records")


def citation_report(spark, root):
    return cit.citation_report_job(_scholars(spark, root), output_dir(spark, "citation_report"))


def citation_series(spark, root):
    return cit.citation_series(_scholars(spark, root))


def median_per_key(spark, root):
    return cit.median_per_key(_scholars(spark, root))


def median_zero_filled(spark, root):
    return cit.median_zero_filled(_scholars(spark, root))


def pivot_series(spark, root):
    return cit.pivot_series(_scholars(spark, root))


def h_index(spark, root):
    return cit.h_index(_scholars(spark, root))


def first_n_per_key(spark, root):
    return cit.first_n_per_key(_scholars(spark, root))


def publication_keywords(spark, root):
    """The most common words in each scholar's titles, and how many scholars share each."""
    return cit.publication_keywords(_scholars(spark, root))


def flatten_records(spark, root):
    return cit.flatten_records(_scholars(spark, root))


# --- web pages ----------------------------------------------------------------------


def _profiles(spark, root):
    return _t(spark, root, "profile_pages")


def html_nodes(spark, root):
    nodes = _html_nodes(_t(spark, root, "pages"))
    return nodes.select("page_id", "node_no", "parent_no", "depth", "tag", "own_text", "attrs")


def page_text(spark, root):
    pages = _t(spark, root, "pages")
    texts = page_texts(pages.where(F.col("html").isNotNull()))
    return pages.select("page_id").join(texts, "page_id", "left").select(
        "page_id", F.coalesce("body_text", F.lit("")).alias("body_text")
    )


def tag_text(spark, root, tag: str = "h2"):
    return web.tag_text(_html_nodes(_t(spark, root, "pages"), [tag.lower()]), tag)


def section_list_items(spark, root, heading: str = "Research Interests"):
    pages = _profiles(spark, root).where(F.col("html").isNotNull()).select("page_id", "html")
    return web.list_items(_html_nodes(pages, web.LIST_TAGS).checkpoint(), [heading])


def section_next_block(spark, root, heading: str = "Areas of Interest"):
    pages = _profiles(spark, root).where(F.col("html").isNotNull()).select("page_id", "html")
    return web.section_next_block(_html_nodes(pages), heading)


def html_table(spark, root):
    pages = _profiles(spark, root).where(F.col("html").isNotNull()).select("page_id", "html")
    return web.html_table(_html_nodes(pages, web.TABLE_TAGS).checkpoint())


def page_links(spark, root):
    return web.page_links(_html_nodes(_t(spark, root, "pages"), ["a"]))


def crawl_frontier(spark, root):
    """Addresses that saved pages link to, or that only ever failed, and so are still to be fetched."""
    return web.crawl_frontier(_profiles(spark, root))


def dedupe_urls(spark, root):
    return web.dedupe_urls(_profiles(spark, root))


def page_sequence(spark, root):
    pages = _profiles(spark, root).where(F.col("html").isNotNull())
    return web.page_sequence(_html_nodes(pages.select("page_id", "url", "html"), ["a"]).checkpoint())


def profile_scrape(spark, root):
    pages = _profiles(spark, root)
    out = output_dir(spark, "profile_scrape")
    web.profile_rows(pages).write.parquet(f"{out}/profiles")
    stored = spark.read.parquet(f"{out}/profiles")
    write_json_arrays(stored, f"{out}/profiles_json")
    pages.where(~((F.col("http_status") == 200) & F.col("html").isNotNull())).groupBy("http_status").agg(
        F.count(F.lit(1)).alias("pages_skipped")
    ).write.parquet(f"{out}/skipped_by_status")
    return stored


def split_items(spark, root):
    return web.split_items(web.profile_rows(_profiles(spark, root)))


def join_items(spark, root):
    return web.join_items(_profiles(spark, root))


def interest_counts(spark, root):
    return web.interest_counts(_profiles(spark, root))


def overlap_matrix(spark, root, dense: bool = False):
    people = web.person_items(_profiles(spark, root), everyone=dense)
    return shared_item_counts(people, "person", "item", dense=dense)


def scrape_health(spark, root):
    return web.scrape_health(_profiles(spark, root))


def extract_title_line(spark, root):
    return web.extract_title_line(_profiles(spark, root))


def profile_citations(spark, root):
    profiles = web.profile_rows(_profiles(spark, root)).select("page_id", "name", "n_interest_items")
    summary = cit.citation_summary(_scholars(spark, root)).select(
        "author_id", cit.person_key("name").alias("_key"), "total_cites", "median_cites"
    )
    unique = summary.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("author_id").alias("author_id"),
        F.first("total_cites").alias("total_cites"),
        F.first("median_cites").alias("median_cites"),
    ).where(F.col("_n") == 1)
    j = profiles.withColumn("_key", cit.person_key("name")).join(unique, "_key", "left")
    return j.select(
        "page_id",
        "name",
        F.col("_n").isNotNull().cast("int").alias("matched"),
        "author_id",
        "total_cites",
        "median_cites",
        "n_interest_items",
    )


# --- text ---------------------------------------------------------------------------


def _plots(spark, root):
    return _t(spark, root, "plot_summaries")


def _meta(spark, root):
    return _t(spark, root, "movie_meta")


def _docs(spark, root):
    return cor.corpus_documents(_plots(spark, root))


def _dtm(spark, root):
    long, _ = top.dtm(_docs(spark, root))
    return long


def corpus_build(spark, root):
    return cor.corpus_build_job(_plots(spark, root), _meta(spark, root), output_dir(spark, "corpus_build"))


def topic_label(spark, root):
    return cor.topic_label(_meta(spark, root))


def parse_map_values(spark, root):
    return cor.parse_map_values(_meta(spark, root))


def release_year(spark, root):
    return cor.release_year(_meta(spark, root))


def min_length_docs(spark, root):
    return cor.min_length_docs(_plots(spark, root))


def left_join_enrich(spark, root):
    return cor.left_join_enrich(_plots(spark, root), _meta(spark, root))


def sample_n(spark, root):
    return cor.sample_n(_plots(spark, root).select("wikipedia_movie_id", "plot_text"), 800, 123)


def train_test_split(spark, root):
    return cor.train_test_split(_docs(spark, root))


def tokenize(spark, root):
    docs = _t(spark, root, "documents").where(F.col("text").isNotNull())
    return top.tokenize(docs, "doc_id", "text")


def dtm(spark, root):
    return _dtm(spark, root)


def term_trends(spark, root):
    """How often the plots of each decade use each term, and how that changed."""
    return top.term_trends(_dtm(spark, root), cor.release_year(_meta(spark, root)))


def term_totals(spark, root):
    return top.term_totals(_dtm(spark, root))


def top_terms(spark, root):
    return top.top_terms(top.term_totals(_dtm(spark, root)), 15)


def tfidf(spark, root):
    docs = _docs(spark, root)
    return top.tfidf(_dtm(spark, root), docs.count())


def _labelled(spark, root):
    return cor.labelled_documents(_plots(spark, root), _meta(spark, root))


def topk_terms_per_group(spark, root):
    long = _dtm(spark, root)
    labels = _labelled(spark, root).select("wikipedia_movie_id", "true_topic")
    weights = long.join(labels, "wikipedia_movie_id").groupBy("true_topic", "term").agg(
        F.sum("n").cast("long").alias("weight")
    )
    return top.topk_per_group(weights, "true_topic", 10)


def class_tfidf(spark, root):
    return top.class_tfidf(top.topic_term_counts(_labelled(spark, root)))


def topic_info(spark, root):
    labelled = _labelled(spark, root)
    weights = top.class_tfidf(top.topic_term_counts(labelled))
    return top.topic_info(labelled, weights)


def topic_hierarchy(spark, root):
    """Merge tree of film genres by the words of their plots."""
    genres = cor.parse_map_values(_meta(spark, root)).select("wikipedia_movie_id", F.explode(F.array_distinct("genres")).alias("topic"))
    return top.topic_hierarchy(top.genre_term_counts(top.term_counts(_docs(spark, root)), genres))


def topic_relevance(spark, root):
    return top.topic_relevance(top.topic_term_counts(_labelled(spark, root)))


def topic_similarity(spark, root):
    return top.topic_similarity(top.class_tfidf(top.topic_term_counts(_labelled(spark, root))))


def lda_topics(spark, root):
    return top.lda_job(_docs(spark, root), output_dir(spark, "lda_topics"))


def word_vectors(spark, root):
    return top.word_vectors(_docs(spark, root))


def context_word_vectors(spark, root):
    """Word vectors that predict each word from those around it."""
    return ctx.context_word_vectors(_docs(spark, root))


def doc_vectors(spark, root):
    docs = _docs(spark, root)
    return top.doc_vectors(docs, top.word_vectors(docs))


def project_2d(spark, root):
    docs = _docs(spark, root)
    return top.project_2d(docs, top.word_vectors(docs))


def ridge_prediction(spark, root):
    labelled = _labelled(spark, root)
    vecs = top.doc_vectors(labelled, top.word_vectors(labelled))
    rows = vecs.join(labelled.select("wikipedia_movie_id", "y_outcome"), "wikipedia_movie_id")
    split = cor.train_test_split(labelled)
    preds, metrics = pred.split_ridge(spark, rows, split, "wikipedia_movie_id", "vector", "y_outcome")
    out = output_dir(spark, "ridge_prediction")
    preds.where(F.col("split") == "test").write.parquet(f"{out}/test_predictions")
    metrics.write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def seed_stability(spark, root):
    return stab.seed_stability(_labelled(spark, root))


def representation_compare(spark, root):
    labelled = _labelled(spark, root)
    vecs = top.doc_vectors(labelled, top.word_vectors(labelled))
    rows = vecs.join(labelled.select("wikipedia_movie_id", "y_outcome"), "wikipedia_movie_id")
    _, m1 = pred.split_ridge(
        spark, rows, cor.train_test_split(labelled), "wikipedia_movie_id", "vector", "y_outcome"
    )
    emb = pred.clean_embeddings(_t(spark, root, "embeddings"))
    split = cor.train_test_split(emb, key="vec_id")
    _, m2 = pred.split_ridge(spark, emb, split, "vec_id", "embedding", "label")
    return m1.withColumn("representation", F.lit("word2vec_mean")).unionByName(
        m2.withColumn("representation", F.lit("sentence_embedding"))
    ).select("representation", "split", "n", "mae", "rmse", "r2")


def _embedding_fit(spark, root):
    rows = pred.clean_embeddings(_t(spark, root, "embeddings"))
    table, c, b = pred.ridge_coefficients(spark, rows, "embedding", "label")
    return rows, table, c, b


def ridge_fit(spark, root):
    return _embedding_fit(spark, root)[1]


def actual_vs_predicted(spark, root):
    rows, _, c, b = _embedding_fit(spark, root)
    return pred.predictions(rows, "vec_id", "embedding", "label", c, b)


def regression_metrics(spark, root):
    rows, _, c, b = _embedding_fit(spark, root)
    return pred.regression_metrics(pred.predictions(rows, "vec_id", "embedding", "label", c, b))


def dominant_topic(spark, root):
    return pred.dominant_topic(_t(spark, root, "embeddings"))


def topic_counts(spark, root):
    return pred.topic_counts(pred.dominant_topic(_t(spark, root, "embeddings")))


def embedding_topics(spark, root):
    """Dense topics of document embeddings on a map of five dimensions, -1 for documents in none."""
    return emb.map_embeddings(_t(spark, root, "embeddings"), "vec_id", topics=True)


def reduce_embeddings(spark, root):
    """Film plots in five dimensions, those on a common theme side by side."""
    return emb.map_embeddings(_t(spark, root, "plot_embeddings"), "wikipedia_movie_id")


# --- files in other formats -------------------------------------------------------------


def survey_csv_exchange(spark, root):
    """The survey written as CSV and read back under its declared types."""
    survey, path = _t(spark, root, "survey_income"), f"{output_dir(spark, 'survey_csv_exchange')}/survey"
    write_csv(survey, path)
    return read_csv(spark, path, survey.schema)


def citation_json_exchange(spark, root):
    """Yearly citations written as JSON arrays of records and read back."""
    path = f"{output_dir(spark, 'citation_json_exchange')}/citations"
    entries = _t(spark, root, "scholar_records").select("name", F.explode("cites_per_year").alias("entry"))
    write_json_arrays(entries.where("entry is not null").select("entry.year", "entry.cites", "name"), path)
    return read_json_arrays(spark, path, "year int, cites bigint, name string")


def import_film_file(spark, path):
    """Film metadata from a tab-separated file; the lines set aside are stored with their number."""
    films, skipped = read_tab_lines(spark, path, FILM_FIELDS)
    out = output_dir(spark, "film_files_import")
    films.select("wikipedia_movie_id", "movie_name", "release_date", "genres_raw").write.parquet(f"{out}/films")
    skipped.write.parquet(f"{out}/skipped_lines")
    spark.read.parquet(f"{out}/skipped_lines").agg(F.count(F.lit(1)).alias("skipped")).write.json(f"{out}/skipped_count")
    return spark.read.parquet(f"{out}/films")


# --- streams and incremental merges ---------------------------------------------------


def input_run(root: str) -> str:
    """Name of the one lasting run per input folder, so that a restart finds what is committed."""
    return hashlib.md5(root.encode()).hexdigest()[:12]


def user_days_upsert(spark, root):
    from fieldwork.streaming import upsert

    target = output_dir(spark, "user_days_upsert", input_run(root))
    batches = upsert.arrival_batches(_t(spark, root, "user_days"))
    return upsert.upsert(spark, batches, f"{target}/target")


def attrition_monitor_stream(spark, root):
    from fieldwork.sources.tables import table_path
    from fieldwork.streaming.attrition import start_attrition_monitor

    out = output_dir(spark, "attrition_monitor_stream", input_run(root))
    # a glob keeps the source valid whether the table is one file or a folder
    q = start_attrition_monitor(
        spark, table_path(root, "user_days") + "*", _t(spark, root, "assignments"), f"{out}/monitor", f"{out}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/monitor")
