"""Registry of the reference SQL statements, by query name.

The statements live beside the plans they describe (``*_sql`` modules in
``fieldwork.plans``); DuckDB runs them over the input tables registered as
views under their own names.
"""

from __future__ import annotations

from fieldwork.plans import citations_sql as C
from fieldwork.plans import contacts_sql as K
from fieldwork.plans import experiment_sql as E
from fieldwork.plans import monitoring_sql as M
from fieldwork.plans import survey_sql as S
from fieldwork.plans import text_sql as T
from fieldwork.streaming import attrition_sql as A
from fieldwork.streaming import upsert_sql as U


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "experiment_analysis_table": E.ANALYSIS_TABLE_SQL,
        "user_outcomes": E.USER_OUTCOMES_SQL,
        "retention": E.RETENTION_SQL,
        "ate_diff_in_means": E.DIFF_IN_MEANS_SQL,
        "balance_means": E.BALANCE_MEANS_SQL,
        "balance_smd": E.BALANCE_SMD_SQL,
        "daily_arm_metrics": E.DAILY_ARM_METRICS_SQL,
        "attrition_check": E.ATTRITION_CHECK_SQL,
        "hte_subgroups": E.HTE_SUBGROUPS_SQL,
        "mde": E.MDE_SQL,
        "ate_blocked": E.ATE_BLOCKED_SQL,
        "cluster_exposure": E.CLUSTER_EXPOSURE_SQL,
        "first_stage": E.FIRST_STAGE_SQL,
        "assign_receipt": E.ASSIGN_RECEIPT_SQL,
        "block_quantile": E.BLOCK_QUANTILE_SQL,
        "block_ntile": E.BLOCK_NTILE_SQL,
        "user_day_panel": E.USER_DAY_PANEL_SQL,
        "calendar_fields": E.CALENDAR_FIELDS_SQL,
        "mask_unlogged": E.MASK_UNLOGGED_SQL,
        "late_arrivals": E.LATE_ARRIVALS_SQL,
        "cluster_daily_activity": E.CLUSTER_DAILY_ACTIVITY_SQL,
        "semi_anti_split": E.SEMI_ANTI_SPLIT_SQL,
        "join_many_to_one": E.JOIN_MANY_TO_ONE_SQL,
        "complete_cases": E.COMPLETE_CASES_SQL,
        "one_hot": E.ONE_HOT_SQL,
        "union_tagged": E.UNION_TAGGED_SQL,
        "describe": E.DESCRIBE_SQL,
        "value_counts": E.VALUE_COUNTS_SQL,
        "assert_contract": E.ASSERT_CONTRACT_SQL,
        "histogram_bins": E.HISTOGRAM_BINS_SQL,
        "events_after_assignment": E.EVENTS_AFTER_ASSIGNMENT_SQL,
        "json_props": E.JSON_PROPS_SQL,
        "bh_adjust": E.BH_ADJUST_SQL,
        "cumulative_effects": M.CUMULATIVE_EFFECTS_SQL,
        "logging_drift": M.LOGGING_DRIFT_SQL,
        "cluster_power": M.CLUSTER_POWER_SQL,
        "pooled_cluster_effects": M.POOLED_CLUSTER_EFFECTS_SQL,
        "exposure_effects": M.EXPOSURE_EFFECTS_SQL,
        "coerce_numeric": S.COERCE_NUMERIC_SQL,
        "finite_log": S.FINITE_LOG_SQL,
        "drop_missing": S.DROP_MISSING_SQL,
        "regex_detect": K.REGEX_DETECT_SQL,
        "regex_extract_all": K.REGEX_EXTRACT_ALL_SQL,
        "regex_first": K.REGEX_FIRST_SQL,
        "password_strength": K.PASSWORD_STRENGTH_SQL,
        "validate_email": K.VALIDATE_EMAIL_SQL,
        "citation_series": C.CITATION_SERIES_SQL,
        "median_per_key": C.MEDIAN_PER_KEY_SQL,
        "median_zero_filled": C.MEDIAN_ZERO_FILLED_SQL,
        "h_index": C.H_INDEX_SQL,
        "flatten_records": C.FLATTEN_RECORDS_SQL,
        "first_n_per_key": C.FIRST_N_PER_KEY_SQL,
        "citation_report": C.CITATION_REPORT_SQL,
        "pivot_series": C.PIVOT_SERIES_SQL,
        "publication_keywords": C.PUBLICATION_KEYWORDS_SQL,
        "term_trends": T.TERM_TRENDS_SQL,
        "dtm": T.DTM_SQL,
        "term_totals": T.TERM_TOTALS_SQL,
        "top_terms": T.TOP_TERMS_SQL,
        "tfidf": T.TFIDF_SQL,
        "topic_label": T.TOPIC_LABEL_SQL,
        "parse_map_values": T.PARSE_MAP_VALUES_SQL,
        "topk_terms_per_group": T.TOPK_TERMS_PER_GROUP_SQL,
        "class_tfidf": T.CLASS_TFIDF_SQL,
        "topic_relevance": T.TOPIC_RELEVANCE_SQL,
        "min_length_docs": T.MIN_LENGTH_DOCS_SQL,
        "left_join_enrich": T.LEFT_JOIN_ENRICH_SQL,
        "release_year": T.RELEASE_YEAR_SQL,
        "train_test_split": T.TRAIN_TEST_SPLIT_SQL,
        "dominant_topic": T.DOMINANT_TOPIC_SQL,
        "topic_counts": T.TOPIC_COUNTS_SQL,
        "sample_n": T.SAMPLE_N_SQL,
        "corpus_build": T.CORPUS_BUILD_SQL,
        "attrition_monitor_stream": A.ATTRITION_MONITOR_SQL,
        "user_days_upsert": U.USER_DAYS_UPSERT_SQL,
        "topic_similarity": T.TOPIC_SIMILARITY_SQL,
        "topic_info": T.TOPIC_INFO_SQL,
    }
