"""Declared schemas of every input table, and a reader that applies them.

Schemas are never inferred: a source whose files drift from the declared
types fails at read time instead of producing silently retyped columns.
Parquet readers only materialise the columns a plan uses, so declaring the
full schema costs nothing when a query projects two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ts = T.TimestampType()
_ts_ntz = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_PUBLICATION = T.StructType(
    [
        T.StructField(
            "bib",
            T.StructType(
                [
                    T.StructField("title", T.StringType(), True),
                    T.StructField("pub_year", T.StringType(), True),
                ]
            ),
            True,
        ),
        T.StructField("num_citations", T.IntegerType(), True),
    ]
)
_YEAR_CITES = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("cites", T.LongType(), True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    # experiment
    "exp_users": _struct(
        ("user_id", T.LongType()),
        ("platform", T.StringType()),
        ("cluster_id", T.IntegerType()),
        ("baseline_activity", T.DoubleType()),
        ("signup_cohort", T.StringType()),
        ("pre_metric", T.DoubleType()),
        ("signup_ts", _ts),
    ),
    "assignments": _struct(
        ("user_id", T.LongType()),
        ("experiment", T.StringType()),
        ("variant", T.StringType()),
        ("treat", T.IntegerType()),
        ("block", T.IntegerType()),
        ("assigned_at", _ts),
        ("received", T.IntegerType()),
    ),
    "user_days": _struct(
        ("user_id", T.LongType()),
        ("day", T.IntegerType()),
        ("log_date", T.DateType()),
        ("cluster_id", T.IntegerType()),
        ("logged_ok", T.IntegerType()),
        ("clicks", T.IntegerType()),
        ("purchase", T.IntegerType()),
        ("active", T.IntegerType()),
        ("source", T.StringType()),
        ("ingested_at", _ts),
    ),
    # film corpus
    "movie_meta": _struct(
        ("wikipedia_movie_id", T.LongType()),
        ("freebase_movie_id", T.StringType()),
        ("movie_name", T.StringType()),
        ("release_date", T.StringType()),
        ("box_office_revenue", T.DoubleType()),
        ("runtime_minutes", T.DoubleType()),
        ("languages_raw", T.StringType()),
        ("countries_raw", T.StringType()),
        ("genres_raw", T.StringType()),
    ),
    "plot_summaries": _struct(
        ("wikipedia_movie_id", T.LongType()),
        ("plot_text", T.StringType()),
    ),
    "plot_embeddings": _struct(
        ("wikipedia_movie_id", T.LongType()),
        ("embedding", T.ArrayType(T.FloatType())),
    ),
    # web
    "profile_pages": _struct(
        ("page_id", T.LongType()),
        ("url", T.StringType()),
        ("fetched_at", _ts),
        ("http_status", T.IntegerType()),
        ("html", T.StringType()),
    ),
    "scholar_records": _struct(
        ("author_id", T.LongType()),
        ("name", T.StringType()),
        ("affiliation", T.StringType()),
        ("citedby", T.IntegerType()),
        ("hindex", T.IntegerType()),
        ("i10index", T.IntegerType()),
        ("publications", T.ArrayType(_PUBLICATION, True)),
        ("cites_per_year", T.ArrayType(_YEAR_CITES, True)),
        ("retrieved_at", _ts),
    ),
    "pages": _struct(
        ("page_id", T.LongType()),
        ("url", T.StringType()),
        ("html", T.StringType()),
    ),
    # survey and free text
    "survey_income": _struct(
        ("id", T.LongType()),
        ("education", T.IntegerType()),
        ("age", T.IntegerType()),
        ("sex", T.StringType()),
        ("income", T.StringType()),
    ),
    "contact_lines": _struct(
        ("line_no", T.LongType()),
        ("text", T.StringType()),
    ),
    # shared tables
    "events": _struct(
        ("event_id", T.LongType()),
        ("ts", _ts_ntz),
        ("user_id", T.LongType()),
        ("event_type", T.StringType()),
        ("value", T.DoubleType()),
        ("props", T.StringType()),
    ),
    "lineitem": _struct(
        ("l_orderkey", T.LongType()),
        ("l_partkey", T.LongType()),
        ("l_suppkey", T.LongType()),
        ("l_linenumber", T.IntegerType()),
        ("l_quantity", T.DoubleType()),
        ("l_extendedprice", T.DoubleType()),
        ("l_discount", T.DoubleType()),
        ("l_tax", T.DoubleType()),
        ("l_returnflag", T.StringType()),
        ("l_linestatus", T.StringType()),
        ("l_shipdate", _ts_ntz),
    ),
    "embeddings": _struct(
        ("vec_id", T.LongType()),
        ("embedding", T.ArrayType(T.FloatType(), True)),
        ("label", T.IntegerType()),
    ),
    "documents": _struct(
        ("doc_id", T.LongType()),
        ("text", T.StringType()),
        ("lang", T.StringType()),
        ("source", T.StringType()),
        ("n_chars", T.LongType()),
    ),
    "labels": _struct(
        ("doc_id", T.LongType()),
        ("quality", T.IntegerType()),
        ("toxic", T.IntegerType()),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
