"""Each operator with production parameters over the whole of its table.

Every function takes a Spark session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import sentencepiece_codec as codec
from fieldwork.llm.exact_dedup import exact_groups
from fieldwork.llm.mixing import mix_documents
from fieldwork.llm.neighbours import nearest
from fieldwork.llm.quality import judge
from fieldwork.llm.repeated_passages import repeated_passages
from fieldwork.llm.secret_scan import find_secrets
from fieldwork.llm.sharding import assign_shards, even_tree, grown
from fieldwork.llm.simhash import near_duplicates
from fieldwork.llm.token_alignment import align, model_bytes
from fieldwork.llm.token_files import read_ids, tokenizer_json, write_ids
from fieldwork.llm.whitening import whiten
from fieldwork.session import output_dir

SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts and which document of each stays."""
    return exact_groups(_table(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return judge(_table(spark, root, "documents"), _table(spark, root, "labels"), columns=["doc_id", "lang"])


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeated_passages(_table(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, counted by form, with their spans."""
    found = find_secrets(_table(spark, root, "documents"))
    spans = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(spans, ",").alias("spans"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = even_tree(SHARDS)
    return assign_shards(docs, tree, grown(tree, SHARDS)).withColumn("grown_shard", F.col("grown_shard").cast("int"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints and groups of near-duplicates."""
    return near_duplicates(_table(spark, root, "documents"), shingle=4, distance=4)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_documents(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives back its text."""
    return codec.encode(_table(spark, root, "documents"), codec.load_pieces(), verify=True)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's whitened coordinates along the eight leading principal components."""
    # null where the squared distance times n squared needs more than 64 bits
    return whiten(_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    found = align(_table(spark, root, "documents"), tokenizer_json(), model_bytes(), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files and read them back, with a checksum of each document's ids."""
    path = output_dir(spark, "token_ids")
    write_ids(_table(spark, root, "documents"), path, tokenizer_json())
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
