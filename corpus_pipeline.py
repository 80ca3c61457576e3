"""From raw documents to token ids for training, in five stages.

Each stage takes all that the one before it kept. Its result is written as
Parquet under the cluster's shared folder and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm.exact_dedup import drop_exact_copies
from fieldwork.llm.mixing import mixed_corpus
from fieldwork.llm.quality import judge
from fieldwork.llm.sentencepiece_codec import encode, load_pieces
from fieldwork.llm.simhash import drop_near_copies
from fieldwork.llm.store import stored


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text."""
    judged = judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("keep").select(*docs.columns)


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def dissimilar_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs, shingle=4, distance=4)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in the order in which the mix of sources takes them."""
    return mixed_corpus(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each piece, with its slot in the mix."""
    return encode(docs, load_pieces(), keep=["slot", "from_word"])


STAGES = [
    ("quality classifier", good_text),
    ("exact dedup", distinct_text),
    ("SimHash near-dedup", dissimilar_text),
    ("mixing sources to target weights", weighted_sources),
    ("SentencePiece encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
