"""Jobs over a folder of tables, one for each kind of corpus work.

Each takes a session and the folder holding ``documents``, ``labels``, ``pages`` and
``embeddings`` (``<name>.parquet``) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.llm import exact_duplicates as exact
from retainer.llm import language_model, mixing, neighbours, passages, pieces, quality, toxicity, urls
from retainer.llm import near_duplicates as near
from retainer.llm import secrets as secret_spans

#: Hosts and paths with a fixed verdict.
URL_RULES = [
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and which row of each stays."""
    return exact.exact_duplicates(read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    return mixing.mix_sources(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "virtual_finish")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the URL rules and its host's reputation."""
    return urls.judge_urls(read(spark, folder, "pages"), URL_RULES)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of passwords, keys and tokens in every document."""
    return secret_spans.find_secrets(read(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents and which document of each is kept."""
    return near.near_duplicates(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under trusted text, and whether it is kept."""
    return quality.judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_pieces(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that recur in the corpus."""
    return passages.remove_repeated_passages(read(spark, folder, "documents")).drop("kept_text")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under an attention model and under word counts."""
    return language_model.score_texts(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
