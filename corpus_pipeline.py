"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept. Every stage's result is written to the shared folder and read again, so a
failure never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.llm import exact_duplicates, mixing, near_duplicates, pieces, quality
from retainer.llm.jobs import read
from retainer.llm.storage import stored


def _kept(docs: DataFrame, verdicts: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``docs`` whose keys have a positive verdict."""
    good = verdicts.filter("kept").select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return docs.join(good, same, "left_semi")


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that don't read like trusted text."""
    return _kept(docs, quality.judge_quality(docs, read(spark, folder, "labels")), "doc_id", "lang")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves the row with the largest doc_id of equal texts."""
    return _kept(docs, exact_duplicates.exact_duplicates(docs), "doc_id").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return _kept(docs, near_duplicates.near_duplicates(docs), "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops and repeats documents so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns texts into token ids."""
    return pieces.encode_pieces(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents in ``folder`` that pass all stages."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
