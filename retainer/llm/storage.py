"""Intermediate tables in the cluster's shared folder.

A table that several later steps read is written once and read back, which
cuts its lineage: a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retainer.session import scratch_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files that no other run uses."""
    return scratch_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the shared folder, and read back; by default with Spark's compression."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
