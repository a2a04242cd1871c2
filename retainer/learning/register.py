"""Which model bundles are finished, and in what order they were published.

A bundle is saved first and then published by a record of its own. Records are numbered,
so the newest is found by name alone: file times, which some stores change or lack, don't
matter. A bundle without a finished record is never served, however new it is.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from retainer.session import folder_names, path_exists


def _number(name: str) -> int:
    return int(name.split("-")[0])


def publish(spark: SparkSession, root: str, bundle: str, term: int) -> None:
    """Record that ``bundle``, trained on ``term``, is finished."""
    number = 1 + max((_number(n) for n in folder_names(spark, root)), default=0)
    record = json.dumps({"bundle": bundle, "term": term})
    spark.createDataFrame([(record,)], "record string").coalesce(1).write.text(
        f"{root}/{number:08d}-{uuid.uuid4().hex}")


def published(spark: SparkSession, root: str) -> list[dict]:
    """Finished records, newest first. Two with one number come in the order of their names."""
    names = [n for n in folder_names(spark, root) if path_exists(spark, f"{root}/{n}/_SUCCESS")]
    return [json.loads(spark.read.text(f"{root}/{n}").first()[0]) for n in reversed(names)]


def newest(spark: SparkSession, root: str, term: int | None = None) -> str | None:
    """The last bundle published, or the last one trained on ``term``."""
    return next((r["bundle"] for r in published(spark, root) if term in (None, r["term"])), None)
