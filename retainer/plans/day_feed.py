"""Applies a day's feed of intervention changes and stores what comes of it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retainer.operators.changes import write_snapshot
from retainer.operators.intervention_feed import apply_feed, judge_changes

#: What the feed leaves besides the interventions: changes set aside, audit rows and notices.
OUTPUTS = ("interventions", "rejected", "audit", "notifications")


def run_feed(t, changes: DataFrame, root: str, day: str) -> dict[str, str]:
    """Folders of the feed's results below ``root``. The same feed on the same tables ends in the same folders."""
    judged = t.spark.read.parquet(write_snapshot(judge_changes(t, changes), f"{root}/judged", day))
    result = apply_feed(t, judged)
    return {name: write_snapshot(getattr(result, name), f"{root}/{name}", day) for name in OUTPUTS}
