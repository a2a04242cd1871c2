"""Roster upkeep written as new table snapshots; the tables that were read stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retainer.config import DEFAULT, RetentionConfig
from retainer.operators import upkeep
from retainer.operators.changes import audit_records, write_snapshot
from retainer.operators.outbox import intervention_notifications


def _written(t, df: DataFrame, root: str, day: str) -> DataFrame:
    return t.spark.read.schema(df.schema).parquet(write_snapshot(df, root, day))


def merge_duplicate_students(t, root: str, cfg: RetentionConfig = DEFAULT) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Who was merged into whom, and the tables written without the duplicates."""
    day = cfg.as_of_date.isoformat()
    tables = {name: _written(t, df, f"{root}/{name}", day) for name, df in upkeep.tables_after_merging(t).items()}
    return _written(t, upkeep.merged_students(t), f"{root}/merged", day), tables


def assign_advisors(t, root: str, cfg: RetentionConfig = DEFAULT) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Who got which advisor, and the students table written with them."""
    day = cfg.as_of_date.isoformat()
    assigned = _written(t, upkeep.assign_advisors(t), f"{root}/assigned", day)
    students = upkeep.students_with_advisors(t["students"], assigned, cfg.as_of)
    return assigned, {"students": _written(t, students, f"{root}/students", day)}


def plan_outreach_meetings(t, root: str, cfg: RetentionConfig = DEFAULT) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The meetings, and what is written for them: interventions, notifications and audit rows."""
    day = cfg.as_of_date.isoformat()
    meetings = _written(t, upkeep.plan_outreach_meetings(t), f"{root}/meetings", day)
    before = t["interventions"]
    after = _written(t, upkeep.interventions_with_meetings(before, meetings, cfg), f"{root}/interventions", day)
    new = after.join(before.select("intervention_id"), "intervention_id", "left_anti").select(*after.columns)
    return meetings, {
        "interventions": after,
        "notifications": _written(t, intervention_notifications(t.with_frames(interventions=new)), f"{root}/notifications", day),
        "audit": _written(t, audit_records(before.limit(0), new, "intervention_id", "interventions", cfg.as_of),
                          f"{root}/audit", day)}
