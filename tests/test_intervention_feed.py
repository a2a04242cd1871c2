"""The intervention feed against a version that applies one change after the other."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from retainer.operators import intervention_feed as feed
from retainer.plans.day_feed import OUTPUTS, run_feed
from retainer.session import scratch_path
from retainer.sources.tables import load_tables


def one_by_one(t, changes: list) -> tuple[dict, dict, list, list]:
    """Interventions, ids of rejected changes, audited statuses and notified events."""
    table = {r["intervention_id"]: r.asDict() for r in t["interventions"].collect()}
    students = {r["student_id"]: r["user_id"] for r in t["students"].collect()}
    advisors = {r["advisor_id"] for r in t["advisors"].collect()}
    templates = {r["intervention_type_id"]: r for r in t["intervention_types"].collect()}
    rejected, audit, notices, seen = set(), [], [], set()
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        kind, at = c["change_type"], c["changed_at"]
        if kind == "request":
            template = templates.get(c["intervention_type_id"])
            title = c["title"] or (template and template["type_name"])
            if (c["change_id"] in table or c["student_id"] not in students or c["advisor_id"] not in advisors
                    or (c["intervention_type_id"] is not None and template is None) or title is None):
                rejected.add(c["change_id"])
                continue
            row = dict.fromkeys(next(iter(table.values())))
            row |= {k: c[k] for k in ("student_id", "advisor_id", "intervention_type_id", "scheduled_date")}
            row |= {"intervention_id": c["change_id"], "title": title, "status": "Scheduled", "created_at": at,
                    "priority": c["priority"] or (template and template["default_priority"]) or "Medium",
                    "method": c["method"] or "In-person", "description": template and template["description"],
                    "follow_up_required": False, "updated_at": at}
            table[c["change_id"]] = row
            audit.append((c["change_id"], None, "Scheduled"))
            notices.append((c["change_id"], "intervention_scheduled"))
            continue
        row = table.get(c["intervention_id"])
        if (row is None or kind not in ("status", "outcome", "follow_up") or (kind == "status" and c["new_status"] is None)
                or (kind == "outcome" and c["success_rating"] is not None and not 1 <= c["success_rating"] <= 5)):
            rejected.add(c["change_id"])
            continue
        if kind == "follow_up":
            row |= {"follow_up_required": True, "follow_up_date": c["follow_up_date"]}
        else:
            status = "Completed" if kind == "outcome" else c["new_status"]
            if status != row["status"]:
                audit.append((row["intervention_id"], row["status"], status))
            row["status"] = status
            if status == "Completed":
                row["completed_date"] = at
        if kind == "outcome":
            row |= {k: c[k] for k in ("outcome_assessment", "student_response", "success_rating", "duration_minutes")}
            notices.append((row["intervention_id"], "intervention_completed"))
        if c["note"] is not None:
            row["notes"] = "\n".join(filter(None, [row["notes"], f"[{at:%Y-%m-%d %H:%M:%S}] {c['note']}"]))
        row["updated_at"] = at
    notices = [(i, what) for i, what in set(notices) if students.get(table[i]["student_id"]) is not None]
    return table, rejected, audit, notices


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_feed_equals_one_by_one(spark, data_root, name):
    t = load_tables(spark, os.path.join(data_root, name))
    changes = t["intervention_changes"]
    judged = feed.judge_changes(t, changes).cache()
    result = feed.apply_feed(t, judged)
    table, rejected, audit, notices = one_by_one(t, changes.collect())
    got = {r["intervention_id"]: r.asDict() for r in result.interventions.collect()}
    assert got.keys() == table.keys() and all(got[i] == table[i] for i in table)
    found = result.rejected.collect()
    assert {r["change_id"] for r in found} == rejected and all(r["reasons"] for r in found)
    status = lambda text: text and json.loads(text)["status"]
    assert sorted(map(str, audit)) == sorted(str((r["entity_id"], status(r["old_values"]), status(r["new_values"])))
                                             for r in result.audit.collect())
    assert sorted(notices) == sorted((r["related_entity_id"], r["notification_type"])
                                     for r in result.notifications.collect())


def test_rerun_changes_nothing(spark, small_dir):
    t = load_tables(spark, small_dir)
    root = scratch_path(spark, "tests", uuid.uuid4().hex)
    first = run_feed(t, t["intervention_changes"], root, "2024-11-15")
    assert first.keys() == set(OUTPUTS)
    assert run_feed(t, t["intervention_changes"], root, "2024-11-15") == first
    assert spark.read.parquet(first["rejected"]).count() > 0
