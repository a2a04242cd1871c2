"""One day's feed of changes to interventions, applied in time order.

A change counts only if what it names exists when it arrives: an intervention from the
table, or one that an earlier request of the same feed asked for. Valid changes are then
folded per intervention. Each column takes its value from the last change that sets it,
so the fold is one aggregation, whatever the number of changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.operators.outbox import intervention_notifications

col = F.col


def _place() -> Column:
    """Where a change comes in the feed's order."""
    return F.struct("changed_at", "change_id")


@dataclass
class FeedResult:
    """The next interventions table, and what else the feed led to."""

    interventions: DataFrame
    rejected: DataFrame
    audit: DataFrame
    notifications: DataFrame


def _known(changes: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Adds whether ``key`` is one of the parent's keys; false for null."""
    found = parent.select(col(parent_key).alias(f"_{name}_key"), F.lit(True).alias(f"_{name}")).distinct()
    return changes.join(found, col(key) == col(f"_{name}_key"), "left").drop(f"_{name}_key").withColumn(
        name, F.coalesce(f"_{name}", F.lit(False))).drop(f"_{name}")


def _reasons(**checks: Column) -> Column:
    """Texts of the checks that hold, as one array."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name.replace("_", " "))) for name, bad in checks.items()]))


def judge_changes(t, changes: DataFrame) -> DataFrame:
    """Each distinct change with ``reasons`` why it can't be applied; none if it can.

    Requests also get the columns of their template and the intervention's id.
    """
    changes = changes.dropDuplicates(["change_id"])
    requests = changes.where(col("change_type") == "request").withColumn("intervention_id", col("change_id"))
    requests = _known(requests, "change_id", t["interventions"], "intervention_id", "taken")
    requests = _known(requests, "student_id", t["students"], "student_id", "has_student")
    requests = _known(requests, "advisor_id", t["advisors"], "advisor_id", "has_advisor")
    templates = t["intervention_types"].select(
        "intervention_type_id", "type_name", "default_priority", col("description").alias("template_description"))
    requests = requests.join(templates, "intervention_type_id", "left").withColumn(
        "title", F.coalesce("title", "type_name"))
    requests = requests.withColumn("reasons", _reasons(
        intervention_exists_already=col("taken"), unknown_student=~col("has_student"),
        unknown_advisor=~col("has_advisor"),
        unknown_template=col("intervention_type_id").isNotNull() & col("type_name").isNull(),
        no_title=col("title").isNull())).drop("taken", "has_student", "has_advisor")

    created = requests.where(F.size("reasons") == 0).select(
        col("intervention_id").alias("_created"), _place().alias("_created_at"))
    others = changes.where(~col("change_type").eqNullSafe("request"))
    others = _known(others, "intervention_id", t["interventions"], "intervention_id", "stored")
    others = others.join(created, col("intervention_id") == col("_created"), "left")
    kind, rating = col("change_type"), col("success_rating")
    others = others.withColumn("reasons", _reasons(
        unknown_type=~F.coalesce(kind.isin("status", "outcome", "follow_up"), F.lit(False)),
        unknown_intervention=~(col("stored") | F.coalesce(col("_created_at") < _place(), F.lit(False))),
        no_status=(kind == "status") & col("new_status").isNull(),
        rating_outside_1_to_5=(kind == "outcome") & ~rating.between(1, 5))).drop("stored", "_created", "_created_at")
    return requests.unionByName(others, allowMissingColumns=True)


def _last(value: Column, when: Column) -> Column:
    """The value of the last change for which ``when`` holds, null too, in a struct; null without such a change."""
    return F.max_by(F.struct(value.alias("value")), F.when(when, _place()))


def _created_rows(t, requests: DataFrame) -> DataFrame:
    """New interventions in the columns of the table."""
    set_columns = {
        "priority": F.coalesce("priority", "default_priority", F.lit("Medium")), "status": F.lit("Scheduled"),
        "method": F.coalesce("method", F.lit("In-person")), "description": col("template_description"),
        "follow_up_required": F.lit(False), "created_at": col("changed_at"), "updated_at": col("changed_at")}
    asked = ("intervention_id", "student_id", "advisor_id", "intervention_type_id", "title", "scheduled_date")
    types = t["interventions"].schema
    return requests.select(*[(set_columns.get(f.name, col(f.name) if f.name in asked else F.lit(None)))
                             .cast(f.dataType).alias(f.name) for f in types])


def _status_steps(before: DataFrame, changes: DataFrame) -> DataFrame:
    """An audit row for each new intervention and each status that differs from the one before."""
    status = F.when(col("change_type") == "status", col("new_status")).when(
        col("change_type") == "outcome", F.lit("Completed")).when(col("change_type") == "request", F.lit("Scheduled"))
    steps = changes.select("intervention_id", "change_id", "changed_at", "change_type", status.alias("status")).where(
        col("status").isNotNull())
    start = before.select("intervention_id", "status").join(steps.select("intervention_id").distinct(), "intervention_id",
                                                            "left_semi")
    in_order = Window.partitionBy("intervention_id").orderBy(col("changed_at").asc_nulls_first(), "change_id")
    steps = steps.unionByName(start, allowMissingColumns=True).withColumn("old", F.lag("status").over(in_order))
    created = col("change_type") == "request"
    as_json = lambda value: F.to_json(F.struct(value.alias("status")), {"ignoreNullFields": "false"})
    return steps.where(col("change_id").isNotNull() & (created | ~col("old").eqNullSafe(col("status")))).select(
        F.lit(None).cast("long").alias("actor_user_id"), F.when(created, "CREATE").otherwise("UPDATE").alias("action"),
        F.lit("interventions").alias("entity_type"), col("intervention_id").alias("entity_id"),
        F.when(~created, as_json(col("old"))).alias("old_values"), as_json(col("status")).alias("new_values"),
        col("changed_at").alias("created_at"))


def apply_feed(t, judged: DataFrame) -> FeedResult:
    """Applies the valid ones of ``judged`` changes (see ``judge_changes``) to the interventions.

    An outcome completes an intervention and sets its assessment, response, rating and
    duration, to null too. Notes are appended to existing ones as '[time] note' lines.
    Students with an account are notified of new interventions and of outcomes.
    """
    interventions = t["interventions"]
    good = judged.where(F.size("reasons") == 0)
    kind = col("change_type")
    is_outcome, is_status = kind == "outcome", (kind == "status") | (kind == "outcome")
    new_status = F.when(is_outcome, F.lit("Completed")).otherwise(col("new_status"))
    note = F.when(col("note").isNotNull() & (kind != "request"), F.struct("changed_at", "change_id", "note"))
    outcome = ("outcome_assessment", "student_response", "success_rating", "duration_minutes")
    effects = good.groupBy("intervention_id").agg(
        _last(new_status, is_status).alias("_status"), F.max(F.when(new_status == "Completed", F.when(
            is_status, col("changed_at")))).alias("_completed"),
        *[_last(col(c), is_outcome).alias(f"_{c}") for c in outcome],
        _last(col("follow_up_date"), kind == "follow_up").alias("_follow_up_date"),
        F.max("changed_at").alias("_updated"), F.array_join(F.transform(F.sort_array(F.collect_list(note)), lambda n: F.concat(
            F.lit("["), F.date_format(n["changed_at"], "yyyy-MM-dd HH:mm:ss"), F.lit("] "), n["note"])), "\n")
        .alias("_notes"))
    before = interventions.unionByName(_created_rows(t, good.where(kind == "request")))
    changed = {c: F.when(col(f"_{c}").isNotNull(), col(f"_{c}.value")).otherwise(col(c))
               for c in ("status", *outcome, "follow_up_date")}
    changed |= {
        "follow_up_required": F.when(col("_follow_up_date").isNotNull(), F.lit(True)).otherwise(col("follow_up_required")),
        "completed_date": F.coalesce("_completed", "completed_date"), "updated_at": F.coalesce("_updated", "updated_at"),
        "notes": F.when(F.coalesce("_notes", F.lit("")) == "", col("notes")).otherwise(
            F.concat_ws("\n", F.when(col("notes") != "", col("notes")), col("_notes")))}
    after = before.join(effects, "intervention_id", "left").select(
        *[changed.get(f.name, col(f.name)).cast(f.dataType).alias(f.name) for f in interventions.schema])

    told = good.where(kind.isin("request", "outcome")).select("intervention_id", "change_type").distinct()
    notices = intervention_notifications(t.with_frames(interventions=before.join(
        told, "intervention_id").join(effects.select("intervention_id", "_completed"), "intervention_id").withColumns({
            "status": F.when(kind == "request", "Scheduled").otherwise("Completed"),
            "completed_date": col("_completed")})))
    rejected = judged.where(F.size("reasons") > 0).select(
        "change_id", "change_type", "changed_at", "intervention_id", "reasons")
    return FeedResult(after, rejected, _status_steps(interventions, good), notices)
