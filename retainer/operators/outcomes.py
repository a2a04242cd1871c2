"""What became of students: after interventions, between scorings, and by course and advisor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions import full_name, priority_rank
from retainer.functions.columns import moment
from retainer.operators import interventions as iv
from retainer.operators.views import latest_risk_score
from retainer.sources.tables import distinct_rows

col = F.col


def scores_around(t) -> DataFrame:
    """Completed interventions with the student's last score up to then and first one after.

    Scores and completions are put in one order of time per student, so the nearest score
    on each side is read off while passing, without joining all pairs.
    """
    done = distinct_rows(t, "interventions").where((col("status") == "Completed") & col("completed_date").isNotNull())
    done = done.select("student_id", "intervention_id", "intervention_type_id", col("completed_date").alias("at"))
    scores = distinct_rows(t, "risk_scores", "student_id", "score_calculation_date", "overall_risk_score").select(
        "student_id", "risk_score_id", col("score_calculation_date").alias("at"), "overall_risk_score")
    # Nulls come last, so a score at the time of completion counts as one before.
    in_time = Window.partitionBy("student_id").orderBy("at", col("risk_score_id").asc_nulls_last())
    score = col("overall_risk_score")
    return scores.unionByName(done, allowMissingColumns=True).select(
        "student_id", "intervention_id", "intervention_type_id",
        F.last(score, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first(score, ignorenulls=True).over(in_time.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    ).where(col("intervention_id").isNotNull())


def intervention_impact(t) -> DataFrame:
    """How risk scores moved over completed interventions, per template; unknown ones share a group."""
    # The office keeps a handful of templates: a table of fixed size.
    types = F.broadcast(t["intervention_types"].select("intervention_type_id", "type_name", "category"))
    measured = col("before").isNotNull() & col("after").isNotNull()
    return scores_around(t).join(types, "intervention_type_id", "left").groupBy("type_name", "category").agg(
        F.count(F.lit(1)).alias("completed"), F.count_if(measured).alias("measured"),
        F.count_if(col("after") < col("before")).alias("improved"), F.avg(col("after") - col("before")).alias("mean_change"))


def risk_history_changes(t) -> DataFrame:
    """Each student's newest current score against the last one of an earlier day."""
    latest = latest_risk_score(t).select(
        "student_id", F.to_date("score_calculation_date").alias("latest_date"),
        col("risk_category").alias("latest_category"), col("overall_risk_score").alias("latest_score"))
    before = distinct_rows(t, "risk_scores").join(latest.select("student_id", "latest_date"), "student_id").where(
        F.to_date("score_calculation_date") < col("latest_date")).groupBy("student_id").agg(
        F.max(F.struct("score_calculation_date", "risk_score_id", "risk_category", "overall_risk_score")).alias("p"))
    severity = lambda category: F.nullif(F.array_position(
        F.array(*map(F.lit, ("Low", "Medium", "High", "Critical"))), category), F.lit(0).cast("long"))
    step = severity(col("latest_category")) - severity(col("p.risk_category"))
    return latest.join(before, "student_id", "left").select(
        "student_id", F.to_date("p.score_calculation_date").alias("previous_date"),
        col("p.risk_category").alias("previous_category"), "latest_date", "latest_category",
        F.when(step > 0, "worse").when(step < 0, "better").when(step == 0, "same").alias("movement"),
        (col("latest_score") - col("p.overall_risk_score")).alias("score_change"))


def advisor_worklists(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Pending, overdue and follow-up interventions of every advisor, most urgent first."""
    i = distinct_rows(t, "interventions", "student_id", "advisor_id", "priority", "scheduled_date")
    lists = None
    for name, members in (("pending", iv.pending_rows(t)), ("overdue", iv.overdue_interventions(t, cfg)),
                          ("follow_up", iv.follow_ups_due(t, cfg))):
        due = col("follow_up_date").cast("timestamp_ntz") if name == "follow_up" else F.lit(None).cast("timestamp_ntz")
        part = members.select("intervention_id", F.lit(name).alias("worklist"), due.alias("_due"))
        lists = part if lists is None else lists.unionByName(part)
    names = t["students"].select("student_id", full_name().alias("student_name"))
    urgent = Window.partitionBy("advisor_id", "worklist").orderBy(
        priority_rank(col("priority")), col("due").asc_nulls_last(), "intervention_id")
    return (lists.join(i, "intervention_id").join(names, "student_id")
            .join(latest_risk_score(t).select("student_id", "risk_category"), "student_id", "left")
            .withColumn("due", F.when(col("worklist") == "follow_up", col("_due")).otherwise(col("scheduled_date")))
            .select("advisor_id", "worklist", F.row_number().over(urgent).alias("position"), "intervention_id",
                    "student_id", "student_name", "priority", "due", "risk_category"))


def advisor_intervention_report(t, since: dt.datetime = dt.datetime(2024, 5, 15)) -> DataFrame:
    """Each advisor's interventions by template, by priority and by month since ``since``."""
    # The office keeps a handful of templates: a table of fixed size.
    types = F.broadcast(t["intervention_types"].select("intervention_type_id", "type_name"))
    i = distinct_rows(t, "interventions", "advisor_id", "intervention_type_id", "priority", "status", "success_rating",
                      "created_at").join(types, "intervention_type_id", "left")
    part = lambda name, value: F.struct(F.lit(name).alias("breakdown"), value.alias("value"))
    month = F.when(col("created_at") >= moment(since), part("month", F.date_format("created_at", "yyyy-MM")))
    parts = F.array_compact(F.array(part("type", col("type_name")), part("priority", col("priority")), month))
    return (i.select("advisor_id", "status", "success_rating", F.inline(parts))
            .groupBy("advisor_id", "breakdown", "value")
            .agg(F.count(F.lit(1)).alias("interventions"), F.count_if(col("status") == "Completed").alias("completed"),
                 F.avg("success_rating").alias("avg_rating")))


def course_outcomes(t) -> DataFrame:
    """Withdrawals and failing grades per course, over all terms."""
    grades = distinct_rows(t, "grades", "enrollment_id", "grade_percentage").groupBy("enrollment_id").agg(
        F.min("grade_percentage").alias("lowest"))
    per_course = distinct_rows(t, "enrollments", "course_id", "status").join(grades, "enrollment_id", "left").groupBy(
        "course_id").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_if(col("status") == "Withdrawn").alias("withdrawn"),
        F.count("lowest").alias("graded"), F.count_if(col("lowest") < 60).alias("failing"))
    counts = ("enrollments", "withdrawn", "graded", "failing")
    filled = t["courses"].select("course_id", "course_code", "course_name").join(per_course, "course_id", "left").select(
        "course_id", "course_code", "course_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    return filled.select("*", F.try_divide("withdrawn", "enrollments").alias("withdrawal_rate"),
                         F.try_divide("failing", "graded").alias("failure_rate"))
