"""Intervention worklists and reports for advisors and the retention office."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions import full_name, priority_rank, ratio
from retainer.functions.columns import moment
from retainer.operators.views import intervention_types, latest_risk_score, position_by_sort
from retainer.sources.tables import distinct_rows

col = F.col
OPEN_STATUSES = ("Scheduled", "In Progress")


def _rows(t, *columns: str, advisor_id: int | None = None) -> DataFrame:
    """Interventions, of one advisor if given."""
    where = None if advisor_id is None else col("advisor_id") == advisor_id
    if columns and advisor_id is not None:
        columns = (*columns, "advisor_id")
    return distinct_rows(t, "interventions", *columns, where=where)


def _names(t) -> DataFrame:
    return t["students"].select("student_id", full_name().alias("student_name"))


def pending_rows(t, advisor_id: int | None = None) -> DataFrame:
    return _rows(t, advisor_id=advisor_id).where(col("status").isin(*OPEN_STATUSES))


def pending_interventions(t, advisor_id: int | None = None) -> DataFrame:
    """Open interventions with the student's newest current score, most urgent first."""
    i = pending_rows(t, advisor_id)
    latest = latest_risk_score(t).select(
        "student_id", col("overall_risk_score").alias("risk_score"), "risk_category")
    rows = i.join(_names(t), "student_id").join(latest, "student_id", "left")
    order = [priority_rank(col("priority")), col("scheduled_date").asc_nulls_last(),
             col("intervention_id").asc()]
    return position_by_sort(rows, order, "position").select(
        "position", "intervention_id", "student_id", "student_name", "priority", "status",
        "scheduled_date", "risk_score", "risk_category")


def overdue_interventions(t, cfg: RetentionConfig = DEFAULT,
                          advisor_id: int | None = None) -> DataFrame:
    today = F.lit(cfg.as_of_date)
    i = _rows(t, advisor_id=advisor_id).where(
        (col("status") == "Scheduled") & col("scheduled_date").isNotNull()
        & (F.to_date("scheduled_date") < today))
    return i.join(_names(t), "student_id").select(
        "intervention_id", "student_id", "student_name", "advisor_id", "scheduled_date",
        F.datediff(today, F.to_date("scheduled_date")).cast("int").alias("days_overdue"))


def follow_ups_due(t, cfg: RetentionConfig = DEFAULT, days: int = 7,
                   advisor_id: int | None = None) -> DataFrame:
    due = F.date_add(F.lit(cfg.as_of_date), days)
    i = _rows(t, advisor_id=advisor_id).where(
        (col("status") == "Completed") & col("follow_up_required")
        & col("follow_up_date").isNotNull() & (col("follow_up_date") <= due))
    return i.join(_names(t), "student_id").select(
        "intervention_id", "student_id", "student_name", "advisor_id", "follow_up_date")


def intervention_statistics(t, start: dt.datetime = dt.datetime(2024, 1, 1),
                            end: dt.datetime = dt.datetime(2024, 11, 15),
                            advisor_id: int | None = None) -> DataFrame:
    """One row of totals for interventions created within [start, end], both inclusive."""
    i = _rows(t, advisor_id=advisor_id).where(
        col("created_at").between(moment(start),
                                  moment(end)))
    s = col("status")
    agg = i.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "Completed").alias("completed"),
        F.count_if(s == "Scheduled").alias("scheduled"),
        F.count_if(s == "In Progress").alias("in_progress"),
        F.count_if(s == "Cancelled").alias("cancelled"),
        F.avg(col("success_rating").cast("double")).alias("avg_rating"),
        F.avg(col("duration_minutes").cast("double")).alias("avg_duration"),
        F.count_distinct("student_id").alias("unique_students"),
    )
    success = F.when((col("completed") > 0) & col("avg_rating").isNotNull(),
                     col("avg_rating") / 5.0 * 100.0).otherwise(F.lit(0.0))
    completion = ratio(col("completed") * 100.0, col("total"), 0.0)
    return agg.select("total", "completed", "scheduled", "in_progress", "cancelled", "avg_rating",
                      "avg_duration", "unique_students", success.alias("success_rate"),
                      completion.alias("completion_rate"))


def interventions_by_type(t, spark, advisor_id: int | None = None) -> DataFrame:
    types = intervention_types(spark).select("intervention_type_id", "type_name", "category")
    i = _rows(t, "intervention_type_id", "success_rating", advisor_id=advisor_id)
    # Six seeded templates: a fixed-size broadcast.
    return (i.join(F.broadcast(types), "intervention_type_id", "left")
            .groupBy("type_name", "category")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg(col("success_rating").cast("double")).alias("avg_rating")))


def interventions_by_priority(t, advisor_id: int | None = None) -> DataFrame:
    i = _rows(t, "priority", "status", advisor_id=advisor_id)
    return i.groupBy("priority").agg(F.count(F.lit(1)).alias("count"),
                                     F.count_if(col("status") == "Completed").alias("completed"))


def monthly_intervention_trends(t, cfg: RetentionConfig = DEFAULT, months: int = 6,
                                advisor_id: int | None = None) -> DataFrame:
    cutoff = F.add_months(F.lit(cfg.as_of_date), -months).cast("timestamp_ntz")
    i = _rows(t, "created_at", "status", advisor_id=advisor_id).where(col("created_at") >= cutoff)
    return i.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(col("status") == "Completed").alias("completed"))


def unattended_high_risk_students(t) -> DataFrame:
    latest = latest_risk_score(t).where(col("risk_category").isin("High", "Critical"))
    i = distinct_rows(t, "interventions", "student_id", "status", "completed_date")
    open_ = i.where(col("status").isin("Scheduled", "In Progress", "Pending")).select("student_id")
    last_contact = i.where(col("status") == "Completed").groupBy("student_id").agg(
        F.max("completed_date").alias("last_contact"))
    s = t["students"].select("student_id", full_name().alias("student_name"),
                             "primary_advisor_id")
    return (s.join(latest.select("student_id", "risk_category", "overall_risk_score"), "student_id")
            .join(open_, "student_id", "left_anti")
            .join(last_contact, "student_id", "left")
            .select("student_id", "student_name", "primary_advisor_id", "risk_category",
                    "overall_risk_score", "last_contact"))


def advisor_caseload(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    latest = latest_risk_score(t).select("student_id", "risk_category")
    students = (t["students"].select("student_id", "primary_advisor_id")
                .join(latest, "student_id", "left")
                .groupBy(col("primary_advisor_id").alias("advisor_id"))
                .agg(F.count(F.lit(1)).alias("students"),
                     F.count_if(col("risk_category").isin("High", "Critical")).alias("high_risk")))
    i = distinct_rows(t, "interventions", "advisor_id", "status")
    open_ = i.groupBy("advisor_id").agg(
        F.count_if(col("status").isin(*OPEN_STATUSES)).alias("open_interventions"))
    overdue = overdue_interventions(t, cfg).groupBy("advisor_id").agg(
        F.count(F.lit(1)).alias("overdue"))
    out = (t["advisors"].select("advisor_id").join(students, "advisor_id", "left")
           .join(open_, "advisor_id", "left").join(overdue, "advisor_id", "left"))
    return out.select("advisor_id", *[F.coalesce(col(c), F.lit(0)).cast("long").alias(c) for c in
                                      ("students", "high_risk", "open_interventions", "overdue")])
