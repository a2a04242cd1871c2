"""Lookups, sorted lists and detail joins over the source tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.config import INTERVENTION_TEMPLATES
from retainer.functions import full_name
from retainer.functions.columns import small_side
from retainer.session import scratch_path
from retainer.sources.tables import distinct_rows

col = F.col


def intervention_types(spark) -> DataFrame:
    """The six seeded templates as a small table (bounded, safe to broadcast)."""
    return spark.createDataFrame(
        [(i, n, c, p, m, True) for i, n, c, p, m in INTERVENTION_TEMPLATES],
        "intervention_type_id long, type_name string, category string, default_priority string, "
        "estimated_duration_minutes int, is_active boolean")


def active_student_roster(t: Mapping[str, DataFrame], **equal_to) -> DataFrame:
    """Students whose status is exactly 'Active', numbered by last, first name and id.

    Text sorts by code point. The position is a global rank, computed with a
    range-partitioned sort rather than a single-task window. ``equal_to`` keeps
    students whose columns have the given values, such as classification="Senior";
    columns named there are returned too.
    """
    s = t["students"].where(col("enrollment_status") == "Active")
    for name, value in equal_to.items():
        s = s.where(col(name) == value)
    kept = ("student_id", "banner_id", "first_name", "last_name", "email", "classification")
    s = s.select(*kept, *[name for name in equal_to if name not in kept])
    order = [F.col("last_name").asc(), F.col("first_name").asc(), F.col("student_id").asc()]
    return position_by_sort(s, order, "position").select(
        "position", *s.columns)


def position_by_sort(rows: DataFrame, order: list, out: str) -> DataFrame:
    """Sort ``rows`` by ``order`` and number them 1..n in that order.

    The sort range-partitions the data; each partition is numbered locally
    and offset by the sizes of the partitions before it, so no window runs in
    a single task. Two sorts may cut their ranges differently, so the sorted
    rows are written once to the shared folder, and sizes and numbers both come
    from that copy.
    """
    # monotonically_increasing_id is (partition index << 33) + row index in the partition.
    ordered = rows.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    path = scratch_path(rows.sparkSession, "sorted", uuid.uuid4().hex)
    ordered.write.parquet(path)
    indexed = (rows.sparkSession.read.schema(ordered.schema).parquet(path)
               .withColumn("_pid", F.shiftright("_mono", 33)))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft("_pid", 33)
    return (indexed.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (local + 1 + F.col("_off")).cast("int"))
            .drop("_pid", "_mono", "_off"))


def crisis_student_records(t) -> DataFrame:
    keys = t["counseling"].where(col("crisis_flag")).select("student_id")
    return t["students"].join(keys, "student_id", "left_semi").select(
        "student_id", "banner_id", "first_name", "last_name", "email", "primary_advisor_id")


def current_term(t) -> DataFrame:
    terms = t["terms"].where(col("is_current_term"))
    return terms.orderBy("term_id").limit(1).select(
        "term_id", "term_code", "term_name", "start_date", "end_date")


def current_risk_scores(t) -> DataFrame:
    return distinct_rows(t, "risk_scores").where(col("is_current")).select(
        "risk_score_id", "student_id", "term_id", "score_calculation_date",
        "overall_risk_score", "risk_category", "model_version")


def latest_risk_score(t) -> DataFrame:
    """Newest current score per student: latest date, then highest id.

    A max over a struct keeps this a plain hash aggregate with map-side
    partial results, so a student with many versions never gathers in one task.
    """
    r = distinct_rows(t, "risk_scores").where(col("is_current"))
    best = r.groupBy("student_id").agg(F.max(F.struct(
        "score_calculation_date", "risk_score_id", "term_id", "overall_risk_score",
        "risk_category", "model_version", "academic_risk_factor", "engagement_risk_factor",
        "financial_risk_factor", "wellness_risk_factor")).alias("b"))
    return best.select(
        col("b.risk_score_id").alias("risk_score_id"), "student_id",
        col("b.term_id").alias("term_id"),
        col("b.score_calculation_date").alias("score_calculation_date"),
        col("b.overall_risk_score").alias("overall_risk_score"),
        col("b.risk_category").alias("risk_category"),
        col("b.model_version").alias("model_version"),
        col("b.academic_risk_factor").alias("academic_risk_factor"),
        col("b.engagement_risk_factor").alias("engagement_risk_factor"),
        col("b.financial_risk_factor").alias("financial_risk_factor"),
        col("b.wellness_risk_factor").alias("wellness_risk_factor"))


def risk_score_history(t) -> DataFrame:
    r = distinct_rows(t, "risk_scores")
    w = Window.partitionBy("student_id").orderBy(
        col("score_calculation_date").desc(), col("risk_score_id").desc())
    return r.select("risk_score_id", "student_id", "term_id", "score_calculation_date",
                    "overall_risk_score", "risk_category", "model_version", "is_current",
                    F.row_number().over(w).cast("int").alias("version_rank"))


def enrollment_details(t) -> DataFrame:
    courses = t["courses"].select("course_id", "course_code", "course_name", "credit_hours")
    terms = t["terms"].select("term_id", "term_name", "year")
    e = distinct_rows(t, "enrollments")
    return (e.join(small_side(courses), "course_id").join(small_side(terms), "term_id")
            .select("enrollment_id", "student_id", "course_id", "term_id", "status",
                    "course_code", "course_name", "credit_hours", "term_name", "year"))


def grade_details(t) -> DataFrame:
    e = distinct_rows(t, "enrollments", "student_id", "term_id")
    g = distinct_rows(t, "grades", "enrollment_id", "assignment_type", "grade_percentage",
                      "submission_date", "is_on_time")
    return g.join(e, "enrollment_id").select(
        "grade_event_id", "enrollment_id", "student_id", "term_id", "assignment_type",
        "grade_percentage", "submission_date", "is_on_time")


def attendance_details(t) -> DataFrame:
    e = distinct_rows(t, "enrollments", "student_id", "term_id")
    a = distinct_rows(t, "attendance", "enrollment_id", "class_date", "status")
    return a.join(e, "enrollment_id").select(
        "attendance_id", "enrollment_id", "student_id", "term_id", "class_date", "status")


def _id_list(df: DataFrame, key: str, id_col: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.sort_array(F.collect_set(id_col)).alias(out))


def student_profile_bundle(t) -> DataFrame:
    """Per student, the sorted distinct ids of their rows in every related table.

    One array per student is the requested output, so its size is the
    student's own row count; the arrays are built by hash aggregation.
    """
    e = distinct_rows(t, "enrollments", "student_id")
    parts = [
        _id_list(e, "student_id", "enrollment_id", "enrollment_ids"),
        _id_list(t["risk_scores"].select("student_id", "risk_score_id"), "student_id",
                 "risk_score_id", "risk_score_ids"),
        _id_list(t["logins"].select("student_id", "login_id"), "student_id", "login_id",
                 "login_ids"),
        _id_list(t["payments"].select("student_id", "payment_id"), "student_id", "payment_id",
                 "payment_ids"),
        _id_list(t["counseling"].select("student_id", "counseling_id"), "student_id",
                 "counseling_id", "counseling_ids"),
        _id_list(t["grades"].select("enrollment_id", "grade_event_id").join(e, "enrollment_id"),
                 "student_id", "grade_event_id", "grade_event_ids"),
        _id_list(t["attendance"].select("enrollment_id", "attendance_id").join(e, "enrollment_id"),
                 "student_id", "attendance_id", "attendance_ids"),
        _id_list(t["interventions"].select("student_id", "intervention_id"), "student_id",
                 "intervention_id", "intervention_ids"),
    ]
    out = t["students"].select("student_id")
    names = []
    for p in parts:
        name = [c for c in p.columns if c != "student_id"][0]
        names.append(name)
        out = out.join(p, "student_id", "left")
    empty = F.array().cast("array<bigint>")
    return out.select("student_id", *[F.coalesce(col(n), empty).alias(n) for n in names])


def intervention_details(t, spark) -> DataFrame:
    s = t["students"].select("student_id", full_name().alias("student_name"),
                             col("email").alias("student_email"))
    a = t["advisors"].select("advisor_id", full_name().alias("advisor_name"),
                             col("email").alias("advisor_email"))
    types = intervention_types(spark).select("intervention_type_id", "type_name", "category")
    i = distinct_rows(t, "interventions")
    return (i.join(s, "student_id").join(small_side(a), "advisor_id")
            .join(F.broadcast(types), "intervention_type_id", "left")  # six templates
            .select("intervention_id", "student_id", "student_name", "student_email",
                    "advisor_id", "advisor_name", "advisor_email", "type_name", "category",
                    "status", "priority", "scheduled_date"))


def intervention_list(t, advisor_id: int | None = 501, student_id: int | None = None,
                      status: str | None = "Scheduled") -> DataFrame:
    """One advisor's interventions; a filter given as None is no filter (0 still filters)."""
    i = distinct_rows(t, "interventions")
    if advisor_id is not None:
        i = i.where(col("advisor_id") == advisor_id)
    if student_id is not None:
        i = i.where(col("student_id") == student_id)
    if status is not None:
        i = i.where(col("status") == status)
    s = t["students"].select("student_id", full_name().alias("student_name"))
    joined = i.join(s, "student_id")
    w = Window.orderBy(col("scheduled_date").desc_nulls_last(), col("intervention_id"))
    # A single advisor's list is bounded by their caseload, so one ordered window is fine.
    return joined.select(
        F.row_number().over(w).cast("int").alias("position"), "intervention_id", "student_id",
        "student_name", "title", "priority", "scheduled_date")


def user_directory(t) -> DataFrame:
    """Accounts known from the student and advisor records, without credentials, newest first.

    No accounts table exists, so an account is a distinct user_id with its
    email and role; students' accounts are dated by their record's update time.
    """
    s = t["students"].where(col("user_id").isNotNull()).select(
        "user_id", "email", F.lit("student").alias("role"), "first_name", "last_name",
        col("updated_at").alias("created_at"))
    a = t["advisors"].select("user_id", "email", F.lit("advisor").alias("role"), "first_name",
                             "last_name", F.lit(None).cast("timestamp_ntz").alias("created_at"))
    return s.unionByName(a).orderBy(col("created_at").desc_nulls_last(), "user_id")


def match_student_accounts(t) -> DataFrame:
    """Link student and advisor records to user accounts, one row per linked record.

    An account is a user_id that some record has, with that record's email. A record without
    a user_id gets the account with its email, compared without case and outer spaces; of
    several the lowest. So people recorded twice, or as student and as advisor, keep one
    account. Records that match none are left out.
    """
    email = F.lower(F.trim(col("email")))
    null = F.lit(None).cast("long")
    records = t["students"].select(
        "user_id", email.alias("email"), F.lit("student").alias("role"), "student_id", null.alias("advisor_id")
    ).unionByName(t["advisors"].select(
        "user_id", email.alias("email"), F.lit("advisor").alias("role"), null.alias("student_id"), "advisor_id"))
    accounts = records.groupBy("email").agg(F.min("user_id").alias("account"))
    own = records.where(col("user_id").isNotNull()).withColumn("matched_by", F.lit("user_id"))
    by_email = (records.where(col("user_id").isNull()).join(accounts.where(col("account").isNotNull()), "email")
                .withColumn("user_id", col("account")).withColumn("matched_by", F.lit("email")).drop("account"))
    return own.unionByName(by_email).select("user_id", "email", "role", "student_id", "advisor_id", "matched_by")


def lookup_rows(df: DataFrame, keys: DataFrame, on: list[str] | str) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a table of ids or emails), each once."""
    on = [on] if isinstance(on, str) else on
    return df.join(keys.select(*on), on, "left_semi")


def intervention_catalog(t) -> DataFrame:
    """Active intervention templates, numbered by category and name."""
    # The office keeps a handful of templates, so one task may number them.
    by_name = Window.orderBy("category", "type_name", "intervention_type_id")
    return t["intervention_types"].where(col("is_active")).select(
        F.row_number().over(by_name).alias("position"), "intervention_type_id", "category", "type_name",
        "description", "default_priority", "estimated_duration_minutes")
