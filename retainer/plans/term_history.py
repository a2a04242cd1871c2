"""The feature table of every term at once, each as it was known when the term ended.

A term has a clock: midnight before its last day, or the run's clock if that is
earlier. A (student, term) row only uses rows of that term and of earlier ones, and of
logins and counseling visits only those up to the clock, so later data never changes it.

Feeds are read and reduced once for all terms. Everything then meets in one aggregation
by student and term; what looks back at earlier terms is then read from the student's few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.config import DEFAULT, FEATURE_COLUMNS, RetentionConfig
from retainer.functions.columns import moment
from retainer.operators import features as fx
from retainer.plans import feature_table as ft
from retainer.sources.tables import distinct_rows

col = F.col


def term_clocks(t, cfg: RetentionConfig = DEFAULT) -> dict[int, dt.datetime]:
    """When each term counts as ended. The terms table has a few rows a year."""
    return {r["term_id"]: min(dt.datetime.combine(r["end_date"], dt.time()), cfg.as_of)
            for r in t["terms"].select("term_id", "end_date").collect()}


def _clock(clocks: dict[int, dt.datetime]) -> Column:
    """The clock of the row's term; null for an unknown term."""
    pairs = [x for term, clock in clocks.items() for x in (F.lit(term).cast("long"), moment(clock))]
    return F.create_map(*pairs)[col("term_id")] if pairs else F.lit(None).cast("timestamp_ntz")


def _period(when: Column, clocks: dict[int, dt.datetime]) -> Column:
    """How many clocks lie before ``when``. It is at most that of a clock if it isn't later."""
    return sum((F.when(when > moment(c), 1).otherwise(0) for c in sorted(set(clocks.values()))), F.lit(0))


def _feed_rows(t, enrollments: DataFrame, clocks: dict[int, dt.datetime]) -> DataFrame:
    """Grades, attendance and logins per enrollment, under its term."""
    logins = distinct_rows(t, "logins", "student_id", "enrollment_id", "login_timestamp",
                           "session_duration_minutes", where=col("enrollment_id").isNotNull())
    minutes = col("session_duration_minutes")
    logins = logins.groupBy("enrollment_id", col("student_id").alias("login_student"),
                            _period(col("login_timestamp"), clocks).alias("period")).agg(
        F.count(F.lit(1)).alias("login_rows"), F.sum(minutes).alias("login_dur_sum"),
        F.count(minutes).alias("login_dur_n"), F.max("login_timestamp").alias("last_login"))
    # Each feed is joined by itself: grades and attendance are already dealt by enrollment and are not shuffled again.
    of_term = enrollments.select("enrollment_id", "student_id", "term_id")
    logins = logins.join(of_term, "enrollment_id").where(col("period") <= _period(_clock(clocks), clocks))
    feeds = (fx.grades_by_enrollment(t).join(of_term, "enrollment_id")
             .unionByName(fx.attendance_by_enrollment(t).join(of_term, "enrollment_id"), allowMissingColumns=True)
             .unionByName(logins, allowMissingColumns=True))
    grades = {"g_rows": "cur_rows", "g_pct_sum": "cur_pct_sum", "g_pct_n": "cur_pct_n", "g_on_time": "cur_on_time",
              "g_on_time_n": "cur_on_time_n", "g_fail": "cur_fail", "g_mid_sum": "cur_mid_sum", "g_mid_n": "cur_mid_n"}
    return feeds.select(
        F.coalesce("login_student", "student_id").alias("student_id"), "term_id",
        *[col(c).alias(name) for c, name in grades.items()],
        (col("g_fail") > 0).cast("long").alias("cur_failing_courses"),
        col("a_present").alias("att_present"), col("a_rows").alias("att_rows"),
        "login_rows", "login_dur_sum", "login_dur_n", "last_login")


def _visit_rows(t, enrollments: DataFrame, clocks: dict[int, dt.datetime]) -> DataFrame:
    """Counseling visits up to the clock of each term that the student was enrolled in."""
    visits = distinct_rows(t, "counseling", "student_id", "visit_date", "crisis_flag", "severity_level", "concern_type")
    ends = enrollments.select("student_id", "term_id").distinct().select(
        "student_id", "term_id", F.to_date(_clock(clocks)).alias("visit_date")).where(col("visit_date").isNotNull())
    both = visits.select("student_id", "visit_date", col("crisis_flag").cast("int").alias("crisis"), "severity_level",
                         "concern_type", F.lit(1).alias("visit")).unionByName(ends, allowMissingColumns=True)
    # Nulls, here visits' terms, come first, so a visit on a clock's day still counts.
    so_far = (Window.partitionBy("student_id").orderBy("visit_date", "term_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.select(
        "student_id", "term_id", F.sum("visit").over(so_far).alias("visits"), F.max("crisis").over(so_far).alias("crisis"),
        F.max("severity_level").over(so_far).alias("max_severity"),
        F.size(F.collect_set("concern_type").over(so_far)).alias("concerns")).where(col("term_id").isNotNull())


def term_aggregates(t, clocks: dict[int, dt.datetime]) -> DataFrame:
    """Unfilled aggregates per student and term of enrollment, and the term's ``clock``.

    Only terms and students of the terms and students tables have rows.
    """
    enrollments = distinct_rows(t, "enrollments", "student_id", "term_id", "status")
    is_status = lambda name: (col("status") == name).cast("long")
    courses = enrollments.select(
        "student_id", "term_id", F.lit(1).cast("long").alias("num_courses"),
        is_status("Active").alias("enrollment_active"), is_status("Completed").alias("enrollment_completed"),
        is_status("Withdrawn").alias("current_withdrawals"))
    bills = distinct_rows(t, "payments", "student_id", "term_id", "balance", "financial_aid_amount", "amount_owed",
                          "amount_paid", "has_hold").select(
        "student_id", "term_id", col("balance").alias("pay_balance"), col("financial_aid_amount").alias("pay_aid"),
        col("amount_owed").alias("pay_owed"), col("amount_paid").alias("pay_paid"),
        col("has_hold").cast("int").alias("pay_hold"))
    rows = courses
    for part in (_feed_rows(t, enrollments, clocks), _visit_rows(t, enrollments, clocks), bills):
        rows = rows.unionByName(part, allowMissingColumns=True)

    highest = ("last_login", "pay_hold", "crisis", "max_severity")
    money = ("pay_balance", "pay_aid", "pay_owed", "pay_paid")
    sums = [c for c in rows.columns if c not in ("student_id", "term_id", *highest, *money)]
    terms = rows.groupBy("student_id", "term_id").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.sum(c).cast("double").alias(c) for c in money],
        *[F.max(c).alias(c) for c in highest])
    by_term = Window.partitionBy("student_id").orderBy("term_id")
    earlier, previous = by_term.rowsBetween(Window.unboundedPreceding, -1), by_term.rangeBetween(-1, -1)
    withdrawn = F.coalesce(F.sum("current_withdrawals").over(earlier), F.lit(0))
    terms = (terms.withColumn("prev_pct_sum", F.sum("cur_pct_sum").over(previous))
             .withColumn("prev_pct_n", F.sum("cur_pct_n").over(previous))
             .withColumn("total_withdrawals", withdrawn)
             .withColumn("all_withdrawals", withdrawn + F.coalesce("current_withdrawals", F.lit(0)))
             .withColumn("clock", _clock(clocks)).where((col("num_courses") > 0) & col("clock").isNotNull()))
    people = t["students"].select("student_id", "gender", "classification", "first_generation_student",
                                  "international_student", "high_school_gpa")
    return terms.join(people, "student_id")


def features_by_term(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """student_id, term_id, the 69 model features and dropout_label, per term of enrollment."""
    base = ft.fill_features(term_aggregates(t, term_clocks(t, cfg)), fx.login_columns(cfg, col("clock")), "term_id")
    return ft.derive(base).select("student_id", "term_id", *FEATURE_COLUMNS, ft.label_column().alias("dropout_label"))


def risk_trend(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Each student's composite risk per term, and its change since the last term they were enrolled in."""
    by_term = Window.partitionBy("student_id").orderBy("term_id")
    overall = col("computed_overall_risk")
    return features_by_term(t, cfg).select(
        "student_id", "term_id", "computed_academic_risk", "computed_engagement_risk", "computed_financial_risk",
        "computed_wellness_risk", overall, (overall - F.lag(overall).over(by_term)).alias("overall_change"))
