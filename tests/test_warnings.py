"""Tiered warnings, profile scores and banding on hand-built profiles."""

from __future__ import annotations

import pytest

from retainer.operators import warnings as wa

NO_WORRIES = {"student_id": 1, "gpa": 3.5, "credits_attempted": 100, "credits_earned": 100, "attendance_rate": 0.95,
              "engagement_score": 0.9, "financial_aid": False, "first_generation": False, "risk_level": "Low"}
SCHEMA = ("student_id long, gpa double, credits_attempted long, credits_earned long, "
          "attendance_rate double, engagement_score double, financial_aid boolean, "
          "first_generation boolean, risk_level string")

# For each ladder, values just below, at and above every threshold, with the warning they give.
STEPS = {
    "gpa": [(1.99, "Academic Probation"), (2.0, "Low GPA"), (2.01, "Low GPA"), (2.49, "Low GPA"), (2.5, "GPA Watch"),
            (2.99, "GPA Watch"), (3.0, None), (3.01, None)],
    "credits_earned": [(66, "High Credit Deficit"), (67, "Credit Progress"), (68, "Credit Progress"),
                       (79, "Credit Progress"), (80, None), (81, None)],
    "attendance_rate": [(0.69, "Severe Attendance"), (0.7, "Attendance Warning"), (0.79, "Attendance Warning"),
                        (0.8, None), (0.81, None)],
    "engagement_score": [(0.39, "Very Low Engagement"), (0.4, "Low Engagement"), (0.59, "Low Engagement"), (0.6, None),
                         (0.61, None)],
}


def profiles_of(spark, *changes: dict):
    return spark.createDataFrame([NO_WORRIES | {"student_id": i} | c for i, c in enumerate(changes)], SCHEMA)


@pytest.mark.parametrize("column", STEPS)
def test_each_threshold(spark, column):
    got = {r.student_id: r.warning_type
           for r in wa.student_warnings(profiles_of(spark, *[{column: v} for v, _ in STEPS[column]])).collect()}
    assert got == {i: kind for i, (_, kind) in enumerate(STEPS[column]) if kind}


def test_warnings_that_depend_on_others(spark):
    rows = wa.student_warnings(profiles_of(
        spark, {"first_generation": True}, {"first_generation": True, "attendance_rate": 0.75},
        {"financial_aid": True, "gpa": 2.5}, {"financial_aid": True, "gpa": 2.49})).orderBy("student_id", "position")
    assert [(r.student_id, r.warning_type, r.severity) for r in rows.collect()] == [
        (1, "Attendance Warning", "High"), (1, "First-Gen Support Needed", "Medium"), (2, "GPA Watch", "Medium"),
        (3, "Low GPA", "High"), (3, "Financial Aid Risk", "High")]


def test_profile_score_parts(spark):
    found = {r.student_id: r for r in wa.profile_risk_score(profiles_of(
        spark, {}, {"gpa": 1.5}, {"credits_earned": 40}, {"attendance_rate": 0.4}, {"engagement_score": 0.3},
        {"financial_aid": True}, {"financial_aid": True, "gpa": 2.4})).collect()}
    parts = [(r.academic, r.engagement, r.financial) for _, r in sorted(found.items())]
    assert parts == [pytest.approx(p) for p in [(0, 0, 0.1), (0.3, 0, 0.1), (0.2, 0, 0.1), (0, 0.25, 0.1),
                                                (0, 0.25, 0.1), (0, 0, 0.3), (0.12, 0, 0.7)]]
    for r in found.values():
        assert r.overall == pytest.approx(0.5 * r.academic + 0.3 * r.engagement + 0.2 * r.financial)


def test_summary_counts_students_without_warnings(spark):
    profiles = profiles_of(spark, {}, {"risk_level": "High"}, {"risk_level": "High", "gpa": 1.0, "attendance_rate": 0.1})
    w = wa.student_warnings(profiles)
    rows = {(r.group_kind, r.group_value): r for r in wa.warning_summary(profiles, w).collect()}
    assert rows["risk_level", "High"].mean_warnings == 1.0 and rows["risk_level", "High"].students == 2
    assert rows["risk_level", "Low"].warnings == 0
    assert rows["severity", "Critical"].warnings == 2 and rows["severity", "Critical"].students == 1


def test_model_bands_on_thresholds(spark):
    from pyspark.sql import functions as F

    from retainer.functions import model_band
    scores = [0.80, 0.50, 0.40, 0.35, 0.32, 0.30, 0.25, 0.10]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r.b for r in df.select(model_band(F.col("s")).alias("b")).collect()]
    assert got == ["High"] * 4 + ["Medium"] * 2 + ["Low"] * 2


def test_lookup_returns_each_row_once(spark):
    from retainer.operators.views import lookup_rows
    keys = spark.createDataFrame([(1,), (1,), (99,)], "id long")
    assert [r.id for r in lookup_rows(spark.range(3), keys, "id").collect()] == [1]
