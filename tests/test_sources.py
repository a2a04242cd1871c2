"""CSV exports with PascalCase headers and multi-line text read back into the canonical tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retainer.sources.csv_tables import SCHEMAS, conform_table, snake_case, write_csv_table
from retainer.sources.tables import load_tables


def _pascal(name: str) -> str:
    special = {"id": "ID", "gpa": "GPA"}
    return "".join(special.get(p, p.capitalize()) for p in name.split("_"))


def test_snake_case_names():
    assert snake_case("StudentID") == "student_id"
    assert snake_case("HighSchoolGPA") == "high_school_gpa"
    assert snake_case("already_snake") == "already_snake"


def test_csv_round_trip_keeps_text_and_types(spark, small_dir, tmp_path):
    src = load_tables(spark, small_dir)
    folder = str(tmp_path)
    for name in ("counseling", "students", "payments"):
        df = src[name]
        pascal = df.select(*[F.col(c).alias(_pascal(c)) for c in df.columns])
        write_csv_table(pascal, os.path.join(folder, f"{name}.csv"))
    back = load_tables(spark, folder, fmt="csv")
    for name in ("counseling", "students", "payments"):
        want = src[name].select(*[c.split(" ")[0] for c in SCHEMAS[name].split(", ")
                                  if c.split(" ")[0] in src[name].columns])
        got = back[name].select(*want.columns)
        assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0


def test_conform_fills_absent_optional_columns(spark):
    df = spark.createDataFrame([("1", "10", "Quiz")], "GradeEventID string, EnrollmentID string, "
                                                      "AssignmentType string")
    row = conform_table(df, "grades").first()
    assert row.grade_event_id == 1 and row.points_possible == 100.0 and row.is_on_time is True


def test_web_sample_has_no_orphans_and_reads_back(spark, small_dir, tmp_path):
    from retainer.plans.web_sample import read_sample, referential_subset, stratified_sample
    from retainer.plans.web_sample import write_sample
    t = load_tables(spark, small_dir)
    sample = stratified_sample(t)
    assert sample.count() == 150 and sample.select("student_id").distinct().count() == 150
    folder = str(tmp_path)
    write_sample(referential_subset(t, sample), folder)
    back = {n: read_sample(spark, folder, n) for n in
            ("students", "advisors", "enrollments", "courses", "terms", "grades", "attendance",
             "logins", "payments", "counseling", "risk_scores")}
    edges = [("enrollments", "student_id", "students", "student_id"),
             ("enrollments", "course_id", "courses", "course_id"),
             ("grades", "enrollment_id", "enrollments", "enrollment_id"),
             ("attendance", "enrollment_id", "enrollments", "enrollment_id"),
             ("logins", "enrollment_id", "enrollments", "enrollment_id"),
             ("logins", "student_id", "students", "student_id"),
             ("students", "primary_advisor_id", "advisors", "advisor_id"),
             ("risk_scores", "term_id", "terms", "term_id")]
    for child, c, parent, p in edges:
        orphans = back[child].where(F.col(c).isNotNull()).join(
            back[parent].select(F.col(p).alias(c)), c, "left_anti")
        assert orphans.count() == 0, (child, c)
    notes = t["counseling"].join(sample.select("student_id"), "student_id", "left_semi")
    assert back["counseling"].select("counseling_id", "notes").subtract(
        notes.select("counseling_id", "notes")).count() == 0


def test_web_sample_leaves_out_rows_of_unknown_terms(spark, small_dir):
    from retainer.plans.web_sample import referential_subset
    t = load_tables(spark, small_dir)
    t = {name: t[name] for name in t}
    sample = t["students"].select("student_id")
    for name in ("payments", "risk_scores"):
        whole = t[name]
        strays = whole.withColumn("term_id", F.lit(-1).cast(whole.schema["term_id"].dataType))
        t[name] = whole.unionByName(strays)
        left = referential_subset(t, sample)[name]
        assert set(left.columns) == set(whole.columns)
        assert left.count() == whole.join(sample, "student_id", "left_semi").count() > 0
