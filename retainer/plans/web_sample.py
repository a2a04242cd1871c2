"""A small, referentially complete sample of the tables for demos and dashboards.

Students are drawn at random (from a seed) within strata of their newest
current risk category, topped up or trimmed to exactly the requested size,
and every related table is cut down to them with semi joins. The sample has
a fixed size, so it is broadcast to the semi joins. Files are written as CSV
with headers; free text is quoted so line breaks and quotes survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.functions.ranking import global_row_number, seeded_uniform
from retainer.operators.views import latest_risk_score
from retainer.sources.csv_tables import read_csv_table, write_csv_table

col = F.col


def stratified_sample(t, size: int = 150, seed: int = 42) -> DataFrame:
    """(student_id, stratum): min(size // 4, stratum size) per stratum, then top up or trim."""
    per = size // 4
    latest = latest_risk_score(t).select("student_id", "risk_category")
    s = (t["students"].select("student_id").join(latest, "student_id", "left")
         .select("student_id", F.coalesce(col("risk_category"), F.lit("None")).alias("stratum"),
                 seeded_uniform(seed, "student_id").alias("_u")))
    ranked = global_row_number(s, "_u", "student_id", partition_cols=("stratum",), out="_r")
    chosen = ranked.where(col("_r") <= per).select("student_id", "stratum")
    n = chosen.count()
    if n < size:
        rest = ranked.where(col("_r") > per).select(
            "student_id", "stratum", seeded_uniform(seed + 1, "student_id").alias("_u"))
        extra = global_row_number(rest, "_u", "student_id", out="_r").where(
            col("_r") <= size - n).select("student_id", "stratum")
        return chosen.unionByName(extra)
    if n > size:
        trim = chosen.withColumn("_u", seeded_uniform(seed + 2, "student_id"))
        return global_row_number(trim, "_u", "student_id", out="_r").where(
            col("_r") <= size).select("student_id", "stratum")
    return chosen


def referential_subset(t, sample: DataFrame) -> dict[str, DataFrame]:
    """Every table cut down to the sampled students, with no row naming a missing parent."""
    # The sample has a fixed number of students: a bounded broadcast.
    keys = F.broadcast(sample.select("student_id"))
    students = t["students"].join(keys, "student_id", "left_semi")
    advisors = t["advisors"].join(
        small_side(students.select(col("primary_advisor_id").alias("advisor_id")).distinct()),
        "advisor_id", "left_semi")
    # A student of an advisor nobody knows is written without one.
    known = small_side(advisors.select(col("advisor_id").alias("_advisor")).distinct())
    students = (students.join(known, col("primary_advisor_id") == col("_advisor"), "left")
                .withColumn("primary_advisor_id", col("_advisor")).select(*students.columns))
    courses = t["courses"]
    enrollments = (t["enrollments"].join(keys, "student_id", "left_semi")
                   .join(courses.select("course_id"), "course_id", "left_semi")
                   .join(t["terms"].select("term_id"), "term_id", "left_semi"))
    enrollment_ids = enrollments.select("enrollment_id")
    terms = small_side(t["terms"].select(col("term_id").alias("_term")).distinct())

    def in_known_term(df: DataFrame) -> DataFrame:
        """Rows whose term exists or is null."""
        return (df.join(terms, df["term_id"] == terms["_term"], "left")
                .where(col("term_id").isNull() | col("_term").isNotNull()).drop("_term"))

    out = {
        "terms": t["terms"],
        "students": students,
        "advisors": advisors,
        "enrollments": enrollments,
        "courses": courses.join(enrollments.select("course_id").distinct(), "course_id",
                                "left_semi"),
        "grades": t["grades"].join(enrollment_ids, "enrollment_id", "left_semi"),
        "attendance": t["attendance"].join(enrollment_ids, "enrollment_id", "left_semi"),
        "logins": (t["logins"].join(keys, "student_id", "left_semi")
                   .join(enrollment_ids.withColumn("_ok", F.lit(True)), "enrollment_id", "left")
                   .where(col("enrollment_id").isNull() | col("_ok")).drop("_ok")),
        "payments": in_known_term(t["payments"].join(keys, "student_id", "left_semi")),
        "counseling": t["counseling"].join(keys, "student_id", "left_semi"),
        "risk_scores": in_known_term(t["risk_scores"].join(keys, "student_id", "left_semi")),
    }
    return out


def write_sample(tables: dict[str, DataFrame], folder: str) -> None:
    for name, df in tables.items():
        write_csv_table(df, f"{folder}/{name}")


def read_sample(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_csv_table(spark, f"{folder}/{name}", name)
