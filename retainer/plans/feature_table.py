"""The per-student feature table and dropout label, in one plan.

Target plan: each fact table is scanned once with only the needed columns,
re-sent rows are removed on their id, feeds are reduced per enrollment,
joined to the enrollments of the scoring terms, aggregated per student and
left-joined to the roster. All derived columns are projections on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.config import DEFAULT, FEATURE_COLUMNS, RetentionConfig
from retainer.operators import features as fx
from retainer.operators import rules

col = F.col


#: Unfilled aggregates that the label needs besides the features.
LABEL_INPUTS = ("cur_pct_sum", "cur_pct_n", "att_present", "att_rows", "current_withdrawals",
                "all_withdrawals", "cur_failing_courses")


def base_features(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Filled base features plus the unfilled aggregates the label needs."""
    return fill_features(fx.student_aggregates(t, cfg), fx.login_columns(cfg))


def fill_features(agg: DataFrame, logins: list[F.Column], *keep: str) -> DataFrame:
    """Base features from a student's aggregates and columns; ``keep`` names more to keep."""
    g, c = col("gender"), col("classification")
    demographic = [
        F.when(g == "M", 1).otherwise(0).alias("gender_m"),
        F.when(g == "F", 1).otherwise(0).alias("gender_f"),
        F.when(c == "Freshman", 1).otherwise(0).alias("classification_freshman"),
        F.when(c == "Sophomore", 1).otherwise(0).alias("classification_sophomore"),
        F.when(c == "Junior", 1).otherwise(0).alias("classification_junior"),
        F.when(c == "Senior", 1).otherwise(0).alias("classification_senior"),
        F.when(col("first_generation_student"), 1).otherwise(0).alias("first_generation_student"),
        F.when(col("international_student"), 1).otherwise(0).alias("international_student"),
        col("high_school_gpa").cast("double").alias("high_school_gpa"),
    ]
    return agg.select(
        "student_id", *keep, *demographic, *fx.course_load_columns(), *fx.grade_columns(),
        *fx.attendance_columns(), *logins, *fx.financial_columns(),
        *fx.wellness_columns(), *LABEL_INPUTS)


def derive(df: DataFrame) -> DataFrame:
    """Rules, domain scores, interactions and pathways over filled base features."""
    df = rules.add_rule_flags(df)
    df = rules.add_composite_risk(df)
    df = df.select("*", *fx.interaction_columns())
    return rules.add_pathways(df)


def label_column() -> F.Column:
    """1 when the scoring term shows dropout evidence, computed from unfilled aggregates."""
    withdrew_now = F.coalesce(col("current_withdrawals"), F.lit(0)) > 0
    observed = (F.coalesce(col("cur_pct_n"), F.lit(0)) > 0) & (F.coalesce(col("att_rows"), F.lit(0)) > 0)
    failing = ((col("cur_pct_sum") / col("cur_pct_n") / 25.0 < 2)
               & (col("att_present") / col("att_rows") < 0.5))
    both_low = observed & F.coalesce(failing, F.lit(False))
    repeated = F.coalesce(col("all_withdrawals"), F.lit(0)) >= 2
    courses = F.coalesce(col("cur_failing_courses"), F.lit(0)) >= 2
    return F.when(withdrew_now | both_low | repeated | courses, 1).otherwise(0)


def features_with_label(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """student_id, the 69 features in model order, and dropout_label."""
    df = derive(base_features(t, cfg)).withColumn("dropout_label", label_column())
    return df.select("student_id", *FEATURE_COLUMNS, "dropout_label")


def build_feature_table(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """student_id and the 69 model features in bundle order."""
    return derive(base_features(t, cfg)).select("student_id", *FEATURE_COLUMNS)


def dropout_label(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    agg = fx.roster(t)
    for part in (fx.enrollment_aggregates(t, cfg), fx.grade_aggregates(t, cfg),
                 fx.attendance_aggregates(t, cfg)):
        agg = agg.join(part, "student_id", "left")
    return agg.select("student_id", label_column().alias("dropout_label"))
