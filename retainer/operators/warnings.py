"""Tiered early warnings over per-student warning profiles, and risk banding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions import dashboard_band, model_band, profile_band, ratio, stored_band
from retainer.functions.columns import small_side
from retainer.operators import features as fx
from retainer.operators import rules
from retainer.operators.views import latest_risk_score
from retainer.sources.tables import distinct_rows

col = F.col


def warning_profiles(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """GPA, credits, attendance, engagement, aid, first-generation status and risk level."""
    courses = t["courses"].select("course_id", "credit_hours")
    e = (distinct_rows(t, "enrollments", "student_id", "course_id", "term_id", "status")
         .where(col("term_id") < cfg.term)
         .join(small_side(courses), "course_id"))
    credits = e.groupBy("student_id").agg(
        F.sum("credit_hours").alias("attempted"),
        F.sum(F.when(col("status") == "Completed", col("credit_hours"))).alias("earned"))
    agg = fx.roster(t)
    for part in (fx.grade_aggregates(t, cfg), fx.attendance_aggregates(t, cfg),
                 fx.login_aggregates(t, cfg), fx.payment_aggregates(t, cfg)):
        agg = agg.join(part, "student_id", "left")
    base = agg.select("student_id", *fx.grade_columns(), *fx.attendance_columns(),
                      *fx.login_columns(cfg), *fx.financial_columns())
    engagement = rules.domain_risk_columns()["computed_engagement_risk"]
    latest = latest_risk_score(t).select("student_id", col("risk_category").alias("risk_level"))
    s = t["students"].select("student_id", "first_generation_student")
    out = (base.join(credits, "student_id", "left").join(s, "student_id", "left")
           .join(latest, "student_id", "left"))
    return out.select(
        "student_id", col("current_gpa").alias("gpa"),
        F.coalesce(col("attempted"), F.lit(0)).cast("long").alias("credits_attempted"),
        F.coalesce(col("earned"), F.lit(0)).cast("long").alias("credits_earned"),
        "attendance_rate", (F.lit(1.0) - engagement).alias("engagement_score"),
        (col("financial_aid_amount") > 0).alias("financial_aid"),
        F.coalesce(col("first_generation_student"), F.lit(False)).alias("first_generation"),
        "risk_level")


def completion_column() -> F.Column:
    return ratio(col("credits_earned"), col("credits_attempted"), 0.0)


def _warning(kind: str, severity: str, message: F.Column) -> F.Column:
    return F.struct(F.lit(kind).alias("warning_type"), F.lit(severity).alias("severity"),
                    message.alias("message"))


def _fmt(template: str, *cols) -> F.Column:
    return F.format_string(template, *cols)


def warning_array(df: DataFrame) -> DataFrame:
    """Adds ``warnings``: the ordered (type, severity, message) structs of one profile."""
    gpa, att, eng = col("gpa"), col("attendance_rate"), col("engagement_score")
    completion = completion_column()
    gpa_msg = _fmt("GPA is %.2f", gpa)
    ladders = [
        F.when(gpa < 2.0, _warning("Academic Probation", "Critical", gpa_msg))
        .when(gpa < 2.5, _warning("Low GPA", "High", gpa_msg))
        .when(gpa < 3.0, _warning("GPA Watch", "Medium", gpa_msg)),
        F.when(completion < 0.67, _warning("High Credit Deficit", "Critical",
                                           _fmt("Completed %.0f%% of attempted credits",
                                                completion * 100)))
        .when(completion < 0.80, _warning("Credit Progress", "Medium",
                                          _fmt("Completed %.0f%% of attempted credits",
                                               completion * 100))),
        F.when(att < 0.70, _warning("Severe Attendance", "Critical",
                                    _fmt("Attendance is %.0f%%", att * 100)))
        .when(att < 0.80, _warning("Attendance Warning", "High",
                                   _fmt("Attendance is %.0f%%", att * 100))),
        F.when(eng < 0.40, _warning("Very Low Engagement", "Critical",
                                    _fmt("Engagement score is %.2f", eng)))
        .when(eng < 0.60, _warning("Low Engagement", "High",
                                   _fmt("Engagement score is %.2f", eng))),
        F.when(col("financial_aid") & (gpa < 2.5),
               _warning("Financial Aid Risk", "High",
                        _fmt("GPA %.2f puts financial aid eligibility at risk", gpa))),
    ]
    base = F.array_compact(F.array(*ladders))
    first_gen = F.when(col("first_generation") & (F.size(base) > 0),
                       _warning("First-Gen Support Needed", "Medium",
                                F.lit("First-generation student with active warnings")))
    return df.withColumn("warnings", F.array_compact(F.array(*ladders, first_gen)))


def student_warnings(profiles: DataFrame) -> DataFrame:
    w = warning_array(profiles)
    return w.select("student_id", F.posexplode("warnings").alias("pos", "w")).select(
        "student_id", (col("pos") + 1).cast("int").alias("position"),
        col("w.warning_type").alias("warning_type"), col("w.severity").alias("severity"),
        col("w.message").alias("message"))


def warning_summary(profiles: DataFrame, warnings: DataFrame) -> DataFrame:
    per_student = warnings.groupBy("student_id").agg(F.count(F.lit(1)).alias("_n"))
    levels = (profiles.select("student_id", "risk_level").join(per_student, "student_id", "left")
              .groupBy(col("risk_level").alias("group_value"))
              .agg(F.count(F.lit(1)).alias("students"),
                   F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("warnings"))
              .select(F.lit("risk_level").alias("group_kind"), "group_value", "students",
                      "warnings", (col("warnings") / col("students")).alias("mean_warnings")))

    def by(kind: str) -> DataFrame:
        return (warnings.groupBy(col(kind).alias("group_value"))
                .agg(F.count_distinct("student_id").alias("students"),
                     F.count(F.lit(1)).alias("warnings"))
                .select(F.lit(kind).alias("group_kind"), "group_value", "students", "warnings",
                        F.lit(None).cast("double").alias("mean_warnings")))

    return levels.unionByName(by("warning_type")).unionByName(by("severity"))


def profile_risk_score(profiles: DataFrame) -> DataFrame:
    gpa = col("gpa")
    completion = completion_column()
    academic = (0.6 * F.greatest(F.lit(0.0), (3.0 - gpa) / 3.0)
                + 0.4 * F.greatest(F.lit(0.0), 0.9 - completion))
    engagement = (0.5 * F.greatest(F.lit(0.0), 0.9 - col("attendance_rate"))
                  + 0.5 * F.greatest(F.lit(0.0), 0.8 - col("engagement_score")))
    financial = (F.when(col("financial_aid") & (gpa < 2.5), 0.7)
                 .when(col("financial_aid"), 0.3).otherwise(0.1))
    out = profiles.select("student_id", academic.alias("academic"),
                          engagement.alias("engagement"), financial.alias("financial"))
    overall = 0.5 * col("academic") + 0.3 * col("engagement") + 0.2 * col("financial")
    return out.withColumn("overall", overall).withColumn("band", profile_band(col("overall")))


def risk_band_assignment(t) -> DataFrame:
    r = distinct_rows(t, "risk_scores")
    s = col("overall_risk_score")
    return r.select(
        "risk_score_id", "student_id", "term_id", "overall_risk_score",
        model_band(s).alias("model_band"), dashboard_band(s).alias("dashboard_band"),
        profile_band(s).alias("profile_band"), stored_band(s).alias("stored_band"),
        (s >= 0.30).alias("requires_intervention"), (s >= 0.35).alias("immediate_action"),
        F.coalesce(col("risk_category") == stored_band(s), F.lit(False)).alias("category_matches"))
