"""High-risk alerts: who needs attention now, with contact details and actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions import full_name, model_band
from retainer.operators import rules
from retainer.operators.views import position_by_sort

col = F.col


def recommendations(features: DataFrame, score: str = "computed_overall_risk",
                    cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Ordered action list per student from a score and rule flags 1, 2, 5 and 9."""
    return features.select("student_id", rules.recommendations_column(
        col(score), cfg.high_threshold).alias("recommendations"))


def composite_alerts(t, features: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Students at or above the high threshold of the composite score, unranked."""
    high = features.where(col("computed_overall_risk") >= cfg.high_threshold).select(
        "student_id", col("computed_overall_risk").alias("_score"),
        F.array_join(rules.recommendations_column(col("computed_overall_risk"),
                                                  cfg.high_threshold), "; ")
        .alias("recommendations"))
    s = t["students"].select("student_id", "banner_id", full_name().alias("student_name"),
                             "email")
    return high.join(s, "student_id").select(
        "student_id", "banner_id", "student_name", "email", "_score",
        F.round(col("_score"), 3).alias("risk_score"), "recommendations",
        F.lit(cfg.as_of_date).alias("alert_date"), F.lit("HIGH_PRIORITY").alias("alert_type"))


def _alert_order() -> list:
    return [col("_score").desc(), col("student_id").asc()]


def rule_based_risk_alerts(t, features: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """This term's students at or above the high threshold of the composite score, ranked."""
    rows = composite_alerts(t, features, cfg)
    return position_by_sort(rows, _alert_order(), "rank").select(
        "rank", "student_id", "banner_id", "student_name", "email", "risk_score",
        "recommendations", "alert_date", "alert_type")


def top_risk_students(t, features: DataFrame, k: int = 5,
                      cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """The k highest composite alerts: a distributed top-k, then numbering k rows."""
    top = composite_alerts(t, features, cfg).orderBy(*_alert_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*_alert_order())).cast("int").alias("rank"),
                      "student_id", "student_name", "risk_score")


def high_risk_alerts(t, scored: DataFrame, features: DataFrame,
                     cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Model-scored students in the High band as alert rows.

    ``scored`` has student_id and risk_score; ``features`` supplies rule flags.
    """
    high = scored.where(model_band(col("risk_score"), cfg.high_threshold,
                                   cfg.medium_threshold) == "High")
    flags = features.select("student_id", "rule1_gpa_below_2", "rule2_attendance_below_80",
                            "rule5_high_balance", "rule9_high_severity")
    s = t["students"].select("student_id", "banner_id", full_name().alias("student_name"),
                             "email")
    rows = high.join(s, "student_id").join(flags, "student_id", "left")
    return rows.select(
        "student_id", "banner_id", "student_name", "email",
        F.round(col("risk_score"), 3).alias("risk_score"),
        F.array_join(rules.recommendations_column(col("risk_score"), cfg.high_threshold), "; ")
        .alias("recommendations"),
        F.lit(cfg.as_of_date).alias("alert_date"), F.lit("HIGH_PRIORITY").alias("alert_type"))
