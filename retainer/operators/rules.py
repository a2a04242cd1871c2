"""Threshold rules, domain risk scores, dropout pathways, bands and recommendations.

Everything here is a row-wise projection over filled features, so it runs
inside whole-stage codegen and also works on a streaming DataFrame.
Weighted sums are formed left to right in doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer import config as C
from retainer.functions import flag, indicator, weighted_sum

col = F.col


def rule_flag_columns() -> dict[str, Column]:
    """Rules 1-10 and 12-14 as 0/1 ints over filled feature columns."""
    return {
        "rule1_gpa_below_2": flag(col("current_gpa") < 2),
        "rule2_attendance_below_80": flag(col("attendance_rate") < 0.8),
        "rule3_attendance_below_50": flag(col("attendance_rate") < 0.5),
        "rule4_low_lms_usage": flag(col("logins_per_week") < 2),
        "rule5_high_balance": flag(col("balance") > 5000),
        "rule6_two_plus_failures": flag(col("num_failures") >= 2),
        "rule7_late_assignments": flag(col("on_time_submission_rate") < 0.5),
        "rule8_midterm_below_70": flag(col("midterm_avg") < 70),
        "rule9_high_severity": flag(col("max_severity_level") >= 4),
        "rule10_sap_risk": flag((col("current_gpa") < 2) & (col("financial_aid_amount") > 0)),
        "rule12_first_gen": flag(col("first_generation_student") == 1),
        "rule13_international_low_attendance": flag(
            (col("international_student") == 1) & (col("attendance_rate") < 0.5)),
        "rule14_multiple_withdrawals": flag(col("total_withdrawals") >= 2),
    }


RULE_FLAGS: tuple[str, ...] = (
    "rule1_gpa_below_2", "rule2_attendance_below_80", "rule3_attendance_below_50",
    "rule4_low_lms_usage", "rule5_high_balance", "rule6_two_plus_failures",
    "rule7_late_assignments", "rule8_midterm_below_70", "rule9_high_severity", "rule10_sap_risk",
    "rule12_first_gen", "rule13_international_low_attendance", "rule14_multiple_withdrawals",
)

# Rules counted in total_rules_triggered: 1-11 and 14 (12 and 13 are left out).
COUNTED_RULES: tuple[str, ...] = (
    "rule1_gpa_below_2", "rule2_attendance_below_80", "rule3_attendance_below_50",
    "rule4_low_lms_usage", "rule5_high_balance", "rule6_two_plus_failures",
    "rule7_late_assignments", "rule8_midterm_below_70", "rule9_high_severity",
    "rule10_sap_risk", "rule11_high_risk_score", "rule14_multiple_withdrawals",
)


def domain_risk_columns() -> dict[str, Column]:
    academic = weighted_sum([
        (0.5, indicator(col("current_gpa") < 2)),
        (0.3, indicator(col("gpa_trend") < -0.2)),
        (0.2, indicator(col("num_failures") > 0)),
    ])
    engagement = weighted_sum([
        (0.4, indicator(col("attendance_rate") < 0.5)),
        (0.3, indicator(col("total_logins") < 10)),
        (0.3, indicator(col("days_since_last_login") > 14)),
    ])
    financial = weighted_sum([
        (0.5, indicator(col("has_hold") == 1)),
        (0.3, indicator(col("balance") > 5000)),
        (0.2, indicator((col("payment_rate") < 0.5) & (col("amount_owed") > 0))),
    ])
    wellness = weighted_sum([
        (0.5, indicator(col("has_crisis_flag") == 1)),
        (0.3, indicator(col("max_severity_level") >= 3)),
        (0.2, indicator(col("num_counseling_visits") > 5)),
    ])
    return {
        "computed_academic_risk": academic,
        "computed_engagement_risk": engagement,
        "computed_financial_risk": financial,
        "computed_wellness_risk": wellness,
    }


def overall_risk_column() -> Column:
    return weighted_sum([
        (0.4, col("computed_academic_risk")), (0.3, col("computed_engagement_risk")),
        (0.2, col("computed_financial_risk")), (0.1, col("computed_wellness_risk")),
    ])


def add_rule_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(rule_flag_columns())


def add_composite_risk(df: DataFrame) -> DataFrame:
    """Domain scores, overall score, rule 11, the rule total and rule 15 (needs rule flags)."""
    df = df.withColumns(domain_risk_columns())
    df = df.withColumn("computed_overall_risk", overall_risk_column())
    df = df.withColumn("rule11_high_risk_score", flag(col("computed_overall_risk") > 0.70))
    total = None
    for name in COUNTED_RULES:
        total = col(name) if total is None else total + col(name)
    df = df.withColumn("total_rules_triggered", total.cast("int"))
    return df.withColumn("rule15_multi_factor", flag(col("total_rules_triggered") >= 3))


def pathway_columns() -> dict[str, Column]:
    gpa, att, bal = col("current_gpa"), col("attendance_rate"), col("balance")
    hold = col("has_hold") == 1
    crisis = col("has_crisis_flag") == 1
    sev = col("max_severity_level")
    trend = col("gpa_trend")
    return {
        "path1_academic_disengagement": weighted_sum([
            (0.5, indicator(trend < -0.1)), (0.3, indicator(gpa < 2.5)),
            (0.2, indicator(att < 0.6))]),
        "path1_academic_disengagement_flag": flag((trend < -0.1) & (att < 0.6)),
        "path2_financial_academic": weighted_sum([
            (0.4, indicator(bal > 3000)), (0.3, indicator(hold)), (0.3, indicator(gpa < 2.5))]),
        "path2_financial_academic_flag": flag(((bal > 3000) | hold) & (gpa < 2.5)),
        "path3_mental_health_cascade": weighted_sum([
            (0.4, indicator(crisis)), (0.3, indicator(sev >= 3)),
            (0.2, indicator(col("num_counseling_visits") > 3)),
            (0.1, indicator((gpa < 2) | (att < 0.5)))]),
        "path3_mental_health_cascade_flag": flag((crisis | (sev >= 3)) & ((gpa < 2) | (att < 0.5))),
        "path4_course_mismatch_financial": weighted_sum([
            (0.5, indicator(col("total_withdrawals") > 0)), (0.3, indicator(bal > 2000)),
            (0.2, indicator(col("payment_rate") < 0.7))]),
        "path4_course_mismatch_financial_flag": flag(
            (col("total_withdrawals") > 0) & ((bal > 2000) | hold)),
        "path5_engagement_mental_health": weighted_sum([
            (0.4, indicator(att < 0.4)), (0.3, indicator(col("total_logins") < 5)),
            (0.3, indicator(crisis | (sev >= 2)))]),
        "path5_engagement_mental_health_flag": flag(
            ((att < 0.4) | (col("total_logins") < 5)) & (crisis | (sev >= 2))),
    }


def add_pathways(df: DataFrame) -> DataFrame:
    df = df.withColumns(pathway_columns())
    score = weighted_sum([
        (0.25, col("path1_academic_disengagement")), (0.20, col("path2_financial_academic")),
        (0.15, col("path3_mental_health_cascade")), (0.10, col("path4_course_mismatch_financial")),
        (0.05, col("path5_engagement_mental_health"))])
    flags = (col("path1_academic_disengagement_flag") + col("path2_financial_academic_flag")
             + col("path3_mental_health_cascade_flag") + col("path4_course_mismatch_financial_flag")
             + col("path5_engagement_mental_health_flag"))
    return df.withColumns({"pathway_risk_score": score,
                           "num_pathways_triggered": flags.cast("int")})


def recommendations_column(score: Column, high: float = 0.35) -> Column:
    """Ordered recommended actions; never empty."""
    actions = F.array_compact(F.array(
        F.when(score >= high, F.lit(C.ACTION_CASE_MANAGER)),
        F.when(score >= high, F.lit(C.ACTION_ADVISOR_MEETING)),
        F.when(col("rule1_gpa_below_2") == 1, F.lit(C.ACTION_TUTORING)),
        F.when(col("rule2_attendance_below_80") == 1, F.lit(C.ACTION_ATTENDANCE)),
        F.when(col("rule5_high_balance") == 1, F.lit(C.ACTION_AID)),
        F.when(col("rule9_high_severity") == 1, F.lit(C.ACTION_MENTAL_HEALTH)),
    ))
    return F.when(F.size(actions) > 0, actions).otherwise(F.array(F.lit(C.ACTION_MONITOR)))
