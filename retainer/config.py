"""Parameters shared by every job: the scoring term, the clock, thresholds and names.

All thresholds and weights live here so that a retention office can change a
policy in one place. Nothing in the library reads the wall clock: every job
takes ``as_of`` explicitly so reruns give the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Feature order of the dropout model: 69 columns, in the order the model bundle stores them.
FEATURE_COLUMNS: tuple[str, ...] = (
    "gender_m", "gender_f", "classification_freshman", "classification_sophomore",
    "classification_junior", "classification_senior", "first_generation_student",
    "international_student", "high_school_gpa", "num_courses", "enrollment_active",
    "enrollment_completed", "current_gpa", "gpa_trend", "rule1_gpa_below_2", "num_assignments",
    "on_time_submission_rate", "rule7_late_assignments", "num_failures", "rule6_two_plus_failures",
    "midterm_avg", "rule8_midterm_below_70", "attendance_rate", "rule2_attendance_below_80",
    "rule3_attendance_below_50", "total_logins", "logins_per_week", "rule4_low_lms_usage",
    "avg_session_duration", "days_since_last_login", "balance", "financial_aid_amount",
    "amount_owed", "amount_paid", "has_hold", "rule5_high_balance", "rule10_sap_risk",
    "payment_rate", "num_counseling_visits", "has_crisis_flag", "max_severity_level",
    "rule9_high_severity", "num_concern_types", "total_withdrawals", "rule14_multiple_withdrawals",
    "computed_academic_risk", "computed_engagement_risk", "computed_financial_risk",
    "computed_wellness_risk", "computed_overall_risk", "rule11_high_risk_score",
    "total_rules_triggered", "rule15_multi_factor", "academic_engagement_interaction",
    "financial_academic_interaction", "path1_academic_disengagement",
    "path1_academic_disengagement_flag", "path2_financial_academic", "path2_financial_academic_flag",
    "path3_mental_health_cascade", "path3_mental_health_cascade_flag",
    "path4_course_mismatch_financial", "path4_course_mismatch_financial_flag",
    "path5_engagement_mental_health", "path5_engagement_mental_health_flag", "pathway_risk_score",
    "num_pathways_triggered", "rule12_first_gen", "rule13_international_low_attendance",
)

# The six seeded intervention templates: id, type name, category, default priority, minutes.
INTERVENTION_TEMPLATES: tuple[tuple[int, str, str, str, int], ...] = (
    (1, "Academic Check-In", "Academic", "Medium", 30),
    (2, "Tutoring Referral", "Academic", "High", 15),
    (3, "Financial Aid Consultation", "Financial", "High", 45),
    (4, "Counseling Referral", "Wellness", "Critical", 15),
    (5, "Career Counseling", "Engagement", "Medium", 60),
    (6, "Study Skills Workshop", "Academic", "Low", 90),
)

# Urgency order used by worklists: most urgent first, anything else after.
PRIORITY_ORDER: tuple[str, ...] = ("Critical", "High", "Medium", "Low")

# Recommended actions, in the order they are listed for a student.
ACTION_CASE_MANAGER = "URGENT: Assign case manager"
ACTION_ADVISOR_MEETING = "Schedule immediate advisor meeting"
ACTION_TUTORING = "Mandatory tutoring program"
ACTION_ATTENDANCE = "Contact student about attendance"
ACTION_AID = "Financial aid consultation"
ACTION_MENTAL_HEALTH = "Mental health support services"
ACTION_MONITOR = "Continue monitoring"


@dataclass(frozen=True)
class RetentionConfig:
    """Scoring term, clock and policy thresholds for one run."""

    term: int = 20
    as_of: dt.datetime = dt.datetime(2024, 11, 15)
    weeks_per_term: float = 15.0
    # Model banding: High at or above high_threshold, Medium at or above medium_threshold.
    high_threshold: float = 0.35
    medium_threshold: float = 0.30
    # Days a login may be absent before engagement risk counts it.
    login_recency_days: int = 14
    # Fill values for students without rows in a fact table.
    no_login_days: int = 999
    default_midterm: float = 70.0
    fall_term_ids: tuple[int, ...] = (4, 8, 12, 16, 20)
    model_version: str = "v1.0"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()


DEFAULT = RetentionConfig()
