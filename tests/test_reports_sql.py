"""Lookups, worklists, cohort reports and quality checks agree with their SQL restatements."""

from __future__ import annotations

import pytest

from retainer import jobs
from retainer.operators import reports_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("active_student_roster", S.ACTIVE_STUDENT_ROSTER_SQL),
    ("crisis_student_records", S.CRISIS_STUDENT_RECORDS_SQL),
    ("current_term", S.CURRENT_TERM_SQL),
    ("current_risk_scores", S.CURRENT_RISK_SCORES_SQL),
    ("latest_risk_score", S.LATEST_RISK_SCORE_SQL),
    ("risk_score_history", S.RISK_SCORE_HISTORY_SQL),
    ("enrollment_details", S.ENROLLMENT_DETAILS_SQL),
    ("grade_details", S.GRADE_DETAILS_SQL),
    ("attendance_details", S.ATTENDANCE_DETAILS_SQL),
    ("intervention_details", S.INTERVENTION_DETAILS_SQL),
    ("intervention_list", S.INTERVENTION_LIST_SQL),
    ("pending_interventions", S.PENDING_INTERVENTIONS_SQL),
    ("overdue_interventions", S.OVERDUE_INTERVENTIONS_SQL),
    ("follow_ups_due", S.FOLLOW_UPS_DUE_SQL),
    ("intervention_statistics", S.INTERVENTION_STATISTICS_SQL),
    ("interventions_by_type", S.INTERVENTIONS_BY_TYPE_SQL),
    ("interventions_by_priority", S.INTERVENTIONS_BY_PRIORITY_SQL),
    ("monthly_intervention_trends", S.MONTHLY_INTERVENTION_TRENDS_SQL),
    ("unattended_high_risk_students", S.UNATTENDED_HIGH_RISK_STUDENTS_SQL),
    ("advisor_caseload", S.ADVISOR_CASELOAD_SQL),
    ("risk_distribution", S.RISK_DISTRIBUTION_SQL),
    ("risk_by_classification", S.RISK_BY_CLASSIFICATION_SQL),
    ("equity_gaps", S.EQUITY_GAPS_SQL),
    ("gpa_histogram", S.GPA_HISTOGRAM_SQL),
    ("risk_score_statistics", S.RISK_SCORE_STATISTICS_SQL),
    ("cohort_kpis", S.COHORT_KPIS_SQL),
    ("student_summary", S.STUDENT_SUMMARY_SQL),
    ("degree_progress", S.DEGREE_PROGRESS_SQL),
    ("student_transcript", S.STUDENT_TRANSCRIPT_SQL),
    ("fall_to_fall_retention", S.FALL_TO_FALL_RETENTION_SQL),
    ("risk_band_assignment", S.RISK_BAND_ASSIGNMENT_SQL),
    ("table_row_counts", S.TABLE_ROW_COUNTS_SQL),
    ("drop_exact_duplicates", S.DROP_EXACT_DUPLICATES_SQL),
    ("orphan_references", S.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)
