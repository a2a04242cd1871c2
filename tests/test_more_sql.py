"""More jobs against their SQL restatements."""

from __future__ import annotations

import pytest

from retainer import jobs
from retainer.operators import features_sql as FS
from retainer.operators import reports_sql as RS
from tests.compare import assert_same, duck

CASES = [
    ("classification_report", FS.CLASSIFICATION_REPORT_SQL),
    ("compare_risk_models", FS.COMPARE_RISK_MODELS_SQL),
    ("warning_profiles", FS.WARNING_PROFILES_SQL),
    ("profile_risk_score", FS.PROFILE_RISK_SCORE_SQL),
    ("validate_student_emails", RS.VALIDATE_STUDENT_EMAILS_SQL),
    ("student_profile_bundle", RS.STUDENT_PROFILE_BUNDLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_advisor_digest_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(jobs.advisor_weekly_digest(spark, d), duck(d), FS.ADVISOR_WEEKLY_DIGEST_SQL)


@pytest.mark.parametrize("name,sql", [("next_outbox_batch", FS.NEXT_OUTBOX_BATCH_SQL),
                                      ("unread_notifications", RS.UNREAD_NOTIFICATIONS_SQL)],
                         ids=["next_outbox_batch", "unread_notifications"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outbox_and_notifications_match_sql(spark, data_root, name, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


STREAM_AND_SUMMARY = [
    ("stream_login_activity", RS.STREAM_LOGIN_ACTIVITY_SQL),
    ("stream_failing_grade_watch", RS.STREAM_FAILING_GRADE_WATCH_SQL),
    ("stream_latest_risk_scores", RS.STREAM_LATEST_RISK_SCORES_SQL),
    ("warning_summary", FS.WARNING_SUMMARY_SQL),
    ("approx_daily_active_students", RS.DAILY_ACTIVE_STUDENTS_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_AND_SUMMARY, ids=[c[0] for c in STREAM_AND_SUMMARY])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_and_summary_match_sql(spark, data_root, name, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)
