"""Per-student features, rules and scores agree with their SQL restatements."""

from __future__ import annotations

import pytest

from retainer import jobs
from retainer.operators import features_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("demographic_features", S.DEMOGRAPHIC_FEATURES_SQL),
    ("course_load_features", S.COURSE_LOAD_FEATURES_SQL),
    ("grade_features", S.GRADE_FEATURES_SQL),
    ("attendance_features", S.ATTENDANCE_FEATURES_SQL),
    ("login_features", S.LOGIN_FEATURES_SQL),
    ("financial_features", S.FINANCIAL_FEATURES_SQL),
    ("wellness_features", S.WELLNESS_FEATURES_SQL),
    ("interaction_features", S.INTERACTION_FEATURES_SQL),
    ("rule_flags", S.RULE_FLAGS_SQL),
    ("composite_risk", S.COMPOSITE_RISK_SQL),
    ("dropout_pathways", S.DROPOUT_PATHWAYS_SQL),
    ("dropout_label", S.DROPOUT_LABEL_SQL),
    ("label_balance", S.LABEL_BALANCE_SQL),
    ("student_gpa", S.STUDENT_GPA_SQL),
    ("intervention_recommendations", S.INTERVENTION_RECOMMENDATIONS_SQL),
    ("threshold_metrics", S.THRESHOLD_METRICS_SQL),
    ("roc_auc", S.ROC_AUC_SQL),
    ("roc_curve", S.ROC_CURVE_SQL),
    ("prediction_summary", S.PREDICTION_SUMMARY_SQL),
    ("rule_based_risk_alerts", S.RULE_BASED_RISK_ALERTS_SQL),
    ("feature_importance", S.FEATURE_IMPORTANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)
