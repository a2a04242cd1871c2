"""Outcome reports, worklists, catalog and filtered roster against their SQL."""

from __future__ import annotations

import pytest

from retainer import jobs
from retainer.operators import outcomes_sql as sql
from tests.compare import assert_same, duck

CASES = {
    "intervention_impact": sql.INTERVENTION_IMPACT_SQL,
    "student_risk_history_changes": sql.RISK_HISTORY_CHANGES_SQL,
    "advisor_worklists": sql.ADVISOR_WORKLISTS_SQL,
    "advisor_intervention_report": sql.ADVISOR_INTERVENTION_REPORT_SQL,
    "course_outcomes": sql.COURSE_OUTCOMES_SQL,
    "intervention_catalog": sql.INTERVENTION_CATALOG_SQL,
    "filtered_student_roster": sql.FILTERED_STUDENT_ROSTER_SQL,
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), CASES[name])
