"""Reviews of scores, help and engagement against their SQL, and on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from retainer import jobs
from retainer.operators import evaluation
from retainer.operators import evaluation_sql as sql
from tests.compare import assert_same, duck

CASES = {
    "score_outcome_review": sql.SCORE_OUTCOME_REVIEW_SQL,
    "intervention_retention_effect": sql.INTERVENTION_RETENTION_EFFECT_SQL,
    "weekly_engagement": sql.WEEKLY_ENGAGEMENT_SQL,
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), duck(d), CASES[name])


def test_controls_on_both_sides_at_the_same_distance(spark):
    controls = spark.createDataFrame(
        [("A", 100, True), ("A", 100, False), ("A", 300, True), ("A", 900, False), (None, 5, True)],
        "classification string, baseline int, retained boolean")
    asked = spark.createDataFrame([("A", 200), ("A", 300), ("A", 1000), (None, 9), ("B", 1)],
                                  "classification string, baseline int")
    near = evaluation.nearest_controls(asked, controls)
    got = {(r.classification, r.baseline): (r.distance, r.share) for r in near.collect()}
    assert got["A", 200] == (100, pytest.approx(2 / 3)) and got["A", 300] == (0, 1.0)
    assert got["A", 1000] == (100, 0.0) and got[None, 9] == (4, 1.0) and got["B", 1] == (None, None)


def test_open_sessions_count_once(spark):
    at = lambda *when: dt.datetime(2024, 8, *when)
    sessions = spark.createDataFrame([
        (1, at(12, 10), at(12, 11)), (1, at(12, 10, 30), at(12, 10, 40)), (1, at(12, 10, 50), at(12, 11, 20)),
        (1, at(13, 23, 50), at(15, 0, 10)), (1, at(11, 23), at(12, 0, 5)), (1, at(14, 5), None), (1, at(14, 5), at(14, 4)),
        (2, at(1), at(2))], "student_id long, login_timestamp timestamp_ntz, logout_timestamp timestamp_ntz")
    got = {(r.student_id, r.day): r.minutes for r in evaluation.online_minutes(sessions, dt.date(2024, 8, 12), 3).collect()}
    assert got == {(1, 0): 85.0, (1, 1): 10.0, (1, 2): 1440.0}
