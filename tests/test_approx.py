"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import duckdb

from retainer import jobs


def test_daily_active_students_within_five_percent(spark, small_dir):
    got = {r.activity_date: r.active_students
           for r in jobs.approx_daily_active_students(spark, small_dir).collect()}
    exact = dict(duckdb.sql(
        f"SELECT CAST(login_timestamp AS DATE), count(DISTINCT student_id) "
        f"FROM '{os.path.join(small_dir, 'logins.parquet')}' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_are_present_scores_near_their_rank(spark, small_dir):
    latest = sorted(r.overall_risk_score for r in jobs.latest_risk_score(spark, small_dir).collect())
    n = len(latest)
    for r in jobs.approx_risk_score_quantiles(spark, small_dir).collect():
        assert r.value in latest
        ranks = [i + 1 for i, v in enumerate(latest) if v == r.value]
        assert min(abs(k - r.quantile * n) for k in ranks) <= 0.01 * n + 1
