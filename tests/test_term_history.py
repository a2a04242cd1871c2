"""Features of every term: equal to those of one term alone, and blind to later rows."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from retainer.config import DEFAULT, FEATURE_COLUMNS
from retainer.plans import feature_table as ft
from retainer.plans import term_history as th
from retainer.sources.tables import load_tables


def known(t, term: int, clock: dt.datetime):
    """The tables as they were when ``term`` ended."""
    return t.with_frames(
        enrollments=t["enrollments"].where(F.col("term_id") <= term),
        logins=t["logins"].where(F.col("login_timestamp") <= F.lit(clock)),
        counseling=t["counseling"].where(F.col("visit_date") <= F.lit(clock.date())))


def as_dict(df, *key: str) -> dict:
    return {tuple(r[k] for k in key): tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()}


@pytest.mark.parametrize("term", [14, 18, 20])
def test_equals_one_term_alone(spark, small_dir, term):
    t = load_tables(spark, small_dir)
    clock = th.term_clocks(t)[term]
    wanted = ft.features_with_label(known(t, term, clock), dataclasses.replace(DEFAULT, term=term, as_of=clock))
    got = as_dict(th.features_by_term(t).where(F.col("term_id") == term).select(
        "student_id", *FEATURE_COLUMNS, "dropout_label"), "student_id")
    enrolled = {(r[0],) for r in t["enrollments"].where(F.col("term_id") == term).select("student_id").collect()}
    wanted = {k: v for k, v in as_dict(wanted, "student_id").items() if k in enrolled}
    assert len(got) > 50 and got == wanted


def test_later_rows_change_nothing(spark, small_dir):
    t = load_tables(spark, small_dir)
    clock = th.term_clocks(t)[17]
    earlier = F.col("term_id") <= 17
    now = as_dict(th.risk_trend(t).where(earlier), "student_id", "term_id")
    then = as_dict(th.risk_trend(known(t, 17, clock)).where(earlier), "student_id", "term_id")
    assert len(now) > 500 and now == then


def test_changes_between_terms(spark, small_dir):
    rows = sorted(th.risk_trend(load_tables(spark, small_dir)).collect())
    before = None
    for row in rows:
        if before is None or before["student_id"] != row["student_id"]:
            assert row["overall_change"] is None
        else:
            change = row["computed_overall_risk"] - before["computed_overall_risk"]
            assert row["overall_change"] == pytest.approx(change, abs=1e-12)
        before = row


def test_grades_are_handled_once_and_serve_the_next_term(spark, small_dir):
    t = load_tables(spark, small_dir)
    # Some enrollments lose their term for the test, which also leaves students with gaps between terms.
    t = t.with_frames(enrollments=t["enrollments"].withColumn("term_id", F.expr("if(student_id % 3 = term_id % 5, null, term_id)")))
    clocks = th.term_clocks(t)
    feeds = th._feed_rows(t, t["enrollments"], clocks)
    graded = t["grades"].join(t["enrollments"], "enrollment_id").select("enrollment_id").distinct().count()
    assert feeds.where("login_rows IS NULL AND att_rows IS NULL").count() == graded
    rows = {(r["student_id"], r["term_id"]): r for r in th.term_aggregates(t, clocks).select(
        "student_id", "term_id", "cur_pct_sum", "prev_pct_sum").collect()}
    assert any((s, term - 1) not in rows and (s, term - 2) in rows for s, term in rows)
    for (student, term), row in rows.items():
        before = rows.get((student, term - 1))
        assert term is not None and row["prev_pct_sum"] == (before and before["cur_pct_sum"])
