"""Forecasts tested out of time, and which published model serves."""

from __future__ import annotations

import uuid


from retainer.learning import register
from retainer.plans import forecast as fc
from retainer.plans.term_history import features_by_term
from retainer.session import scratch_path
from retainer.sources.tables import load_tables


def fresh(spark) -> str:
    return scratch_path(spark, "tests", uuid.uuid4().hex)


def test_newest_finished_bundle_is_served(spark):
    root = fresh(spark)
    assert register.newest(spark, root) is None
    register.publish(spark, root, "first", 18)
    register.publish(spark, root, "second", 20)
    # A record whose write stopped half way has no success marker.
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/00000003-stopped")
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(path)
    assert register.newest(spark, root) == "second" and register.newest(spark, root, 18) == "first"
    register.publish(spark, root, "third", 18)
    assert [r["bundle"] for r in register.published(spark, root)] == ["third", "second", "first"]


def test_forecast_pairs_terms(spark, small_dir):
    history = features_by_term(load_tables(spark, small_dir)).cache()
    rows = fc.forecast_rows(history, fc.SPLITS)
    by = {(r["student_id"], r["term_id"]): r for r in history.collect()}
    students = {s for s, _ in by}
    wanted = {(name, s) for name, (a, b) in fc.SPLITS.items() for s in students if (s, a) in by and (s, b) in by}
    found = rows.collect()
    assert len(found) == len(wanted) and {(r["split"], r["student_id"]) for r in found} == wanted
    for r in found:
        first, later = fc.SPLITS[r["split"]]
        assert r["dropout_label"] == by[r["student_id"], later]["dropout_label"]
        assert r["current_gpa"] == by[r["student_id"], first]["current_gpa"]


def test_backtest(spark, small_dir):
    t = load_tables(spark, small_dir)
    rows = {r["split"]: r for r in fc.backtest_dropout_forecast(spark, t, fresh(spark)).collect()}
    assert {s: (r["feature_term"], r["label_term"]) for s, r in rows.items()} == fc.SPLITS
    for r in rows.values():
        assert 0 < r["dropouts"] < r["students"] and all(0 <= r[c] <= 1 for c in ("precision", "recall", "auc"))
    assert rows["test"]["auc"] > 0.5
    nobody = t.with_frames(enrollments=t["enrollments"].where("false"))
    for r in fc.backtest_dropout_forecast(spark, nobody, fresh(spark)).collect():
        assert r["students"] == 0 and r["auc"] is None


def test_two_models_are_served(spark, small_dir):
    from retainer import jobs
    rows = jobs.serve_newest_model(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/students.parquet").count()
    assert {r["trained_term"] for r in rows} == {20}
    for r in rows:
        band = "High" if r["risk_score"] >= 0.35 else "Medium" if r["risk_score"] >= 0.30 else "Low"
        assert r["risk_category"] == band and 0 <= r["previous_score"] <= 1
    assert any(r["risk_score"] != r["previous_score"] for r in rows)
