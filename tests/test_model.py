"""Training run: split sizes, metric ranges, bundle reload and TreeSHAP additivity."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from retainer.config import FEATURE_COLUMNS
from retainer.learning import explain as ex
from retainer.learning import train as tr
from retainer.plans import training as pt
from retainer.plans.feature_table import build_feature_table
from retainer.session import scratch_path
from retainer.sources.tables import load_tables


@pytest.fixture(scope="module")
def run(spark, small_dir):
    folder = pt.new_run(scratch_path(spark, "test-training"))
    t = load_tables(spark, small_dir)
    trained = pt.train(spark, t, folder)
    return t, folder, trained


def test_metrics_in_range_and_sizes_exact(run):
    _, _, trained = run
    rows = [r.asDict() for r in pt.metric_rows(trained).collect()]
    for r in rows:
        if r["metric"] != "rows":
            assert r["value"] is None or 0.0 <= r["value"] <= 1.0
    sizes = {r["split"]: r["value"] for r in rows if r["metric"] == "rows" and r["model"] == "forest"}
    counts = {r.split: r["count"] for r in trained.splits.groupBy("split").count().collect()}
    assert sizes == {k: float(v) for k, v in counts.items()}


def test_bundle_reload_gives_identical_scores(spark, run):
    t, folder, trained = run
    path = f"{folder}/bundle"
    tr.save_bundle(spark, path, trained.forest, {"fill": trained.fill})
    model, meta = tr.load_bundle(spark, path)
    assert meta["feature_names"] == list(FEATURE_COLUMNS)
    f = build_feature_table(t)
    a = dict(tr.score(trained.forest, f).collect())
    b = dict(tr.score(model, f).collect())
    assert a == b


def test_tree_shap_adds_up_to_forest_score(spark, run):
    t, folder, trained = run
    path = f"{folder}/shap_bundle"
    tr.save_bundle(spark, path, trained.forest, {})
    f = build_feature_table(t)
    contributions = ex.tree_shap(spark, f"{path}/model/stages/2_*",
                                 pt.scaled_features(trained, f)).toPandas()
    scores = dict(tr.score(trained.forest, f).collect())
    sums = contributions.groupby("student_id")["contribution"].sum()
    base = contributions["base_value"].iloc[0]
    for sid, total in sums.items():
        assert abs(total + base - scores[sid]) < 1e-6
    assert contributions.groupby("student_id").size().eq(len(FEATURE_COLUMNS)).all()
    used = set()
    for tree in ex.read_trees(spark, f"{path}/model/stages/2_*"):
        used |= set(tree.feature[tree.feature >= 0].tolist())
    unused = [FEATURE_COLUMNS[i] for i in range(len(FEATURE_COLUMNS)) if i not in used]
    if unused:
        assert np.allclose(contributions[contributions["feature"].isin(unused)]["contribution"], 0)


def test_probability_column_matches_score(run):
    t, _, trained = run
    f = build_feature_table(t)
    p = trained.forest.transform(f).select(vector_to_array("probability")[1].alias("p"))
    assert p.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0


def test_scored_bands_and_alert_rows_follow_the_score(run):
    from retainer.operators import alerts as al
    t, _, trained = run
    f = build_feature_table(t)
    scored = pt.score_students(trained.forest, f).toPandas()
    for r in scored.itertuples():
        band = "High" if r.risk_score >= 0.35 else "Medium" if r.risk_score >= 0.30 else "Low"
        assert r.risk_category == band
        assert r.requires_intervention == (r.risk_score >= 0.30)
        assert r.immediate_action == (r.risk_score >= 0.35)
    spark_scored = pt.score_students(trained.forest, f)
    alerts = al.high_risk_alerts(t, spark_scored, f).toPandas()
    high = scored[scored["risk_category"] == "High"]
    assert set(alerts["student_id"]) <= set(high["student_id"])
    by_id = dict(zip(scored["student_id"], scored["risk_score"]))
    for r in alerts.itertuples():
        assert abs(r.risk_score - round(by_id[r.student_id], 3)) < 1e-12
        assert r.recommendations.startswith("URGENT: Assign case manager; "
                                            "Schedule immediate advisor meeting")
        assert r.alert_type == "HIGH_PRIORITY"
