"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Every job reads the whole tables lazily and returns a DataFrame; callers
decide whether to collect, write or stream it. Policy parameters (term,
clock, thresholds) come from ``retainer.config.DEFAULT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.operators import alerts as al
from retainer.operators import cohorts as co
from retainer.operators import evaluation as ev
from retainer.operators import features as fx
from retainer.operators import interventions as iv
from retainer.operators import metrics as me
from retainer.operators import outcomes as oc
from retainer.operators import quality as qa
from retainer.operators import views as vw
from retainer.operators import warnings as wa
from retainer.plans import feature_table as ft
from retainer.sources.tables import load_tables

col = F.col


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


# --- features and rules ------------------------------------------------------------------------

def build_feature_table(spark, data_dir) -> DataFrame:
    return ft.build_feature_table(_t(spark, data_dir))


def demographic_features(spark, data_dir) -> DataFrame:
    return fx.demographic_features(_t(spark, data_dir))


def course_load_features(spark, data_dir) -> DataFrame:
    return fx.course_load_features(_t(spark, data_dir))


def grade_features(spark, data_dir) -> DataFrame:
    return fx.grade_features(_t(spark, data_dir))


def attendance_features(spark, data_dir) -> DataFrame:
    return fx.attendance_features(_t(spark, data_dir))


def login_features(spark, data_dir) -> DataFrame:
    return fx.login_features(_t(spark, data_dir))


def financial_features(spark, data_dir) -> DataFrame:
    return fx.financial_features(_t(spark, data_dir))


def wellness_features(spark, data_dir) -> DataFrame:
    return fx.wellness_features(_t(spark, data_dir))


def interaction_features(spark, data_dir) -> DataFrame:
    return ft.build_feature_table(_t(spark, data_dir)).select(
        "student_id", "academic_engagement_interaction", "financial_academic_interaction")


def rule_flags(spark, data_dir) -> DataFrame:
    from retainer.operators.rules import RULE_FLAGS
    return ft.build_feature_table(_t(spark, data_dir)).select("student_id", *RULE_FLAGS)


def composite_risk(spark, data_dir) -> DataFrame:
    return ft.build_feature_table(_t(spark, data_dir)).select(
        "student_id", "computed_academic_risk", "computed_engagement_risk",
        "computed_financial_risk", "computed_wellness_risk", "computed_overall_risk",
        "rule11_high_risk_score", "total_rules_triggered", "rule15_multi_factor")


def dropout_pathways(spark, data_dir) -> DataFrame:
    cols = [c for c in ft.FEATURE_COLUMNS if c.startswith("path") and c[4].isdigit()]
    return ft.build_feature_table(_t(spark, data_dir)).select(
        "student_id", *cols, "pathway_risk_score", "num_pathways_triggered")


def dropout_label(spark, data_dir) -> DataFrame:
    return ft.dropout_label(_t(spark, data_dir))


def label_balance(spark, data_dir) -> DataFrame:
    return me.label_balance(ft.dropout_label(_t(spark, data_dir)))


def student_gpa(spark, data_dir) -> DataFrame:
    return fx.student_gpa(_t(spark, data_dir)).select("student_id", "gpa")


def intervention_recommendations(spark, data_dir) -> DataFrame:
    return al.recommendations(ft.build_feature_table(_t(spark, data_dir)))


# --- scores of the rule-based composite ----------------------------------------------------------

def composite_scored(t) -> DataFrame:
    """(student_id, score, label): the composite risk against the dropout label."""
    return ft.features_with_label(t).select(
        "student_id", col("computed_overall_risk").alias("score"),
        col("dropout_label").alias("label"), "pathway_risk_score")


def threshold_metrics(spark, data_dir) -> DataFrame:
    return me.threshold_metrics(composite_scored(_t(spark, data_dir)))


def classification_report(spark, data_dir) -> DataFrame:
    return me.classification_report(composite_scored(_t(spark, data_dir)))


def roc_curve(spark, data_dir) -> DataFrame:
    return me.roc_curve(composite_scored(_t(spark, data_dir)))


def roc_auc(spark, data_dir) -> DataFrame:
    return me.roc_auc(composite_scored(_t(spark, data_dir)))


def compare_risk_models(spark, data_dir) -> DataFrame:
    s = composite_scored(_t(spark, data_dir))
    long = s.select(F.explode(F.array(
        F.struct(F.lit("composite").alias("model"), col("score").alias("score")),
        F.struct(F.lit("pathway").alias("model"), col("pathway_risk_score").alias("score"))))
        .alias("m"), "label").select("m.model", "m.score", "label")
    return me.compare_models(long)


def prediction_summary(spark, data_dir) -> DataFrame:
    return me.prediction_summary(composite_scored(_t(spark, data_dir)))


def feature_importance(spark, data_dir) -> DataFrame:
    f = ft.build_feature_table(_t(spark, data_dir))
    weights = {"computed_academic_risk": 0.4, "computed_engagement_risk": 0.3,
               "computed_financial_risk": 0.2, "computed_wellness_risk": 0.1}
    contributions = f.select("student_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), (F.lit(w) * col(name)).alias("contribution"))
        for name, w in weights.items()])).alias("c")).select(
        "student_id", "c.feature", "c.contribution")
    return me.feature_importance(contributions)


def rule_based_risk_alerts(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return al.rule_based_risk_alerts(t, ft.build_feature_table(t))


def top_risk_students(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return al.top_risk_students(t, ft.build_feature_table(t))


# --- warnings --------------------------------------------------------------------------------

def warning_profiles(spark, data_dir) -> DataFrame:
    return wa.warning_profiles(_t(spark, data_dir))


def student_warnings(spark, data_dir) -> DataFrame:
    return wa.student_warnings(wa.warning_profiles(_t(spark, data_dir)))


def warning_summary(spark, data_dir) -> DataFrame:
    p = wa.warning_profiles(_t(spark, data_dir))
    return wa.warning_summary(p, wa.student_warnings(p))


def profile_risk_score(spark, data_dir) -> DataFrame:
    return wa.profile_risk_score(wa.warning_profiles(_t(spark, data_dir)))


def risk_band_assignment(spark, data_dir) -> DataFrame:
    return wa.risk_band_assignment(_t(spark, data_dir))


# --- views and lookups -------------------------------------------------------------------------

def active_student_roster(spark, data_dir) -> DataFrame:
    return vw.active_student_roster(_t(spark, data_dir))


def crisis_student_records(spark, data_dir) -> DataFrame:
    return vw.crisis_student_records(_t(spark, data_dir))


def current_term(spark, data_dir) -> DataFrame:
    return vw.current_term(_t(spark, data_dir))


def current_risk_scores(spark, data_dir) -> DataFrame:
    return vw.current_risk_scores(_t(spark, data_dir))


def latest_risk_score(spark, data_dir) -> DataFrame:
    return vw.latest_risk_score(_t(spark, data_dir)).select(
        "risk_score_id", "student_id", "term_id", "score_calculation_date",
        "overall_risk_score", "risk_category", "model_version")


def risk_score_history(spark, data_dir) -> DataFrame:
    return vw.risk_score_history(_t(spark, data_dir))


def enrollment_details(spark, data_dir) -> DataFrame:
    return vw.enrollment_details(_t(spark, data_dir))


def grade_details(spark, data_dir) -> DataFrame:
    return vw.grade_details(_t(spark, data_dir))


def attendance_details(spark, data_dir) -> DataFrame:
    return vw.attendance_details(_t(spark, data_dir))


def student_profile_bundle(spark, data_dir) -> DataFrame:
    return vw.student_profile_bundle(_t(spark, data_dir))


def intervention_details(spark, data_dir) -> DataFrame:
    return vw.intervention_details(_t(spark, data_dir), spark)


def intervention_list(spark, data_dir) -> DataFrame:
    return vw.intervention_list(_t(spark, data_dir), advisor_id=501, status="Scheduled")


def user_directory(spark, data_dir) -> DataFrame:
    return vw.user_directory(_t(spark, data_dir))


def match_student_accounts(spark, data_dir) -> DataFrame:
    return vw.match_student_accounts(_t(spark, data_dir))


# --- interventions -----------------------------------------------------------------------------

def pending_interventions(spark, data_dir) -> DataFrame:
    return iv.pending_interventions(_t(spark, data_dir))


def overdue_interventions(spark, data_dir) -> DataFrame:
    return iv.overdue_interventions(_t(spark, data_dir))


def follow_ups_due(spark, data_dir) -> DataFrame:
    return iv.follow_ups_due(_t(spark, data_dir))


def intervention_statistics(spark, data_dir) -> DataFrame:
    return iv.intervention_statistics(_t(spark, data_dir))


def interventions_by_type(spark, data_dir) -> DataFrame:
    return iv.interventions_by_type(_t(spark, data_dir), spark)


def interventions_by_priority(spark, data_dir) -> DataFrame:
    return iv.interventions_by_priority(_t(spark, data_dir))


def monthly_intervention_trends(spark, data_dir) -> DataFrame:
    return iv.monthly_intervention_trends(_t(spark, data_dir))


def unattended_high_risk_students(spark, data_dir) -> DataFrame:
    return iv.unattended_high_risk_students(_t(spark, data_dir))


def advisor_caseload(spark, data_dir) -> DataFrame:
    return iv.advisor_caseload(_t(spark, data_dir))


# --- cohorts -----------------------------------------------------------------------------------

def risk_distribution(spark, data_dir) -> DataFrame:
    return co.risk_distribution(spark, _t(spark, data_dir))


def risk_by_classification(spark, data_dir) -> DataFrame:
    return co.risk_by_classification(_t(spark, data_dir))


def equity_gaps(spark, data_dir) -> DataFrame:
    return co.equity_gaps(_t(spark, data_dir))


def gpa_histogram(spark, data_dir) -> DataFrame:
    return co.gpa_histogram(spark, _t(spark, data_dir))


def risk_score_statistics(spark, data_dir) -> DataFrame:
    return co.risk_score_statistics(_t(spark, data_dir))


def cohort_kpis(spark, data_dir) -> DataFrame:
    return co.cohort_kpis(_t(spark, data_dir))


def student_summary(spark, data_dir) -> DataFrame:
    return co.student_summary(_t(spark, data_dir))


def student_directory(spark, data_dir) -> DataFrame:
    return co.student_directory(_t(spark, data_dir))


def degree_progress(spark, data_dir) -> DataFrame:
    return co.degree_progress(_t(spark, data_dir))


def student_transcript(spark, data_dir) -> DataFrame:
    return co.student_transcript(_t(spark, data_dir))


def fall_to_fall_retention(spark, data_dir) -> DataFrame:
    return co.fall_to_fall_retention(_t(spark, data_dir))


def approx_daily_active_students(spark, data_dir) -> DataFrame:
    return co.approx_daily_active_students(_t(spark, data_dir))


def approx_risk_score_quantiles(spark, data_dir) -> DataFrame:
    return co.approx_risk_score_quantiles(spark, _t(spark, data_dir))


def role_scoped_view(spark, data_dir) -> DataFrame:
    return co.role_scoped_view(_t(spark, data_dir), role="advisor")


# --- quality -----------------------------------------------------------------------------------

def table_quality_report(spark, data_dir) -> DataFrame:
    return qa.table_quality_report(_t(spark, data_dir))


def table_row_counts(spark, data_dir) -> DataFrame:
    return qa.table_row_counts(spark, _t(spark, data_dir))


def constraint_violations(spark, data_dir) -> DataFrame:
    return qa.constraint_violations(_t(spark, data_dir))


def orphan_references(spark, data_dir) -> DataFrame:
    return qa.orphan_references(spark, _t(spark, data_dir))


def drop_exact_duplicates(spark, data_dir) -> DataFrame:
    return qa.drop_exact_duplicates(_t(spark, data_dir)["logins"])


def insert_if_absent_load(spark, data_dir) -> DataFrame:
    """Reload all enrollments into a table that already holds the earlier terms."""
    rows = qa.with_file_order(_t(spark, data_dir)["enrollments"])
    keys = [("enrollment_id",), ("student_id", "course_id", "term_id")]
    empty = rows.limit(0)
    target = qa.insert_if_absent(empty, rows.where(col("term_id") < 20), keys, "_file_order")
    loaded = qa.insert_if_absent(target, rows, keys, "_file_order")
    return loaded.drop("_file_order")


def parameterised_sql(spark, data_dir) -> DataFrame:
    """Example ad hoc query: enrollments of one status per term, with a bound parameter."""
    query = ("SELECT e.term_id, count(*) AS enrollments, count(DISTINCT e.student_id) AS students "
             "FROM enrollments e WHERE e.status = :status GROUP BY e.term_id")
    return qa.run_sql(spark, _t(spark, data_dir), query, {"status": "Active"})



# --- model training, scoring and explanation ---------------------------------------------------

def _folder(spark, data_dir):
    from retainer.plans.training import run_folder
    return run_folder(spark, data_dir)


def stratified_split(spark, data_dir) -> DataFrame:
    from retainer.plans.training import labelled_splits
    return labelled_splits(_t(spark, data_dir)).select("student_id", "dropout_label", "split")


def class_weights(spark, data_dir) -> DataFrame:
    from retainer.learning.prepare import class_weights as weights
    from retainer.plans.training import labelled_splits
    return weights(labelled_splits(_t(spark, data_dir)).where(col("split") == "train"))


def smote_oversample(spark, data_dir) -> DataFrame:
    from retainer.learning.train import prepare
    from retainer.plans.training import labelled_splits
    _, oversampled = prepare(labelled_splits(_t(spark, data_dir)))
    return oversampled


def standardize_features(spark, data_dir) -> DataFrame:
    from retainer.learning.prepare import fit_scaler
    from retainer.learning.train import prepare
    from retainer.plans.training import Trained, labelled_splits, scaled_features
    t = _t(spark, data_dir)
    splits = labelled_splits(t)
    fill, oversampled = prepare(splits)
    means, stds = fit_scaler(oversampled)
    fake = Trained("", splits, oversampled, fill, means, stds, None, None)
    names = F.array(*[F.lit(c) for c in ft.FEATURE_COLUMNS])
    z = scaled_features(fake, ft.build_feature_table(t))
    return z.select("student_id", F.posexplode("z").alias("i", "value")).select(
        "student_id", names[col("i")].alias("feature"), "value")


def _trained(spark, data_dir, kind: str):
    from retainer.plans.training import new_run, train
    return train(spark, _t(spark, data_dir), new_run(_folder(spark, data_dir)), kinds=(kind,))


def train_logistic_baseline(spark, data_dir) -> DataFrame:
    from retainer.learning.train import LABEL, score, split_metrics
    tr_ = _trained(spark, data_dir, "logistic")
    s = score(tr_.logistic, tr_.splits, ("student_id", LABEL, "split"))
    return split_metrics("logistic", s.where(col("split") == "train"), "train", 0.5,
                         ("accuracy",)).unionByName(
        split_metrics("logistic", s.where(col("split") == "validation"), "validation", 0.5))


def train_random_forest(spark, data_dir) -> DataFrame:
    from retainer.learning.train import LABEL, score, split_metrics, warn_on_overfit
    tr_ = _trained(spark, data_dir, "forest")
    s = score(tr_.forest, tr_.splits, ("student_id", LABEL, "split"))
    out = split_metrics("forest", s.where(col("split") == "train"), "train", 0.5).unionByName(
        split_metrics("forest", s.where(col("split") == "validation"), "validation", 0.5))
    warn_on_overfit([r.asDict() for r in out.collect()])
    return out


def train_dropout_model(spark, data_dir) -> DataFrame:
    from retainer.plans.training import train_dropout_model as run
    return run(spark, _t(spark, data_dir), data_dir)


def _explained(spark, data_dir):
    """The tables, the folder of the newest forest and a function giving its inputs."""
    from retainer.plans.training import Trained, ensure_bundle, scaled_features
    t = _t(spark, data_dir)
    model, meta, path = ensure_bundle(spark, t, data_dir)
    trained = Trained("", None, None, meta["fill"], meta["means"], meta["stds"], None, model)
    return t, f"{path}/model/stages/2_*", lambda features: scaled_features(trained, features)


def tree_shap_contributions(spark, data_dir) -> DataFrame:
    from retainer.learning.explain import tree_shap
    t, forest, scaled = _explained(spark, data_dir)
    return tree_shap(spark, forest, scaled(ft.build_feature_table(t)))


def forest_feature_importance(spark, data_dir) -> DataFrame:
    """All features by mean absolute contribution, also written as the model's importance file."""
    import uuid

    from retainer.sources.csv_tables import write_csv_table
    ranked = me.feature_importance(tree_shap_contributions(spark, data_dir), len(ft.FEATURE_COLUMNS))
    path = f"{_folder(spark, data_dir)}/importance/{uuid.uuid4().hex}"
    ranked.write.parquet(f"{path}/table")  # one row per feature
    ranked = spark.read.parquet(f"{path}/table")
    write_csv_table(ranked.coalesce(1), f"{path}/file")
    return ranked


def sampled_shap_contributions(spark, data_dir) -> DataFrame:
    import numpy as np

    from retainer.learning import explain as ex
    from retainer.plans.training import labelled_splits
    t, forest, scaled = _explained(spark, data_dir)
    background = ex.sample_background(labelled_splits(t).where(col("split") == "train"))
    rows = np.array([r["z"] for r in scaled(background).collect()])  # a hundred rows
    model = ex.Forest(ex.read_trees(spark, forest))
    return ex.sampled_shap(model, scaled(ft.build_feature_table(t)), rows)


def model_bundle_roundtrip(spark, data_dir) -> DataFrame:
    """Scores of the model in memory and of the same model saved and loaded again."""
    from retainer.learning.train import load_bundle, save_bundle, score
    from retainer.plans.training import ensure_bundle, new_run, run_folder
    t = _t(spark, data_dir)
    model, meta, _ = ensure_bundle(spark, t, data_dir)
    path = f"{new_run(run_folder(spark, data_dir))}/copy"
    save_bundle(spark, path, model, meta)
    features = ft.build_feature_table(t)
    before = score(model, features).withColumnRenamed("score", "score_before")
    reloaded, meta2 = load_bundle(spark, path)
    if meta2["feature_names"] != list(ft.FEATURE_COLUMNS):
        raise ValueError("reloaded feature order differs from the saved one")
    after = score(reloaded, features).withColumnRenamed("score", "score_after")
    return before.join(after, "student_id")


def weekly_risk_scoring(spark, data_dir) -> DataFrame:
    from retainer.plans.scoring import weekly_risk_scoring as run
    return run(spark, data_dir)


def high_risk_alerts(spark, data_dir) -> DataFrame:
    from retainer.plans.scoring import weekly_alerts
    return weekly_alerts(spark, data_dir)


# --- outcomes and worklists ----------------------------------------------------------------------

def intervention_impact(spark, data_dir) -> DataFrame:
    return oc.intervention_impact(_t(spark, data_dir))


def student_risk_history_changes(spark, data_dir) -> DataFrame:
    return oc.risk_history_changes(_t(spark, data_dir))


def advisor_worklists(spark, data_dir) -> DataFrame:
    return oc.advisor_worklists(_t(spark, data_dir))


def advisor_intervention_report(spark, data_dir) -> DataFrame:
    return oc.advisor_intervention_report(_t(spark, data_dir))


def course_outcomes(spark, data_dir) -> DataFrame:
    return oc.course_outcomes(_t(spark, data_dir))


def score_outcome_review(spark, data_dir) -> DataFrame:
    return ev.score_outcome_review(_t(spark, data_dir))


def intervention_retention_effect(spark, data_dir) -> DataFrame:
    return ev.intervention_retention_effect(_t(spark, data_dir))


def weekly_engagement(spark, data_dir) -> DataFrame:
    return ev.weekly_engagement(_t(spark, data_dir))


def _upkeep_root(spark, data_dir, name: str) -> str:
    import hashlib

    from retainer.session import scratch_path
    return scratch_path(spark, name, hashlib.sha1(data_dir.encode()).hexdigest()[:12])


def merge_duplicate_students(spark, data_dir) -> DataFrame:
    """Students merged into an earlier record; the tables without them are written as snapshots."""
    from retainer.plans import upkeep
    return upkeep.merge_duplicate_students(_t(spark, data_dir), _upkeep_root(spark, data_dir, "merged_students"))[0]


def assign_advisors(spark, data_dir) -> DataFrame:
    """Students who get an advisor; the students table with them is written as a snapshot."""
    from retainer.plans import upkeep
    return upkeep.assign_advisors(_t(spark, data_dir), _upkeep_root(spark, data_dir, "assigned_advisors"))[0]


def plan_outreach_meetings(spark, data_dir) -> DataFrame:
    """First meetings; interventions, notifications and audit rows for them are written as snapshots."""
    from retainer.plans import upkeep
    return upkeep.plan_outreach_meetings(_t(spark, data_dir), _upkeep_root(spark, data_dir, "outreach_meetings"))[0]


def intervention_catalog(spark, data_dir) -> DataFrame:
    return vw.intervention_catalog(_t(spark, data_dir))


def filtered_student_roster(spark, data_dir) -> DataFrame:
    """Active first-generation freshmen."""
    return vw.active_student_roster(_t(spark, data_dir), classification="Freshman", first_generation_student=True)


def apply_intervention_feed(spark, data_dir) -> DataFrame:
    """The interventions after the day's changes; also stores rejected changes, audit rows and notices."""
    import hashlib

    from retainer.config import DEFAULT
    from retainer.plans.day_feed import run_feed
    from retainer.session import scratch_path
    t = _t(spark, data_dir)
    root = scratch_path(spark, "intervention_feed", hashlib.sha1(data_dir.encode()).hexdigest()[:12])
    paths = run_feed(t, t["intervention_changes"], root, DEFAULT.as_of_date.isoformat())
    return spark.read.schema(t["interventions"].schema).parquet(paths["interventions"]).select(
        "intervention_id", "student_id", "advisor_id", "intervention_type_id", "title", "priority", "status", "method",
        "scheduled_date", "completed_date", "success_rating", "follow_up_required", "follow_up_date", "updated_at")


# --- terms compared ------------------------------------------------------------------------------

def risk_trend_backfill(spark, data_dir) -> DataFrame:
    """Composite risk of every student in every term, as known when the term ended."""
    from retainer.plans.term_history import risk_trend
    return risk_trend(_t(spark, data_dir))


def backtest_dropout_forecast(spark, data_dir) -> DataFrame:
    """How well one term's data forecasts dropout in a later term."""
    from retainer.plans.forecast import backtest_dropout_forecast as backtest
    return backtest(spark, _t(spark, data_dir), f"{_folder(spark, data_dir)}/backtest")


def serve_newest_model(spark, data_dir) -> DataFrame:
    """Retrain on two terms and score every student with the newest finished model."""
    import uuid

    from retainer.plans.forecast import retrain_and_serve
    base = f"{_folder(spark, data_dir)}/served/{uuid.uuid4().hex}"
    return retrain_and_serve(spark, _t(spark, data_dir), base, load_tables(spark, data_dir, keep_repeats=True))


# --- table changes, notifications and outbox ----------------------------------------------------

def _composite_batch(t):
    from retainer.operators.changes import score_batch
    f = ft.build_feature_table(t)
    return score_batch(f.select(
        "student_id", col("computed_overall_risk").alias("overall"),
        col("computed_academic_risk").alias("academic"),
        col("computed_engagement_risk").alias("engagement"),
        col("computed_financial_risk").alias("financial"),
        col("computed_wellness_risk").alias("wellness")))


def record_risk_scores(spark, data_dir) -> DataFrame:
    """The score history with this term's composite scores, written as a new snapshot."""
    import hashlib

    from retainer.config import DEFAULT
    from retainer.operators.changes import record_risk_scores as record
    from retainer.operators.changes import write_snapshot
    from retainer.session import scratch_path
    t = _t(spark, data_dir)
    history = record(t["risk_scores"], _composite_batch(t))
    root = scratch_path(spark, "risk_scores", hashlib.sha1(data_dir.encode()).hexdigest()[:12])
    path = write_snapshot(history, root, DEFAULT.as_of_date.isoformat())
    return spark.read.schema(history.schema).parquet(path)


def audit_records(spark, data_dir) -> DataFrame:
    from retainer.config import DEFAULT
    from retainer.operators.changes import audit_records as audit
    from retainer.operators.changes import record_risk_scores as record
    t = _t(spark, data_dir)
    after = record(t["risk_scores"], _composite_batch(t))
    before = t["risk_scores"].select(*after.columns)
    return audit(before, after, "risk_score_id", "risk_scores", DEFAULT.as_of)


def warnings_to_interventions(spark, data_dir) -> DataFrame:
    from retainer.config import DEFAULT
    from retainer.operators.changes import warnings_to_interventions as store
    t = _t(spark, data_dir)
    return store(t, wa.student_warnings(wa.warning_profiles(t)), DEFAULT.as_of)


def validate_student_emails(spark, data_dir) -> DataFrame:
    from retainer.operators.changes import validate_registrations
    t = _t(spark, data_dir)
    students = qa.with_file_order(t["students"])
    return validate_registrations(students, t["advisors"], "_file_order")


def provision_accounts(spark, data_dir) -> DataFrame:
    from retainer.operators.changes import provision_accounts as provision
    t = _t(spark, data_dir)
    return provision(t["students"], t["advisors"])


def intervention_notifications(spark, data_dir) -> DataFrame:
    from retainer.operators.outbox import intervention_notifications as notify
    return notify(_t(spark, data_dir))


def unread_notifications(spark, data_dir) -> DataFrame:
    from retainer.operators.outbox import intervention_notifications as notify
    from retainer.operators.outbox import unread_notifications as unread
    return unread(notify(_t(spark, data_dir)))


def build_alert_outbox(spark, data_dir) -> DataFrame:
    from retainer.operators.outbox import build_alert_outbox as build
    t = _t(spark, data_dir)
    f = ft.build_feature_table(t)
    return build(t, al.composite_alerts(t, f), f)


def next_outbox_batch(spark, data_dir) -> DataFrame:
    from retainer.operators.outbox import next_outbox_batch as nxt
    return nxt(build_alert_outbox(spark, data_dir))


def advisor_weekly_digest(spark, data_dir) -> DataFrame:
    import datetime as dt

    from retainer.config import DEFAULT
    from retainer.operators.outbox import advisor_weekly_digest as digest
    t = _t(spark, data_dir)
    alerts = al.composite_alerts(t, ft.build_feature_table(t))
    end = DEFAULT.as_of
    return digest(t, iv.overdue_interventions(t), alerts, end - dt.timedelta(days=7), end)


def warning_digest(spark, data_dir) -> DataFrame:
    from retainer.operators.outbox import warning_digest as digest
    t = _t(spark, data_dir)
    p = wa.warning_profiles(t)
    return digest(t, p, wa.student_warnings(p))


# --- streams -------------------------------------------------------------------------------------

# Layout version of the stream state and tables; a new layout starts fresh folders.
STREAM_LAYOUT = "v4"
# Most files that one micro-batch takes.
FILES_PER_BATCH = 1000


def _streams(spark, data_dir, name, *sources):
    """The source tables as streams, and folders for their results and state.

    A later run goes on from that state and reads only files added since.
    """
    import hashlib

    from retainer.session import scratch_path
    from retainer.sources.tables import table_path
    from retainer.streaming import feeds as fd
    tables = [_t(spark, data_dir)[source] for source in sources]
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    root = fd.state_folder(tables, scratch_path(spark, "streams", STREAM_LAYOUT, tag, name))
    streams = [fd.table_feed(spark, table_path(data_dir, source, "parquet"), table.schema, FILES_PER_BATCH)
               for source, table in zip(sources, tables, strict=True)]
    return *streams, f"{root}/table", f"{root}/checkpoint"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_login_activity(spark, data_dir) -> DataFrame:
    from retainer.streaming import feeds as fd
    stream, table, ckpt = _streams(spark, data_dir, "login_activity", "logins")
    _drain(fd.run(fd.login_activity(stream), table, ckpt))
    return fd.read_keyed_table(spark, table, fd.LOGIN_KEYS).select(
        "student_id", "activity_date", "sessions", "minutes", "first_login", "last_login")


def stream_failing_grade_watch(spark, data_dir) -> DataFrame:
    from retainer.streaming import feeds as fd
    t = _t(spark, data_dir)
    stream, table, ckpt = _streams(spark, data_dir, "failing_grades", "grades")
    _drain(fd.run(fd.failing_by_enrollment(stream, t["enrollments"]), table, ckpt))
    return fd.failing_grade_summary(fd.read_keyed_table(spark, table, fd.GRADE_KEYS))


def stream_latest_risk_scores(spark, data_dir) -> DataFrame:
    from retainer.streaming import feeds as fd
    stream, table, ckpt = _streams(spark, data_dir, "latest_scores", "risk_scores")
    _drain(fd.run(fd.newest_current_scores(stream), table, ckpt))
    return fd.read_keyed_table(spark, table, fd.SCORE_KEYS).select(
        "student_id", "risk_score_id", "term_id", "score_calculation_date", "overall_risk_score",
        "risk_category")


def stream_early_warning(spark, data_dir) -> DataFrame:
    """Academic and engagement risk per student, kept up to date from three feeds."""
    from retainer.streaming import feeds as fd
    t = _t(spark, data_dir)
    *feeds, table, ckpt = _streams(spark, data_dir, "early_warning", "grades", "attendance", "logins")
    _drain(fd.run(fd.warning_signals(*feeds, t["enrollments"]), table, ckpt))
    return fd.early_warnings(t["students"], fd.read_keyed_table(spark, table, fd.SIGNAL_KEYS))


# --- whole-system runs ---------------------------------------------------------------------------

def migrate_source_tables(spark, data_dir) -> DataFrame:
    """Migrate into a fresh destination under the shared folder and report per table."""
    import uuid

    from retainer.plans.migration import migrate_tables
    from retainer.session import scratch_path
    dest = scratch_path(spark, "migrations", uuid.uuid4().hex)
    return migrate_tables(spark, _t(spark, data_dir), dest)


def build_web_sample(spark, data_dir) -> DataFrame:
    import hashlib
    import uuid

    from retainer.plans.web_sample import referential_subset, stratified_sample, write_sample
    from retainer.session import scratch_path
    t = _t(spark, data_dir)
    sample = stratified_sample(t)
    folder = scratch_path(spark, "web_sample", hashlib.sha1(data_dir.encode()).hexdigest()[:12],
                          uuid.uuid4().hex)
    sample.write.parquet(f"{folder}/_sample")
    sample = spark.read.parquet(f"{folder}/_sample")
    write_sample(referential_subset(t, sample), folder)
    return sample


def student_warning_sweep(spark, data_dir) -> DataFrame:
    """Raise warnings, store them as Pending interventions and queue the notices."""
    import hashlib
    import uuid

    from retainer.config import DEFAULT
    from retainer.operators.changes import warnings_to_interventions as store
    from retainer.operators.changes import write_snapshot
    from retainer.operators.outbox import warning_digest as digest
    from retainer.session import scratch_path
    t = _t(spark, data_dir)
    base = scratch_path(spark, "warning_sweep", hashlib.sha1(data_dir.encode()).hexdigest()[:12])
    folder = f"{base}/runs/{uuid.uuid4().hex}"
    profiles = wa.warning_profiles(t)
    warnings = wa.student_warnings(profiles)
    warnings.write.parquet(f"{folder}/warnings")
    warnings = spark.read.parquet(f"{folder}/warnings")
    batch = DEFAULT.as_of_date.isoformat()
    write_snapshot(store(t, warnings, DEFAULT.as_of), f"{base}/interventions", batch)
    write_snapshot(digest(t, profiles, warnings), f"{base}/notices", batch)
    return warnings
