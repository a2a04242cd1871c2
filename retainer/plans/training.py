"""Train, evaluate and explain the dropout classifiers; score students with the bundle.

Intermediate tables (labelled features with their split, the oversampled
train set) are written under the run folder and read back, which cuts the
lineage: a lost executor recomputes from those files, not from the raw
tables. Only models, scaler parameters and metric rows reach the driver.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.config import DEFAULT, FEATURE_COLUMNS, RetentionConfig
from retainer.functions import model_band
from retainer.learning import explain as ex
from retainer.learning import prepare as pr
from retainer.learning import register
from retainer.learning import train as tr
from retainer.operators import metrics as me
from retainer.plans.feature_table import features_with_label
from retainer.session import scratch_path
from retainer.sources.csv_tables import write_csv_table

col = F.col


def run_folder(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """A stable folder under the shared checkpoint root for one data set and seed."""
    tag = hashlib.sha1(f"{data_dir}|{seed}".encode()).hexdigest()[:12]
    return scratch_path(spark, "training", tag)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write to a fresh path and read back, cutting the lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_run(base: str) -> str:
    """A fresh folder for one run's own files; nothing earlier is ever replaced."""
    return f"{base}/runs/{uuid.uuid4().hex}"


@dataclass
class Trained:
    folder: str
    splits: DataFrame
    oversampled: DataFrame
    fill: dict
    means: list
    stds: list
    logistic: PipelineModel | None
    forest: PipelineModel | None


def labelled_splits(t, cfg: RetentionConfig = DEFAULT, seed: int = 42) -> DataFrame:
    """Features, dropout_label and split; the split is decided on (student_id, label) only."""
    features = features_with_label(t, cfg)
    split = pr.stratified_split(features.select("student_id", "dropout_label"), seed)
    return features.join(split.select("student_id", "split"), "student_id")


def train(spark: SparkSession, t, folder: str, cfg: RetentionConfig = DEFAULT,
          seed: int = 42, kinds: tuple[str, ...] = ("logistic", "forest")) -> Trained:
    features = _materialize(features_with_label(t, cfg), f"{folder}/features")
    splits = _materialize(pr.stratified_split(features, seed), f"{folder}/splits")
    fill, oversampled = tr.prepare(splits, seed=seed)
    oversampled = _materialize(oversampled, f"{folder}/oversampled")
    means, stds = pr.fit_scaler(oversampled)
    logistic, forest = tr.fit_models(spark, oversampled, means, stds, fill, kinds)
    return Trained(folder, splits, oversampled, fill, means, stds, logistic, forest)


def metric_rows(trained: Trained) -> DataFrame:
    """(model, split, metric, value) including split sizes as the ``rows`` metric."""
    m = tr.evaluate(trained.logistic, trained.forest, trained.splits)
    sizes = trained.splits.groupBy("split").agg(F.count(F.lit(1)).cast("double").alias("value"))
    rows = (sizes.select(F.explode(F.array(F.lit("logistic"), F.lit("forest"))).alias("model"),
                         "split", F.lit("rows").alias("metric"), "value"))
    return m.unionByName(rows)


def scaled_features(trained: Trained, features: DataFrame) -> DataFrame:
    """student_id and the model input ``z`` (array<double>) for each feature row."""
    fill = {c: F.lit(v) for c, v in trained.fill.items()}
    arr = features.select("student_id", pr.feature_array(fill=fill).alias("f"))
    return arr.select("student_id", pr.scale_column(trained.means, trained.stds, "f").alias("z"))


def train_dropout_model(spark: SparkSession, t, data_dir: str, cfg: RetentionConfig = DEFAULT,
                        seed: int = 42) -> DataFrame:
    """Full training run; writes the forest bundle and its feature importances, then publishes it."""
    return train_and_publish(spark, t, run_folder(spark, data_dir, seed), cfg, seed)[0]


def train_and_publish(spark: SparkSession, t, base: str, cfg: RetentionConfig = DEFAULT,
                      seed: int = 42) -> tuple[DataFrame, Trained]:
    folder = new_run(base)
    trained = train(spark, t, folder, cfg, seed)
    metrics = _materialize(metric_rows(trained), f"{folder}/metrics")
    rows = [r.asDict() for r in metrics.collect()]
    gap = tr.warn_on_overfit(rows)
    meta = {"seed": seed, "term": cfg.term, "as_of": cfg.as_of.isoformat(),
            "high_threshold": cfg.high_threshold, "medium_threshold": cfg.medium_threshold,
            "fill": trained.fill, "means": trained.means, "stds": trained.stds,
            "forest_auc_gap": gap, "metrics": rows}
    tr.save_bundle(spark, f"{folder}/bundle", trained.forest, meta)
    tr.save_bundle(spark, f"{folder}/logistic", trained.logistic, meta)
    forest_path = f"{folder}/bundle/model/stages/2_*"
    contributions = ex.tree_shap(spark, forest_path, scaled_features(trained, trained.splits))
    write_csv_table(me.feature_importance(contributions).coalesce(1),
                    f"{folder}/feature_importance")
    register.publish(spark, f"{base}/register", f"{folder}/bundle", cfg.term)
    return metrics, trained


def ensure_bundle(spark: SparkSession, t, data_dir: str, cfg: RetentionConfig = DEFAULT,
                  seed: int = 42) -> tuple[PipelineModel, dict, str]:
    """Load the newest bundle published for this data set and term, training one if there is none."""
    record = f"{run_folder(spark, data_dir, seed)}/register"
    path = register.newest(spark, record, cfg.term)
    if path is None:
        train_dropout_model(spark, t, data_dir, cfg, seed)
        path = register.newest(spark, record, cfg.term)
    model, meta = tr.load_bundle(spark, path)
    return model, meta, path


def score_students(model: PipelineModel, features: DataFrame,
                   cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Forest probability, model band and intervention flags for every feature row."""
    ordered = features.select("student_id", *FEATURE_COLUMNS)
    scored = tr.score(model, ordered)
    s = col("score")
    return scored.select(
        "student_id", s.alias("risk_score"),
        model_band(s, cfg.high_threshold, cfg.medium_threshold).alias("risk_category"),
        (s >= cfg.medium_threshold).alias("requires_intervention"),
        (s >= cfg.high_threshold).alias("immediate_action"))

