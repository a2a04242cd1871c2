"""Dropout classifiers: preparation, fitting, evaluation and the saved model bundle.

The bundle is a Spark ``PipelineModel`` (feature imputation and z-scoring as
a SQL stage, vector assembly, the classifier) saved next to a JSON metadata
file with the feature order, scaler parameters and metrics. Reloading it
gives identical scores.
"""

from __future__ import annotations

import json
import warnings

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.config import FEATURE_COLUMNS
from retainer.learning import prepare as pr
from retainer.operators import metrics as me

col = F.col
LABEL = pr.LABEL
FOREST_PARAMS = dict(numTrees=150, maxDepth=6, minInstancesPerNode=15,
                     featureSubsetStrategy="sqrt", seed=42)


def scaler_stage(means: list, stds: list, fill: dict[str, float]) -> SQLTransformer:
    """Impute NULL high-school GPA with the train mean, then z-score every feature."""
    parts = []
    for i, c in enumerate(FEATURE_COLUMNS):
        v = f"CAST({c} AS DOUBLE)"
        if c in fill:
            v = f"coalesce({v}, CAST({fill[c]!r} AS DOUBLE))"
        parts.append(f"({v} - CAST({means[i]!r} AS DOUBLE)) / CAST({stds[i]!r} AS DOUBLE) AS z_{c}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"z_{c}" for c in FEATURE_COLUMNS], outputCol="features")


def positive_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score", vector_to_array(col("probability"))[1])


def _fit_frame(oversampled: DataFrame, means, stds) -> DataFrame:
    """Scaled oversampled rows as (label, features vector) for the learners."""
    z = oversampled.select(col(LABEL).cast("double").alias("label"),
                           pr.scale_column(means, stds).alias("z"))
    return z.select("label", *[col("z")[i].alias(f"z_{c}") for i, c in
                               enumerate(FEATURE_COLUMNS)])


def prepare(splits: DataFrame, seed: int = 42, k: int = 5):
    """Train-mean fills and the oversampled train set (features as array<double>)."""
    train = splits.where(col("split") == "train")
    fill = pr.train_means(train)
    fill_cols = {c: F.lit(v) for c, v in fill.items()}
    train_arr = train.select("student_id", LABEL,
                             pr.feature_array(fill=fill_cols).alias("features"))
    return fill, pr.smote(train_arr, seed=seed, k=k)


def fit_models(spark: SparkSession, oversampled: DataFrame, means, stds, fill,
               kinds: tuple[str, ...] = ("logistic", "forest")) -> list[PipelineModel | None]:
    """The logistic model and the forest; None for one that ``kinds`` doesn't name."""
    fit = _fit_frame(oversampled, means, stds).persist()
    n = fit.count()
    vec = assembler().transform(fit)
    learners = {
        "logistic": LogisticRegression(maxIter=1000, regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                                       standardization=False, labelCol="label", featuresCol="features"),
        "forest": RandomForestClassifier(labelCol="label", featuresCol="features", **FOREST_PARAMS)}
    stage = scaler_stage(means, stds, fill)
    models = [PipelineModel(stages=[stage, assembler(), learner.fit(vec)]) if kind in kinds else None
              for kind, learner in learners.items()]
    fit.unpersist()
    return models


def score(model: PipelineModel, df: DataFrame, keep=("student_id",)) -> DataFrame:
    out = positive_score(model.transform(df))
    return out.select(*keep, "score")


def split_metrics(model_name: str, scored: DataFrame, split: str, threshold: float,
                  metrics=("accuracy", "precision", "recall", "f1", "auc")) -> DataFrame:
    """Long rows (model, split, metric, value) for one split's scores."""
    s = scored.select("score", col(LABEL).alias("label"))
    m = me.threshold_metrics(s, threshold=threshold)
    auc = me.roc_auc(s).scalar()
    wide = m.select(*[c for c in ("accuracy", "precision", "recall", "f1") if c in metrics],
                    *([auc.alias("auc")] if "auc" in metrics else []))
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), col(c).cast("double")
                                         .alias("value")) for c in wide.columns]))
    return wide.select(F.lit(model_name).alias("model"), F.lit(split).alias("split"),
                       stack.alias("r")).select("model", "split", "r.metric", "r.value")


def evaluate(logistic: PipelineModel, forest: PipelineModel, splits: DataFrame,
             with_test: bool = True) -> DataFrame:
    """Train and validation metrics for both models (and test ones), at the agreed thresholds.

    Every (model, split) pair is evaluated in one grouped pass: confusion counts
    with the pair's threshold (0.35 for the forest's test split, else 0.5) and
    the exact AUC, both grouped by (model, split).
    """
    keep = ("student_id", LABEL, "split")
    scored = (score(logistic, splits, keep).withColumn("model", F.lit("logistic"))
              .unionByName(score(forest, splits, keep).withColumn("model", F.lit("forest"))))
    if not with_test:
        scored = scored.where(col("split") != "test")
    # One row per student per model, read by the counts and by the AUC: score once.
    scored = scored.select("model", "split", "score", col(LABEL).alias("label")).persist()
    thr = F.when((col("model") == "forest") & (col("split") == "test"), 0.35).otherwise(0.5)
    pos = col("score") >= thr
    y = col("label") == 1
    counts = scored.groupBy("model", "split").agg(
        F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
        F.count_if(~pos & y).alias("fn"), F.count_if(~pos & ~y).alias("tn"))
    rates = counts.select("model", "split", *me.rate_columns()).select(
        "model", "split", "accuracy", "precision", "recall", "f1")
    auc = me.roc_auc(scored, group=("model", "split"))
    wide = rates.join(auc, ["model", "split"], "left")
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), col(m).cast("double")
                                         .alias("value"))
                                for m in ("accuracy", "precision", "recall", "f1", "auc")]))
    return wide.select("model", "split", stack.alias("r")).select(
        "model", "split", "r.metric", "r.value")


def warn_on_overfit(metrics_rows: list, limit: float = 0.05) -> float | None:
    """Warn when the forest's train AUC exceeds its validation AUC by more than ``limit``."""
    aucs = {(r["split"]): r["value"] for r in metrics_rows
            if r["model"] == "forest" and r["metric"] == "auc"}
    if "train" in aucs and "validation" in aucs and aucs["train"] is not None \
            and aucs["validation"] is not None:
        gap = aucs["train"] - aucs["validation"]
        if gap > limit:
            warnings.warn(f"forest may overfit: train AUC exceeds validation AUC by {gap:.3f}")
        return gap
    return None


# --- the bundle --------------------------------------------------------------------------------

def save_bundle(spark: SparkSession, path: str, model: PipelineModel, metadata: dict) -> None:
    """Save model (with scaler stage), feature order and metadata together under ``path``."""
    model.write().save(f"{path}/model")
    meta = dict(metadata, feature_names=list(FEATURE_COLUMNS))
    (spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1)
     .write.text(f"{path}/metadata"))


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/model")
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return model, meta


def bundle_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/metadata").first()
        return True
    except Exception:
        return False
