"""Does one term's data tell who drops out in a later one? And which model serves now?"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.config import DEFAULT, FEATURE_COLUMNS, RetentionConfig
from retainer.functions import model_band
from retainer.learning import prepare as pr
from retainer.learning import register
from retainer.learning import train as tr
from retainer.operators import metrics as me
from retainer.plans.feature_table import build_feature_table
from retainer.plans.term_history import features_by_term
from retainer.plans.training import new_run, train_and_publish

col = F.col

#: Feature term and label term of each split; the model sees only the first.
SPLITS = {"train": (17, 18), "test": (18, 20)}


def forecast_rows(history: DataFrame, splits: dict[str, tuple[int, int]]) -> DataFrame:
    """split, student_id, features of the first term and dropout_label of the later one.

    ``history`` is ``features_by_term``; students need a row in both terms.
    """
    parts = None
    for name, (features, label) in splits.items():
        later = history.where(col("term_id") == label).select("student_id", "dropout_label")
        part = (history.where(col("term_id") == features).select("student_id", *FEATURE_COLUMNS)
                .join(later, "student_id").withColumn("split", F.lit(name)))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def backtest_dropout_forecast(spark: SparkSession, t, base: str, splits: dict[str, tuple[int, int]] = SPLITS,
                              cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Precision, recall and AUC of a forest trained on one pair of terms, per pair of terms.

    The metrics are null if the training pair has under two students of either class.
    """
    folder = new_run(base)
    terms = sorted({term for pair in splits.values() for term in pair})
    features_by_term(t, cfg).where(col("term_id").isin(terms)).write.parquet(f"{folder}/history")
    forecast_rows(spark.read.parquet(f"{folder}/history"), splits).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    pairs = spark.createDataFrame([(name, *pair) for name, pair in splits.items()],
                                  "split string, feature_term long, label_term long")
    sizes = rows.groupBy("split").agg(F.count(F.lit(1)).alias("students"), F.sum("dropout_label").alias("dropouts"))
    out = F.broadcast(pairs).join(sizes, "split", "left").select(
        *pairs.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("students", "dropouts")])

    per_class = {r[0]: r[1] for r in rows.where(col("split") == "train").groupBy("dropout_label").count().collect()}
    if min(per_class.get(0, 0), per_class.get(1, 0)) < 2:
        return out.select("*", *[F.lit(None).cast("double").alias(c) for c in ("precision", "recall", "auc")])
    fill, oversampled = tr.prepare(rows)
    oversampled.write.parquet(f"{folder}/oversampled")
    oversampled = spark.read.parquet(f"{folder}/oversampled")
    _, forest = tr.fit_models(spark, oversampled, *pr.fit_scaler(oversampled), fill, kinds=("forest",))
    tr.score(forest, rows, ("split", col("dropout_label").alias("label"))).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    rates = me.threshold_metrics(scored, threshold=cfg.high_threshold, group=("split",))
    return (out.join(rates.select("split", "precision", "recall"), "split", "left")
            .join(me.roc_auc(scored, group=("split",)), "split", "left"))


def serve_newest_model(spark: SparkSession, base: str, features: DataFrame,
                       cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Scores by the newest published bundle, beside those of the one published before it.

    ``features`` is the feature table to score. ``previous_score`` is null if there is no
    earlier bundle.
    """
    bundles = register.published(spark, f"{base}/register")[:2]
    if not bundles:
        raise ValueError("no model has been published")
    (model, meta), *earlier = [tr.load_bundle(spark, r["bundle"]) for r in bundles]
    previous = F.lit(None).cast("double")
    scored = tr.score(model, features, ("student_id", *FEATURE_COLUMNS)).withColumnRenamed("score", "risk_score")
    if earlier:
        scored, previous = tr.score(earlier[0][0], scored, ("student_id", "risk_score")), col("score")
    return scored.select(
        "student_id", F.lit(meta["term"]).cast("long").alias("trained_term"), "risk_score",
        model_band(col("risk_score"), cfg.high_threshold, cfg.medium_threshold).alias("risk_category"),
        previous.alias("previous_score"))


def retrain_and_serve(spark: SparkSession, t, base: str, raw, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Train on a past term and on the current one, then score the current term's students.

    ``raw`` are the tables with re-sent rows as delivered, as weekly scoring reads them.
    """
    past = dataclasses.replace(cfg, term=18, as_of=dt.datetime(2024, 6, 14))
    for run in (past, cfg):
        train_and_publish(spark, t, base, run)
    features = new_run(base) + "/features"
    build_feature_table(raw, cfg).write.parquet(features)
    return serve_newest_model(spark, base, spark.read.parquet(features), cfg)
