"""Weekly scoring: score every student with the saved forest bundle and publish the results.

The run writes dated outputs under an export folder: the predictions (CSV
with a header), the high-risk alerts (CSV), a JSON summary, and a new
snapshot of the risk-score history with this run's scores appended. Outputs
of one date are overwritten by a rerun of the same date, and the history
snapshot is written once per run date, so reruns change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.operators import alerts as al
from retainer.operators import changes as ch
from retainer.operators import metrics as me
from retainer.plans.feature_table import build_feature_table
from retainer.plans.training import ensure_bundle, run_folder, score_students
from retainer.sources.csv_tables import write_csv_table
from retainer.sources.tables import load_tables

col = F.col


def export_results(frames: dict[str, DataFrame], folder: str, fmt: dict[str, str]) -> None:
    """Write each frame to ``folder/<name>`` as CSV with a header or as JSON."""
    for name, df in frames.items():
        if fmt.get(name, "csv") == "json":
            df.coalesce(1).write.json(f"{folder}/{name}")
        else:
            write_csv_table(df, f"{folder}/{name}")


def weekly_run(spark: SparkSession, data_dir: str, cfg: RetentionConfig = DEFAULT,
               export_root: str | None = None) -> dict[str, DataFrame]:
    trained_on = load_tables(spark, data_dir)
    model, meta, _ = ensure_bundle(spark, trained_on, data_dir, cfg)
    t = load_tables(spark, data_dir, keep_repeats=True)
    base = export_root or f"{run_folder(spark, data_dir)}/exports"
    day = cfg.as_of_date.isoformat()
    folder = f"{base}/{day}/{uuid.uuid4().hex}"
    build_feature_table(t, cfg).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    scored_path = f"{folder}/predictions_table"
    score_students(model, features, cfg).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    # Recommendations use the rule flags of the de-duplicated feature table.
    alerts = al.high_risk_alerts(t, scored, build_feature_table(trained_on, cfg), cfg)
    summary = me.prediction_summary(scored, "risk_score", cfg.high_threshold,
                                    cfg.medium_threshold, cfg.as_of_date)
    export_results({"predictions": scored, "alerts": alerts, "summary": summary}, folder,
                   {"summary": "json"})
    factors = features.select("student_id", col("computed_academic_risk").alias("academic"),
                              col("computed_engagement_risk").alias("engagement"),
                              col("computed_financial_risk").alias("financial"),
                              col("computed_wellness_risk").alias("wellness"))
    batch = ch.score_batch(scored.select("student_id", col("risk_score").alias("overall"))
                           .join(factors, "student_id"), cfg)
    history = ch.record_risk_scores(t["risk_scores"], batch)
    ch.write_snapshot(history, f"{base}/risk_scores", day)
    return {"predictions": scored, "alerts": alerts}


def weekly_risk_scoring(spark: SparkSession, data_dir: str,
                        cfg: RetentionConfig = DEFAULT) -> DataFrame:
    return weekly_run(spark, data_dir, cfg)["predictions"]


def weekly_alerts(spark: SparkSession, data_dir: str, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """High-band alert rows of this week's model scores."""
    t = load_tables(spark, data_dir)
    scored = weekly_risk_scoring(spark, data_dir, cfg)
    return al.high_risk_alerts(t, scored, build_feature_table(t, cfg), cfg)
