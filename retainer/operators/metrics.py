"""Classification metrics over (score, label) pairs, computed as distributed aggregates.

Confusion counts are one aggregate. The ROC curve groups by distinct score
and takes running sums with bucketed windows (no single-task window), and
the exact AUC is the Mann-Whitney statistic summed over those groups, with
tied scores counting one half.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.functions import model_band, ratio
from retainer.functions.ranking import cumulative_from_top

col = F.col


def confusion_counts(scored: DataFrame, score: str = "score", label: str = "label",
                     threshold: float = 0.35, group: tuple[str, ...] = ()) -> DataFrame:
    pos = col(score) >= threshold
    y = col(label) == 1
    return scored.groupBy(*group).agg(
        F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
        F.count_if(~pos & y).alias("fn"), F.count_if(~pos & ~y).alias("tn"))


def rate_columns() -> list:
    tp, fp, fn, tn = col("tp"), col("fp"), col("fn"), col("tn")
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return [
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"),
        ratio(tn, tn + fp).alias("specificity"), ratio(tn, tn + fn).alias("npv"),
        ratio(fp, fp + tn).alias("fpr"), ratio(fn, fn + tp).alias("fnr"),
    ]


def threshold_metrics(scored: DataFrame, score: str = "score", label: str = "label",
                      threshold: float = 0.35, group: tuple[str, ...] = ()) -> DataFrame:
    counts = confusion_counts(scored, score, label, threshold, group)
    return counts.select(*group, "tp", "fp", "fn", "tn", *rate_columns())


def classification_report(scored: DataFrame, score: str = "score", label: str = "label",
                          threshold: float = 0.35) -> DataFrame:
    c = confusion_counts(scored, score, label, threshold)
    tp, fp, fn, tn = col("tp"), col("fp"), col("fn"), col("tn")

    def cls(name, p, r, support):
        return F.struct(F.lit(name).alias("class_name"), p.alias("precision"),
                        r.alias("recall"), ratio(2 * p * r, p + r).alias("f1"),
                        support.cast("long").alias("support"))

    p1, r1, p0, r0 = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    n1, n0 = tp + fn, tn + fp
    n = n1 + n0

    def wmean(a, b):
        return ratio(a * n1 + b * n0, n)

    rows = F.array(
        cls("1", p1, r1, n1), cls("0", p0, r0, n0),
        F.struct(F.lit("macro avg").alias("class_name"), ((p1 + p0) / 2).alias("precision"),
                 ((r1 + r0) / 2).alias("recall"), ((f1_1 + f1_0) / 2).alias("f1"),
                 n.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), wmean(p1, p0).alias("precision"),
                 wmean(r1, r0).alias("recall"), wmean(f1_1, f1_0).alias("f1"),
                 n.cast("long").alias("support")))
    return c.select(F.inline(rows))


def score_groups(scored: DataFrame, score: str = "score", label: str = "label",
                 group: tuple[str, ...] = ()) -> DataFrame:
    """Positives and negatives per distinct score (and group)."""
    return scored.groupBy(*group, col(score).alias("threshold")).agg(
        F.count_if(col(label) == 1).alias("pos"), F.count_if(col(label) != 1).alias("neg"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """FPR and TPR at every distinct score; scores are expected in [0, 1]."""
    # One row per distinct score: small, and read three times below.
    g = score_groups(scored, score, label).persist()
    cum = cumulative_from_top(g, "threshold", ("pos", "neg"))
    p, n = g.agg(F.sum("pos")).scalar(), g.agg(F.sum("neg")).scalar()
    return cum.select("threshold", ratio(col("cum_neg"), n).alias("fpr"),
                      ratio(col("cum_pos"), p).alias("tpr"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
            group: tuple[str, ...] = ()) -> DataFrame:
    """Exact AUC: for each negative, positives scored above it plus half the ties.

    Positives above a score are counted with a per-group running sum; the
    result is NULL when a class is empty.
    """
    # One row per distinct score (and group): small, and read twice below.
    g = score_groups(scored, score, label, group).persist()
    above = cumulative_from_top(g, "threshold", ("pos",), partition_cols=group).withColumn(
        "_above", col("cum_pos") - col("pos"))
    agg = above.groupBy(*group).agg(
        F.sum(col("neg") * (col("_above") + col("pos") / 2.0)).alias("_wins"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((col("_p") > 0) & (col("_n") > 0),
                 col("_wins") / (col("_p").cast("double") * col("_n").cast("double")))
    return agg.select(*group, auc.alias("auc"))


def compare_models(scored_long: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Metrics per model over (model, score, label) rows, ranked by AUC."""
    m = threshold_metrics(scored_long, threshold=threshold, group=("model",))
    a = roc_auc(scored_long, group=("model",))
    out = m.join(a, "model").select("model", "accuracy", "precision", "recall", "f1", "auc")
    w = Window.orderBy(col("auc").desc_nulls_last(), col("model"))
    # One row per model: the ranking window runs over a handful of rows.
    return out.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "is_best", col("rank") == 1)


def prediction_summary(scored: DataFrame, score: str = "score", high: float = 0.35,
                       medium: float = 0.30, run_date: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    band = model_band(col(score), high, medium)
    c = scored.agg(F.count(F.lit(1)).alias("total_students"),
                   F.count_if(band == "High").alias("high"),
                   F.count_if(band == "Medium").alias("medium"),
                   F.count_if(band == "Low").alias("low"))

    def pct(name: str):
        return ratio(col(name) * 100.0, col("total_students"))

    return c.select("total_students", "high", "medium", "low", pct("high").alias("high_pct"),
                    pct("medium").alias("medium_pct"), pct("low").alias("low_pct"),
                    col("high").alias("alerts"), F.lit(float(high)).alias("high_threshold"),
                    F.lit(float(medium)).alias("medium_threshold"),
                    F.lit(run_date).alias("run_date"))


def label_balance(labels: DataFrame, label: str = "dropout_label") -> DataFrame:
    counts = labels.groupBy(col(label).cast("int").alias("dropout_label")).agg(
        F.count(F.lit(1)).alias("students"))
    n = labels.agg(F.count(F.lit(1))).scalar()
    n0 = labels.agg(F.count_if(col(label) == 0)).scalar()
    n1 = labels.agg(F.count_if(col(label) == 1)).scalar()
    return counts.select("dropout_label", "students", ratio(col("students"), n).alias("share"),
                         F.try_divide(n0.cast("double"), n1.cast("double"))
                         .alias("retained_to_dropout"))


def feature_importance(contributions: DataFrame, top_n: int = 20) -> DataFrame:
    """Mean absolute contribution per feature over (student_id, feature, contribution) rows."""
    imp = contributions.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    # One row per feature (bounded by the model's width), so a global window is small.
    w = Window.orderBy(col("importance").desc(), col("feature"))
    return (imp.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(col("rank") <= top_n).select("rank", "feature", "importance"))
