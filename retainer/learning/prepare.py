"""Training-set preparation: stratified split, class weights, SMOTE and z-scoring.

Randomness is derived from a seed and row ids with a hash, so results never
depend on partitioning or row order. Ranks are exact and computed with
bucketed windows, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainer.config import FEATURE_COLUMNS
from retainer.functions.ranking import global_row_number, seeded_uniform
from retainer.learning.neighbours import nearest_neighbours
from retainer.session import checkpoint_root

col = F.col
LABEL = "dropout_label"


def stratified_split(df: DataFrame, seed: int = 42, label: str = LABEL,
                     key: str = "student_id", holdout_pct: int = 15) -> DataFrame:
    """Adds ``split``: per class, round(15% n) validation, round(15% n) test, the rest train.

    Halves round up. Rows are ordered within their class by a seeded hash of
    the key, so the assignment depends only on the seed and the key.
    """
    ranked = global_row_number(df.withColumn("_u", seeded_uniform(seed, key)), "_u", key,
                               partition_cols=(label,), out="_rank")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    # One row per class: a bounded broadcast.
    ranked = ranked.join(F.broadcast(sizes), label)
    held = F.floor((col("_n") * holdout_pct + 50) / 100)
    split = (F.when(col("_rank") <= held, "validation")
             .when(col("_rank") <= 2 * held, "test").otherwise("train"))
    return ranked.withColumn("split", split).drop("_u", "_rank", "_n")


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    counts = train.groupBy(col(label).cast("int").alias(label)).agg(
        F.count(F.lit(1)).alias("row_count"))
    total = train.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, "row_count",
                         (total / (2.0 * col("row_count"))).alias("weight"))


def feature_array(columns=FEATURE_COLUMNS, fill: dict[str, Column] | None = None) -> Column:
    """The model features as one array<double>, with optional NULL fills per column."""
    fill = fill or {}
    items = []
    for c in columns:
        v = col(c).cast("double")
        if c in fill:
            v = F.coalesce(v, fill[c])
        items.append(v)
    return F.array(*items)


def train_means(train: DataFrame, columns=("high_school_gpa",)) -> dict[str, float]:
    """Means of columns that may be NULL, fitted on the train rows (a few numbers)."""
    row = train.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: (row[c] if row[c] is not None else 0.0) for c in columns}


# --- SMOTE -------------------------------------------------------------------------------------

def smote(train: DataFrame, seed: int = 42, k: int = 5, label: str = LABEL,
          key: str = "student_id") -> DataFrame:
    """Original train rows plus synthetic minority rows up to class parity.

    ``train`` has key, label and ``features`` (array<double>, no NULLs).
    Synthetic row: x + u * (y - x), with x a minority row, y one of x's k
    nearest minority neighbours and u in [0, 1), all chosen from the seed.
    Sources take turns in seeded order, so each makes needed // m or one more.
    """
    counts = {r[label]: r["n"] for r in
              train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    originals = train.select(col(key).alias("student_id"), F.lit(None).cast("long")
                             .alias("source_id"), F.lit(False).alias("synthetic"),
                             col(label).cast("int").alias(label), "features")
    if len(counts) < 2:
        return originals
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    needed = counts[majority] - counts[minority]
    m = counts[minority]
    if needed == 0:
        return originals
    pts = train.where(col(label) == minority).select(col(key).alias("row_id"), "features")
    checkpoint_root(train.sparkSession)
    nn = nearest_neighbours(pts, k, seed=seed)
    per, extra = needed // m, needed % m
    ranked = global_row_number(pts.withColumn("_u", seeded_uniform(seed, "row_id")), "_u",
                               "row_id", out="_turn")
    share = F.lit(per) + F.when(col("_turn") <= extra, 1).otherwise(0)
    sources = (ranked.join(nn, "row_id", "left")
               .withColumn("_copies", share).where(col("_copies") > 0)
               .select("row_id", "features", F.coalesce("neighbours", F.array().cast(
                   "array<bigint>")).alias("neighbours"),
                       F.explode(F.sequence(F.lit(1), col("_copies"))).alias("_j")))
    pick = F.pmod(F.xxhash64(F.lit(seed), col("row_id"), col("_j")), F.greatest(
        F.size("neighbours"), F.lit(1)))
    sources = sources.select(
        "row_id", "features", "_j",
        F.coalesce(F.element_at("neighbours", (pick + 1).cast("int")), col("row_id"))
        .alias("_nb"),
        seeded_uniform(seed + 1, "row_id", "_j").alias("_u"))
    neighbour_features = pts.select(col("row_id").alias("_nb"), col("features").alias("_y"))
    synth = sources.join(neighbour_features, "_nb").select(
        F.lit(None).cast("long").alias("student_id"), col("row_id").alias("source_id"),
        F.lit(True).alias("synthetic"), F.lit(int(minority)).alias(label),
        F.zip_with("features", "_y", lambda a, b_: a + col("_u") * (b_ - a)).alias("features"))
    return originals.unionByName(synth)


# --- z-scoring ---------------------------------------------------------------------------------

def fit_scaler(fit_set: DataFrame, width: int = len(FEATURE_COLUMNS)) -> tuple[list, list]:
    """Per-feature mean and population deviation (0 becomes 1), in one aggregate pass."""
    exprs = []
    for i in range(width):
        v = col("features")[i]
        exprs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = fit_set.agg(*exprs).first()
    means = [float(row[f"m{i}"]) for i in range(width)]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(width)]
    return means, stds


def scale_column(means: list, stds: list, source: str = "features") -> Column:
    m = F.array(*[F.lit(float(x)) for x in means])
    s = F.array(*[F.lit(float(x)) for x in stds])
    return F.transform(col(source), lambda x, i: (x - m[i]) / s[i])


ARRAY_DOUBLE = T.ArrayType(T.DoubleType())
