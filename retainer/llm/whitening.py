"""Whitening: vectors projected on their principal components, with unit variance.

Equal vectors are grouped, so each distinct one is measured and projected once. The
covariance is a sum of weighted products of centred vectors, each group weighing as
much as it has rows, or one. A last join hands each row its vector's projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.llm.storage import stored
from retainer.llm.vectors import matrix

#: A vector that more than one row in this many has is joined by broadcast. So at most
#: this many vectors are broadcast, and no task gets more than that share of the rows.
HOT = 1000

Sums = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _summed(groups: DataFrame, column: str, measure: Sums, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all batches of ``measure(vectors, weights)``, which has a fixed ``shape``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += measure(matrix(batch.column(column)), np.asarray(batch.column("weight")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])
    parts = groups.select(column, "weight").mapInArrow(add, "cell long, value double")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()
    return np.asarray(cells.column("value").combine_chunks()).reshape(shape)


def _squares(centre: np.ndarray) -> Sums:
    def measure(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - centre
        return (centred * weights[:, None]).T @ centred
    return measure


def _projected(base: np.ndarray, rest: np.ndarray, n: int, axes: np.ndarray):
    """Adds each vector's deviation and whitened components.

    A mean is ``base + rest / n`` in whole numbers, which keeps large means exact.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = matrix(batch.column("vector")) - base
            small = (float(np.abs(near).max()) + 1) ** 2 * n ** 2 * near.shape[1] < 2 ** 63
            whole = (((near if small else near.astype(object)) * n - rest) ** 2).sum(1).tolist()
            white = (near - rest / n) @ axes
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x if x < 2 ** 63 else None for x in whole], pa.int64()),
                 pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), axes.shape[1]).cast(
                     pa.list_(pa.float64()))], [*batch.schema.names, "deviation", "whitened"])
    return project


def whiten(vectors: DataFrame, components: int = 32, weighted: bool = True) -> DataFrame:
    """Whitened components of each vector, from the one with the largest variance.

    ``vectors`` has vec_id and vector, an array of whole numbers; other columns are
    ignored. Rows whose vector is null or has null entries take no part, nor do vectors
    of another length than most (of equally common lengths, the longest). The fit covers
    every row, or each distinct vector once if not ``weighted``; n is its size, and
    covariances are divided by n. Repeated rows are all fitted and returned.

    Returns a row per vector and component: vec_id, component (from 1), n, deviation
    (sum over dimensions of (n * x - total)**2, exact; null beyond a long), whitened,
    explained (the component's share of all variance) and identity_error (how far the
    covariance of all whitened components is from the identity, at most). Components
    without variance can't be whitened and are left out.
    """
    spark = vectors.sparkSession
    columns = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.filter(whole).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    common = (rows.groupBy(F.size("vector").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    if common is None or common["length"] == 0:
        return spark.createDataFrame([], columns)
    length, n_rows = common["length"], common["count"]
    rows = rows.filter(F.size("vector") == length)
    groups = stored(rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"))
                    .withColumn("weight", F.col("copies") if weighted else F.lit(1).cast("long")), "distinct-vectors")

    sums = groups.select("weight", F.posexplode("vector").alias("place", "x")).groupBy("place").agg(
        F.sum("weight").alias("n"), F.sum(F.col("x").cast("decimal(20,0)") * F.col("weight")).alias("total"))
    fitted = sums.orderBy("place").collect()  # a row per dimension
    n, totals = fitted[0]["n"], [int(r["total"]) for r in fitted]
    base = np.array([t // n for t in totals], np.int64)
    rest = np.array([t % n for t in totals], np.int64)

    near = groups.withColumn("near", F.zip_with("vector", F.array(*map(F.lit, base.tolist())), lambda x, b: x - b))
    covariance = _summed(near, "near", _squares(rest / n), (length, length)) / n
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, axes = variance[::-1], axes[:, ::-1]
    kept = int((variance[:components] > variance[0] * length * np.finfo(float).eps).sum())
    if not kept:
        return spark.createDataFrame([], columns)
    axes = axes[:, :kept] / np.sqrt(variance[:kept])
    white = stored(groups.mapInArrow(
        _projected(base, rest, n, axes), "vector array<long>, copies long, weight long, deviation long, "
                                         "whitened array<double>"), "whitened-vectors")
    spread = _summed(white, "whitened", _squares(np.zeros(kept)), (kept, kept)) / n
    error = float(np.abs(spread - np.eye(kept)).max())

    slim = white.select("vector", "copies", "deviation", "whitened")
    hot = F.broadcast(slim.filter(F.col("copies") * HOT > n_rows).drop("copies"))  # at most HOT rows
    cold = slim.filter(F.col("copies") * HOT <= n_rows).drop("copies")
    found = rows.join(hot, "vector").unionByName(
        rows.join(hot.select("vector"), "vector", "left_anti").join(cold, "vector"))
    shares = F.array(*(F.lit(float(v / variance.sum())) for v in variance[:kept]))
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
