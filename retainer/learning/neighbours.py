"""Exact nearest neighbours of all points, searched block by block with several pivots.

Points are cut into blocks by their distances to a few pivots that lie far apart. By the
triangle inequality, two points are at least as far apart as their distances to any
pivot differ, so most blocks need not be searched for most points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.functions.ranking import seeded_uniform
from retainer.session import checkpoint_root

col = F.col

#: Pivots, and the points by seeded order that they are chosen from.
PIVOTS, CHOICE = 16, 256
#: How many of the pivots the cuts use, one after the other; all of them prune.
LEVELS = 3

_FOUND = "query_id long, neighbour_id long, distance double"


def far_apart(x: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows of ``x``, each the farthest from those chosen before it."""
    chosen, nearest = [0], ((x - x[0]) ** 2).sum(axis=1)
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
    return x[chosen]


def cut_into_blocks(points: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """Points (row_id, features) with ``t``, their distances to the pivots, and their strip and block.

    Each level cuts every part at quantiles of one distance. Parts that stay large, because
    many points are alike, are dealt out by row id, so no block is much over ``block_rows``.
    """
    checkpoint_root(points.sparkSession)
    choice = points.orderBy(seeded_uniform(seed, "row_id"), "row_id").limit(CHOICE).select("features").collect()
    pivots = far_apart(np.array([r.features for r in choice]), PIVOTS) if choice else np.zeros((1, 0))

    def distance(pivot: np.ndarray) -> Column:
        there = F.array(*[F.lit(float(v)) for v in pivot])
        return F.sqrt(F.aggregate(F.zip_with("features", there, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                                  lambda total, v: total + v))

    pts = points.select("row_id", "features", F.array(*map(distance, pivots)).alias("t"), F.lit(0).alias("part")).checkpoint()
    levels = min(LEVELS, len(pivots))
    parts = max(1, round((pts.count() / block_rows) ** (1 / levels) + 0.49))
    shares = [i / parts for i in range(1, parts)]
    for level in range(levels if shares else 0):
        cuts = small_side(pts.groupBy("part").agg(F.percentile_approx(col("t")[level], shares).alias("cuts")))
        pts = pts.join(cuts, "part").withColumn("part", col("part") * parts + F.size(
            F.filter("cuts", lambda cut: cut < col("t")[level]))).drop("cuts")
    sizes = small_side(pts.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("deals")))
    return pts.join(sizes, "part").select(
        "row_id", "features", "t", F.floor(col("part") / parts ** (levels - 1)).alias("strip"),
        F.struct("part", F.pmod(F.xxhash64("row_id"), col("deals")).alias("deal")).alias("block")).checkpoint()


def gap(low: Column, high: Column, box_low: Column, box_high: Column) -> Column:
    """At least how far points with pivot distances in [low, high] are from those in the box."""
    below, above = F.zip_with(box_low, high, lambda a, b: a - b), F.zip_with(low, box_high, lambda a, b: a - b)
    apart = F.concat(below, above)
    return F.greatest(F.array_max(apart), F.lit(0.0))


def blocks_to_search(pts: DataFrame, radius: DataFrame) -> DataFrame:
    """(row_id, features, block, other): other blocks that may hold a point nearer than each one's ``radius``.

    Blocks are compared first, by strips of the first pivot, then points with the blocks that
    remain. A null radius searches everywhere.
    """
    count = len(pts.select("t").first().t)
    ends = [F.array(*[f(col("t")[i]) for i in range(count)]) for f in (F.min, F.max)]
    q = pts.join(radius, "row_id").withColumn("radius", F.coalesce("radius", F.lit(float("inf"))))
    boxes = q.groupBy("block", "strip").agg(ends[0].alias("low"), ends[1].alias("high"), F.max("radius").alias("radius"))
    # There is one strip per part of the first level: the cube root of the number of blocks.
    strips = boxes.groupBy("strip").agg(F.min(col("low")[0]).alias("low"), F.max(col("high")[0]).alias("high"))
    strips = strips.agg(F.collect_list(F.struct("strip", "low", "high"))).scalar()
    near = boxes.withColumn("strips", strips).select(
        "block", "low", "high", "radius", F.explode(F.filter("strips", lambda s: F.greatest(
            s["low"] - col("high")[0], col("low")[0] - s["high"]) < col("radius"))["strip"]).alias("strip"))
    others = boxes.select("strip", col("block").alias("other"), col("low").alias("other_low"), col("high").alias("other_high"))
    pairs = near.join(others, "strip").where((col("block") != col("other")) & (
        gap(col("low"), col("high"), col("other_low"), col("other_high")) < col("radius")))
    return q.join(pairs.select("block", "other", "other_low", "other_high"), "block").where(
        gap(col("t"), col("t"), col("other_low"), col("other_high")) < col("radius")).select(
        "row_id", "features", "block", "other")


def nearest_rows(qx: np.ndarray, cx: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate row and squared distance of each query's ``k`` nearest, ties in candidates' order.

    Distances from one matrix product, which are rounded differently, leave few pairs whose
    differences are then added up. ``same`` marks pairs that are one point.
    """
    centre = cx.mean(axis=0)
    q, c = qx - centre, cx - centre
    qq, cc = (q * q).sum(axis=1), (c * c).sum(axis=1)
    rough = np.nan_to_num(qq[:, None] + cc - 2 * (q @ c.T), nan=np.inf, posinf=np.inf)
    rough[same] = np.inf
    most = np.partition(rough, k - 1, axis=1)[:, k - 1] if k < len(cx) else np.full(len(qx), np.inf)
    rounding = 16 * (cx.shape[1] + 4) * np.finfo(float).eps * (qq + cc.max())
    row, other = np.nonzero((rough <= np.nan_to_num(most + rounding, nan=np.inf, posinf=np.inf)[:, None]) & ~same)
    step = max(1, 1_000_000 // max(1, cx.shape[1]))
    d2 = np.concatenate([np.zeros(0), *[((qx[row[i:i + step]] - cx[other[i:i + step]]) ** 2).sum(axis=1)
                                        for i in range(0, len(row), step)]])
    order = np.lexsort((d2, row))
    row, other, d2 = row[order], other[order], d2[order]
    keep = (np.arange(len(row)) - np.searchsorted(row, row) < k) & np.isfinite(d2)
    return row[keep], other[keep], d2[keep]


def _search(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        c, q = pdf[~pdf["asks"]].sort_values("row_id"), pdf[pdf["asks"]]
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []})
        qx, cx = np.stack(q["features"].to_numpy()), np.stack(c["features"].to_numpy())
        qid, cid = q["row_id"].to_numpy(), c["row_id"].to_numpy()
        parts = []
        step = max(1, 500_000 // len(cx))  # a few queries at a time: their distances to all candidates take 4 MB
        for i in range(0, len(qx), step):
            row, other, d2 = nearest_rows(qx[i:i + step], cx, qid[i:i + step, None] == cid, k)
            parts.append(pd.DataFrame({"query_id": qid[i + row], "neighbour_id": cid[other], "distance": np.sqrt(d2)}))
        return pd.concat(parts)
    return run


def found_in_blocks(queries: DataFrame, pts: DataFrame, k: int) -> DataFrame:
    """The best k of block ``other`` for each query (row_id, features, block, other)."""
    pairs = queries.select("block", "other").distinct()
    candidates = pts.select("row_id", "features", col("block").alias("other")).join(pairs, "other")
    both = queries.withColumn("asks", F.lit(True)).unionByName(candidates.withColumn("asks", F.lit(False)))
    return both.groupBy("block", "other").applyInPandas(_search(k), _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    return found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct("distance", "neighbour_id"))), 1, k).alias("nearest"))


def nearest_neighbours(points: DataFrame, k: int = 5, block_rows: int = 2048, seed: int = 42) -> DataFrame:
    """The k nearest other points (Euclidean) of every point, as row_id and neighbours.

    ``points`` has row_id and features (array<double>). A search of each point's own block
    bounds how far its k-th neighbour can be; only blocks that can hold a nearer one are
    searched then. A task compares two blocks, and only the best k per point leave it.
    """
    pts = cut_into_blocks(points, block_rows, seed)
    own = found_in_blocks(pts.select("row_id", "features", "block", col("block").alias("other")), pts, k).checkpoint()
    if pts.select("block").distinct().count() > 1:
        radius = radii(pts, own, k)
        own = own.unionByName(found_in_blocks(blocks_to_search(pts, radius).checkpoint(), pts, k))
    return _best(own, k).select(col("query_id").alias("row_id"), F.transform(
        "nearest", lambda n: n["neighbour_id"]).alias("neighbours"))


def radii(pts: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Distance of each point's k-th neighbour found so far; null if there are fewer."""
    best = _best(found, k).select(col("query_id").alias("row_id"), F.when(
        F.size("nearest") >= k, F.element_at("nearest", k)["distance"]).alias("radius"))
    return pts.select("row_id").join(best, "row_id", "left")
