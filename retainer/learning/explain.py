"""Per-student explanations of model scores.

``tree_shap`` computes exact path-dependent Shapley values for a Spark
random forest (Lundberg et al., "Consistent individualized feature
attribution for tree ensembles", 2018). The trees are read from the saved
model's Parquet node table: that is bounded by the model size (trees x
nodes), so it is safe to broadcast. Each Arrow batch of students is then
explained with NumPy, vectorised over the rows of the batch.

``sampled_shap`` works for any model: it walks sampled feature orderings from
a background row to the student's row and averages the score changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.config import FEATURE_COLUMNS
from retainer.functions.ranking import seeded_uniform

col = F.col

#: Students explained at a time. Each has a result row for every feature, so larger batches fill a task's memory.
ROWS = 2500


@dataclass
class Tree:
    left: np.ndarray       # child index or -1
    right: np.ndarray
    feature: np.ndarray    # split feature or -1
    threshold: np.ndarray
    cover: np.ndarray      # training weight reaching the node
    value: np.ndarray      # positive-class share at the node


def read_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Trees of a saved RandomForestClassificationModel, from its node table."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", col("nodeData.id").alias("id"), col("nodeData.leftChild").alias("left"),
        col("nodeData.rightChild").alias("right"),
        col("nodeData.split.featureIndex").alias("feature"),
        col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
        col("nodeData.impurityStats").alias("stats")).toPandas()
    trees = []
    for _, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        n = int(g["id"].max()) + 1
        left = np.full(n, -1)
        right = np.full(n, -1)
        feature = np.full(n, -1)
        threshold = np.zeros(n)
        cover = np.zeros(n)
        value = np.zeros(n)
        for r in g.itertuples(index=False):
            i = int(r.id)
            stats = np.asarray(r.stats, dtype=float)
            total = stats.sum()
            cover[i] = total
            value[i] = stats[1] / total if total > 0 and len(stats) > 1 else 0.0
            if r.left >= 0:
                left[i], right[i] = int(r.left), int(r.right)
                feature[i] = int(r.feature)
                threshold[i] = float(r.thr[0])
        trees.append(Tree(left, right, feature, threshold, cover, value))
    return trees


def _extend(path, pz, po, pi):
    """Append a feature to the path, updating the subset-size weights."""
    depth = len(path)
    ones = np.ones_like(po)
    path = [list(p) for p in path] + [[pi, pz, po, ones if depth == 0 else np.zeros_like(po)]]
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] = path[i + 1][3] + po * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = pz * path[i][3] * (depth - i) / (depth + 1)
    return path


def _unwind(path, k):
    """Remove element k from the path, undoing its effect on the weights."""
    depth = len(path) - 1
    o, z = path[k][2], path[k][1]
    nxt = path[depth][3]
    path = [list(p) for p in path]
    nonzero = o != 0
    safe_o = np.where(nonzero, o, 1.0)
    for j in range(depth - 1, -1, -1):
        tmp = path[j][3]
        w_one = nxt * (depth + 1) / ((j + 1) * safe_o)
        w_zero = path[j][3] * (depth + 1) / (z * (depth - j)) if z != 0 else np.zeros_like(tmp)
        path[j][3] = np.where(nonzero, w_one, w_zero)
        nxt = np.where(nonzero, tmp - path[j][3] * z * (depth - j) / (depth + 1), nxt)
    for j in range(k, depth):
        path[j][0], path[j][1], path[j][2] = path[j + 1][0], path[j + 1][1], path[j + 1][2]
    return path[:depth]


def _unwound_sum(path, k):
    """Sum of the path weights as if element k were unwound."""
    depth = len(path) - 1
    o, z = path[k][2], path[k][1]
    nxt = path[depth][3]
    nonzero = o != 0
    safe_o = np.where(nonzero, o, 1.0)
    total = np.zeros_like(nxt)
    for j in range(depth - 1, -1, -1):
        tmp = nxt * (depth + 1) / ((j + 1) * safe_o)
        zero_part = ((path[j][3] / z) / ((depth - j) / (depth + 1))) if z != 0 else 0.0
        total = total + np.where(nonzero, tmp, zero_part)
        nxt = np.where(nonzero, path[j][3] - tmp * z * (depth - j) / (depth + 1), nxt)
    return total


def _descend(tree: Tree, x: np.ndarray, phi: np.ndarray, node: int, path, pz, po, pi) -> None:
    """Adds what the leaves below ``node`` contribute to ``phi``."""
    path = _extend(path, pz, po, pi)
    if tree.left[node] < 0:
        for i in range(1, len(path)):
            w = _unwound_sum(path, i)
            phi[:, path[i][0]] += w * (path[i][2] - path[i][1]) * tree.value[node]
        return
    d = tree.feature[node]
    goes_left = x[:, d] <= tree.threshold[node]
    iz, io = 1.0, np.ones(len(x))
    k = next((i for i in range(1, len(path)) if path[i][0] == d), None)
    if k is not None:
        iz, io = path[k][1], path[k][2]
        path = _unwind(path, k)
    lc, rc = tree.left[node], tree.right[node]
    cover = tree.cover[node]
    _descend(tree, x, phi, lc, path, iz * tree.cover[lc] / cover, io * goes_left, d)
    _descend(tree, x, phi, rc, path, iz * tree.cover[rc] / cover, io * ~goes_left, d)


def tree_contributions(tree: Tree, x: np.ndarray, width: int) -> np.ndarray:
    """Path-dependent Shapley values of one tree for every row of ``x``."""
    # A nested function that calls itself would keep every tree's array until a garbage collection.
    phi = np.zeros((x.shape[0], width))
    _descend(tree, x, phi, 0, [], 1.0, np.ones(x.shape[0]), -1)
    return phi


def expected_value(tree: Tree) -> float:
    """Cover-weighted mean leaf value: the tree's prediction with no feature known."""
    leaves = tree.left < 0
    reach = np.zeros_like(tree.cover)
    reach[0] = 1.0
    for i in range(len(tree.cover)):
        if tree.left[i] >= 0 and tree.cover[i] > 0:
            for c in (tree.left[i], tree.right[i]):
                reach[c] = reach[i] * tree.cover[c] / tree.cover[i]
    return float((reach[leaves] * tree.value[leaves]).sum())


def forest_contributions(trees: list[Tree], x: np.ndarray, width: int) -> np.ndarray:
    phi = np.zeros((x.shape[0], width))
    for t in trees:
        phi += tree_contributions(t, x, width)
    return phi / len(trees)


def _spread(scaled: DataFrame) -> DataFrame:
    """The rows dealt out evenly: they are few and small, but each takes long to explain."""
    tasks = int(scaled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return scaled.select("student_id", "z").repartition(tasks)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and model inputs of up to ``ROWS`` students at a time."""
    for pdf in batches:
        for first in range(0, len(pdf), ROWS):
            part = pdf.iloc[first:first + ROWS]
            yield part["student_id"].to_numpy(), np.stack(part["z"].to_numpy()).astype(float)


def tree_shap(spark: SparkSession, model_path: str, scaled: DataFrame,
              feature_names=FEATURE_COLUMNS) -> DataFrame:
    """(student_id, feature, contribution, base_value) for every row of ``scaled``.

    ``scaled`` has student_id and ``z`` (array<double>), the model's input.
    """
    trees = read_trees(spark, model_path)
    base = float(np.mean([expected_value(t) for t in trees]))
    width = len(feature_names)
    shared = spark.sparkContext.broadcast(trees)
    names = np.array(feature_names, dtype=object)

    def explain(batches):
        for students, x in _slices(batches):
            phi = forest_contributions(shared.value, x, width)
            yield pd.DataFrame({
                "student_id": np.repeat(students, width),
                "feature": np.tile(names, len(x)),
                "contribution": phi.ravel(),
                "base_value": base,
            })

    return _spread(scaled).mapInPandas(
        explain, "student_id long, feature string, contribution double, base_value double")


def forest_scores(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """The forest's positive-class probability for every row of ``x``."""
    every, total = np.arange(len(x)), np.zeros(len(x))
    for tree in trees:
        node = np.zeros(len(x), int)
        while (tree.left[node] >= 0).any():
            goes_left = x[every, tree.feature[node]] <= tree.threshold[node]
            node = np.where(tree.left[node] < 0, node, np.where(goes_left, tree.left[node], tree.right[node]))
        total += tree.value[node]
    return total / len(trees)


def scored_steps(score: Callable[[np.ndarray], np.ndarray], row: np.ndarray, start: np.ndarray,
                 order: np.ndarray) -> np.ndarray:
    """Scores on the way from each start to ``row``, switching features in that start's order.

    One more score than features for each start. Steps that change nothing, because both
    rows have the same value, are not scored again.
    """
    rank = np.argsort(order, axis=1)
    switched = rank[:, None, :] < np.arange(len(row) + 1)[None, :, None]
    steps = np.where(switched, row, start[:, None, :])
    new = np.ones(steps.shape[:2], bool)
    new[:, 1:] = np.take_along_axis(start != row, order, axis=1)
    return score(steps[new])[np.cumsum(new) - 1].reshape(new.shape)


class Forest:
    """A forest that scores rows, and all steps from one row to another at once.

    Each feature value rules out some leaves of each tree; of those left, a row is in the
    leftmost. ``open`` has them as bits, by feature, number of thresholds below the value
    and tree. What several features leave open is the intersection, so all steps of an
    ordering take one running intersection from each end.
    """

    def __init__(self, trees: list[Tree], width: int = len(FEATURE_COLUMNS)) -> None:
        self.trees, self.small = trees, all((t.left < 0).sum() <= 64 for t in trees)
        if not self.small:
            return
        tests, self.value = [], np.zeros((len(trees), 64))
        for number, tree in enumerate(trees):
            def leaves(node: int, first: int) -> int:
                """Numbers the leaves below ``node`` from ``first``; returns the next number."""
                if tree.left[node] < 0:
                    self.value[number, first] = tree.value[node]
                    return first + 1
                middle = leaves(tree.left[node], first)
                tests.append((tree.feature[node], tree.threshold[node], number, (1 << middle) - (1 << first)))
                return leaves(tree.right[node], middle)
            leaves(0, 0)
        cuts = [sorted({t[1] for t in tests if t[0] == f}) for f in range(width)]
        self.cuts = np.full((width, max(map(len, cuts))), np.inf)
        self.open = np.full((width, self.cuts.shape[1] + 1, len(trees)), ~np.uint64(0))
        for feature, own in enumerate(cuts):
            self.cuts[feature, :len(own)] = own
        for feature, threshold, number, left in tests:
            above = np.searchsorted(self.cuts[feature], threshold) + 1
            self.open[feature, above:, number] &= ~np.uint64(left)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return forest_scores(self.trees, x)

    def _open(self, x: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Leaves that each feature of ``x`` leaves open, features in the given order."""
        below = (~(x[..., None] <= self.cuts)).sum(axis=-1)
        return self.open[order, np.take_along_axis(np.broadcast_to(below, order.shape), order, axis=1)]

    def scored_steps(self, row: np.ndarray, start: np.ndarray, order: np.ndarray) -> np.ndarray:
        """The same as ``scored_steps`` of this forest."""
        if not self.small:
            return scored_steps(self, row, start, order)
        both = np.full((len(order), len(row) + 1, len(self.trees)), ~np.uint64(0))
        np.bitwise_and.accumulate(self._open(row, order), axis=1, out=both[:, 1:])
        both[:, :-1] &= np.bitwise_and.accumulate(self._open(start, order)[:, ::-1], axis=1)[:, ::-1]
        leaf = np.bitwise_count(~both & (both - np.uint64(1)))  # zeros below the lowest one
        # Trees come first, so that their values add up in the same order as in ``forest_scores``.
        leaf = np.ascontiguousarray(np.moveaxis(leaf, -1, 0)) + 64 * np.arange(len(self.trees))[:, None, None]
        return self.value.ravel().take(leaf).mean(axis=0)


def sampled_contributions(score: Callable[[np.ndarray], np.ndarray], row: np.ndarray, background: np.ndarray,
                          orderings: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, float]:
    """Contributions of one row's features, their standard errors and the mean starting score.

    Each ordering starts from a random background row and switches one feature after the
    other to the row's value. All steps of all orderings are scored in one call; a model
    with a ``scored_steps`` of its own does that faster.
    """
    width = len(row)
    order = np.argsort(rng.random((orderings, width)), axis=1)
    rank = np.argsort(order, axis=1)
    start = background[rng.integers(len(background), size=orderings)]
    every_step = getattr(score, "scored_steps", None) or partial(scored_steps, score)
    scores = every_step(row, start, order)
    change = np.take_along_axis(np.diff(scores, axis=1), rank, axis=1)
    error = change.std(axis=0, ddof=1) / np.sqrt(orderings) if orderings > 1 else np.full(width, np.nan)
    return change.mean(axis=0), error, float(scores[:, 0].mean())


def sampled_shap(score: Callable[[np.ndarray], np.ndarray], scaled: DataFrame, background: np.ndarray,
                 orderings: int = 8, seed: int = 42, feature_names=FEATURE_COLUMNS) -> DataFrame:
    """Contributions for any model that scores a matrix, from sampled feature orderings.

    ``scaled`` has student_id and ``z`` (array<double>), the model's input, ``background`` a
    few rows of the same input. Returns student_id, feature, contribution, standard_error and
    base_value; contributions and base value add up to the student's score.
    """
    names = np.array(feature_names, dtype=object)

    def explain(batches):
        for students, x in _slices(batches):
            found = [sampled_contributions(score, row, background, orderings, np.random.default_rng([seed, student]))
                     for student, row in zip(students, x, strict=True)]
            change, error, base = (np.array(part) for part in zip(*found, strict=True))
            yield pd.DataFrame({
                "student_id": np.repeat(students, len(names)), "feature": np.tile(names, len(x)),
                "contribution": change.ravel(), "standard_error": error.ravel(),
                "base_value": np.repeat(base, len(names))})

    return _spread(scaled).mapInPandas(
        explain, "student_id long, feature string, contribution double, standard_error double, base_value double")


def sample_background(df: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``size`` rows (or all rows if fewer)."""
    return df.withColumn("_u", seeded_uniform(seed, "student_id")).orderBy("_u", "student_id") \
        .limit(size).drop("_u")
