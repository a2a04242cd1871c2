"""Sampled contributions against exact Shapley values, within the error that they state."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from retainer import jobs
from retainer.config import FEATURE_COLUMNS
from retainer.learning import explain as ex
from tests.test_tree_shap import random_tree

WIDTH = 4


def exact(score, row: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Shapley values where unknown features come from the background."""
    def value(known) -> float:
        mixed = background.copy()
        mixed[:, list(known)] = row[list(known)]
        return float(score(mixed).mean())

    phi = np.zeros(WIDTH)
    for i in range(WIDTH):
        others = [j for j in range(WIDTH) if j != i]
        for size in range(WIDTH):
            weight = math.factorial(size) * math.factorial(WIDTH - size - 1) / math.factorial(WIDTH)
            for known in itertools.combinations(others, size):
                phi[i] += weight * (value((*known, i)) - value(known))
    return phi


def test_within_stated_error():
    draw = np.random.default_rng(8)
    trees = [random_tree(draw, WIDTH, 4) for _ in range(6)]
    score = lambda x: ex.forest_scores(trees, x)
    background, close, total = draw.normal(size=(20, WIDTH)), 0, 0
    for row in draw.normal(size=(30, WIDTH)):
        got, error, base = ex.sampled_contributions(score, row, background, 400, draw)
        assert got.sum() + base == pytest.approx(float(score(row[None])[0]))
        close += (np.abs(got - exact(score, row, background)) <= 2 * error + 1e-9).sum()
        total += WIDTH
    assert close >= 0.9 * total


def test_forest_scores_all_steps_at_once():
    draw = np.random.default_rng(5)
    forest = ex.Forest([random_tree(draw, WIDTH, depth) for depth in (0, 1, 4, 6)], WIDTH)
    start, order = draw.normal(size=(50, WIDTH)), np.argsort(draw.random((50, WIDTH)), axis=1)
    start[:, 2] = forest.cuts[2, 0]  # values that equal a threshold go left
    row = np.append(start[0, :3], np.nan)
    got = forest.scored_steps(row, start, order)
    assert np.allclose(got, ex.scored_steps(lambda x: ex.forest_scores(forest.trees, x), row, start, order))
    assert forest.small and np.ptp(got, axis=1).max() > 0


def test_few_students_are_explained_at_a_time():
    students = pd.DataFrame({"student_id": range(2 * ex.ROWS + 1), "z": [[0.0, 1.0]] * (2 * ex.ROWS + 1)})
    ids, inputs = zip(*ex._slices(iter([students])))
    assert list(map(len, ids)) == [ex.ROWS, ex.ROWS, 1] and np.concatenate(ids).tolist() == list(range(len(students)))
    assert [x.shape for x in inputs] == [(ex.ROWS, 2), (ex.ROWS, 2), (1, 2)]


def test_explains_every_student(spark, small_dir):
    got = jobs.sampled_shap_contributions(spark, small_dir).toPandas()
    students = spark.read.parquet(f"{small_dir}/students.parquet").count()
    assert len(got) == students * len(FEATURE_COLUMNS) and (got["standard_error"] >= 0).all()
    scored = jobs.model_bundle_roundtrip(spark, small_dir).toPandas().set_index("student_id")["score_after"]
    per_student = got.groupby("student_id").agg({"contribution": "sum", "base_value": "first"}).sum(axis=1)
    assert np.allclose(per_student, scored.loc[per_student.index])


def test_importance_of_all_features(spark, small_dir):
    rows = jobs.forest_feature_importance(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 70)) and {r["feature"] for r in rows} == set(FEATURE_COLUMNS)
    assert rows == sorted(rows, key=lambda r: (-r["importance"], r["feature"])) and rows[-1]["importance"] >= 0
