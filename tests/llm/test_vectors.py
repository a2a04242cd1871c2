"""Hard negatives and whitening against brute-force versions.

All vectors here are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainer.llm import hard_negatives, neighbours, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, part string, length string, rank int"


def _rows(n: int, length: int) -> list[tuple]:
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(n, length)).round(1)  # coarse, so that scores tie
    rows = [(i, v.tolist(), int(draw.integers(0, 3)), "p", "l", 1) for i, v in enumerate(vectors)]
    rows[3:6] = [(3, None, 1, "", "", 0), (4, [1.0, None, *[0.0] * (length - 2)], 1, "", "", 0),
                 (5, [math.nan, *[0.0] * (length - 1)], 1, "", "", 0)]
    rows[6] = (6, [math.inf, *[0.0] * (length - 1)], 2, "", "", 0)
    rows[7] = (7, rows[8][1], None, "", "", 0)
    rows[10] = (10, rows[11][1], rows[11][2], "", "", 0)
    return rows + [rows[0], (None, rows[0][1], 1, "", "", 0)]


def _usable(rows: list[tuple]) -> dict[int, tuple[list[float], int | None]]:
    return {i: (v, label) for i, v, label, *_ in rows
            if i is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)}


def test_exact_products():
    draw = np.random.default_rng(1)
    for size in (1, 300, 200_000, 10_000_000):
        a, b = draw.integers(-size, size + 1, (7, 64)), draw.integers(-size, size + 1, (9, 64))
        assert (hard_negatives.exact_products(a, b) == a @ b.T).all()
    with pytest.raises(ValueError):
        hard_negatives.exact_products(np.full((1, 64), 2 ** 31), np.full((1, 64), 2 ** 31))


@pytest.mark.parametrize("block", [8192, 20])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rows = _rows(150, 6)
    table = {i: ([math.floor(256 * c) for c in v], label) for i, (v, label) in _usable(rows).items()
             if label is not None}
    expected = set()
    for anchor in (i for i in table if i % 5 == 0):
        score = {i: sum(a * b for a, b in zip(v, table[anchor][0], strict=True)) for i, (v, _) in table.items()}
        order = sorted(table, key=lambda i: (-score[i], i))
        same = [i for i in order if table[i][1] == table[anchor][1] and i != anchor][:5]
        for positive in same:
            near = [i for i in order if table[i][1] != table[anchor][1]
                    and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]][:3]
            expected |= {(anchor, positive, r, i, score[positive], score[i]) for r, i in enumerate(near, 1)}
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()]
    assert len(expected) > 100 and len(found) == len(expected) and set(found) == expected


def test_hard_negatives_of_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(nothing, F.col("vec_id") % 5 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, "", "", 0), (5, [], 1, "", "", 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(alone, F.lit(True)).count() == 0


def _whole(rows: list[tuple]) -> list[tuple]:
    """Rows with whole numbers far from 0, some vectors often repeated."""
    often = [(1000 + i, rows[20][1], 1, "", "", 0) for i in range(60)]
    return [(i, v and [None if c is None or not math.isfinite(c) else math.floor(8 * c) + 10 ** 6 for c in v], *rest)
            for i, v, *rest in rows + often]


@pytest.mark.parametrize("weighted", [True, False])
def test_whitening(spark, monkeypatch, weighted):
    monkeypatch.setattr(whitening, "HOT", 10)
    rows = _whole(_rows(150, 6))
    vectors = spark.createDataFrame(rows + [(9999, [1, 2], 0, "", "", 0)], SCHEMA.replace("embedding array<double>", "vector array<long>"))
    found = whitening.whiten(vectors, 4, weighted).toPandas()

    used = [(i, tuple(v)) for i, v, *_ in rows if v is not None and None not in v]
    fit = np.array([v for _, v in used] if weighted else sorted({v for _, v in used}), float)
    covariance = np.cov(fit.T, bias=True)
    variance, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(used) and (found["n"] == len(fit)).all()
    assert (found["identity_error"] < 1e-9).all()
    totals = [int(t) for t in fit.sum(0)]
    deviation = {v: sum((len(fit) * x - t) ** 2 for x, t in zip(v, totals, strict=True)) for _, v in used}
    for component, part in found.groupby("component"):
        part = part.sort_values(["vec_id", "whitened"], na_position="first")
        expected = sorted(((i, v) for i, v in used), key=lambda r: (r[0] is not None, r[0]))
        assert part["deviation"].tolist() == [deviation[v] for _, v in expected]
        projected = (np.array([v for _, v in expected]) - fit.mean(0)) @ axes[:, -component]
        projected /= math.sqrt(variance[-component])
        sign = np.sign(projected[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * projected, atol=1e-8)
        assert np.allclose(part["explained"], variance[-component] / variance.sum())


def test_whitening_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, None)], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1, 5]), (2, [3, 5])], schema)).collect()
    assert sorted(abs(r["whitened"]) for r in line) == pytest.approx([1, 1]) and line[0]["explained"] == 1


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1"])
def test_neighbours_recall(spark, data_root, name):
    """At least nine in ten of the nearest vectors are found on each table."""
    table = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    rows = table.orderBy("vec_id").toPandas()
    unit = np.stack(rows["embedding"]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, hits, queries = rows["vec_id"].to_numpy(), 0, 0
    for query in np.flatnonzero(ids % 50 == 0):
        near = unit @ unit[query]
        near[query] = -2
        hits += len(set(ids[np.argsort(-near)[:5]]) & set(found.loc[found["query_id"] == ids[query], "vec_id"]))
        queries += 1
    assert hits >= 0.9 * 5 * queries
