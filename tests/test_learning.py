"""Laws of the training-set preparation: exact stratified splits, SMOTE and z-scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainer import jobs
from retainer.learning import neighbours
from retainer.learning import prepare as pr
from retainer.learning.train import prepare
from retainer.plans.training import labelled_splits
from retainer.sources.tables import load_tables


@pytest.fixture(scope="module")
def splits(spark, small_dir):
    return labelled_splits(load_tables(spark, small_dir)).cache()


def test_split_sizes_are_exact_per_class(splits):
    pdf = splits.select("student_id", "dropout_label", "split").toPandas()
    for label, g in pdf.groupby("dropout_label"):
        n = len(g)
        held = (15 * n + 50) // 100
        counts = g["split"].value_counts().to_dict()
        assert counts.get("validation", 0) == held and counts.get("test", 0) == held
        assert counts.get("train", 0) == n - 2 * held
    assert pdf["student_id"].is_unique


def test_split_ignores_partitioning(spark, splits):
    again = pr.stratified_split(splits.drop("split").repartition(7, "student_id"), 42)
    a = dict(splits.select("student_id", "split").collect())
    b = dict(again.select("student_id", "split").collect())
    assert a == b


def test_smote_balances_and_interpolates(splits):
    fill, over = prepare(splits)
    pdf = over.toPandas()
    counts = pdf["dropout_label"].value_counts()
    assert counts.nunique() == 1
    real = pdf[~pdf["synthetic"]]
    synth = pdf[pdf["synthetic"]]
    minority = synth["dropout_label"].iloc[0] if len(synth) else None
    if minority is None:
        return
    m = real[real["dropout_label"] == minority]
    x = np.stack(m["features"].to_numpy())
    ids = m["student_id"].to_numpy()
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(d, np.inf)
    near = {ids[i]: set(ids[np.argsort(d[i], kind="stable")[:5]]) for i in range(len(ids))}
    by_id = dict(zip(ids, x))
    for row in synth.itertuples():
        src = by_id[row.source_id]
        v = np.asarray(row.features) - src
        ok = False
        for nb in near[row.source_id]:
            seg = by_id[nb] - src
            denom = seg @ seg
            u = (v @ seg) / denom if denom else 0.0
            if 0 <= u < 1 + 1e-12 and np.allclose(src + u * seg, row.features, atol=1e-9):
                ok = True
                break
        assert ok


def test_scaler_gives_zero_mean_unit_deviation(splits):
    _, over = prepare(splits)
    means, stds = pr.fit_scaler(over)
    z = over.select(pr.scale_column(means, stds).alias("z")).toPandas()
    arr = np.stack(z["z"].to_numpy())
    for i in range(arr.shape[1]):
        col = arr[:, i]
        if np.ptp(col) == 0:
            assert np.allclose(col, 0.0)
        else:
            assert abs(col.mean()) < 1e-9 and abs(col.std() - 1.0) < 1e-9


def test_class_weights_from_train_counts(splits):
    w = pr.class_weights(splits.where(F.col("split") == "train")).collect()
    total = sum(r.row_count for r in w)
    for r in w:
        assert abs(r.weight - total / (2.0 * r.row_count)) < 1e-12


def test_neighbours_are_exact_across_buckets(spark):
    rng = np.random.default_rng(5)
    # Clustered random points (made up for the test), several buckets of 40 rows.
    centers = rng.normal(scale=10, size=(6, 4))
    x = np.concatenate([c + rng.normal(size=(50, 4)) for c in centers])
    rows = [(int(i), [float(v) for v in x[i]]) for i in range(len(x))]
    df = spark.createDataFrame(rows, "row_id long, features array<double>")
    got = {r.row_id: list(r.neighbours) for r in pr.nearest_neighbours(df, k=5, block_rows=40)
           .collect()}
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(d, np.inf)
    for i in range(len(x)):
        want = np.sort(d[i])[:5]
        have = np.sort([d[i, j] for j in got[i]])
        assert np.allclose(have, want)


def test_few_blocks_of_real_features_are_searched(spark, data_root):
    table = jobs.build_feature_table(spark, f"{data_root}/sf0.1")
    points = table.select(F.col("student_id").alias("row_id"), F.transform(
        pr.feature_array(), lambda v: F.coalesce(v, F.lit(0.0))).alias("features"))
    pts = neighbours.cut_into_blocks(points, 64, 42)
    assert pts.groupBy("block").count().agg(F.max("count")).first()[0] < 150
    own = pts.select("row_id", "features", "block", F.col("block").alias("other"))
    radius = neighbours.radii(pts, neighbours.found_in_blocks(own, pts, 5), 5)
    searched = neighbours.blocks_to_search(pts, radius).select("block", "other").distinct().count()
    blocks = pts.select("block").distinct().count()
    print("searched", searched, "of", blocks ** 2)
    assert blocks > 40 and searched + blocks < blocks ** 2 / 3


def test_neighbours_of_many_equal_points(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(300)] + [(300 + i, [float(i), 0.0]) for i in range(3)],
                               "row_id long, features array<double>")
    got = {r.row_id: set(r.neighbours) for r in pr.nearest_neighbours(df, k=3, block_rows=50).collect()}
    assert len(got) == 303 and all(len(n) == 3 and i not in n for i, n in got.items())
    assert all(max(got[i]) < 300 for i in range(300)) and {300, 302} < got[301]


def test_nearest_rows_are_exact():
    from retainer.learning import neighbours
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 20)) + 1e6
    x[100:140] = x[0]  # equal distances go by order
    same = np.eye(len(x), dtype=bool)
    every = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    every[same] = np.inf
    wanted = np.argsort(every, axis=1, kind="stable")[:, :5]
    row, other, d2 = neighbours.nearest_rows(x, x, same, 5)
    assert (other.reshape(-1, 5) == wanted).all() and (row == np.repeat(np.arange(300), 5)).all()
    assert (d2.reshape(-1, 5) == np.take_along_axis(every, wanted, axis=1)).all()
