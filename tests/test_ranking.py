"""Bucketed ranks and running sums equal the plain window results."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from retainer.functions.ranking import cumulative_from_top, global_row_number


def _data(spark):
    rng = np.random.default_rng(11)
    values = np.round(rng.random(3000), 2)          # many ties
    values[:20] = [-0.5, 1.7] * 10                  # outside [0, 1]: clamped buckets
    rows = [(int(i), float(v), int(i % 3), int(rng.integers(0, 2))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, v double, g int, y int")


def test_global_row_number_matches_window(spark):
    df = _data(spark)
    got = global_row_number(df, "v", "id", partition_cols=("g",), out="r")
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.withColumn("r", F.row_number().over(w).cast("long"))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())
    got_desc = global_row_number(df, "v", "id", descending=True, out="r")
    want_desc = df.withColumn("r", F.row_number().over(
        Window.orderBy(F.col("v").desc(), "id")).cast("long"))
    assert sorted(got_desc.select("id", "r").collect()) == \
        sorted(want_desc.select("id", "r").collect())


def test_cumulative_from_top_matches_window(spark):
    df = _data(spark).groupBy("g", "v").agg(F.sum("y").alias("pos"),
                                             F.sum(1 - F.col("y")).alias("neg"))
    got = cumulative_from_top(df, "v", ("pos", "neg"), partition_cols=("g",))
    w = (Window.partitionBy("g").orderBy(F.col("v").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.select("g", "v", F.sum("pos").over(w).alias("cum_pos"),
                     F.sum("neg").over(w).alias("cum_neg"))
    cols = ["g", "v", "cum_pos", "cum_neg"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
