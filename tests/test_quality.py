"""Quality jobs against pandas brute force on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from retainer.operators import quality as qa
from retainer.sources.tables import CHECKS, NOT_NULL, ROW_ID, TABLE_NAMES, UNIQUE_KEYS, load_tables


def _pdf(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def test_quality_report_matches_pandas(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r.table_name: r for r in qa.table_quality_report(load_tables(spark, d)).collect()}
    for name in TABLE_NAMES:
        pdf = _pdf(d, name)
        r = got[name]
        assert r.row_count == len(pdf) and r.column_count == pdf.shape[1]
        assert r.null_cells == int(pdf.isna().sum().sum())
        assert r.repeated_rows == int(pdf.astype(str).duplicated().sum())


def test_constraint_violations_match_pandas(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {}
    for r in qa.constraint_violations(load_tables(spark, d)).collect():
        got.setdefault((r.table_name, r.row_id), []).append(tuple(r.reasons))
    want = {}
    for name in TABLE_NAMES:
        pdf = _pdf(d, name)
        reasons = [[] for _ in range(len(pdf))]
        for c in NOT_NULL[name]:
            for i in pdf.index[pdf[c].isna()]:
                reasons[i].append(f"null:{c}")
        for key in ((ROW_ID[name],),) + UNIQUE_KEYS.get(name, ()):
            k = list(key)
            present = pdf[k].notna().all(axis=1)
            dup = pdf[k].astype(str).duplicated(keep=False) & present
            for i in pdf.index[dup]:
                reasons[i].append("duplicate:" + "+".join(key))
        for c, lo, hi in CHECKS.get(name, ()):
            bad = pdf[c].notna() & ~pdf[c].between(lo, hi)
            for i in pdf.index[bad]:
                reasons[i].append(f"check:{c}")
        for i, rs in enumerate(reasons):
            if rs:
                want.setdefault((name, int(pdf[ROW_ID[name]].iloc[i])), []).append(
                    tuple(sorted(rs)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_row_counts_report_missing_tables(spark, data_root, tmp_path):
    t = load_tables(spark, str(tmp_path))
    rows = {r.table_name: r for r in qa.table_row_counts(spark, t).collect()}
    assert all(r.row_count == 0 and r.required_empty for r in rows.values())


def test_child_rows_are_not_sorted_by_their_parent(spark):
    # Most child rows have parent 1; 7 has none.
    tables = {"students": spark.range(1, 4).withColumnRenamed("id", "student_id"),
              "logins": spark.range(100).select(F.col("id").alias("login_id"), F.when(F.col("id") == 5, 7).when(
                  F.col("id") == 6, None).otherwise(1).alias("student_id"))}
    found = qa.orphan_references(spark, tables, [("logins", "student_id", "students", "student_id")])
    assert [tuple(r) for r in found.collect()] == [("logins", "student_id", 5, 7)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
