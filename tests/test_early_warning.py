"""Early warnings from three streams: as from whole tables, in any order and across restarts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from retainer import jobs
from retainer.plans.feature_table import build_feature_table
from retainer.session import folder_names, scratch_path
from retainer.sources.tables import load_tables

FEEDS = ("grades", "attendance", "logins")


def expected(spark, folder: str) -> list:
    return sorted(map(tuple, build_feature_table(load_tables(spark, folder)).select(
        "student_id", "current_gpa", "attendance_rate", "total_logins", "computed_academic_risk",
        "computed_engagement_risk").collect()))


def assert_close(got: list, wanted: list) -> None:
    assert len(got) == len(wanted)
    for a, b in zip(got, wanted, strict=True):
        assert a == pytest.approx(b, abs=1e-9)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_whole_tables(spark, data_root, name):
    got = jobs.stream_early_warning(spark, f"{data_root}/{name}")
    assert_close(sorted(map(tuple, got.collect())), expected(spark, f"{data_root}/{name}"))


def test_order_batches_and_restarts_do_not_matter(spark, small_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    folder = scratch_path(spark, "tests", uuid.uuid4().hex)
    t = load_tables(spark, small_dir)
    for name in ("students", "enrollments", "payments", "counseling"):
        t[name].write.parquet(f"{folder}/{name}.parquet")
    part = F.pmod(F.xxhash64(F.lit(7), "enrollment_id"), F.lit(4))
    for step, wanted in enumerate([(3,), (0, 2), (1, 3)]):  # the last step sends a part again
        for name in FEEDS:
            rows = t[name].where(F.coalesce(part, F.lit(0)).isin(*wanted))
            rows.repartition(2).write.mode("append").parquet(f"{folder}/{name}.parquet")
        got = sorted(map(tuple, jobs.stream_early_warning(spark, folder).collect()))
        assert_close(got, expected(spark, folder))
    assert_close(got, expected(spark, small_dir))
    roots = [f"{r}/early_warning" for r in (scratch_path(spark, "streams", jobs.STREAM_LAYOUT, tag)
             for tag in folder_names(spark, scratch_path(spark, "streams", jobs.STREAM_LAYOUT)))]
    # Added files never made the stream start over.
    assert all(len(folder_names(spark, root)) <= 1 for root in roots)


def test_replaced_files_start_over(spark, small_dir):
    folder = scratch_path(spark, "tests", uuid.uuid4().hex)
    scores = load_tables(spark, small_dir)["risk_scores"]
    for keep in ("is_current", "is_current and student_id % 2 = 0"):
        scores.where(keep).coalesce(1).write.mode("overwrite").parquet(f"{folder}/risk_scores.parquet")
        assert jobs.stream_latest_risk_scores(spark, folder).count() == scores.where(keep).select(
            "student_id").distinct().count()
