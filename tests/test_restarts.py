"""Ranks over many partitions, streams over tables of many files, and writes that restart."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from retainer import jobs
from retainer.functions.columns import moment
from retainer.operators import features as ft
from retainer.operators import interventions as iv
from retainer.operators.changes import write_snapshot
from retainer.operators.views import position_by_sort
from retainer.session import folder_names, scratch_path
from retainer.sources.tables import load_tables


@pytest.mark.parametrize(("partitions", "adaptive"), [(8, True), (32, False), (200, True)])
def test_positions_are_complete_over_many_partitions(spark, partitions, adaptive):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = spark.range(60_000).select(
            "id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("score"), F.repeat(F.lit("wide"), 100).alias("text"))
        ranked = position_by_sort(rows, [F.col("score").desc(), F.col("id").asc()], "rank").toPandas()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    wanted = ranked.sort_values(["score", "id"], ascending=[False, True])
    assert wanted["rank"].tolist() == list(range(1, 60_001))


def test_stream_reads_a_table_of_many_files_and_notices_a_new_one(spark, small_dir):
    logins = load_tables(spark, small_dir)["logins"]
    folder = scratch_path(spark, "tests", "stream-" + str(id(logins)))
    logins.where("login_id % 2 = 0").repartition(3).write.parquet(f"{folder}/logins.parquet")
    for _ in range(2):
        got = jobs.stream_login_activity(spark, folder).agg(F.sum("sessions")).first()[0]
        assert got == spark.read.parquet(f"{folder}/logins.parquet").select("login_id").distinct().count()
        logins.where("login_id % 2 = 1").write.mode("append").parquet(f"{folder}/logins.parquet")


def test_snapshot_is_completed_after_a_stopped_write(spark):
    root = scratch_path(spark, "tests", uuid.uuid4().hex)
    rows = spark.range(10)
    path = write_snapshot(rows, root, "a")
    assert write_snapshot(rows, root, "a") == path
    other = write_snapshot(spark.range(11), root, "a")
    assert other != path and spark.read.parquet(other).count() == 11
    # A record without a success marker, as a stopped write leaves it.
    rows = spark.range(12)
    write_snapshot(rows, root, "elsewhere")
    record = next(n for n in folder_names(spark, f"{root}/batch=elsewhere") if n.startswith("content="))
    stopped = f"{root}/batch=b/{record}"
    spark.createDataFrame([("nowhere",)], "path string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(stopped)
    again = write_snapshot(rows, root, "b")
    assert again != "nowhere" and spark.read.parquet(again).count() == 12
    # The copy of a repeated write is removed again.
    assert write_snapshot(rows, root, "b") == again
    assert len([n for n in folder_names(spark, f"{root}/batch=b") if n.startswith("rows-")]) == 1


def test_clock_is_the_same_in_every_time_zone(spark, small_dir):
    import datetime as dt
    before, seen = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert str(spark.range(1).select(moment(dt.datetime(2024, 11, 15)).cast("string")).first()[0]) \
                == "2024-11-15 00:00:00"
            seen.append(sorted(map(tuple, ft.login_features(load_tables(spark, small_dir)).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1]


def test_worklist_of_one_advisor(spark, small_dir):
    t = load_tables(spark, small_dir)
    everyone = iv.overdue_interventions(t).toPandas()
    advisor = int(everyone["advisor_id"].mode()[0])
    own = iv.overdue_interventions(t, advisor_id=advisor).toPandas()
    assert len(own) == (everyone["advisor_id"] == advisor).sum() > 0
    assert iv.pending_interventions(t, advisor).count() == t["interventions"].where(
        (F.col("advisor_id") == advisor) & F.col("status").isin(*iv.OPEN_STATUSES)).count()


def test_account_links_of_students_and_advisors(spark, small_dir):
    from retainer.operators.views import match_student_accounts
    t = load_tables(spark, small_dir)
    people = "user_id long, email string, {} long"
    students = [(11, "Ana@x.edu ", 1), (None, " ana@X.edu", 2), (None, "new@x.edu", 3), (12, "bo@x.edu", 4),
                (None, "dean@x.edu", 5), (None, None, 6)]
    t = t.with_frames(students=spark.createDataFrame(students, people.format("student_id")),
                      advisors=spark.createDataFrame([(21, "Dean@x.edu", 9)], people.format("advisor_id")))
    got = {(r["student_id"], r["advisor_id"]): (r["user_id"], r["matched_by"])
           for r in match_student_accounts(t).collect()}
    assert got == {(1, None): (11, "user_id"), (2, None): (11, "email"), (4, None): (12, "user_id"),
                   (5, None): (21, "email"), (None, 9): (21, "user_id")}
