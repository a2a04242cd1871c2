"""Streams over a feed split into files: the final table equals the batch result, across a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from retainer.streaming import feeds as fd


def _split_feed(src: str, name: str, parts: int, folder: str) -> list[str]:
    """Write the table as ``parts`` files in order, plus one file re-sending the first chunk."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    step = -(-n // parts)
    for i in range(parts):
        p = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    resend = os.path.join(folder, f"{name}-{parts:03d}.parquet")
    pq.write_table(table.slice(0, min(step, 500)), resend)
    paths.append(resend)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_login_activity_survives_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-logins-")
    staging = os.path.join(work, "staging")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(staging)
    os.makedirs(feed_dir)
    paths = _split_feed(os.path.join(small_dir, "logins.parquet"), "logins", 4, staging)
    schema = spark.read.parquet(os.path.join(small_dir, "logins.parquet")).schema
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.link(p, os.path.join(feed_dir, os.path.basename(p)))
        stream = fd.feed(spark, feed_dir, "logins-*.parquet", schema, files_per_trigger=1)
        q = fd.run(fd.login_activity(stream), table, ckpt)
        q.awaitTermination()
    got = fd.read_keyed_table(spark, table, fd.LOGIN_KEYS).select(
        "student_id", "activity_date", "sessions", "minutes", "first_login", "last_login")
    want = fd.login_activity(spark.read.parquet(os.path.join(small_dir, "logins.parquet")))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_latest_scores_ignore_arrival_order(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-scores-")
    src = os.path.join(small_dir, "risk_scores.parquet")
    table = pq.read_table(src)
    n = table.num_rows
    # Newest rows arrive first: reverse the file order of four chunks.
    for i in range(4):
        chunk = table.slice(i * (n // 4 + 1), n // 4 + 1)
        pq.write_table(chunk, os.path.join(work, f"scores-{3 - i:03d}.parquet"))
    schema = spark.read.parquet(src).schema
    stream = fd.feed(spark, work, "scores-*.parquet", schema, files_per_trigger=1)
    q = fd.run(fd.newest_current_scores(stream), os.path.join(work, "t"), os.path.join(work, "c"))
    q.awaitTermination()
    got = fd.read_keyed_table(spark, os.path.join(work, "t"), fd.SCORE_KEYS)
    want = fd.newest_current_scores(spark.read.parquet(src))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_failing_grade_watch_matches_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-grades-")
    os.makedirs(os.path.join(work, "feed"))
    _split_feed(os.path.join(small_dir, "grades.parquet"), "grades", 3, os.path.join(work, "feed"))
    grades = spark.read.parquet(os.path.join(small_dir, "grades.parquet"))
    enrollments = spark.read.parquet(os.path.join(small_dir, "enrollments.parquet"))
    stream = fd.feed(spark, os.path.join(work, "feed"), "grades-*.parquet", grades.schema, 1)
    q = fd.run(fd.failing_by_enrollment(stream, enrollments), os.path.join(work, "t"),
               os.path.join(work, "c"))
    q.awaitTermination()
    got = fd.failing_grade_summary(fd.read_keyed_table(spark, os.path.join(work, "t"),
                                                       fd.GRADE_KEYS))
    want = fd.failing_grade_summary(fd.failing_by_enrollment(grades, enrollments))
    assert _rows(got) == _rows(want)
