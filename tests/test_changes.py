"""Change operators against brute-force Python versions on small built rows and the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
from pyspark.sql import functions as F

from retainer.operators import changes as ch
from retainer.operators import quality as qa
from retainer.plans.migration import first_inserted
from retainer.sources.tables import load_tables

AS_OF = dt.datetime(2024, 11, 15)


def test_first_inserted_matches_sequential_inserts(spark):
    # Rows in file order with clashing keys (made up for the test): a row is kept only if
    # none of its key values was taken by an earlier kept row.
    rows = [(1, 1, "a"), (2, 1, "b"), (3, 2, "b"), (4, 3, "c"), (5, 3, "d"), (6, 4, "d"),
            (7, 5, None), (8, 6, None), (9, 2, "e")]
    df = spark.createDataFrame(rows, "pos long, id long, code string")
    kept = {r.pos for r in first_inserted(df, [("id",), ("code",)], "pos").collect()}
    taken_id, taken_code, expect = set(), set(), set()
    for pos, i, c in rows:
        if i in taken_id or (c is not None and c in taken_code):
            continue
        expect.add(pos)
        taken_id.add(i)
        if c is not None:
            taken_code.add(c)
    assert kept == expect


def test_rows_that_share_no_key_stay_where_they_are(spark):
    rows = spark.range(20).selectExpr("id", "if(id > 5, id, null) AS code", "id AS pos")
    assert first_inserted(rows, [("id",), ("code",)], "pos").sameSemantics(rows)


def test_only_contested_rows_are_compared(spark):
    # Ids 0 and 10 share a code, 3 comes twice, 11 to 19 have no code.
    rows = spark.range(20).selectExpr("id", "if(id < 11, id % 10, null) AS code", "id AS pos")
    rows = rows.unionByName(rows.where("id = 3").withColumn("pos", F.lit(99)))
    assert sorted(r.id for r in qa._contested_ids(rows, [("id",), ("code",)]).collect()) == [0, 3, 10]
    kept = first_inserted(rows, [("id",), ("code",)], "pos").collect()
    assert sorted(r.pos for r in kept) == [i for i in range(20) if i != 10]


def test_rows_without_an_id_conflict_on_other_keys_only(spark):
    rows = [(1, None, "a"), (2, None, "a"), (3, None, None), (4, None, None), (5, 7, "a"), (6, 7, "b"), (7, 7, "c")]
    df = spark.createDataFrame(rows, "pos long, id long, code string")
    assert sorted(r.pos for r in first_inserted(df, [("id",), ("code",)], "pos").collect()) == [1, 3, 4, 6]


def test_insert_if_absent_is_idempotent(spark, small_dir):
    rows = qa.with_file_order(load_tables(spark, small_dir)["enrollments"])
    keys = [("enrollment_id",), ("student_id", "course_id", "term_id")]
    once = qa.insert_if_absent(rows.limit(0), rows, keys, "_file_order")
    twice = qa.insert_if_absent(once, rows, keys, "_file_order")
    assert once.count() == twice.count()
    assert once.select("enrollment_id").distinct().count() == once.count()


def test_loading_sends_no_table_to_the_driver(spark):
    # Ids 0 to 9 are there already; 15 to 19 clash with earlier codes.
    rows = spark.range(20).select("id", (F.col("id") % 15).alias("code"), F.col("id").alias("pos"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        once = qa.insert_if_absent(rows.limit(0), rows.where("id < 10"), [("id",), ("code",)], "pos")
        loaded = qa.insert_if_absent(once, rows, [("id",), ("code",)], "pos")
        assert sorted(r.id for r in loaded.collect()) == list(range(15))
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_apply_changes_patches_inserts_and_can_set_null(spark):
    base = spark.createDataFrame([(1, "a", "x", None), (2, "b", "y", None)],
                                 "k long, v string, w string, updated_at timestamp_ntz")
    changes = spark.createDataFrame(
        [(1, "update", ["w"], None, None), (3, "insert", ["v", "w"], "c", "z"),
         (4, "update", ["v"], "nope", None)],
        "k long, op string, set_columns array<string>, v string, w string")
    out = {r.k: r for r in ch.apply_changes(base, changes, "k", AS_OF).collect()}
    assert out[1].v == "a" and out[1].w is None and out[1].updated_at == AS_OF
    assert out[2].updated_at is None
    assert out[3].v == "c" and 4 not in out


def test_status_events_append_notes_in_time_order(spark):
    base = spark.createDataFrame(
        [(1, "Scheduled", None, None, None), (2, "Scheduled", "kept", None, None)],
        "intervention_id long, status string, notes string, completed_date timestamp_ntz, "
        "updated_at timestamp_ntz")
    t1, t2 = dt.datetime(2024, 11, 1, 9), dt.datetime(2024, 11, 2, 9)
    events = spark.createDataFrame(
        [(1, "Completed", "done", t2), (1, "In Progress", "started", t1), (2, "Cancelled", None, t1)],
        "intervention_id long, status string, note string, event_time timestamp_ntz")
    out = {r.intervention_id: r for r in ch.update_intervention_status(base, events).collect()}
    assert out[1].status == "Completed" and out[1].completed_date == t2
    assert out[1].notes == "[2024-11-01 09:00:00] started\n[2024-11-02 09:00:00] done"
    assert out[2].status == "Cancelled" and out[2].notes == "kept"


def test_audit_rows_parse_to_changed_values(spark, small_dir):
    history = load_tables(spark, small_dir)["risk_scores"]
    after = history.withColumn("is_current", F.lit(False))
    rows = ch.audit_records(history.select(*after.columns), after, "risk_score_id",
                            "risk_scores", AS_OF).collect()
    changed = history.where(F.col("is_current") | F.col("is_current").isNull()).count()
    assert len(rows) == changed
    for r in rows[:50]:
        assert r.action == "UPDATE"
        assert json.loads(r.new_values) == {"is_current": False}
        assert set(json.loads(r.old_values)) == {"is_current"}


def test_validate_emails_matches_sequential_check(spark, data_root):
    d = os.path.join(data_root, "odd")
    t = load_tables(spark, d)
    got = {r.student_id: r.status for r in ch.validate_registrations(
        qa.with_file_order(t["students"]), t["advisors"], "_file_order").collect()}
    students = pd.read_parquet(os.path.join(d, "students.parquet"))
    advisors = pd.read_parquet(os.path.join(d, "advisors.parquet"))

    def norm(e):
        return e.strip(" ").lower()

    registered = {norm(e) for e in advisors["email"]}
    pattern = re.compile(ch.EMAIL_PATTERN)
    for sid, email in zip(students["student_id"], students["email"]):
        if not pattern.search(email):
            want = "malformed"
        elif norm(email) in registered:
            want = "duplicate"
        else:
            want = "valid"
            registered.add(norm(email))
        assert got[sid] == want, (sid, email)


def test_record_risk_scores_laws(spark, small_dir):
    t = load_tables(spark, small_dir)
    batch = ch.score_batch(t["students"].select(
        "student_id", F.lit(0.4).alias("overall"), F.lit(0.5).alias("academic"),
        F.lit(0.1).alias("engagement"), F.lit(0.2).alias("financial"),
        F.lit(0.0).alias("wellness")))
    out = ch.record_risk_scores(t["risk_scores"], batch)
    assert out.count() == t["risk_scores"].count() + batch.count()
    current = (out.where(F.col("term_id") == 20).where(F.col("is_current"))
               .groupBy("student_id").count())
    assert current.where(F.col("count") != 1).count() == 0
    assert out.select("risk_score_id").distinct().count() == out.count()


def test_migration_rerun_leaves_tables_unchanged(spark, data_root, tmp_path):
    from retainer.plans.migration import ORDER, migrate_tables
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    dest = str(tmp_path / "dest")
    first = {r.table_name: r for r in migrate_tables(spark, t, dest).collect()}

    def snapshot():
        out = {}
        for name in ORDER:
            try:
                df = spark.read.parquet(f"{dest}/{name}")
            except Exception:
                continue
            out[name] = sorted(tuple(str(v) for v in r) for r in df.collect())
        return out

    before = snapshot()
    second = {r.table_name: r for r in migrate_tables(spark, t, dest).collect()}
    assert snapshot() == before
    for name, r in first.items():
        if r.status == "loaded" and name != "intervention_types":
            assert r.rows_loaded + r.rows_rejected == r.rows_read
            assert second[name].rows_loaded == 0


def test_warnings_become_pending_interventions_with_new_ids(spark, small_dir):
    from retainer.operators import warnings as wa
    t = load_tables(spark, small_dir)
    warnings = wa.student_warnings(wa.warning_profiles(t))
    out = ch.warnings_to_interventions(t, warnings, AS_OF).toPandas()
    advised = {r.student_id for r in t["students"].where(F.col("primary_advisor_id").isNotNull())
               .select("student_id").collect()}
    expected = warnings.where(F.col("student_id").isin(list(advised))).count()
    assert len(out) == expected
    existing = {r.intervention_id for r in t["interventions"].select("intervention_id").collect()}
    assert out["intervention_id"].is_unique and not (set(out["intervention_id"]) & existing)
    assert set(out["status"]) == {"Pending"} and set(out["method"]) == {"In-person"}
    assert set(out["priority"]) <= {"Critical", "High", "Medium"}


def test_provision_accounts_matches_pandas(spark, data_root):
    d = os.path.join(data_root, "odd")
    t = load_tables(spark, d)
    got = ch.provision_accounts(t["students"], t["advisors"]).toPandas()
    students = pd.read_parquet(os.path.join(d, "students.parquet"))
    advisors = pd.read_parquet(os.path.join(d, "advisors.parquet"))

    def norm(e):
        return e.strip(" ").lower()

    existing = {norm(e) for e in advisors["email"]}
    existing |= {norm(e) for e in students.loc[students["user_id"].notna(), "email"]}
    pending = students[students["user_id"].isna()].assign(key=lambda x: x["email"].map(norm))
    want = pending[~pending["key"].isin(existing)].groupby("key")["student_id"].min()
    assert dict(zip(got["email"], got["student_id"])) == want.to_dict()
    taken = set(students["user_id"].dropna()) | set(advisors["user_id"])
    assert got["user_id"].is_unique and not (set(got["user_id"]) & taken)
    assert set(got["role"]) <= {"student"}


def test_intervention_statistics_on_an_empty_period(spark, small_dir):
    from retainer.operators.interventions import intervention_statistics
    t = load_tables(spark, small_dir)
    r = intervention_statistics(t, dt.datetime(2030, 1, 1), dt.datetime(2030, 2, 1)).first()
    assert (r.total, r.completed, r.scheduled, r.in_progress, r.cancelled, r.unique_students) == \
        (0, 0, 0, 0, 0, 0)
    assert r.avg_rating is None and r.avg_duration is None
    assert r.success_rate == 0.0 and r.completion_rate == 0.0


def test_delivery_results_update_sent_and_failed_messages(spark):
    from retainer.operators import outbox as ob
    # Queue rows and delivery outcomes are made up for the test.
    queue = spark.createDataFrame(
        [("reminder", 1, "a@x.edu", 4, "Pending", 0), ("reminder", 2, "bad", 4, "Pending", 2),
         ("reminder", 3, "c@x.edu", 4, "Pending", 0)],
        "message_kind string, related_id long, to_email string, priority int, status string, "
        "retry_count int")
    results = spark.createDataFrame(
        [("reminder", 1, True, None, AS_OF), ("reminder", 2, False, "invalid", AS_OF)],
        "message_kind string, related_id long, success boolean, error string, "
        "attempted_at timestamp_ntz")
    out = {r.related_id: r for r in ob.apply_delivery_results(queue, results).collect()}
    assert out[1].status == "Sent" and out[1].sent_at == AS_OF and out[1].retry_count == 0
    assert out[2].status == "Pending" and out[2].retry_count == 3 and out[2].error_message == "invalid"
    assert out[3].status == "Pending" and out[3].sent_at is None
    batch = ob.next_outbox_batch(ob.apply_delivery_results(queue, results).withColumn(
        "created_at", F.lit(AS_OF).cast("timestamp_ntz")))
    assert [r.related_id for r in batch.collect()] == [3]


def test_unread_top_five_and_mark_read(spark):
    from retainer.operators import outbox as ob
    # Notification rows are made up for the test; user 1 is very busy.
    rows = [(i, 1, i, False, dt.datetime(2024, 11, 1) + dt.timedelta(hours=i), None)
            for i in range(1, 200)]
    rows += [(500, 2, 500, False, None, None), (501, 2, 501, True, AS_OF, AS_OF)]
    n = spark.createDataFrame(rows, "notification_id long, user_id long, related_entity_id long, "
                                    "is_read boolean, created_at timestamp_ntz, "
                                    "read_at timestamp_ntz")
    out = {r.user_id: r for r in ob.unread_notifications(n).collect()}
    assert out[1].unread_count == 199 and list(out[1].newest) == [199, 198, 197, 196, 195]
    assert out[2].unread_count == 1 and list(out[2].newest) == [500]
    receipts = spark.createDataFrame([(199, AS_OF), (199, AS_OF - dt.timedelta(days=1))],
                                     "notification_id long, read_at timestamp_ntz")
    marked = {r.notification_id: r for r in ob.mark_notifications_read(n, receipts).collect()}
    assert marked[199].is_read and marked[199].read_at == AS_OF - dt.timedelta(days=1)
    assert not marked[198].is_read and marked[501].read_at == AS_OF
