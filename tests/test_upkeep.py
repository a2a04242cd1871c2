"""Merging, advisor assignment and meeting plans: their laws, and sequential versions on the tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from retainer.operators import upkeep as op
from retainer.plans import upkeep
from retainer.session import scratch_path
from retainer.sources.tables import load_tables
from tests.compare import duck


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark, data_root, tmp_path):
    folder = f"{data_root}/{request.param}"
    return load_tables(spark, folder), duck(folder), scratch_path(spark, "tests", tmp_path.name, request.param)


def test_merged_students(tables):
    t, con, root = tables
    merged, written = upkeep.merge_duplicate_students(t, root)
    people = con.execute("""
        SELECT student_id, min(student_id) OVER (PARTITION BY lower(trim(email))) AS kept_id FROM students
        WHERE regexp_matches(lower(trim(email)), '^[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}$')""").fetchall()
    gone = {i: k for i, k in people if i != k}
    rows = {r.student_id: r for r in merged.collect()}
    assert gone and {i: r.kept_id for i, r in rows.items()} == gone
    for name in op.FOLLOWING:
        counts = dict(con.execute(f"SELECT student_id, count(*) FROM (SELECT DISTINCT * FROM {name}) GROUP BY 1").fetchall())
        assert all(r[name] == counts.get(i, 0) for i, r in rows.items())
        assert written[name].count() == t[name].count()
        assert not written[name].where(written[name].student_id.isin(*gone)).count()
    assert written["students"].count() == t["students"].count() - len(gone)
    assert op.merged_students(t.with_frames(**written)).count() == 0


def test_kept_record_takes_missing_values(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd")
    people = spark.createDataFrame([(5, " A@b.org ", None, None), (3, "a@B.org", None, "x"), (9, "a@b.org", "1", "y"),
                                    (7, "bad", None, None), (8, "bad", "2", None)],
                                   "student_id long, email string, phone_number string, gender string")
    after = op.tables_after_merging(t.with_frames(students=people))["students"]
    assert sorted(map(tuple, after.collect())) == [(3, "a@B.org", "1", "x"), (7, "bad", None, None), (8, "bad", "2", None)]


def test_assigned_advisors(tables):
    t, con, root = tables
    assigned, written = upkeep.assign_advisors(t, root)
    got = {r.student_id: r for r in assigned.collect()}
    own = dict(con.execute("SELECT student_id, primary_advisor_id FROM students WHERE enrollment_status = 'Active'").fetchall())
    advisors = {a for a, in con.execute("SELECT advisor_id FROM advisors").fetchall()}
    assert got.keys() == {s for s, a in own.items() if a not in advisors}
    loads = collections.Counter(got[s].advisor_id if s in got else a for s, a in own.items())
    assert all(r.advisor_load == loads[r.advisor_id] for r in got.values())
    assert max(r.advisor_load for r in got.values()) <= min(loads[a] for a in advisors) + 1
    mixed = t.with_frames(students=t["students"].orderBy("last_name").repartition(3))
    assert set(map(tuple, op.assign_advisors(mixed).collect())) == set(map(tuple, got.values()))
    changed = written["students"].exceptAll(t["students"])
    assert {r.student_id for r in changed.collect()} == got.keys()
    assert op.assign_advisors(t.with_frames(**written)).count() == 0
    assert op.assign_advisors(t.with_frames(advisors=t["advisors"].where("false"))).count() == 0


@pytest.mark.parametrize("more", [0, 1, 3, 4, 5, 11, 40])
def test_common_level(spark, more):
    loads = [0, 2, 2, 7, 9]
    level, left = op.common_level(spark.createDataFrame(list(enumerate(loads)), "advisor_id long, load long"), more)
    after = list(loads)
    for _ in range(more):
        after[after.index(min(after))] += 1
    filled = [max(x, level) for x in loads]
    assert sum(filled) + left == sum(after) and left < max(1, sum(x <= level for x in loads))


def test_outreach_meetings(tables):
    t, _, root = tables
    meetings, written = upkeep.plan_outreach_meetings(t, root)
    advisors = {r.advisor_id for r in t["advisors"].collect()}
    students = sorted((r for r in op.unattended_high_risk_students(t).collect() if r.primary_advisor_id in advisors),
                      key=lambda r: (-r.overall_risk_score, r.student_id))
    busy = collections.defaultdict(list)
    for r in t["interventions"].where("status = 'Scheduled' AND scheduled_date IS NOT NULL").collect():
        minutes = r.duration_minutes if (r.duration_minutes or 0) >= 1 else 30
        busy[r.advisor_id].append((r.scheduled_date, r.scheduled_date + dt.timedelta(minutes=minutes)))
    half, wanted, ranks = dt.timedelta(minutes=30), {}, collections.Counter()
    for s in students:
        at, mine = dt.datetime(2024, 11, 18), busy[s.primary_advisor_id]
        while at.weekday() > 4 or not 9 <= at.hour < 17 or any(a < at + half and at < b for a, b in mine):
            at += half
        mine.append((at, at + half))
        ranks[s.primary_advisor_id] += 1
        wanted[s.student_id] = s.primary_advisor_id, ranks[s.primary_advisor_id], at
    assert wanted and {r[0]: tuple(r[1:]) for r in meetings.collect()} == wanted
    assert written["interventions"].count() == t["interventions"].count() + len(wanted) == \
        t["interventions"].count() + written["audit"].count()
    assert written["interventions"].select("intervention_id").distinct().count() == written["interventions"].count()
    accounts = t["students"].where("user_id IS NOT NULL").select("student_id").collect()
    assert written["notifications"].count() == len({r.student_id for r in accounts} & wanted.keys())
    assert op.plan_outreach_meetings(t.with_frames(interventions=written["interventions"])).count() == 0


def test_meetings_avoid_busy_times(spark):
    monday = dt.date(2024, 11, 18)
    at = lambda *when: dt.datetime(2024, 11, *when)
    busy = spark.createDataFrame([(1, "Scheduled", at(18, 9, 15), 30), (1, "Scheduled", at(18, 16, 30), 60 * 17),
                                  (1, "Completed", at(18, 12), 30), (1, "Scheduled", at(17, 8), None),
                                  (1, "Scheduled", at(24, 10), 30), (2, "Scheduled", at(25, 9), 0)],
                                 "advisor_id long, status string, scheduled_date timestamp_ntz, duration_minutes int")
    got = sorted(map(tuple, op.busy_starts(busy, monday).collect()))
    assert got == [(1, 0), (1, 1), (1, 15), (1, 16), (2, 80)]
