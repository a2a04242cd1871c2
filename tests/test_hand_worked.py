"""Messages, directories, views and change batches on a few rows worked out by hand.

All people, addresses and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from retainer.operators import alerts as al
from retainer.operators import changes as ch
from retainer.operators import cohorts as co
from retainer.operators import outbox as ob
from retainer.operators.quality import run_sql
from retainer.operators.views import user_directory
from retainer.session import scratch_path
from retainer.sources.tables import load_tables

NOW = dt.datetime(2024, 11, 15)
STUDENTS = [
    {"student_id": 1, "user_id": 11, "first_name": "Ana", "last_name": "Diaz", "email": "ana@x.edu", "banner_id": "B1",
     "primary_advisor_id": 7, "classification": "Senior", "first_generation_student": True,
     "updated_at": dt.datetime(2024, 1, 2)},
    {"student_id": 2, "user_id": None, "first_name": "Bo", "last_name": "Kann", "email": "bo@x.edu", "banner_id": "B2",
     "primary_advisor_id": None, "classification": "Junior", "first_generation_student": False},
    {"student_id": 3, "user_id": 13, "first_name": "Cy", "last_name": "Lee", "email": "cy@x.edu", "banner_id": "B3",
     "primary_advisor_id": 7, "classification": None, "updated_at": dt.datetime(2024, 3, 4)}]
ADVISORS = [{"advisor_id": 7, "user_id": 27, "first_name": "Di", "last_name": "Moe", "email": "di@x.edu"}]
SCORES = [
    {"risk_score_id": 1, "student_id": 1, "overall_risk_score": 0.8, "risk_category": "Critical", "is_current": True,
     "score_calculation_date": NOW},
    {"risk_score_id": 2, "student_id": 2, "overall_risk_score": 0.32, "risk_category": "High", "is_current": True,
     "score_calculation_date": NOW},
    {"risk_score_id": 3, "student_id": 3, "overall_risk_score": 0.1, "risk_category": "Low", "is_current": True,
     "score_calculation_date": NOW}]
MEETINGS = [
    {"intervention_id": 50, "student_id": 1, "advisor_id": 7, "title": "Check-in", "status": "Scheduled",
     "scheduled_date": dt.datetime(2024, 11, 16, 9, 30), "notes": "first"},
    {"intervention_id": 51, "student_id": 2, "advisor_id": 7, "title": "Tutoring", "status": "Scheduled",
     "scheduled_date": dt.datetime(2024, 11, 20, 14, 0)},
    {"intervention_id": 52, "student_id": 2, "advisor_id": 7, "title": "Past", "status": "Scheduled",
     "scheduled_date": dt.datetime(2024, 11, 1)}]
SESSIONS = [{"login_id": i, "student_id": 1, "login_timestamp": dt.datetime(2024, 11, i), "session_duration_minutes": 10}
            for i in (1, 2)]
SESSIONS.append(SESSIONS[0])  # sent twice


@pytest.fixture(scope="module")
def t(spark, data_root):
    """The tables' own columns with only the rows above."""
    tables = load_tables(spark, f"{data_root}/sf0.001")
    given = {"students": STUDENTS, "advisors": ADVISORS, "risk_scores": SCORES, "interventions": MEETINGS,
             "logins": SESSIONS, "counseling": [
                 {"counseling_id": 1, "student_id": 1, "visit_date": dt.date(2024, 10, 1), "notes": "private"}]}
    frames = {name: spark.createDataFrame([tuple(r.get(c) for c in tables[name].columns) for r in rows],
                                          tables[name].schema) for name, rows in given.items()}
    empty = {name: tables[name].where("false") for name in ("enrollments", "grades", "attendance", "payments")}
    return tables.with_frames(**frames, **empty)


def dicts(df, *keys: str) -> dict:
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_alert_outbox(spark, t):
    alerts = spark.createDataFrame([(1, 0.8), (2, 0.9)], "student_id long, risk_score double")
    risks = spark.createDataFrame([(1, 1.0, 0.7, 0.0, 0.5)], "student_id long, computed_academic_risk double, "
                                  "computed_engagement_risk double, computed_financial_risk double, "
                                  "computed_wellness_risk double")
    got = dicts(ob.build_alert_outbox(t, alerts, risks), "message_kind", "related_id")
    assert {k: (r["to_email"], r["priority"]) for k, r in got.items()} == {
        ("high_risk_alert", 1): ("di@x.edu", 5),  # student 2 has no advisor
        ("intervention_scheduled", 50): ("ana@x.edu", 4), ("intervention_scheduled", 51): ("bo@x.edu", 4),
        ("reminder", 50): ("di@x.edu", 4)}
    assert got["high_risk_alert", 1]["body_text"] == (
        "Student Ana Diaz has a risk score of 80.0%. Academic 100%, engagement 70%, financial 0%, wellness 50%.")
    assert "Saturday, November 16, 2024 at 09:30" in got["reminder", 50]["body_text"]
    assert {(r["status"], r["retry_count"], r["created_at"]) for r in got.values()} == {("Pending", 0, NOW)}


def test_warning_digest(spark, t):
    profiles = spark.createDataFrame([(1, 1.5, 0.6, 0.3, "High"), (2, 2.4, 0.9, 0.9, None), (3, 4.0, 1.0, 1.0, "Low")],
                                     "student_id long, gpa double, attendance_rate double, engagement_score double, "
                                     "risk_level string")
    warnings = spark.createDataFrame([(1, 2, "Severe Attendance", "b"), (1, 1, "Academic Probation", "a"),
                                      (2, 1, "Low GPA", "c")],
                                     "student_id long, position int, warning_type string, message string")
    got = dicts(ob.warning_digest(t, profiles, warnings), "student_id", "recipient")
    assert got.keys() == {(1, "advisor"), (1, "student"), (2, "student")}
    to_advisor = got[1, "advisor"]
    assert to_advisor["to_email"] == "di@x.edu" and to_advisor["warning_types"] == ["Academic Probation",
                                                                                  "Severe Attendance"]
    assert to_advisor["body_text"] == ("Early warnings for Ana Diaz (risk level High)\n- Academic Probation: a\n"
                                       "- Severe Attendance: b\nGPA 1.50, attendance 60%, engagement 0.30")
    assert "Severe" not in got[1, "student"]["body_text"] and got[2, "student"]["to_email"] == "bo@x.edu"


def test_student_directory(t):
    everyone = co.student_directory(t, search=None, bands=None).orderBy("position").collect()
    assert [(r["position"], r["student_id"], r["score_100"]) for r in everyone] == [
        (1, 1, pytest.approx(80)), (2, 2, pytest.approx(32)), (3, 3, pytest.approx(10))]
    assert [(r["requires_intervention"], r["immediate_action"], r["open_interventions"]) for r in everyone] == [
        (True, True, 1), (True, False, 2), (False, False, 0)]
    ids = lambda **wanted: [r["student_id"] for r in co.student_directory(t, **wanted).orderBy("position").collect()]
    assert ids(search="AN") == [1, 2] and ids(search="3", bands=None) == [3] and ids(search=None, bands=("Low",)) == [3]
    assert ids(search=None, first_generation=False) == [2] and ids(search=None, classifications=("Senior",)) == [1]


def test_role_scoped_view(t):
    staff = dicts(co.role_scoped_view(t), "student_id")
    assert staff.keys() == {(1,), (2,), (3,)} and "notes" not in staff[1,]
    assert (staff[1,]["logins"], staff[1,]["login_minutes"], staff[1,]["counseling_visits"]) == (2, 20, 1)
    assert staff[2,]["overall_risk_score"] == 0.32 and staff[2,]["logins"] is None
    own = co.role_scoped_view(t, "student", 1).collect()
    assert [(r["student_id"], r["logins"], r["overall_risk_score"], r["risk_category"]) for r in own] == [
        (1, 2, None, None)]
    assert co.role_scoped_view(t, "student").count() == 0


def test_top_risk_students(spark, t):
    flags = ", ".join(f"{c} int" for c in ("rule1_gpa_below_2", "rule2_attendance_below_80", "rule5_high_balance",
                                           "rule9_high_severity"))
    features = spark.createDataFrame([(1, 0.5, 0, 0, 0, 0), (2, 0.5, 1, 0, 0, 0), (3, 0.34, 1, 1, 1, 1)],
                                     f"student_id long, computed_overall_risk double, {flags}")
    top = lambda k: [tuple(r) for r in al.top_risk_students(t, features, k).collect()]
    assert top(5) == [(1, 1, "Ana Diaz", 0.5), (2, 2, "Bo Kann", 0.5)] and top(1) == [(1, 1, "Ana Diaz", 0.5)]


def test_sql_parameters_are_values_not_text(spark, t):
    query = "SELECT student_id FROM students WHERE last_name = :name"
    assert [r[0] for r in run_sql(spark, t, query, {"name": "Lee"}).collect()] == [3]
    assert run_sql(spark, t, query, {"name": "x' OR '1' = '1"}).count() == 0


def test_user_directory(t):
    rows = user_directory(t).collect()
    assert [(r["user_id"], r["role"]) for r in rows] == [(13, "student"), (11, "student"), (27, "advisor")]
    assert not {"password", "password_hash"} & set(rows[0].asDict())


def test_requested_interventions(spark, t):
    requests = spark.createDataFrame(
        [(5, 1, 7, 2, None, None, None, False), (7, 2, 7, None, "Talk", "Low", "Phone", False),
         (8, 2, 7, 2, None, None, None, True)],
        "request_id long, student_id long, advisor_id long, intervention_type_id long, title string, priority string, "
        "method string, bulk boolean").selectExpr("*", "null as description", "timestamp_ntz'2024-12-01' scheduled_date")
    got = dicts(ch.create_interventions(spark, t["interventions"], requests, NOW), "intervention_id")
    assert got.keys() == {(50,), (51,), (52,), (53,), (55,), (56,)}
    assert [tuple(got[i,][c] for c in ("title", "priority", "method", "status")) for i in (53, 55, 56)] == [
        ("Tutoring Referral", "High", "In-person", "Scheduled"), ("Talk", "Low", "Phone", "Scheduled"),
        ("Tutoring Referral", "Medium", "In-person", "Scheduled")]
    with pytest.raises(ValueError):
        ch.create_interventions(spark, t["interventions"], requests.selectExpr(
            "request_id", "student_id", "advisor_id", "99L as intervention_type_id", "title", "description", "priority",
            "method", "bulk", "scheduled_date"), NOW)


def test_completed_interventions(spark, t):
    outcomes = spark.createDataFrame(
        [(50, dt.datetime(2024, 11, 14), "went well", 5, None, 30), (99, None, "unknown", 1, None, 1)],
        "intervention_id long, completed_date timestamp_ntz, outcome_assessment string, success_rating int, "
        "student_response string, duration_minutes int")
    got = dicts(ch.complete_interventions(t["interventions"], outcomes, NOW), "intervention_id")
    before = dicts(t["interventions"], "intervention_id")
    assert got[50,] == before[50,] | {"status": "Completed", "completed_date": dt.datetime(2024, 11, 14),
                                      "outcome_assessment": "went well", "success_rating": 5, "duration_minutes": 30,
                                      "updated_at": NOW}
    assert got.keys() == before.keys() and got[51,] == before[51,]


def test_scheduled_follow_ups(spark, t):
    requests = spark.createDataFrame([(50, dt.date(2024, 12, 1), "call again"), (51, dt.date(2024, 12, 2), None)],
                                     "intervention_id long, follow_up_date date, notes string")
    got = dicts(ch.schedule_follow_ups(t["interventions"], requests, NOW), "intervention_id")
    assert [(got[i,]["follow_up_required"], got[i,]["follow_up_date"], got[i,]["notes"]) for i in (50, 51, 52)] == [
        (True, dt.date(2024, 12, 1), "first\ncall again"), (True, dt.date(2024, 12, 2), None), (None, None, None)]


def test_weekly_run_writes_its_files(spark, small_dir):
    from retainer.plans.scoring import weekly_run
    from retainer.session import folder_names
    root = scratch_path(spark, "tests", uuid.uuid4().hex)
    frames = weekly_run(spark, small_dir, export_root=root)
    run = next(n for n in folder_names(spark, f"{root}/2024-11-15"))
    folder = f"{root}/2024-11-15/{run}"
    scored = {r["student_id"]: r["risk_score"] for r in frames["predictions"].collect()}
    saved = spark.read.option("header", True).csv(f"{folder}/predictions").collect()
    assert len(saved) == len(scored) and len(scored) == spark.read.parquet(f"{small_dir}/students.parquet").count()
    high = {i for i, s in scored.items() if s >= 0.35}
    alerts = spark.read.option("header", True).option("multiLine", True).csv(f"{folder}/alerts")
    assert {int(next(r[c] for c in alerts.columns if c.lower().replace("_", "") == "studentid"))
            for r in alerts.collect()} == high
    summary = [json.loads(r[0]) for r in spark.read.text(f"{folder}/summary").collect()]
    assert summary
    history = spark.read.parquet(*[f"{root}/risk_scores/batch=2024-11-15/{n}" for n in folder_names(
        spark, f"{root}/risk_scores/batch=2024-11-15") if n.startswith("rows-")])
    current = history.where("term_id = 20 and is_current")
    assert current.count() == len(scored) and current.select("student_id").distinct().count() == len(scored)
