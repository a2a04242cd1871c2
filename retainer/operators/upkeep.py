"""Keeping the roster in order: one record per person, an advisor for everyone, a meeting for those at risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions.columns import moment, small_side
from retainer.functions.ranking import global_row_number, seeded_uniform
from retainer.operators.changes import EMAIL_PATTERN, normalized_email
from retainer.operators.interventions import unattended_high_risk_students
from retainer.sources.tables import ROW_ID

col = F.col

#: Tables whose rows follow a student to the record that stays.
FOLLOWING = ("enrollments", "logins", "payments", "counseling", "risk_scores", "interventions")


# --- students admitted twice ---------------------------------------------------------------------

def duplicate_students(students: DataFrame) -> DataFrame:
    """(student_id, kept_id) of every student who shares a well-formed email, those that stay included."""
    s = students.select("student_id", normalized_email().alias("_email")).where(col("_email").rlike(EMAIL_PATTERN))
    shared = s.groupBy("_email").agg(F.min("student_id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
    return s.join(small_side(shared.where("_n > 1")), "_email").select("student_id", "kept_id")


def merged_students(t) -> DataFrame:
    """One row per student merged into another, with how many rows of each table follow."""
    merged = duplicate_students(t["students"]).where("student_id <> kept_id")
    ids, rows = small_side(merged.select("student_id")), None
    for name in FOLLOWING:
        own = t[name].select("student_id", F.lit(name).alias("_table"), col(ROW_ID[name]).alias("_row"))
        rows = own if rows is None else rows.unionByName(own)
    # Re-sent copies share their row id; they are removed after the join has left few rows.
    moved = rows.join(ids, "student_id").distinct().groupBy("student_id").agg(
        *[F.count_if(col("_table") == name).alias(name) for name in FOLLOWING])
    return merged.join(moved, "student_id", "left").select(
        "student_id", "kept_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in FOLLOWING])


def tables_after_merging(t) -> dict[str, DataFrame]:
    """The students table without merged rows and the tables that follow, with the kept ids.

    A kept row takes what it lacks from the merged rows, lowest student_id with a value first.
    """
    students, people = t["students"], duplicate_students(t["students"])
    one = students.join(small_side(people), "student_id").groupBy("kept_id").agg(
        *[F.min_by(c, F.when(col(c).isNotNull(), col("student_id"))).alias(c)
          for c in students.columns if c != "student_id"]).withColumnRenamed("kept_id", "student_id")
    alone = students.join(small_side(people.select("student_id")), "student_id", "left_anti")
    kept = small_side(people.where("student_id <> kept_id"))
    return {"students": alone.select(*students.columns).unionByName(one)} | {
        name: t[name].join(kept, "student_id", "left").withColumn("student_id", F.coalesce("kept_id", "student_id"))
        .select(*t[name].columns) for name in FOLLOWING}


# --- students without an advisor -----------------------------------------------------------------

def assign_advisors(t, seed: int = 11) -> DataFrame:
    """An advisor for each active student whose own is missing or unknown, with even caseloads.

    The least busy advisors are filled up to one common level; who goes to whom depends
    only on ids and ``seed``. Students and free places are numbered the same way and matched
    by number, so no task sees all of either.
    """
    advisors = t["advisors"].select("advisor_id").distinct()
    active = t["students"].where(col("enrollment_status") == "Active").select("student_id", "primary_advisor_id")
    known = small_side(advisors.withColumnRenamed("advisor_id", "primary_advisor_id"))
    waiting = active.join(known, "primary_advisor_id", "left_anti").select("student_id")
    loads = advisors.join(active.groupBy(col("primary_advisor_id").alias("advisor_id")).agg(
        F.count(F.lit(1)).alias("load")), "advisor_id", "left").select(
        "advisor_id", F.coalesce("load", F.lit(0)).alias("load"))
    level, left = common_level(loads, waiting.count())
    if level is None:
        return waiting.select("student_id", F.lit(None).cast("long").alias("advisor_id"),
                              F.lit(None).cast("long").alias("advisor_load")).where("false")
    ranked = global_row_number(loads.where(col("load") <= level).withColumn("_u", seeded_uniform(seed, "advisor_id")),
                               "_u", "advisor_id", out="_turn")
    final = level + (col("_turn") <= left).cast("long")
    places = ranked.select("advisor_id", "load", final.alias("advisor_load")).where("advisor_load > load").select(
        "advisor_id", "advisor_load", F.explode(F.sequence(col("load") + 1, col("advisor_load"))).alias("_place"))
    places = places.withColumns({"_u": seeded_uniform(seed, "advisor_id", "_place"), "_id": F.struct("advisor_id", "_place")})
    places = global_row_number(places, "_u", "_id", out="_number").select("_number", "advisor_id", "advisor_load")
    students = global_row_number(waiting.withColumn("_u", seeded_uniform(seed, "student_id")), "_u", "student_id",
                                 out="_number")
    return students.join(places, "_number").select("student_id", "advisor_id", "advisor_load")


def common_level(loads: DataFrame, more: int) -> tuple[int | None, int]:
    """The load that all less busy advisors reach when ``more`` students are shared out, and how many are left over.

    Works on the number of advisors per load, which is a short list. None without advisors.
    """
    upto = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = loads.groupBy("load").agg(F.count(F.lit(1)).alias("n")).select(
        "load", F.sum("n").over(upto).alias("advisors"), F.sum(col("n") * col("load")).over(upto).alias("taken"))
    # To lift all less busy advisors to a load takes advisors * load - taken students.
    last = steps.where(col("advisors") * col("load") - col("taken") <= more).orderBy(F.desc("load")).first()
    if last is None:
        return None, 0
    share, left = divmod(more + last.taken, last.advisors)
    return share, left


def students_with_advisors(students: DataFrame, assigned: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``students`` with the assigned advisors; only changed rows get a new ``updated_at``."""
    new = assigned.select("student_id", col("advisor_id").alias("_new"))
    changed = col("_new").isNotNull()
    return students.join(new, "student_id", "left").withColumns({
        "primary_advisor_id": F.coalesce("_new", "primary_advisor_id"),
        "updated_at": F.when(changed, moment(as_of)).otherwise(col("updated_at"))}).select(*students.columns)


# --- first meetings ------------------------------------------------------------------------------

#: Half hours of a day in which meetings start, from 09:00 to 16:30, and working days of a week.
FIRST_START, STARTS, WORKDAYS = 18, 16, 5


def busy_starts(interventions: DataFrame, monday: dt.date) -> DataFrame:
    """(advisor_id, start) that scheduled interventions block; starts are numbered from ``monday``, working hours only."""
    minute = F.date_diff("scheduled_date", F.lit(monday)) * 1440 + F.hour("scheduled_date") * 60 + F.minute(
        "scheduled_date") + F.date_part(F.lit("SECOND"), col("scheduled_date")).cast("double") / 60
    length = F.when(col("duration_minutes") >= 1, col("duration_minutes")).otherwise(30)
    halves = interventions.where((col("status") == "Scheduled") & col("scheduled_date").isNotNull()).select(
        "advisor_id", F.greatest(F.floor(minute / 30), F.lit(0)).alias("first"),
        (F.ceil((minute + length) / 30) - 1).alias("last")).where("first <= last").select(
        "advisor_id", F.explode(F.sequence("first", "last")).alias("half"))
    day, of_day = F.floor(col("half") / 48), col("half") % 48 - FIRST_START
    return halves.where((day % 7 < WORKDAYS) & of_day.between(0, STARTS - 1)).select(
        "advisor_id", ((F.floor(day / 7) * WORKDAYS + day % 7) * STARTS + of_day).alias("start")).distinct()


def plan_outreach_meetings(t, monday: dt.date = dt.date(2024, 11, 18)) -> DataFrame:
    """A first meeting for each unattended high-risk student with their advisor, most urgent first.

    As all meetings are equally long, an advisor's n-th student gets their n-th free start.
    """
    advisors = small_side(t["advisors"].select("advisor_id").distinct())
    # An advisor's own students and calendar: never more than one person can meet.
    urgent = Window.partitionBy("advisor_id").orderBy(F.desc("overall_risk_score"), "student_id")
    students = unattended_high_risk_students(t).withColumnRenamed("primary_advisor_id", "advisor_id").join(
        advisors, "advisor_id").select("student_id", "advisor_id", F.row_number().over(urgent).cast("long").alias("meeting_rank"))
    busy = busy_starts(t["interventions"], monday)
    wanted = students.groupBy("advisor_id").agg(F.count(F.lit(1)).alias("n")).join(
        busy.groupBy("advisor_id").agg(F.count(F.lit(1)).alias("taken")), "advisor_id", "left")
    in_time = Window.partitionBy("advisor_id").orderBy("start")
    free = wanted.select("advisor_id", F.explode(F.sequence(
        F.lit(0).cast("long"), col("n") + F.coalesce("taken", F.lit(0)) - 1)).alias("start")).join(
        busy, ["advisor_id", "start"], "left_anti").select(
        "advisor_id", "start", F.row_number().over(in_time).cast("long").alias("meeting_rank"))
    day = F.floor(col("start") / STARTS)
    date = F.floor(day / WORKDAYS) * 7 + day % WORKDAYS
    at = F.make_dt_interval(date.cast("int"), F.lit(0), ((col("start") % STARTS + FIRST_START) * 30).cast("int"))
    return students.join(free, ["advisor_id", "meeting_rank"]).select(
        "student_id", "advisor_id", "meeting_rank",
        (moment(dt.datetime.combine(monday, dt.time())) + at).alias("scheduled_date"))


def interventions_with_meetings(interventions: DataFrame, meetings: DataFrame,
                                cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """``interventions`` followed by one scheduled row per meeting; new ids follow the students' ids."""
    top = interventions.agg(F.coalesce(F.max("intervention_id"), F.lit(0))).scalar()
    low = meetings.agg(F.min("student_id")).scalar()
    new = meetings.select(
        (top + 1 + col("student_id") - low).cast("long").alias("intervention_id"), "student_id", "advisor_id",
        F.lit("First outreach meeting").alias("title"), F.lit("High").alias("priority"), F.lit("Scheduled").alias("status"),
        "scheduled_date", F.lit("In-person").alias("method"), F.lit(30).alias("duration_minutes"),
        moment(cfg.as_of).alias("created_at"), moment(cfg.as_of).alias("updated_at"))
    return interventions.unionByName(new, allowMissingColumns=True)
