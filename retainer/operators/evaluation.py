"""Whether risk scores foresaw who left, whether help kept students, and how engagement moves by week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions import ratio
from retainer.functions.columns import moment
from retainer.operators.metrics import roc_auc
from retainer.sources.tables import distinct_rows

col = F.col

#: Score rows scale to whole thousandths, so that equal risks can be compared exactly.
STEPS = 1000


def followed_students(t, terms: tuple[int, ...], now: int) -> DataFrame:
    """Students not graduated, with their first score of each term and whether they study in term ``now``."""
    first = distinct_rows(t, "risk_scores", "student_id", "term_id", "score_calculation_date", "overall_risk_score",
                          "risk_category", where=col("term_id").isin(*terms)).groupBy("student_id", "term_id").agg(
        F.min(F.struct("score_calculation_date", "risk_score_id", "overall_risk_score", "risk_category")).alias("f"))
    here = distinct_rows(t, "enrollments", "student_id", "term_id", where=col("term_id") == now).select(
        "student_id", F.lit(True).alias("_here")).distinct()
    s = t["students"].where(~col("enrollment_status").eqNullSafe("Graduated")).select(
        "student_id", "classification", "first_generation_student", "international_student")
    return s.join(first, "student_id").join(here, "student_id", "left").select(
        *s.columns, "term_id", col("f.score_calculation_date").alias("scored_at"),
        col("f.overall_risk_score").alias("score"), col("f.risk_category").alias("risk_category"),
        col("_here").isNotNull().alias("retained"))


def score_outcome_review(t, terms: tuple[int, ...] = (16, 17, 18), now: int = DEFAULT.term) -> DataFrame:
    """How well each term's first scores told who would be gone by term ``now``, overall and per student group."""
    def group(dimension: str, value) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"))

    groups = F.array(group("all", F.lit(None)), *(group(c, col(c)) for c in (
        "first_generation_student", "international_student", "classification")))
    rows = followed_students(t, terms, now).select(
        "term_id", "score", (~col("retained")).cast("int").alias("departed"),
        col("risk_category").isin("High", "Critical").alias("flagged"), F.inline(groups))
    # Null values form a group of their own; as text the key joins them too.
    rows = rows.withColumn("_key", F.to_json(F.struct("term_id", "dimension", "value")))
    gone = col("departed") == 1
    counts = rows.groupBy("_key", "term_id", "dimension", "value").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(gone).alias("departed"), F.count_if("flagged").alias("flagged"),
        F.count_if(gone & col("flagged")).alias("caught"))
    return counts.join(roc_auc(rows, "score", "departed", ("_key",)), "_key").select(
        "term_id", "dimension", "value", "students", "departed", "flagged", "caught",
        ratio(col("caught"), col("departed")).alias("recall"), ratio(col("caught"), col("flagged")).alias("precision"),
        ratio(col("flagged") - col("caught"), col("students") - col("departed")).alias("false_alarm_rate"), "auc")


def nearest_controls(asked: DataFrame, controls: DataFrame) -> DataFrame:
    """For each (classification, baseline) asked for, what became of the controls with the nearest baseline.

    Controls are totalled per classification and baseline first, so however many students
    there are, a classification has at most one row per thousandth of risk to pass through.
    """
    bins = (controls.groupBy("classification", "baseline").agg(
                F.count(F.lit(1)).alias("n"), F.count_if("retained").alias("kept"))
            .unionByName(asked.select("classification", "baseline").distinct(), allowMissingColumns=True)
            .groupBy("classification", "baseline").agg(F.max("n").alias("n"), F.max("kept").alias("kept")))
    by_risk = Window.partitionBy("classification").orderBy("baseline")
    some = F.when(col("n").isNotNull(), F.struct("baseline", "n", "kept"))
    near = bins.select(
        "classification", "baseline",
        F.last(some, ignorenulls=True).over(by_risk.rowsBetween(Window.unboundedPreceding, 0)).alias("lower"),
        F.first(some, ignorenulls=True).over(by_risk.rowsBetween(0, Window.unboundedFollowing)).alias("upper"))
    near = near.withColumn("distance", F.least(col("baseline") - col("lower.baseline"),
                                               col("upper.baseline") - col("baseline")))
    low = col("baseline") - col("lower.baseline") == col("distance")
    high = (col("upper.baseline") - col("baseline") == col("distance")) & (col("distance") > 0)

    def total(field: str) -> Column:
        return F.when(low, col(f"lower.{field}")).otherwise(0) + F.when(high, col(f"upper.{field}")).otherwise(0)

    return near.select("classification", "baseline", "distance", F.try_divide(total("kept"), total("n")).alias("share"))


def intervention_retention_effect(t, term: int = 16, now: int = DEFAULT.term,
                                  until: dt.date = dt.date(2023, 12, 13)) -> DataFrame:
    """Retention of students helped after their first score of ``term``, against unhelped ones at the same risk.

    A student's controls are all unhelped students of the same classification whose score was
    nearest. One row per template of the interventions completed by ``until``.
    """
    base = followed_students(t, (term,), now).withColumn("baseline", F.round(col("score") * STEPS).cast("int"))
    end = moment(dt.datetime.combine(until + dt.timedelta(days=1), dt.time()))
    done = distinct_rows(t, "interventions", "student_id", "intervention_type_id", "status", "completed_date").where(
        (col("status") == "Completed") & (col("completed_date") < end))
    helped = done.join(base, "student_id").where(col("completed_date") > col("scored_at"))
    controls = base.join(helped.select("student_id").distinct(), "student_id", "left_anti")
    near = nearest_controls(helped, controls).withColumnsRenamed({"classification": "_c", "baseline": "_b"})
    # The office keeps a handful of templates: a table of fixed size.
    types = F.broadcast(t["intervention_types"].select("intervention_type_id", "type_name", "category"))
    students = helped.join(types, "intervention_type_id", "left").select(
        "type_name", "category", "student_id", "classification", "baseline", "retained").distinct()
    matched = students.join(near, col("classification").eqNullSafe(col("_c")) & (col("baseline") == col("_b")), "left")
    return matched.groupBy("type_name", "category").agg(
        F.count(F.lit(1)).alias("helped"), F.count("share").alias("matched"),
        F.avg(F.when(col("share").isNotNull(), col("retained").cast("int"))).alias("helped_rate"),
        F.avg("share").alias("control_rate"), F.avg("distance").alias("mean_distance"))


def online_minutes(sessions: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Minutes per student and day with at least one session open, from ``start`` for ``days`` days.

    Sessions are cut at midnight, so overlaps are settled within one student's day and an
    account that many share is spread over as many groups as there are days.
    """
    seconds = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), col(c)).cast("double")
    day = lambda c: F.date_diff(c, F.lit(start))
    pieces = sessions.where(col("logout_timestamp") > col("login_timestamp")).select(
        "student_id", "login_timestamp", "logout_timestamp",
        F.greatest(day("login_timestamp"), F.lit(0)).alias("_first"),
        F.least(day("logout_timestamp"), F.lit(days - 1)).alias("_last")).where("_first <= _last").select(
        "*", F.explode(F.sequence("_first", "_last")).alias("day")).select(
        "student_id", "day",
        F.when(day("login_timestamp") == col("day"), seconds("login_timestamp")).otherwise(0.0).alias("begin"),
        F.when(day("logout_timestamp") == col("day"), seconds("logout_timestamp")).otherwise(86400.0).alias("end"))
    earlier = (Window.partitionBy("student_id", "day").orderBy("begin", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    new = col("end") - F.greatest(col("begin"), F.max("end").over(earlier))
    return (pieces.select("student_id", "day", F.greatest(new, F.lit(0.0)).alias("new"))
            .groupBy("student_id", "day").agg((F.sum("new") / 60).alias("minutes")))


def weekly_engagement(t, cfg: RetentionConfig = DEFAULT, start: dt.date = dt.date(2024, 8, 12)) -> DataFrame:
    """Time online, the usual time before, and classes attended per student and week of the current term."""
    days = (cfg.as_of_date - start).days
    week = lambda day: F.floor(day / 7).cast("int") + 1
    enrolled = distinct_rows(t, "enrollments", "student_id", "term_id", where=col("term_id") == cfg.term).select(
        "enrollment_id", "student_id")
    weeks = F.explode(F.sequence(F.lit(1), F.lit(-(-days // 7)))).alias("week")
    roster = t["students"].select("student_id").join(enrolled, "student_id", "left_semi").select("student_id", weeks)
    # Re-sent sessions overlap their first copy, so they add nothing.
    online = online_minutes(t["logins"].select("student_id", "login_timestamp", "logout_timestamp"), start, days)
    online = online.groupBy("student_id", week(col("day")).alias("week")).agg(F.sum("minutes").alias("minutes"))
    held = distinct_rows(t, "attendance", "enrollment_id", "class_date", "status", where=(
        col("class_date") >= F.lit(start)) & (col("class_date") < F.lit(cfg.as_of_date)))
    classes = (held.groupBy("enrollment_id", week(F.date_diff("class_date", F.lit(start))).alias("week")).agg(
                   F.count(F.lit(1)).alias("classes"), F.count_if(col("status") == "Present").alias("attended"))
               .join(enrolled, "enrollment_id").groupBy("student_id", "week")
               .agg(F.sum("classes").alias("classes"), F.sum("attended").alias("attended")))
    before = Window.partitionBy("student_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    filled = roster.join(online, ["student_id", "week"], "left").join(classes, ["student_id", "week"], "left").select(
        "student_id", "week", F.coalesce("minutes", F.lit(0.0)).alias("online_minutes"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("classes", "attended")])
    return filled.select("student_id", "week", "online_minutes", F.avg("online_minutes").over(before).alias("usual_minutes"),
                         "classes", "attended")
