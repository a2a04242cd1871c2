"""Cohort analytics for the retention office: distributions, gaps, KPIs and student views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions import full_name, ratio
from retainer.functions.ranking import global_row_number
from retainer.operators.features import grades_by_enrollment, student_gpa
from retainer.operators.views import latest_risk_score, position_by_sort
from retainer.sources.tables import distinct_rows

col = F.col
CATEGORIES = ("Critical", "High", "Medium", "Low")
AT_RISK = ("High", "Critical")


def risk_distribution(spark: SparkSession, t) -> DataFrame:
    latest = latest_risk_score(t)
    counts = latest.groupBy("risk_category").agg(F.count(F.lit(1)).alias("students"))
    total = latest.agg(F.count(F.lit(1))).scalar()
    order = spark.createDataFrame([(i + 1, c) for i, c in enumerate(CATEGORIES)],
                                  "severity_order int, risk_category string")
    out = order.join(counts, "risk_category", "left")
    students = F.coalesce(col("students"), F.lit(0)).cast("long")
    return out.select("severity_order", "risk_category", students.alias("students"),
                      ratio(students, total, 0.0).alias("share"))


def _scored_students(t) -> DataFrame:
    latest = latest_risk_score(t).select("student_id", "risk_category", "overall_risk_score")
    return t["students"].join(latest, "student_id")


def risk_by_classification(t) -> DataFrame:
    gpa = student_gpa(t).select("student_id", "gpa")
    return (_scored_students(t).join(gpa, "student_id")
            .groupBy("classification", "risk_category")
            .agg(F.count(F.lit(1)).alias("students"), F.avg("gpa").alias("mean_gpa")))


def equity_gaps(t) -> DataFrame:
    s = _scored_students(t).select(
        "student_id", col("risk_category").isin(*AT_RISK).alias("at_risk"),
        F.explode(F.array(
            F.struct(F.lit("first_generation_student").alias("dimension"),
                     col("first_generation_student").cast("string").alias("value")),
            F.struct(F.lit("international_student").alias("dimension"),
                     col("international_student").cast("string").alias("value")),
            F.struct(F.lit("classification").alias("dimension"),
                     col("classification").alias("value")))).alias("d"))
    groups = s.groupBy(col("d.dimension").alias("dimension"), col("d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("students"), F.count_if("at_risk").alias("at_risk"))
    overall = s.where(col("d.dimension") == "classification").agg(
        ratio(F.count_if("at_risk"), F.count(F.lit(1)), None)).scalar()
    return groups.select(
        "dimension", "value", "students", "at_risk",
        (col("at_risk") / col("students")).alias("rate"),
        (col("at_risk") / col("students") - overall).alias("gap"))


def gpa_histogram(spark: SparkSession, t, bins: int = 8, top: float = 4.0) -> DataFrame:
    width = top / bins
    g = student_gpa(t).where(col("has_grades"))
    b = F.least(F.floor(col("gpa") / width).cast("int") + 1, F.lit(bins))
    counts = g.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("students"))
    all_bins = spark.range(1, bins + 1).select(col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin", ((col("bin") - 1) * width).cast("double").alias("lower"),
        (col("bin") * width).cast("double").alias("upper"),
        F.coalesce(col("students"), F.lit(0)).cast("long").alias("students"))


def exact_median(df: DataFrame, value: str, low: float, high: float) -> DataFrame:
    """One-row exact median (mean of the two middle values), ranked without one task."""
    ranked = global_row_number(df.select(value).withColumn("_tie", F.monotonically_increasing_id()),
                               value, "_tie", low=low, high=high, out="_r")
    n = df.agg(F.count(F.lit(1))).scalar()
    mid = ranked.where((col("_r") == F.floor((n + 1) / 2)) | (col("_r") == F.floor(n / 2) + 1))
    return mid.agg(F.avg(value).alias("median"))


def risk_score_statistics(t) -> DataFrame:
    latest = latest_risk_score(t).withColumn("x", col("overall_risk_score") * 100.0)
    stats = latest.agg(
        F.avg("x").alias("mean_score"),
        F.stddev_samp("x").alias("stddev_score"),
        (F.avg(F.coalesce(col("risk_category").isin(*AT_RISK), F.lit(False)).cast("double")) * 100.0)
        .alias("high_share"),
        F.count_if(col("overall_risk_score") >= 0.30).alias("needing_intervention"),
        (F.avg("academic_risk_factor") * 100.0).alias("mean_academic"),
        (F.avg("engagement_risk_factor") * 100.0).alias("mean_engagement"),
        (F.avg("financial_risk_factor") * 100.0).alias("mean_financial"),
        (F.avg("wellness_risk_factor") * 100.0).alias("mean_wellness"),
    )
    median = exact_median(latest, "x", 0.0, 100.0).scalar()
    return stats.select(
        "mean_score", (col("mean_score") - 50.0).alias("mean_minus_50"),
        median.alias("median_score"), "stddev_score", "high_share",
        "needing_intervention", "mean_academic", "mean_engagement", "mean_financial",
        "mean_wellness")


def cohort_kpis(t) -> DataFrame:
    gpa = student_gpa(t).where(col("has_grades")).agg(F.avg("gpa")).scalar()
    scored = _scored_students(t)
    n_scored = scored.agg(F.count(F.lit(1))).scalar()
    n_at_risk = scored.agg(F.count_if(col("risk_category").isin(*AT_RISK))).scalar()
    return t["students"].agg(F.count(F.lit(1)).alias("students")).select(
        "students", gpa.alias("mean_gpa"), n_scored.alias("scored"), n_at_risk.alias("at_risk"),
        (F.lit(1.0) - F.try_divide(n_at_risk.cast("double"), n_scored.cast("double")))
        .alias("retention_estimate"))


def student_summary(t) -> DataFrame:
    s = t["students"]
    active = s.where(col("enrollment_status") == "Active").agg(
        F.count(F.lit(1)).alias("active_students"),
        F.count_if(col("first_generation_student")).alias("first_gen_active"),
        F.count_if(col("international_student")).alias("international_active"))
    cat = col("risk_category")
    risk = _scored_students(t).agg(F.struct(*[F.count_if(cat == c).alias(c.lower())
                                              for c in ("Low", "Medium", "High", "Critical")]))
    risk = risk.scalar()
    gpa = student_gpa(t).where(col("has_grades")).agg(
        F.round(F.coalesce(F.avg("gpa_unrounded"), F.lit(0.0)), 2)).scalar()
    return active.select(
        "active_students", "first_gen_active", "international_active",
        *[risk[c.lower()].alias(f"risk_{c.lower()}") for c in ("Low", "Medium", "High", "Critical")],
        F.coalesce(gpa, F.lit(0.0)).alias("average_gpa"))


def student_directory(t, search: str | None = "an", bands: tuple[str, ...] | None = AT_RISK,
                      classifications: tuple[str, ...] | None = None,
                      first_generation: bool | None = None) -> DataFrame:
    s = t["students"].select("student_id", full_name().alias("student_name"), "classification",
                             "first_generation_student")
    if search is not None:
        s = s.where(F.lower(col("student_name")).contains(search.lower())
                    | (col("student_id").cast("string") == search))
    if classifications is not None:
        s = s.where(col("classification").isin(*classifications))
    if first_generation is not None:
        s = s.where(col("first_generation_student") == first_generation)
    latest = latest_risk_score(t).select("student_id", "risk_category", "overall_risk_score")
    if bands is not None:
        latest = latest.where(col("risk_category").isin(*bands))
    s = s.join(latest, "student_id")
    open_ = (distinct_rows(t, "interventions", "student_id", "status")
             .where(col("status").isin("Scheduled", "In Progress"))
             .groupBy("student_id").agg(F.count(F.lit(1)).alias("open_interventions")))
    logins = t["logins"].select("student_id").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("logins"))
    rows = (s.join(student_gpa(t).select("student_id", "gpa"), "student_id", "left")
            .join(open_, "student_id", "left").join(logins, "student_id", "left"))
    score = col("overall_risk_score")
    rows = rows.select(
        "student_id", "student_name", "classification", "gpa", (score * 100.0).alias("score_100"),
        (score >= 0.30).alias("requires_intervention"), (score >= 0.35).alias("immediate_action"),
        F.coalesce(col("open_interventions"), F.lit(0)).cast("long").alias("open_interventions"),
        F.coalesce(col("logins"), F.lit(0)).cast("long").alias("logins"), "overall_risk_score")
    order = [col("overall_risk_score").desc(), col("student_id").asc()]
    return position_by_sort(rows, order, "position").select(
        "position", "student_id", "student_name", "classification", "gpa", "score_100",
        "requires_intervention", "immediate_action", "open_interventions", "logins")


def degree_progress(t, cfg: RetentionConfig = DEFAULT, credits_per_course: int = 3,
                    degree_credits: int = 120) -> DataFrame:
    e = distinct_rows(t, "enrollments", "student_id", "term_id", "status")
    agg = e.groupBy("student_id").agg(
        F.count_if((col("term_id") == cfg.term) & (col("status") == "Active")).alias("active"),
        F.count_if(col("status") == "Completed").alias("completed"))
    out = t["students"].select("student_id").join(agg, "student_id", "left")
    done = F.coalesce(col("completed"), F.lit(0)).cast("long")
    credits = done * credits_per_course
    return out.select("student_id",
                      F.coalesce(col("active"), F.lit(0)).cast("long").alias("active_courses"),
                      done.alias("completed_courses"), credits.alias("credits"),
                      (credits / float(degree_credits) * 100.0).alias("progress_pct"))


def student_transcript(t) -> DataFrame:
    e = distinct_rows(t, "enrollments", "student_id", "term_id", "course_id")
    g = grades_by_enrollment(t).where(col("g_pct_n") > 0).join(e, "enrollment_id")
    courses = g.groupBy("student_id", "term_id", "course_id").agg(
        (F.sum("g_pct_sum") / F.sum("g_pct_n")).alias("course_mean"))
    terms = g.groupBy("student_id", "term_id").agg(
        (F.sum("g_pct_sum") / F.sum("g_pct_n") / 25.0).alias("term_gpa"))
    w = Window.partitionBy("student_id").orderBy("term_id")
    terms = terms.select("student_id", "term_id", F.lit(None).cast("long").alias("course_id"),
                         F.lit(None).cast("double").alias("course_mean"), "term_gpa",
                         (col("term_gpa") - F.lag("term_gpa").over(w)).alias("gpa_change"))
    courses = courses.select("student_id", "term_id", "course_id", "course_mean",
                             F.lit(None).cast("double").alias("term_gpa"),
                             F.lit(None).cast("double").alias("gpa_change"))
    return courses.unionByName(terms)


def fall_to_fall_retention(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    falls = list(cfg.fall_term_ids)
    present = (t["enrollments"].select("student_id", "term_id")
               .where(col("term_id").isin(*falls)).distinct())
    nxt = present.select("student_id", (col("term_id") - 4).alias("term_id"),
                         F.lit(1).alias("_back"))
    base = present.where(col("term_id").isin(*falls[:-1]))
    return (base.join(nxt, ["student_id", "term_id"], "left").groupBy("term_id").agg(
        F.count(F.lit(1)).alias("base_students"), F.count("_back").alias("retained"))
        .select("term_id", "base_students", "retained",
                (col("retained") / col("base_students")).alias("rate")))


def approx_daily_active_students(t) -> DataFrame:
    """Distinct students with a login per day.

    Counted exactly in two hash aggregations: (day, student) pairs first, which
    map-side partial aggregation collapses even for a very busy account, then
    pairs per day. The work grows with active (day, student) pairs, not with
    login rows. A HyperLogLog sketch would be smaller still, but it cannot keep
    every small day within a fixed relative error.
    """
    lg = t["logins"].select(F.to_date("login_timestamp").alias("activity_date"), "student_id")
    pairs = lg.dropDuplicates(["activity_date", "student_id"])
    return pairs.groupBy("activity_date").agg(
        F.count(F.lit(1)).cast("double").alias("active_students"))


def approx_risk_score_quantiles(spark: SparkSession, t,
                                quantiles=(0.10, 0.25, 0.50, 0.75, 0.90),
                                accuracy: int = 10000) -> DataFrame:
    """Quantiles of the newest current scores from a mergeable sketch (rank error 1/accuracy)."""
    latest = latest_risk_score(t)
    q = latest.agg(F.percentile_approx("overall_risk_score", list(quantiles), accuracy)).scalar()
    qs = spark.createDataFrame([(i, float(x)) for i, x in enumerate(quantiles)],
                               "i int, quantile double")
    return qs.select("quantile", F.element_at(q, col("i") + 1).alias("value"))


def role_scoped_view(t, role: str = "advisor", viewer_student_id: int | None = None) -> DataFrame:
    """Per-student extract shaped for a role: no counseling notes, logins only aggregated.

    Students see only their own row and no risk score; staff see every student.
    This shapes extracts; it is not access control.
    """
    s = t["students"].select("student_id", "first_name", "last_name", "email", "classification")
    if role == "student":
        s = s.where(col("student_id") == F.lit(viewer_student_id))
    visits = t["counseling"].groupBy("student_id").agg(
        F.count(F.lit(1)).alias("counseling_visits"), F.max("visit_date").alias("last_visit"))
    logins = distinct_rows(t, "logins", "student_id", "login_timestamp",
                           "session_duration_minutes").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.sum("session_duration_minutes").alias("login_minutes"),
        F.max("login_timestamp").alias("last_login"))
    out = s.join(visits, "student_id", "left").join(logins, "student_id", "left")
    if role == "student":
        return out.select("*", F.lit(None).cast("double").alias("overall_risk_score"),
                          F.lit(None).cast("string").alias("risk_category"))
    latest = latest_risk_score(t).select("student_id", "overall_risk_score", "risk_category")
    return out.join(latest, "student_id", "left")
