"""Per-student features for one term.

Each fact table is aggregated once per student and left-joined to the
roster, so every student keeps a row. Grades, attendance and logins are
first reduced per enrollment (map-side partial aggregation collapses even a
very hot enrollment before the shuffle) and only then joined to the
enrollments of the terms that matter. The unfilled aggregates are shared by
the features and by the dropout label.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions import flag, ratio
from retainer.functions.columns import moment, small_side
from retainer.sources.tables import TableSet, distinct_rows

col = F.col


def roster(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per student id (the students table has a unique id)."""
    return t["students"].select("student_id")


def _term_enrollments(t: Mapping[str, DataFrame], terms: list[int]) -> DataFrame:
    return (distinct_rows(t, "enrollments", "student_id", "term_id")
            .where(F.col("term_id").isin(terms)))


def _of_terms(t: TableSet, terms: list[int]) -> TableSet:
    """``t`` with the feeds narrowed to enrollments of ``terms``.

    Feeds cover many terms, so the others' rows go before repeats are removed and
    anything is shuffled.
    """
    wanted = small_side(t["enrollments"].where(F.col("term_id").isin(terms)).select("enrollment_id"))
    return t.with_frames(**{name: t[name].join(wanted, "enrollment_id", "left_semi")
                            for name in ("grades", "attendance", "logins")})


# --- per-enrollment reductions of the feed tables -------------------------------------------

def grades_by_enrollment(t: Mapping[str, DataFrame]) -> DataFrame:
    """Grade counts and sums per enrollment, after removing re-sent rows."""
    g = distinct_rows(t, "grades", "enrollment_id", "grade_percentage", "is_on_time",
                      "assignment_type")
    pct = F.col("grade_percentage")
    midterm = F.col("assignment_type") == "Midterm"
    return g.groupBy("enrollment_id").agg(
        F.count(F.lit(1)).alias("g_rows"),
        F.sum(pct).alias("g_pct_sum"),
        F.count(pct).alias("g_pct_n"),
        F.count_if(F.col("is_on_time")).alias("g_on_time"),
        F.count(F.col("is_on_time")).alias("g_on_time_n"),
        F.count_if(pct < 60).alias("g_fail"),
        F.sum(F.when(midterm, pct)).alias("g_mid_sum"),
        F.count(F.when(midterm, pct)).alias("g_mid_n"),
    )


def attendance_by_enrollment(t: Mapping[str, DataFrame]) -> DataFrame:
    a = distinct_rows(t, "attendance", "enrollment_id", "status")
    return a.groupBy("enrollment_id").agg(
        F.count_if(F.col("status") == "Present").alias("a_present"),
        F.count(F.lit(1)).alias("a_rows"),
    )


def logins_by_enrollment(t: Mapping[str, DataFrame]) -> DataFrame:
    """Sessions per (enrollment, login's own student); NULL enrollments never count."""
    lg = distinct_rows(t, "logins", "student_id", "enrollment_id", "login_timestamp",
                       "session_duration_minutes", where=F.col("enrollment_id").isNotNull())
    d = F.col("session_duration_minutes")
    return lg.groupBy("enrollment_id", "student_id").agg(
        F.count(F.lit(1)).alias("l_rows"),
        F.sum(d).alias("l_dur_sum"),
        F.count(d).alias("l_dur_n"),
        F.max("login_timestamp").alias("l_last"),
    )


# --- per-student aggregates, unfilled ------------------------------------------------------

def enrollment_aggregates(t: Mapping[str, DataFrame], cfg: RetentionConfig = DEFAULT) -> DataFrame:
    e = distinct_rows(t, "enrollments", "student_id", "term_id", "status")
    cur = F.col("term_id") == cfg.term
    withdrawn = F.col("status") == "Withdrawn"
    return e.groupBy("student_id").agg(
        F.count_if(cur).alias("num_courses"),
        F.count_if(cur & (F.col("status") == "Active")).alias("enrollment_active"),
        F.count_if(cur & (F.col("status") == "Completed")).alias("enrollment_completed"),
        F.count_if(withdrawn & (F.col("term_id") < cfg.term)).alias("total_withdrawals"),
        F.count_if(withdrawn & cur).alias("current_withdrawals"),
        F.count_if(withdrawn).alias("all_withdrawals"),
    )


def grade_aggregates(t: Mapping[str, DataFrame], cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Current- and previous-term grade sums per student."""
    t = _of_terms(t, [cfg.term - 1, cfg.term])
    g = grades_by_enrollment(t).join(_term_enrollments(t, [cfg.term - 1, cfg.term]),
                                     "enrollment_id")
    cur = F.col("term_id") == cfg.term
    prev = F.col("term_id") == cfg.term - 1

    def cur_sum(c: str):
        return F.sum(F.when(cur, F.col(c)))

    return g.groupBy("student_id").agg(
        cur_sum("g_rows").alias("cur_rows"),
        cur_sum("g_pct_sum").alias("cur_pct_sum"),
        cur_sum("g_pct_n").alias("cur_pct_n"),
        cur_sum("g_on_time").alias("cur_on_time"),
        cur_sum("g_on_time_n").alias("cur_on_time_n"),
        cur_sum("g_fail").alias("cur_fail"),
        cur_sum("g_mid_sum").alias("cur_mid_sum"),
        cur_sum("g_mid_n").alias("cur_mid_n"),
        F.count_if(cur & (F.col("g_fail") > 0)).alias("cur_failing_courses"),
        F.sum(F.when(prev, F.col("g_pct_sum"))).alias("prev_pct_sum"),
        F.sum(F.when(prev, F.col("g_pct_n"))).alias("prev_pct_n"),
    )


def attendance_aggregates(t: Mapping[str, DataFrame], cfg: RetentionConfig = DEFAULT) -> DataFrame:
    t = _of_terms(t, [cfg.term])
    a = attendance_by_enrollment(t).join(_term_enrollments(t, [cfg.term]), "enrollment_id")
    return a.groupBy("student_id").agg(
        F.sum("a_present").alias("att_present"), F.sum("a_rows").alias("att_rows"))


def login_aggregates(t: Mapping[str, DataFrame], cfg: RetentionConfig = DEFAULT) -> DataFrame:
    current = _term_enrollments(t, [cfg.term]).select("enrollment_id")
    lg = logins_by_enrollment(t).join(current, "enrollment_id", "left_semi")
    return lg.groupBy("student_id").agg(
        F.sum("l_rows").alias("login_rows"),
        F.sum("l_dur_sum").alias("login_dur_sum"),
        F.sum("l_dur_n").alias("login_dur_n"),
        F.max("l_last").alias("last_login"),
    )


def payment_aggregates(t: Mapping[str, DataFrame], cfg: RetentionConfig = DEFAULT) -> DataFrame:
    p = (distinct_rows(t, "payments", "student_id", "term_id", "balance", "financial_aid_amount",
                       "amount_owed", "amount_paid", "has_hold")
         .where(F.col("term_id") == cfg.term))
    return p.groupBy("student_id").agg(
        F.sum("balance").cast("double").alias("pay_balance"),
        F.sum("financial_aid_amount").cast("double").alias("pay_aid"),
        F.sum("amount_owed").cast("double").alias("pay_owed"),
        F.sum("amount_paid").cast("double").alias("pay_paid"),
        F.max(F.col("has_hold").cast("int")).alias("pay_hold"),
    )


def counseling_aggregates(t: Mapping[str, DataFrame]) -> DataFrame:
    c = distinct_rows(t, "counseling", "student_id", "crisis_flag", "severity_level", "concern_type")
    return c.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.max(F.col("crisis_flag").cast("int")).alias("crisis"),
        F.max("severity_level").alias("max_severity"),
        F.count_distinct("concern_type").alias("concerns"),
    )


# --- filled features -------------------------------------------------------------------------

def demographic_features(t: Mapping[str, DataFrame]) -> DataFrame:
    s = t["students"]
    g, c = F.col("gender"), F.col("classification")
    return s.select(
        "student_id",
        flag(g == "M").alias("gender_m"),
        flag(g == "F").alias("gender_f"),
        flag(c == "Freshman").alias("classification_freshman"),
        flag(c == "Sophomore").alias("classification_sophomore"),
        flag(c == "Junior").alias("classification_junior"),
        flag(c == "Senior").alias("classification_senior"),
        flag(F.col("first_generation_student")).alias("first_generation_student"),
        flag(F.col("international_student")).alias("international_student"),
        F.col("high_school_gpa").cast("double").alias("high_school_gpa"),
    )


def course_load_columns() -> list:
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("num_courses", "enrollment_active", "enrollment_completed",
                      "total_withdrawals")]


def grade_columns() -> list:
    cur = ratio(F.col("cur_pct_sum"), F.col("cur_pct_n"), None) / 25.0
    current_gpa = F.coalesce(cur, F.lit(0.0))
    prev = F.when(F.col("prev_pct_n") > 0, F.col("prev_pct_sum") / F.col("prev_pct_n") / 25.0)
    prev = F.coalesce(prev, current_gpa)
    return [
        current_gpa.alias("current_gpa"),
        ((current_gpa - prev) / (prev + 0.01)).alias("gpa_trend"),
        F.coalesce(F.col("cur_rows"), F.lit(0)).cast("long").alias("num_assignments"),
        ratio(F.col("cur_on_time"), F.col("cur_on_time_n"), 1.0).alias("on_time_submission_rate"),
        F.coalesce(F.col("cur_fail"), F.lit(0)).cast("long").alias("num_failures"),
        ratio(F.col("cur_mid_sum"), F.col("cur_mid_n"), 70.0).alias("midterm_avg"),
    ]


def attendance_columns() -> list:
    return [ratio(F.col("att_present"), F.col("att_rows"), 0.0).alias("attendance_rate")]


def login_columns(cfg: RetentionConfig = DEFAULT, as_of: Column | None = None) -> list:
    """Login features at ``as_of``, or at the configured clock."""
    total = F.coalesce(F.col("login_rows"), F.lit(0)).cast("long")
    days = F.timestamp_diff("DAY", F.col("last_login"), moment(cfg.as_of) if as_of is None else as_of)
    return [
        total.alias("total_logins"),
        (total / F.lit(cfg.weeks_per_term)).alias("logins_per_week"),
        ratio(F.col("login_dur_sum"), F.col("login_dur_n"), 0.0).alias("avg_session_duration"),
        F.coalesce(days, F.lit(cfg.no_login_days)).cast("long").alias("days_since_last_login"),
    ]


def financial_columns() -> list:
    rate = F.try_divide(F.col("pay_paid"), F.col("pay_owed") + 1.0)
    rate = F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0))
    return [
        F.coalesce(F.col("pay_balance"), F.lit(0.0)).alias("balance"),
        F.coalesce(F.col("pay_aid"), F.lit(0.0)).alias("financial_aid_amount"),
        F.coalesce(F.col("pay_owed"), F.lit(0.0)).alias("amount_owed"),
        F.coalesce(F.col("pay_paid"), F.lit(0.0)).alias("amount_paid"),
        F.coalesce(F.col("pay_hold"), F.lit(0)).cast("int").alias("has_hold"),
        F.coalesce(rate, F.lit(0.0)).alias("payment_rate"),
    ]


def wellness_columns() -> list:
    return [
        F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("num_counseling_visits"),
        F.coalesce(F.col("crisis"), F.lit(0)).cast("int").alias("has_crisis_flag"),
        F.coalesce(F.col("max_severity"), F.lit(0)).cast("int").alias("max_severity_level"),
        F.coalesce(F.col("concerns"), F.lit(0)).cast("long").alias("num_concern_types"),
    ]


def _with_aggregate(t, agg: DataFrame, columns: list) -> DataFrame:
    return roster(t).join(agg, "student_id", "left").select("student_id", *columns)


def course_load_features(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    return _with_aggregate(t, enrollment_aggregates(t, cfg), course_load_columns())


def grade_features(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    return _with_aggregate(t, grade_aggregates(t, cfg), grade_columns())


def attendance_features(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    return _with_aggregate(t, attendance_aggregates(t, cfg), attendance_columns())


def login_features(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    return _with_aggregate(t, login_aggregates(t, cfg), login_columns(cfg))


def financial_features(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    return _with_aggregate(t, payment_aggregates(t, cfg), financial_columns())


def wellness_features(t) -> DataFrame:
    return _with_aggregate(t, counseling_aggregates(t), wellness_columns())


def student_aggregates(t, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """The roster left-joined to every per-student aggregate, unfilled, in one aggregation.

    Grades, attendance and logins are reduced per enrollment, tagged and
    unioned, so the enrollments of the scoring terms are scanned and joined
    once. Every source then contributes pre-aggregated per-student rows to a
    single union, which is grouped by student once and joined to the roster
    once: one shuffle of small partial aggregates instead of one per source.
    """
    cur_t, prev_t = cfg.term, cfg.term - 1
    t = _of_terms(t, [prev_t, cur_t])
    g = grades_by_enrollment(t)
    a = attendance_by_enrollment(t)
    lg = logins_by_enrollment(t)
    z = F.lit(None)
    feeds = (
        g.select("enrollment_id", F.lit("g").alias("src"), z.cast("long").alias("login_student"),
                 "g_rows", "g_pct_sum", "g_pct_n", "g_on_time", "g_on_time_n", "g_fail",
                 "g_mid_sum", "g_mid_n")
        .unionByName(a.select("enrollment_id", F.lit("a").alias("src"), "a_present", "a_rows"),
                     allowMissingColumns=True)
        .unionByName(lg.select("enrollment_id", F.lit("l").alias("src"),
                               col("student_id").alias("login_student"), "l_rows", "l_dur_sum",
                               "l_dur_n", "l_last"), allowMissingColumns=True))
    terms = _term_enrollments(t, [prev_t, cur_t])
    f = feeds.join(terms, "enrollment_id")
    cur = col("term_id") == cur_t
    is_g, is_a, is_l = col("src") == "g", col("src") == "a", col("src") == "l"

    def on(cond, c):
        return F.when(cond, col(c))

    per_feed = f.where(is_g | cur).select(
        F.when(is_l, col("login_student")).otherwise(col("student_id")).alias("student_id"),
        on(is_g & cur, "g_rows").alias("cur_rows"),
        on(is_g & cur, "g_pct_sum").alias("cur_pct_sum"),
        on(is_g & cur, "g_pct_n").alias("cur_pct_n"),
        on(is_g & cur, "g_on_time").alias("cur_on_time"),
        on(is_g & cur, "g_on_time_n").alias("cur_on_time_n"),
        on(is_g & cur, "g_fail").alias("cur_fail"),
        on(is_g & cur, "g_mid_sum").alias("cur_mid_sum"),
        on(is_g & cur, "g_mid_n").alias("cur_mid_n"),
        F.when(is_g & cur, (col("g_fail") > 0).cast("long")).alias("cur_failing_courses"),
        on(is_g & (col("term_id") == prev_t), "g_pct_sum").alias("prev_pct_sum"),
        on(is_g & (col("term_id") == prev_t), "g_pct_n").alias("prev_pct_n"),
        on(is_a, "a_present").alias("att_present"), on(is_a, "a_rows").alias("att_rows"),
        on(is_l, "l_rows").alias("login_rows"), on(is_l, "l_dur_sum").alias("login_dur_sum"),
        on(is_l, "l_dur_n").alias("login_dur_n"), on(is_l, "l_last").alias("last_login"))
    e = distinct_rows(t, "enrollments", "student_id", "term_id", "status")
    withdrawn = col("status") == "Withdrawn"
    ecur = col("term_id") == cur_t
    per_enrollment = e.select(
        "student_id", ecur.cast("long").alias("num_courses"),
        (ecur & (col("status") == "Active")).cast("long").alias("enrollment_active"),
        (ecur & (col("status") == "Completed")).cast("long").alias("enrollment_completed"),
        (withdrawn & (col("term_id") < cur_t)).cast("long").alias("total_withdrawals"),
        (withdrawn & ecur).cast("long").alias("current_withdrawals"),
        withdrawn.cast("long").alias("all_withdrawals"))
    p = (distinct_rows(t, "payments", "student_id", "term_id", "balance", "financial_aid_amount",
                       "amount_owed", "amount_paid", "has_hold")
         .where(col("term_id") == cur_t).select(
             "student_id", col("balance").alias("pay_balance"),
             col("financial_aid_amount").alias("pay_aid"), col("amount_owed").alias("pay_owed"),
             col("amount_paid").alias("pay_paid"), col("has_hold").cast("int").alias("pay_hold"),
             F.lit(1).alias("pay_rows")))
    c = counseling_aggregates(t).withColumn("c_rows", F.lit(1))
    rows = (per_feed.unionByName(per_enrollment, allowMissingColumns=True)
            .unionByName(p, allowMissingColumns=True).unionByName(c, allowMissingColumns=True))
    sums = ["cur_rows", "cur_pct_sum", "cur_pct_n", "cur_on_time", "cur_on_time_n", "cur_fail",
            "cur_mid_sum", "cur_mid_n", "cur_failing_courses", "prev_pct_sum", "prev_pct_n",
            "att_present", "att_rows", "login_rows", "login_dur_sum", "login_dur_n",
            "num_courses", "enrollment_active", "enrollment_completed", "total_withdrawals",
            "current_withdrawals", "all_withdrawals", "pay_rows", "visits", "concerns", "c_rows"]
    money = ["pay_balance", "pay_aid", "pay_owed", "pay_paid"]
    maxes = ["last_login", "pay_hold", "crisis", "max_severity"]
    agg = rows.groupBy("student_id").agg(
        *[F.sum(x).alias(x) for x in sums],
        *[F.sum(x).cast("double").alias(x) for x in money],
        *[F.max(x).alias(x) for x in maxes])
    out = t["students"].select("student_id", "gender", "classification",
                               "first_generation_student", "international_student",
                               "high_school_gpa")
    return out.join(agg, "student_id", "left")


def interaction_columns() -> list:
    return [
        (F.col("current_gpa") * F.col("attendance_rate")).alias("academic_engagement_interaction"),
        (F.col("balance") / 1000.0 * (4.0 - F.col("current_gpa"))).alias(
            "financial_academic_interaction"),
    ]


def student_gpa(t: Mapping[str, DataFrame]) -> DataFrame:
    """All-terms GPA per student, mean percentage / 25 to two places, 0 without grades.

    Also returns the unrounded value and whether the student has any grade.
    """
    e = distinct_rows(t, "enrollments", "student_id")
    g = grades_by_enrollment(t).join(e, "enrollment_id").groupBy("student_id").agg(
        F.sum("g_pct_sum").alias("pct_sum"), F.sum("g_pct_n").alias("pct_n"))
    raw = F.when(F.col("pct_n") > 0, F.col("pct_sum") / F.col("pct_n") / 25.0)
    return roster(t).join(g, "student_id", "left").select(
        "student_id",
        F.round(F.coalesce(raw, F.lit(0.0)), 2).alias("gpa"),
        raw.alias("gpa_unrounded"),
        F.coalesce(F.col("pct_n") > 0, F.lit(False)).alias("has_grades"),
    )
