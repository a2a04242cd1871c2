"""Structured Streaming jobs over the learning-platform, grade and risk-score feeds.

Each stream keeps its state in a checkpoint folder, so a stopped job
restarts where it left off. Results are upserted into a keyed table kept as
a change log: every micro-batch writes the new values of the keys it
changed to a fresh folder ``<table>/batch=<id>/attempt=<uuid>`` (a replayed
batch writes the same rows again, which the merge treats as one), and the
table's current state is the newest row per key; ``read_keyed_table``
performs that merge as a batch query.

Re-sent rows are removed with streaming de-duplication on the feed's id,
kept for the whole stream (no watermark), because late rows, however late,
must still count. Use the RocksDB state store provider when that state is
large.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retainer.config import DEFAULT, RetentionConfig
from retainer.operators import features as fx
from retainer.operators import rules
from retainer.session import folder_names, is_folder, path_exists

col = F.col


def feed(spark: SparkSession, source_dir: str, file_glob: str | None, schema,
         files_per_trigger: int | None = None) -> DataFrame:
    """A file feed read as a stream, files in arrival order."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def table_feed(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A table, whether one file or a folder of files, read as a stream."""
    folder, _, name = path.rpartition("/")
    if is_folder(spark, path):
        folder, name = path, None
    return feed(spark, folder, name, schema, files_per_trigger)


def state_folder(tables: Sequence[DataFrame], root: str) -> str:
    """The folder below ``root`` with the state of a stream over ``tables``.

    State stays valid while files are only added. Once a file that it covers was replaced
    or removed, a new folder starts from nothing.
    """
    spark, files = tables[0].sparkSession, None
    for table in tables:
        own = table.select(F.xxhash64("_metadata.file_path", "_metadata.file_size",
                                      "_metadata.file_modification_time").alias("file")).distinct()
        files = own if files is None else files.union(own)
    known = folder_names(spark, root)
    if known and path_exists(spark, f"{root}/{known[-1]}/files/_SUCCESS"):
        newest = f"{root}/{known[-1]}"
        covered = spark.read.parquet(f"{newest}/files")
        if covered.join(files, "file", "left_anti").isEmpty():
            added = files.join(covered, "file", "left_anti")
            if not added.isEmpty():
                added.write.mode("append").parquet(f"{newest}/files")
            return newest
    fresh = f"{root}/{len(known):08d}-{uuid.uuid4().hex}"
    files.write.parquet(f"{fresh}/files")
    return fresh


def upsert_log(table_path: str):
    """foreachBatch sink that records the changed keys' new values for one batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.parquet(f"{table_path}/batch={batch_id}/attempt={attempt}"))
    return write


def read_keyed_table(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: per key, the row from the newest batch that changed it."""
    log = spark.read.parquet(table_path)
    values = [c for c in log.columns if c not in keys and c not in ("_batch", "batch", "attempt")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), col("_batch")).alias("_v"))
    return newest.select(*keys, *[col(f"_v.{c}").alias(c) for c in values])


def run(query_df: DataFrame, table_path: str, checkpoint: str,
        available_now: bool = True) -> StreamingQuery:
    writer = (query_df.writeStream.outputMode("update").foreachBatch(upsert_log(table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- daily learning-platform activity ----------------------------------------------------------

def login_activity(logins: DataFrame) -> DataFrame:
    """Per (student, day): distinct sessions, minutes, first and last login."""
    return (logins.dropDuplicates(["login_id"])
            .groupBy("student_id", F.to_date("login_timestamp").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("session_duration_minutes"), F.lit(0)).cast("long")
                 .alias("minutes"),
                 F.min("login_timestamp").alias("first_login"),
                 F.max("login_timestamp").alias("last_login")))


LOGIN_KEYS = ("student_id", "activity_date")


# --- failing-grade watch -------------------------------------------------------------------------

def failing_by_enrollment(grades: DataFrame, enrollments: DataFrame,
                          cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Failing grade rows per (student, current-term enrollment), re-sent rows once."""
    current = enrollments.where(col("term_id") == cfg.term).select("enrollment_id", "student_id")
    failing = grades.where(col("grade_percentage") < 60).select("grade_event_id", "enrollment_id")
    return (failing.join(current, "enrollment_id").dropDuplicates(["grade_event_id"])
            .groupBy("student_id", "enrollment_id").agg(F.count(F.lit(1)).alias("failures")))


GRADE_KEYS = ("student_id", "enrollment_id")


def failing_grade_summary(per_enrollment: DataFrame) -> DataFrame:
    """Roll the per-enrollment counts up to one row per student with flags."""
    return (per_enrollment.where(col("failures") > 0).groupBy("student_id")
            .agg(F.sum("failures").cast("long").alias("failures"),
                 F.count(F.lit(1)).alias("failing_courses"))
            .select("student_id", "failures", "failing_courses",
                    (col("failures") >= 2).alias("rule6_two_plus_failures"),
                    (col("failing_courses") >= 2).alias("label_flag")))


# --- newest current risk score -------------------------------------------------------------------

def newest_current_scores(scores: DataFrame) -> DataFrame:
    """Per student, the current version with the latest date, then the highest id."""
    best = scores.where(col("is_current")).groupBy("student_id").agg(F.max(F.struct(
        "score_calculation_date", "risk_score_id", "term_id", "overall_risk_score",
        "risk_category")).alias("b"))
    return best.select("student_id", col("b.risk_score_id").alias("risk_score_id"),
                       col("b.term_id").alias("term_id"),
                       col("b.score_calculation_date").alias("score_calculation_date"),
                       col("b.overall_risk_score").alias("overall_risk_score"),
                       col("b.risk_category").alias("risk_category"))


SCORE_KEYS = ("student_id",)


# --- early warning from grades, attendance and sessions -------------------------------------------

def warning_signals(grades: DataFrame, attendance: DataFrame, logins: DataFrame, enrollments: DataFrame,
                    cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """What the three feeds add up to per student, in one state; each event counts once.

    Only sums, counts and maxima are kept, so neither the order of events nor how they are
    batched matters.
    """
    events = (grades.select(F.lit("grade").alias("feed"), col("grade_event_id").alias("event_id"), "enrollment_id",
                            "grade_percentage")
              .unionByName(attendance.select(F.lit("attendance").alias("feed"), col("attendance_id").alias("event_id"),
                                             "enrollment_id", "status"), allowMissingColumns=True)
              .unionByName(logins.select(F.lit("login").alias("feed"), col("login_id").alias("event_id"),
                                         "enrollment_id", col("student_id").alias("login_student"), "login_timestamp"),
                           allowMissingColumns=True))
    terms = enrollments.where(col("term_id").isin(cfg.term - 1, cfg.term)).select("enrollment_id", "student_id", "term_id")
    now, percentage = col("term_id") == cfg.term, col("grade_percentage")
    before, present = ~now, col("status") == "Present"
    grade, attended, login = (now & (col("feed") == f) for f in ("grade", "attendance", "login"))
    return (events.join(terms, "enrollment_id").where(now | (col("feed") == "grade"))
            .dropDuplicates(["feed", "event_id"])
            .groupBy(F.coalesce("login_student", "student_id").alias("student_id")).agg(
                F.sum(F.when(grade, percentage)).alias("cur_pct_sum"), F.count(F.when(grade, percentage)).alias("cur_pct_n"),
                F.count_if(grade & (percentage < 60)).alias("cur_fail"),
                F.sum(F.when(before, percentage)).alias("prev_pct_sum"),
                F.count(F.when(before, percentage)).alias("prev_pct_n"),
                F.count_if(attended & present).alias("att_present"), F.count_if(attended).alias("att_rows"),
                F.count_if(login).alias("login_rows"), F.max("login_timestamp").alias("last_login")))


SIGNAL_KEYS = ("student_id",)


def early_warnings(students: DataFrame, signals: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Academic and engagement risk of every student, also of those without any event."""
    unused = ("cur_rows", "cur_on_time", "cur_on_time_n", "cur_mid_sum", "cur_mid_n", "login_dur_sum", "login_dur_n")
    filled = students.select("student_id").join(signals, "student_id", "left").select(
        "*", *[F.lit(None).cast("double").alias(c) for c in unused]).select(
        "student_id", *fx.grade_columns(), *fx.attendance_columns(), *fx.login_columns(cfg))
    risks = rules.domain_risk_columns()
    return filled.select("student_id", "current_gpa", "attendance_rate", "total_logins",
                         risks["computed_academic_risk"].alias("academic_risk"),
                         risks["computed_engagement_risk"].alias("engagement_risk"))
