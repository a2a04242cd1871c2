"""Batch table changes: each takes a table and a batch of changes and returns the next snapshot.

Nothing is updated in place. A caller writes the returned snapshot to a new
folder (see ``write_snapshot``), never over the one being read, so a rerun
of the same batch reproduces the same snapshot. New ids are derived from the
table's current maximum and the batch's own keys, so they are deterministic.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainer.config import DEFAULT, INTERVENTION_TEMPLATES, RetentionConfig
from retainer.functions import model_band
from retainer.functions.columns import moment
from retainer.session import path_exists, remove_own_folder

col = F.col
HISTORY_COLUMNS = (
    "risk_score_id", "student_id", "term_id", "score_calculation_date", "overall_risk_score",
    "academic_risk_factor", "engagement_risk_factor", "financial_risk_factor",
    "wellness_risk_factor", "risk_category", "risk_pathway", "confidence_score",
    "model_version", "is_current",
)
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}$"


_ts = moment


def write_snapshot(df: DataFrame, root: str, batch_id: str) -> str:
    """Write a snapshot below ``root/batch=<id>`` unless its rows are there already.

    The rows are computed and written once; a record named for their content then says
    where they are. A stopped write leaves no finished record, so a rerun always ends with
    a complete snapshot. If the same rows were recorded before, this run's copy is removed.
    Returns the snapshot's path.
    """
    spark = df.sparkSession
    base = f"{root.rstrip('/')}/batch={batch_id}"
    path = f"{base}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    n, content = written.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64(*df.columns)), F.lit(0))).first()
    record = f"{base}/content={n}.{content & (1 << 64) - 1:016x}"
    for attempt in itertools.count():
        if path_exists(spark, f"{record}.{attempt}/_SUCCESS"):
            remove_own_folder(spark, path)
            return spark.read.text(f"{record}.{attempt}").first()[0]
        if not path_exists(spark, f"{record}.{attempt}"):
            spark.createDataFrame([(path,)], "path string").coalesce(1).write.text(f"{record}.{attempt}")
            return path


# --- risk score history ------------------------------------------------------------------------

def score_batch(scores: DataFrame, cfg: RetentionConfig = DEFAULT,
                model_version: str | None = None) -> DataFrame:
    """History rows for this run from (student_id, overall, four factor) columns."""
    return scores.select(
        "student_id", F.lit(cfg.term).cast("long").alias("term_id"),
        _ts(cfg.as_of).alias("score_calculation_date"),
        col("overall").alias("overall_risk_score"),
        col("academic").alias("academic_risk_factor"),
        col("engagement").alias("engagement_risk_factor"),
        col("financial").alias("financial_risk_factor"),
        col("wellness").alias("wellness_risk_factor"),
        model_band(col("overall"), cfg.high_threshold, cfg.medium_threshold).alias("risk_category"),
        F.lit(None).cast("string").alias("risk_pathway"),
        F.lit(None).cast("double").alias("confidence_score"),
        F.lit(model_version or cfg.model_version).alias("model_version"),
        F.lit(True).alias("is_current"))


def record_risk_scores(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Old rows (current flag cleared for the batch's student and term) followed by the batch.

    New ids start above the largest existing id and follow the batch's
    student ids, so the same batch always gets the same ids.
    """
    top = history.agg(F.coalesce(F.max("risk_score_id"), F.lit(0))).scalar()
    low = batch.agg(F.min("student_id")).scalar()
    new = batch.withColumn("risk_score_id", (top + 1 + col("student_id") - low).cast("long"))
    keys = batch.select("student_id", "term_id", F.lit(True).alias("_replaced")).distinct()
    old = (history.join(keys, ["student_id", "term_id"], "left")
           .withColumn("is_current", F.when(col("_replaced"), F.lit(False))
                       .otherwise(col("is_current"))))
    return old.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS))


def _json_pair(name: str, value: Column) -> Column:
    """'"name":<json value>' for one column, NULL kept as null."""
    obj = F.to_json(F.struct(value.alias(name)), {"ignoreNullFields": "false"})
    return obj.substr(F.lit(2), F.length(obj) - 2)


def audit_records(before: DataFrame, after: DataFrame, key: str, entity_type: str,
                  as_of: dt.datetime, actor: int | None = None) -> DataFrame:
    """One audit row per changed or created entity, with JSON old and new values."""
    cols = [c for c in after.columns if c != key]
    b = before.select(key, *[col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_b"))
    joined = after.join(b, key, "left")
    changed = {c: ~col(c).eqNullSafe(col(f"_o_{c}")) for c in cols}

    def obj(prefix: str) -> Column:
        pieces = [F.when(changed[c], _json_pair(c, col(f"{prefix}{c}"))) for c in cols]
        return F.concat(F.lit("{"), F.concat_ws(",", *pieces), F.lit("}"))

    any_change = F.lit(False)
    for c in cols:
        any_change = any_change | changed[c]
    created = col("_in_b").isNull()
    rows = joined.where(created | any_change)
    return rows.select(
        F.lit(actor).cast("long").alias("actor_user_id"),
        F.when(created, "CREATE").otherwise("UPDATE").alias("action"),
        F.lit(entity_type).alias("entity_type"), col(key).cast("long").alias("entity_id"),
        F.when(created, F.lit(None).cast("string")).otherwise(obj("_o_")).alias("old_values"),
        F.when(created, F.to_json(F.struct(*[col(c) for c in [key] + cols]),
                                  {"ignoreNullFields": "false"}))
        .otherwise(obj("")).alias("new_values"),
        _ts(as_of).alias("created_at"))


# --- generic patches -----------------------------------------------------------------------------

def apply_changes(df: DataFrame, changes: DataFrame, key: str, as_of: dt.datetime,
                  stamp: str = "updated_at") -> DataFrame:
    """Insert rows or patch the columns each change names in ``set_columns``; stamp the time.

    ``changes`` has ``key``, ``op`` ('insert' or 'update'), ``set_columns``
    (array of column names) and any of the table's columns. A patch can set a
    column to NULL. Updates of unknown keys are ignored; inserts of existing
    keys are ignored, so replaying a batch gives the same snapshot.
    """
    cols = [c for c in df.columns if c != key]
    ch = changes
    for c in cols:
        if c not in ch.columns:
            ch = ch.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
    ch = ch.select(key, "op", "set_columns", *[col(c).alias(f"_n_{c}") for c in cols],
                   F.lit(True).alias("_changed"))
    base = df.withColumn("_exists", F.lit(True))
    joined = base.join(ch, key, "full")
    exists = col("_exists").isNotNull()
    insert = ~exists & (col("op") == "insert")
    update = exists & (col("op") == "update")

    def pick(c: str) -> Column:
        if c == stamp:
            return (F.when(insert | update, _ts(as_of)).otherwise(col(c))).alias(c)
        patched = F.when(F.array_contains(col("set_columns"), c), col(f"_n_{c}")).otherwise(col(c))
        return (F.when(insert, col(f"_n_{c}")).when(update, patched).otherwise(col(c))).alias(c)

    return joined.where(exists | insert).select(col(key), *[pick(c) for c in cols]).select(
        *df.columns)


def intervention_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(i, n, c, p, m, f"{n}: a {c.lower()} support session of about {m} minutes")
         for i, n, c, p, m in INTERVENTION_TEMPLATES],
        "intervention_type_id long, type_name string, category string, default_priority string, "
        "estimated_duration_minutes int, template_description string")


def create_interventions(spark: SparkSession, interventions: DataFrame, requests: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """New Scheduled interventions from requests (request_id, student_id, advisor_id, ...).

    A template fills title and description; a single request takes the
    template's priority, a bulk one the caller's (default Medium); method
    defaults to In-person. A request naming an unknown template is an error.
    """
    templates = intervention_templates(spark)
    unknown = (requests.where(col("intervention_type_id").isNotNull())
               .join(templates, "intervention_type_id", "left_anti").limit(1).count())
    if unknown:
        raise ValueError("a request names an intervention template that does not exist")
    top = interventions.agg(F.coalesce(F.max("intervention_id"), F.lit(0))).scalar()
    low = requests.agg(F.min("request_id")).scalar()
    # Six seeded templates: a fixed-size broadcast.
    r = requests.join(F.broadcast(templates), "intervention_type_id", "left")
    single = F.coalesce(col("bulk"), F.lit(False)) == F.lit(False)
    priority = F.when(single, F.coalesce(col("default_priority"), col("priority"))) \
        .otherwise(col("priority"))
    new = r.select(
        (top + 1 + col("request_id") - low).cast("long").alias("intervention_id"),
        "student_id", "advisor_id", "intervention_type_id",
        F.coalesce(col("type_name"), col("title")).alias("title"),
        F.coalesce(col("template_description"), col("description")).alias("description"),
        F.coalesce(priority, F.lit("Medium")).alias("priority"),
        F.lit("Scheduled").alias("status"), "scheduled_date",
        F.coalesce(col("method"), F.lit("In-person")).alias("method"),
        _ts(as_of).alias("created_at"), _ts(as_of).alias("updated_at"))
    for c in interventions.columns:
        if c not in new.columns:
            new = new.withColumn(c, F.lit(None).cast(interventions.schema[c].dataType))
    return interventions.unionByName(new.select(*interventions.columns))


def update_intervention_status(interventions: DataFrame, events: DataFrame) -> DataFrame:
    """Apply status events (intervention_id, status, note, event_time) in time order.

    The last event sets the status, with no transition check; notes are
    appended as '[time] note' lines (existing NULL notes count as empty);
    a final 'Completed' stamps completed_date with that event's time.
    """
    ev = events.groupBy("intervention_id").agg(
        F.max_by("status", "event_time").alias("_status"),
        F.max("event_time").alias("_last"),
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.when(col("note").isNotNull(),
                                               F.struct("event_time", "note")))),
            lambda s: F.concat(F.lit("["), F.date_format(s["event_time"], "yyyy-MM-dd HH:mm:ss"),
                               F.lit("] "), s["note"])), "\n").alias("_notes"))
    j = interventions.join(ev, "intervention_id", "left")
    hit = col("_status").isNotNull()
    notes = F.when(hit & (col("_notes") != ""), F.concat_ws(
        "\n", F.when(col("notes") != "", col("notes")), col("_notes"))).otherwise(col("notes"))
    out = j.withColumns({
        "status": F.when(hit, col("_status")).otherwise(col("status")),
        "notes": notes,
        "completed_date": F.when(hit & (col("_status") == "Completed"), col("_last"))
        .otherwise(col("completed_date")),
        "updated_at": F.when(hit, col("_last")).otherwise(col("updated_at")),
    })
    return out.select(*interventions.columns)


def complete_interventions(interventions: DataFrame, outcomes: DataFrame,
                           as_of: dt.datetime) -> DataFrame:
    """Mark interventions Completed with date, assessment, rating, response and duration."""
    fields = ["completed_date", "outcome_assessment", "success_rating", "student_response",
              "duration_minutes"]
    ch = outcomes.select(
        "intervention_id", F.lit("update").alias("op"),
        F.array(*[F.lit(c) for c in ["status"] + fields]).alias("set_columns"),
        F.lit("Completed").alias("status"),
        F.coalesce(col("completed_date"), _ts(as_of)).alias("completed_date"),
        "outcome_assessment", col("success_rating").cast("int").alias("success_rating"),
        "student_response", col("duration_minutes").cast("int").alias("duration_minutes"))
    return apply_changes(interventions, ch, "intervention_id", as_of)


def schedule_follow_ups(interventions: DataFrame, requests: DataFrame,
                        as_of: dt.datetime) -> DataFrame:
    """Set the follow-up flag and date; new notes are appended, existing notes are kept."""
    r = requests.select("intervention_id", col("follow_up_date").alias("_fd"),
                        col("notes").alias("_nn"), F.lit(True).alias("_hit"))
    j = interventions.join(r, "intervention_id", "left")
    hit = col("_hit").isNotNull()
    out = j.withColumns({
        "follow_up_required": F.when(hit, F.lit(True)).otherwise(col("follow_up_required")),
        "follow_up_date": F.when(hit, col("_fd")).otherwise(col("follow_up_date")),
        "notes": F.when(hit & col("_nn").isNotNull(),
                        F.concat_ws("\n", F.when(col("notes") != "", col("notes")), col("_nn")))
        .otherwise(col("notes")),
        "updated_at": F.when(hit, _ts(as_of)).otherwise(col("updated_at")),
    })
    return out.select(*interventions.columns)


def warnings_to_interventions(t, warnings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One Pending intervention per warning, for the student's primary advisor."""
    top = t["interventions"].agg(F.coalesce(F.max("intervention_id"), F.lit(0))).scalar()
    s = t["students"].where(col("primary_advisor_id").isNotNull()).select(
        "student_id", col("primary_advisor_id").alias("advisor_id"))
    low = t["students"].agg(F.min("student_id")).scalar()
    w = warnings.join(s, "student_id")
    # At most six warnings per student, so (student offset * 8 + position) is unique.
    return w.select(
        (top + 1 + (col("student_id") - low) * 8 + col("position")).cast("long")
        .alias("intervention_id"),
        "student_id", "advisor_id", col("warning_type").alias("title"),
        col("message").alias("description"), col("severity").alias("priority"),
        F.lit("Pending").alias("status"), F.lit("In-person").alias("method"),
        _ts(as_of).alias("created_at"))


# --- accounts ------------------------------------------------------------------------------------

def normalized_email(c: str = "email") -> Column:
    """Lower-cased with leading and trailing spaces removed (tabs stay)."""
    return F.lower(F.trim(col(c)))


def validate_registrations(students: DataFrame, advisors: DataFrame, order_col: str) -> DataFrame:
    """Students as registrations in file order: malformed, duplicate or valid.

    Registered accounts start as all advisors; each valid registration
    registers its normalized email, so the first well-formed student per
    new email is valid and later ones are duplicates.
    """
    s = students.select("student_id", "email", order_col,
                        normalized_email().alias("normalized_email"),
                        col("email").rlike(EMAIL_PATTERN).alias("_ok"))
    taken = advisors.select(normalized_email().alias("normalized_email")).distinct() \
        .withColumn("_advisor", F.lit(True))
    first = (s.where(col("_ok")).groupBy("normalized_email")
             .agg(F.min(order_col).alias("_first")))
    j = s.join(taken, "normalized_email", "left").join(first, "normalized_email", "left")
    status = (F.when(~F.coalesce(col("_ok"), F.lit(False)), "malformed")
              .when(col("_advisor").isNotNull(), "duplicate")
              .when(col(order_col) == col("_first"), "valid").otherwise("duplicate"))
    return j.select("student_id", "normalized_email", status.alias("status"))


def provision_accounts(students: DataFrame, advisors: DataFrame) -> DataFrame:
    """One new student account per new normalized email among students without an account."""
    existing = (advisors.select(normalized_email().alias("email"))
                .unionByName(students.where(col("user_id").isNotNull())
                             .select(normalized_email().alias("email"))).distinct())
    top = (advisors.select("user_id").unionByName(students.select("user_id"))
           .agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar())
    low = students.agg(F.min("student_id")).scalar()
    groups = (students.where(col("user_id").isNull())
              .groupBy(normalized_email().alias("email"))
              .agg(F.min("student_id").alias("student_id"))
              .join(existing, "email", "left_anti"))
    return groups.select("email", F.lit("student").alias("role"), "student_id",
                         (top + 1 + col("student_id") - low).cast("long").alias("user_id"))
