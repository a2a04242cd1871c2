"""In-app notifications, the outbound email queue and advisor digests.

These jobs produce and maintain rows; nothing is sent from here. Delivery
results come back as a batch and update the queue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.config import DEFAULT, RetentionConfig
from retainer.functions import full_name
from retainer.functions.columns import moment, small_side
from retainer.operators.views import latest_risk_score
from retainer.sources.tables import distinct_rows

col = F.col


_ts = moment


def intervention_notifications(t) -> DataFrame:
    """One notification per scheduled or completed intervention of a student with an account."""
    s = t["students"].where(col("user_id").isNotNull()).select("student_id", "user_id")
    i = distinct_rows(t, "interventions").where(col("status").isin("Scheduled", "Completed"))
    j = i.join(s, "student_id")
    scheduled = col("status") == "Scheduled"
    when_text = F.coalesce(F.date_format("scheduled_date", "yyyy-MM-dd HH:mm"), F.lit("TBD"))
    return j.select(
        col("intervention_id").alias("notification_id"), "user_id",
        F.when(scheduled, "intervention_scheduled").otherwise("intervention_completed")
        .alias("notification_type"),
        F.when(scheduled, F.concat(F.lit("New Intervention Scheduled: "), col("title")))
        .otherwise(F.lit("Intervention Completed")).alias("title"),
        F.when(scheduled, F.concat(F.lit("Your advisor scheduled '"), col("title"),
                                   F.lit("' for "), when_text, F.lit(".")))
        .otherwise(F.concat(F.lit("Your intervention '"), col("title"),
                            F.lit("' has been completed."))).alias("message"),
        F.when(scheduled, col("priority")).alias("priority"),
        F.lit("interventions").alias("related_entity_type"),
        col("intervention_id").alias("related_entity_id"), F.lit(False).alias("is_read"),
        F.when(scheduled, col("created_at")).otherwise(col("completed_date")).alias("created_at"))


def unread_notifications(notifications: DataFrame, k: int = 5) -> DataFrame:
    """Per user: unread count and the related ids of the k newest unread notifications.

    The top-k filter over a per-user window lets Spark keep only k rows per
    user on each map task before the shuffle, so a very busy user is cheap.
    """
    unread = notifications.where(~col("is_read"))
    counts = unread.groupBy("user_id").agg(F.count(F.lit(1)).alias("unread_count"))
    w = Window.partitionBy("user_id").orderBy(col("created_at").desc_nulls_last(),
                                              col("related_entity_id").desc())
    top = (unread.select("user_id", "created_at", "related_entity_id",
                         F.row_number().over(w).alias("_r")).where(col("_r") <= k)
           .groupBy("user_id").agg(F.sort_array(F.collect_list(
               F.struct("_r", "related_entity_id"))).alias("_top")))
    return counts.join(top, "user_id").select(
        "user_id", "unread_count",
        F.transform("_top", lambda s: s["related_entity_id"]).alias("newest"))


def mark_notifications_read(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Set is_read and read_at from receipts (notification_id, read_at); earliest read wins."""
    r = receipts.groupBy("notification_id").agg(F.min("read_at").alias("_read_at"))
    j = notifications.join(r, "notification_id", "left")
    previous = col("read_at") if "read_at" in notifications.columns else F.lit(None)
    out = j.withColumns({
        "is_read": col("is_read") | col("_read_at").isNotNull(),
        "read_at": F.coalesce(previous.cast("timestamp_ntz"), col("_read_at")),
    })
    return out.drop("_read_at")


QUEUE_COLUMNS = ("message_kind", "related_id", "to_email", "priority", "status", "retry_count",
                 "subject", "body_text", "created_at")


def build_alert_outbox(t, alerts: DataFrame, features: DataFrame,
                       cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Pending messages: high-risk alerts to advisors, scheduling notices, day-before reminders."""
    advisors = t["advisors"].select("advisor_id", col("email").alias("advisor_email"),
                                    full_name().alias("advisor_name"))
    students = t["students"].select("student_id", "primary_advisor_id",
                                    col("email").alias("student_email"),
                                    full_name().alias("student_name"))
    risks = features.select("student_id", "computed_academic_risk", "computed_engagement_risk",
                            "computed_financial_risk", "computed_wellness_risk")
    high = (alerts.select("student_id", "risk_score").join(students, "student_id")
            .join(small_side(advisors), col("primary_advisor_id") == col("advisor_id"))
            .join(risks, "student_id", "left"))
    high = high.select(
        F.lit("high_risk_alert").alias("message_kind"), col("student_id").alias("related_id"),
        col("advisor_email").alias("to_email"), F.lit(5).alias("priority"),
        F.concat(F.lit("High-risk alert: "), col("student_name")).alias("subject"),
        F.format_string(
            "Student %s has a risk score of %.1f%%. Academic %s, engagement %s, financial %s, "
            "wellness %s.", col("student_name"), col("risk_score") * 100,
            F.format_string("%.0f%%", col("computed_academic_risk") * 100),
            F.format_string("%.0f%%", col("computed_engagement_risk") * 100),
            F.format_string("%.0f%%", col("computed_financial_risk") * 100),
            F.format_string("%.0f%%", col("computed_wellness_risk") * 100)).alias("body_text"))
    i = distinct_rows(t, "interventions").where(
        (col("status") == "Scheduled") & (col("scheduled_date") >= _ts(cfg.as_of)))
    when_text = F.date_format("scheduled_date", "EEEE, MMMM d, yyyy 'at' HH:mm")
    notices = i.join(students, "student_id").select(
        F.lit("intervention_scheduled").alias("message_kind"),
        col("intervention_id").alias("related_id"), col("student_email").alias("to_email"),
        F.lit(4).alias("priority"),
        F.concat(F.lit("Scheduled: "), col("title")).alias("subject"),
        F.concat(F.lit("Dear "), col("student_name"), F.lit(", your meeting '"), col("title"),
                 F.lit("' is scheduled for "), when_text, F.lit(".")).alias("body_text"))
    tomorrow = F.date_add(F.lit(cfg.as_of_date), 1)
    reminders = (i.where(F.to_date("scheduled_date") == tomorrow)
                 .join(small_side(advisors), "advisor_id").select(
        F.lit("reminder").alias("message_kind"), col("intervention_id").alias("related_id"),
        "advisor_email", F.lit(4).alias("priority"),
        F.concat(F.lit("Reminder: "), col("title"), F.lit(" tomorrow")).alias("subject"),
        F.concat(F.lit("Reminder: '"), col("title"), F.lit("' is scheduled for "), when_text,
                 F.lit(".")).alias("body_text")).withColumnRenamed("advisor_email", "to_email"))
    out = high.unionByName(notices).unionByName(reminders)
    return out.select("message_kind", "related_id", "to_email", col("priority").cast("int"),
                      F.lit("Pending").alias("status"), F.lit(0).alias("retry_count"),
                      "subject", "body_text", _ts(cfg.as_of).alias("created_at"))


def next_outbox_batch(queue: DataFrame, limit: int = 10) -> DataFrame:
    """Pending messages with fewer than three retries: highest priority, then oldest, first."""
    eligible = queue.where((col("status") == "Pending") & (col("retry_count") < 3))
    ordered = [col("priority").desc(), col("created_at").asc(), col("message_kind").asc(),
               col("related_id").asc()]
    top = eligible.orderBy(*ordered).limit(limit)
    # At most ``limit`` rows remain, so numbering them in one window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("position"),
                      "message_kind", "related_id", "to_email", "priority")


def apply_delivery_results(queue: DataFrame, results: DataFrame) -> DataFrame:
    """Sent messages get status and time; failures add a retry and keep the error."""
    r = results.select("message_kind", "related_id", col("success").alias("_ok"),
                       col("error").alias("_err"), col("attempted_at").alias("_at"))
    j = queue.join(r, ["message_kind", "related_id"], "left")
    hit = col("_ok").isNotNull()
    base = j
    if "sent_at" not in queue.columns:
        base = base.withColumn("sent_at", F.lit(None).cast("timestamp_ntz"))
    if "error_message" not in queue.columns:
        base = base.withColumn("error_message", F.lit(None).cast("string"))
    out = base.withColumns({
        "status": F.when(hit & col("_ok"), F.lit("Sent")).otherwise(col("status")),
        "sent_at": F.when(hit & col("_ok"), col("_at")).otherwise(col("sent_at")),
        "retry_count": F.when(hit & ~col("_ok"), col("retry_count") + 1)
        .otherwise(col("retry_count")),
        "error_message": F.when(hit & ~col("_ok"), col("_err")).otherwise(col("error_message")),
    })
    return out.drop("_ok", "_err", "_at")


def advisor_weekly_digest(t, overdue: DataFrame, alerts: DataFrame,
                          start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per advisor: the week's completed and new scheduled interventions, overdue ones,
    high- and medium-risk advisees and new alerts."""
    i = distinct_rows(t, "interventions", "advisor_id", "status", "completed_date", "created_at")
    week_c = col("completed_date").between(_ts(start), _ts(end)) & (col("completed_date") < _ts(end))
    week_n = col("created_at").between(_ts(start), _ts(end)) & (col("created_at") < _ts(end))
    acts = i.groupBy("advisor_id").agg(
        F.count_if((col("status") == "Completed") & week_c).alias("completed"),
        F.count_if((col("status") == "Scheduled") & week_n).alias("scheduled"))
    od = overdue.groupBy("advisor_id").agg(F.count(F.lit(1)).alias("overdue"))
    latest = latest_risk_score(t).select("student_id", "risk_category")
    alerted = alerts.select("student_id", F.lit(True).alias("_alert"))
    advisees = (t["students"].select("student_id", col("primary_advisor_id").alias("advisor_id"))
                .join(latest, "student_id", "left").join(alerted, "student_id", "left")
                .groupBy("advisor_id").agg(
                    F.count_if(col("risk_category").isin("High", "Critical"))
                    .alias("high_risk_students"),
                    F.count_if(col("risk_category") == "Medium").alias("medium_risk_students"),
                    F.count_if(col("_alert")).alias("new_alerts")))
    out = (t["advisors"].select("advisor_id", col("email").alias("advisor_email"))
           .join(acts, "advisor_id", "left").join(od, "advisor_id", "left")
           .join(advisees, "advisor_id", "left"))
    counts = ("completed", "scheduled", "overdue", "high_risk_students", "medium_risk_students",
              "new_alerts")
    return out.select("advisor_id", "advisor_email",
                      *[F.coalesce(col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def warning_digest(t, profiles: DataFrame, warnings: DataFrame) -> DataFrame:
    """Per warned student: a message to the primary advisor and a support notice to the student."""
    per = warnings.groupBy("student_id").agg(F.sort_array(F.collect_list(
        F.struct("position", "warning_type", "message"))).alias("_w"))
    students = t["students"].select("student_id", "email", "primary_advisor_id",
                                    full_name().alias("student_name"))
    advisors = t["advisors"].select(col("advisor_id").alias("primary_advisor_id"),
                                    col("email").alias("advisor_email"))
    j = (per.join(profiles, "student_id").join(students, "student_id")
         .join(small_side(advisors), "primary_advisor_id", "left"))
    lines = F.array_join(F.transform("_w", lambda w: F.concat(
        F.lit("- "), w["warning_type"], F.lit(": "), w["message"])), "\n")
    common = [F.size("_w").cast("int").alias("warning_count"),
              F.transform("_w", lambda w: w["warning_type"]).alias("warning_types")]
    advisor_rows = j.where(col("advisor_email").isNotNull()).select(
        "student_id", F.lit("advisor").alias("recipient"), col("advisor_email").alias("to_email"),
        col("risk_level"), *common,
        F.concat(F.lit("Early warnings for "), col("student_name"), F.lit(" (risk level "),
                 F.coalesce(col("risk_level"), F.lit("unknown")), F.lit(")\n"), lines,
                 F.format_string("\nGPA %.2f, attendance %.0f%%, engagement %.2f", col("gpa"),
                                 col("attendance_rate") * 100, col("engagement_score")))
        .alias("body_text"))
    student_rows = j.select(
        "student_id", F.lit("student").alias("recipient"), col("email").alias("to_email"),
        "risk_level", *common,
        F.concat(F.lit("Dear "), col("student_name"),
                 F.lit(", your advisor will reach out about support that may help you this "
                       "term. Tutoring, counseling and financial aid advice are available."))
        .alias("body_text"))
    return advisor_rows.unionByName(student_rows)
