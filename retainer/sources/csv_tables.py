"""CSV exports: read with declared schemas and conform them to the canonical tables.

Exports name columns in PascalCase (``StudentID``, ``HighSchoolGPA``) and
carry free text with quotes and line breaks. ``conform_table`` renames to the
snake_case names, casts to the declared types (a value that does not parse
becomes NULL) and adds absent optional columns with their defaults.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the twelve tables, in canonical order.
SCHEMAS: dict[str, str] = {
    "terms": "term_id bigint, term_code string, term_name string, year int, start_date date, "
             "end_date date, midterm_date date, is_current_term boolean",
    "courses": "course_id bigint, course_code string, course_name string, "
               "course_description string, credit_hours int, level string, department_id bigint",
    "advisors": "advisor_id bigint, user_id bigint, first_name string, last_name string, "
                "email string, department string, office_location string",
    "students": "student_id bigint, user_id bigint, banner_id string, first_name string, "
                "last_name string, email string, phone_number string, date_of_birth date, "
                "gender string, classification string, enrollment_status string, "
                "first_generation_student boolean, international_student boolean, "
                "primary_advisor_id bigint, high_school_gpa double, admission_date date, "
                "updated_at timestamp_ntz",
    "enrollments": "enrollment_id bigint, student_id bigint, course_id bigint, term_id bigint, "
                   "faculty_id bigint, enrollment_date date, withdrawal_date date, status string, "
                   "grade string",
    "grades": "grade_event_id bigint, enrollment_id bigint, assignment_type string, "
              "assignment_name string, points_earned double, points_possible double, "
              "grade_percentage double, submission_date timestamp_ntz, is_on_time boolean",
    "attendance": "attendance_id bigint, enrollment_id bigint, class_date date, status string, "
                  "notes string",
    "logins": "login_id bigint, student_id bigint, enrollment_id bigint, "
              "login_timestamp timestamp_ntz, logout_timestamp timestamp_ntz, "
              "session_duration_minutes int, activity_type string",
    "payments": "payment_id bigint, student_id bigint, term_id bigint, amount_owed decimal(10,2), "
                "amount_paid decimal(10,2), balance decimal(10,2), "
                "financial_aid_amount decimal(10,2), has_hold boolean, hold_reason string, "
                "due_date date, payment_date date",
    "counseling": "counseling_id bigint, student_id bigint, visit_date date, "
                  "counselor_name string, concern_type string, severity_level int, "
                  "crisis_flag boolean, notes string, follow_up_required boolean, "
                  "follow_up_date date, status string",
    "risk_scores": "risk_score_id bigint, student_id bigint, term_id bigint, "
                   "score_calculation_date timestamp_ntz, overall_risk_score double, "
                   "academic_risk_factor double, engagement_risk_factor double, "
                   "financial_risk_factor double, wellness_risk_factor double, "
                   "risk_category string, risk_pathway string, confidence_score double, "
                   "model_version string, is_current boolean",
    "interventions": "intervention_id bigint, student_id bigint, advisor_id bigint, "
                     "intervention_type_id bigint, title string, description string, "
                     "priority string, status string, scheduled_date timestamp_ntz, "
                     "completed_date timestamp_ntz, location string, method string, "
                     "duration_minutes int, student_response string, outcome_assessment string, "
                     "follow_up_required boolean, follow_up_date date, success_rating int, "
                     "notes string, created_at timestamp_ntz, updated_at timestamp_ntz",
}

# Defaults for optional columns an export may lack.
DEFAULTS: dict[str, dict[str, object]] = {
    "grades": {"points_possible": 100.0, "is_on_time": True},
    "students": {"enrollment_status": "Active", "first_generation_student": False,
                 "international_student": False},
    "interventions": {"follow_up_required": False},
    "counseling": {"crisis_flag": False, "follow_up_required": False, "notes": ""},
}


def snake_case(name: str) -> str:
    """``StudentID`` -> ``student_id``, ``HighSchoolGPA`` -> ``high_school_gpa``."""
    if name == name.lower():
        return name
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()


def _columns(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Rename to snake_case, cast to the declared types and fill absent optional columns."""
    by_snake = {snake_case(c): c for c in df.columns}
    cols: list[Column] = []
    for column, typ in _columns(SCHEMAS[name]):
        if column in by_snake:
            source = F.col(f"`{by_snake[column]}`")
            if typ == "boolean":
                text = F.lower(F.trim(source.cast("string")))
                value = (F.when(text.isin("true", "1", "yes"), True)
                         .when(text.isin("false", "0", "no"), False))
            else:
                value = F.expr(f"try_cast(`{by_snake[column]}` AS {typ})") \
                    if typ != "string" else source.cast("string")
        elif column in DEFAULTS.get(name, {}):
            value = F.lit(DEFAULTS[name][column]).cast(typ)
        else:
            value = F.lit(None).cast(typ)
        cols.append(value.alias(column))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One exported table: header row, quoted fields with line breaks, all text first."""
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    return conform_table(raw, name)


# Writer settings that keep text exactly (Spark trims surrounding spaces on write by
# default) and timestamps to the microsecond.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true", "escape": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
