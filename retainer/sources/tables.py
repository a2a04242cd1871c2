"""The twelve source tables: names, keys, references and a lazy loader.

Tables are read lazily with ``spark.read``; nothing is scanned until a job
needs it, so Catalyst prunes columns and pushes filters into the Parquet
reader for every query.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Load order: parents before children.
TABLE_NAMES: tuple[str, ...] = (
    "terms", "courses", "advisors", "students", "enrollments", "grades", "attendance",
    "logins", "payments", "counseling", "risk_scores", "interventions",
)

# First column of each table: its row id.
ROW_ID: dict[str, str] = {
    "terms": "term_id", "courses": "course_id", "advisors": "advisor_id",
    "students": "student_id", "enrollments": "enrollment_id", "grades": "grade_event_id",
    "attendance": "attendance_id", "logins": "login_id", "payments": "payment_id",
    "counseling": "counseling_id", "risk_scores": "risk_score_id",
    "interventions": "intervention_id",
}

# Feed tables that may carry re-sent copies of a row: rows equal in the id are
# whole-row copies, so de-duplicating on the id removes exactly the repeats.
COPY_KEYED: frozenset[str] = frozenset({"grades", "attendance", "logins"})

# Columns that must never be NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "terms": ("end_date", "start_date", "term_code", "term_id", "term_name", "year"),
    "courses": ("course_code", "course_id", "course_name", "credit_hours"),
    "advisors": ("advisor_id", "email", "first_name", "last_name", "user_id"),
    "students": ("banner_id", "date_of_birth", "email", "first_name", "last_name", "student_id"),
    "enrollments": ("course_id", "enrollment_id", "student_id", "term_id", "enrollment_date"),
    "grades": ("enrollment_id", "grade_event_id"),
    "attendance": ("attendance_id", "class_date", "enrollment_id"),
    "logins": ("login_id", "login_timestamp", "student_id"),
    "payments": ("amount_owed", "balance", "due_date", "payment_id", "student_id", "term_id"),
    "counseling": ("counseling_id", "student_id", "visit_date"),
    "risk_scores": ("overall_risk_score", "risk_score_id", "score_calculation_date",
                    "student_id", "term_id"),
    "interventions": ("advisor_id", "intervention_id", "student_id", "title"),
}

# Unique keys besides the row id, as column tuples.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "terms": (("term_code",),),
    "advisors": (("email",), ("user_id",)),
    "students": (("banner_id",), ("email",), ("user_id",)),
    "enrollments": (("student_id", "course_id", "term_id"),),
    "attendance": (("enrollment_id", "class_date"),),
}

# Range checks: column, low, high (inclusive); NULL passes.
CHECKS: dict[str, tuple[tuple[str, int, int], ...]] = {
    "counseling": (("severity_level", 1, 10),),
    "interventions": (("success_rating", 1, 5),),
}

# Foreign keys: (child table, column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("students", "primary_advisor_id", "advisors", "advisor_id"),
    ("enrollments", "student_id", "students", "student_id"),
    ("enrollments", "course_id", "courses", "course_id"),
    ("enrollments", "term_id", "terms", "term_id"),
    ("grades", "enrollment_id", "enrollments", "enrollment_id"),
    ("attendance", "enrollment_id", "enrollments", "enrollment_id"),
    ("logins", "student_id", "students", "student_id"),
    ("logins", "enrollment_id", "enrollments", "enrollment_id"),
    ("payments", "student_id", "students", "student_id"),
    ("payments", "term_id", "terms", "term_id"),
    ("counseling", "student_id", "students", "student_id"),
    ("risk_scores", "student_id", "students", "student_id"),
    ("risk_scores", "term_id", "terms", "term_id"),
    ("interventions", "student_id", "students", "student_id"),
    ("interventions", "advisor_id", "advisors", "advisor_id"),
    ("interventions", "intervention_type_id", "intervention_types", "intervention_type_id"),
)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


class TableSet(Mapping):
    """A named set of DataFrames, read lazily from one folder or given directly."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None, keep_repeats: bool = False):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.keep_repeats = keep_repeats
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            path = table_path(self.root, name, self.fmt)
            if self.fmt == "csv":
                from retainer.sources.csv_tables import read_csv_table
                self._frames[name] = read_csv_table(self.spark, path, name)
            else:
                self._frames[name] = self.spark.read.format(self.fmt).load(path)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = list(TABLE_NAMES) if self.root is not None else []
        return iter(dict.fromkeys(names + list(self._frames)))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def get_or_none(self, name: str) -> DataFrame | None:
        try:
            return self[name]
        except (KeyError, AnalysisException):
            return None

    def with_frames(self, **frames: DataFrame) -> "TableSet":
        merged = dict(self._frames)
        merged.update(frames)
        return TableSet(self.spark, self.root, self.fmt, merged, self.keep_repeats)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                keep_repeats: bool = False) -> TableSet:
    """The source tables under ``root``, one ``<name>.<fmt>`` each, read lazily.

    With ``keep_repeats`` the feed tables are used as delivered, re-sent
    copies included (the weekly scoring run reads them that way).
    """
    return TableSet(spark, root, fmt, keep_repeats=keep_repeats)


def distinct_rows(tables: Mapping[str, DataFrame], name: str, *columns: str,
                  where=None) -> DataFrame:
    """Rows of a table with whole-row repeats removed, projected to ``columns``.

    Feed tables (grades, attendance, logins) carry re-sent copies that share
    their id, so de-duplicating on the id after projecting keeps Parquet column
    pruning and shuffles only the needed columns. Other tables have a unique
    first column and hold no repeats, so they are only projected. A ``where``
    filter is applied before de-duplicating (copies are identical, so this is
    the same result) and so reaches the Parquet scan.
    """
    df = tables[name]
    key = ROW_ID[name]
    if columns:
        wanted = list(dict.fromkeys((key,) + columns))
        df = df.select(*wanted)
    if where is not None:
        df = df.where(where)
    if name in COPY_KEYED and not getattr(tables, "keep_repeats", False):
        df = df.dropDuplicates([key])
    return df
