"""A migration of clean tables loads all of them, and a rerun writes nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from retainer.plans.migration import ORDER, migrate_tables
from retainer.session import folder_names, scratch_path
from retainer.sources.tables import REFERENCES, ROW_ID, UNIQUE_KEYS, load_tables


def clean_tables(spark, folder: str, out: str):
    """The sample tables without orphans, repeated keys and nulls or values that a constraint forbids."""
    t = load_tables(spark, folder)
    for name in ORDER:
        if name == "intervention_types":
            continue
        df = t[name].dropDuplicates([ROW_ID[name]])
        if name == "students":
            df = df.withColumn("user_id", F.col("student_id"))
        if name == "interventions":
            df = df.where("coalesce(success_rating, 1) between 1 and 5 and coalesce(intervention_type_id, 1) <= 6")
        if name == "counseling":
            df = df.where("coalesce(severity_level, 1) between 1 and 10")
        if name == "enrollments":
            df = df.where("enrollment_date is not null")
        for key in UNIQUE_KEYS.get(name, ()):
            df = df.dropDuplicates(list(key))
        for child, column, parent, parent_column in REFERENCES:
            if child == name and parent != "intervention_types":
                parents = t[parent].select(F.col(parent_column).alias("_parent"), F.lit(True).alias("_known"))
                df = (df.join(parents, F.col(column) == F.col("_parent"), "left")
                      .where(F.col(column).isNull() | F.col("_known")).drop("_parent", "_known"))
        df.write.parquet(f"{out}/{name}.parquet")
        t = t.with_frames(**{name: spark.read.parquet(f"{out}/{name}.parquet")})
    return t


def files(spark, dest: str) -> dict[str, list[str]]:
    names = [n for n in folder_names(spark, dest) if n != "_rejected"]
    return {n: folder_names(spark, f"{dest}/{n}") for n in names + [f"_rejected/{r}" for r in ORDER]}


def test_rerun_writes_nothing(spark, data_root):
    work = scratch_path(spark, "tests", uuid.uuid4().hex)
    t = clean_tables(spark, f"{data_root}/sf0.001", f"{work}/source")
    first = {r["table_name"]: r for r in migrate_tables(spark, t, f"{work}/target").collect()}
    assert list(first) == list(ORDER) and {r["status"] for r in first.values()} == {"loaded"}
    assert all(r["rows_rejected"] == 0 for r in first.values()) and first["interventions"]["rows_loaded"] > 0
    before = files(spark, f"{work}/target")
    again = migrate_tables(spark, t, f"{work}/target").collect()
    assert all(r["rows_rejected"] == r["rows_read"] for r in again)
    assert files(spark, f"{work}/target") == before


def test_rejected_rows_keep_their_reasons_and_no_table_is_broadcast(spark, data_root):
    work = scratch_path(spark, "tests", uuid.uuid4().hex)
    # Made up for the test: terms with repeated ids and codes, one without a name.
    terms = spark.createDataFrame([(1, "A", "one"), (1, "B", "two"), (2, "B", "three"), (3, "A", None), (4, "B", "five")],
                                  "term_id long, term_code string, term_name string")
    terms.selectExpr("*", "2024 AS year", "date'2024-01-08' AS start_date", "date'2024-05-03' AS end_date",
                     "cast(null AS date) AS midterm_date", "false AS is_current_term").coalesce(1).write.parquet(f"{work}/terms")
    t = load_tables(spark, f"{data_root}/sf0.001").with_frames(terms=spark.read.parquet(f"{work}/terms"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        report = {r["table_name"]: r for r in migrate_tables(spark, t, f"{work}/target").collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert report["students"]["rows_loaded"] > 0 and report["enrollments"]["status"] == "failed"
    assert sorted(r["term_name"] for r in spark.read.parquet(f"{work}/target/terms").collect()) == ["one", "three"]
    rejected = {r["term_id"]: r["reasons"] for r in spark.read.parquet(f"{work}/target/_rejected/terms").collect()}
    assert rejected == {1: ["duplicate:term_id", "duplicate:term_code"], 3: ["null:term_name", "duplicate:term_code"],
                        4: ["duplicate:term_code"]}
