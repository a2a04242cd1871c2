"""Load raw source tables into validated tables.

Parents load before children. For each table: rows breaking NOT NULL or a
range check are rejected; a row whose id or unique key is already taken (by
the destination or by an earlier inserted row in file order) is rejected;
the rejected rows are quarantined with their reasons. If a kept row names a
missing parent, nothing of that table is written and the run stops. Loaded
rows are appended to the destination, partitioned by term where the table
has a term column. A rerun adds nothing: every incoming key is then taken.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retainer.config import INTERVENTION_TEMPLATES
from retainer.operators.quality import first_inserted, with_file_order
from retainer.sources.csv_tables import conform_table
from retainer.sources.tables import CHECKS, NOT_NULL, REFERENCES, ROW_ID, UNIQUE_KEYS

col = F.col
ORDER = ("terms", "courses", "advisors", "students", "enrollments", "grades", "attendance",
         "logins", "payments", "counseling", "risk_scores", "intervention_types",
         "interventions")
TERM_PARTITIONED = frozenset({"enrollments", "payments", "risk_scores"})
REPORT_SCHEMA = "table_name string, rows_read long, rows_loaded long, rows_rejected long, " \
                "status string"


def _read_dest(spark: SparkSession, dest: str, name: str, like: DataFrame | None = None) -> DataFrame | None:
    """A table written earlier, or None; columns that ``like`` has get its types.

    Spark guesses the type of a column that folders are named for, so it must be told.
    """
    try:
        df = spark.read.parquet(f"{dest}/{name}")
    except AnalysisException:
        return None
    types = {} if like is None else {f.name: f.dataType for f in like.schema}
    return df.select(*[col(c).cast(types[c]).alias(c) if c in types else col(c) for c in df.columns])


def seeded_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(i, n, c, f"{n} ({c})", p, m, True) for i, n, c, p, m in INTERVENTION_TEMPLATES],
        "intervention_type_id long, type_name string, category string, description string, "
        "default_priority string, estimated_duration_minutes int, is_active boolean")


def _keys(name: str) -> list[tuple[str, ...]]:
    return [(ROW_ID[name],)] + [k for k in UNIQUE_KEYS.get(name, ())]


def migrate_tables(spark: SparkSession, src, dest: str) -> DataFrame:
    """Migrate every table in order into ``dest``; returns one report row per table."""
    report = []
    stopped = False
    for name in ORDER:
        if stopped:
            report.append((name, 0, 0, 0, "skipped"))
            continue
        if name == "intervention_types":
            existing = _read_dest(spark, dest, name)
            if existing is None:
                seeded_templates(spark).write.mode("append").parquet(f"{dest}/{name}")
            report.append((name, 0, len(INTERVENTION_TEMPLATES), 0, "loaded"))
            continue
        raw = with_file_order(conform_table(src[name], name), "_order")
        read = raw.count()
        reasons = [F.when(col(c).isNull(), F.lit(f"null:{c}")) for c in NOT_NULL.get(name, ())]
        reasons += [F.when(~col(c).between(lo, hi), F.lit(f"check:{c}"))
                    for c, lo, hi in CHECKS.get(name, ())]
        tagged = raw.withColumn("_reasons", F.array_compact(F.array(*reasons))).withColumn(
            "_free", F.size("_reasons") == 0)
        target = _read_dest(spark, dest, name, raw.drop("_order"))
        if target is not None:
            for key in _keys(name):
                held = target.select(*key).distinct().withColumn("_held", F.lit(True)).hint("merge")
                tagged = tagged.join(held, list(key), "left").withColumn(
                    "_free", col("_free") & col("_held").isNull()).drop("_held")
            tagged = tagged.checkpoint()
        decided = first_inserted(tagged.where("_free"), _keys(name), "_order", "_kept")
        kept = decided.where("_kept").select(*src[name].columns, "_order")
        loaded = kept.count()
        rejected_rows = tagged.where("NOT _free").drop("_free").unionByName(
            decided.where("NOT _kept").drop("_free", "_kept"))
        # Rows loaded or quarantined by an earlier run are rejected again but not written again.
        quarantine = _read_dest(spark, dest, f"_rejected/{name}", raw.drop("_order"))
        for earlier in (target, quarantine):
            if earlier is not None:
                same = F.xxhash64(*src[name].columns)
                rejected_rows = (rejected_rows.withColumn("_row", same)
                                 .join(earlier.select(same.alias("_row")).hint("merge"), "_row", "left_anti").drop("_row"))
        rejected_rows = rejected_rows.checkpoint()
        orphan = False
        for child, column, parent, parent_col in REFERENCES:
            if child != name:
                continue
            parents = _read_dest(spark, dest, parent)
            # Each parent is looked up once, however many rows name it.
            missing = kept.where(col(column).isNotNull()).select(column).distinct()
            if parents is not None:  # a parent without rows has no folder
                missing = missing.join(parents.select(col(parent_col).alias(column)).hint("merge"), column, "left_anti")
            if not missing.isEmpty():
                orphan = True
                break
        if not rejected_rows.isEmpty():
            loaded_rows = kept.drop("_order") if target is None else target.unionByName(kept.drop("_order"))
            for key in _keys(name):
                taken = loaded_rows.select(*key).distinct().withColumn(
                    "_taken", F.lit(f"duplicate:{'+'.join(key)}")).hint("merge")
                rejected_rows = (rejected_rows.join(taken, list(key), "left").withColumn(
                    "_reasons", F.array_compact(F.array_append("_reasons", col("_taken")))).drop("_taken"))
            (rejected_rows.select("_order", col("_reasons").alias("reasons"), *src[name].columns)
             .write.mode("append").parquet(f"{dest}/_rejected/{name}"))
        if orphan:
            report.append((name, read, 0, read - loaded, "failed"))
            stopped = True
            continue
        if loaded:
            writer = kept.drop("_order").write.mode("append")
            if name in TERM_PARTITIONED:
                writer = writer.partitionBy("term_id")
            writer.parquet(f"{dest}/{name}")
        report.append((name, read, loaded, read - loaded, "loaded"))
    return spark.createDataFrame(report, REPORT_SCHEMA)
