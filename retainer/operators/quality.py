"""Data quality: profiles, constraint and reference checks, idempotent loads, ad hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retainer.config import INTERVENTION_TEMPLATES
from retainer.session import checkpoint_root
from retainer.sources.tables import CHECKS, NOT_NULL, REFERENCES, ROW_ID, TABLE_NAMES, UNIQUE_KEYS

col = F.col


def quality_profile(df: DataFrame, name: str) -> DataFrame:
    """One table's profile: rows, columns, NULL cells and whole-row repeats.

    Only a hash of each row is shuffled. Rows that share theirs with another are then
    compared in full, so a repeat is never a mere collision.
    """
    cols, row_hash = df.columns, F.xxhash64(*df.columns)
    nulls_in_row = reduce(lambda a, b: a + b,
                          [F.when(col(c).isNull(), 1).otherwise(0) for c in cols], F.lit(0))
    hashes = df.select(row_hash.alias("_hash"), nulls_in_row.cast("long").alias("_nulls")).groupBy("_hash").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_nulls").alias("_nulls"))
    shared = hashes.where(col("_rows") > 1).select("_hash")
    copies = (df.withColumn("_hash", row_hash).join(shared, "_hash", "left_semi")
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    none = F.lit(0).cast("long")
    parts = hashes.select(col("_rows").alias("row_count"), col("_nulls").alias("null_cells"),
                          none.alias("repeated_rows")).unionByName(
        copies.select(none.alias("row_count"), none.alias("null_cells"), (col("_copies") - 1).alias("repeated_rows")))
    return parts.agg(*[F.coalesce(F.sum(c), none).alias(c) for c in parts.columns]).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(cols)).cast("int").alias("column_count"),
        "null_cells", "repeated_rows")


def table_quality_report(t: Mapping[str, DataFrame], names=TABLE_NAMES) -> DataFrame:
    return reduce(DataFrame.unionByName, [quality_profile(t[n], n) for n in names])


def table_row_counts(spark: SparkSession, t, names=TABLE_NAMES) -> DataFrame:
    """Row count per table, 0 for a missing one; every table is required."""
    parts = []
    for n in names:
        try:
            df = t[n]
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(n).alias("table_name"), "row_count"))
        except (KeyError, AnalysisException):
            parts.append(spark.createDataFrame([(n, 0)], "table_name string, row_count long"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "row_count", (col("row_count") == 0).alias("required_empty"))


def _duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values that occur more than once (NULL-free keys only)."""
    present = reduce(lambda a, b: a & b, [col(k).isNotNull() for k in key])
    return (df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .where(col("_n") > 1).select(*key))


def constraint_violations_for(df: DataFrame, name: str) -> DataFrame:
    """Rows of one table that break NOT NULL, UNIQUE or CHECK, with sorted reasons."""
    row_id = ROW_ID[name]
    reasons = [F.when(col(c).isNull(), F.lit(f"null:{c}")) for c in NOT_NULL.get(name, ())]
    marked = df
    keys = ((row_id,),) + UNIQUE_KEYS.get(name, ())
    for i, key in enumerate(keys):
        marker = f"_dup{i}"
        dups = _duplicate_keys(df, key).withColumn(marker, F.lit(True))
        marked = marked.join(dups, list(key), "left")
        reasons.append(F.when(col(marker), F.lit("duplicate:" + "+".join(key))))
    for c, low, high in CHECKS.get(name, ()):
        reasons.append(F.when(~col(c).between(low, high), F.lit(f"check:{c}")))
    out = marked.select(F.lit(name).alias("table_name"), col(row_id).cast("long").alias("row_id"),
                        F.array_sort(F.array_compact(F.array(*reasons))).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def constraint_violations(t, names=TABLE_NAMES) -> DataFrame:
    return reduce(DataFrame.unionByName, [constraint_violations_for(t[n], n) for n in names])


def orphan_references(spark: SparkSession, t, edges=REFERENCES) -> DataFrame:
    """Child rows whose non-null foreign key has no parent; repeats count once."""
    template_ids = spark.createDataFrame([(r[0],) for r in INTERVENTION_TEMPLATES],
                                         "intervention_type_id long")
    parts = []
    for child, column, parent, parent_col in edges:
        parents = (template_ids if parent == "intervention_types"
                   else t[parent].select(parent_col))
        # Hashing the parents' keys leaves the child rows unsorted, so many rows of one parent take no memory.
        parents = parents.select(col(parent_col).alias("_parent_key")).hint("shuffle_hash")
        rows = (t[child].select(col(ROW_ID[child]).alias("row_id"),
                                col(column).cast("long").alias("missing_value"))
                .where(col("missing_value").isNotNull()))
        # Orphans are few, so repeats are removed after the rows with a parent are gone.
        orphans = rows.join(parents, rows["missing_value"] == parents["_parent_key"],
                            "left_anti").distinct()
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit(column).alias("column_name"), "row_id",
                                    "missing_value"))
    return reduce(DataFrame.unionByName, parts)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row repeats removed, NULLs equal; rows sharing an id but differing elsewhere stay."""
    return df.dropDuplicates()


def with_file_order(df: DataFrame, out: str = "_file_order") -> DataFrame:
    """Tag rows read from files with their position: (file path, row index in the file)."""
    return df.select("*", F.struct(col("_metadata.file_path"),
                                   col("_metadata.row_index")).alias(out))


def _contested_ids(rows: DataFrame, keys: list[tuple[str, ...]]) -> DataFrame | None:
    """Values of the first key, the row id, in rows that share a value of any key with another row; None if none do.

    Only key columns are shuffled. Shared values are stored before they are joined, so that
    a value of very many rows can be split over several tasks.
    """
    row_id, ids = keys[0], None
    for key in keys:
        shared = _duplicate_keys(rows, key).checkpoint()
        if shared.isEmpty():
            continue
        if key != row_id:
            own = rows.select(*dict.fromkeys(row_id + key))
            shared = own.join(shared.hint("merge"), list(key), "left_semi").select(*row_id)
        ids = shared if ids is None else ids.unionByName(shared)
    return None if ids is None else ids.distinct().checkpoint()


def first_inserted(rows: DataFrame, keys: list[tuple[str, ...]], order: str, verdict: str | None = None) -> DataFrame:
    """Rows that sequential insert-if-absent keeps, processing rows in ``order``.

    With ``verdict`` all rows are returned, and that column tells which are kept.
    A row is kept when no earlier kept row shares any of its key values. Rows that
    share none with any other row are kept at once; the others are decided in rounds.
    Each round keeps the rows that come first for every key among the undecided
    ones (nothing earlier can block them) and drops rows blocked by a newly
    kept row; rounds repeat until no row is undecided. NULL key values never
    conflict. ``rows`` is read several times, so store it first if it is costly to
    compute. Every join sorts both sides: each may hold about as many rows as the
    table, so none may be sent whole to the driver, however small its files are.
    """
    checkpoint_root(rows.sparkSession)
    contested = _contested_ids(rows, keys)
    if contested is None:
        return rows if verdict is None else rows.withColumn(verdict, F.lit(True))
    row_id = list(keys[0])
    marked = rows.join(contested.withColumn("_contested", F.lit(True)).hint("merge"), row_id, "left")
    # A row without an id finds no match, but its other keys may be shared.
    without_id = reduce(lambda a, b: a | b, [col(k).isNull() for k in row_id])
    marked = marked.withColumn("_contested", col("_contested").isNotNull() | without_id).checkpoint()
    kept_parts = [marked.where(~col("_contested")).select(*rows.columns)]
    compared = undecided = marked.where("_contested").select(*rows.columns)
    while undecided.limit(1).count():
        firsts = None
        for key in keys:
            present = reduce(lambda a, b: a & b, [col(k).isNotNull() for k in key])
            win = (undecided.where(present).groupBy(*key).agg(F.min(order).alias("_w"))
                   .select(col("_w").alias(order)))
            firsts = win if firsts is None else firsts.unionByName(win)
        counts = firsts.groupBy(order).agg(F.count(F.lit(1)).alias("_n"))
        need = undecided.select(order, reduce(lambda a, b: a + b, [
            reduce(lambda x, y: x & y, [col(k).isNotNull() for k in key]).cast("int")
            for key in keys]).alias("_need"))
        winners = need.join(counts.hint("merge"), order, "left").where(
            F.coalesce("_n", F.lit(0)) == col("_need")).select(order)
        kept = undecided.join(winners.hint("merge"), order, "left_semi").checkpoint()
        kept_parts.append(kept)
        rest = undecided.join(winners.hint("merge"), order, "left_anti")
        for key in keys:
            taken = kept.select(*key, col(order).alias("_k")).hint("merge")
            rest = rest.join(taken, list(key), "left") \
                .where(col("_k").isNull() | (col("_k") > col(order))).drop("_k")
        undecided = rest.checkpoint()
    kept = reduce(DataFrame.unionByName, kept_parts)
    if verdict is None:
        return kept
    winners = reduce(DataFrame.unionByName, kept_parts[1:], compared.limit(0)).select(order)
    blocked = compared.join(winners.hint("merge"), order, "left_anti")
    return kept.withColumn(verdict, F.lit(True)).unionByName(blocked.withColumn(verdict, F.lit(False)))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[tuple[str, ...]],
                     order_col: str) -> DataFrame:
    """Load ``batch`` into ``target``: existing rows win, then the first batch row per key.

    A batch row is added when none of its unique keys is taken by the target
    or by an earlier added batch row (``order_col`` gives the batch order).
    Loading the same batch twice adds nothing the second time.
    """
    candidates = batch
    if not target.isEmpty():
        checkpoint_root(batch.sparkSession)
        for key in keys:
            candidates = candidates.join(target.select(*key).hint("merge"), list(key), "left_anti")
        candidates = candidates.checkpoint()
    added = first_inserted(candidates, keys, order_col)
    return target.unionByName(added.select(*target.columns))


def run_sql(spark: SparkSession, t: Mapping[str, DataFrame], query: str,
            params: dict | None = None) -> DataFrame:
    """Run a parameterised query (``:name`` markers) over the tables as temporary views."""
    for name in t:
        try:
            t[name].createOrReplaceTempView(name)
        except AnalysisException:
            continue
    return spark.sql(query, args=params or {})
