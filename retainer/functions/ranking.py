"""Exact global ranks and running sums without a single-partition window.

A window with no partition key (or partitioned by a two-valued label) runs
in one or two tasks. Instead rows are cut into ordered range buckets, each
bucket is totalled, the bucket totals (a bounded number of rows) give
cumulative offsets through a broadcast join, and the window runs inside
each bucket. Results are identical to the one-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of range buckets per partition group. The offsets table has at most
# (groups x BUCKETS) rows, which bounds what is broadcast.
BUCKETS = 1024


def seeded_uniform(seed: int, *cols: str) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and row columns.

    It depends only on the seed and the values, never on partitioning or order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def global_row_number(df: DataFrame, order_value: str, tie_breaker: str,
                      partition_cols: tuple[str, ...] = (), descending: bool = False,
                      low: float = 0.0, high: float = 1.0, out: str = "rank") -> DataFrame:
    """row_number() over (partition_cols) ordered by (order_value, tie_breaker).

    ``order_value`` must be a double in [low, high]; values outside are clamped
    into the first or last bucket, which keeps results exact.
    """
    width = (high - low) / BUCKETS
    b = F.floor((F.col(order_value) - low) / width).cast("int")
    b = F.least(F.greatest(b, F.lit(0)), F.lit(BUCKETS - 1))
    if descending:
        b = F.lit(BUCKETS - 1) - b
    keyed = df.withColumn("_bucket", b)
    parts = list(partition_cols)
    totals = keyed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = keyed.join(F.broadcast(offsets), parts + ["_bucket"])
    order = F.col(order_value).desc() if descending else F.col(order_value).asc()
    w = Window.partitionBy(*parts, "_bucket").orderBy(order, F.col(tie_breaker).asc())
    return (joined.withColumn(out, (F.row_number().over(w) + F.col("_offset")).cast("long"))
            .drop("_bucket", "_offset"))


def cumulative_from_top(df: DataFrame, value: str, sums: tuple[str, ...],
                        low: float = 0.0, high: float = 1.0,
                        partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """For rows with distinct ``value`` (per partition): running totals of ``sums``
    over value >= this one within the same partition columns.

    Adds ``cum_<name>`` for each summed column.
    """
    parts = list(partition_cols)
    width = (high - low) / BUCKETS
    b = F.floor((F.col(value) - low) / width).cast("int")
    b = F.lit(BUCKETS - 1) - F.least(F.greatest(b, F.lit(0)), F.lit(BUCKETS - 1))
    keyed = df.withColumn("_bucket", b)
    totals = keyed.groupBy(*parts, "_bucket").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    before = (Window.partitionBy(*parts).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*parts, "_bucket", *[
        F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_o_{s}") for s in sums])
    # At most (partition groups x BUCKETS) rows: a bounded broadcast.
    joined = keyed.join(F.broadcast(offsets), parts + ["_bucket"])
    w = (Window.partitionBy(*parts, "_bucket").orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        *[c for c in df.columns],
        *[(F.sum(s).over(w) + F.col(f"_o_{s}")).alias(f"cum_{s}") for s in sums])
