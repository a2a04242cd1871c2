"""Connected components by alternating large-star and small-star steps.

Each step moves edges closer to the smallest id of their component, until every
edge leads there. No step gathers a component in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects each node's larger neighbours to its smallest one (or itself)."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return (both.filter("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), "low").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest, "high").filter("low > lowest").select(F.col("low").alias("high"),
                                                                      F.col("lowest").alias("low"))
    return lowest.select("high", F.col("lowest").alias("low")).union(moved).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id with a link, from (a, b); component is its smallest id."""
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("high"),
                                                 F.least("a", "b").alias("low")).distinct(), "edges")
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
