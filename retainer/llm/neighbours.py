"""Nearest neighbours by cosine, with cross-polytope hashing.

Each table of the index rotates all unit vectors by signs and fast Hadamard
transforms and files a vector under the signed axis it then lies closest to. A
query looks under its several closest axes in each table. What it meets there is
compared in full, and the best are scored again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.llm.storage import stored

#: Vectors that one task compares with queries at a time; fuller axes are split.
BLOCK = 200_000


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as unit rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, -1)
        half *= 2
    return rows


def closest_axes(unit: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes each row is closest to after the table's rotation, closest first."""
    width = 1 << max(1, (unit.shape[1] - 1).bit_length())
    rows = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    signs = np.random.default_rng([table, width])
    for _ in range(3):
        rows = hadamard(rows * signs.choice([-1, 1], width).astype(np.float32))
    return np.argsort(-np.concatenate([rows, -rows], 1), axis=1, kind="stable")[:, :probes]


def _filed(tables: int, probes: int):
    """Adds one list of table * 2**20 + axis to each vector."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [[] for _ in range(len(batch))]
            lengths = np.asarray(batch.column("embedding").value_lengths())
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                unit = _matrix(batch.column("embedding").take(pa.array(rows)))
                found = [closest_axes(unit, t, probes) + (t << 20) for t in range(tables)]
                for row, axes in zip(rows, np.concatenate(found, 1), strict=True):
                    places[row] = axes
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places, pa.list_(pa.int64()))], [*batch.schema.names, "places"])
    return file


def _best(keep: int):
    """The ``keep`` nearest vectors of a block for each query of a block, and all that may be as near.

    ``slack`` is how far two cosines in single precision can be off together.
    """
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out, slack = ([], [], []), 0.0
        if len(queries) and len(vectors):
            unit, ids = _matrix(vectors.column("embedding")), np.asarray(vectors.column("vec_id"))
            asked, wanted = np.asarray(queries.column("query_id")), _matrix(queries.column("embedding"))
            slack = (unit.shape[1] + 4) * 2.0 ** -23
            step = max(1, 20_000_000 // len(ids))
            for first in range(0, len(asked), step):
                near = wanted[first:first + step] @ unit.T
                least = np.partition(near, -keep, axis=1)[:, -keep] if keep < len(ids) else np.full(len(near), -2.0)
                query, best = np.nonzero(near >= least[:, None] - slack)
                out[0].append(asked[first:first + step][query])
                out[1].append(ids[best])
                out[2].append(near[query, best].astype(np.float64))
        columns = [pa.array(np.concatenate(x) if x else [], t) for x, t in zip(
            out, (pa.int64(), pa.int64(), pa.float64()), strict=True)]
        return pa.table([*columns, pa.array(np.full(len(columns[0]), slack))], ["query_id", "found", "near", "slack"])
    return compare


def _usable(vector: Column) -> Column:
    """Has components, none of them null or non-finite, not all zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda total, x: total + x)


def _met(queries: DataFrame, vectors: DataFrame, keep: int, blocks: tuple[int, int]) -> DataFrame:
    """Best vectors of each query among those under the same place, whole places in blocks."""
    split, asked = blocks
    key = ["place", "length", "block", "part"]
    left = (queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(asked)))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(split - 1)))))
    right = (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(split)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(asked - 1).cast("long")))))
    return (left.groupBy(*key).cogroup(right.groupBy(*key))
            .applyInArrow(_best(keep), "query_id long, found long, near double, slack double"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 8,
            probes: int = 14) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; other columns are ignored. Score is the
    cosine of the original vectors in double precision; ties go to the smaller
    vec_id. A query doesn't find its own vec_id. Vectors that are null, zero or
    have null or non-finite components take no part, nor do rows without vec_id;
    vectors are compared with those of their own length. Repeated rows count once.

    Equal vectors are compared once and share a score; of each such group only the
    k + 1 smallest ids can be among a query's k nearest, so only those are kept. A
    query that meets fewer than k vectors under its axes is compared with all.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    usable = stored(usable.select(F.col("vec_id").cast("long"), "embedding").distinct(), "vectors")
    first = Window.partitionBy("embedding").orderBy("vec_id")
    kept = usable.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    groups = stored(kept.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                    .select(F.col("ids")[0].alias("vec_id"), "ids", "embedding",
                            F.size("embedding").alias("length")), "vector-groups")
    queries = usable.filter(is_query).select(F.col("vec_id").alias("query_id"), "embedding",
                                             F.size("embedding").alias("length"))
    # Fuller axes than average are expected, so blocks are sized for the whole table on 2 of them.
    blocks = (1 + groups.count() // (4 * BLOCK), 1 + queries.count() // (4 * BLOCK))

    slim = groups.select("vec_id", "embedding", "length")
    index = slim.mapInArrow(_filed(tables, 1), "vec_id long, embedding array<float>, length int, "
                                               "places array<long>")
    asked = queries.mapInArrow(_filed(tables, probes), "query_id long, embedding array<float>, "
                                                       "length int, places array<long>")
    keep = 2 * k + 2
    spread = lambda df: df.withColumn("place", F.explode("places")).drop("places")
    met = stored(_met(spread(asked), spread(index), keep, blocks)
                 .groupBy("query_id", "found").agg(F.max("near").alias("near"), F.max("slack").alias("slack")),
                 "vectors-met")

    sizes = met.join(groups.select(F.col("vec_id").alias("found"), F.size("ids").alias("n")), "found")
    enough = sizes.groupBy("query_id").agg(F.sum("n").alias("n")).filter(F.col("n") > k)
    short = stored(queries.join(enough, "query_id", "left_anti"), "short-queries")
    if not short.isEmpty():
        everywhere = F.lit(0).cast("long")
        met = met.join(short, "query_id", "left_anti").unionByName(_met(
            short.withColumn("place", everywhere), slim.withColumn("place", everywhere), keep, blocks))

    closest = Window.partitionBy("query_id").orderBy(F.desc("near"), "found")
    whole = closest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = (met.withColumn("least", F.coalesce(F.nth_value("near", keep).over(whole), F.lit(-2.0)))
            .filter(F.col("near") >= F.col("least") - F.col("slack")).select("query_id", "found"))
    score = _product(F.col("a"), F.col("b")) / (F.sqrt(_product(F.col("a"), F.col("a")))
                                                * F.sqrt(_product(F.col("b"), F.col("b"))))
    scored = (best.join(queries.select("query_id", F.col("embedding").alias("a")), "query_id")
              .join(groups.select(F.col("vec_id").alias("found"), F.col("embedding").alias("b"), "ids"), "found")
              .select("query_id", score.alias("score"), F.explode("ids").alias("vec_id"))
              .filter("vec_id != query_id").distinct())
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
