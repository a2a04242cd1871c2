"""Hard negatives: rows of another label that score nearly as well as a positive.

Scores are exact inner products of integer components. A residue number system
computes them with fast single-precision products: components are taken modulo
several small primes, each product of residues is small enough to be exact, and the
Chinese remainder theorem puts the signed score together again.

All anchors meet all rows, block by block, in two passes. The first finds each
anchor's positives among rows of its own label. The second looks, for each of them,
at rows of other labels whose score lies in a window below the positive's.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainer.llm.storage import stored
from retainer.llm.vectors import finite, matrix

#: Rows and anchors that one task multiplies with each other.
ROWS = 8192
ANCHORS = 16384
#: Scores held at a time.
CELLS = 4_000_000

_LOWEST = np.iinfo(np.int64).min


def moduli(length: int, bound: int) -> list[int]:
    """Primes for inner products of ``length`` components that lie within ``bound`` of 0.

    Residues lie within half a prime of 0, and a sum of ``length`` of their products
    stays below 2**24, where single precision is exact.
    """
    p = 2 * int((2 ** 24 / max(1, length)) ** 0.5)
    found, product = [], 1
    while product <= 2 * bound:
        p -= 1
        if p < 3:
            raise ValueError(f"vectors of {length} components are too long for scores up to {bound}")
        if all(p % q for q in range(2, int(p ** 0.5) + 1)):
            found.append(p)
            product *= p
    if product >= 2 ** 63:
        raise ValueError(f"scores up to {bound} don't fit a long")
    return found


def _residues(components: np.ndarray, prime: int) -> np.ndarray:
    rest = components % prime
    return np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with each row of ``b``; all are integers."""
    longest = [np.sqrt((x.astype(np.float64) ** 2).sum(1).max(initial=0)) for x in (a, b)]
    score, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in moduli(a.shape[1], int(longest[0] * longest[1] * 1.001) + 1):
        rest = (_residues(a, prime) @ _residues(b, prime).T).astype(np.int64)
        score += (rest - score % prime) * pow(product, -1, prime) % prime * product
        product *= prime
    return np.where(score > product // 2, score - product, score)


def _components(table: pa.Table, scale: int) -> np.ndarray:
    return np.floor(scale * matrix(table.column("embedding")).astype(np.float64)).astype(np.int64)


def _highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores of each row, the first of equal ones; changes ``scores``."""
    every, rows, columns = np.arange(len(scores)), [], []
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(1)
        good = scores[every, best] > _LOWEST
        rows.append(every[good])
        columns.append(best[good])
        scores[every, best] = _LOWEST
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (every[:0], every[:0])


def _products(anchors: pa.Table, rows: pa.Table, scale: int):
    """Parts of the anchors with their scores against all rows."""
    right = _components(rows, scale)
    step = max(1, CELLS // len(rows))
    for first in range(0, len(anchors), step):
        part = anchors.slice(first, step)
        yield part, exact_products(_components(part, scale), right)


def _positives(k: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids = np.asarray(rows.column("vec_id"))
            for part, scores in _products(anchors, rows, scale):
                own = np.asarray(part.column("vec_id"))
                scores[own[:, None] == ids] = _LOWEST
                anchor, found = _highest(scores.copy(), k)
                out.append((own[anchor], ids[found], scores[anchor, found]))
        return _table(out, ["anchor_id", "positive_id", "positive_score"])
    return find


def _negatives(k: int, scale: int, lowest: int, highest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels = np.asarray(rows.column("vec_id")), np.asarray(rows.column("label"))
            for part, scores in _products(anchors, rows, scale):
                scores[np.asarray(part.column("label"))[:, None] == labels] = _LOWEST
                count = np.asarray(part.column("positives").combine_chunks().value_lengths())
                positives = part.column("positives").combine_chunks().flatten()
                ids_of, scores_of = (np.asarray(positives.field(i)) for i in range(2))
                start = np.cumsum(count) - count
                for place in range(count.max()):
                    has = np.flatnonzero(count > place)
                    at = start[has] + place
                    low = -(-lowest * scores_of[at] // 100)
                    high = highest * scores_of[at] // 100
                    near = scores[has]
                    near[(near < low[:, None]) | (near > high[:, None])] = _LOWEST
                    anchor, found = _highest(near, k)
                    out.append((np.asarray(part.column("vec_id"))[has[anchor]], ids_of[at[anchor]],
                                scores_of[at[anchor]], ids[found], scores[has[anchor], found]))
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], key: list[str],
          find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``find`` over every block of anchors with every block of rows that have the same ``key``."""
    parts, blocks = sizes
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = anchors.withColumn("part", dealt(parts)).withColumn("block", numbers(blocks))
    right = rows.withColumn("block", dealt(blocks)).withColumn("part", numbers(parts))
    key = [*key, "part", "block"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(find, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        scale: int = 256, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """The best-scoring rows of other labels in a window below each positive of each anchor.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Components
    become whole steps of 1 / ``scale``, rounded down, and a row's score is its exact
    inner product with the anchor. An anchor's positives are its ``positives``
    highest-scoring other rows of the same label. Negatives score between
    ``window`` percent of the positive's score. Equal scores go by smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; nothing for a positive without such negatives. Rows without vec_id
    or label, and vectors that are null or have null or non-finite components, take no
    part. Vectors are compared with those of their own length. Whole repeats count once;
    otherwise vec_id must be unique. Scores that don't fit a long are an error.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    rows = stored(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                                F.size("embedding").alias("length")).distinct(), "labelled-vectors")
    anchors = rows.filter(is_anchor)
    sizes = (1 + anchors.count() // ANCHORS, 1 + rows.count() // ROWS)

    found = _meet(anchors, rows, sizes, ["length", "label"], _positives(positives, scale),
                  "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = stored(anchors.join(chosen, "vec_id"), "anchors")

    found = _meet(asked, rows, sizes, ["length"], _negatives(negatives, scale, *window),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
