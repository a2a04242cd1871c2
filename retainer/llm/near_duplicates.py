"""Near duplicates: MinHash bands find candidates, full shingle sets confirm them.

Documents with equal shingle sets are one class and are compared once. In each
band's bucket all classes are first compared with the smallest id, which joins
large groups of copies at linear cost. Only classes that are still in different
components, yet share a bucket, are then compared with each other; so no link that
joins two components is left out, and pairs within a component are never made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.llm.components import components
from retainer.llm.storage import stored
from retainer.llm.words import mix, phrase_hashes, signed, text_words

WORDS, SIMILARITY = 5, 0.75
#: At the similarity asked for, a pair shares none of BANDS bands of ROWS minima once in 200,000 times.
BANDS, ROWS = 45, 5
#: Pairs with fewer equal minima are five standard deviations below the similarity asked for.
LEAST_AGREEMENT = 0.6
#: Buckets with at most so many pairs to compare are joined as pairs; larger ones are compared in
#: blocks of texts, which hand on only the links that join components.
SMALL_BUCKET, BLOCK = 200, 4000

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _TERMS = _SEEDS[::2] | np.uint32(1), _SEEDS[1::2]


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct shingles of a text's word hashes, sorted; a shorter text is one shingle."""
    if not len(words):
        return words
    return np.unique(phrase_hashes(words, min(WORDS, len(words))))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(values), 2048):
        hashed = np.multiply.outer(_FACTORS, values[first:first + 2048])
        hashed += _TERMS[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sizes, marks, bands, signatures = [], [], [], []
        for _, words in text_words(batch.column("text"), lower=True):
            shingles = shingle_set(words)
            sizes.append(len(shingles))
            # Sums of two mixes of the shingles tell one set from another.
            marks.append((signed(mix(shingles).sum(keepdims=True))[0],
                          signed(mix(~shingles).sum(keepdims=True))[0]) if len(shingles) else (0, 0))
            if not len(shingles):
                bands.append(None)
                signatures.append(None)
                continue
            low = minima(shingles)
            key = place
            for row in low.reshape(BANDS, ROWS).T:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
            bands.append(signed(key))
            signatures.append(mix(low.astype(np.uint64)).astype(np.uint8).tobytes())
        mark = np.array(marks, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(mark[:, 0]), pa.array(mark[:, 1]),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "mark", "mark2", "bands", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [signed(shingle_set(words)) for _, words in text_words(batch.column("text"), lower=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                         ["doc_id", "shingles"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree often enough."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1)
                for c in ("signature_a", "signature_b"))
        good = pa.array((a == b).mean(axis=1) >= LEAST_AGREEMENT)
        yield pa.RecordBatch.from_arrays([batch.column("a").filter(good), batch.column("b").filter(good)],
                                         ["a", "b"])


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    return stored(docs.join(small_side(wanted), "doc_id").dropDuplicates(["doc_id"])
                  .mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "shingle-sets")


def _confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the (a, b) pairs of class ids whose full sets are similar enough."""
    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    likely = stored(pairs.distinct().join(side(classes, "a", "n_shingles", "signature"), "a")
                    .join(side(classes, "b", "n_shingles", "signature"), "b")
                    .filter(100 * F.least("n_shingles_a", "n_shingles_b")
                            >= round(100 * SIMILARITY) * F.greatest("n_shingles_a", "n_shingles_b"))
                    .select("a", "b", "signature_a", "signature_b")
                    .mapInArrow(_likely, "a long, b long"), "likely-pairs")
    sets = _shingle_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return stored(likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
                  .filter(100 * shared >= round(100 * SIMILARITY) * union).select("a", "b"), "links")


def _open_buckets(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets that still span components; a stranger isn't in its hub's component.

    Each has how many members and strangers its bucket has.
    """
    found = stored(components(links), "components")
    hubs = found.select(F.col("id").alias("hub"), F.col("component").alias("_core"))
    placed = stored(buckets.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").join(hubs, "hub", "left")
                    .select("key", "hub", "doc_id", F.coalesce("component", "doc_id").alias("component"),
                            (F.coalesce("component", "doc_id") != F.coalesce("_core", "hub")).alias("stranger")),
                    "bucket-members")
    sizes = (placed.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.count_if("stranger").alias("strangers"))
             .filter("strangers > 0 and members > 2"))
    return stored(placed.filter("doc_id != hub").drop("hub").join(sizes, "key"), "open-buckets")


def _pairs_across(rows: DataFrame) -> DataFrame:
    """All pairs of a stranger and a member of another component in the same bucket."""
    strangers = rows.filter("stranger").select("key", F.col("doc_id").alias("a"), F.col("component").alias("one"))
    others = rows.select("key", F.col("doc_id").alias("b"), F.col("component").alias("two"), "stranger")
    return (strangers.join(others, "key").filter("one != two and (a < b or not stranger)")
            .select("a", "b").distinct())


def _joining_links(strangers: pa.Table, others: pa.Table) -> pa.Table:
    """Similar pairs that join components, as few as do so, from two blocks of a bucket."""
    found = []
    if len(strangers) and len(others):
        sets = others.column("shingles").combine_chunks()
        start = np.asarray(sets.offsets)[:-1] - sets.offsets[0].as_py()
        known, place = np.unique(np.asarray(sets.flatten()), return_inverse=True)
        sizes = np.asarray(sets.value_lengths())
        ids, parts = others.column("doc_id").to_pylist(), others.column("component").to_pylist()
        parent: dict[int, int] = {}

        def root(part: int) -> int:
            while part in parent:
                part = parent[part]
            return part

        for doc, part, shingles in zip(*(strangers.column(c) for c in ("doc_id", "component", "shingles")),
                                       strict=True):
            own = np.asarray(shingles.values)
            marked = np.isin(known, own, assume_unique=True)
            shared = np.add.reduceat(marked[place], start, dtype=np.int64)
            similar = 100 * shared >= round(100 * SIMILARITY) * (sizes + len(own) - shared)
            for i in np.flatnonzero(similar):
                one, two = root(part.as_py()), root(parts[i])
                if one != two:
                    parent[one] = two
                    found.append((doc.as_py(), ids[i]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                     "b": pa.array([b for _, b in found], pa.int64())})


def _links_across(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Links between components in large buckets, compared in blocks of at most about BLOCK texts."""
    sets = _shingle_sets(docs, rows.select("doc_id").distinct())
    rows = rows.join(sets, "doc_id").withColumns({
        "ones": F.ceil(F.col("strangers") / BLOCK), "twos": F.ceil(F.col("members") / BLOCK)})

    def blocks(df: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("doc_id"), own_count))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)))
                .select("key", "one", "two", "doc_id", "component", "shingles")
                .toDF("key", "one", "two", "doc_id", "component", "shingles"))  # columns of its own

    key = ["key", "one", "two"]
    return stored(blocks(rows.filter("stranger"), "one", "ones", "two", "twos").groupBy(*key)
                  .cogroup(blocks(rows, "two", "twos", "one", "ones").groupBy(*key))
                  .applyInArrow(_joining_links, "a long, b long"), "links-across")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents that chains of near copies connect.

    ``docs`` has doc_id and text; other columns are ignored. Texts are compared by
    their distinct shingles of five words with A-Z in lower case; two are linked
    when they share at least three quarters of their union. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether that is the row's own). A text without words is
    linked with nothing. Rows with one doc_id are one document. A row without
    doc_id is kept, has no component_id and links with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(
        _sketches, "doc_id long, n_shingles long, mark long, mark2 long, bands array<long>, "
                   "signature binary"), "sketches")
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    members = filled.select("doc_id", "mark", "mark2", "n_shingles")
    same = ["mark", "mark2", "n_shingles"]
    of_class = stored(members.join(members.groupBy(*same).agg(F.min("doc_id").alias("class_id")), same)
                      .select("doc_id", "class_id").distinct(), "classes")
    classes = stored(filled.join(of_class.filter("doc_id = class_id").select("doc_id").distinct(), "doc_id")
                     .dropDuplicates(["doc_id"]), "class-sketches")

    banded = classes.select(F.explode("bands").alias("key"), "doc_id")
    hubs = (banded.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").drop("n"))
    buckets = stored(banded.join(hubs, "key"), "buckets")
    copies = of_class.filter("doc_id != class_id").select(F.col("doc_id").alias("a"),
                                                          F.col("class_id").alias("b"))
    to_hub = _confirmed(docs, classes, buckets.filter("doc_id != hub")
                        .select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))
    rows = _open_buckets(buckets, to_hub)
    small = F.col("strangers") * F.col("members") <= SMALL_BUCKET
    links = (to_hub.union(_confirmed(docs, classes, _pairs_across(rows.filter(small))))
             .union(_links_across(docs, rows.filter(~small))))

    found = components(links.union(copies))
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles")
            .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))
