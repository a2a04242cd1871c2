"""Quality by perplexity under an n-gram model of trusted text.

Per language, characters of trusted documents are counted in runs of four, and
interpolated modified Kneser-Ney smoothing turns the counts into probabilities.
Scoring looks most runs up in a bounded table of the most frequent ones, sent to
every task. The rest are joined, by run, with the sharded count tables and summed
per document. A document is rejected when its perplexity is above what nearly
all trusted documents of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.llm.storage import stored
from retainer.llm.words import mix, signed

#: Characters in a run. One takes 16 bits of a long, the last one the lowest.
ORDER = 4
CHARACTERS = 1 << 16
#: Most frequent runs sent to each task, over all languages.
FREQUENT = 400_000
SLOT_BITS = 21


def runs(text: str) -> np.ndarray:
    """For each character, it and the three before it as one number."""
    codes = np.frombuffer((" " * (ORDER - 1) + text).encode("utf-32-le", "replace"), np.uint32)
    codes = np.minimum(codes, CHARACTERS - 1).astype(np.uint64)
    out = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        out = (out << np.uint64(16)) | codes[i:len(codes) - ORDER + 1 + i]
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array([x or "" for x in batch.column("lang").to_pylist()], object)
        for language in set(languages):
            rows = pa.array(np.flatnonzero(languages == language))
            texts = batch.column("text").take(rows)
            for first in range(0, len(texts), 300):
                found = np.concatenate([runs(t.as_py() or "") for t in texts.slice(first, 300)])
                run, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(run), pa.string()), pa.array(signed(run)), pa.array(n)],
                    ["lang", "run", "n"])


def _context(run: Column) -> Column:
    return F.shiftrightunsigned(run, 16)


def _suffix(run: Column, order: int) -> Column:
    """The last ``order`` characters."""
    return run if order == ORDER else run.bitwiseAND(F.lit((1 << 16 * order) - 1))


def _discounts(counts: DataFrame) -> DataFrame:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more, per language."""
    times = counts.groupBy("lang").agg(*(F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5)))
    share = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    fitted = [i - (i + 1) * share * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}")) for i in (1, 2, 3)]
    return times.select("lang", *(F.greatest(F.lit(0.1), F.least(F.coalesce(d, F.lit(i / 2)), F.lit(i - 0.1)))
                                  .alias(f"d{i}") for i, d in zip((1, 2, 3), fitted, strict=True)))


def train(trusted: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Count tables by order, from 1: (lang, run, p, n) and (lang, context, left).

    ``p`` is the interpolated probability of a run's last character, ``left`` the
    share of a context's probability that goes to shorter contexts.
    """
    counts = [stored(trusted.select("lang", "text").mapInArrow(_counted, "lang string, run long, n long")
                     .groupBy("lang", "run").agg(F.sum("n").alias("n")), "run-counts")]
    for order in range(ORDER - 1, 0, -1):  # below the longest runs, count what differs in front of a run
        counts.insert(0, counts[0].groupBy("lang", _suffix(F.col("run"), order).alias("run"))
                      .agg(F.count(F.lit(1)).alias("n")))
    tables, contexts = [], []
    for order, table in enumerate(counts, 1):
        discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        rows = (table.join(F.broadcast(_discounts(table)), "lang")  # a row per language
                .select("lang", "run", "n", discount.alias("cut"), _context(F.col("run")).alias("context")))
        left = stored(rows.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cut"))
                      .select("lang", "context", "total", (F.col("cut") / F.col("total")).alias("left")),
                      f"contexts-{order}")
        shorter = F.lit(1 / CHARACTERS)
        rows = rows.join(left, ["lang", "context"])
        if order > 1:
            below = tables[-1].select("lang", F.col("run").alias("suffix"), F.col("p").alias("below"))
            rows = rows.withColumn("suffix", _suffix(F.col("run"), order - 1)).join(below, ["lang", "suffix"])
            shorter = F.col("below")
        p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("left") * shorter
        tables.append(stored(rows.select("lang", "run", p.alias("p"), "n"), f"runs-{order}"))
        contexts.append(left.select("lang", "context", "left"))
    return tables, contexts


def _probabilities(wanted: DataFrame, tables: list[DataFrame], contexts: list[DataFrame]) -> DataFrame:
    """``wanted`` (lang, run) with p, from the longest part of each run that was counted."""
    known = wanted.withColumn("p", F.lit(1 / CHARACTERS))
    for order, (table, context) in enumerate(zip(tables, contexts, strict=True), 1):
        known = (known.withColumn("part", _suffix(F.col("run"), order))
                 .withColumn("context", _context(F.col("part")))
                 .join(table.select("lang", F.col("run").alias("part"), F.col("p").alias("counted")),
                       ["lang", "part"], "left")
                 .join(context, ["lang", "context"], "left")
                 .select("lang", "run", F.coalesce("counted", F.col("p") * F.coalesce("left", F.lit(1.0)))
                         .alias("p")))
    return known


def _slots(run: np.ndarray, language: int) -> np.ndarray:
    return (mix(run ^ mix(np.array([language], np.uint64))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _lookup(run: np.ndarray, language: np.ndarray, log_p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A table from slots to runs, the number of their language from 1, and log probabilities.

    Of runs with one slot the last one stays.
    """
    keys, values = np.zeros((2, 1 << SLOT_BITS), np.uint64), np.zeros(1 << SLOT_BITS, np.float32)
    for number in np.unique(language):
        own = np.flatnonzero(language == number)
        slot = _slots(run[own], int(number))
        free = keys[1, slot] == 0  # the rest are looked up by joins
        own, slot = own[free], slot[free]
        keys[0, slot], keys[1, slot], values[slot] = run[own], int(number) + 1, log_p[own]
    return keys, values


def _scored(frequent: DataFrame):
    """Sums log probabilities of frequent runs per document and lists the others."""
    rows = frequent.select("lang", "run", F.log("p").cast("float").alias("log_p"), "n").toArrow()
    names = sorted(rows.column("lang").unique().to_pylist())
    languages = {language: i for i, language in enumerate(names)}
    number = np.asarray(pc.index_in(rows.column("lang"), pa.array(names, pa.string())))
    run = np.asarray(rows.column("run"))
    order = np.lexsort((run, rows.column("n")))  # the most frequent last
    table = run[order].view(np.uint64), number[order].astype(np.int16), np.asarray(rows.column("log_p"))[order]
    del rows

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = _lookup(*table)
        for batch in batches:
            chars, sums, rare, times = [], [], [], []
            for language, text in zip(batch.column("lang"), batch.column("text"), strict=True):
                found = runs(text.as_py() or "")
                number = languages.get(language.as_py() or "", -1)
                chars.append(len(found))
                if number < 0 or not len(found):
                    sums.append(0.0), rare.append(None), times.append(None)
                    continue
                slot = _slots(found, number)
                hit = (keys[0, slot] == found) & (keys[1, slot] == number + 1)
                sums.append(float(values[slot[hit]].sum(dtype=np.float64)))
                run, n = np.unique(found[~hit], return_counts=True)
                rare.append(signed(run)), times.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(chars, pa.int64()),
                 pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.int64())),
                 pa.array(times, pa.list_(pa.int32()))], ["doc_id", "lang", "chars", "log_p", "rare", "times"])
    return score


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, lang, chars, perplexity) under the model of ``trusted`` texts of the same language.

    Perplexity is per character, and null without text or without trusted text in the language.
    """
    tables, contexts = train(trusted)
    size = tables[-1].count()
    frequent = tables[-1]
    if size > FREQUENT:  # as many as occur more often than all others
        least = frequent.agg(F.percentile_approx("n", 1 - FREQUENT / size, 10_000)).first()[0]
        frequent = frequent.filter(F.col("n") > least)
    parts = stored(docs.selectExpr("cast(doc_id as long) doc_id", "lang", "text").mapInArrow(
        _scored(frequent), "doc_id long, lang string, chars long, log_p double, rare array<long>, "
                           "times array<int>"), "scored-documents")
    rare = parts.filter(F.size("rare") > 0).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
        F.explode(F.arrays_zip("rare", "times")).alias("x")).select("doc_id", "lang", "x.rare", "x.times")
    known = _probabilities(rare.select("lang", F.col("rare").alias("run")).distinct(), tables, contexts)
    more = (rare.join(known.withColumnRenamed("run", "rare"), ["lang", "rare"])
            .groupBy("doc_id", "lang").agg(F.sum(F.col("times") * F.log("p")).alias("log_p"))
            .select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), F.lit(0).cast("long").alias("chars"),
                    "log_p", F.lit(True).alias("modelled")))
    modelled = F.col("rare").isNotNull()
    total = (parts.select("doc_id", "lang", "chars", "log_p", modelled.alias("modelled")).union(more)
             .groupBy("doc_id", "lang").agg(F.sum("chars").alias("chars"), F.sum("log_p").alias("log_p"),
                                            F.max("modelled").alias("modelled")))
    return total.select("doc_id", "lang", "chars", F.when(
        F.col("modelled"), F.exp(-F.col("log_p") / F.col("chars"))).alias("perplexity"))


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995,
                  training_documents: int = 4000) -> DataFrame:
    """Which documents read like trusted text of their language.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other
    columns are ignored. Trusted are documents labelled 1 for quality and not
    labelled toxic. Half of them, by doc_id, are for training; the model learns from about
    ``training_documents`` of these per language, or from all if there are fewer. The
    threshold of a language is the ``quantile`` of the perplexities of the other half.
    Returns one row per distinct (doc_id, lang): chars, perplexity, threshold and kept. Rows that share both are scored as one
    document. Null is a language of its own. Empty and null texts are rejected; a
    document of a language without trusted text is kept.
    """
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id"))
    marked = stored(docs.select("doc_id", "lang").join(small_side(good), "doc_id").distinct(), "trusted")
    for_training = F.xxhash64("doc_id", F.lit(1)) % 2 == 0
    sizes = marked.filter(for_training).groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("size"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 * F.col("size") < training_documents
    sample = (marked.filter(for_training).join(F.broadcast(sizes), F.col("lang").eqNullSafe(F.col("_lang")))
              .filter(chance).select("doc_id").distinct())
    scores = stored(perplexities(docs, docs.join(small_side(sample), "doc_id")), "perplexities")
    limits = (scores.join(marked.filter(~for_training).select("doc_id").distinct(), "doc_id").groupBy("lang")
              .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"))
              .withColumnRenamed("lang", "_lang"))
    kept = (F.col("chars") > 0) & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return (scores.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", "chars", "perplexity", "threshold", kept.alias("kept")))
