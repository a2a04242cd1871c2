"""Passages that recur anywhere in a corpus, located by Aho-Corasick automata.

1. Every window of words contains an anchor: the phrase with the smallest hash in
   it. Equal windows have equal anchors, so only anchors that recur matter.
2. Documents are streamed in groups through an automaton of the recurring anchors
   of that group, which finds every place where a recurring passage can be.
3. Whole windows around those places are counted over the corpus; those that
   occur more than once are confirmed, and the words they cover removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.llm.storage import stored
from retainer.llm.words import grouped_texts, hashed_words, phrase_hashes, signed

WINDOW = 35
PHRASE = 12
_ID = "id long, text_key long"


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:len(values) - rest], values[rest:])


def anchors(phrases: np.ndarray) -> np.ndarray:
    """Places of the phrase hashes that are the smallest of some window."""
    width = WINDOW - PHRASE + 1
    if len(phrases) < width:
        return np.zeros(0, np.int64)
    lowest = np.pad(_sliding(np.minimum, phrases, width), width - 1)
    return np.flatnonzero(_sliding(np.maximum, lowest, width) == phrases)


def letters(words: np.ndarray) -> str:
    """One character per word, so that an automaton steps from word to word."""
    return ((words & np.uint64(0xFFFFF)).astype(np.uint32) + np.uint32(0x10000)).tobytes().decode("utf-32-le")


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in grouped_texts(batch.column("text")):
            hashes, bound = hashed_words(texts)
            rows, marks, times = [], [], []
            for i in range(len(texts)):
                phrases = phrase_hashes(hashes[bound[i]:bound[i + 1]], PHRASE)
                mark, n = np.unique(phrases[anchors(phrases)], return_counts=True)
                rows.append(np.full(len(mark), first + i)), marks.append(mark), times.append(n)
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("text_key").take(at),
                 pa.array(signed(np.concatenate(marks))), pa.array(np.concatenate(times))],
                ["id", "text_key", "anchor", "n"])


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of each window around an occurrence of a recurring anchor."""
    for batch in batches:
        recurring = batch.column("anchors")
        for first, texts in grouped_texts(batch.column("text")):
            hashes, bound = hashed_words(texts)
            documents = [hashes[bound[i]:bound[i + 1]] for i in range(len(texts))]
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            spelt = [letters(words) for words in documents]
            for i, (words, text) in enumerate(zip(documents, spelt, strict=True)):
                known = np.sort(np.asarray(recurring[first + i].values).view(np.uint64))
                phrases = phrase_hashes(words, PHRASE)
                near = known[np.minimum(np.searchsorted(known, phrases), len(known) - 1)]
                for place in np.flatnonzero(near == phrases).tolist():
                    automaton.add_word(text[place:place + PHRASE])
            if not len(automaton):
                continue
            automaton.make_automaton()
            rows, places, windows = [], [], []
            for i, (words, text) in enumerate(zip(documents, spelt, strict=True)):
                last = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
                edge = np.zeros(len(words) + 2, np.int64)
                np.add.at(edge, np.maximum(last - WINDOW + 1, 0), 1)
                np.add.at(edge, last - PHRASE + 2, -1)
                place = np.flatnonzero(np.cumsum(edge)[:max(0, len(words) - WINDOW + 1)] > 0)
                rows.append(np.full(len(place), first + i)), places.append(place)
                windows.append(phrase_hashes(words, WINDOW)[place])
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("text_key").take(at),
                 pa.array(np.concatenate(places).astype(np.int32)), pa.array(signed(np.concatenate(windows)))],
                ["id", "text_key", "place", "window"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, digests, kept_texts = [], [], [], []
        for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
            words = (text.as_py() or "").encode().split()
            if places.is_valid:
                edge = np.zeros(len(words) + 1, np.int64)
                place = np.asarray(places.values)
                edge[place] += 1
                edge[place + WINDOW] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
            else:
                kept = words
            joined = b" ".join(kept)
            totals.append(len(words)), removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(joined).hexdigest()), kept_texts.append(joined.decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(digests, pa.string()), pa.array(kept_texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of passages that occur more than once.

    A passage is a window of 35 consecutive words of one text that also begins
    anywhere else, in the same text or another. All its occurrences are removed, as
    judged on the texts given. ``docs`` has doc_id and text; other columns are
    ignored. Returns one row per input row: doc_id, n_words, n_removed,
    kept_sha256 and kept_text, the words left with single spaces between them. A
    null text has no words. A repeated row repeats its passages.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"),
                        F.xxhash64("text").alias("text_key"))
    found = stored(texts.select("id", "text_key", "text").mapInArrow(_anchored, f"{_ID}, anchor long, n long"),
                   "anchors")
    recurring = found.groupBy("anchor").agg(F.sum("n").alias("times")).filter("times > 1").select("anchor")
    per_text = stored(found.join(recurring, "anchor").groupBy("id", "text_key")
                      .agg(F.collect_set("anchor").alias("anchors")), "recurring-anchors")
    some = small_side(per_text.select("id", "text_key"))
    windows = stored(texts.select("id", "text_key", "text").join(some, ["id", "text_key"], "left_semi")
                     .join(per_text, ["id", "text_key"])
                     .mapInArrow(_located, f"{_ID}, place int, window long"), "windows")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("window")
    places = stored(windows.join(repeated, "window").groupBy("id", "text_key")
                    .agg(F.collect_set("place").alias("places")), "repeated-places")
    touched = small_side(places.select("id", "text_key"))
    clean = (texts.join(touched, ["id", "text_key"], "left_anti")
             .select("doc_id", "text", F.lit(None).cast("array<int>").alias("places")))
    cut = (texts.join(touched, ["id", "text_key"], "left_semi").join(places, ["id", "text_key"])
           .select("doc_id", "text", "places"))
    return clean.unionByName(cut).mapInArrow(
        _cleaned, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
