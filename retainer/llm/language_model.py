"""Log probability of texts under a self-attention model and under word counts.

The attention model reads subword ids and predicts each from those before it. It
starts from a sample; then each task goes on training it on all texts of its part of
the input, and the mean of these models is what scores texts: a text's probability is
the product of its subwords' and its end's. The word counts are those of all training
texts; the most frequent words are looked up in the tasks, the others joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from retainer.llm.attention import END, PAD, RARE, Adam, Attention, windows
from retainer.llm.pieces import default_model
from retainer.llm.storage import stored
from retainer.llm.words import grouped_texts, hashed_words, signed

#: Texts that the attention model starts from before it learns from all, and its steps on them.
FIRST_TEXTS, STEPS = 2000, 1500
#: Windows in each step on all texts, and the steps' rate.
BATCH, RATE = 64, 0.003
#: Classes: the end of a text, padding, all rare ids, and the frequent ids.
CLASSES = 128
#: Token of subword id 0, after the end of a text and padding.
FIRST = 2
#: Most frequent words sent to each task.
FREQUENT = 150_000
REMEMBERED = 400_000
#: Windows scored at a time, few enough for a processor's cache.
STEP = 48


class Subwords:
    """Subword ids of lower-cased words, remembered word by word."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self.processor = SentencePieceProcessor(model_proto=model)
        self.known: dict[bytes, bytes] = {}

    def __reduce__(self):
        return Subwords, (self.model,)

    def ids(self, words: list[list[bytes]]) -> list[np.ndarray]:
        """Ids of each text, given as words."""
        new = list({w for text in words for w in text if w not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list({w for text in words for w in text})
        found = self.processor.encode([w.decode() for w in new], num_threads=1)
        packed = np.fromiter(chain.from_iterable(found), np.uint16).tobytes()
        ends = list(accumulate((2 * len(ids) for ids in found), initial=0))
        self.known.update((w, packed[a:b]) for w, a, b in zip(new, ends[:-1], ends[1:], strict=True))
        return self.unpacked([b"".join(map(self.known.__getitem__, text)) for text in words])

    @staticmethod
    def unpacked(texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text, given as their bytes."""
        return [np.frombuffer(ids, np.uint16) for ids in texts]

    def counts(self, words: list[list[bytes]]) -> np.ndarray:
        """How often each subword id occurs in the texts."""
        return np.bincount(np.concatenate([np.zeros(0, np.uint16), *self.ids(words)]),
                           minlength=self.processor.get_piece_size())


class TextModel:
    """Natural log probability of texts, given as subword ids.

    ``n`` is how often each id occurs in all training texts; ``sample`` is what the
    model starts from.
    """

    def __init__(self, subwords: Subwords, n: np.ndarray, sample: list[str], steps: int) -> None:
        texts = subwords.ids([t.encode().lower().split() for t in sample])
        size = len(n)
        frequent = np.argsort(-n, kind="stable")[:CLASSES - RARE - 1]
        classes = np.full(FIRST + size, RARE, np.int64)
        classes[[END, PAD]] = END, PAD
        classes[FIRST + frequent] = np.arange(RARE + 1, CLASSES)
        share = n + 0.05
        share[frequent] = 0
        self.within = np.log(np.where(share > 0, share / share.sum(), 1))
        self.attention = Attention(classes, within=np.append(np.zeros(FIRST), self.within))
        if sample:
            self.attention.train([self.tokens(t) for t in texts], steps)

    @staticmethod
    def tokens(ids: np.ndarray) -> np.ndarray:
        return np.append(ids.astype(np.int64) + FIRST, END)

    def id_log_p(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log probability of each subword id and end of all texts in a row."""
        out = []
        for first in range(0, len(texts), 20):
            inputs, targets, _ = windows([self.tokens(ids) for ids in texts[first:first + 20]])
            for i in range(0, len(inputs), STEP):
                found = self.attention.log_p(inputs[i:i + STEP], targets[i:i + STEP])
                out.append(found[targets[i:i + STEP] != PAD])
        return np.concatenate(out).astype(np.float64)


def _spelt(subwords: Subwords):
    """Adds each text's subword ids, packed, to its row."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in grouped_texts(batch.column("text")):
                ids = subwords.ids([t.lower().split() for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns, pa.array([i.tobytes() for i in ids], pa.binary())],
                    [*batch.schema.names, "ids"])
    return spell


def _counted(size: int):
    """Counts of words by hash and, with a null word, of the ``size`` subword ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.zeros(size, np.int64)
        names = ["word", "piece", "n"]
        for batch in batches:
            for _, ids in grouped_texts(batch.column("ids")):
                pieces += np.bincount(np.concatenate(Subwords.unpacked(ids)), minlength=size)
            for _, texts in grouped_texts(batch.column("text")):
                word, n = np.unique(hashed_words(texts, lower=True)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(word)), pa.nulls(len(word), pa.int32()), pa.array(n)], names)
        found = np.flatnonzero(pieces)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(found), pa.int64()), pa.array(found.astype(np.int32)), pa.array(pieces[found])], names)
    return count


def _learned(model: TextModel, unpacked: Callable[[list[bytes]], list[np.ndarray]]):
    """The model's parameters after training on all texts of a task, and how often each token was read."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention, draw = model.attention, np.random.default_rng(3)
        adam, read = Adam(attention), np.zeros(len(attention.classes), np.int64)
        for batch in batches:
            for at, texts in grouped_texts(batch.column("text")):
                packed = batch.column("ids").slice(at, len(texts)).to_pylist()
                inputs, targets, _ = windows([model.tokens(ids) for ids in unpacked(packed)])
                read += np.bincount(inputs.ravel(), minlength=len(read))
                order = draw.permutation(len(inputs))
                for first in range(0, len(order), BATCH):
                    rows = order[first:first + BATCH]
                    adam.step(inputs[rows], targets[rows], RATE)
        if read.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([read.tobytes()]),
                 pa.array([b"".join(v.tobytes() for v in attention.w.values())])], ["part", "read", "weights"])
    return learn


def learn_from_all(model: TextModel, subwords: Subwords, training: DataFrame) -> None:
    """Trains the model on every ``text`` of ``training``, spelt in packed ``ids``, in parallel.

    Each parameter becomes the mean over the tasks, weighted by the tokens they read;
    an embedding's, by how often they read that token.
    """
    w = model.attention.w
    sums, total = {k: np.zeros(v.shape) for k, v in w.items()}, np.zeros(len(model.attention.classes), np.int64)
    parts = stored(training.select("text", "ids").mapInArrow(
        _learned(model, subwords.unpacked), "part int, read binary, weights binary"), "trained-models")
    for row in parts.orderBy("part").toLocalIterator():
        read, weights, at = np.frombuffer(row.read, np.int64), np.frombuffer(row.weights, np.float32), 0
        total += read
        for k, v in w.items():
            sums[k] += weights[at:at + v.size].reshape(v.shape) * (read[:, None] if k == "token" else read.sum())
            at += v.size
    for k, v in w.items():
        if k == "token":
            v[total > 0] = sums[k][total > 0] / total[total > 0, None]
        elif total.any():
            v[:] = sums[k] / total.sum()


def _scored(model: TextModel, words: np.ndarray, counts: np.ndarray, ends: int):
    """The model's score, that of ends and frequent words by their counts, and the other words."""
    logs_of, words_of = np.log10(np.append(counts, ends) + 0.1), np.append(words, ~np.uint64(0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in grouped_texts(batch.column("text")):
                part = batch.slice(first, len(texts))
                ids = Subwords.unpacked(part.column("ids").to_pylist())
                sizes = np.array([len(i) + 1 for i in ids])
                scores = np.add.reduceat(model.id_log_p(ids), np.cumsum(sizes) - sizes) / np.log(10)
                hashes, bound = hashed_words(texts, lower=True)
                place = np.insert(np.searchsorted(words, hashes), bound[1:], len(words))
                tokens = np.insert(hashes, bound[1:], words_of[-1])  # an end follows each text's words
                bound = bound + np.arange(len(bound))
                hit = words_of[place] == tokens
                logs = np.where(hit, logs_of[place], 0)
                known = np.add.reduceat(hit & (logs > -1), bound[:-1], dtype=np.int64)
                rest = [slice(a, b) for a, b in zip(bound[:-1], bound[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), part.column("doc_id"), part.column("held_out"),
                     pa.array(np.diff(bound)), pa.array(known), pa.array(np.add.reduceat(logs, bound[:-1])),
                     pa.array(scores), pa.array([signed(tokens[r][~hit[r]]) for r in rest], pa.list_(pa.int64()))],
                    ["id", "text_key", "doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "words"])
    return score


def score_texts(docs: DataFrame, held_out: Column | None = None, model_path: str | None = None,
                steps: int = STEPS) -> DataFrame:
    """Log10 probability of each text under both models.

    ``docs`` has doc_id and text; other columns are ignored. The models learn from
    the documents for which ``held_out`` is false or null; by default a tenth, by
    doc_id, is held out. A text's tokens are its words with A-Z in lower case and one end;
    a null text has only the end. Returns one row per input row: doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (each
    token by its count plus 0.1) and score (by the attention model).
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0 if held_out is None else held_out
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"),
                        F.xxhash64("text").alias("text_key"))
    with open(model_path or default_model(), "rb") as file:
        subwords = Subwords(file.read())
    size = subwords.processor.get_piece_size()
    texts = stored(texts.mapInArrow(_spelt(subwords), T.StructType([*texts.schema, T.StructField(
        "ids", T.BinaryType())])), "spelt-texts", compression="zstd")
    training = texts.filter(~F.col("held_out"))
    tallies = stored(training.select("text", "ids").mapInArrow(_counted(size), "word long, piece int, n long")
                     .groupBy("word", "piece").agg(F.sum("n").alias("n")), "word-counts")
    counts = tallies.filter("piece is null").select("word", "n")
    pieces = tallies.filter("piece is not null").toPandas()  # at most a row for each subword id
    times = np.zeros(size, np.int64)
    times[pieces["piece"].to_numpy(np.int64)] = pieces["n"].to_numpy(np.int64)
    ends = training.select("id").count()
    row = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    tokens, distinct = (row[0] or 0) + ends, row[1] + (ends > 0)
    total = tokens + 0.1 * (distinct + 1)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()  # bounded by FREQUENT
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)

    ids = training.select("id", "text_key").orderBy(F.xxhash64("id"), "text_key").limit(FIRST_TEXTS)
    sample = [r.text or "" for r in training.join(F.broadcast(ids), ["id", "text_key"], "left_semi")
              .orderBy("id", "text_key").select("text").toLocalIterator()]
    model = TextModel(subwords, times, sample, steps)
    learn_from_all(model, subwords, training)
    parts = stored(texts.select("id", "text_key", "doc_id", "held_out", "text", "ids").mapInArrow(
        _scored(model, words[order], frequent["n"].to_numpy(np.int64)[order], ends),
        "id long, text_key long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, "
        "score double, words array<long>"), "scored-texts")

    # Rows with one id and text add up to a multiple of what each has.
    count = F.coalesce("n", F.lit(0)) + 0.1
    rare = (parts.select("id", "text_key", F.explode("words").alias("word")).join(counts, "word", "left")
            .groupBy("id", "text_key").agg(
                F.count("n").alias("more_known"), F.sum(F.log10(count)).alias("more_logs")))
    copies = parts.groupBy("id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    sums = copies.join(rare, ["id", "text_key"], "left")

    def whole(own: str, more: str) -> Column:
        return F.col(own) + F.coalesce(F.col(more) / F.col("copies"), F.lit(0.0))

    return (parts.join(sums, ["id", "text_key"]).select(
        "doc_id", "held_out", "n_tokens", whole("n_known", "more_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (whole("logs", "more_logs") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
        "score"))
