"""SentencePiece encoding and decoding with a streaming Viterbi search.

The best segmentation of a text is the one whose pieces have the highest total
score. The search holds back-pointers only since the last boundary that every
surviving path runs through, which is never many pieces ago, and hands out ids as
soon as such a boundary is known; so a text of any length needs little memory.
Short words, at whose ends all paths meet, are searched side by side with numpy.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from retainer.llm.words import grouped_texts

SPACE = "▁"
#: Stands for a SPACE character in the text itself; no valid text has a lone surrogate.
_LITERAL_SPACE = "\ud800"
#: Stands between words that are searched side by side.
_BREAK = "\udfff"
_FACTOR = 0x9E3779B97F4A7C15
#: Encoded words remembered by each Python worker, and the longest that are.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64
#: Words searched at a time, few enough for a processor's cache.
SIDE_BY_SIDE = 10_000


class PieceModel:
    """Pieces and scores of a SentencePiece model file with byte fallback.

    The scores of a unigram model are log probabilities and used as they are. A
    BPE model has merge ranks instead; a piece of rank r then gets the log
    probability that Zipf's law gives the r-th most frequent piece.
    """

    def __init__(self, file: bytes) -> None:
        self.file = file
        model = SentencePieceProcessor(model_proto=file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                        or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s == int(s) for s in scores.values()):
            norm = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
            scores = {i: -math.log(min(1 - s, len(ids))) - norm for i, s in scores.items()}
        self.pieces = {model.id_to_piece(i): (i, scores[i]) for i in plain}
        self.byte_score = min(scores.values()) - 1
        self.longest = max(map(len, self.pieces))
        self.starts = {p[:n] for p in self.pieces for n in range(1, len(p))}
        self.text = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in plain}
        self.text |= {i: bytes([b]) for b, i in self.bytes.items()}
        # Where no piece can reach across, texts fall into units that repeat and can be remembered.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        line = "" if any("\n" in p for p in self.pieces) else "\n"
        self.unit = re.compile(r"(?s).+" if inner else rf"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n+")
        self.memory: dict[str, bytes] = {}
        # Hashes of all pieces and their beginnings, with the ids and scores of pieces.
        known = [*self.pieces, *(self.starts - self.pieces.keys())]
        hashes = np.array([reduce(lambda h, c: (h + ord(c) + 1) * _FACTOR % 2 ** 64, p, 0) for p in known], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.numbers = np.array([self.pieces.get(p, (-1,))[0] for p in known], np.int32)[order]
        self.scores = np.array([self.pieces.get(p, (0, 0.0))[1] for p in known])[order]
        self.longer = np.array([p in self.starts for p in known])[order]

    def __reduce__(self):
        return load_model, (self.file,)

    def _matches(self, text: str, start: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """(end, score, ids) of each piece at ``start``; a character without one is spelt in bytes."""
        pieces, starts = self.pieces, self.starts
        single = False
        for end in range(start + 1, min(start + self.longest, len(text)) + 1):
            part = text[start:end]
            if part in pieces:
                number, score = pieces[part]
                single = single or end == start + 1
                yield end, score, (number,)
            if part not in starts:
                break
        if not single:
            raw = (SPACE if text[start] == _LITERAL_SPACE else text[start]).encode()
            yield start + 1, self.byte_score * len(raw), tuple(self.bytes[b] for b in raw)

    def search(self, text: str) -> Iterator[tuple[int, ...]]:
        """Ids of the best segmentation, handed out whenever all surviving paths meet."""
        best = {0: 0.0}
        back: dict[int, tuple[int, tuple[int, ...]]] = {}
        done, reach = 0, 0
        for at in range(len(text) + 1):
            # Paths still alive end here or later; if nothing reaches further, they all meet here.
            if at > done and (reach <= at or at - done >= 4 * self.longest):
                alive = {at, *(end for end in best if end > at)}
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(back[last][0])
                meet = alive.pop()
                ids = []
                while meet > done:
                    start, part = back.pop(meet)
                    ids.append(part)
                    if not ids[1:]:
                        boundary = meet
                    meet = start
                if ids:
                    done = boundary
                    yield tuple(i for part in reversed(ids) for i in part)
                    back = {end: link for end, link in back.items() if end > done}
            if at == len(text):
                return
            score = best.pop(at)
            for end, more, ids in self._matches(text, at):
                if end not in best or score + more > best[end]:
                    best[end] = score + more
                    back[end] = (at, ids)
                reach = max(reach, end)

    def _side_by_side(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of each word's best segmentation; words with characters that are no piece are left out."""
        codes = np.frombuffer((_BREAK.join(words) + _BREAK).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.flatnonzero(codes == ord(_BREAK))
        begins = np.append(0, ends[:-1] + 1)
        column = np.arange(len(codes)) - np.repeat(begins, ends - begins + 1)
        at = np.flatnonzero(codes != ord(_BREAK))
        hashes = np.zeros(len(at), np.uint64)
        single = codes == ord(_BREAK)
        found = []
        for length in range(1, self.longest + 1):
            hashes = (hashes + codes[at + length - 1] + np.uint64(1)) * np.uint64(_FACTOR)
            row = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[row] == hashes
            piece = hit & (self.numbers[row] >= 0)
            found.append((at[piece], np.full(piece.sum(), length), row[piece]))
            if length == 1:
                single[at[piece]] = True
            more = hit & self.longer[row]
            at, hashes = at[more], hashes[more]
        start, length, row = map(np.concatenate, zip(*found, strict=True))
        if not len(start):
            return {}

        # All words advance by one character at a time; pieces of one length never end at the same place.
        key = (column[start] * (self.longest + 1) + length).astype(np.uint16)
        order = np.argsort(key, kind="stable")
        start, length, row, key = start[order], length[order], row[order], key[order]
        best = np.full(len(codes), -np.inf)
        best[begins] = 0
        size, last = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int32)
        edges = [0, *np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)]
        for a, b in zip(edges, edges[1:]):
            end, score = start[a:b] + length[a], best[start[a:b]] + self.scores[row[a:b]]
            better = score > best[end]
            end = end[better]
            best[end], size[end], last[end] = score[better], length[a], self.numbers[row[a:b][better]]

        whole = np.logical_and.reduceat(single, begins)
        used, place = np.zeros(len(codes), bool), ends[whole]
        while len(place):
            used[place] = True
            place = place - size[place]
            place = place[column[place] > 0]
        bound = np.append(0, np.cumsum(np.add.reduceat(used, begins, dtype=np.int64))).tolist()
        ids = last[used].tobytes()
        return {w: ids[4 * a:4 * b] for w, a, b, good in zip(words, bound[:-1], bound[1:], whole, strict=True) if good}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; those of short units are remembered."""
        units = [self.unit.findall(SPACE + t.replace(SPACE, _LITERAL_SPACE).replace(" ", SPACE)) if t else []
                 for t in texts]
        every, memory = set().union(*units), self.memory
        new = [u for u in every if u not in memory]
        if len(memory) + len(new) > REMEMBERED:
            memory.clear()
            new = list(every)
        short = [u for u in new if len(u) <= LONGEST_REMEMBERED]
        for first in range(0, len(short), SIDE_BY_SIDE):
            memory.update(self._side_by_side(short[first:first + SIDE_BY_SIDE]))
        for unit in new:
            if unit not in memory:
                memory[unit] = np.array([i for part in self.search(unit) for i in part], np.int32).tobytes()
        ids = [np.frombuffer(b"".join(map(memory.__getitem__, text)), np.int32) for text in units]
        for unit in new:
            if len(unit) > LONGEST_REMEMBERED:
                del memory[unit]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The text, in UTF-8, that ``ids`` were made from."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(1)
def load_model(file: bytes) -> PieceModel:
    """The model in a file's bytes; the tasks of a Python worker share it and what it remembers."""
    return PieceModel(file)


def _encoded(model: PieceModel):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in grouped_texts(batch.column("text")):
                ids = model.encode([text.decode() for text in group])
                same = [model.decode(x) == text for x, text in zip(ids, group, strict=True)]
                ends = pa.array([0, *accumulate(map(len, ids))], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(group)), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array(same), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))],
                    ["doc_id", "n_ids", "restored", "ids"])
    return encode


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Piece ids of each document, decoded again to prove that nothing is lost.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_ids, restored (whether decoding gives the text back,
    character for character) and ids. A null text counts as empty and has no ids.
    The model file is read where the job starts and sent to the tasks.
    """
    with open(model_path or default_model(), "rb") as file:
        model = load_model(file.read())
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _encoded(model),
        "doc_id long, n_ids long, restored boolean, ids array<int>")
