"""Word hashes of whole batches of texts, computed with numpy.

A word is a run of bytes other than ASCII white space (space, \\t, \\n, \\v, \\f,
\\r), so texts are handled as UTF-8. Word and phrase hashes are differences of
running sums of a polynomial modulo 2**64, which costs the same for any phrase
length; a final mix spreads them over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are hashed in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C1B
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[_SPACE] = 0


def _powers_of(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the polynomial's base and of its inverse, kept for usual lengths."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            up, down = _powers_of(_BASE, n), _powers_of(pow(_BASE, -1, 1 << 64), n)
            if n > 4 * GROUP_BYTES:
                return up, down
            self.up, self.down = up, down
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, the same wherever the span lies."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return (total[end] - total[start]) * down[start]


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes; none if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    start = np.arange(n)
    return mix(_spans(words, start, start + length) + np.uint64(length))


def grouped_texts(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(row of the first text, UTF-8 texts) for groups of about GROUP_BYTES; null is empty."""
    first, group, size = 0, [], 0
    for row, value in enumerate(texts):
        raw = value.as_buffer() if value.is_valid else None
        raw = raw.to_pybytes() if raw is not None else b""
        if group and size + len(raw) > GROUP_BYTES:
            yield first, group
            first, group, size = row, [], 0
        group.append(raw)
        size += len(raw)
    if group:
        yield first, group


def hashed_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and where each text's words begin (one more entry)."""
    joined = b"\n".join([b"", *texts, b""])
    if lower:
        joined = joined.lower()
    raw = np.frombuffer(joined, np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    hashes = mix(_spans(_BYTE[raw], start, end) + (end - start).astype(np.uint64))
    text_start = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(start, text_start)


def text_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes) of each text, in order."""
    for first, group in grouped_texts(texts):
        hashes, bound = hashed_words(group, lower)
        for i in range(len(group)):
            yield first + i, hashes[bound[i]:bound[i + 1]]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as a Spark long."""
    return x.view(np.int64)
