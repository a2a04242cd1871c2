"""Secrets in texts: known shapes, and strings that nothing around them explains.

Three patterns find assignments, access keys and long hex strings. Beyond them, a
string of 16 characters or more with a sensitive word near it, before or after, is
compressed after the text before it, with a dictionary of common code and
identifiers: ordinary names cost few more bytes, a random key costs nearly its whole
length and is reported as ``novel``. Strings that directly follow each other, on the
next line or after a dot, belong together: a word near one of them is near them all.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "novel")

_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_SENSITIVE = re.compile(r"secret|token|passw|api.?key|access|auth|bearer|credential|private|signature",
                        re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")
#: What stands between the parts of one secret: nothing, a dot, or a line break, also a spelt-out one.
_JOINT = re.compile(r"""(?:["'\\+\x20]*\r?\n[\x20\t"'#*]*|[.\\])?""")
#: The short last line of a key: padded, or followed by the key's end mark.
_LAST = re.compile(r"""[A-Za-z0-9+/_-]+(?:={1,2}(?=["']?(?:[\r\n]|\Z))|={0,2}(?=(?:\\[rn]|[\s"'+#*])*-----END))""")
#: Characters between a string and a sensitive word near it, and before a string that are its context.
REACH, CONTEXT = 48, 400
#: A string is novel if it, or this many characters of it, add ``NOVELTY`` bytes for each character.
#: More at a time would cost fewer bytes each, however random they are.
PART, NOVELTY = 128, 0.7

_DICTIONARY = zstandard.ZstdCompressionDict(" ".join((
    "import from return function const static public private protected class struct interface",
    "string integer boolean float double number object array list dict map null none true false",
    "config configuration settings environment production development staging localhost default",
    "username password passwd secret token api_key apikey access_key client_id client_secret",
    "authorization authentication bearer credential signature certificate session cookie header",
    "request response content_type application json https http www com org net index html",
    "getUserName setPassword createSession access_token refresh_token expires_in connection_string",
    "database server host port user admin root example placeholder changeme your_api_key_here",
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789",
)).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three patterns, by start and kind; matches too short are dropped."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _novel(text: str, start: int, end: int, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether compression can't explain the string, or a part of it, by the text before."""
    for at in range(start, end, PART):
        at = max(start, min(at, end - PART))
        value, before = text[at:min(at + PART, end)], text[max(0, at - CONTEXT):at].encode()
        added = len(compressor.compress(before + value.encode())) - len(compressor.compress(before))
        if added >= NOVELTY * len(value):
            return True
    return False


def _chains(text: str, known: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Known secrets and, outside them, all candidates (kind 3), in lists that directly follow each other."""
    strings, at = list(known), 0
    for start, _, end in [*known, (len(text), 0, len(text))]:
        strings += [(m.start(), 3, m.end()) for m in _CANDIDATE.finditer(text, at, max(at, start))]
        at = max(at, end)
    chain, last, joint = [], 0, 0
    for string in sorted(strings):
        if chain and string[0] > joint:
            yield chain
            chain = []
        chain.append(string)
        last = max(last, string[2])
        joint = _JOINT.match(text, last).end()
    if chain:
        yield chain


def novel_strings(text: str, known: list[tuple[int, int, int]],
                  compressor: zstandard.ZstdCompressor) -> list[tuple[int, int, int]]:
    """Strings with letters and digits, near a sensitive word, that compression can't explain."""
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    if not words and not known:
        return []
    ends, found = [end for _, end in words], []
    for chain in _chains(text, known):
        last = max(end for _, _, end in chain)
        near = bisect_left(ends, chain[0][0] - REACH)
        if all(kind == 3 for _, kind, _ in chain) and (near == len(words) or words[near][0] > last + REACH):
            continue
        before = len(found)
        for start, kind, end in chain:
            if kind != 3 or not _MIXED.match(text, start, end):
                continue
            if _novel(text, start, end, compressor):
                found.append((start, 3, end))
                continue
            # Names in front of a short key can hide it.
            for word in [*_SENSITIVE.finditer(text, start, end), None]:
                stop = word.start() if word else end
                if (stop - start >= 16 and _MIXED.match(text, start, stop)
                        and _novel(text, start, stop, compressor)):
                    found.append((start, 3, stop))
                start = word.end() if word else end
        rest = _LAST.match(text, _JOINT.match(text, last).end())
        if rest and len(found) > before and rest.start() > last:
            found.append((rest.start(), 3, rest.end()))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3, dict_data=_DICTIONARY)
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            known = known_secrets(text)
            spans = sorted(known + novel_strings(text, known, compressor))
            kinds = [kind for _, kind, _ in spans]
            rows.append([kinds.count(0), kinds.count(1), kinds.count(2), kinds.count(3),
                         hashlib.sha256(_joined(known).encode()).hexdigest(), _joined(spans)])
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]),
             *(pa.array(c, pa.string()) for c in columns[4:])],
            ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in each document.

    ``docs`` has doc_id and text; other columns are ignored. A null text counts as
    empty. Returns one row per input row: doc_id, counts by kind, the spans as
    ``kind:start:end`` (code points, end exclusive) by start and kind, and the
    SHA-256 of those of the three patterns.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, "
               "base_sha256 string, spans string")
