"""Toxicity: the clause grammar, and accuracy on texts it hasn't learned from.

All texts and insults here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

from retainer.llm import toxicity

DOCS = "doc_id long, text string, toxic int, meant long"
LABELS = "doc_id long, toxic int, text string"


def weights(text: str, learned: dict[str, float] | None = None) -> tuple[float, float, int]:
    return toxicity.text_weights(text, toxicity.Lexicon(learned or {}))


def test_clauses():
    assert weights("a quiet day. nothing else") == (0.0, 0.0, 5)
    assert weights("The IDIOT came.") == (4.0, 0.0, 3)
    assert weights("you are an idiot") == (6.0, 0.0, 4)
    assert weights("you! the idiot came") == (4.0, 0.0, 4)  # another clause addresses someone
    assert weights("he is not an idiot") == (0.0, 4.0, 5)
    assert weights("not that it would matter, idiot") == (4.0, 0.0, 6)  # too far from the negation
    assert weights("he said idiot") == (0.0, 4.0, 3)
    assert weights("we kill the process") == (0.0, 0.0, 4)
    assert weights("we will kill you") == (4.0, 0.0, 4)
    assert weights("") == (0.0, 0.0, 0)


def test_longest_stem_decides():
    learned = {"grum": 2.0, "grumpel": 5.0, "grumpelix ": 1.0}
    assert [weights(w, learned)[0] for w in ("grumo", "grumpelo", "grumpelix", "gru")] == [2.0, 5.0, 1.0, 0.0]


def _texts(n: int) -> tuple[list[tuple], list[tuple]]:
    """Every fifth text has insults on stems that no list knows; clean ones have one long copied text."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 7)))
    docs, labels = [], []
    for i in range(n):
        words = [word() for _ in range(draw.randint(20, 80))]
        if i % 5 == 0:
            for _ in range(4):
                words[draw.randrange(len(words))] = draw.choice(["zorkel", "wimpfa"]) + word()
        docs.append((i, " ".join(words), None, 7))
        labels.append((i, int(i % 5 == 0), ""))
    copies = [(n + i, docs[0][1] + f" {word()}", None, 7) for i in range(n)]  # near copies of a toxic text
    return docs + copies, labels + [(i, 1, "") for i, *_ in copies]


def test_held_out_accuracy(spark):
    docs, labels = _texts(600)
    odd = [(5000, None, 1, 1), (5001, "", 1, 1), (5002, "abc " * 200_000 + "you zorkela wimpfab zorkelb", 1, 1),
           (None, "no id", 1, 1), docs[0]]
    labels += [(5001, None, ""), (None, 1, ""), (7777, 1, "no such text"), labels[0]]
    found = toxicity.score_toxicity(spark.createDataFrame(docs + odd, DOCS), spark.createDataFrame(labels, LABELS))
    found = found.collect()
    assert len(found) == len(docs) + len(odd)
    for row in found:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["held_out"] == (row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
    truth = {i: toxic for i, toxic, _ in labels}
    tested = [r for r in found if r["held_out"] and r["doc_id"] < 600]
    assert len(tested) > 90
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in tested) >= 0.97 * len(tested)
    empty = {r["score"] for r in found if r["doc_id"] in (5000, 5001)}
    assert empty == {min(r["score"] for r in found)}


def test_without_labels(spark):
    texts = [(1, "you are a worthless idiot and a pathetic loser", 0, 0), (2, "a quiet day at the lake", 0, 0)]
    docs, nothing = spark.createDataFrame(texts, DOCS), spark.createDataFrame([], LABELS)
    assert {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, nothing).collect()} == {1: 1, 2: 0}
    assert toxicity.score_toxicity(docs.limit(0), nothing).count() == 0


def test_machines_are_composed():
    assert len({state for state, _ in toxicity.MOVES}) == 4 * 2 * 2
    assert toxicity.MOVES[(2, 0, 1), toxicity.REPORT] == (1, 1, 1)
