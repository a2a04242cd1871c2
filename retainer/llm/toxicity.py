"""Toxicity of texts by a weighted finite-state grammar over clauses.

A first transducer reads a word's characters and writes its class: insult, threat,
target, negation, reported speech or other. Insults have weights. Besides the words
listed here, labelled texts teach others, as whole words or as stems that many words
begin with. Three more transducers read a clause's classes and follow who is addressed,
what is negated and what is only quoted; composed into one machine, they decide how much
an insult or threat in its place counts.

A text's score is a logistic function of what its clauses add up to, fitted on the
labelled texts. Near copies among those count once, so a text that was copied a thousand
times teaches no more than another.
"""

from __future__ import annotations

import collections
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.llm.storage import stored
from retainer.llm.words import phrase_hashes, signed, text_words

OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)

#: Words known without labels, by class, in English, German, French and Spanish.
WORDS = {
    TARGET: """you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta vous votre
        tú ti usted ustedes vosotros""",
    NEGATION: """not no never neither nor without isn aren wasn don doesn didn nicht kein keine keinen nie
        niemals pas jamais aucun sans nunca jamás sin ningún""",
    REPORT: """said says say wrote writes called calls quote quoted reported according sagte sagt schrieb
        nannte zitiert dit écrit appelé selon dijo dice escribió llamó según""",
    THREAT: """kill hurt destroy beat shoot stab burn strangle töten umbringen schlagen erschießen tuer
        frapper brûler matar golpear quemar""",
    INSULT: """idiot idiots moron morons stupid loser losers pathetic worthless disgusting trash scum clown
        dumb garbage fool vermin dummkopf trottel abschaum versager widerlich arschloch imbécile crétin
        connard ordure minable idiota imbécil estúpido estúpida basura escoria asqueroso""",
}
#: Weight of a listed insult or threat, as the log of how much likelier a toxic text has it.
LISTED = 4.0

#: Most characters of a stem, and fewest.
LONGEST, SHORTEST = 10, 3
#: Least evidence for a learned word: twice the log-likelihood ratio against equal rates.
EVIDENCE = 26.0
#: How many times likelier a learned word must be in a toxic text.
LIFT = 8.0
#: Most learned words, those with most evidence.
LEXICON = 20_000

#: Machines over word classes: state and class give the next state, otherwise 0 is next.
#: A negation reaches three words ahead; an addressed or quoting clause stays one.
NEGATED = {(s, NEGATION): 3 for s in range(4)} | {(s, c): s - 1 for s in (1, 2, 3) for c in range(6) if c != NEGATION}
QUOTED = {(0, REPORT): 1} | {(1, c): 1 for c in range(6)}
ADDRESSED = {(0, TARGET): 1} | {(1, c): 1 for c in range(6)}

#: Weights that the fit starts from and that few labels change little.
PRIOR = np.array([-3.0, 1.5, 0.4, 0.5])

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_CLAUSE_END = frozenset(".!?;:\n")


def compose(*machines: dict[tuple[int, int], int]) -> dict[tuple[tuple[int, ...], int], tuple[int, ...]]:
    """One machine whose states are those of all ``machines``, as far as they can be reached."""
    start = (0,) * len(machines)
    moves, waiting = {}, [start]
    while waiting:
        state = waiting.pop()
        if (state, OTHER) in moves:
            continue
        for word_class in range(6):
            following = tuple(m.get((s, word_class), 0) for m, s in zip(machines, state, strict=True))
            moves[state, word_class] = following
            waiting.append(following)
    return moves


MOVES = compose(NEGATED, QUOTED, ADDRESSED)


class Lexicon(dict):
    """Class and weight of each word. The longest known stem decides; whole words come first."""

    def __init__(self, learned: dict[str, float]) -> None:
        super().__init__()
        self.known = {f"{w} ": (c, LISTED if c >= THREAT else 0.0) for c, words in WORDS.items() for w in words.split()}
        self.known |= {entry: (INSULT, weight) for entry, weight in learned.items()}
        self.begins = {entry[:SHORTEST] for entry in self.known}

    def __missing__(self, word: str) -> tuple[int, float]:
        if word in _CLAUSE_END:
            return -1, 0.0
        if f"{word} "[:SHORTEST] not in self.begins:
            return OTHER, 0.0
        found = next((self.known[e] for e in reversed(entries(word)) if e in self.known), (OTHER, 0.0))
        if len(self) > 200_000:
            self.clear()
        self[word] = found
        return found


def entries(word: str) -> list[str]:
    """Stems of a word and last the whole word, which ends in a space."""
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] + [f"{word} "]


def clause_weights(clause: list[tuple[int, float]]) -> tuple[float, float]:
    """What a clause's insults and threats weigh when meant, and when negated or only quoted.

    Threats count if the clause addresses someone, insults then count half more.
    """
    state, insults, threats = (0, 0, 0), [0.0, 0.0], [0.0, 0.0]
    for word_class, weight in clause:
        state = MOVES[state, word_class]
        if weight:
            (insults if word_class == INSULT else threats)[state[0] > 0 or state[1] > 0] += weight
    aimed = state[2] > 0
    return tuple(i * (1.5 if aimed else 1.0) + (t if aimed else 0.0) for i, t in zip(insults, threats, strict=True))


def text_weights(text: str, lexicon: Lexicon) -> tuple[float, float, int]:
    """Meant weight, weakened weight and number of words of a whole text."""
    read = [lexicon[token] for token in _TOKEN.findall(text.lower())]
    meant = weakened = 0.0
    ends = sum(1 for word_class, _ in read if word_class < 0)
    last = 0
    for place, (_, weight) in enumerate(read):
        if not weight or place < last:
            continue
        first = place
        while first > last and read[first - 1][0] >= 0:
            first -= 1
        last = place
        while last < len(read) and read[last][0] >= 0:
            last += 1
        found = clause_weights(read[first:last])
        meant, weakened = meant + found[0], weakened + found[1]
    return meant, weakened, len(read) - ends


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hash of a text's three-word phrases, which most near copies share."""
    for batch in batches:
        marks = np.zeros(len(batch), np.uint64)
        for row, words in text_words(batch.column("text"), lower=True):
            marks[row] = phrase_hashes(words, min(3, max(1, len(words)))).min(initial=2 ** 64 - 1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(signed(marks))],
                                         ["doc_id", "toxic", "mark"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word and stem occurs."""
    seen = collections.Counter(), collections.Counter()

    def flush() -> pa.RecordBatch:
        found = list(seen[0].keys() | seen[1].keys())
        columns = [pa.array([part[e] for e in found], pa.int64()) for part in (seen[1], seen[0])]
        seen[0].clear(), seen[1].clear()
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *columns], ["entry", "toxic", "clean"])

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = set(_TOKEN.findall((text.as_py() or "").lower())) - _CLAUSE_END
            seen[toxic].update({e for w in words for e in entries(w)})
            if len(seen[0]) + len(seen[1]) > 1_000_000:
                yield flush()
    yield flush()


def learn_words(texts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Weights of words and stems that toxic texts have far more often than clean ones.

    ``texts`` has text and toxic (0 or 1), ``toxic`` and ``clean`` say how many of each.
    """
    if not toxic or not clean:
        return {}
    counts = texts.select("text", "toxic").mapInArrow(_counted, "entry string, toxic long, clean long").groupBy(
        "entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = toxic / (toxic + clean)
    both = F.col("toxic") + F.col("clean")
    surprise = lambda n, part: F.when(n > 0, n * F.log(n / (both * part))).otherwise(0.0)
    evidence = 2 * (surprise(F.col("toxic"), share) + surprise(F.col("clean"), 1 - share))
    lift = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    found = (counts.withColumn("evidence", evidence).withColumn("weight", F.log(lift))
             .filter((F.col("evidence") >= EVIDENCE) & (F.col("weight") >= math.log(LIFT)))
             .orderBy(F.desc("evidence"), "entry").limit(LEXICON).collect())
    times = {r["entry"]: r["toxic"] for r in found}
    # A stem that nearly always goes on in the same way says no more than the longer one.
    narrow = {e[:-1] for e, n in times.items() if n >= 0.9 * times.get(e[:-1], math.inf)}
    return {r["entry"]: r["weight"] for r in found if r["entry"] not in narrow}


def _weighed(learned: dict[str, float]):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(learned)
        for batch in batches:
            found = [text_weights(text.as_py() or "", lexicon) for text in batch.column("text")]
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.float64()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.int64())], ["doc_id", "meant", "weakened", "words"])
    return weigh


def _features() -> list[Column]:
    density = 1000 * F.col("meant") / (F.col("words") + 20)
    return [F.log1p("meant"), F.log1p("weakened"), F.log1p(density)]


def fit_logistic(features: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Logistic weights for rows that stand for ``toxic`` and ``clean`` texts, held near PRIOR."""
    rows = np.column_stack([np.ones(len(features)), features])
    weights = PRIOR.copy()
    loss = lambda w: (toxic @ np.logaddexp(0, -rows @ w) + clean @ np.logaddexp(0, rows @ w)
                      + ((w - PRIOR) ** 2).sum() / 2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -500, 500)))
        slope = rows.T @ ((toxic + clean) * p - toxic) + weights - PRIOR
        bend = (rows * ((toxic + clean) * p * (1 - p))[:, None]).T @ rows + np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each text is toxic: doc_id, held_out, score, predicted, meant, weakened, words.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null); other columns
    are ignored. Labels teach the words and the fit, except those of held-out documents
    (crc32 of doc_id as text is divisible by 5); with several labels the highest counts.
    ``score`` lies within 0 and 1, ``predicted`` is 1 from 0.5. ``meant`` and ``weakened``
    are what the text's insults and threats weigh. Null and empty texts have weight 0 and
    get the lowest score. Every row is scored, repeated ones too; without doc_id it isn't
    held out. Without labels, the listed words and weights decide.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    taught = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1) & ~held_out)
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    marks = stored(slim.join(small_side(taught), "doc_id").select("doc_id", "toxic", "text").mapInArrow(
        _marked, "doc_id long, toxic int, mark long"), "labelled-marks")
    single = stored(marks.groupBy("mark", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic"),
                    "labelled-texts")
    count = {r["toxic"]: r["count"] for r in single.groupBy("toxic").count().collect()}
    learned = learn_words(slim.join(small_side(single), "doc_id"), count.get(1, 0), count.get(0, 0))

    weights = stored(slim.mapInArrow(_weighed(learned), "doc_id long, meant double, weakened double, words long"),
                     "text-weights")
    # Features in steps of a quarter leave few different rows, however many texts there are.
    steps = [F.round(4 * f).cast("int").alias(f"f{i}") for i, f in enumerate(_features())]
    cells = (weights.join(small_side(single), "doc_id").select(*steps, "toxic").groupBy("f0", "f1", "f2")
             .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).orderBy("f0", "f1", "f2").toPandas())
    toxic = cells["toxic"].to_numpy(float)
    fitted = fit_logistic(cells[["f0", "f1", "f2"]].to_numpy(float) / 4, toxic, cells["n"].to_numpy(float) - toxic)
    total = sum((float(w) * f for w, f in zip(fitted[1:], _features(), strict=True)), F.lit(float(fitted[0])))
    score = 1 / (1 + F.exp(-total))
    return weights.select("doc_id", held_out.alias("held_out"), score.alias("score"),
                          (score >= 0.5).cast("int").alias("predicted"), "meant", "weakened", "words")
