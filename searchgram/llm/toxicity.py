"""Toxic words in documents, tagged by a linear-chain conditional random field.

Only whole documents are labelled. Words, and beginnings of words, that toxic
documents hold far more often than others serve as labelled tokens: they are
toxic where their document is. The field learns from them how strongly each
word and each beginning speaks for a toxic place, so that inflected forms are
known by their stem, and how such places follow each other. Forward and backward passes
give each word's probability, and a document's probabilities give its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
# Labelled documents of each kind that a model learns from, and the longest of them.
SAMPLE = 1000
SAMPLE_CHARS = 20_000
# Chance that any word at all is taken for toxic by accident.
FALSE_WORDS = 0.01
ROUNDS = 30
RIDGE = 0.01
# Letters of the beginnings that a word is known by, besides the whole word.
STEMS = (4, 5)
# Different words that share a beginning before it counts.
FORMS = 5
# Share of a word's uses that must differ in their neighbours.
VARIED = 0.2
# Odds of words that a process remembers before it starts anew.
MEMORY = 1_000_000
# Words scored at once; a longer text is scored by itself.
BLOCK = 500_000


@dataclass
class Field:
    """A trained model: what each word or beginning of a word adds to the log odds of a toxic place, transitions, and how sums become scores.

    ``enter``, ``leave`` and ``stay`` weigh the steps from a clean place to a
    toxic one, back, and between toxic ones, against that between clean ones.
    """

    parts: dict[str, float] = field(default_factory=dict)
    enter: float = -9.0
    leave: float = 0.0
    stay: float = 0.0
    slope: float = 0.0
    level: float = -9.0


class Odds(dict):
    """Odds that words speak for a toxic place, worked out when first asked for."""

    def __init__(self, parts: dict[str, float]):
        self.parts = parts

    def __missing__(self, word: str) -> float:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = odds = math.exp(sum(self.parts.get(p, 0.0) for p in parts_of(word.lower())))
        return odds


def parts_of(word: str) -> tuple[str, ...]:
    """What a word is known by: itself, its beginnings, and what all words share."""
    return "", word, *[f"{word[:n]}*" for n in STEMS if len(word) >= n]


def odds_along(weights: np.ndarray, first: np.ndarray, start: float, enter: float, leave: float, stay: float) -> np.ndarray:
    """Odds of a toxic place at each word, given the words before it.

    ``weights`` are the words' own odds; ``first`` marks the words that begin a
    text. The chain is cut into equal blocks that are walked side by side: once
    to see what each block makes of any odds it is entered with, and once more
    with the odds that the blocks before it lead to.
    """
    steps = math.isqrt(len(weights)) + 1
    blocks = -(-len(weights) // steps)
    own = np.ones(steps * blocks)
    own[: len(weights)] = weights
    own = np.ascontiguousarray(own.reshape(blocks, steps).T)
    new = np.zeros(steps * blocks, bool)
    new[: len(weights)] = first
    new = np.ascontiguousarray(new.reshape(blocks, steps).T)

    def step(clean: np.ndarray, toxic: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        both = clean + toxic
        return (np.where(new[at], both, clean + leave * toxic),
                own[at] * np.where(new[at], start * both, enter * clean + stay * toxic))

    # Rows: entered from a clean place, entered from a toxic one.
    clean, toxic = np.array([[1.0], [0.0]]).repeat(blocks, 1), np.array([[0.0], [1.0]]).repeat(blocks, 1)
    for at in range(steps):
        clean, toxic = step(clean, toxic, at)
        total = (clean + toxic).sum(0)
        clean, toxic = clean / total, toxic / total
    entered = np.empty((2, blocks))
    now = (1.0, 0.0)
    for block, (a, b, c, d) in enumerate(zip(clean[0].tolist(), clean[1].tolist(), toxic[0].tolist(), toxic[1].tolist(), strict=True)):
        entered[:, block] = now
        left, right = a * now[0] + b * now[1], c * now[0] + d * now[1]
        now = (left / (left + right), right / (left + right))
    out = np.empty((steps, blocks))
    clean, toxic = entered
    for at in range(steps):
        clean, toxic = step(clean, toxic, at)
        total = clean + toxic
        clean, toxic = clean / total, toxic / total
        out[at] = toxic / np.maximum(clean, 1e-300)
    return out.T.reshape(-1)[: len(weights)]


def both_ways(weights: np.ndarray, first: np.ndarray, model: Field) -> tuple[np.ndarray, np.ndarray]:
    """Odds of a toxic place at each word given it and all before it, and given it and all after it."""
    enter, leave, stay = math.exp(model.enter), math.exp(model.leave), math.exp(model.stay)
    last = np.append(first[1:], True)
    before = odds_along(weights, first, enter, enter, leave, stay)
    after = odds_along(weights[::-1], last[::-1], 1.0, leave, enter, stay)[::-1]
    return before, after


def probabilities(weights: np.ndarray, first: np.ndarray, model: Field) -> np.ndarray:
    """Each word's probability of a toxic place, given its whole text."""
    if not len(weights):
        return np.empty(0)
    before, after = both_ways(weights, first, model)
    odds = before * after / weights
    return odds / (1 + odds)


def toxic_parts(texts: list[list[str]], toxic: list[bool]) -> set[str]:
    """Words and beginnings that toxic documents hold ten times as often as others, and more often than chance explains.

    A word counts once for each pair of neighbours that it has, and only if
    these vary, so copies of a text prove nothing. Chance is judged by a
    likelihood ratio test over all of them.
    """
    places, uses = [set(), set()], Counter()
    for words, mark in zip(texts, toxic, strict=True):
        places[mark].update(zip(["", *words], words, [*words[1:], ""]))
        if mark:
            uses.update(part for word in words for part in parts_of(word))
    held = [Counter(part for _, word, _ in kind for part in parts_of(word)) for kind in places]
    share = len(places[1]) / max(len(places[0]) + len(places[1]), 1)
    limit = 2 * math.log(max(len(held[0] | held[1]), 1) / FALSE_WORDS)

    def surprise(yes: int, no: int) -> float:
        return 2 * sum(n * math.log(n / (yes + no) / p) for n, p in ((yes, share), (no, 1 - share)) if n)

    # A beginning that only few words share is no stem of its own.
    forms = Counter(part for word in {w for _, w, _ in places[1]} for part in parts_of(word))
    return {p for p, n in held[1].items() if n * (1 - share) > 10 * held[0][p] * share and surprise(n, held[0][p]) > limit
            and n > VARIED * uses[p] and (forms[p] >= FORMS or not p.endswith("*"))}


def fit(texts: Iterable[str], toxic: Iterable[bool]) -> Field:
    """Train a model on texts and whether each is toxic. Without texts of both kinds all scores are near 0."""
    pairs = list(dict(zip(texts, toxic, strict=True)).items())
    marks = [bool(m) for _, m in pairs]
    if len(set(marks)) < 2:
        return Field()
    words = [[w.lower() for w in WORD.findall(t)] for t, _ in pairs]
    offending = toxic_parts(words, marks)
    # Each distinct word has a row of parts. Of the beginnings only offending ones are learned from.
    number = {w: i for i, w in enumerate(dict.fromkeys(w for own in words for w in own))}
    part = {p: i for i, p in enumerate(["", *number, *sorted(p for p in offending if p.endswith("*"))])}
    rows = np.array([[part.get(p, len(part)) for p in (*parts_of(w), *["*"] * len(STEMS))[: 2 + len(STEMS)]] for w in number])
    bad = np.array([not offending.isdisjoint(parts_of(w)) for w in number])
    ids = np.array([number[w] for own in words for w in own])
    sizes = np.array([len(own) for own in words])
    tags = (bad[ids] & np.repeat(marks, sizes)).astype(float)
    first = np.zeros(len(ids), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True

    # Adam on the log likelihood: a weight for each part, then those of the three transitions.
    size = len(part) + 1
    values = np.zeros(size + 3)
    values[[part[""], size]] = -5.0
    values[[part[p] for p in offending if p in part]] = 5.0
    follows = ~first[1:]
    came, goes = tags[:-1][follows], tags[1:][follows]
    seen = np.array([(goes * (1 - came)).sum() + tags[first].sum(), (came * (1 - goes)).sum(), (came * goes).sum()])
    mean, spread = np.zeros(len(values)), np.zeros(len(values))
    for turn in range(1, ROUNDS + 1):
        model = Field(enter=values[-3], leave=values[-2], stay=values[-1])
        weights = np.exp(values[rows].sum(1))[ids]
        before, after = both_ways(weights, first, model)
        odds = before * after / weights
        chance = odds / (1 + odds)
        came, goes = before[:-1][follows], after[1:][follows]
        enter, leave, stay = math.exp(model.enter) * goes, math.exp(model.leave) * came, math.exp(model.stay) * came * goes
        total = 1 + enter + leave + stay
        expected = np.array([(enter / total).sum() + chance[first].sum(), (leave / total).sum(), (stay / total).sum()])
        gain = np.bincount(ids, tags - chance, len(rows))
        slope = np.concatenate([np.bincount(rows.ravel(), np.repeat(gain, rows.shape[1]), size), seen - expected]) - RIDGE * values
        slope[size - 1] = 0  # stands for parts that are left out
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values += 0.3 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    model = Field({p: float(values[i]) for p, i in part.items()}, *map(float, values[-3:]))

    # A logistic curve from the sum of a document's probabilities to its score.
    chance = probabilities(np.exp(values[rows].sum(1))[ids], first, model)
    sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), chance**2, len(sizes))
    inputs = np.stack([evidence(sums), np.ones(len(sums))], 1)
    curve = np.zeros(2)
    for _ in range(25):
        score = 1 / (1 + np.exp(-inputs @ curve))
        bend = (inputs * (score * (1 - score))[:, None]).T @ inputs + 0.1 * np.eye(2)
        curve += np.linalg.solve(bend, inputs.T @ (np.array(marks) - score) - 0.1 * curve)
    model.slope, model.level = max(float(curve[0]), 0.0), float(curve[1])
    return model


def evidence(sums: np.ndarray) -> np.ndarray:
    """A document's sum of squared probabilities as input of the score: many toxic words count little more than a few.

    Squares keep the doubt about thousands of ordinary words from adding up.
    """
    return np.log(np.clip(sums, 0.05, 20))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> list[tuple[str, bool]]:
    """Up to ``size`` texts of each kind for ``fit``, drawn by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1; null rows are left out). Texts of
    more than ``SAMPLE_CHARS`` characters aren't drawn from.
    """
    drawn = labels.filter("toxic in (0, 1)").select(F.col("doc_id").alias("_doc"), F.col("toxic").cast("int").alias("_toxic"))
    parts = [drawn.filter(F.col("_toxic") == kind).orderBy(F.xxhash64("_doc"), "_doc").limit(size) for kind in (0, 1)]
    drawn = F.broadcast(parts[0].union(parts[1]))
    rows = (docs.filter(F.length("text") <= SAMPLE_CHARS).join(drawn, F.col("doc_id") == F.col("_doc"))
            .select("_doc", "text", "_toxic").collect())
    return [(r["text"], r["_toxic"] == 1) for r in sorted(rows, key=lambda r: (r["_doc"], r["text"]))]


def toxicity(text: Column, model: Field) -> Column:
    """A struct with the ``score`` of each text (0 to 1) and the ``spans`` of its toxic words.

    Spans are (start, end) in characters, end exclusive, of the words more
    likely toxic than not. A null, empty or wordless text has the lowest score
    and no spans. Whole texts are scored, whatever their length.
    """
    weights = Odds(model.parts)

    def spans_of(value: str, places: np.ndarray) -> list[dict[str, int]]:
        wanted, out = set(places.tolist()), []
        for place, match in enumerate(WORD.finditer(value)):
            if place in wanted:
                out.append({"start": match.start(), "end": match.end()})
        return out

    def score(values: list[str]) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
        own = [np.fromiter(map(weights.__getitem__, map(re.Match.group, WORD.finditer(v))), float) for v in values]
        sizes = np.array([len(w) for w in own])
        starts = np.cumsum(sizes) - sizes
        first = np.zeros(sizes.sum(), bool)
        first[starts[sizes > 0]] = True
        chance = probabilities(np.concatenate(own), first, model)
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), chance**2, len(sizes))
        scores = 1 / (1 + np.exp(-(model.slope * evidence(sums) + model.level)))
        found = np.flatnonzero(chance > 0.5)
        holder = np.searchsorted(starts, found, "right") - 1
        spans = [[] for _ in values]
        for row in np.unique(holder):
            spans[row] = spans_of(values[row], found[holder == row] - starts[row])
        return scores, spans

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def tag(texts: pa.Array) -> pa.Array:
        scores, spans, group, letters = [np.empty(0)], [], [], 0
        for row, value in enumerate(texts):
            group.append(value.as_py() or "")
            letters += len(group[-1])
            if letters >= 6 * BLOCK or row == len(texts) - 1:
                part = score(group)
                scores.append(part[0])
                spans += part[1]
                group, letters = [], 0
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores)), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["score", "spans"])

    return tag(text)
