"""The toxicity tagger against all taggings of short texts, and on documents made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchgram.llm import toxicity


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (5, 1, 4), (9,)])
def test_probabilities_equal_those_over_all_taggings(sizes):
    draw = np.random.default_rng(sum(sizes))
    model = toxicity.Field(enter=-1.2, leave=0.4, stay=0.7)
    weights = np.exp(draw.normal(size=sum(sizes)))
    first = np.zeros(sum(sizes), bool)
    first[np.cumsum(sizes) - sizes] = True
    steps = {(0, 0): 1.0, (0, 1): math.exp(model.enter), (1, 0): math.exp(model.leave), (1, 1): math.exp(model.stay)}
    expected, at = [], 0
    for size in sizes:
        total, toxic = 0.0, np.zeros(size)
        for tags in product((0, 1), repeat=size):
            weight = math.prod(steps[pair] for pair in zip((0, *tags), tags))
            weight *= math.prod(w for w, tag in zip(weights[at : at + size], tags, strict=True) if tag)
            total += weight
            toxic += weight * np.array(tags)
        expected.extend(toxic / total)
        at += size
    assert np.allclose(toxicity.probabilities(weights, first, model), expected)


def made_up(draw: random.Random, toxic: bool) -> str:
    """Random words; in toxic texts some made-up insults, one of them with many endings."""
    words = ["".join(draw.choices("aeiouklmnrst", k=5)) for _ in range(60)]
    if toxic:
        for at in draw.sample(range(60), 3):
            words[at] = draw.choice(["Grumbo", "fizwit", "blargh" + draw.choice("aeiou") + draw.choice("klmn")])
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    draw = random.Random(1)
    marks = [i % 4 == 0 for i in range(600)]
    return toxicity.fit([made_up(draw, m) for m in marks], marks)


def test_unseen_documents_are_told_apart(spark, model):
    draw = random.Random(2)
    rows = [(i, made_up(draw, i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).select("doc_id", "t.*").collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in out) >= 196
    texts = dict(rows)
    words = {texts[r.doc_id][s.start : s.end].lower() for r in out for s in r.spans}
    assert {"grumbo", "fizwit"} <= words and all(w[:6] in ("grumbo", "fizwit", "blargh") for w in words)


def test_odd_texts(spark, model):
    """Null, empty and wordless texts get the lowest score; spans count characters; long texts are read to their end."""
    long = "word " * 300_000 + "grumbo fizwit"
    texts = [None, "", " 12 ?!", "é🙂 grumbo\n", "İİ fizwit", long, long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()}
    assert len({out[i].score for i in range(3)}) == 1 and out[0].spans == []
    assert out[0].score == min(t.score for t in out.values()) < 0.3
    assert [tuple(s) for s in out[3].spans] == [(3, 9)] and [tuple(s) for s in out[4].spans] == [(3, 9)]
    assert out[5] == out[6] and [tuple(s) for s in out[5].spans] == [(1_500_000, 1_500_006), (1_500_007, 1_500_013)]


def test_copies_of_a_text_prove_nothing():
    draw = random.Random(3)
    texts = [made_up(draw, False).split() for _ in range(201)]
    for _ in range(30):
        # Copies of the last one with a word changed.
        texts.append(list(texts[200]))
        texts[-1][draw.randrange(60)] = made_up(draw, False).split()[0]
    assert not toxicity.toxic_parts(texts, [False] * 200 + [True] * 31)


def test_without_labels_scores_are_low(spark):
    docs = spark.createDataFrame([(1, "grumbo")], "doc_id long, text string")
    model = toxicity.fit(["a", "b"], [False, False])
    assert docs.select(toxicity.toxicity(F.col("text"), model).alias("t")).first().t.score < 0.01
    assert docs.filter("false").select(toxicity.toxicity(F.col("text"), model)).collect() == []


def test_sample_is_bounded_and_whole(spark):
    docs = spark.createDataFrame([(i, "x" * (i + 1)) for i in range(50)] + [(None, "y"), (60, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(50)] + [(60, 1)], "doc_id long, toxic int")
    rows = toxicity.labelled_sample(docs, labels, 10)
    assert sorted(mark for _, mark in rows) == [False] * 10 + [True] * 10 or len(rows) == 19
    assert all((len(text) - 1) % 2 == mark for text, mark in rows)
