"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from searchgram.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best(docs, items, top=50):
    """(item_id, rank, doc_id, score) by scoring all pairs."""
    def terms(text):
        return TERM.findall((text or "").translate(LOWER))

    held = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    known = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, own in asked.items():
        scores = []
        for doc, counts in held:
            length = 50 + 50 * counts.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * known[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * length)) for t in own & counts.keys())
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("leaf, trie, questions", [(1, 50, 10**6), (4, 1000, 200), (7, 301, 10**6)])
def test_small_subtrees_and_ties(spark, monkeypatch, leaf, trie, questions):
    """Few words, many copies and skewed terms: subtrees are deep, scores tie, and some documents hold everything."""
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "TRIE", trie)
    monkeypatch.setattr(ranked_search, "QUESTIONS", questions)
    draw = random.Random(leaf)
    words = [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(draw.choices(words, [1 / (k + 1) for k in range(30)], k=draw.randrange(12)))) for i in range(400)]
    docs += [(1000 + i, "w0 w1 w2 W3") for i in range(200)] + [(2000, " ".join(words * 50)), (None, "w1"), (2001, None)]
    items = [(i, " ".join(draw.sample(words, 6))) for i in range(40)] + [(None, "w29")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(2),
                                 spark.createDataFrame(items, "item_id long, text string"), 20)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == best(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, score long, rank string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs, items).collect() == []
    assert ranked_search.search(items.withColumnRenamed("item_id", "doc_id"), items.filter("false")).collect() == []
