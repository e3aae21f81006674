"""N-gram counting and the autocomplete model on a small phrase set."""

# All inputs below are made up for the tests (log lines, hosts, counts,
# corpus lines); some are deliberately malformed.

from __future__ import annotations

import os

import pytest

from searchgram.operators import extract, ngrams
from tests.helpers import batch_line, events

PHRASES = (["how to cook rice"] * 3 + ["how to cook pasta"] * 2 + ["how to run"] * 2
           + ["how to swim"] * 2 + ["how are you", "hello"])


@pytest.fixture(scope="module")
def phrase_events(spark):
    return events(spark, [batch_line(f"GET /r?input={p}") for p in PHRASES])


@pytest.fixture(scope="module")
def counts(phrase_events):
    toks = extract.normalize_search_tokens(phrase_events)
    return ngrams.count_ngrams(ngrams.search_ngrams(toks, 3, keep=()))


def test_ngram_counts(counts):
    got = {r["ngram"]: r["count"] for r in counts.collect()}
    assert len(got) == 14
    assert got["how to"] == 9
    assert got["to cook"] == got["how to cook"] == 5
    assert got["cook rice"] == got["to cook rice"] == 3
    assert got["how are you"] == 1
    assert "hello" not in got


def test_ngram_occurrences_count_per_length(spark):
    df = events(spark, [batch_line("GET /r?input=a b c d e"), batch_line("GET /r?input=x x x")])
    occ = ngrams.search_ngrams(extract.normalize_search_tokens(df), 3).collect()
    by_n = {}
    for r in occ:
        by_n[r["n"]] = by_n.get(r["n"], 0) + 1
    # L tokens give max(L - n + 1, 0) n-grams for each n: 5 -> 4 + 3, 3 -> 2 + 1
    assert by_n == {2: 6, 3: 4}
    assert sorted((r["ngram"], r["pos"]) for r in occ if r["ngram"] == "x x") == [("x x", 1), ("x x", 2)]


def test_max_n_is_validated(spark, phrase_events):
    toks = extract.normalize_search_tokens(phrase_events)
    with pytest.raises(ValueError):
        ngrams.search_ngrams(toks, 1)
    four = ngrams.count_ngrams(ngrams.search_ngrams(toks, 4, keep=()))
    assert four.where("ngram = 'how to cook rice'").first()["count"] == 3


def test_model_threshold_two_k_two(counts):
    model = ngrams.build_model(counts, threshold=2, k=2)
    got = sorted((r["origin"], r["rank"], r["predict"], r["count"]) for r in model.collect())
    assert got == [
        ("cook", 1, "rice", 3), ("cook", 2, "pasta", 2),
        ("how", 1, "to", 9),
        ("how to", 1, "cook", 5), ("how to", 2, "run", 2),
        ("to", 1, "cook", 5), ("to", 2, "run", 2),
        ("to cook", 1, "rice", 3), ("to cook", 2, "pasta", 2),
    ]


def test_threshold_is_applied_to_final_counts(spark):
    # The same bigram in two separate inputs: 6 + 6 reaches 10 only together.
    df = events(spark, [batch_line("GET /r?input=red bolt")] * 12).repartition(2)
    model = ngrams.build_model(ngrams.count_ngrams(
        ngrams.search_ngrams(extract.normalize_search_tokens(df), 3, keep=())), 10, 5)
    assert [(r["origin"], r["predict"], r["count"]) for r in model.collect()] == [("red", "bolt", 12)]


def test_threshold_sweep_and_probabilities(counts):
    sweep = {r["threshold"]: r for r in ngrams.threshold_sweep(counts, (1, 2, 5, 10), k=2).collect()}
    assert sweep[2]["candidates"] == 11 and sweep[2]["origins"] == 5
    assert sweep[2]["model_rows"] == 9 and sweep[2]["full_origins"] == 4
    assert sweep[10]["candidates"] == 0 and sweep[10]["model_rows"] == 0
    probs = {(r["origin"], r["predict"]): r["probability"]
             for r in ngrams.next_word_probabilities(counts, 2).collect()}
    assert probs[("how", "to")] == pytest.approx(0.9)
    assert probs[("to", "cook")] == pytest.approx(5 / 9)


def test_order_summary_keeps_empty_orders(counts):
    rows = {r["n"]: r for r in ngrams.ngram_order_summary(counts, 4, 5).collect()}
    assert rows[2]["distinct_ngrams"] == 8 and rows[2]["occurrences"] == 25
    assert rows[2]["frequent"] == 2 and rows[2]["max_count"] == 9
    assert rows[4]["distinct_ngrams"] == 0 and rows[4]["max_count"] is None


def test_global_numbering_spans_partitions(spark):
    from pyspark.sql import functions as F
    from searchgram.operators.common import global_position, group_position
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), (F.col("id") * 37 % 1000).alias("v"))
    pos = global_position(df, [F.col("v").desc()], "pos").collect()
    assert sorted(r["pos"] for r in pos) == list(range(1, 1001))
    assert all(r["pos"] == 1000 - r["v"] for r in pos)
    ranked = group_position(df.repartition(5), ["g"], [F.col("v").asc()], "rank").collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append((r["v"], r["rank"]))
    for rows in by_group.values():
        rows.sort()
        assert [rk for _, rk in rows] == list(range(1, len(rows) + 1))


def test_model_through_stored_counts_equals_one_plan(spark, sf0001, tmp_dir):
    from searchgram.plans import model as plans
    direct = plans.autocomplete_build(spark, sf0001)
    stored = plans.autocomplete_build(spark, sf0001, counts_output=os.path.join(tmp_dir, "c"),
                                      model_output=os.path.join(tmp_dir, "m"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))
    lines = spark.read.text(os.path.join(tmp_dir, "m")).count()
    assert lines == direct.count()
