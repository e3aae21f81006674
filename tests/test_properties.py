"""Properties of the n-gram generator and the counts."""

# All inputs below are made up for the tests.

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchgram.operators import extract, ngrams
from tests.helpers import batch_line, events

WORDS = st.sampled_from(["a", "b", "c", "red", "bolt", "x+y"])


def brute_force(tokens, max_n):
    out = []
    for n in range(2, max_n + 1):
        for i in range(len(tokens) - n + 1):
            out.append((" ".join(tokens[i:i + n]), n, i + 1))
    return sorted(out)


@settings(max_examples=25, deadline=None)
@given(lists=st.lists(st.lists(WORDS, max_size=12), min_size=1, max_size=6),
       max_n=st.integers(min_value=2, max_value=5))
def test_ngram_runs_match_brute_force(spark, lists, max_n):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lists)], "id int, tokens array<string>")
    got = {}
    for r in ngrams.search_ngrams(df, max_n, keep=("id",)).collect():
        got.setdefault(r["id"], []).append((r["ngram"], r["n"], r["pos"]))
    for i, tokens in enumerate(lists):
        assert sorted(got.get(i, [])) == brute_force(tokens, max_n)


def test_counts_do_not_depend_on_partitioning(spark):
    phrases = ["how to cook rice", "how to run", "red bolt nut", "a b c d e f", "x y"] * 7
    df = events(spark, [batch_line(f"GET /r?input={p}") for p in phrases])
    results = []
    for parts in (1, 3, 7):
        toks = extract.normalize_search_tokens(df.repartition(parts))
        counts = ngrams.count_ngrams(ngrams.search_ngrams(toks, 3, keep=()))
        results.append(sorted(map(tuple, counts.collect())))
    assert results[0] == results[1] == results[2]
    total = sum(c for _, c in results[0])
    lengths = [len(p.split()) for p in phrases]
    assert total == sum(max(L - 1, 0) + max(L - 2, 0) for L in lengths)


def test_ngram_plan_is_code_generated_without_python(spark):
    df = events(spark, [batch_line("GET /r?input=red bolt nut")])
    occ = ngrams.search_ngrams(extract.normalize_search_tokens(df), 3)
    plan = occ._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEval" not in plan
    assert "*(" in plan and "Generate" in plan
    assert occ.select(F.count("*")).first()[0] == 3
