"""Question-pair triage and replay-free tokenizing."""

# All inputs below are made up for the tests (log lines, hosts, counts,
# corpus lines); some are deliberately malformed.

from __future__ import annotations

from searchgram.operators import corpus

LINES = [
    (1, "id,q1,q2"),
    (2, '0,"Red bolt?","Blue, or green?"'),
    (3, '1,"Only one"'),
    (4, '2,"Say ""a"",""b"" now","Other"'),
    (5, '"id","q1","q2"'),
    (6, '3,"","Why?"\r'),
    (7, ""),
    (8, '4,"Top 10 café ideas?","It\'s a red-bolt"'),
]


def test_triage(spark):
    df = spark.createDataFrame(LINES, "line_no bigint, line string")
    rows = {r["line_no"]: r for r in corpus.triage_question_pairs(df).collect()}
    assert [rows[i]["status"] for i in range(1, 9)] == [
        "short", "ok", "short", "irregular", "ok", "ok", "short", "ok"]
    assert (rows[2]["id"], rows[2]["question1"], rows[2]["question2"]) == ("0", "Red bolt?", "Blue, or green?")
    assert (rows[5]["id"], rows[5]["question1"], rows[5]["question2"]) == ('"id"', "q1", "q2")
    assert (rows[6]["question1"], rows[6]["question2"]) == ("", "Why?")
    assert rows[4]["id"] is None and rows[4]["question1"] is None


def test_question_phrases_and_ngrams(spark):
    df = spark.createDataFrame(LINES, "line_no bigint, line string")
    phrases = {(r["line_no"], r["slot"]): r["tokens"] for r in corpus.question_phrases(df).collect()}
    assert phrases == {
        (2, 1): ["red", "bolt"], (2, 2): ["blue", "or", "green"],
        (8, 1): ["top", "caf", "ideas"], (8, 2): ["it", "s", "a", "red", "bolt"],
    }
    counts = {r["ngram"]: r["count"] for r in corpus.question_ngram_counts(df).collect()}
    assert counts["red bolt"] == 2
    # sum over phrases of max(L - n + 1, 0) for n = 2, 3: (1+0) + (2+1) + (2+1) + (4+3)
    assert sum(counts.values()) == 14
