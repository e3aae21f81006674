"""Search extraction, tokenizing and log-line parsing on hand-made lines."""

# All inputs below are made up for the tests (log lines, hosts, counts,
# corpus lines); some are deliberately malformed.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from searchgram.operators import extract
from tests.helpers import batch_line, events, live_line

BATCH_CASES = [
    # request field, expected tokens (None: not a search / dropped)
    ("GET result.html?input=Is a low-cost bolt safe?\\x22", ["is", "a", "low", "cost", "bolt", "safe"]),
    ("GET /r?input=red HTTP/1.1", ["red", "http"]),
    ("GET /r?input=red%20bolt%2Cnut", ["red", "bolt", "cnut"]),
    ("GET /r?input=caf\\xC3\\xA9 menu", ["caf", "xc", "xa", "menu"]),
    ("GET /r?input=top 10 gears", ["top", "gears"]),
    ("GET /r?input=a\\x22b c", ["ab", "c"]),
    ("GET /r?input=is x=y true", ["is", "x"]),
    ("GET /r?input=red bolt&page=2", ["red", "bolt", "page"]),
]


def test_batch_tokens_follow_the_batch_rules(spark):
    df = events(spark, [batch_line(r) for r, _ in BATCH_CASES])
    got = [r["tokens"] for r in extract.normalize_search_tokens(df).orderBy("ingest_ts").collect()]
    assert got == [t for _, t in BATCH_CASES]


def test_batch_phrase_edge_cases(spark):
    lines = [
        batch_line("GET /r?input=red+bolt"),          # one token: dropped by the 2-word rule
        batch_line("GET /r?input="),                  # empty value: a phrase, no tokens
        batch_line("GET /r?Input=red bolt"),          # capital I: not a batch search
        '"GET /a.css HTTP/1.1" 200 5 "http://h/r?input=old query"',  # referrer counts
        "\t\r " + batch_line("GET /r?input=tab strip") + " \r\n",      # trimmed line
    ]
    df = events(spark, lines)
    phrases = [r["phrase"] for r in extract.extract_search_phrases(df).orderBy("ingest_ts").collect()]
    assert phrases == ["red+bolt", "", "old query", "tab strip"]
    tokens = extract.normalize_search_tokens(df).orderBy("ingest_ts").collect()
    assert [r["tokens"] for r in tokens] == [["old", "query"], ["tab", "strip"]]
    assert [r["n_tokens"] for r in tokens] == [2, 2]


def test_invalid_utf8_bodies_yield_nothing(spark):
    df = events(spark, [b"\xff\xfe?input=red bolt \x80", batch_line("GET /r?input=red bolt")])
    assert extract.extract_search_phrases(df).count() == 1
    assert extract.extract_search_terms(df).count() == 0


LIVE_CASES = [
    ("GET /r?Input=Bolt HTTP/1.1", "bolt"),
    ("GET /r?Input=Red+Bolt HTTP/1.1", "red+bolt"),
    ("GET /r?Input=a&b=c HTTP/1.1", "a&b"),
    ("GET /r?Input= HTTP/1.1", ""),
]


def test_live_terms(spark):
    lines = [f"1.2.3.4 - - [x] {r}" for r, _ in LIVE_CASES]
    lines += [
        '"GET /a.css HTTP/1.1" 200 5 "http://h/r?Input=Old" "UA"',
        "GET /r?Input=last",                  # value runs to the line end: no row
        "GET /r?input=bolt HTTP/1.1",         # lower-case param: not live
        "GET /r?Input=tab\there",             # a tab ends the value
    ]
    df = events(spark, lines)
    got = [r["term"] for r in extract.extract_search_terms(df).orderBy("ingest_ts").collect()]
    assert got == [t for _, t in LIVE_CASES] + ['old"', "tab"]


def test_url_decoded_phrases(spark):
    lines = [
        batch_line("GET /r?input=red%20bolt%2Cnut HTTP/1.1"),
        batch_line("GET /r?input=a+b&page=2"),
        batch_line("GET /r?input=Is a bolt"),
        batch_line("GET /r?input=caf%C3%A9"),
        batch_line("GET /r?input=bad%zz"),       # bad escape: null phrase, row kept
        batch_line("GET /r?input=half%C3"),      # not UTF-8 after decoding: null
        batch_line("GET /r?input=real%EF%BF%BDchar"),  # an encoded U+FFFD is valid
    ]
    df = events(spark, lines)
    got = [r["phrase"] for r in extract.url_decoded_phrases(df).orderBy("ingest_ts").collect()]
    assert got == ["red bolt,nut", "a b", "Is", "café", None, None, "real�char"]


def test_log_time_stamp(spark):
    df = events(spark, [
        "10.1.2.3 - - [02/Mar/2026:07:45:29 +0800] \"GET / HTTP/1.1\" 200 1",
        "10.1.2.3 - - [-] \"GET / HTTP/1.1\" 200 1",
        "10.1.2.3 - - [02/Mar/2026:07:4",
        b"\xff\xfe",
    ])
    rows = extract.stamp_time(df, "log").orderBy("ingest_ts").collect()
    assert rows[0]["ts"].replace(tzinfo=None) == dt.datetime(2026, 3, 1, 23, 45, 29)
    assert [r["ts"] for r in rows[1:]] == [None, None, None]
    assert rows[3]["line"] is None
    ingest = extract.stamp_time(df, "ingest").orderBy("ingest_ts").collect()
    assert all(r["ts"] == r["ingest_ts"] for r in ingest)


def test_parse_access_log(spark):
    df = events(spark, [
        live_line("/result.html?Input=red+bolt", referrer="http://h/"),
        '198.51.100.7 - - [27/Mar/2026:14:50:08 +0800] "GET result.html?input=Is a saw safe?\\x22" 400 173 "-" "-" "-"',
        '10.0.0.2 - - [01/Mar/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 5',
        "10.0.0.3\t-\t-\t[01/Mar/2026:00:00:00 +0000]",
    ])
    rows = extract.parse_access_log(df).orderBy("ingest_ts").collect()
    first, replay, short, junk = rows
    assert first["ok"] and first["method"] == "GET" and first["protocol"] == "HTTP/1.1"
    assert first["target"] == "/result.html?Input=red+bolt" and first["status"] == 200
    assert first["referrer"] == "http://h/" and first["user_agent"] == "UA" and first["forwarded"] == "-"
    assert replay["protocol"] is None
    assert replay["target"] == "result.html?input=Is a saw safe?\\x22"
    assert replay["client"] == "198.51.100.7" and replay["status"] == 400
    assert short["ok"] and short["referrer"] is None and short["bytes"] == 5
    assert not junk["ok"] and junk["client"] is None and junk["log_ts"] is None


def test_referrer_only_searches(spark):
    df = events(spark, [
        live_line("/r?Input=bolt"),
        live_line("/static/a.js", referrer="http://h/r?Input=bolt"),
        live_line("/static/b.js", referrer="http://h/r?Input=nut"),
    ])
    got = {(r["term"], r["source"]): r["count"]
           for r in extract.referrer_only_searches(df).collect()}
    assert got == {("bolt", "request"): 1, ('bolt"', "referrer"): 1, ('nut"', "referrer"): 1}


def test_plan_has_no_python_evaluation(spark):
    df = events(spark, [batch_line("GET /r?input=red bolt")])
    plan = extract.normalize_search_tokens(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert df.select(F.lit(1)).count() == 1


def test_normalized_phrase_words_are_the_tokens(spark):
    from searchgram.functions import normalized_phrase, tokens_of
    phrases = ["Is a low-cost bolt safe?\\x22", "  red+bolt\t", "caf\\xC3\\xA9 menu", "", "10 20"]
    df = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    rows = df.select(normalized_phrase(F.col("phrase")).alias("n"),
                     tokens_of(F.col("phrase")).alias("t")).collect()
    assert rows[0]["n"] == "is a low cost bolt safe"
    assert rows[1]["n"] == "red+bolt"
    for r in rows:
        assert r["n"].split() == r["t"]


def test_one_word_request_has_empty_target(spark):
    df = events(spark, ['10.0.0.1 - - [01/Mar/2026:00:00:00 +0000] "GET" 400 0 "-" "-" "-"'])
    r = extract.parse_access_log(df).first()
    assert r["ok"] and r["method"] == "GET" and r["target"] == "" and r["protocol"] is None


def test_url_decode_option(spark):
    df = events(spark, [batch_line("GET /r?input=red%20bolt&page=2 HTTP/1.1")])
    assert extract.extract_search_phrases(df).first()["phrase"] == "red%20bolt&page"
    assert extract.extract_search_phrases(df, url_decode=True).first()["phrase"] == "red bolt"
