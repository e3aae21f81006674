"""Traffic reports on small inputs with repeats, nulls and junk."""

# All inputs below are made up for the tests (log lines, hosts, counts,
# corpus lines); some are deliberately malformed.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from searchgram.operators import traffic
from searchgram.sources.tables import LOG_EVENTS_SCHEMA
from tests.helpers import T0, batch_line, live_line


def _rows(spark, specs):
    """specs: (seconds after T0, agent, body)."""
    rows = [(T0 + dt.timedelta(seconds=s), a, bytearray(b if isinstance(b, bytes) else b.encode()))
            for s, a, b in specs]
    return spark.createDataFrame(rows, LOG_EVENTS_SCHEMA)


def test_duplicates_and_dedupe(spark):
    line = live_line("/r?Input=bolt")
    df = _rows(spark, [(0, "edge-01", line), (0, "edge-01", line), (0, "edge-01", line),
                       (0, None, line), (0, None, line), (1, "edge-01", line)])
    rep = {(r["agent"], r["day"]): r for r in traffic.duplicate_event_report(df).collect()}
    a = rep[("edge-01", dt.date(2026, 3, 1))]
    assert (a["rows"], a["events"], a["repeats"], a["max_copies"]) == (4, 2, 2, 3)
    n = rep[(None, dt.date(2026, 3, 1))]
    assert (n["rows"], n["events"], n["repeats"], n["max_copies"]) == (2, 1, 1, 2)
    clean = traffic.dedupe_log_events(df)
    assert clean.count() == 3
    assert traffic.dedupe_log_events(clean.drop("log_ts")).count() == 3


def test_quarantine_reasons(spark):
    df = _rows(spark, [(0, "e", b""), (1, "e", b"\xff\xfe"), (2, "e", "no time here"),
                       (3, "e", live_line("/"))])
    passed, quarantined = traffic.split_invalid_events(df)
    assert [r["reason"] for r in quarantined.orderBy("ingest_ts").collect()] == \
        ["empty", "not_utf8", "no_time"]
    assert passed.count() == 1
    assert passed.first()["body"] == bytearray(live_line("/").encode())


def test_match_metrics_counts_every_row(spark):
    df = _rows(spark, [(0, "e", live_line("/r?Input=a")), (0, "e", live_line("/r?Input=a")),
                       (1, "e", b"\xff"), (2, None, ""), (3, "e", batch_line("GET /r?input=a b"))])
    row = traffic.match_metrics(df).first()
    assert (row["events"], row["searches"]) == (5, 2)
    observed, obs = traffic.observe_match_metrics(df)
    observed.count()
    assert obs.get == {"events": 5, "searches": 2}


def test_agent_hours_fill_silent_hours(spark):
    df = _rows(spark, [(0, "a", "x"), (7200, "a", "yy"), (3600, None, "zzz")])
    rows = {(r["agent"], r["hour"].hour): (r["events"], r["bytes"])
            for r in traffic.agent_traffic_hourly(df).collect()}
    assert rows == {("a", 0): (1, 1), ("a", 1): (0, 0), ("a", 2): (1, 2),
                    (None, 0): (0, 0), (None, 1): (1, 3), (None, 2): (0, 0)}


def test_event_counts_fill_idle_minutes(spark):
    df = _rows(spark, [(0, "a", "x"), (1, "a", "x"), (185, "a", "x")])
    got = [(r["interval_start"].minute, r["events"])
           for r in traffic.events_per_interval(df, "1 minute").orderBy("interval_start").collect()]
    assert got == [(0, 2), (1, 0), (2, 0), (3, 1)]


def test_late_event_report(spark):
    late = live_line("/", when="01/Mar/2026:06:00:00 +0800")      # 22:00 the day before
    ahead = live_line("/", when="01/Mar/2026:08:05:00 +0800")     # 5 minutes ahead of T0
    df = _rows(spark, [(0, "e", late), (0, "e", ahead), (0, "e", "junk")])
    r = traffic.late_event_report(df).first()
    assert (r["events"], r["no_time"], r["late_1h"], r["ahead"]) == (3, 1, 1, 1)
    assert r["max_delay_s"] == 7200


def test_top_clients_and_heavy_hours(spark):
    specs = [(i, "e", batch_line("GET /r?input=a b", client="198.51.100.7")) for i in range(6)]
    specs += [(10, "e", live_line("/r?Input=x", client="10.0.0.1")),
              (11, "e", live_line("/static.css", client="10.0.0.1")),
              (12, "e", "nospace")]
    df = _rows(spark, specs)
    top = traffic.top_searching_clients(df, 5).orderBy("rank").collect()
    assert [(r["client"], r["searches"], r["events"]) for r in top] == [
        ("198.51.100.7", 6, 6), ("10.0.0.1", 1, 2)]
    assert top[0]["share"] == 6 / 7
    heavy = traffic.heavy_client_windows(df, 0.5, 3).collect()
    assert [(r["client"], r["searches"], r["hour_searches"]) for r in heavy] == [("198.51.100.7", 6, 7)]


def test_search_volume_counts_both_kinds(spark):
    both = live_line("/r?Input=x", client="10.0.0.9") + " ?input=y z"
    df = _rows(spark, [(0, "e", both), (1, "e", live_line("/r?Input=x", client="10.0.0.8"))])
    rows = {r["kind"]: (r["searches"], r["clients"]) for r in traffic.search_volume_hourly(df).collect()}
    assert rows == {"live": (2, 2), "batch": (1, 1)}


def test_status_codes(spark):
    df = _rows(spark, [(0, "e", live_line("/")), (1, "e", batch_line("GET /r?input=a")),
                       (2, "e", b"\xff")])
    got = sorted(((r["day"], r["status"], r["requests"])
                  for r in traffic.status_code_daily(df).collect()), key=repr)
    assert (dt.date(2026, 3, 1), 200, 1) in got and (None, None, 1) in got
    assert (dt.date(2017, 6, 7), 400, 1) in got


def test_approx_distinct_clients_small_counts_exact(spark):
    terms = spark.range(0, 300).select(
        F.lit(T0).alias("ingest_ts"), F.lit("bolt").alias("term"),
        (F.col("id") % 97).cast("string").alias("client"))
    r = traffic.approx_distinct_clients_per_term(terms).first()
    assert r["searches"] == 300 and abs(r["clients_est"] - 97) <= 2
