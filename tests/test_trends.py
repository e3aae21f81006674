"""Interval and sliding-window term counts on a burst pattern."""

# All inputs below are made up for the tests (log lines, hosts, counts,
# corpus lines); some are deliberately malformed.

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from searchgram.operators import trends
from searchgram.operators.trends import live_terms
from tests.helpers import events

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def burst_events(spark):
    """Four bursts at 3, 6, 9 and 12 s: test1 once, test2 twice, test3 four times."""
    bodies, times = [], []
    for second in (3, 6, 9, 12):
        for term, copies in (("test1", 1), ("test2", 2), ("test3", 4)):
            for _ in range(copies):
                when = (EPOCH + dt.timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S +0000")
                bodies.append(f'10.0.0.1 - - [{when}] "GET /r?Input={term} HTTP/1.1" 200 1 "-" "-" "-"')
                times.append(second)
    return events(spark, bodies, start=EPOCH, step_seconds=0)


@pytest.fixture(scope="module")
def windows(spark):
    return trends.sliding_term_counts(live_terms(burst_events(spark)), "5 seconds", 2, 1)


def _by_window(df):
    out = {}
    for r in df.collect():
        start = int((r["window_start"].replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()) \
            if r["window_start"].tzinfo is None else int((r["window_start"] - EPOCH).total_seconds())
        out.setdefault(start, {})[r["term"]] = r["count"]
    return out


def test_sliding_windows_match_the_burst_table(windows):
    assert _by_window(windows) == {
        -5: {"test3": 4, "test2": 2, "test1": 1},
        0: {"test3": 12, "test2": 6, "test1": 3},
        5: {"test3": 12, "test2": 6, "test1": 3},
        10: {"test3": 4, "test2": 2, "test1": 1},
    }


def test_top_two_per_window(windows):
    top = trends.top_window_terms(windows, 2).collect()
    per_end = {}
    for r in sorted(top, key=lambda r: (r["window_end"], r["rank"])):
        per_end.setdefault(r["window_end"], []).append(r["term"])
    assert len(per_end) == 4
    assert all(v == ["test3", "test2"] for v in per_end.values())


def test_tumbling_interval_counts(spark):
    counts = trends.term_counts_per_interval(live_terms(burst_events(spark)), "5 seconds")
    got = {(r["interval_start"].timestamp(), r["term"]): r["count"] for r in counts.collect()}
    assert got[(0.0, "test3")] == 4 and got[(5.0, "test3")] == 8 and got[(10.0, "test1")] == 1


def test_expired_terms_stay_at_zero(spark, windows):
    until = EPOCH + dt.timedelta(seconds=25)
    zeros = trends.expired_term_zeros(windows, "5 seconds", 2, 1, until)
    rows = zeros.where(F.col("count") == 0).collect()
    assert sorted((r["window_end"].timestamp(), r["term"]) for r in rows) == [
        (25.0, "test1"), (25.0, "test2"), (25.0, "test3")]
    assert zeros.count() == 15


def test_zeros_fill_gaps_without_being_shuffled(spark):
    # Windows of 10 s every 5 s; "a" pauses, "b" comes twice at its first end, one term is null.
    windows = spark.sql(
        "SELECT timestamp_seconds(end - 10) AS window_start, timestamp_seconds(end) AS window_end, term, count "
        "FROM VALUES (5, 'a', 2L), (20, 'a', 1L), (30, 'a', 9L), (10, 'b', 3L), (10, 'b', 3L), (15, NULL, 4L), "
        "(40, 'late', 1L), (NULL, 'never', 1L) AS t(end, term, count)")
    zeros = trends.expired_term_zeros(windows, "5 seconds", 2, 1, EPOCH + dt.timedelta(seconds=27))
    got = sorted((r["term"] or "", r["window_end"].timestamp(), r["count"]) for r in zeros.collect())
    assert got == [("", 15.0, 0), ("", 20.0, 0), ("", 25.0, 0),
                   ("a", 5.0, 2), ("a", 10.0, 0), ("a", 15.0, 0), ("a", 20.0, 1), ("a", 25.0, 0),
                   ("b", 10.0, 3), ("b", 10.0, 3), ("b", 15.0, 0), ("b", 20.0, 0), ("b", 25.0, 0)]
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 10 for r in zeros.collect())
    plan = zeros._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("Generate") < plan.index("Window [")
    assert trends.expired_term_zeros(windows.limit(0), "5 seconds", 2, 1).count() == 0


def test_rising_terms(windows):
    rising = trends.rising_terms(windows, "5 seconds", 2, 1, n=1).collect()
    by_end = {r["window_end"].timestamp(): (r["term"], r["rise"]) for r in rising}
    assert by_end[5.0] == ("test3", 4)
    assert by_end[10.0] == ("test3", 8)
    assert by_end[15.0] == ("test1", 0)


def test_windows_end_on_slide_multiples_when_length_is_not_one(spark):
    df = live_terms(burst_events(spark))
    w = trends.sliding_term_counts(df, "1 second", 5, 2)
    ends = {r["window_end"].timestamp() for r in w.collect()}
    assert all(e % 2 == 0 for e in ends)
    starts_ok = all((r["window_end"] - r["window_start"]).total_seconds() == 5 for r in w.collect())
    assert starts_ok


def test_ranking_does_not_depend_on_partitions(spark, windows):
    order = Window.partitionBy("window_end").orderBy(F.col("count").desc(), "term")
    expected = windows.withColumn("rank", F.row_number().over(order)).collect()
    ranked = trends.rank_window_terms(windows.repartition(3)).collect()
    assert sorted(map(tuple, ranked)) == sorted(map(tuple, expected))
    assert {r["rank"] for r in ranked} == {1, 2, 3}


def test_terms_are_counted_before_they_spread_over_windows(spark):
    counts = trends.sliding_term_counts(live_terms(burst_events(spark)), "1 second", 5, 2)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Expand"):]
