"""Streams over ingest-ordered files equal the batch results, also across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from searchgram.plans import model as model_plans, trends as trend_plans
from searchgram.sources import tables
from searchgram.streaming import counters, trending


def stage(spark, base, path, files=4):
    """Split log_events into ``files`` ingest-ordered Parquet files, oldest first."""
    (tables.log_events(spark, base).repartitionByRange(files, "ingest_ts")
     .sortWithinPartitions("ingest_ts").write.parquet(path))
    parts = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    for i, name in enumerate(parts):
        os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def staged(spark, sf0001, tmp_path_factory):
    return stage(spark, sf0001, str(tmp_path_factory.mktemp("source") / "events"))


def test_windows_are_ranked_in_parallel_before_the_one_file(spark):
    # Made-up windows: term 7 is counted 7 times, and so on.
    windows = spark.range(60).selectExpr(
        "timestamp_seconds(id % 3 * 7200) as window_start", "timestamp_seconds(id % 3 * 7200 + 21600) as window_end",
        "string(id) as term", "id as count")
    top = trending.leading_terms(windows, 2)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert top.rdd.getNumPartitions() == 1
    assert plan.index("SinglePartition") < plan.index("Window") and "Coalesce" not in plan
    assert sorted(r["count"] for r in top.collect()) == [54, 55, 56, 57, 58, 59]


def test_running_ngram_totals_and_dedupe(spark, sf0001, staged, tmp_dir):
    q = counters.start_ngram_totals(tables.stream_log_events(spark, staged, 1),
                                    os.path.join(tmp_dir, "ck1"), os.path.join(tmp_dir, "totals"))
    q.awaitTermination()
    got = counters.read_ngram_totals(spark, os.path.join(tmp_dir, "totals"))
    assert rows(got) == rows(model_plans.ngram_counts(spark, sf0001))
    q = counters.start_dedupe(tables.stream_log_events(spark, staged, 1),
                              os.path.join(tmp_dir, "ck2"), os.path.join(tmp_dir, "dedupe"))
    q.awaitTermination()
    got = counters.read_dedupe_output(spark, os.path.join(tmp_dir, "dedupe"))
    expected = tables.log_events(spark, sf0001).distinct()
    assert rows(got) == rows(expected)


def test_counters_reported_while_streaming(spark, sf0001, staged, tmp_dir):
    from searchgram.plans import traffic
    q = trending.start_trending(tables.stream_log_events(spark, staged, 1),
                                os.path.join(tmp_dir, "ck"), os.path.join(tmp_dir, "out"))
    q.awaitTermination()
    totals = trending.counter_totals(spark, os.path.join(tmp_dir, "ck"))
    batch = traffic.match_metrics(spark, sf0001).first()
    assert totals == {"events": batch["events"], "searches": batch["searches"]}


def test_counters_come_from_the_terms_and_count_odd_events(spark, tmp_dir):
    from searchgram.plans import traffic
    from tests.helpers import batch_line, events, live_line
    # Made-up lines: a repeated search, one without a term, one without a time,
    # a value that runs to the line end, a batch search, broken bytes, nothing.
    bodies = [live_line("/r?Input=bolt"), live_line("/r?Input=bolt"), live_line("/r?Input="),
              live_line("/r?Input=nut", when="never"), "GET /r?Input=cut", batch_line("GET /r?input=red bolt"),
              b"GET /r?Input=\xff\xfe HTTP/1.1", ""]
    feed, ck, out = (os.path.join(tmp_dir, name) for name in ("log_events.parquet", "ck", "out"))
    odd = events(spark, bodies)
    odd.union(odd.limit(1).withColumn("body", F.lit(None).cast("binary"))).write.parquet(feed)
    trending.start_trending(tables.stream_log_events(spark, feed), ck, out).awaitTermination()
    trending.close_open_windows(spark, ck, out)
    assert trending.counter_totals(spark, ck) == {"events": 9, "searches": 4}
    assert traffic.match_metrics(spark, tmp_dir).first().asDict() == {"events": 9, "searches": 4}
    assert {(r["term"], r["count"]) for r in trending.read_top(spark, out).collect()} == {("bolt", 2), ("", 1)}
    # The search pattern is matched for the terms only, not once more for the counters.
    plan = trending.trending_windows(odd)._jdf.queryExecution().optimizedPlan().toString()
    counted = [line for line in plan.splitlines() if "CollectMetrics" in line]
    assert len(counted) == 2 and not any("Input" in line for line in counted)


def test_provisional_windows_are_replaced_after_resume(spark, sf0001, staged, tmp_dir):
    import shutil
    feed = os.path.join(tmp_dir, "feed")
    os.makedirs(feed)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    ck, out = os.path.join(tmp_dir, "ck"), os.path.join(tmp_dir, "out")

    def run():
        q = trending.start_trending(tables.stream_log_events(spark, feed), ck, out)
        q.awaitTermination()
        trending.close_open_windows(spark, ck, out)

    for name in parts[:2]:
        shutil.copy2(os.path.join(staged, name), feed)
    run()
    for name in parts[2:]:
        shutil.copy2(os.path.join(staged, name), feed)
    run()
    assert rows(trending.read_top(spark, out)) == rows(trend_plans.top_window_terms(spark, sf0001))
    got = trending.read_window_counts(spark, out)
    assert rows(got) == rows(trend_plans.sliding_term_counts(spark, sf0001))


def test_stream_without_live_searches_reports_nothing(spark, tmp_dir):
    from tests.helpers import batch_line, events
    feed = os.path.join(tmp_dir, "feed")
    events(spark, [batch_line("GET /r?input=red bolt")] * 3).write.parquet(feed)
    q = trending.start_trending(tables.stream_log_events(spark, feed), os.path.join(tmp_dir, "ck"),
                                os.path.join(tmp_dir, "out"))
    q.awaitTermination()
    trending.close_open_windows(spark, os.path.join(tmp_dir, "ck"), os.path.join(tmp_dir, "out"))
    assert trending.read_top(spark, os.path.join(tmp_dir, "out")).count() == 0
    assert trending.read_snapshots(spark, os.path.join(tmp_dir, "out")).count() == 0


def test_late_events_are_counted_and_kept(spark, tmp_dir):
    import datetime as dt
    feed = os.path.join(tmp_dir, "feed")
    # Made-up events of three hours; the newest hour arrives first, and each
    # file repeats an event of the one before.
    for i, hour in enumerate((9, 7, 8)):
        stamps = [dt.datetime(2026, 3, 1, hour, m, tzinfo=dt.timezone.utc) for m in range(10)]
        stamps += [dt.datetime(2026, 3, 1, 9, 0, tzinfo=dt.timezone.utc)]
        part = spark.createDataFrame([(t, None, bytearray(f"{t}".encode())) for t in stamps], tables.LOG_EVENTS_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(feed)
    counted, kept = os.path.join(tmp_dir, "counts"), os.path.join(tmp_dir, "kept")
    for _ in range(2):  # the second run finds nothing new
        for start, out in ((counters.start_event_counts, counted), (counters.start_dedupe, kept)):
            start(tables.stream_log_events(spark, feed, 1), f"{out}-ck", out).awaitTermination()
    assert counters.read_event_counts(spark, counted, ended=True).groupBy().sum("events").first()[0] == 33
    # The last minute, 09:09, may still fill up.
    finished = counters.read_event_counts(spark, counted).agg(F.sum("events"), F.max("interval_start")).first()
    assert finished[0] == 32 and finished[1].minute == 8
    assert counters.read_dedupe_output(spark, kept).count() == 30


def test_terms_with_line_separators_read_back(spark, tmp_dir):
    from searchgram.operators.ngrams import split_origin_predict
    ends = "timestamp'2026-03-01 06:00:00'"
    windows = spark.sql(f"SELECT {ends} - INTERVAL 6 HOURS AS window_start, {ends} AS window_end, term, 2L AS count "
                        "FROM VALUES ('a\\u2028b'), ('c\\u0085') AS t(term)")
    trending.WindowRankingWriter(tmp_dir).write(windows, "0")
    assert {r["term"] for r in trending.read_snapshots(spark, tmp_dir).collect()} == {"a\u2028b", "c\u0085"}
    row = split_origin_predict(spark.createDataFrame([("a\u2028b c", 1)], "ngram string, count long")).first()
    assert (row["origin"], row["predict"]) == ("a\u2028b", "c")


def test_snapshot_files_hold_the_lines_in_rank_order(spark, tmp_dir):
    windows = spark.range(3000).select(
        F.timestamp_seconds(F.lit(0)).alias("window_start"), F.timestamp_seconds(F.lit(60)).alias("window_end"),
        F.format_string("term%04d", "id").alias("term"), (F.col("id") % 7 + 1).alias("count"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        trending.WindowRankingWriter(tmp_dir).write(windows.repartition(4), "0")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    folder = os.path.join(tmp_dir, "snapshots", "window_end_ms=60000")
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(files) > 1
    lines = [line for f in files for line in open(os.path.join(folder, f), encoding="utf-8").read().splitlines()]
    ranked = sorted(((-(i % 7 + 1), f"term{i:04d}") for i in range(3000)))
    assert lines == [f"({term},{-count})" for count, term in ranked]


def test_window_counts_are_read_without_ranking_them_again(spark, tmp_dir):
    assert trending.read_window_counts(spark, tmp_dir).count() == 0
    # Made-up terms, some of them empty or written like a snapshot line.
    windows = spark.sql(
        "SELECT timestamp_seconds(0) AS window_start, timestamp_seconds(21600) AS window_end, term, count "
        "FROM VALUES ('', 3L), ('bolt', 3L), ('(a,1)', 2L), ('b,2', 1L), ('bolt', 3L) AS t(term, count)")
    trending.WindowRankingWriter(tmp_dir).write(windows, "0")
    got = trending.read_window_counts(spark, tmp_dir)
    assert rows(got) == rows(windows)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan
