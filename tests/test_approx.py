"""Approximate reports against exact brute-force answers on the shared tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from searchgram.functions import client_of
from searchgram.operators import extract, trends as trend_ops
from searchgram.plans import model, trends
from searchgram.sources import tables


def test_distinct_clients_within_stated_error(spark, sf001):
    est = {(r["day"], r["term"]): (r["searches"], r["clients_est"])
           for r in trends.approx_distinct_clients_per_term(spark, sf001).collect()}
    terms = extract.extract_search_terms(tables.log_events(spark, sf001), keep=("line",))
    exact = {(r["day"], r["term"]): (r["searches"], r["clients"]) for r in
             terms.groupBy(F.to_date("ingest_ts").alias("day"), "term")
             .agg(F.count(F.lit(1)).alias("searches"),
                  F.countDistinct(client_of(F.col("line"))).alias("clients")).collect()}
    assert est.keys() == exact.keys()
    within5 = 0
    for key, (searches, clients) in exact.items():
        got_searches, got = est[key]
        assert got_searches == searches
        err = abs(got - clients)
        assert err <= 0.15 * clients or (clients <= 100 and err <= 2)
        within5 += err <= 0.05 * clients or (clients <= 100 and err <= 2)
    assert within5 >= 0.95 * len(exact)


def test_phrase_length_quantiles_rank_error(spark, sf001):
    est = model.approx_phrase_length_quantiles(spark, sf001).collect()
    phrases = extract.extract_search_phrases(tables.log_events(spark, sf001))
    per_day = {}
    for r in phrases.select(F.to_date("ingest_ts").alias("day"),
                            F.size(extract.tokens_of(F.col("phrase"))).alias("t"),
                            F.length("phrase").alias("c")).collect():
        per_day.setdefault(r["day"], []).append((r["t"], r["c"]))
    for r in est:
        values = per_day[r["day"]]
        n = len(values)
        for pos, name in ((0, "tokens_est"), (1, "chars_est")):
            ordered = sorted(v[pos] for v in values)
            target = r["q"] * n
            ranks = [i + 1 for i, v in enumerate(ordered) if v == r[name]]
            assert ranks, (r, name)
            assert min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 1)


def test_approx_top_terms_are_exact_top_terms(spark, sf001):
    got = {(r["day"], r["term"]): r["count_est"] for r in trends.approx_top_terms(spark, sf001).collect()}
    exact = {(r["day"], r["term"]): r["count"] for r in trends.top_terms_per_day(spark, sf001).collect()}
    assert got == {k: float(v) for k, v in exact.items()}


def test_top_terms_from_a_small_sketch(spark):
    """Few terms of many are heavy; the sketch tracks far fewer than there are, and errors stay within the stated bound."""
    rows = spark.range(200_000).select(
        F.timestamp_seconds(F.lit(0)).alias("ts"),
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("heavy"), F.floor(F.sqrt(F.pmod(F.xxhash64("id"), F.lit(400)))).cast("string")))
        .otherwise(F.concat(F.lit("rare"), F.col("id"))).alias("term")).repartition(8)
    exact = {r["term"]: r["count"] for r in rows.where("term like 'heavy%'").groupBy("term").count().collect()}
    ordered = sorted(exact.values(), reverse=True)
    found = {r["term"]: r["count_est"] for r in trend_ops.approx_top_terms(rows, 10, tracked=5000).collect()}
    assert len(found) == 10
    for term, count in exact.items():
        assert term in found or count < 1.02 * ordered[9]
    for term, estimate in found.items():
        assert exact[term] >= 0.98 * ordered[9] and abs(estimate - exact[term]) <= 3.5 / 5000 * 200_000
