"""Trending-search reports over ``log_events``: live terms by interval and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchgram.functions import client_of
from searchgram.operators import extract, traffic, trends
from searchgram.operators.trends import live_terms
from searchgram.sources import tables

INTERVAL = "1 hour"
N_WINDOW = 6
N_SLIDE = 2


def _terms(spark: SparkSession, base: str, clock: str = "log") -> DataFrame:
    return live_terms(tables.log_events(spark, base), clock)


def extract_search_terms(spark: SparkSession, base: str, param: str = "Input") -> DataFrame:
    """ingest_ts, agent, term of every live search line."""
    return extract.extract_search_terms(tables.log_events(spark, base), param)


def log_time_stamp(spark: SparkSession, base: str, clock: str = "log") -> DataFrame:
    """ingest_ts, agent, line, ts: each event with the time used for windows."""
    return extract.stamp_time(tables.log_events(spark, base), clock)


def referrer_only_searches(spark: SparkSession, base: str) -> DataFrame:
    """term, source, count: live terms split by request or referrer origin."""
    return extract.referrer_only_searches(tables.log_events(spark, base))


def term_counts_per_interval(spark: SparkSession, base: str, interval=INTERVAL) -> DataFrame:
    """interval_start, interval_end, term, count per tumbling log-time interval."""
    return trends.term_counts_per_interval(_terms(spark, base), interval)


def sliding_term_counts(spark: SparkSession, base: str, interval=INTERVAL,
                        n_window: int = N_WINDOW, n_slide: int = N_SLIDE) -> DataFrame:
    """window_start, window_end, term, count per sliding log-time window.

    A batch sees the whole table, so no row is late and every row counts.
    """
    return trends.sliding_term_counts(_terms(spark, base), interval, n_window, n_slide)


def ingest_time_windows(spark: SparkSession, base: str, interval=INTERVAL,
                        n_window: int = N_WINDOW, n_slide: int = N_SLIDE) -> DataFrame:
    """window_start, window_end, term, count over windows of arrival time."""
    return trends.sliding_term_counts(_terms(spark, base, clock="ingest"), interval, n_window, n_slide)


def ranked_window_terms(spark: SparkSession, base: str) -> DataFrame:
    """window_start, window_end, term, count, rank: the full ranking of each window."""
    return trends.rank_window_terms(sliding_term_counts(spark, base)) \
        .select("window_start", "window_end", "term", "count", "rank")


def top_window_terms(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """window_start, window_end, rank, term, count for the n leading terms per window."""
    return trends.top_window_terms(sliding_term_counts(spark, base), n)


def expired_term_zeros(spark: SparkSession, base: str, until=None) -> DataFrame:
    """window_start, window_end, term, count with zeros for terms that left the window."""
    return trends.expired_term_zeros(sliding_term_counts(spark, base), INTERVAL, N_WINDOW,
                                     N_SLIDE, until)


def rising_terms(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """window_end, rank, term, current, previous, rise: terms rising most per window."""
    return trends.rising_terms(sliding_term_counts(spark, base), INTERVAL, N_WINDOW, N_SLIDE, n)


def top_terms_per_day(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """day, rank, term, count: the n most searched live terms of each log-time day."""
    return trends.top_terms_per_day(_terms(spark, base), n)


def term_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """term, first_ts, last_ts, days, count of each live term by log time."""
    return trends.term_first_seen(_terms(spark, base))


def approx_top_terms(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """day, term, count_est: the heaviest live terms of each log-time day, from a sketch of bounded size."""
    return trends.approx_top_terms(_terms(spark, base), n)


def approx_distinct_clients_per_term(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """day, term, searches, clients_est: HyperLogLog++ distinct clients per ingest day."""
    events = tables.log_events(spark, base)
    terms = extract.extract_search_terms(events, keep=("line",)) \
        .withColumn("client", client_of(F.col("line")))
    return traffic.approx_distinct_clients_per_term(terms, rsd)
