"""Traffic, quality and collection reports over ``log_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchgram.operators import extract, traffic
from searchgram.session import work_dir
from searchgram.sources import tables


def _events(spark: SparkSession, base: str) -> DataFrame:
    return tables.log_events(spark, base)


def match_metrics(spark: SparkSession, base: str) -> DataFrame:
    """events, searches: all events and those holding a live search."""
    return traffic.match_metrics(_events(spark, base))


def event_counts(spark: SparkSession, base: str, interval="1 minute") -> DataFrame:
    """interval_start, events per arrival interval, zero for idle intervals."""
    return traffic.events_per_interval(_events(spark, base), interval)


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    """agent, day, events, no_time, late_1h, ahead, max_delay_s per agent and ingest day."""
    return traffic.late_event_report(_events(spark, base))


def status_code_daily(spark: SparkSession, base: str) -> DataFrame:
    """day, status, requests per log-time day and HTTP status."""
    return traffic.status_code_daily(_events(spark, base))


def duplicate_event_report(spark: SparkSession, base: str) -> DataFrame:
    """agent, day, rows, events, repeats, max_copies of repeated deliveries."""
    return traffic.duplicate_event_report(_events(spark, base))


def dedupe_log_events(spark: SparkSession, base: str, output: str | None = None,
                      write: bool = True) -> DataFrame:
    """ingest_ts, agent, body, log_ts: one row per distinct event.

    The cleaned table is written as Parquet partitioned by the UTC date of
    ingest_ts (``ingest_day=``) to ``output`` (a new folder below the
    checkpoint root by default) and read back; ``write=False`` returns it
    unwritten.
    """
    clean = traffic.dedupe_log_events(_events(spark, base))
    if not write:
        return clean
    output = output or work_dir(spark, "clean-events")
    (clean.withColumn("ingest_day", F.to_date("ingest_ts")).hint("rebalance", "ingest_day")
     .write.mode("errorifexists").partitionBy("ingest_day").parquet(output))
    return spark.read.parquet(output).select("ingest_ts", "agent", "body", "log_ts")


def agent_traffic_hourly(spark: SparkSession, base: str) -> DataFrame:
    """agent, hour, events, bytes per agent and arrival hour, with silent hours as zeros."""
    return traffic.agent_traffic_hourly(_events(spark, base))


def search_volume_hourly(spark: SparkSession, base: str) -> DataFrame:
    """hour, kind, searches, clients per log-time hour and kind (live or batch)."""
    return traffic.search_volume_hourly(_events(spark, base))


def top_searching_clients(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """rank, client, searches, events, share, first_ts, last_ts of the top clients."""
    return traffic.top_searching_clients(_events(spark, base), n)


def replay_traffic_share(spark: SparkSession, base: str) -> DataFrame:
    """day, events, batch_searches, live_searches, replay_share per ingest day."""
    return traffic.replay_traffic_share(_events(spark, base))


def heavy_client_windows(spark: SparkSession, base: str, share: float = 0.05,
                         minimum: int = 3) -> DataFrame:
    """client, hour, searches, hour_searches of clients dominating an hour's searches."""
    return traffic.heavy_client_windows(_events(spark, base), share, minimum)


def invalid_event_quarantine(spark: SparkSession, base: str,
                             quarantine_output: str | None = None,
                             passed_output: str | None = None) -> DataFrame:
    """ingest_ts, agent, reason, body of events that are empty, not UTF-8 or untimed.

    The quarantined rows are written as Parquet to ``quarantine_output`` (a
    new folder below the checkpoint root by default) and read back; with
    ``passed_output`` the remaining events are written there unchanged.
    """
    passed, quarantined = traffic.split_invalid_events(_events(spark, base))
    quarantine_output = quarantine_output or work_dir(spark, "event-quarantine")
    quarantined.write.mode("errorifexists").parquet(quarantine_output)
    if passed_output:
        passed.write.mode("errorifexists").parquet(passed_output)
    return spark.read.parquet(quarantine_output)


def parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Each event split into the web server's fields, ``ok`` false when it does not parse."""
    return extract.parse_access_log(_events(spark, base))


def crawler_search_share(spark: SparkSession, base: str) -> DataFrame:
    """day, source, batch_searches, searches, share: each day's searches by crawlers, the replay tool and people."""
    return traffic.crawler_search_share(_events(spark, base))
