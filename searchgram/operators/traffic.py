"""Traffic reports over collected log events: volumes, clients, delays, repeats.

Every report is a grouped aggregate of row-local expressions, so Spark
merges partial aggregates map-side: a hot client, agent or hour (the replay
host alone sends about a tenth of all rows) is reduced in every task before
the shuffle. Distinct counts are computed as two grouped aggregates rather
than ``count(distinct)``, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from searchgram.functions import (
    client_of, decode_body, is_batch_search, is_live_search,
    log_time_of, may_hold, status_of, strip_controls,
)
from searchgram.operators.common import materialize
from searchgram.operators.extract import ACCESS_LOG_PATTERN
from searchgram.operators.intervals import to_seconds


def with_search_flags(events: DataFrame, live_param: str = "Input",
                      batch_param: str = "input") -> DataFrame:
    """Add ``line``, ``client``, ``live`` and ``batch`` search flags to events."""
    line = decode_body(F.col("body"))
    out = events.withColumn("line", line)
    return (out
            .withColumn("client", client_of(F.col("line")))
            .withColumn("live", is_live_search(F.col("line"), live_param))
            .withColumn("batch", F.coalesce(
                is_batch_search(strip_controls(F.col("line")), batch_param), F.lit(False))))


def match_metrics(events: DataFrame, param: str = "Input") -> DataFrame:
    """events, searches: all rows, and rows holding a live search."""
    live = is_live_search(decode_body(F.col("body")), param)
    return events.agg(F.count(F.lit(1)).alias("events"), F.count_if(live).alias("searches"))


def observe_match_metrics(events: DataFrame, name: str = "match_metrics",
                          param: str = "Input") -> tuple[DataFrame, Observation]:
    """Attach the two counters to a DataFrame without a second pass.

    Returns the observed DataFrame and its ``Observation``; on a batch the
    counters are filled when the DataFrame is first acted on. For a stream,
    use ``observe(name, ...)`` with the same expressions and read the
    metrics from the query progress.
    """
    obs = Observation(name)
    live = is_live_search(decode_body(F.col("body")), param)
    return events.observe(obs, F.count(F.lit(1)).alias("events"),
                          F.count_if(live).alias("searches")), obs


def fill_interval_counts(counts: DataFrame, time_col: str, seconds: int,
                         value_cols: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Add zero rows for the idle intervals between the first and last interval.

    ``counts`` holds one row per (group, interval start). The bounds are two
    scalars; each group gets every interval start in between, generated
    with ``sequence`` and matched to the counts by a join on the keys.
    """
    group_cols = group_cols or []
    counts = materialize(counts)
    bounds = counts.agg(F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))).first()
    if bounds[0] is None:
        return counts
    lo, hi = (F.timestamp_micros(F.lit(b)) for b in bounds)
    step = F.expr(f"make_dt_interval(0, 0, 0, {seconds})")
    if group_cols:
        keys = counts.select(*group_cols).distinct()
    else:
        keys = counts.sparkSession.range(1).select()
    grid = keys.select(*group_cols, F.explode(F.sequence(lo, hi, step)).alias(time_col))
    # Group values may be null (one group of their own): match them null-safely.
    g, c = grid.alias("g"), counts.alias("c")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in group_cols]
    cond.append(F.col(f"g.{time_col}") == F.col(f"c.{time_col}"))
    joined = g.join(c, cond, "left")
    return joined.select(*[F.col(f"g.{k}").alias(k) for k in group_cols],
                         F.col(f"g.{time_col}").alias(time_col),
                         *[F.coalesce(F.col(f"c.{v}"), F.lit(0)).cast("bigint").alias(v)
                           for v in value_cols])


def events_per_interval(events: DataFrame, interval="1 minute", time_col: str = "ingest_ts",
                        fill: bool = True) -> DataFrame:
    """interval_start, events: rows per interval of ``time_col``; idle intervals give 0."""
    seconds = to_seconds(interval)
    counts = (events.groupBy(F.window(time_col, f"{seconds} seconds").start.alias("interval_start"))
              .agg(F.count(F.lit(1)).alias("events")))
    return fill_interval_counts(counts, "interval_start", seconds, ["events"]) if fill else counts


def late_event_report(events: DataFrame) -> DataFrame:
    """agent, day, events, no_time, late_1h, ahead, max_delay_s per agent and ingest day."""
    log_ts = log_time_of(decode_body(F.col("body")))
    delay_us = F.unix_micros(F.col("ingest_ts")) - F.unix_micros(log_ts)
    base = events.select("agent", F.to_date("ingest_ts").alias("day"), delay_us.alias("delay_us"))
    hour_us = 3600 * 1_000_000
    return base.groupBy("agent", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_us").isNull()).alias("no_time"),
        F.count_if(F.col("delay_us") > hour_us).alias("late_1h"),
        F.count_if(F.col("delay_us") < 0).alias("ahead"),
        F.floor(F.max("delay_us") / F.lit(1_000_000.0)).cast("bigint").alias("max_delay_s"))


def status_code_daily(events: DataFrame) -> DataFrame:
    """day, status, requests per log-time day and HTTP status, nulls as values."""
    line = decode_body(F.col("body"))
    return (events.select(F.to_date(log_time_of(line)).alias("day"), status_of(line).alias("status"))
            .groupBy("day", "status").agg(F.count(F.lit(1)).alias("requests")))


def event_identity(events: DataFrame) -> DataFrame:
    """Add ``body_digest``: SHA-256 of the body, a compact stand-in for the body
    in grouping keys so shuffles carry 32 bytes instead of whole log lines."""
    return events.withColumn("body_digest", F.unhex(F.sha2(F.col("body"), 256)))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """agent, day, rows, events, repeats, max_copies per agent and ingest day."""
    copies = (event_identity(events)
              .groupBy("agent", "ingest_ts", "body_digest")
              .agg(F.count(F.lit(1)).alias("copies")))
    return (copies.groupBy("agent", F.to_date("ingest_ts").alias("day"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("events"),
                 F.max("copies").alias("max_copies"))
            .select("agent", "day", "rows", "events",
                    (F.col("rows") - F.col("events")).alias("repeats"), "max_copies"))


def dedupe_log_events(events: DataFrame) -> DataFrame:
    """ingest_ts, agent, body, log_ts: one row per distinct event, with its log time."""
    distinct = events.select("ingest_ts", "agent", "body").dropDuplicates(["ingest_ts", "agent", "body"])
    return distinct.withColumn("log_ts", log_time_of(decode_body(F.col("body"))))


def agent_traffic_hourly(events: DataFrame) -> DataFrame:
    """agent, hour, events, bytes per agent and arrival hour, zero rows for silent hours."""
    counts = (events.groupBy("agent", F.date_trunc("hour", "ingest_ts").alias("hour"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.sum(F.octet_length("body")).alias("bytes")))
    return fill_interval_counts(counts, "hour", 3600, ["events", "bytes"], ["agent"]) \
        .select("agent", "hour", "events", "bytes")


def search_volume_hourly(events: DataFrame) -> DataFrame:
    """hour, kind, searches, clients per log-time hour and search kind."""
    flagged = with_search_flags(events)
    hour = F.date_trunc("hour", log_time_of(F.col("line")))
    kinds = F.filter(F.array(F.when(F.col("live"), F.lit("live")),
                             F.when(F.col("batch"), F.lit("batch"))), lambda k: k.isNotNull())
    rows = (flagged.where(F.col("live") | F.col("batch"))
            .select(hour.alias("hour"), "client", F.explode(kinds).alias("kind"))
            .where(F.col("hour").isNotNull()))
    per_client = rows.groupBy("hour", "kind", "client").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("hour", "kind").agg(
        F.sum("n").alias("searches"), F.count("client").alias("clients"))


def top_searching_clients(events: DataFrame, n: int = 20) -> DataFrame:
    """rank, client, searches, events, share, first_ts, last_ts of the top n clients.

    One aggregate per client (lines without a client as their own group) is
    saved once; the share's denominator (all search lines of the table) is
    summed from it and the top n come from a distributed ordered limit.
    """
    flagged = with_search_flags(events)
    per_group = materialize(flagged.groupBy("client").agg(
        F.count_if(F.col("live") | F.col("batch")).alias("searches"),
        F.count(F.lit(1)).alias("events"),
        F.min("ingest_ts").alias("first_ts"), F.max("ingest_ts").alias("last_ts")))
    total = per_group.agg(F.sum("searches")).first()[0]
    top = (per_group.where(F.col("client").isNotNull())
           .orderBy(F.col("searches").desc(), F.col("client").asc())
           .limit(n))
    # At most n rows reach this window, so one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("searches").desc(), F.col("client").asc())).cast("int"))
    share = (F.col("searches") / F.lit(total)) if total else F.lit(None).cast("double")
    return ranked.select("rank", "client", "searches", "events", share.alias("share"),
                         "first_ts", "last_ts")


def replay_traffic_share(events: DataFrame) -> DataFrame:
    """day, events, batch_searches, live_searches, replay_share per ingest day."""
    flagged = with_search_flags(events)
    out = flagged.groupBy(F.to_date("ingest_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("batch")).alias("batch_searches"),
        F.count_if(F.col("live")).alias("live_searches"))
    both = F.col("batch_searches") + F.col("live_searches")
    return out.withColumn("replay_share",
                          F.when(both > 0, F.col("batch_searches") / both))


def crawler_search_share(events: DataFrame) -> DataFrame:
    """day, source, batch_searches, searches, share per ingest day and source.

    Sources are ``crawler`` (the user agent names a bot, crawler or spider),
    ``replay`` (other batch searches) and ``human``. A day with searches has a
    row for each of them.
    """
    line = F.col("line")
    agent = F.lower(F.regexp_extract(line, ACCESS_LOG_PATTERN, 8))
    searches = (events.where(may_hold(F.col("body"), "input") | may_hold(F.col("body"), "Input"))
                .select(F.to_date("ingest_ts").alias("day"), decode_body(F.col("body")).alias("line"))
                .select("day", "line", is_batch_search(line).alias("batch")).where(F.col("batch") | is_live_search(line))
                .select("day", "batch", F.when(agent.rlike("bot|crawler|spider"), "crawler").when(F.col("batch"), "replay")
                        .otherwise("human").alias("source")))
    sources = ("crawler", "replay", "human")
    days = searches.groupBy("day").agg(F.count(F.lit(1)).alias("all"), *[
        F.struct(F.lit(s).alias("source"), F.count_if((F.col("source") == s) & F.col("batch")).alias("batch_searches"),
                 F.count_if(F.col("source") == s).alias("searches")).alias(s) for s in sources])
    return (days.select("day", "all", F.inline(F.array(*sources)))
            .select("day", "source", "batch_searches", "searches", (F.col("searches") / F.col("all")).alias("share")))


def heavy_client_windows(events: DataFrame, share: float = 0.05, minimum: int = 3) -> DataFrame:
    """client, hour, searches, hour_searches where one client sends more than
    ``share`` of an hour's searches and at least ``minimum`` of them."""
    flagged = with_search_flags(events).where(F.col("live") | F.col("batch"))
    # One aggregate per (client, hour), lines without a client included as
    # their own group; the hour totals are summed from it, so the log is
    # scanned and shuffled once.
    per_group = (flagged.groupBy("client", F.date_trunc("hour", "ingest_ts").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("searches")))
    per_hour = per_group.groupBy("hour").agg(F.sum("searches").alias("hour_searches"))
    # One row per hour: a small side that adaptive execution broadcasts
    # once its measured size is known.
    joined = per_group.where(F.col("client").isNotNull()).join(per_hour, "hour")
    return (joined.where((F.col("searches") > F.lit(share) * F.col("hour_searches"))
                         & (F.col("searches") >= minimum))
            .select("client", "hour", "searches", F.col("hour_searches").cast("bigint")))


def quarantine_reason(body, line=None):
    """``empty``, ``not_utf8``, ``no_time`` or null, checked in that order."""
    line = decode_body(body) if line is None else line
    return (F.when(F.octet_length(body) == 0, F.lit("empty"))
            .when(line.isNull(), F.lit("not_utf8"))
            .when(log_time_of(line).isNull(), F.lit("no_time")))


def split_invalid_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, quarantined): events unchanged, and failing ones with ``reason``."""
    tagged = events.withColumn("reason", quarantine_reason(F.col("body")))
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "ingest_ts", "agent", "reason", "body")
    return passed, quarantined


def approx_distinct_clients_per_term(terms: DataFrame, rsd: float = 0.02) -> DataFrame:
    """day, term, searches, clients_est: HyperLogLog++ distinct clients per term and day.

    Each group keeps a fixed-size sketch (about 3 KB at rsd 0.02), merged
    map-side like any partial aggregate; small counts are near exact.
    """
    return (terms.groupBy(F.to_date("ingest_ts").alias("day"), "term")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.approx_count_distinct("client", rsd).cast("double").alias("clients_est")))
