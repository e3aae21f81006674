"""Live search terms over time: interval counts, sliding windows and rankings.

Windows follow log time by default. A window of length ``L`` moving by ``S``
ends on multiples of ``S`` since the Unix epoch and covers ``[end - L, end)``.
The same window expression serves batch tables and watermarked streams.
"""

from __future__ import annotations

import datetime as dt
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchgram.functions import log_time_of
from searchgram.operators import extract
from searchgram.operators.common import group_position, materialize
from searchgram.operators.intervals import sliding_spec, spark_duration, to_seconds


def live_terms(events: DataFrame, clock: str = "log", param: str = "Input") -> DataFrame:
    """ingest_ts, agent, term, ts of live searches, ``ts`` by the chosen clock.

    ``log``: the line's web-server time; ``ingest``: the agent's arrival
    stamp; ``arrival``: the engine's clock when the micro-batch (or batch
    query) runs, the receiver-style time of a processing-time window.
    """
    terms = extract.extract_search_terms(events, param, keep=("line",))
    clocks = {"log": log_time_of(F.col("line")), "ingest": F.col("ingest_ts"),
              "arrival": F.current_timestamp()}
    if clock not in clocks:
        raise ValueError(f"clock must be one of {sorted(clocks)}")
    ts = clocks[clock]
    return terms.select("ingest_ts", "agent", "term", ts.alias("ts"))


def term_counts_per_interval(terms: DataFrame, interval="1 hour") -> DataFrame:
    """interval_start, interval_end, term, count over tumbling intervals of ``ts``."""
    seconds = to_seconds(interval)
    w = F.window("ts", spark_duration(seconds))
    return (terms.where(F.col("ts").isNotNull())
            .groupBy(w.alias("w"), "term").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("interval_start"), F.col("w.end").alias("interval_end"),
                    "term", "count"))


def window_column(interval="1 hour", n_window: int = 6, n_slide: int = 2):
    length, slide, start = sliding_spec(interval, n_window, n_slide)
    return F.window("ts", spark_duration(length), spark_duration(slide), spark_duration(start))


def sliding_term_counts(terms: DataFrame, interval="1 hour", n_window: int = 6,
                        n_slide: int = 2, lateness: str | None = None) -> DataFrame:
    """window_start, window_end, term, count: each term over each sliding window.

    ``terms`` needs ``ts`` and ``term``; rows with a null ``ts`` are left out.
    With ``lateness`` (for streams) rows further behind the watermark may be
    dropped and each window is emitted once, when the watermark passes it.
    Without it, terms are counted once per step that divides both length and
    slide, and the windows add up those counts instead of copying every row.
    """
    rows = terms.where(F.col("ts").isNotNull())
    if lateness:
        rows, counted = rows.withWatermark("ts", lateness), F.count(F.lit(1))
    else:
        length, slide, _ = sliding_spec(interval, n_window, n_slide)
        step = F.window("ts", spark_duration(gcd(length, slide)))
        rows = (rows.groupBy(step.alias("step"), "term").agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("step.start").alias("ts"), "term", "n"))
        counted = F.sum("n")
    return (rows.groupBy(window_column(interval, n_window, n_slide).alias("w"), "term")
            .agg(counted.alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "term", "count"))


def rank_window_terms(windows: DataFrame, key: str = "window_end") -> DataFrame:
    """Add ``rank``: count descending, then term ascending, within each window.

    This is the full ranking of every window, numbered by a range-partitioned
    sort, so a window with very many terms is spread over many tasks.
    """
    return group_position(windows, [key], [F.col("count").desc(), F.col("term").asc()])


def top_window_terms(windows: DataFrame, n: int = 5) -> DataFrame:
    """window_start, window_end, rank, term, count for rank <= n.

    The ``rank <= n`` filter over ``row_number`` becomes a partial
    ``WindowGroupLimit``, so only n rows per window leave each map task.
    """
    w = Window.partitionBy("window_end").orderBy(F.col("count").desc(), F.col("term").asc())
    ranked = windows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("window_start", "window_end", "rank", "term", "count")


def expired_term_zeros(windows: DataFrame, interval="1 hour", n_window: int = 6,
                       n_slide: int = 2, until=None) -> DataFrame:
    """Keep each term in every window from its first non-empty one to ``until``,
    with count 0 where it had no rows.

    ``until`` is a window end (datetime); by default the last window end
    with any row.
    """
    length, slide, _ = sliding_spec(interval, n_window, n_slide)
    if until is None:
        # The last window end is read from the saved windows, which the
        # rest of the job then reuses instead of recounting the log.
        windows = materialize(windows)
        until_us = windows.agg(F.unix_micros(F.max("window_end"))).first()[0]
        if until_us is None:
            return windows.select("window_start", "window_end", "term", "count").limit(0)
    else:
        if isinstance(until, str):
            until = dt.datetime.fromisoformat(until)
        if until.tzinfo is None:
            until = until.replace(tzinfo=dt.timezone.utc)
        until_us = int(until.timestamp()) * 1_000_000 + until.microsecond
    until_col = F.timestamp_micros(F.lit(until_us))
    step = F.expr(f"make_dt_interval(0, 0, 0, {slide})")
    # Each counted window brings along the empty ones up to the term's next
    # counted window, so only counted windows are shuffled, not the zeros.
    by_term = Window.partitionBy("term").orderBy("window_end")
    next_end = F.coalesce(F.lead("window_end").over(by_term), until_col + step)
    # A window that comes twice has its own end as the next one.
    last_end = F.greatest(F.col("window_end"), next_end - step)
    filled = (windows.where(F.col("window_end") <= until_col)
              .withColumn("last_end", last_end)
              .select("term", "count", F.posexplode(F.sequence("window_end", "last_end", step))
                      .alias("after", "window_end")))
    # A null term equals no counted one, so it has zeros only.
    counted = (F.col("after") == 0) & F.col("term").isNotNull()
    return filled.select((F.col("window_end") - F.expr(f"make_dt_interval(0, 0, 0, {length})"))
                         .alias("window_start"),
                         "window_end", "term",
                         F.coalesce(F.when(counted, F.col("count")), F.lit(0)).cast("bigint").alias("count"))


def rising_terms(windows: DataFrame, interval="1 hour", n_window: int = 6,
                 n_slide: int = 2, n: int = 5) -> DataFrame:
    """window_end, rank, term, current, previous, rise: the terms that rose most
    against the window one slide earlier (0 when absent there)."""
    _, slide, _ = sliding_spec(interval, n_window, n_slide)
    cur = windows.select("window_end", "term", F.col("count").alias("current"))
    prev = windows.select((F.col("window_end") + F.expr(f"make_dt_interval(0, 0, 0, {slide})"))
                          .alias("window_end"), "term", F.col("count").alias("previous"))
    joined = (cur.join(prev, ["window_end", "term"], "left")
              .withColumn("previous", F.coalesce("previous", F.lit(0)).cast("bigint"))
              .withColumn("rise", F.col("current") - F.col("previous")))
    w = Window.partitionBy("window_end").orderBy(F.col("rise").desc(), F.col("term").asc())
    return (joined.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("window_end", "rank", "term", "current", "previous", "rise"))


def top_terms_per_day(terms: DataFrame, n: int = 10) -> DataFrame:
    """day, rank, term, count: the n most searched terms of each UTC day of ``ts``."""
    counts = (terms.where(F.col("ts").isNotNull())
              .groupBy(F.to_date("ts").alias("day"), "term")
              .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("day").orderBy(F.col("count").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("day", "rank", "term", "count"))


# Terms that a day's sketch keeps track of, and those it is asked for.
SKETCH_TERMS = 100_000
SKETCH_TOP = 1_000


def approx_top_terms(terms: DataFrame, n: int = 10, tracked: int = SKETCH_TERMS) -> DataFrame:
    """day, term, count_est: up to ``n`` of the heaviest terms of each UTC day of ``ts``.

    Each task keeps a frequent-items sketch per day in place of all terms, and
    the sketches are merged. Estimates are exact while a day has fewer than
    ``tracked`` different terms; else they are off by at most 3.5 / ``tracked``
    of the day's searches, which is far below the counts of leading terms.
    """
    top = F.call_function("approx_top_k", F.col("term"), F.lit(max(n, min(SKETCH_TOP, tracked))), F.lit(tracked))
    found = (terms.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day")).agg(top.alias("top"))
             .select("day", F.inline("top")))
    w = Window.partitionBy("day").orderBy(F.col("count").desc(), F.col("item").asc())
    return (found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", F.col("item").alias("term"), F.col("count").cast("double").alias("count_est")))


def term_first_seen(terms: DataFrame) -> DataFrame:
    """term, first_ts, last_ts, days, count over rows with a ``ts``.

    Counted per (term, day) first, so the distinct-day count needs no
    distinct aggregation and hot terms are merged map-side.
    """
    per_day = (terms.where(F.col("ts").isNotNull())
               .groupBy("term", F.to_date("ts").alias("day"))
               .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                    F.count(F.lit(1)).alias("count")))
    return per_day.groupBy("term").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("days"), F.sum("count").alias("count"))
