"""Trending search terms as a checkpointed stream.

Live search terms are counted over sliding windows of log time with a
watermark of ``lateness``; each window is emitted once, when the watermark
passes its end (append mode). Every emitted micro-batch is ranked in
``foreachBatch`` (ranking is not a streaming operator) and written twice:

* ``snapshots/window_end_ms=<ms>/``: the full ranking as ``(term,count)``
  text lines in rank order (a large window spans several files, in part
  number order);
* ``top/batch=<batch id>/``: the top ``n`` rows of the windows that batch
  closed, as one small Parquet file.

Snapshots use dynamic partition overwrite, so a retried batch replaces its
windows' folders instead of adding lines; a retried batch rewrites its own
``batch=`` folder, and readers take each window's rows from the latest
batch that reported it.
"""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from searchgram.operators import trends
from searchgram.operators.trends import live_terms
from searchgram.operators.intervals import to_seconds
from searchgram.streaming.state import has_state, open_window_counts, path_exists

METRICS_NAME = "match_metrics"
# The job's two counters: all events, and events holding a live search.
COUNTERS = ("events", "searches")


def observe_counters(rows: DataFrame, counter: str) -> DataFrame:
    """Count the rows that pass this step of the stream as ``counter``. Spark
    reports it per micro-batch in the query progress (``observedMetrics``, as
    ``match_metrics_<counter>``), computed in the same pass."""
    return rows.observe(f"{METRICS_NAME}_{counter}", F.count(F.lit(1)).alias(counter))


def trending_windows(events: DataFrame, interval="1 hour", n_window: int = 6, n_slide: int = 2,
                     lateness: str = "48 hours", clock: str = "log",
                     counters: bool = True) -> DataFrame:
    """Streaming window_start, window_end, term, count of closed windows."""
    if counters:
        events = observe_counters(events, "events")
    terms = live_terms(events, clock)
    if counters:
        # One row for each search: counted here, no event has to be decoded
        # and matched once more for the counter.
        terms = observe_counters(terms, "searches")
    return trends.sliding_term_counts(terms, interval, n_window, n_slide, lateness)


class CounterLog(StreamingQueryListener):
    """Saves the counters of each micro-batch as ``<checkpoint>/counters/<query id>/<batch id>``.

    A query keeps its id when it resumes from its checkpoint, and a repeated
    batch replaces its own counters, so totals hold over any number of batches
    and restarts. Only a driver lost right between a batch's commit and its
    report leaves that batch out.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.folder = counter_folder(checkpoint)
        self.run_id: str | None = None

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        rows = [event.progress.observedMetrics.get(f"{METRICS_NAME}_{counter}") for counter in COUNTERS]
        # Queries over the same session report here too; they differ by their ids.
        if None not in rows:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{event.progress.id}/{event.progress.batchId}")
            out = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
            out.writeBytes(json.dumps({counter: row[counter] for counter, row in zip(COUNTERS, rows, strict=True)}))
            out.close()

    def onQueryTerminated(self, event) -> None:
        # Of this run: the id stays the same when a query resumes.
        if str(event.runId) == self.run_id:
            self.spark.streams.removeListener(self)


def counter_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/counters"


def counter_totals(spark: SparkSession, checkpoint: str, wait: float = 10) -> dict[str, int]:
    """events and searches of all batches that the query of ``checkpoint`` has committed.

    Reports arrive a moment after a batch; up to ``wait`` seconds are given to the last one.
    """
    last = last_committed_batch(spark, checkpoint)
    if last < 0:
        return {"events": 0, "searches": 0}
    folder = f"{counter_folder(checkpoint)}/{spark.read.json(f'{checkpoint}/metadata').first()['id']}"
    until = time.monotonic() + wait
    while not path_exists(spark, f"{folder}/{last}") and time.monotonic() < until:
        time.sleep(0.1)
    total = spark.read.schema("events bigint, searches bigint").json(folder).agg(F.sum("events"), F.sum("searches")).first()
    return {"events": total[0] or 0, "searches": total[1] or 0}


def leading_terms(windows: DataFrame, n: int) -> DataFrame:
    """The top ``n`` rows of each window in one partition, so that they fill one small file.

    They are shuffled there after ranking; ``coalesce`` would rank all windows in that one task.
    """
    return trends.top_window_terms(windows, n).repartition(1)


class WindowRankingWriter:
    """foreachBatch handler: rank each batch's windows and save snapshot and top n."""

    def __init__(self, output: str, n: int = 5):
        self.output = output
        self.n = n

    def __call__(self, windows: DataFrame, batch_id: int) -> None:
        self.write(windows, batch_tag(batch_id))

    def write(self, windows: DataFrame, tag: str) -> None:
        # The batch is written twice; keep it so the micro-batch (and its
        # state update) is computed once.
        windows = windows.persist()
        try:
            if windows.isEmpty():
                return
            # Range-partitioned in rank order: a large window is written by
            # several tasks, whose files hold the ranking in part number order.
            order = ["window_end_ms", F.col("count").desc(), F.col("term").asc()]
            (windows.withColumn("window_end_ms", F.unix_millis("window_end"))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .select(F.format_string("(%s,%d)", "term", "count").alias("value"), "window_end_ms")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("window_end_ms").text(os.path.join(self.output, "snapshots")))
            (leading_terms(windows, self.n)
             .write.mode("overwrite").parquet(os.path.join(self.output, "top", f"batch={tag}")))
        finally:
            windows.unpersist()


def start_trending(events: DataFrame, checkpoint: str, output: str, interval="1 hour",
                   n_window: int = 6, n_slide: int = 2, n: int = 5, lateness: str = "48 hours",
                   clock: str = "log", trigger: dict | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Start the trending job on a streaming DataFrame of log events.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "2 hours"}``, or ``{"availableNow": True}`` to
    process what is there and stop).
    """
    windows = trending_windows(events, interval, n_window, n_slide, lateness, clock)
    writer = (windows.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(WindowRankingWriter(output, n)))
    if query_name:
        writer = writer.queryName(query_name)
    log = CounterLog(events.sparkSession, checkpoint)
    events.sparkSession.streams.addListener(log)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    log.run_id = str(query.runId)
    return query


def batch_tag(batch_id: int, suffix: str = "") -> str:
    """Folder tag of a micro-batch; tags sort in batch order."""
    return f"{int(batch_id):012d}{suffix}"


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Id of the last micro-batch the checkpoint has committed (-1 if none)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(checkpoint.rstrip("/") + "/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return -1
    ids = [int(st.getPath().getName()) for st in fs.listStatus(path)
           if st.getPath().getName().isdigit()]
    return max(ids, default=-1)


def close_open_windows(spark: SparkSession, checkpoint: str, output: str, n: int = 5) -> int:
    """After a finite input has ended, write the windows still held as state.

    Returns how many (window, term) rows were written. Should the stream be
    resumed with more events later, those windows are rewritten in full
    when they close.
    """
    if not has_state(spark, checkpoint):
        return 0
    rows = open_window_counts(spark, checkpoint, ["term"]).persist()
    try:
        count = rows.count()
        if count:
            # Sorts after the last committed batch and before the next one.
            tag = batch_tag(last_committed_batch(spark, checkpoint), ".open")
            WindowRankingWriter(output, n).write(rows, tag)
        return count
    finally:
        rows.unpersist()


def read_top(spark: SparkSession, output: str) -> DataFrame:
    """window_start, window_end, rank, term, count of every reported window.

    A window reported by several batches (provisionally at the end of a
    finite input, then again after a resume) is taken from the latest.
    """
    schema = ("window_start timestamp, window_end timestamp, rank int, "
              "term string, count bigint, batch string")
    path = os.path.join(output, "top")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("batch")
    top = spark.read.schema(schema).parquet(path)
    latest = F.max("batch").over(Window.partitionBy("window_end"))
    return (top.withColumn("latest", latest).where(F.col("batch") == F.col("latest"))
            .select("window_start", "window_end", "rank", "term", "count"))


SNAPSHOT_LINE = r"(?s)\A\((.*),([0-9]+)\)\z"


def read_snapshots(spark: SparkSession, output: str, ranked: bool = True) -> DataFrame:
    """window_end_ms, term, count, rank read back from the snapshot folders.

    Lines are stored in rank order; the rank is recovered by the same order
    (count descending, term ascending). That sorts all lines, so callers that
    need only the counts leave it out with ``ranked=False``.
    """
    path = os.path.join(output, "snapshots")
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], "window_end_ms bigint, term string, count bigint, rank int")
        return empty if ranked else empty.drop("rank")
    raw = (spark.read.schema("value string, window_end_ms bigint")
           .option("lineSep", "\n").text(path))
    rows = raw.select("window_end_ms",
                      F.regexp_extract("value", SNAPSHOT_LINE, 1).alias("term"),
                      F.regexp_extract("value", SNAPSHOT_LINE, 2).cast("bigint").alias("count"))
    if not ranked:
        return rows
    return trends.rank_window_terms(rows, key="window_end_ms") \
        .select("window_end_ms", "term", "count", "rank")


def read_window_counts(spark: SparkSession, output: str, interval="1 hour",
                       n_window: int = 6) -> DataFrame:
    """window_start, window_end, term, count from the snapshots (full rankings)."""
    length_ms = to_seconds(interval) * n_window * 1000
    snaps = read_snapshots(spark, output, ranked=False)
    return snaps.select(F.timestamp_millis(F.col("window_end_ms") - length_ms).alias("window_start"),
                        F.timestamp_millis("window_end_ms").alias("window_end"), "term", "count")
