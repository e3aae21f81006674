"""Running counts and de-duplication over the event stream.

* events per arrival interval, updated after every micro-batch;
* running n-gram totals, updated after every micro-batch;
* repeated deliveries dropped by comparing each batch with what is stored.

Events may arrive in any order and however late; none is dropped. Sinks
write one folder per micro-batch (``batch=<id>``), replaced when a batch is
retried. Counts only grow, so readers collapse the folders with ``max`` per
key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchgram.operators import extract, ngrams
from searchgram.operators.intervals import to_seconds
from searchgram.operators.traffic import event_identity, fill_interval_counts
from searchgram.streaming.state import path_exists


class BatchFolderWriter:
    """foreachBatch handler writing each micro-batch to ``output/batch=<id>``."""

    def __init__(self, output: str, fmt: str = "parquet"):
        self.output = output
        self.fmt = fmt

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, str(batch_id))

    def write(self, df: DataFrame, tag: str) -> None:
        (df.write.mode("overwrite").format(self.fmt)
         .save(os.path.join(self.output, f"batch={tag}")))


def _start(df: DataFrame, mode: str, checkpoint: str, output: str, trigger, name):
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(BatchFolderWriter(output)))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_event_counts(events: DataFrame, checkpoint: str, output: str, interval="1 minute",
                       trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Count every event per arrival interval; each batch writes the intervals it changed.

    The state is one row per interval. A late event raises the count of its
    interval, whenever it comes.
    """
    seconds = to_seconds(interval)
    counts = (events.groupBy(F.window("ingest_ts", f"{seconds} seconds"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("window.start").alias("interval_start"), "events"))
    return _start(counts, "update", checkpoint, output, trigger, query_name)


def read_event_counts(spark: SparkSession, output: str, interval="1 minute", ended: bool = False) -> DataFrame:
    """interval_start, events of the finished intervals, zero rows for idle ones.

    An interval is finished once an event of a later one has come; the last one
    is left out until the input has ``ended``. A late event still raises the
    count of its interval.
    """
    seconds = to_seconds(interval)
    if not path_exists(spark, output):
        return spark.createDataFrame([], "interval_start timestamp, events bigint")
    counts = (spark.read.parquet(output).groupBy("interval_start")
              .agg(F.max("events").alias("events")))
    filled = fill_interval_counts(counts, "interval_start", seconds, ["events"])
    if ended:
        return filled
    last = spark.read.parquet(output).agg(F.max("interval_start")).first()[0]
    return filled.where(F.col("interval_start") < F.lit(last))


def start_ngram_totals(events: DataFrame, checkpoint: str, output: str, max_n: int = 3,
                       trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Keep running n-gram totals; each batch writes the n-grams whose totals changed."""
    toks = extract.normalize_search_tokens(events)
    counts = ngrams.count_ngrams(ngrams.search_ngrams(toks, max_n, keep=()))
    return _start(counts, "update", checkpoint, output, trigger, query_name)


def read_ngram_totals(spark: SparkSession, output: str) -> DataFrame:
    """ngram, count: the latest total of every n-gram seen so far."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], "ngram string, count bigint")
    return spark.read.parquet(output).groupBy("ngram").agg(F.max("count").alias("count"))


class DistinctEventWriter:
    """foreachBatch handler storing the events of a batch that no other batch stored.

    The events lie in ``output/batch=<id>/day=<ingest day>``. A repeat has the
    same ingest time as the first delivery, so only the stored days that the
    batch touches are read. A retried batch leaves its own folder out of the
    comparison and replaces it.
    """

    def __init__(self, output: str):
        self.output = output

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        key = ["ingest_ts", "agent", "body_digest"]
        new = event_identity(events).dropDuplicates(key).withColumn("day", F.to_date("ingest_ts"))
        if path_exists(spark, self.output):
            days = [r["day"] for r in events.select(F.to_date("ingest_ts").alias("day")).distinct().collect()]
            stored = spark.read.schema(STORED_EVENTS).parquet(self.output)
            touched = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() & F.lit(None in days))
            stored = stored.where((F.col("batch") != batch_id) & touched).select(*[F.col(c).alias(f"old_{c}") for c in key])
            same = F.lit(True)
            for c in key:
                same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
            new = new.join(stored, same, "left_anti")
        (new.select("ingest_ts", "agent", "body", "body_digest", "day").repartition("day", F.hash("body_digest") % 8)
         .write.mode("overwrite").partitionBy("day").parquet(os.path.join(self.output, f"batch={batch_id}")))


STORED_EVENTS = "ingest_ts timestamp, agent string, body binary, body_digest binary, batch bigint, day date"


def start_dedupe(events: DataFrame, checkpoint: str, output: str,
                 trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Store each event once; repeats are identical in ingest_ts, agent and body."""
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(DistinctEventWriter(output)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_dedupe_output(spark: SparkSession, output: str) -> DataFrame:
    """ingest_ts, agent, body of the de-duplicated stream."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], "ingest_ts timestamp, agent string, body binary")
    return spark.read.schema(STORED_EVENTS).parquet(output).select("ingest_ts", "agent", "body")
