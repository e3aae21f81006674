"""Day-by-day maintenance of the n-gram totals and the served model.

A store folder holds

* ``day_counts/<run>/day=...``  the n-gram counts of each pending ingest day,
                                staged by one scan of the log per run;
* ``totals/<day>-<attempt>``    the running totals after merging that day;
* ``served/<day>-<attempt>``    the served table after that day's upsert;
* ``merged/<day>.<attempt>``    an empty marker written last, naming the
                                attempt whose folders hold the day's result.

Every write goes to a new folder and nothing is overwritten or deleted; the
marker makes a day's result visible at once. A day with a marker is skipped,
so rerunning it changes nothing; a day interrupted before its marker is
redone into a new attempt. Attempts are numbered, so the latest result is
known whatever order the days come in. Each merge reads only its day's counts
and the previous totals, so lineage never grows across days.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchgram.operators import extract, ngrams, served as served_ops
from searchgram.session import work_dir
from searchgram.sources import tables

TOTALS_SCHEMA = T.StructType([
    T.StructField("ngram", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


class NgramStore:
    """Running n-gram totals (and optionally a served table) kept in ``root``."""

    def __init__(self, spark: SparkSession, root: str, max_n: int = 3):
        self.spark = spark
        self.root = root
        self.max_n = ngrams.check_max_n(max_n)
        self.staged: str | None = None
        self._marker_cache: dict | None = None

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _markers(self) -> dict:
        """{day: attempt} from the marker files ``merged/<day>.<attempt>``.

        Listed once and kept until this store writes a new marker.
        """
        if self._marker_cache is None:
            self._marker_cache = self._list_markers()
        return self._marker_cache

    def _list_markers(self) -> dict:
        fs, hpath = _fs(self.spark, self._p("merged"))
        if not fs.exists(hpath):
            return {}
        found = {}
        for st in fs.listStatus(hpath):
            day, _, attempt = st.getPath().getName().partition(".")
            found.setdefault(dt.date.fromisoformat(day), []).append(attempt)
        return {day: sorted(attempts)[0] for day, attempts in found.items()}

    def _result_path(self, kind: str, day) -> str:
        """Folder of ``kind`` (totals or served) holding the result through ``day``."""
        attempt = self._markers()[day]
        if attempt.startswith("in-"):
            last, _, attempt = attempt[len("in-"):].rpartition("-")
            day = last
        return self._p(kind, f"{day}-{attempt}")

    def _latest(self):
        """The day merged last, or None; attempts start with a number that grows."""
        markers = self._markers()
        return max(markers, key=lambda d: (markers[d].rpartition("-")[2], d), default=None)

    def merged_days(self) -> list:
        """Days already merged, in order (a short list: one marker file per day)."""
        return sorted(self._markers())

    def _mark_merged(self, day, attempt: str) -> None:
        """Record ``day`` as merged by ``attempt``: an empty marker file, created last."""
        fs, hpath = _fs(self.spark, self._p("merged", f"{day}.{attempt}"))
        fs.create(hpath, False).close()
        self._marker_cache = None

    def stage_day_counts(self, events: DataFrame) -> list:
        """Count the n-grams of every not yet merged ingest day in one pass.

        Writes ``day_counts`` partitioned by day (only the pending days are
        replaced) and returns the pending days in order.
        """
        done = set(self.merged_days())
        day = F.to_date("ingest_ts")
        toks = extract.normalize_search_tokens(events.where(F.col("ingest_ts").isNotNull()))
        counts = (ngrams.search_ngrams(toks.withColumn("day", F.to_date("ingest_ts")), self.max_n,
                                       keep=("day",))
                  .groupBy("day", "ngram").agg(F.count(F.lit(1)).alias("count")))
        all_days = sorted(r["day"] for r in events.select(day.alias("day")).where("day is not null")
                          .distinct().collect())
        pending = [d for d in all_days if d not in done]
        if pending:
            self.staged = self._p("day_counts", uuid.uuid4().hex)
            (counts.where(F.col("day").isin(pending))
             .hint("rebalance", "day").write.partitionBy("day").parquet(self.staged))
        return pending

    def totals(self, through=None) -> DataFrame:
        """ngram, count, first_day, last_day once ``through`` was merged (default: the latest result)."""
        if through is None:
            through = self._latest()
        if through is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(self._result_path("totals", through))

    def served(self, initial: DataFrame | None = None) -> DataFrame | None:
        """The served table after the latest merge (``initial`` before any)."""
        markers = self._markers()
        for d in sorted(markers, key=lambda d: markers[d].rpartition("-")[2], reverse=True):
            path = self._result_path("served", d)
            if _path_exists(self.spark, path):
                return self.spark.read.parquet(path)
        return initial

    def merge_day(self, day, served_initial: DataFrame | None = None,
                  threshold: int = 10, k: int = 5) -> bool:
        """Merge one staged day into the totals; with ``served_initial`` also
        rebuild the model and upsert it into the served table. Returns False
        when the day was merged before (nothing changes)."""
        return self.merge_days([day], served_initial, threshold, k)

    def merge_days(self, days: list, served_initial: DataFrame | None = None,
                   threshold: int = 10, k: int = 5) -> bool:
        """Merge several staged days in one upsert (for backfills).

        The totals after the step equal merging the days one by one; the
        served table gets one upsert with the model of the step's totals.
        Days merged before are left out; returns False if none remain.
        """
        done = self.merged_days()
        days = sorted(d for d in days if d not in done)
        if not days:
            return False
        if self.staged is None:
            raise RuntimeError("stage_day_counts must run before merging")
        old = self.totals().alias("o")
        new = (self.spark.read.parquet(self.staged)
               .where(F.col("day").isin(days))
               .groupBy("ngram").agg(F.sum("count").alias("count"),
                                     F.min("day").alias("first_day"),
                                     F.max("day").alias("last_day"))
               .alias("d"))
        merged = old.join(new, "ngram", "full_outer").select(
            "ngram",
            (F.coalesce(F.col("o.count"), F.lit(0)) + F.coalesce(F.col("d.count"), F.lit(0)))
            .cast("bigint").alias("count"),
            F.least("o.first_day", "d.first_day").alias("first_day"),
            F.greatest("o.last_day", "d.last_day").alias("last_day"))
        attempt = f"{len(done):08d}{uuid.uuid4().hex[:12]}"
        last = days[-1]
        totals_path = self._p("totals", f"{last}-{attempt}")
        merged.write.parquet(totals_path)
        if served_initial is not None:
            current = self.served(served_initial)
            model = ngrams.build_model(self.spark.read.parquet(totals_path)
                                       .select("ngram", "count"), threshold, k)
            served_ops.upsert_served(current, model).write.parquet(
                self._p("served", f"{last}-{attempt}"))
        # Markers last; the step's last day names the result folders, and
        # earlier days of the step are recorded as merged into it.
        for day in days[:-1]:
            self._mark_merged(day, f"in-{last}-{attempt}")
        self._mark_merged(last, attempt)
        return True


def _run(spark: SparkSession, events: DataFrame, root: str, max_n: int,
         served_initial: DataFrame | None = None, threshold: int = 10, k: int = 5,
         days_per_step: int = 1) -> NgramStore:
    store = NgramStore(spark, root, max_n)
    pending = store.stage_day_counts(events)
    for i in range(0, len(pending), max(1, days_per_step)):
        store.merge_days(pending[i:i + days_per_step], served_initial, threshold, k)
    return store


def incremental_ngram_totals(spark: SparkSession, base: str, store_path: str | None = None,
                             max_n: int = 3, days_per_step: int = 1) -> DataFrame:
    """ngram, count, first_day, last_day after merging every ingest day in order.

    ``days_per_step`` > 1 merges that many days per upsert when backfilling.
    """
    root = store_path or work_dir(spark, "ngram-store")
    store = _run(spark, tables.log_events(spark, base), root, max_n, days_per_step=days_per_step)
    return store.totals()


def daily_model_refresh(spark: SparkSession, base: str, store_path: str | None = None,
                        max_n: int = 3, threshold: int = 10, k: int = 5,
                        days_per_step: int = 1) -> DataFrame:
    """origin, predict, count: the served table after each day's model upsert.

    Totals only grow, so origins never leave the model and the final table
    is the same whatever ``days_per_step`` a backfill uses.
    """
    root = store_path or work_dir(spark, "model-store")
    initial = tables.served_predictions(spark, base)
    store = _run(spark, tables.log_events(spark, base), root, max_n, initial, threshold, k,
                 days_per_step)
    return store.served(initial).select("origin", "predict", "count")
