"""Removal of lines that many documents share, such as menus and licence notes.

The hashes of shared lines are kept in sorted runs on several levels. Each
batch of documents is joined against the runs to find the lines that no
earlier batch held, and adds those as a run of its own. When a level has
collected a few runs, they are merged into one on the next level, so a line
is rewritten about log(batches) times and a lookup reads few runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchgram.llm.text import SPACES, ascii_lower, or_empty, without
from searchgram.session import checkpoint_root, work_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4


class LineRuns:
    """Line hashes with the document that keeps the line, in levels of sorted runs below ``folder``."""

    def __init__(self, spark, folder: str, fan_out: int = 3):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        rows.repartition("line", "check").sortWithinPartitions("line", "check").write.parquet(path)
        return path

    def entries(self) -> DataFrame | None:
        """All (line, check, keeper) rows, or None before the first batch."""
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` (line, check, keeper) that no run holds yet."""
        known = self.entries()
        fresh = batch if known is None else batch.join(known, ["line", "check"], "left_anti")
        self.levels[0].append(self._write(fresh))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_out:
                merged = self._write(self.spark.read.parquet(*runs))
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)
                runs.clear()


def _document_key(doc_id: str, text: str) -> list[Column]:
    return [F.col(doc_id).alias("_doc"), F.xxhash64(or_empty(F.col(text))).alias("_text")]


def shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                 min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """The lines to remove: a row (_doc, _text, _drops) for each document that loses any.

    ``_drops`` holds the line numbers from 0. Lines are compared without
    white space at the ends and with A-Z in lower case.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    found = (docs.select(*_document_key(doc_id, text), F.posexplode(F.split(or_empty(F.col(text)), "\n")).alias("at", "_line"))
             .withColumn("_line", F.btrim("_line", F.lit(SPACES))).filter(F.length("_line") >= min_chars)
             .withColumn("_line", ascii_lower(F.col("_line")))
             .select("_doc", "_text", "at", F.xxhash64("_line").alias("line"), F.hash("_line").alias("check"))
             .checkpoint())
    frequent = (found.select("line", "check", "_doc").distinct().groupBy("line", "check")
                .count().filter(F.col("count") >= min_documents).select("line", "check").checkpoint())
    held = found.join(frequent, ["line", "check"], "left_semi").checkpoint()
    # Later documents come first: the batch that first brings a line holds its keeper.
    cuts = held.select(F.percentile_approx("_doc", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    runs = LineRuns(spark, work_dir(spark, "line-runs"))
    upper = None
    for lower in [*sorted(set(cuts), reverse=True), None]:
        batch = held if upper is None else held.filter((F.col("_doc") < upper) | F.col("_doc").isNull())
        if lower is not None:
            batch = batch.filter(F.col("_doc") >= lower)
        runs.add(batch.groupBy("line", "check").agg(F.max("_doc").alias("keeper")))
        upper = lower
    kept = runs.entries().withColumnRenamed("keeper", "_doc")
    lost = held.join(kept, ["line", "check", "_doc"], "left_anti")
    return lost.groupBy("_doc", "_text").agg(F.sort_array(F.collect_set("at")).alias("_drops"))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """Remove from ``text`` the lines that many documents share; the greatest document id keeps them.

    A line is removed if it has at least ``min_chars`` characters and at
    least ``min_documents`` documents hold it. ``n_lines`` (before) and
    ``n_dropped`` are added, or replaced. A null or empty text is one empty
    line and becomes empty. Rows that repeat an id count as one document;
    lines of documents without an id are removed if another document keeps
    them, and stay otherwise.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    lost = shared_lines(docs, doc_id, text, **limits)
    docs = docs.select(*kept, *_document_key(doc_id, text))
    same = docs["_doc"].eqNullSafe(lost["_doc"]) & (docs["_text"] == lost["_text"])
    return (docs.join(lost, same, "left").select(*[docs[c] for c in kept], "_drops")
            .withColumn("_lines", F.split(or_empty(F.col(text)), "\n"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("_spans", F.transform("_drops", lambda at: F.struct(at.alias("first"), (at + 1).alias("last"))))
            .withColumn("n_dropped", F.coalesce(F.size("_drops"), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col("_drops").isNull(), or_empty(F.col(text)))
                        .otherwise(F.array_join(without("_lines", "_spans"), "\n")))
            .select(*kept, "n_lines", "n_dropped"))
