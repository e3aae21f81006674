"""The four tables of the search site, read with fixed schemas.

``log_events``          access-log events as delivered by the edge agents
``count_lines``         text lines of a stored n-gram count folder
``served_predictions``  rows of the SQL prediction table
``question_pairs``      lines of the question corpus the replay tool sends

Each reader takes the folder that holds ``<name>.parquet``. Schemas are
declared, never inferred, so a stream and a batch read agree.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from searchgram.session import require_utc

LOG_EVENTS_SCHEMA = T.StructType([
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("agent", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

COUNT_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

SERVED_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("predict", T.StringType()),
    T.StructField("count", T.LongType()),
])

QUESTION_PAIRS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Bytes of files that one micro-batch of a stream reads.
BATCH_BYTES = 64 * 1024**3

SCHEMAS = {
    "log_events": LOG_EVENTS_SCHEMA,
    "count_lines": COUNT_LINES_SCHEMA,
    "served_predictions": SERVED_PREDICTIONS_SCHEMA,
    "question_pairs": QUESTION_PAIRS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` with its declared schema."""
    require_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def log_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_events")


def count_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "count_lines")


def served_predictions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "served_predictions")


def question_pairs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "question_pairs")


def stream_log_events(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Log events as a stream from a folder of Parquet files, or from one file.

    New files dropped into a folder are picked up in order of modification
    time. A micro-batch takes files up to ``BATCH_BYTES``, or
    ``max_files_per_trigger`` of them if given.
    """
    require_utc(spark)
    reader = spark.readStream.schema(LOG_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isfile(path):
        # A single file streams as a one-file glob pattern (the file source
        # otherwise takes a plain path as its base folder).
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
