"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchgram.session import work_dir


def saved(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written to the shared work folder, or to ``folder``, and read again: smaller there than a checkpoint, and as safe."""
    path = f"{folder}/{name}" if folder else work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new shared folder for tables that nothing reads after the ``with`` block, when it is removed."""
    folder = work_dir(spark, "scratch")
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Bits of the largest map of ids, which takes 8 MB.
MAP_BITS = 2**26


def with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is in ``ids``, a saved table of distinct values.

    A map with some bits for each id goes to all tasks and rules out most other
    rows where they are, so that long texts are not shuffled only to be
    dropped. Its size is bounded; with very many ids it rules out fewer.
    """
    bits = 2**15
    while bits < min(8 * ids.count(), MAP_BITS):
        bits *= 2
    place = F.pmod(F.xxhash64(column), F.lit(bits)) + 1
    held = (ids.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_map")))
    found = rows.withColumn("_place", place).withColumn("_bucket", F.bitmap_bucket_number("_place")).join(F.broadcast(held), "_bucket")
    byte = "conv(hex(substring(_map, int(bitmap_bit_position(_place) div 8) + 1, 1)), 16, 10)"
    found = found.filter(f"shiftright(int({byte}), int(bitmap_bit_position(_place) % 8)) % 2 = 1")
    return found.select(*rows.columns).join(ids, column, "left_semi")
