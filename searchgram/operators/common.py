"""Numbering rows in order without funnelling a whole group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_position(df: DataFrame, group_cols: list[str], order: list[Column],
                   name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``group_cols`` in ``order``.

    A window function would put every row of a group into one task. Here
    the rows are range-partitioned on (group, order), so a large group
    spreads over several partitions, and saved as a checkpoint so every
    later pass sees the same partitioning. Each row's number is its place
    inside its partition plus the rows of its group in earlier partitions;
    those offsets come from one small table with a row per (partition,
    group). ``order`` must make the order total for deterministic numbers.
    """
    from searchgram.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    keys = [F.col(c) for c in group_cols]
    sorted_df = (df.repartitionByRange(*keys, *order)
                 .sortWithinPartitions(*keys, *order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_local", F.monotonically_increasing_id()
                             - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
                 .checkpoint(eager=True))
    per = (sorted_df.groupBy("_pid", *group_cols)
           .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*group_cols).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select("_pid", *[F.col(c).alias(f"_g_{c}") for c in group_cols], "_first",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = [sorted_df["_pid"] == offsets["_pid"]]
    cond += [sorted_df[c].eqNullSafe(offsets[f"_g_{c}"]) for c in group_cols]
    joined = sorted_df.join(offsets, cond)
    number = (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("int")
    return joined.select(*[sorted_df[c] for c in df.columns], number.alias(name))


def global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Number all rows 1..N in ``order`` with a distributed sort (no single task)."""
    return group_position(df, [], order, name)


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` (a small aggregate) as a reliable checkpoint and cut its lineage.

    Used where a job needs a scalar from a table (grid bounds, a total) and
    then the table itself: both then read the saved rows instead of running
    the upstream scan and aggregation twice.
    """
    from searchgram.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
