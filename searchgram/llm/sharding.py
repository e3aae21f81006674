"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; no table
of shards is kept. Adding a shard moves just the rows that the new shard
takes, about 1/n of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchgram.session import checkpoint_root

# Multiplier of the 64-bit linear congruential generator that drives the jumps.
JUMP_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key.

    Every key jumps ahead through the shard numbers at random distances
    seeded by itself, and stays at the last number below ``shards``. That
    takes about ln(shards) jumps.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while moving.size:
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(JUMP_MULTIPLIER) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, a column of any type. Null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards))

    return place(F.xxhash64(key))


def number_within(df: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` value 0, 1, 2, ... without gaps.

    The rows stay where they are, however many a group has: each partition
    numbers its own, and a table with a row for each partition and group
    says how many came before. The rows are checkpointed first, so that a
    lost executor cannot change the numbers. An empty input gives no rows.
    """
    checkpoint_root(df.sparkSession)
    placed = (df.sortWithinPartitions(group)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint())
    earlier = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(F.col("_part").alias("_in"), F.col(group).alias("_group"))
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select("_in", "_group",
                      (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    same = (placed["_part"] == shifts["_in"]) & placed[group].eqNullSafe(shifts["_group"])
    return placed.join(shifts, same).select(
        *[placed[c] for c in df.columns], (F.col("_row") + F.col("_shift")).alias(name))
