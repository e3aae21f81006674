"""Document fingerprints by winnowing.

Every run of k words is hashed with a rolling polynomial. From each window
of consecutive hashes the smallest is kept, the rightmost one if several are
equal. Two texts that share a run of ``window + k - 1`` words therefore
share a mark, while only about 2 in ``window + 1`` hashes are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchgram.llm.text import or_empty, words

WORDS = 5
WINDOW = 8
# The rolling hash is a polynomial of word hashes modulo a prime below 2^31,
# so products fit a 64-bit number.
PRIME = 2**31 - 1
BASE = 1_000_003
# A mark is hash * POSITIONS + (POSITIONS - 1 - position): the smallest number
# of a window is the smallest hash, at the rightmost place.
POSITIONS = 2**31


def with_marks(df: DataFrame, text: str = "text", name: str = "marks") -> DataFrame:
    """Add ``name``: the marks of each text as an array of (position, hash) numbers.

    ``mark_hashes`` and ``mark_positions`` take them apart. Words are
    compared in lower case. A text of fewer than 5 words gives one mark for
    all of them; a null or blank text has none.
    """
    hashed = F.transform(words(F.lower(F.col(text))), lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME)))
    short = F.when(F.size("_h") > 0, F.array_repeat(F.lit(0).cast("long"), F.greatest(WORDS - F.size("_h"), F.lit(0))))
    # Hashes of 2 and 4 words, then of 5: the hash of the first words times a
    # power of the base, plus that of the words that follow.
    def rolled(left: str, right: str, step: int, power: int) -> Column:
        factor = pow(BASE, power, PRIME)
        following = F.slice(right, step + 1, F.greatest(F.size(right) - step, F.lit(0)))
        return F.zip_with(left, following, lambda a, b: (a * factor + F.coalesce(b, F.lit(0))) % PRIME)

    def least(column: str, step: int) -> Column:
        following = F.slice(column, step + 1, F.greatest(F.size(column) - step, F.lit(0)))
        return F.zip_with(column, following, lambda a, b: F.least(a, b))

    out = (df.drop(name).withColumn("_h", hashed)
           .withColumn("_h", F.when(F.size("_h") >= WORDS, F.col("_h")).otherwise(
               F.concat("_h", F.coalesce(short, F.array().cast("array<bigint>")))))
           .withColumn("_g", rolled("_h", "_h", 1, 1))
           .withColumn("_g", rolled("_g", "_g", 2, 2))
           .withColumn("_g", rolled("_g", "_h", 4, 1))
           .withColumn("_g", F.slice("_g", 1, F.greatest(F.size("_g") - (WORDS - 1), F.lit(0))))
           .withColumn("_g", F.transform("_g", lambda h, i: h * POSITIONS + (POSITIONS - 1 - i))))
    step = 1
    while step < WINDOW:
        out = out.withColumn("_g", least("_g", step))
        step *= 2
    whole = F.slice("_g", 1, F.greatest(F.size("_g") - (WINDOW - 1), F.least(F.size("_g"), F.lit(1))))
    return out.withColumn(name, F.array_distinct(whole)).drop("_h", "_g")


def mark_hashes(marks: Column) -> Column:
    """The hash of each mark."""
    return F.transform(marks, lambda m: F.shiftright(m, 31))


def mark_positions(marks: Column) -> Column:
    """The number of the first word (from 0) that each mark covers."""
    return F.transform(marks, lambda m: (POSITIONS - 1 - m % POSITIONS).cast("int"))


def likeness(a: str, b: str) -> Column:
    """Shared part of two columns of distinct hashes: 0 to 1, and 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, F.lit(1.0)).otherwise(shared / either)


def with_next(df: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``columns`` of the row with the next smaller ``key``; after the smallest comes the greatest.

    The rows are dealt into ranges of ``key`` that sort side by side. Each
    range gets one more row, a copy of the one that follows its last. Rows
    with equal keys follow one another in the order of their columns; a null
    key counts as the smallest.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    cuts = df.select(F.percentile_approx(order, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))
    steps = [2**i for i in reversed(range(len(cuts).bit_length()))]
    # How many cuts lie below the key, by binary search.
    below = F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda low, s: F.when(
        (low + s <= len(cuts)) & (F.get(F.lit(cuts), low + s - 1) < F.col("_order")), low + s).otherwise(low)) \
        if cuts else F.lit(0)
    placed = df.withColumn("_order", order).withColumn("_range", below).withColumn("_guest", F.lit(False))
    tops = sorted((r["_range"], r["top"]) for r in placed.groupBy("_range").agg(F.max("_order").alias("top")).collect())
    hosts = [(r, tops[i - 1][1]) for i, (r, _) in enumerate(tops)]
    # One row for each range, so small enough to send to every task.
    hosts = F.broadcast(spark.createDataFrame(hosts, "_to int, _order long"))
    guests = placed.join(hosts, "_order").withColumn("_range", F.col("_to")).withColumn("_guest", F.lit(True))
    w = Window.partitionBy("_range").orderBy("_guest", F.desc("_order"), *columns)
    return (placed.unionByName(guests.drop("_to"))
            .select("*", *[F.lead(c).over(w).alias(prefix + c) for c in columns])
            .filter(~F.col("_guest")).drop("_order", "_range", "_guest"))
