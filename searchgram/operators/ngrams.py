"""Word n-grams of batch searches and the next-word autocomplete model.

The model answers: which ``k`` words most often follow each one- or
two-word search prefix? It is built in two aggregations:

1. count every contiguous run of 2..max_n tokens (partial counts are merged
   map-side, so a hot n-gram never crowds one task);
2. keep n-grams reaching the threshold, split each into ``origin`` (all words
   but the last) and ``predict`` (the last word), and keep the ``k`` best per
   origin. Spark plans the ``row_number() <= k`` filter as a partial
   ``WindowGroupLimit`` before the shuffle, so at most ``k`` rows per origin
   and map task are exchanged however skewed the origins are.

Ties are broken by ``predict`` ascending (byte order, which is code-point
order), so the model is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchgram.functions import ngram_length_of_run, ngram_of_run, ngram_runs


def check_max_n(max_n: int) -> int:
    if int(max_n) != max_n or max_n < 2:
        raise ValueError(f"max_n must be an integer of at least 2, got {max_n!r}")
    return int(max_n)


def search_ngrams(tokens: DataFrame, max_n: int = 3,
                  keep: tuple[str, ...] = ("ingest_ts", "agent")) -> DataFrame:
    """One row per n-gram occurrence: ``keep`` columns, ngram, n, pos.

    ``tokens`` needs a ``tokens`` array column; lists of fewer than two
    words give no row, so no separate length filter is needed.
    """
    max_n = check_max_n(max_n)
    runs = tokens.select(*keep, F.inline(ngram_runs(F.col("tokens"), max_n)))
    return runs.select(*keep, ngram_of_run(max_n).alias("ngram"),
                       ngram_length_of_run(max_n).alias("n"), F.col("pos").cast("int").alias("pos"))


def count_ngrams(ngrams: DataFrame) -> DataFrame:
    """ngram, count: occurrences of each distinct n-gram."""
    return ngrams.groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))


def word_count(ngram_col):
    return F.size(F.split(ngram_col, " ", -1))


def frequent_ngrams(counts: DataFrame, threshold: int = 10) -> DataFrame:
    """ngram, count, n for n-grams of two or more words with count >= threshold.

    N-grams are single-space joined, so "two or more words" is "holds a
    space": a cheap test Spark may push below the aggregation.
    """
    return (counts
            .where((F.col("count") >= threshold) & (F.instr(F.col("ngram"), " ") > 0))
            .select("ngram", "count", word_count(F.col("ngram")).alias("n")))


def split_origin_predict(ngrams: DataFrame) -> DataFrame:
    """origin, predict, count: the last word predicts, the words before it are the origin."""
    ngram = F.col("ngram")
    return ngrams.select(
        F.regexp_extract(ngram, r"(?s)\A(.*) [^ ]*\z", 1).alias("origin"),
        F.substring_index(ngram, " ", -1).alias("predict"),
        F.col("count"),
    )


def top_k_predictions(candidates: DataFrame, k: int = 5) -> DataFrame:
    """origin, predict, count, rank: the ``k`` best next words of each origin.

    Order: count descending, then predict ascending. ``row_number`` never
    gives more than ``k`` rows, even when counts tie at the cut.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy("origin").orderBy(F.col("count").desc(), F.col("predict").asc())
    return (candidates
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("origin", "predict", "count", F.col("rank").cast("int").alias("rank")))


def build_model(counts: DataFrame, threshold: int = 10, k: int = 5) -> DataFrame:
    """origin, rank, predict, count from n-gram counts."""
    model = top_k_predictions(split_origin_predict(frequent_ngrams(counts, threshold)), k)
    return model.select("origin", "rank", "predict", "count")


def ngram_order_summary(counts: DataFrame, max_n: int = 3, threshold: int = 10) -> DataFrame:
    """n, distinct_ngrams, occurrences, frequent, max_count for n = 2..max_n.

    Orders without any n-gram still get a row (zeros, null max_count): the
    small list of orders is joined to the aggregate, which Spark broadcasts.
    """
    max_n = check_max_n(max_n)
    spark = counts.sparkSession
    orders = spark.range(2, max_n + 1).select(F.col("id").cast("int").alias("n"))
    stats = (counts
             .withColumn("n", word_count(F.col("ngram")))
             .groupBy("n")
             .agg(F.count(F.lit(1)).alias("distinct_ngrams"),
                  F.sum("count").alias("occurrences"),
                  F.count_if(F.col("count") >= threshold).alias("frequent"),
                  F.max("count").alias("max_count")))
    return (orders.join(F.broadcast(stats), "n", "left")
            .select("n",
                    F.coalesce("distinct_ngrams", F.lit(0)).cast("bigint").alias("distinct_ngrams"),
                    F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
                    F.coalesce("frequent", F.lit(0)).cast("bigint").alias("frequent"),
                    F.col("max_count").cast("bigint").alias("max_count")))


def next_word_probabilities(counts: DataFrame, threshold: int = 10) -> DataFrame:
    """origin, predict, count, total, probability from n-gram counts.

    ``total`` sums the counts of every n-gram (of any count) that extends the
    same origin by one word, so probabilities of an origin sum to at most 1.
    """
    split = split_origin_predict(counts)
    totals = split.groupBy("origin").agg(F.sum("count").alias("total"))
    frequent = split.where(F.col("count") >= threshold)
    return (frequent.join(totals, "origin")
            .select("origin", "predict", "count", "total",
                    (F.col("count") / F.col("total")).alias("probability")))


def threshold_sweep(counts: DataFrame, thresholds=(2, 5, 10, 20, 50), k: int = 5) -> DataFrame:
    """threshold, candidates, origins, model_rows, full_origins per threshold.

    One pass: each origin's candidates are ranked once; the number of its
    candidates at or above a threshold is the number of its top-ranked
    rows above it, so every threshold is answered from per-origin sums.
    """
    thresholds = sorted(int(t) for t in thresholds)
    split = split_origin_predict(frequent_ngrams(counts, min(thresholds)))
    per_origin = split.groupBy("origin").agg(
        *[F.count_if(F.col("count") >= t).alias(f"c{t}") for t in thresholds])
    aggs = []
    for t in thresholds:
        c = F.col(f"c{t}")
        aggs += [F.sum(c).alias(f"cand{t}"), F.count_if(c > 0).alias(f"orig{t}"),
                 F.sum(F.least(c, F.lit(k))).alias(f"rows{t}"),
                 F.count_if(c >= k).alias(f"full{t}")]
    totals = per_origin.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"),
                              F.coalesce(F.col(f"cand{t}"), F.lit(0)).cast("bigint").alias("candidates"),
                              F.col(f"orig{t}").cast("bigint").alias("origins"),
                              F.coalesce(F.col(f"rows{t}"), F.lit(0)).cast("bigint").alias("model_rows"),
                              F.col(f"full{t}").cast("bigint").alias("full_origins"))
                     for t in thresholds])
    return totals.select(F.inline(rows))


def rising_ngrams(daily: DataFrame, n: int = 10) -> DataFrame:
    """day, rank, ngram, current, previous, rise: per day the n-grams whose
    count rose most against the day before (0 when absent that day).

    ``daily`` holds day, ngram, count. The previous day is matched by a join
    on (ngram, day - 1); the per-day top n is a partial group limit.
    """
    prev = daily.select((F.col("day") + F.expr("INTERVAL 1 DAY")).cast("date").alias("day"),
                        "ngram", F.col("count").alias("previous"))
    joined = (daily.select("day", "ngram", F.col("count").alias("current"))
              .join(prev, ["day", "ngram"], "left")
              .withColumn("previous", F.coalesce("previous", F.lit(0)).cast("bigint"))
              .withColumn("rise", F.col("current") - F.col("previous")))
    w = Window.partitionBy("day").orderBy(F.col("rise").desc(), F.col("ngram").asc())
    return (joined.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("day", "rank", "ngram", "current", "previous", "rise"))
