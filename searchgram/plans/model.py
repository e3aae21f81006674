"""Autocomplete model jobs over ``log_events``: phrases -> tokens -> n-grams -> model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchgram.functions import decode_body, log_time_of
from searchgram.operators import extract, model as model_ops, ngrams
from searchgram.operators.common import materialize
from searchgram.session import work_dir
from searchgram.sources import tables

DEFAULT_MAX_N = 3
DEFAULT_THRESHOLD = 10
DEFAULT_K = 5


def _events(spark: SparkSession, base: str) -> DataFrame:
    return tables.log_events(spark, base)


def extract_search_phrases(spark: SparkSession, base: str, param: str = "input") -> DataFrame:
    """ingest_ts, agent, phrase of every batch search line."""
    return extract.extract_search_phrases(_events(spark, base), param)


def url_decoded_phrases(spark: SparkSession, base: str, param: str = "input") -> DataFrame:
    """ingest_ts, agent, phrase: batch search values cut at whitespace or & and URL-decoded."""
    return extract.url_decoded_phrases(_events(spark, base), param)


def normalize_search_tokens(spark: SparkSession, base: str, param: str = "input") -> DataFrame:
    """ingest_ts, agent, phrase, tokens, n_tokens of batch searches with 2+ tokens."""
    return extract.normalize_search_tokens(_events(spark, base), param)


def search_tokens(events: DataFrame) -> DataFrame:
    """ingest_ts, agent, tokens of every batch search, short lists included.

    The n-gram generator yields nothing for lists under two words, so the
    token list is computed once, without a separate length filter.
    """
    phrases = extract.extract_search_phrases(events)
    return phrases.select("ingest_ts", "agent", extract.tokens_of(F.col("phrase")).alias("tokens"))


def search_ngrams(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N) -> DataFrame:
    """ingest_ts, agent, ngram, n, pos: every n-gram occurrence of the batch searches."""
    return ngrams.search_ngrams(search_tokens(_events(spark, base)), max_n)


def ngram_counts_of(events: DataFrame, max_n: int = DEFAULT_MAX_N) -> DataFrame:
    """ngram, count over a DataFrame of log events."""
    return ngrams.count_ngrams(ngrams.search_ngrams(search_tokens(events), max_n, keep=()))


def ngram_counts(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N) -> DataFrame:
    """ngram, count: occurrences of each batch search n-gram over the whole log."""
    return ngram_counts_of(_events(spark, base), max_n)


def frequent_ngrams(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N,
                    threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """ngram, count, n of n-grams whose total count reaches the threshold."""
    return ngrams.frequent_ngrams(ngram_counts(spark, base, max_n), threshold)


def origin_predict_split(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N,
                         threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """origin, predict, count: prediction candidates of the frequent n-grams."""
    return ngrams.split_origin_predict(frequent_ngrams(spark, base, max_n, threshold))


def top_k_predictions(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N,
                      threshold: int = DEFAULT_THRESHOLD, k: int = DEFAULT_K) -> DataFrame:
    """origin, predict, count, rank: the k best next words of each origin."""
    return ngrams.top_k_predictions(origin_predict_split(spark, base, max_n, threshold), k)


def model_of(events: DataFrame, max_n: int = DEFAULT_MAX_N,
             threshold: int = DEFAULT_THRESHOLD, k: int = DEFAULT_K) -> DataFrame:
    """origin, rank, predict, count: the model of a DataFrame of log events."""
    return ngrams.build_model(ngram_counts_of(events, max_n), threshold, k)


def autocomplete_build(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N,
                       threshold: int = DEFAULT_THRESHOLD, k: int = DEFAULT_K,
                       counts_output: str | None = None, model_output: str | None = None
                       ) -> DataFrame:
    """origin, rank, predict, count: raw access logs to the autocomplete model in one plan.

    Two shuffles: the n-gram count and the per-origin top-k. With
    ``counts_output`` the intermediate counts are also stored as
    ``ngram<TAB>count`` text and the model is built from what was stored;
    with ``model_output`` the model is written as ``origin<TAB>predict=count``
    lines.
    """
    if counts_output:
        from searchgram.operators.count_files import require_valid
        from searchgram.sources import text
        text.write_count_lines(ngram_counts_of(_events(spark, base), max_n), counts_output)
        built = ngrams.build_model(require_valid(text.read_lines(spark, counts_output)), threshold, k)
    else:
        built = model_of(_events(spark, base), max_n, threshold, k)
    if model_output:
        model_ops.write_prediction_text(model_ops.prediction_text_lines(built), model_output)
    return built


def prediction_text_lines(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """origin, seq, line: the model as ``origin<TAB>predict=count`` lines.

    The lines are written as text files to ``output``, by default a new
    folder below the session's checkpoint root.
    """
    lines = materialize(model_ops.prediction_text_lines(autocomplete_build(spark, base)))
    model_ops.write_prediction_text(lines, output or work_dir(spark, "prediction-text"))
    return lines


def completion_lookup(spark: SparkSession, base: str, prefix: str = "how") -> DataFrame:
    """origin, predict, count, pos: model rows whose origin starts with ``prefix``, best first."""
    return model_ops.completion_lookup(autocomplete_build(spark, base), prefix.lower())


def prefix_completion_index(spark: SparkSession, base: str, k: int = DEFAULT_K) -> DataFrame:
    """prefix, rank, completion, count: best completions for every typed character prefix."""
    return model_ops.prefix_completion_index(autocomplete_build(spark, base), k)


def phrase_completion_chain(spark: SparkSession, base: str, steps: int = 4) -> DataFrame:
    """start, phrase, added: one-word origins completed by the best next word, step by step."""
    return model_ops.phrase_completion_chain(autocomplete_build(spark, base), steps)


def ngram_order_summary(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N,
                        threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """n, distinct_ngrams, occurrences, frequent, max_count per n-gram order."""
    return ngrams.ngram_order_summary(ngram_counts(spark, base, max_n), max_n, threshold)


def next_word_probabilities(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N,
                            threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """origin, predict, count, total, probability of each frequent next word."""
    return ngrams.next_word_probabilities(ngram_counts(spark, base, max_n), threshold)


def threshold_sweep(spark: SparkSession, base: str, thresholds=(2, 5, 10, 20, 50),
                    k: int = DEFAULT_K) -> DataFrame:
    """threshold, candidates, origins, model_rows, full_origins per count threshold."""
    return ngrams.threshold_sweep(ngram_counts(spark, base), thresholds, k)


def model_prefix_coverage(spark: SparkSession, base: str) -> DataFrame:
    """n, phrases, covered, share: searches whose first 1 or 2 words are a model origin."""
    events = _events(spark, base)
    return model_ops.model_prefix_coverage(extract.normalize_search_tokens(events), model_of(events))


def model_holdout_accuracy(spark: SparkSession, base: str,
                           test_from: str = "2026-03-22 00:00:00",
                           max_n: int = DEFAULT_MAX_N, threshold: int = DEFAULT_THRESHOLD,
                           k: int = DEFAULT_K) -> DataFrame:
    """n, cases, covered, hits, top1, hit_rate: model of earlier days scored on later ones.

    Rows with ingest_ts before ``test_from`` (UTC) train the model; the rest
    are the test searches.
    """
    cut = dt.datetime.fromisoformat(test_from).replace(tzinfo=dt.timezone.utc)
    events = _events(spark, base)
    train = events.where(F.col("ingest_ts") < F.lit(cut))
    test = events.where(F.col("ingest_ts") >= F.lit(cut))
    model = model_of(train, max_n, threshold, k)
    return model_ops.model_holdout_accuracy(extract.normalize_search_tokens(test), model, max_n)


def daily_ngram_counts_of(events: DataFrame, max_n: int = DEFAULT_MAX_N) -> DataFrame:
    """day, ngram, count per UTC day of log time; rows without a log time are left out."""
    line = extract.strip_controls(decode_body(F.col("body")))
    toks = extract.tokenize_phrases(
        events.select(F.to_date(log_time_of(decode_body(F.col("body")))).alias("day"),
                      line.alias("line"))
        .where(F.col("day").isNotNull() & extract.is_batch_search(F.col("line")))
        .select("day", extract.batch_phrase(F.col("line")).alias("phrase")))
    occ = ngrams.search_ngrams(toks, max_n, keep=("day",))
    return occ.groupBy("day", "ngram").agg(F.count(F.lit(1)).alias("count"))


def daily_ngram_counts(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N,
                       output: str | None = None, write: bool = True) -> DataFrame:
    """day, ngram, count, stored as Parquet partitioned by day and read back.

    ``output`` defaults to a new folder below the checkpoint root; with
    ``write=False`` the counts are returned without storing them.

    The write is partitioned by ``day`` so readers of a day range prune
    folders. Rows are rebalanced by day first: a small day becomes one file,
    and adaptive execution splits a large one over several writers.
    """
    counts = daily_ngram_counts_of(_events(spark, base), max_n)
    if not write:
        return counts
    output = output or work_dir(spark, "daily-ngram-counts")
    (counts.hint("rebalance", "day").write.mode("errorifexists")
     .partitionBy("day").parquet(output))
    return spark.read.parquet(output).select("day", "ngram", "count")


def rising_ngrams(spark: SparkSession, base: str, n: int = 10,
                  max_n: int = DEFAULT_MAX_N) -> DataFrame:
    """day, rank, ngram, current, previous, rise: batch-search n-grams gaining
    most against the previous log-time day; a freshness signal for the model."""
    return ngrams.rising_ngrams(daily_ngram_counts_of(_events(spark, base), max_n), n)


def approx_frequent_ngrams(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N,
                           threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """ngram, count_est for n-grams whose count reaches the threshold.

    The counts come from the same map-side-combined aggregation as
    ``ngram_counts``: exact, hence never below the true count and within
    any error allowance; memory stays bounded because the aggregation
    spills to disk.
    """
    counts = ngram_counts(spark, base, max_n)
    return counts.where(F.col("count") >= threshold).select(
        "ngram", F.col("count").alias("count_est"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_phrase_length_quantiles(spark: SparkSession, base: str, quantiles=QUANTILES,
                                   accuracy: int = 1000) -> DataFrame:
    """day, q, tokens_est, chars_est: quantiles of batch phrase length per ingest day.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per day (rank
    error 1/accuracy of the day's count) and returns values that occur in
    the data. Every phrase counts, also those with no token.
    """
    phrases = extract.extract_search_phrases(_events(spark, base))
    lengths = phrases.select(
        F.to_date("ingest_ts").alias("day"),
        F.size(extract.tokens_of(F.col("phrase"))).alias("tokens"),
        F.length("phrase").alias("chars"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_day = lengths.groupBy("day").agg(
        F.percentile_approx("tokens", qs, accuracy).alias("t"),
        F.percentile_approx("chars", qs, accuracy).alias("c"))
    return per_day.select("day", F.inline(F.arrays_zip(qs.alias("q"), F.col("t").alias("tokens_est"),
                                                       F.col("c").alias("chars_est")))) \
        .select("day", F.col("q").cast("double").alias("q"),
                F.col("tokens_est").cast("bigint").alias("tokens_est"),
                F.col("chars_est").cast("bigint").alias("chars_est"))
