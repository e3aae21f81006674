"""Question-corpus jobs over ``question_pairs``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from searchgram.operators import corpus
from searchgram.sources import tables

log = logging.getLogger(__name__)


def question_pair_triage(spark: SparkSession, base: str, report: bool = True) -> DataFrame:
    """line_no, status, id, question1, question2 of every corpus line.

    With ``report`` the number of irregular lines (more than three pieces,
    which the replay skips) is logged.
    """
    triaged = corpus.triage_question_pairs(tables.question_pairs(spark, base))
    if report:
        log.info("question corpus: %d irregular lines", irregular_line_count(triaged))
    return triaged


def irregular_line_count(triaged: DataFrame) -> int:
    """Number of lines the replay split cannot use (more than three pieces)."""
    return triaged.where("status = 'irregular'").count()


def question_phrases(spark: SparkSession, base: str) -> DataFrame:
    """line_no, slot, phrase, tokens of the questions of ok lines."""
    return corpus.question_phrases(tables.question_pairs(spark, base))


def question_ngram_counts(spark: SparkSession, base: str, max_n: int = 3) -> DataFrame:
    """ngram, count over the corpus, as if every ok pair was replayed once."""
    return corpus.question_ngram_counts(tables.question_pairs(spark, base), max_n)


def replay_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """text, sent, received: how often each question was sent and how often it reached the log."""
    return corpus.reconcile_replay(tables.question_pairs(spark, base), tables.log_events(spark, base))
