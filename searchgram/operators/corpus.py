"""The question corpus the replay tool sends as batch searches.

Each corpus line is ``id,"question one","question two"``. The replay tool
splits a line at every ``,"`` and sends the two questions only when exactly
three pieces come out; the rest is reported or skipped. These operators do
the same split and turn the questions straight into search phrases, without
the HTTP round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchgram.operators.extract import extract_search_phrases, tokenize_phrases
from searchgram.operators.ngrams import count_ngrams, search_ngrams


def _question(piece):
    # A trailing carriage return first, then one closing quote.
    no_cr = F.regexp_replace(piece, "\r\\z", "")
    return F.regexp_replace(no_cr, '"\\z', "")


def triage_question_pairs(lines: DataFrame) -> DataFrame:
    """line_no, status, id, question1, question2.

    status is ``ok`` for exactly three pieces, ``short`` for fewer and
    ``irregular`` for more; only ok lines get id and questions.
    """
    parts = F.split(F.col("line"), ',"', -1)
    n = F.size(parts)
    status = F.when(n == 3, "ok").when(n < 3, "short").otherwise("irregular")
    ok = n == 3
    return lines.select(
        "line_no",
        status.alias("status"),
        F.when(ok, F.get(parts, 0)).alias("id"),
        F.when(ok, _question(F.get(parts, 1))).alias("question1"),
        F.when(ok, _question(F.get(parts, 2))).alias("question2"),
    )


def unpivot_question_pairs(pairs: DataFrame) -> DataFrame:
    """line_no, slot, phrase: each ok pair as two search phrases (slot 1 and 2)."""
    ok = pairs.where(F.col("status") == "ok")
    return ok.select("line_no", F.inline(F.array(
        F.struct(F.lit(1).alias("slot"), F.col("question1").alias("phrase")),
        F.struct(F.lit(2).alias("slot"), F.col("question2").alias("phrase")))))


def question_phrases(lines: DataFrame) -> DataFrame:
    """line_no, slot, phrase, tokens for each question of an ok line with 2+ tokens."""
    phrases = unpivot_question_pairs(triage_question_pairs(lines))
    return tokenize_phrases(phrases).select("line_no", "slot", "phrase", "tokens")


def question_ngram_counts(lines: DataFrame, max_n: int = 3) -> DataFrame:
    """ngram, count over the questions of all ok lines, as if each was replayed once."""
    return count_ngrams(search_ngrams(question_phrases(lines), max_n, keep=()))


def logged_text(text: Column) -> Column:
    """A request's text as the web server logs it: ``"`` and each UTF-8 byte outside 0x20-0x7E become ``\\xHH``."""
    # One character stands for each byte.
    letters = F.split(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"), "")
    escaped = F.transform(letters, lambda c: F.when(c.rlike(r'[\x20\x21\x23-\x7E]') | (c == ""), c)
                          .otherwise(F.concat(F.lit("\\x"), F.lpad(F.hex(F.ascii(c)), 2, "0"))))
    return F.when(text.rlike(r'[^\x20\x21\x23-\x7E]'), F.array_join(escaped, "")).otherwise(text)


def reconcile_replay(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """text, sent, received: questions of the corpus against batch searches in the log, both as joined tokens.

    A question is cut at its first ``=``, as a logged value is. Both sides are
    counted before they meet.
    """
    questions = unpivot_question_pairs(triage_question_pairs(pairs)) \
        .select(F.substring_index(logged_text(F.col("phrase")), "=", 1).alias("phrase"))

    def counted(phrases: DataFrame, sent: int) -> DataFrame:
        return (tokenize_phrases(phrases).groupBy(F.array_join("tokens", " ").alias("text")).agg(F.count(F.lit(1)).alias("n"))
                .select("text", (F.col("n") * sent).alias("sent"), (F.col("n") * (1 - sent)).alias("received")))

    both = counted(questions, 1).union(counted(extract_search_phrases(events).select("phrase"), 0))
    return both.groupBy("text").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
