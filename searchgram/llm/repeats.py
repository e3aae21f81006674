"""Removal of passages that an earlier document already holds.

Passages are found by doubling: windows of few words are compared first, and
only those that occur in another document are extended to twice their
length, until the length asked for is reached or none is left. Most windows
of a text thus drop out while they are short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchgram.llm.text import word_hashes, without, words
from searchgram.llm.windows import list_values, window_hashes

WORDS = 13
# The first windows have at most so many words.
FIRST_WORDS = 7


def window_lengths(length: int) -> list[int]:
    """The lengths to compare, each at most twice the one before."""
    lengths = [length]
    while lengths[0] > FIRST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def anchors(short: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the place of the smallest one (the first, if several are equal).

    Equal long windows have equal short ones at the same place, so it is
    enough to compare these.
    """
    return np.lib.stride_tricks.sliding_window_view(short, width).argmin(axis=1) + np.arange(len(short) - width + 1)


def candidates(text: np.ndarray, shared: np.ndarray, lengths: list[int], level: int) -> np.ndarray:
    """Hashes of the windows of ``lengths[level]`` words that may occur in another document.

    ``shared`` holds the hashes of the level before that do.
    """
    length = lengths[level]
    if level == 0:
        short = window_hashes(text, length)
        if len(lengths) == 1:
            return short
        width = lengths[1] - length + 1
        return short[np.unique(anchors(short, width))] if len(short) >= width else short[:0]
    if not len(shared):
        return text[:0]
    short, width = window_hashes(text, lengths[level - 1]), length - lengths[level - 1] + 1
    if len(short) < width:
        return text[:0]
    known = np.isin(short, shared)
    fits = known[anchors(short, width)] if level == 1 else known[: len(short) - width + 1] & known[width - 1 :]
    return window_hashes(text, length)[fits]


def in_other_documents(texts: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """For each document (_doc) the hashes (``_shared``) of this level's windows that other documents hold too.

    At the last level only those count that a smaller _doc holds. ``texts``
    has _doc, _words and ``_shared`` of the level before. Every batch of
    documents settles its own repeats and passes on one row for each window,
    the one of its smallest document. A passage found in very many documents
    therefore makes few rows that must meet in one task.
    """
    last = level == len(lengths) - 1

    def first_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            found = [np.unique(candidates(w, e, lengths, level)) for w, e in
                     zip(list_values(batch.column(1)), list_values(batch.column(2)), strict=True)]
            hashes = np.concatenate([np.empty(0, np.uint64), *found])
            owners = np.repeat(docs, [len(f) for f in found])
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, int)
            sizes = np.diff(np.append(starts, len(hashes)))
            repeated = owners > np.repeat(owners[starts], sizes)
            kept = repeated if last else np.repeat(sizes > 1, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (hashes.view(np.int64), owners, repeated, kept)], ["window", "_doc", "repeated", "kept"])

    rows = texts.select("_doc", "_words", "_shared").mapInArrow(
        first_in_batch, "window long, _doc long, repeated boolean, kept boolean")
    # Settled rows form groups of their own, so they spread over the tasks.
    order = Window.partitionBy("window", F.when(F.col("repeated"), F.col("_doc"))).orderBy("_doc")
    met = F.rank().over(order) > 1
    if not last:
        met = met | F.lead("_doc").over(order).isNotNull()
    return (rows.withColumn("met", met).filter("kept or met")
            .groupBy("_doc").agg(F.collect_set("window").alias("_shared")))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = WORDS) -> DataFrame:
    """Remove from ``text`` each word within a window of ``length`` words that a document with a smaller id holds too.

    Windows are judged on the texts as given. The kept words are joined by
    one space. ``n_words`` (before) and ``n_removed`` are added, or replaced.
    A null, blank or short text loses nothing. Rows that repeat an id count
    as one document; those without an id come after all others, as one. Ids
    are whole numbers.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    lengths = window_lengths(length)
    texts = docs.select(*kept)
    number = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))
    no_hashes = F.array().cast("array<bigint>")

    def with_shared(found: DataFrame | None) -> DataFrame:
        """The texts with their words' hashes; those that share nothing need none after the first level.

        All levels join the same columns, so Spark shuffles the texts once.
        """
        if found is None:
            return texts.select("*", number.alias("_doc"), no_hashes.alias("_shared"), word_hashes(F.col(text)).alias("_words"))
        found = found.withColumnRenamed("_doc", "_holder")
        return (texts.join(found, number == F.col("_holder"), "left").withColumn("_doc", number)
                .withColumn("_words", F.when(F.col("_shared").isNotNull(), word_hashes(F.col(text)))).drop("_holder"))

    found = None
    for level in range(len(lengths)):
        found = in_other_documents(with_shared(found), lengths, level)

    @F.arrow_udf("array<struct<first:int,last:int>>")
    def covered(all_words: pa.Array, all_shared: pa.Array) -> pa.Array:
        firsts, lasts, counts = [], [], [0]
        for own, shared in zip(list_values(all_words), list_values(all_shared), strict=True):
            starts = np.flatnonzero(np.isin(window_hashes(own, length), shared)) if len(shared) else np.empty(0, int)
            # Windows that overlap or touch make one span.
            new = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
            firsts.append(starts[new])
            lasts.append(starts[np.append(new[1:] - 1, len(starts) - 1)] + length if len(starts) else starts)
            counts.append(len(new))
        spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int32)) for x in (firsts, lasts)], ["first", "last"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), spans)

    lost = F.aggregate("_spans", F.lit(0), lambda n, s: n + s["last"] - s["first"])
    return (with_shared(found).withColumn("_spans", covered("_words", "_shared"))
            .withColumn("_words", words(F.col(text)))
            .withColumn("n_words", F.size("_words").cast("long")).withColumn("n_removed", lost.cast("long"))
            .withColumn(text, F.array_join(without("_words", "_spans"), " ")).select(*kept, "n_words", "n_removed"))
