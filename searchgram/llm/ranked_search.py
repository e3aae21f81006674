"""The best documents for each of a set of questions, ranked by shared terms.

Only terms that some question holds matter, so each document shrinks to a
short list of them, most frequent term first. Sorted, those lists form a
trie in which documents share the paths of their frequent terms. Each subtree
knows how often one of its documents holds each term at most, and how short
its shortest document is. That bounds the scores of all its documents, so a
search leaves out every subtree that can't reach the best ones found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchgram.session import work_dir

TOP = 50
# Documents that are scored at once, and documents in a trie.
LEAF = 128
TRIE = 16_384
# Bytes of questions answered in one pass over the documents.
QUESTIONS = 500_000

# A-Z become lower-case; ASCII characters other than letters and digits part terms.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8: runs of ASCII letters and digits and of characters outside ASCII."""
    return (text or "").encode().translate(FOLD).split()


def gain(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight: more if it is frequent, less in long documents."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


class Trie:
    """Term lists of documents in sorted order, where a subtree is a range of documents.

    The lists lie one after another in ``terms`` and ``counts``; ``sizes`` are
    their lengths and ``lengths`` the length numbers of the documents.
    """

    def __init__(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, n_terms: int):
        ends = np.cumsum(sizes)
        # As big-endian numbers, lists compare byte by byte.
        data = terms.astype(">u4").tobytes()
        keys = [data[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
        self.order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        shift = (ends - sizes)[self.order]
        self.sizes, self.lengths = sizes[self.order], lengths[self.order]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        places = np.arange(len(terms)) + np.repeat(shift - self.starts[:-1], self.sizes)
        self.terms, self.counts = terms[places], counts[places]
        self.gains = gain(self.counts, np.repeat(self.lengths, self.sizes))
        self.n_terms = n_terms
        self.ranges: list[tuple[int, int]] = []
        self.children: list[np.ndarray] = []
        self.bounds: list[np.ndarray] = []
        self.root = self.grow(0, len(keys), 0)

    def node(self, first: int, last: int, children: Iterable[int] = ()) -> int:
        """Add a subtree with its bound: the gain of its highest count of each term in its shortest document."""
        own = slice(self.starts[first], self.starts[last])
        most = np.zeros(self.n_terms, np.int64)
        np.maximum.at(most, self.terms[own], self.counts[own])
        self.bounds.append(gain(most, self.lengths[first:last].min()).astype(np.int32))
        self.ranges.append((first, last))
        self.children.append(np.array(list(children), np.int64))
        return len(self.ranges) - 1

    def leaves(self, first: int, last: int) -> list[int]:
        return [self.node(at, min(at + LEAF, last)) for at in range(first, last, LEAF)]

    def grow(self, first: int, last: int, depth: int) -> int:
        """Add the subtree of the documents from ``first`` to ``last`` (exclusive), which share ``depth`` terms.

        A branch that holds most of the documents adds its own branches to
        this node, so each further level has at most half as many documents.
        """
        if last - first <= LEAF:
            return self.node(first, last)
        children, heavy = [], (first, last)
        while heavy:
            low, high = heavy
            heavy = None
            longer = self.sizes[low:high] > depth
            branch = np.full(high - low, -1, np.int64)
            branch[longer] = self.terms[self.starts[low:high][longer] + depth]
            borders = [low, *(np.flatnonzero(np.diff(branch)) + low + 1).tolist(), high]
            depth += 1
            small = low
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                if b - a > LEAF and branch[a - low] >= 0:
                    children += self.leaves(small, a)
                    small = b
                    if 2 * (b - a) > last - first:
                        heavy = (a, b)
                    else:
                        children.append(self.grow(a, b, depth))
            children += self.leaves(small, high)
        return self.node(first, last, children)

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
        """The ``top`` best rows (score, id) among ``best`` and the documents, given a question's terms and weights.

        Depth first, the most promising subtree first.
        """
        weight_of = np.zeros(self.n_terms, np.int64)
        weight_of[terms] = weights
        stack = [(int(self.table[self.root, terms] @ weights), self.root)]
        while stack:
            bound, node = stack.pop()
            if bound <= 0 or len(best) == top and bound < best[-1, 0]:
                continue
            children = self.children[node]
            if len(children):
                bounds = self.table[children[:, None], terms] @ weights
                order = np.argsort(bounds)
                stack += zip(bounds[order].tolist(), children[order].tolist(), strict=True)
                continue
            first, last = self.ranges[node]
            starts = self.starts[first : last + 1]
            own = slice(starts[0], starts[-1])
            sums = np.concatenate([[0], np.cumsum(weight_of[self.terms[own]] * self.gains[own])])[starts - starts[0]]
            scores = np.diff(sums)
            good = np.flatnonzero(scores >= max(1, best[-1, 0] if len(best) == top else 1))
            if len(good):
                best = np.concatenate([best, np.stack([scores[good], ids[self.order[first + good]]], 1)])
                best = best[np.lexsort((best[:, 1], -best[:, 0]))[:top]]
        return best

    @property
    def table(self) -> np.ndarray:
        """The bounds of all subtrees, by subtree and term."""
        if isinstance(self.bounds, list):
            self.bounds = np.stack(self.bounds)
        return self.bounds


def term_lists(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms and, for those in ``numbers``, their numbers and counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, counts, ends = [], [], [], [0]
            for value in batch.column(1):
                held = Counter(terms_of(value.as_py()))
                totals.append(held.total())
                known = [(numbers[t], n) for t, n in held.items() if t in numbers]
                terms += [t for t, _ in known]
                counts += [n for _, n in known]
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def search(docs: DataFrame, questions: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id, score: the ``top`` documents for each question, the best first.

    ``docs`` has doc_id (a whole number) and text, ``questions`` item_id and
    text; other columns are ignored. Equal scores are ordered by doc_id. A
    question without terms, or whose terms no document holds, has no rows;
    rows that repeat an item_id make one question. Documents without an id
    count in the statistics and are not returned. Large sets of questions are
    answered in several passes over the documents.
    """
    size = questions.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUESTIONS) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_search(docs, questions.filter(part == number), top) for number in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _search(docs: DataFrame, questions: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    asked: dict[int | None, set[bytes]] = {}
    for row in questions.select("item_id", "text").collect():
        asked.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
    numbers = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    path = work_dir(spark, "term-lists")
    term_lists(docs.select(F.col("doc_id").cast("long"), "text"), numbers).write.parquet(path)
    lists = spark.read.parquet(path)

    total = lists.filter("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 1
    held = np.zeros(len(numbers), np.int64)
    for row in lists.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    place = np.empty(len(numbers), np.int64)
    place[np.argsort(-held, kind="stable")] = np.arange(len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    plan = []
    for own in asked.values():
        terms = np.array([numbers[t] for t in own if held[numbers[t]] and weights[numbers[t]]], np.int64)
        plan.append((place[terms], weights[terms]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 2), np.int64) for _ in plan]

        def ask(group: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(group).combine_chunks()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
            terms = place[table["terms"].combine_chunks().flatten().to_numpy()]
            order = np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))
            lengths = 50 + 50 * table["n"].to_numpy() * n_docs // n_terms
            trie = Trie(terms[order], table["counts"].combine_chunks().flatten().to_numpy()[order], sizes, lengths, len(place))
            ids = table["doc_id"].to_numpy()
            for number, (own, own_weights) in enumerate(plan):
                best[number] = trie.search(own, own_weights, ids, best[number], top)

        group, rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), TRIE):
                group.append(batch.slice(start, TRIE))
                rows += len(group[-1])
                if rows >= TRIE:
                    ask(group)
                    group, rows = [], 0
        if rows:
            ask(group)
        sizes = [len(b) for b in best]
        if sum(sizes):
            rows = np.concatenate(best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(plan)), sizes)), pa.array(rows[:, 1]), pa.array(rows[:, 0])],
                ["question", "doc_id", "score"])

    hits = (lists.filter(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
            .mapInArrow(answer, "question long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.col("score").desc(), "doc_id"))
    ids = spark.createDataFrame(list(enumerate(asked)), f"question long, item_id {questions.schema['item_id'].dataType.simpleString()}")
    return (hits.withColumn("rank", rank).filter(F.col("rank") <= top).join(F.broadcast(ids), "question")
            .select("item_id", "rank", "doc_id", "score"))
