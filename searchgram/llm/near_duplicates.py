"""Documents whose sets of five-word shingles are alike.

Candidates come from MinHash signatures cut into bands of equal length: texts
with much in common agree in all values of at least one band, which gives them
a common prefix. Candidates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchgram.llm.graph import components
from searchgram.llm.tables import saved, scratch_folder, with_ids
from searchgram.llm.text import word_hashes
from searchgram.llm.windows import MULTIPLIER, list_values, window_hashes
from searchgram.session import checkpoint_root

SHINGLE = 5
THRESHOLD = 0.8
HASHES = 128
RECALL = 0.999
# Texts and characters in each part of a class whose links are counted together.
PART_TEXTS = 500
PART_CHARS = 4_000_000
# Unsettled texts under a prefix from which on they are compared in such parts, not as pairs.
CROWD = 100


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text; one with fewer than five words has a single one."""
    return np.unique(window_hashes(words, min(SHINGLE, max(len(words), 1))))


def identity(own: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two sums over the shingles of a text that identify their set."""
    return own.sum(), (own * (own >> np.uint64(31))).sum()


def prefix_length(threshold: float, hashes: int = HASHES, recall: float = RECALL) -> int:
    """The longest band with which a pair of similarity ``threshold`` is still found with chance ``recall``.

    Shorter bands agree more often, and the signature has more of them.
    """
    length = hashes
    while length > 1 and 1 - (1 - threshold**length) ** (hashes // length) < recall:
        length -= 1
    return length


def band_hashes(least: np.ndarray, size: int) -> np.ndarray:
    """A hash for each band of ``size`` values of each signature in ``least``; equal values in different bands differ."""
    bands = least.shape[1] // size
    values = least[:, : bands * size].reshape(-1, bands, size).view(np.uint32).astype(np.uint64)
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(least), 1))
    for i in range(size):
        out = (out + values[:, :, i]) * MULTIPLIER
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


def signatures(texts: DataFrame, size: int) -> DataFrame:
    """(_doc, set_a, set_b, prefixes, sketch) for each text (_doc, _words) with a word.

    Two sums over the shingles identify the set. The signature, the smallest
    value of each of 128 hash functions, is kept as a hash of each band of
    ``size`` values, and as a sketch with two bits of each value: the lowest
    bits in two numbers, the next ones in two more.
    """
    random = np.random.default_rng(20)
    factors = random.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**63, HASHES, np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, sets, found = [], [], []
            for doc, words in zip(batch.column(0).to_numpy(), list_values(batch.column(1)), strict=True):
                if not len(words):
                    continue
                own = shingles(words)
                least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
                for start in range(0, len(own), 1024):
                    values = own[start : start + 1024, None] * factors
                    values += shifts
                    np.minimum(least, values.min(axis=0), out=least)
                docs.append(doc)
                sets.append(identity(own))
                found.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
            sums = np.array(sets, np.uint64).reshape(-1, 2).view(np.int64)
            least = np.array(found, np.int32).reshape(-1, HASHES)
            bits = np.packbits(np.concatenate([least & 1, least >> 1 & 1], axis=1).astype(np.uint8), axis=1)
            prefixes = band_hashes(least, size)
            ends = pa.array(np.arange(len(docs) + 1, dtype=np.int32) * prefixes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
                 pa.ListArray.from_arrays(ends, pa.array(prefixes.ravel())),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(docs) + 1, dtype=np.int32) * 4), pa.array(bits.view(np.int64).ravel()))],
                ["_doc", "set_a", "set_b", "prefixes", "sketch"])

    return texts.mapInArrow(sign, "_doc long, set_a long, set_b long, prefixes array<long>, sketch array<long>")


def alike(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts have at least the similarity ``threshold``."""

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(list_values(left), list_values(right), strict=True):
            a, b = shingles(a), shingles(b)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(shared / (len(a) + len(b) - shared))
        return pa.array(out, pa.float64())

    # Pairs are few bytes but much work, so they are spread by number.
    pairs = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    left = pairs.join(texts, F.col("a") == F.col("_doc")).select("a", "b", F.col("_text").alias("_left"))
    both = left.join(texts, F.col("b") == F.col("_doc"))
    return both.filter(similarity(word_hashes(F.col("_left")), word_hashes(F.col("_text"))) >= threshold).select("a", "b")


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(holder, shingles) for each of ``texts``; the holder is its id and a hash of the text, as an id may have several."""

    @F.arrow_udf("array<long>")
    def listed(words: pa.Array) -> pa.Array:
        found = [shingles(w).view(np.int64) for w in list_values(words)]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *found])))

    return texts.select(F.struct("_doc", F.xxhash64("_text").alias("copy")).alias("holder"),
                        listed(word_hashes(F.col("_text"))).alias("shingles"))


def shared_shingles(sets: DataFrame) -> DataFrame:
    """(_doc, shared, own) for each of ``sets``: its shingles that another one holds too, and those it alone holds."""
    single = (sets.select("holder", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("holders"), F.min("holder").alias("holder")).filter("holders = 1")
              .groupBy("holder").agg(F.count(F.lit(1)).alias("own")))
    own = F.coalesce("own", F.lit(0))
    return sets.join(single, "holder", "left").select("holder._doc", (F.size("shingles") - own).alias("shared"), own.alias("own"))


def may_be_alike(threshold: float) -> Column:
    """Whether structs ``l`` and ``r`` (class, shared, own, sketch) can be a new link between classes.

    Shingles that one text alone holds bound the similarity from above. The
    sketches estimate it; 4.5 standard deviations below ``threshold`` leave
    out fewer than one link in 10,000.
    """
    differ = (1 - threshold) * 3 / 4
    most = HASHES * differ + 4.5 * (HASHES * differ * (1 - differ)) ** 0.5
    return F.expr(f"""l.class <> r.class
        AND least(l.shared, r.shared) >= {threshold} * (l.own + r.own + greatest(l.shared, r.shared))
        AND bit_count((l.sketch[0] ^ r.sketch[0]) | (l.sketch[2] ^ r.sketch[2]))
          + bit_count((l.sketch[1] ^ r.sketch[1]) | (l.sketch[3] ^ r.sketch[3])) <= {most}""")


def unsettled(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``placed`` (prefix, _doc, ...) whose prefix joins several of ``classes`` (node, component), with their ``class``."""
    rows = (placed.join(classes, placed["_doc"] == classes["node"], "left")
            .select(placed["*"], F.coalesce("component", "_doc").alias("class")))
    mixed = rows.groupBy("prefix").agg(F.min("class").alias("least"), F.max("class").alias("most")).filter("least < most")
    return rows.join(mixed.select("prefix"), "prefix").checkpoint()


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each one of ``right``."""
    sets = left + right
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # Shingles of a single set are in no intersection.
    often = np.bincount(column, minlength=len(values)) > 1
    row, column = row[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), min(4096, column[-1] + 1 - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        out += held[: len(left)] @ held[len(left) :].T
    return out


def crowd_links(rest: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b): links between the classes of crowded prefixes, given as (prefix, _doc, class, shared, own).

    Most texts of a crowd share several prefixes, so prefixes with a text in
    common count as one crowd, which holds each text once. It is dealt into
    parts; each two parts meet in a block of their own, which compares all their
    sets at once and returns a link for two classes at most.
    """
    firsts = rest.groupBy("prefix").agg(F.min("_doc").alias("a"))
    joined = components(rest.join(firsts, "prefix").select("a", F.col("_doc").alias("b")))
    texts = (rest.drop("prefix").distinct().join(joined, F.col("_doc") == F.col("node"), "left")
             .withColumn("crowd", F.coalesce("component", "_doc")).drop("node", "component"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_TEXTS, F.sum(F.col("shared") + F.col("own")) * 6 / PART_CHARS)).cast("int")
    texts = texts.join(texts.groupBy("crowd").agg(parts.alias("parts")), "crowd")

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        part, low, high, docs, classes = (block[c].to_numpy() for c in ("part", "low", "high", "_doc", "class"))
        held = list_values(block["shingles"].chunk(0))
        left, right = np.flatnonzero(part == low[0]), np.flatnonzero(part == high[0])
        shared = shared_counts([held[i] for i in left], [held[i] for i in right]).astype(np.float64)
        sizes = np.array([len(h) for h in held])
        linked = (shared / (sizes[left][:, None] + sizes[right] - shared) >= threshold) & (classes[left][:, None] != classes[right])
        a, b = np.nonzero(linked)
        once = np.unique(np.stack([classes[left[a]], classes[right[b]]]), axis=1, return_index=True)[1]
        ends = np.sort(np.stack([docs[left[a[once]]], docs[right[b[once]]]]), axis=0)
        return pa.table({"a": ends[0], "b": ends[1]})

    met = (texts.join(sets.select("holder._doc", "shingles"), "_doc").withColumn("part", F.expr("int(pmod(xxhash64(_doc), parts))"))
           .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
           .select("crowd", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "_doc", "class", "shingles"))
    return met.groupBy("crowd", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def count_links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(set_a, set_b, n_links) for the ``texts`` of each class of three or more in ``members`` (node, component).

    All texts of a class are compared with each other. A large class is dealt
    into parts; each two parts meet in a block of their own, which returns a
    count for each text and no pairs.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(words) for words in list_values(batch.column(2))]
            sums = np.array([identity(own) for own in found], np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["component", "parts", "set_a", "set_b", "shingles"])

    def count(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        part, low, high, set_a, set_b = (block[c].to_numpy() for c in ("part", "low", "high", "set_a", "set_b"))
        # Repeated rows of a document hold the same set.
        once = np.unique(np.stack([set_a, set_b]), axis=1, return_index=True)[1]
        held = list_values(block["shingles"].chunk(0))
        left, right = once[part[once] == low[0]], once[part[once] == high[0]]
        shared = shared_counts([held[i] for i in left], [held[i] for i in right])
        sizes = np.array([len(h) for h in held])
        found = shared / (sizes[left][:, None] + sizes[right] - shared.astype(np.float64)) >= threshold
        if low[0] == high[0]:
            rows, counts = left, found.sum(axis=1) - 1
        else:
            rows, counts = np.concatenate([left, right]), np.concatenate([found.sum(axis=1), found.sum(axis=0)])
        return pa.table({"set_a": set_a[rows], "set_b": set_b[rows], "n_links": counts.astype(np.int64)})

    on = F.col("_doc") == F.col("node")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_TEXTS, F.sum("chars") / PART_CHARS)).cast("int")
    large = (texts.select("_doc", F.length("_text").alias("chars")).join(members, on).groupBy("component")
             .agg(F.count(F.lit(1)).alias("size"), parts.alias("parts")).filter("size > 2").drop("size"))
    sets = (texts.join(members.join(large, "component"), on).select("component", "parts", word_hashes(F.col("_text")).alias("_words"))
            .mapInArrow(listed, "component long, parts int, set_a long, set_b long, shingles array<long>"))
    met = (sets.withColumn("part", F.expr("int(pmod(set_a, parts))")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
           .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                   "part", "set_a", "set_b", "shingles"))
    return (met.groupBy("component", "low", "high").applyInArrow(count, "set_a long, set_b long, n_links long")
            .groupBy("set_a", "set_b").agg(F.sum("n_links").alias("n_links")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, class_id, n_links) for each document id.

    Documents linked by a similarity of ``threshold`` or more, directly or
    through others, form a class, named by its smallest id. ``n_links``
    counts the other texts of the class that are so alike; documents with the
    same shingles share theirs. A text without words, or unlike all others, is a class of
    its own with 0 links. Rows that repeat an id are one document, alike to
    all that any of its texts is alike to; rows without an id are left out.
    Ids are whole numbers.

    Copies are first reduced to one text. Each text is then compared with
    the smallest id under the same prefix, which settles most large groups
    with one comparison for each member. Where a prefix still joins several
    classes, its texts are compared with the one that has the fewest shingles
    of its own, as an original has among its edited copies. Last come the
    classes that are left under a prefix: in blocks of texts where it is
    crowded, else as pairs, unless counts of shared shingles or the sketches
    rule them out. That settles the classes; the links are then counted among
    all texts of each class.
    """
    checkpoint_root(docs.sparkSession)
    with scratch_folder(docs.sparkSession) as folder:
        return saved(find_classes(docs, doc_id, text, threshold, folder), "classes")


def find_classes(docs: DataFrame, doc_id: str, text: str, threshold: float, folder: str) -> DataFrame:
    """The result of ``near_duplicates``, which reads tables saved in ``folder``."""
    texts = (docs.filter(F.col(doc_id).isNotNull())
             .select(F.col(doc_id).cast("long").alias("_doc"), F.col(text).alias("_text")))
    signed = saved(signatures(texts.select("_doc", word_hashes(F.col("_text")).alias("_words")), prefix_length(threshold)), "signatures", folder)
    # Equal sets have equal prefixes.
    same = saved(signed.groupBy("set_a", "set_b").agg(F.min("_doc").alias("_first"), F.any_value("prefixes").alias("prefixes")), "sets", folder)
    copies = signed.join(same.drop("prefixes"), ["set_a", "set_b"]).select("_doc", "_first", "set_a", "set_b")

    placed = same.select(F.col("_first").alias("_doc"), F.explode("prefixes").alias("prefix"))
    shared = placed.groupBy("prefix").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last")) \
        .filter("first < last").select("prefix", "first").checkpoint()
    placed = saved(placed.join(shared, "prefix"), "prefixes", folder)
    # Only texts that share a prefix are ever compared; they are saved once.
    candidates = alike_texts = saved(with_ids(texts, saved(placed.select("_doc").distinct(), "compared", folder), "_doc"), "compared-texts", folder)
    compared = placed.filter("_doc > first").select(F.col("first").alias("a"), F.col("_doc").alias("b")).distinct()
    classes = components(alike(compared, candidates, threshold))

    rest = unsettled(placed.select("prefix", "_doc"), classes).drop("class")
    candidates = saved(candidates.join(rest.select("_doc").distinct(), "_doc", "left_semi"), "unsettled-texts", folder)
    sets = saved(shingle_sets(candidates), "shingles", folder)
    counts = shared_shingles(sets)
    rest = (rest.join(counts.filter(F.col("shared") >= threshold * (F.col("shared") + F.col("own"))), "_doc")
            .join(signed.select("_doc", "sketch"), "_doc"))
    for original in (True, False):
        rest = unsettled(rest.drop("class"), classes)
        links = classes.toDF("a", "b")
        member = F.struct("_doc", "class", "shared", "own", "sketch")
        if not original:
            crowded = rest.groupBy("prefix").agg(F.count(F.lit(1)).alias("texts")).filter(F.col("texts") > CROWD).select("prefix")
            links = links.union(crowd_links(rest.join(crowded, "prefix").select("prefix", "_doc", "class", "shared", "own"), sets, threshold))
            rest = rest.join(crowded, "prefix", "left_anti")
        left = rest.select("prefix", member.alias("l"))
        if original:
            left = left.groupBy("prefix").agg(F.min_by("l", F.struct(F.expr("l.own / (l.own + l.shared)"), "l._doc")).alias("l"))
        pairs = (left.join(rest.select("prefix", member.alias("r")), "prefix")
                 .filter(may_be_alike(threshold) & (F.lit(original) | F.expr("l._doc < r._doc")))
                 .select(F.least("l._doc", "r._doc").alias("a"), F.greatest("l._doc", "r._doc").alias("b"))
                 .distinct().join(compared, ["a", "b"], "left_anti").checkpoint())
        compared = compared.union(pairs)
        classes = components(links.union(alike(pairs, candidates, threshold)))

    linked = classes
    members = linked.union(linked.select("component", "component")).distinct().checkpoint()
    counted = count_links(members, alike_texts, threshold)
    # An id with several texts joins their classes.
    several = copies.groupBy("_doc").agg(F.min("_first").alias("a"), F.max("_first").alias("last")).filter("a < last")
    joined = copies.join(several, "_doc").filter("_first > a").select("a", F.col("_first").alias("b"))
    classes = linked if several.isEmpty() else components(linked.toDF("a", "b").union(joined))
    classes = classes.toDF("_first", "_class")
    # A class of two texts has the one link that made it.
    degree = F.coalesce("n_links", F.when(F.col("node").isNotNull(), 1), F.lit(0))
    own = (copies.join(classes, "_first", "left").join(members, F.col("_first") == F.col("node"), "left")
           .join(counted, ["set_a", "set_b"], "left")
           .groupBy("_doc").agg(F.min(F.coalesce("_class", "_first")).alias("_class"), F.max(degree).alias("n_links")))
    return (texts.select("_doc").distinct().join(own, "_doc", "left")
            .select(F.col("_doc").alias(doc_id), F.coalesce("_class", "_doc").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
