"""Packing of tokenized documents into sequences of a fixed length.

Documents stay whole unless they are longer than a sequence. The pieces are
dealt into pools that one task packs each: best fit first, then a local
search that exchanges documents between sequences with room to spare.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement, islice
from struct import pack as pack_numbers
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchgram.llm.bpe import byte_letters
from searchgram.llm.tables import saved

SEQUENCE = 2048
# Pieces that one task packs together. A pool wastes at most part of one
# sequence more than all pieces packed at once would.
POOL = 8192
# Words whose ids a process remembers, about 80 MB. If there are more, or a task
# ends, it keeps the first half, as frequent words come early.
MEMORY = 400_000
# The longest word that is remembered, and characters of texts that are encoded together.
LONGEST = 100
GROUP = 4_000_000
# Lower-case Latin letters, then ASCII signs other than the apostrophe.
PLAIN = re.compile(r"([a-zß-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
COMBINING = re.compile("[\u0300-\u036f]")


class WordTokenizer:
    """Token ids of texts by a tokenizer whose tokens never span white space.

    The tokenizer must lower-case its input and part letters from other signs
    before it merges bytes. So a plain word needs its letters looked up only
    once, whatever signs follow them, and these skip the other steps.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.byte_letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[bytes, bytes] = {}

    def lowered(self, text: str) -> bytes:
        """The text in UTF-8, with A-Z in lower case where that can't change its ids."""
        data = text.encode()
        special = b"<|" in data or not text.isascii() and COMBINING.search(text)
        return data if special else data.lower()

    def learn_letters(self, words: list[bytes]) -> None:
        """Merge the bytes of words that need no other step."""
        for word in words:
            letters = word.decode() if word.isascii() else word.decode("latin-1").translate(self.byte_letters)
            ids = [token.id for token in self.model.tokenize(letters)]
            self.known[word] = pack_numbers(f"<{len(ids)}I", *ids)

    def learn(self, words: list[bytes]) -> None:
        for start in range(0, len(words), 5000):
            part = words[start : start + 5000]
            encoded = self.tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            for word, found in zip(part, encoded, strict=True):
                self.known[word] = pack_numbers(f"<{len(found.ids)}I", *found.ids)

    def forget(self) -> None:
        """Remember only the words that were learned first, half of ``MEMORY``."""
        if len(self.known) > MEMORY // 2:
            self.known = dict(islice(self.known.items(), MEMORY // 2))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > MEMORY:
            self.forget()
        split = pc.ascii_split_whitespace(pa.array(map(self.lowered, texts), pa.binary()).view(pa.string()))
        # Each distinct word is looked up once, in the order of appearance.
        words = split.values.dictionary_encode()
        distinct = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        known = self.known
        new = [w for w in distinct if w not in known]
        letters, others, joined = {}, {}, []
        for word in new:
            plain = PLAIN.fullmatch(word.decode())
            if plain and plain[1] == plain[1].lower():
                first, rest = plain[1].encode(), plain[2].encode()
                letters[first] = None
                if rest:
                    others[rest] = None
                    joined.append((word, first, rest))
            else:
                others[word] = None
        self.learn_letters([w for w in letters if w not in known])
        self.learn([w for w in others if w not in known])
        for word, first, rest in joined:
            known[word] = known[first] + known[rest]
        ids = pa.array(map(known.__getitem__, distinct), pa.large_binary()).take(words.indices)
        out = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        for word in new:
            if len(word) > LONGEST:
                del known[word]
        return out


@lru_cache(maxsize=2)
def word_tokenizer(spec: str) -> WordTokenizer:
    # Each core has a task of its own; more threads only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(spec)


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 length: int = SEQUENCE, end: int = 0, keep_ids: bool = False) -> DataFrame:
    """The token ids of each text plus ``end``, cut into pieces of at most ``length``.

    Returns doc_id, piece (from 0), start (ids before it), length and
    ids_crc32, the checksum of the ids as little-endian 32-bit numbers;
    with ``keep_ids`` the ids too. ``tokenizer`` is the path of a tokenizer
    file whose tokens never span white space, as ``WordTokenizer`` needs it. A null or empty text is the
    ``end`` id alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.dumps(json.load(file) | {"truncation": None, "padding": None})

    def encoded(own: WordTokenizer, texts: pa.Array) -> Iterator[bytes]:
        group, letters = [], 0
        for value in texts:
            group.append(value.as_py() or "")
            letters += len(group[-1])
            if letters > GROUP:
                yield from own.encode(group)
                group, letters = [], 0
        yield from own.encode(group)

    id_type = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(spec)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows, starts, lengths, sums, ids = [], [], [], [], []
            for row, data in enumerate(encoded(own, batch.column(1))):
                data += last
                for start in range(0, len(data), 4 * length):
                    piece = data[start : start + 4 * length]
                    rows.append(row)
                    starts.append(start // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(crc32(piece))
                    if keep_ids:
                        ids.append(piece)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([s // length for s in starts], pa.int32()),
                       pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                ends = np.cumsum([0, *lengths], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
        # The process lives on, and other tasks need the memory.
        own.forget()
        pa.default_memory_pool().release_unused()

    return docs.select(F.col(doc_id).alias("doc_id"), text).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free places, bin), sorted
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        free, own = room.pop(at) if at < len(room) else (size, len(bins))
        if own == len(bins):
            bins.append([])
        bins[own].append(item)
        if free > lengths[item]:
            insort(room, (free - lengths[item], own))
    return bins


def offers_of(items: list[int], lengths: list[int]) -> list[tuple[int, tuple[int, ...]]]:
    """(length, items) for one or two of ``items``, the longest first; offers of equal length are worth the same, so one is enough."""
    alike = {}
    for item in items:
        alike.setdefault(lengths[item], []).append(item)
    offers = {a + b: (alike[a][0], alike[b][0] if a != b else alike[b][1])
              for a, b in combinations_with_replacement(alike, 2) if a != b or len(alike[a]) > 1}
    return sorted((offers | {length: (own[0],) for length, own in alike.items()}).items(), reverse=True)


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty bins by exchanges that make full bins fuller.

    From the emptiest bin on, one or two of its items go to another bin, in
    exchange for a shorter item or for nothing. An exchange must raise the
    sum of the squared fills, so the search ends, and takes the one that
    fills the other bin best. Bins left empty are dropped.
    """
    size_of = np.array(lengths)
    home = np.zeros(len(lengths), int)
    for number, items in enumerate(bins):
        home[items] = number
    fill = np.array([sum(lengths[i] for i in items) for items in bins])
    bins = [set(items) for items in bins]
    open_items = np.flatnonzero(fill[home] < size)
    open_bins = np.flatnonzero(fill < size)
    for donor in open_bins[np.argsort(fill[open_bins], kind="stable")]:
        moved = True
        while moved and bins[donor]:
            moved = False
            for given, offer in offers_of(sorted(bins[donor]), lengths):
                # What the other bin gains: all of the offer, or its length less the item given back.
                whole = np.where((fill[open_bins] + given <= size) & (open_bins != donor)
                                 & (fill[open_bins] + given > fill[donor]), fill[open_bins] + given, -1)
                gain = given - size_of[open_items]
                after = fill[home[open_items]] + gain
                swap = np.where((gain > 0) & (after <= size) & (home[open_items] != donor) & (after > fill[donor]), after, -1)
                best = (whole.max(initial=-1), swap.max(initial=-1))
                if max(best) < 0:
                    continue
                if best[0] >= best[1]:
                    other, back = open_bins[whole.argmax()], ()
                else:
                    back = (open_items[swap.argmax()],)
                    other = home[back[0]]
                for moving, source, target in ((offer, donor, other), (back, other, donor)):
                    for i in moving:
                        bins[source].remove(i)
                        bins[target].add(i)
                        home[i] = target
                        fill[source] -= lengths[i]
                        fill[target] += lengths[i]
                moved = True
                break
    return [sorted(items) for items in bins if items]


def pack(pieces: DataFrame, length: int = SEQUENCE, pool: int = POOL) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` (1 to ``length``).

    Offsets are gapless from 0 within a sequence. Equal rows are packed one
    by one. All other columns stay, and an empty input gives no rows. The
    pieces are saved first, so their numbers hold if an executor is lost.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_pool")]
    pieces = saved(pieces.select(*kept), "pieces")
    pools = max(1, -(-pieces.count() // pool))

    def fill(rows: pa.Table) -> pa.Table:
        sizes = rows["length"].to_numpy()
        lengths = sizes.tolist()
        bins = improve(best_fit(lengths, length), lengths, length)
        order = np.concatenate(bins)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        before = np.cumsum(sizes[order]) - sizes[order]
        firsts = np.searchsorted(number, np.arange(len(bins)))
        sequence = rows["_pool"][0].as_py() * 2**32 + number
        return (rows.drop_columns("_pool").take(pa.array(order)).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(before - before[firsts][number])))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("_pool", F.monotonically_increasing_id() % pools).groupBy("_pool")
            .applyInArrow(fill, schema + ", sequence_id long, offset long"))
