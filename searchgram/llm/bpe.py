"""Byte-pair encoding in linear time, and decoding through a table of offsets.

A byte-pair encoding is fixed by its neighbours: a sequence of tokens is the
right one exactly if no merge would cross the border of any two neighbours.
The encoder takes the longest token at each place, steps back to a shorter
one where neighbours do not fit, and marks places from which no token leads
on, so each is left once.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How a text is split before merging: contractions, letters, digits and other
# signs, each with the space before it, and white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded pieces and fitting pairs that a process remembers before it starts anew.
MEMORY = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes
    stand for themselves, the others take letters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Pairs(dict):
    """Whether two tokens may stand side by side."""

    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MEMORY:
            self.clear()
        self[pair] = fits = self.codec.borders(*pair)
        return fits


class _Pieces(dict):
    """Token ids of text pieces, as 32-bit numbers."""

    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        self[piece] = ids = np.array(self.codec.merge(piece.encode()), np.int32).tobytes()
        return ids


class Codec:
    """Encoder and decoder of a byte-level vocabulary, given its JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # The rank of each merge, by its two tokens, and for each token what it
        # is merged from.
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(letters[c] for c in t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b = vocabulary[left], vocabulary[right]
            self.ranks[a, b] = rank
            self.parts.setdefault(vocabulary[left + right], (a, b, rank))
        self.trie = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self.trie.add_word(token.decode("latin-1"), (len(token), i))
        self.trie.make_automaton()
        self.fits, self.pieces = _Pairs(self), _Pieces(self)
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        # All tokens' bytes in one string, and where each token starts.
        table = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        tokens = [table.get(i, b"") for i in range(max(table) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at an edge of ``token`` while it is merged (side 0: its
        first part, 1: its last), each with the rank of the merge that ends it."""
        if (token, side) not in self.edges:
            chain, until = [], float("inf")
            now = token
            while True:
                chain.append((now, until))
                if now not in self.parts:
                    break
                until = self.parts[now][2]
                now = self.parts[now][side]
            self.edges[token, side] = chain
        return self.edges[token, side]

    def borders(self, a: int, b: int) -> bool:
        """Whether no merge would join the end of ``a`` with the start of ``b``.

        Such a merge happens if it ranks before those that end its two
        parts. Equal merges go from left to right.
        """
        for x, x_until in self.edge(a, 1):
            for y, y_until in self.edge(b, 0):
                rank = self.ranks.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def merge(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        size = len(piece)
        options: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for last, (length, token) in self.trie.iter(piece.decode("latin-1")):
            options[last - length + 1].append((token, last + 1))
        path: list[int] = []
        starts: list[int] = []
        closed = bytearray(size + 1)
        at = 0
        while at < size:
            left = options[at]
            while left:
                token, end = left.pop()  # the longest of those not tried yet
                if not closed[end] and (not path or self.fits[path[-1], token]):
                    path.append(token)
                    starts.append(at)
                    at = end
                    break
            else:
                closed[at] = 1
                path.pop()
                at = starts.pop()
        return path

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as 32-bit numbers; special tokens in it keep their own ids."""
        ids = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                ids.append(np.int32(self.special[part]).tobytes())
            else:
                ids.extend(map(self.pieces.__getitem__, SPLIT.findall(part)))
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        starts, ends = self.offsets[ids], self.offsets[ids + 1]
        sizes = ends - starts
        places = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return self.bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    return Codec(spec)


def read_spec(path: str) -> str:
    """The vocabulary file's text; it travels with the tasks, so only the driver reads the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def bpe_encode(text: Column, vocabulary: str) -> Column:
    """The token ids of ``text`` (array<int>) by the vocabulary file at path ``vocabulary``.

    The ids equal those of the merge rules applied one by one. A null or
    empty text has none.
    """
    spec = read_spec(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(spec)
        ids = [own.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text)


def bpe_decode(ids: Column, vocabulary: str) -> Column:
    """The text of an array of token ids; null and empty arrays give an empty text."""
    spec = read_spec(vocabulary)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        own = codec(spec)
        return pa.array([own.decode(np.asarray(r.values)) if r.is_valid and len(r) else "" for r in rows], pa.string())

    return decode(ids)
