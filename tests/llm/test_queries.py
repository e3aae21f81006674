"""Each corpus query against a plain computation over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
from zlib import crc32

import numpy as np
import pytest

from searchgram.llm import queries, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df, key="doc_id"):
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_jump_hash_equals_single_steps():
    def one(key, shards):
        at, ahead = -1, 0
        while ahead < shards:
            at = ahead
            key = (key * 2862933555777941757 + 1) % 2**64
            ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = np.random.default_rng(1).integers(0, 2**64, 500, np.uint64)
    for shards in (1, 2, 9, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [one(int(k), shards) for k in keys]
