"""Hashes of word windows, for code that runs in Python workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def list_values(column: pa.ListArray) -> list[np.ndarray]:
    """Each row of a list<int64> column as unsigned numbers; null rows are empty."""
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64) if len(column.values) else np.empty(0, np.uint64)
    ends = column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each window of ``length`` words, given the words' 64-bit hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out *= MULTIPLIER
        out += words[i : i + count]
    # Spread the sum over all bits, so that the smallest hash is a fair choice.
    out ^= out >> np.uint64(32)
    out *= MULTIPLIER
    return out ^ (out >> np.uint64(29))
