"""Columns that several corpus operators share: words of a text and their hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate words, and a run of them as a pattern.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null or blank text has none."""
    return F.array_remove(F.split(or_empty(text), SPACE_RUN), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each word of ``text``."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that letters outside ASCII stay distinct."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without(items: str, spans: str) -> Column:
    """The elements of array column ``items`` outside ``spans``.

    ``spans`` is an array of (first, last) places from 0, last exclusive,
    sorted and disjoint. What lies between them is cut out piece by piece.
    """
    ends = F.concat(F.transform(spans, lambda s: s["first"]), F.array(F.size(items)))
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["last"]))
    pieces = F.arrays_zip(starts.alias("a"), ends.alias("b"))
    return F.flatten(F.transform(pieces, lambda p: F.slice(F.col(items), p["a"] + 1, p["b"] - p["a"])))
