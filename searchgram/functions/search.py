"""Search extraction, tokenizing and n-gram generation as column expressions.

Two kinds of search live in the same log:

* batch searches, written by the question replay tool as ``?input=`` with raw
  text; the autocomplete model is built from these;
* live searches, sent by the search form as ``?Input=`` with URL-encoded
  values; trending terms are counted from these.

Both rules search the whole line, so a search page URL in the referrer
matches as well.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four literal characters the web server writes for an escaped double quote.
ESCAPED_QUOTE = "\\x22"

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
JAVA_WHITESPACE = " \\t\\n\\x0B\\f\\r"


def java_regex_quote(text: str) -> str:
    """Escape ``text`` for use as a literal inside a Java regular expression."""
    return re.sub(r"([^A-Za-z0-9_])", r"\\\1", text)


def is_batch_search(line: Column, param: str = "input") -> Column:
    """True when the line holds ``?<param>=`` (case-sensitive) anywhere."""
    return F.instr(line, f"?{param}=") > 0


def may_hold(body: Column, param: str) -> Column:
    """Cheap byte test on the undecoded body: does it contain ``?<param>=``?

    Used as a first filter so decoding and regular expressions run only on
    candidate rows (and ahead of any shuffle).
    """
    return F.instr(body.cast("string"), f"?{param}=") > 0


def batch_phrase(line: Column, param: str = "input") -> Column:
    """Raw phrase after the first ``?<param>=``, up to a double quote, ``=`` or
    the line end. Spaces, case and escapes are kept; it may be empty."""
    pattern = java_regex_quote(f"?{param}=") + '([^"=]*)'
    return F.when(is_batch_search(line, param), F.regexp_extract(line, pattern, 1))


def url_decoded_phrase(line: Column, param: str = "input") -> Column:
    """Phrase that ends at whitespace, ``&``, ``"`` or ``=`` and is URL-decoded.

    ``+`` becomes a space and ``%HH`` the byte HH, read as UTF-8. A value with
    a bad escape or with bytes that are not UTF-8 gives null.
    """
    pattern = java_regex_quote(f"?{param}=") + f'([^{JAVA_WHITESPACE}&"=]*)'
    raw = F.regexp_extract(line, pattern, 1)
    decoded = F.try_url_decode(raw)
    # The decoder turns invalid UTF-8 into U+FFFD; a decoded value holding
    # more U+FFFD than the raw value spelled out had invalid bytes.
    replacement = "�"
    spelled = (F.size(F.split(raw, replacement, -1)) - 1
               + F.size(F.split(F.upper(raw), "%EF%BF%BD", -1)) - 1)
    produced = F.size(F.split(decoded, replacement, -1)) - 1
    valid = decoded.isNotNull() & (produced <= spelled)
    return F.when(is_batch_search(line, param), F.when(valid, decoded))


def live_term_position(line: Column, param: str = "Input") -> Column:
    """1-based position of the first ``?<param>=`` that starts a live search."""
    return F.instr(line, f"?{param}=")


def is_live_search(line: Column, param: str = "Input") -> Column:
    """``?<param>=``, a run of non-whitespace, then one whitespace character."""
    pattern = java_regex_quote(f"?{param}=") + f"[^{JAVA_WHITESPACE}]*[{JAVA_WHITESPACE}]"
    return F.coalesce(line.rlike(pattern), F.lit(False))


def live_term(line: Column, param: str = "Input") -> Column:
    """Lower-cased value after the first ``?<param>=`` up to ``=`` or whitespace,
    for lines that are live searches; null otherwise."""
    pattern = java_regex_quote(f"?{param}=") + f"([^{JAVA_WHITESPACE}=]*)"
    return F.when(is_live_search(line, param), F.lower(F.regexp_extract(line, pattern, 1)))


def normalized_phrase(phrase: Column) -> Column:
    """The phrase as cleaned text: lower-cased, the literal ``\\x22`` deleted,
    every character other than a-z, ``+`` and whitespace turned into a space,
    and whitespace at both ends removed. Its whitespace-separated words are
    exactly ``tokens_of(phrase)``."""
    cleaned = F.replace(F.lower(phrase), F.lit(ESCAPED_QUOTE), F.lit(""))
    spaced = F.regexp_replace(cleaned, f"[^a-z+{JAVA_WHITESPACE}]", " ")
    return F.regexp_replace(spaced, f"^[{JAVA_WHITESPACE}]+|[{JAVA_WHITESPACE}]+$", "")


def tokens_of(phrase: Column) -> Column:
    """Word tokens of a phrase by the batch rules.

    Lower-case, delete the literal ``\\x22``, then every character other than
    a-z, ``+`` and whitespace separates words: the tokens are the maximal
    runs of a-z and ``+``. Nothing is URL-decoded.
    """
    cleaned = F.replace(F.lower(phrase), F.lit(ESCAPED_QUOTE), F.lit(""))
    return F.regexp_extract_all(cleaned, F.lit("[a-z+]+"), F.lit(0))


def ngram_runs(tokens: Column, max_n: int) -> Column:
    """Array of ``struct(pos, w1, .., w<max_n>)``, one per run of 2..max_n tokens.

    For each length n the run starting at position p is the p-th element of
    ``n`` shifted slices of the list, zipped together; words beyond n are
    null. Lists shorter than two tokens give an empty array. Built only
    from code-generated array functions (no lambdas), so the generator
    runs inside whole-stage code generation.
    """
    if max_n < 2:
        raise ValueError("max_n must be at least 2")
    size = F.size(tokens)
    positions = F.sequence(F.lit(1), F.greatest(size, F.lit(1)))
    parts = []
    for n in range(2, max_n + 1):
        count = F.greatest(size - n + 1, F.lit(0))
        fields = [F.slice(positions, 1, count).alias("pos")]
        for j in range(1, max_n + 1):
            words = F.slice(tokens, j, count) if j <= n else F.array().cast("array<string>")
            fields.append(words.alias(f"w{j}"))
        parts.append(F.arrays_zip(*fields))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def ngram_of_run(max_n: int) -> Column:
    """The n-gram text of a row produced by ``inline(ngram_runs(...))``."""
    return F.concat_ws(" ", *[F.col(f"w{j}") for j in range(1, max_n + 1)])


def ngram_length_of_run(max_n: int) -> Column:
    """Number of words of a row produced by ``inline(ngram_runs(...))``."""
    extra = [F.when(F.col(f"w{j}").isNotNull(), 1).otherwise(0) for j in range(3, max_n + 1)]
    return sum(extra, F.lit(2)).cast("int")
