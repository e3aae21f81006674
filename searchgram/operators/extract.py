"""From collected log events to lines, times, search phrases, tokens and terms.

Every operator keeps one row per matching event: repeated deliveries are
counted each time, as the log holds them. All work is row-local built-in
expressions, so Spark fuses it into the scan's code-generated stage and the
operators run unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchgram.functions.logline import LOG_TIME_PATTERN
from searchgram.functions import (
    batch_phrase, decode_body, is_batch_search, is_live_search, live_term,
    live_term_position, log_time_of, may_hold, strip_controls, tokens_of,
    url_decoded_phrase,
)

CLOCKS = ("log", "ingest")


def decode_lines(events: DataFrame) -> DataFrame:
    """Add ``line``: the body read as UTF-8, null when it is not valid UTF-8."""
    return events.withColumn("line", decode_body(F.col("body")))


def stamp_time(events: DataFrame, clock: str = "log") -> DataFrame:
    """ingest_ts, agent, line, ts: the time used for windows and the archive.

    ``clock='log'`` reads the line's bracketed web-server time (null when
    missing or unparseable); ``clock='ingest'`` takes the arrival time.
    """
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}, got {clock!r}")
    line = decode_body(F.col("body"))
    ts = log_time_of(line) if clock == "log" else F.col("ingest_ts")
    return events.select("ingest_ts", "agent", line.alias("line"), ts.alias("ts"))


def extract_search_phrases(events: DataFrame, param: str = "input",
                           url_decode: bool = False) -> DataFrame:
    """ingest_ts, agent, phrase for every batch search line.

    The line is the body read as UTF-8 and stripped of control characters and
    spaces at both ends; it is a search when it holds ``?<param>=`` anywhere.
    With ``url_decode`` the value ends at whitespace or ``&`` as well and is
    URL-decoded (see ``url_decoded_phrases``).
    """
    if url_decode:
        return url_decoded_phrases(events, param)
    line = strip_controls(decode_body(F.col("body")))
    return (events
            .where(may_hold(F.col("body"), param))
            .select("ingest_ts", "agent", line.alias("line"))
            .where(is_batch_search(F.col("line"), param))
            .select("ingest_ts", "agent", batch_phrase(F.col("line"), param).alias("phrase")))


def url_decoded_phrases(events: DataFrame, param: str = "input") -> DataFrame:
    """Batch searches with the value cut at whitespace or ``&`` and URL-decoded.

    Values that fail to decode keep their row with a null phrase.
    """
    line = strip_controls(decode_body(F.col("body")))
    return (events
            .where(may_hold(F.col("body"), param))
            .select("ingest_ts", "agent", line.alias("line"))
            .where(is_batch_search(F.col("line"), param))
            .select("ingest_ts", "agent", url_decoded_phrase(F.col("line"), param).alias("phrase")))


def tokenize_phrases(phrases: DataFrame, min_tokens: int = 2,
                     phrase_col: str = "phrase") -> DataFrame:
    """Add ``tokens`` and ``n_tokens``; keep phrases of at least ``min_tokens``."""
    tokens = tokens_of(F.col(phrase_col))
    out = phrases.withColumn("tokens", tokens).withColumn("n_tokens", F.size("tokens"))
    if min_tokens > 0:
        out = out.where(F.col("n_tokens") >= min_tokens)
    return out


def normalize_search_tokens(events: DataFrame, param: str = "input") -> DataFrame:
    """ingest_ts, agent, phrase, tokens, n_tokens of batch searches of 2+ words."""
    return tokenize_phrases(extract_search_phrases(events, param))


def extract_search_terms(events: DataFrame, param: str = "Input",
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """ingest_ts, agent, term of every live search line.

    The term is the lower-cased value after the first ``?<param>=`` up to ``=``
    or whitespace; a value running to the line end is not a search.
    ``keep`` names extra columns (``line``, ``ts``...) to carry along.
    """
    cols = list(events.columns)
    src = events if "line" in cols else decode_lines(events.where(may_hold(F.col("body"), param)))
    term = live_term(F.col("line"), param)
    extra = [c for c in keep if c not in ("ingest_ts", "agent", "term")]
    return (src
            .where(is_live_search(F.col("line"), param))
            .select("ingest_ts", "agent", term.alias("term"), *extra))


def referrer_only_searches(events: DataFrame, param: str = "Input") -> DataFrame:
    """term, source, count: live searches split by where the match lies.

    ``request`` when the matched ``?<param>=`` lies inside the line's first
    double-quoted field, else ``referrer``.
    """
    line = F.col("line")
    first_quote = F.instr(line, '"')
    after_first = F.substring(line, first_quote + 1, 1 << 30)
    second_quote = F.when(first_quote > 0, F.instr(after_first, '"') + first_quote)
    pos = live_term_position(line, param)
    in_request = (first_quote > 0) & (pos > first_quote) & (
        (second_quote == first_quote) | (pos < second_quote))
    terms = (decode_lines(events.where(may_hold(F.col("body"), param)))
             .where(is_live_search(line, param))
             .select(live_term(line, param).alias("term"),
                     F.when(in_request, "request").otherwise("referrer").alias("source")))
    return terms.groupBy("term", "source").agg(F.count(F.lit(1)).alias("count"))


# Combined log format with the forwarded-for field:
# client - user [time] "request" status bytes "referrer" "user agent" "forwarded"
# The three trailing quoted fields are optional as a group.
ACCESS_LOG_PATTERN = (
    r'^([^ ]+) - ([^ ]+) \[([^\]]*)\] "([^"]*)" ([0-9]{3}) ([0-9]+)'
    r'(?: "([^"]*)" "([^"]*)" "([^"]*)")?\z'
)
_FIELDS = ("client", "user", "time", "request", "status", "bytes",
           "referrer", "user_agent", "forwarded")
_SEP = "\u0000"
_MARK = "\u0001"


def parse_access_log(events: DataFrame) -> DataFrame:
    """Split each line into the web server's fields; ``ok`` false if it does not parse.

    One regular-expression pass rewrites a parsing line into its fields joined
    by NUL (a line that does not parse comes back unchanged, and a rewritten
    line is always shorter than the original). The rare line whose fields
    themselves hold NUL falls back to one extraction per field, so results
    stay exact.
    """
    line = decode_body(F.col("body"))
    replacement = _MARK + _SEP.join(f"${i}" for i in range(1, len(_FIELDS) + 1))
    base = events.select("ingest_ts", "agent", line.alias("line"))
    rewritten = F.regexp_replace(F.col("line"), ACCESS_LOG_PATTERN, replacement)
    base = base.withColumn("rewritten", rewritten).withColumn(
        "ok", F.coalesce(F.col("rewritten") != F.col("line"), F.lit(False)))
    # The split is its own column, computed once per row for all nine fields.
    base = base.withColumn("parts", F.split(F.substring(F.col("rewritten"), 2, 1 << 30), _SEP, -1))
    parts = F.col("parts")
    simple = F.size(parts) == len(_FIELDS)
    # The three trailing quoted fields travel together; the line then ends
    # with a quote, otherwise with the digits of bytes.
    has_tail = F.col("line").endswith('"')

    def field(i: int, optional: bool = False):
        value = F.when(simple, F.get(parts, i)).otherwise(
            F.regexp_extract(F.col("line"), ACCESS_LOG_PATTERN, i + 1))
        cond = F.col("ok") & has_tail if optional else F.col("ok")
        return F.when(cond, value)

    fields = base.select(
        "ingest_ts", "agent", "ok",
        *[field(i, optional=name in ("referrer", "user_agent", "forwarded")).alias(name)
          for i, name in enumerate(_FIELDS)])
    request = F.col("request")
    method = F.substring_index(request, " ", 1)
    has_rest = F.instr(request, " ") > 0
    last_word = F.substring_index(request, " ", -1)
    protocol = F.when(has_rest & last_word.startswith("HTTP/"), last_word)
    # The text after the method and its space; empty for a one-word request.
    rest = F.when(has_rest, F.expr("substring(request, length(substring_index(request, ' ', 1)) + 2)")) \
        .otherwise(F.when(request.isNotNull(), F.lit("")))
    target = F.when(F.col("protocol").isNotNull(),
                    F.expr("substring(rest, 1, greatest(length(rest) - length(protocol) - 1, 0))")) \
        .otherwise(F.col("rest"))
    return (fields
            .withColumn("rest", rest)
            .withColumn("protocol", protocol)
            .select(
                "ingest_ts", "agent", "ok", "client",
                F.try_to_timestamp(F.col("time"), F.lit(LOG_TIME_PATTERN)).alias("log_ts"),
                method.alias("method"),
                target.alias("target"),
                "protocol",
                F.col("status").cast("int").alias("status"),
                F.expr("try_cast(bytes as bigint)").alias("bytes"),
                "referrer", "user_agent", "forwarded",
            ))
