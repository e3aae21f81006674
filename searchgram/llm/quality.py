"""Quality rules for documents and for the hosts they come from.

Each document is measured by itself. A host most of whose documents break a
rule is rejected as a whole; its failure rate is shrunk towards that of all
hosts, so a host with few documents needs more than one bad page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchgram.llm.tables import saved
from searchgram.llm.text import or_empty, words
from searchgram.session import checkpoint_root

# Words in a window that counts as repeated when the text holds it twice.
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Rules that count against a host but reject no single document.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
# Shrunk failure rate above which a host is rejected.
MAX_HOST_FAILURES = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(grams: Column) -> Column:
    """Words covered by windows whose hash occurs twice, given all windows' hashes in order.

    The (hash, position) pairs are sorted, so equal windows are neighbours;
    each window found that way adds the words up to the next one's start.
    """
    ranked = F.array_sort(F.transform(grams, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    pairs = F.zip_with(ranked, F.slice(ranked, 2, F.greatest(F.size(ranked) - 1, F.lit(0))),
                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    later = F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0)))
    steps = F.zip_with(starts, later, lambda a, b: F.least(b - a, F.lit(REPEAT_WORDS)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text to ``docs``, whose other columns stay.

    n_words; word_chars, the characters in words; n_symbols, the characters
    ``#*$%&|<>``; n_lines, lines with a word, and n_dup_lines, those of them
    that equal an earlier line;
    n_repeat_words, words within 8-word windows that the text holds twice or
    more. A null or empty text has 0 of each. Columns of those names are
    replaced.
    """
    plain = or_empty(F.col(text))
    # Window hashes by doubling: of 2, 4, then 8 words.
    def doubled(column: str, step: int) -> Column:
        rest = F.slice(column, step + 1, F.greatest(F.size(column) - step, F.lit(0)))
        return F.zip_with(column, rest, lambda a, b: F.xxhash64(a, b))

    windows = F.slice("_grams", 1, F.greatest(F.size("_grams") - (REPEAT_WORDS - 1), F.lit(0)))
    lines = F.filter(F.split(plain, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = (docs.drop(*MEASURES).withColumn("_words", words(F.col(text)))
           .withColumn("_grams", F.transform("_words", lambda w: F.xxhash64(w))))
    for step in (1, 2, 4):
        out = out.withColumn("_grams", doubled("_grams", step))
    return (out.withColumn("_grams", windows).withColumn("_lines", lines)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(plain, F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words",
                        F.when(F.size(F.array_distinct("_grams")) == F.size("_grams"), F.lit(0))
                        .otherwise(_repeated_words(F.col("_grams"))).cast("long"))
            .drop("_words", "_grams", "_lines"))


def document_fails() -> Column:
    """Whether a measured document is rejected by itself: too short or too repetitive."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rejected_hosts(measured: DataFrame, host: str = "source",
                   limit: float = MAX_HOST_FAILURES) -> DataFrame:
    """The hosts (column ``host``) whose shrunk failure rate is above ``limit``.

    A document counts as a failure if it is rejected by itself, or has more
    than a symbol for every ten words, or mostly repeated lines. The rates of
    all hosts give a beta distribution (by mean and variance), which each
    host's counts then update. Documents without a host are never rejected
    as a group.
    """
    fails = (document_fails() | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
             | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines")))
    hosts = (measured.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count(F.lit(1)).alias("docs"), F.count_if(fails).alias("failed")))
    rate = F.col("failed") / F.col("docs")
    seen = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = seen["mean"] or 0.0, seen["spread"] or 0.0
    # Documents that the prior is worth; at least one, for hosts that differ widely.
    weight = max(mean * (1 - mean) / spread - 1, 1.0) if spread > 0 else 1.0
    shrunk = (F.col("failed") + mean * weight) / (F.col("docs") + weight)
    # Saved, so that Spark knows their size: few hosts are broadcast, and no host's documents meet in one task.
    return saved(hosts.filter(shrunk > limit).select("host"), "rejected-hosts")


def judge(measured: DataFrame, host: str = "source", limit: float = MAX_HOST_FAILURES) -> DataFrame:
    """Add ``base_failed`` (rejected by itself) and ``kept`` (neither it nor its host is) to measured documents.

    The measures are checkpointed, as the hosts' rates and the verdicts both
    need them; pass no texts along.
    """
    checkpoint_root(measured.sparkSession)
    measured = measured.drop("base_failed", "kept").checkpoint()
    hosts = rejected_hosts(measured, host, limit).withColumn("_rejected", F.lit(True)).withColumnRenamed("host", "_host")
    return (measured.join(hosts, measured[host] == hosts["_host"], "left")
            .withColumn("base_failed", document_fails())
            .withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull()).drop("_host", "_rejected"))


def keep_good(docs: DataFrame, host: str = "source", text: str = "text", limit: float = MAX_HOST_FAILURES) -> DataFrame:
    """The documents that pass the rules and whose host does; all columns stay.

    They are saved with their measures, so each text is measured once; the
    hosts' rates then read the measures alone. Of documents that are rejected
    by themselves only the measures are saved.
    """
    row = F.when(~document_fails(), F.col("_row")).alias("_row")
    measured = saved(measure(docs.withColumn("_row", F.struct("*")), text)
                     .select(row, F.col(host).alias("_host"), *MEASURES), "measured-documents")
    hosts = rejected_hosts(measured, "_host", limit)
    return (measured.filter(~document_fails())
            .join(hosts, F.col("_host") == F.col("host"), "left_anti").select("_row.*"))
