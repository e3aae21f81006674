"""Allow and block rules for URLs, looked up by hashed expressions.

A rule names a host and the start of a path; it holds for the host, all its
subdomains and every path that starts so. Each URL is expanded into host
suffixes joined with path prefixes, and those are matched with the rules by
the start of a digest first and the full digest after that. The rule list
can thus hold millions of entries and be kept as digests only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchgram.llm.text import ascii_lower, or_empty

# Hex digits of the digest that the join compares.
SHORT_DIGEST = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return ascii_lower(F.regexp_extract(or_empty(url), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The URL from the host's end up to ``?``, ``#`` or the end."""
    return F.regexp_extract(or_empty(url), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def apply_url_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has the columns host, path and verdict. Of the rules that fit,
    the longest (host and path together, then the host) wins; two rules with
    the same host and path are decided by the greater verdict. Without a
    fitting rule, or a host, ``rule`` is null and ``verdict`` is
    ``default``. Columns of ``urls`` with one of the added names are
    replaced; repeated rows each get their verdict.

    A URL is expanded only to the shapes (labels in the host, characters in
    the path) that occur among the rules: a handful, however long the URL or
    the rule list.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in urls.columns if c not in added]
    rules = rules.select(F.concat("host", "path").alias("_rule"), F.length("host").alias("_host_chars"),
                         F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"),
                         F.col("verdict").alias("_verdict"))
    shapes = [F.struct(F.lit(r["labels"]).alias("labels"), F.lit(r["chars"]).alias("chars"))
              for r in rules.select("labels", "chars").distinct().collect()]
    pages = urls.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                        F.monotonically_increasing_id().alias("_row"))
    if not shapes:
        return pages.select(*kept, "host", "path", F.lit(None).cast("string").alias("rule"),
                            F.lit(default).alias("verdict"))
    digest = F.sha2(F.concat(F.expr("substring_index(host, '.', -_shape.labels)"),
                             F.expr("left(path, _shape.chars)")), 256)
    expressions = (pages.withColumn("_shape", F.explode(F.array(*shapes)))
                   .withColumn("_digest", digest)
                   .withColumn("_short", F.substring("_digest", 1, SHORT_DIGEST)).drop("_shape"))
    hashed = rules.select("_rule", "_host_chars", "_verdict", F.sha2("_rule", 256).alias("_full")) \
        .withColumn("_start", F.substring("_full", 1, SHORT_DIGEST))
    fits = (F.col("_short") == F.col("_start")) & (F.col("_digest") == F.col("_full"))
    best = F.max(F.when(F.col("_rule").isNotNull(), F.struct(
        F.length("_rule").alias("chars"), F.col("_host_chars"), F.col("_rule"), F.col("_verdict"))))
    return (expressions.join(hashed, fits, "left")
            .groupBy("_row", *[F.col(c) for c in kept], "host", "path").agg(best.alias("_best"))
            .select(*kept, "host", "path", F.col("_best._rule").alias("rule"),
                    F.coalesce("_best._verdict", F.lit(default)).alias("verdict")))
