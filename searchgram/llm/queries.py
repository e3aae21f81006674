"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and returns a row for each document,
page or piece, with checksums in the place of long texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchgram.llm import (
    bpe, credentials, fingerprints, lines, near_duplicates, packing, quality, ranked_search, repeats, sharding, toxicity, url_rules,
)
from searchgram.llm.text import or_empty

SHARDS = 8

# Hosts and paths with their verdicts; a rule also holds for subdomains and longer paths.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(or_empty(text).cast("binary"), 256)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's shard of 8, its place there, and its shard if there were 9."""
    text = or_empty(F.col("text"))
    rows = table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return sharding.number_within(rows, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of a version whose last third is replaced by the next document's start."""
    docs = table(spark, tables, "documents").select("doc_id", or_empty(F.col("text")).alias("text"))
    docs = fingerprints.with_next(fingerprints.with_marks(docs), "doc_id", ["text", "marks"])
    swapped = F.expr("int(length(text) div 3)")
    docs = docs.withColumn("edited", F.concat(
        F.expr("left(text, length(text) - int(length(text) div 3))"), F.left("next_text", swapped)))
    docs = fingerprints.with_marks(docs, "edited", "edited_marks")
    for name in ("marks", "next_marks", "edited_marks"):
        docs = docs.withColumn(f"{name}_set", F.array_distinct(fingerprints.mark_hashes(F.col(name))))

    def digest(marks: str) -> Column:
        return F.sha2(F.array_join(F.col(marks).cast("array<string>"), ",").cast("binary"), 256)

    return docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), sha256(F.col("edited")).alias("edited_sha256"),
                       digest("marks").alias("fingerprint"), digest("edited_marks").alias("edited_fingerprint"),
                       fingerprints.likeness("marks_set", "edited_marks_set").alias("near_edited"),
                       fingerprints.likeness("marks_set", "next_marks_set").alias("near_next"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the 13-word passages that an earlier one holds."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return repeats.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document, and parts of credentials next to their counterparts."""
    found = credentials.find_credentials(table(spark, tables, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(credentials.STRONG))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in credentials.STRONG]
    return found.select("doc_id", *counts, sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents with at least 80 percent of their five-word shingles in common."""
    return near_duplicates.near_duplicates(table(spark, tables, "documents"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the URL rules allow each page, and which rule decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.apply_url_rules(table(spark, tables, "pages").select("page_id", "url"), rules) \
        .select("page_id", "host", "path", "rule", "verdict")


def unshared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the lines that five or more documents share."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of each document, and whether it and its source pass."""
    docs = table(spark, tables, "documents").select("doc_id", "source", "text")
    measured = quality.measure(docs).drop("text")
    return quality.judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                          "base_failed", "kept")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Checksums of each document's byte-pair encoding and of the text decoded from it."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    docs = table(spark, tables, "documents").select("doc_id", bpe.bpe_encode(F.col("text"), vocabulary).alias("ids"))
    docs = docs.select("doc_id", "ids", bpe.bpe_decode(F.col("ids"), vocabulary).alias("decoded"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                       sha256(F.col("decoded")).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document, by a model that has seen the labels of three quarters of them."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    seen = toxicity.labelled_sample(docs, table(spark, tables, "labels").filter(~held_out))
    model = toxicity.fit(*zip(*seen, strict=True)) if seen else toxicity.Field()
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    spans = F.array_join(F.transform("found.spans", lambda s: F.concat_ws(":", s["start"], s["end"])), ",")
    return found.select("doc_id", "held_out", F.col("found.score").alias("score"),
                        (F.col("found.score") >= 0.3).cast("int").alias("predicted"), spans.alias("spans"))


def best_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
