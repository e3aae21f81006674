"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps, with the columns of ``documents``; the last one returns sequences.
``run`` writes every stage's result and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchgram.llm import credentials, lines, near_duplicates, packing, quality
from searchgram.llm.queries import table, tokenizer_file
from searchgram.llm.tables import saved
from searchgram.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop short and repetitive documents, and all of a source that mostly fails."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that many documents share from all but one of them."""
    return with_length(lines.drop_shared_lines(docs)).select(docs.columns)


def near_duplicate_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near duplicates.

    Rows are compared by a number of their own: unlike texts that share an id
    all stay, and copies go also if they share an id or have none. The
    numbers are saved, since another reading could deal them differently.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    classes = near_duplicates.near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row").checkpoint()
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    dropped = classes.join(classes.groupBy("class_id").agg(first.alias("_row")), "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def secret_masking(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask passwords, keys and the parts of split credentials."""
    return with_length(credentials.mask_credentials(docs)).select(docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True))


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicate_dedup),
    ("secret scans", secret_masking),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"pipeline-{number}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
