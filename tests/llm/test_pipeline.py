"""The stages from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_shared_and_missing_ids(spark):
    """One row of each text stays, whatever ids the rows have."""
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(3, a), (3, b), (3, b), (1, a), (2, b), (None, a), (None, c), (None, c), (5, c + " end"), (6, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.near_duplicate_dedup(spark, docs, "").collect()
    assert sorted(map(tuple, out), key=str) == sorted([(1, a), (2, b), (5, c + " end"), (6, None), (6, "")], key=str)
