"""The whole way from raw documents to packed sequences, over the smallest tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from conftest import data_dir


def test_kept_documents_are_packed_whole(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    raw = data_dir("sf0.001")
    packed = corpus_pipeline.run(spark, raw).toPandas()
    known = {r[0] for r in spark.read.parquet(f"{raw}/documents.parquet").select("doc_id").collect()}
    assert len(packed) and set(packed.doc_id) <= known
    # Pieces of a document follow each other without a gap, and so do those of a sequence.
    for key, order, start in (("doc_id", "piece", "start"), ("sequence_id", "offset", "offset")):
        rows = packed.sort_values([key, order])
        assert (rows[start] == rows.groupby(key).length.cumsum() - rows.length).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 1024
