"""The corpus pipeline end to end on the small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public rank files")
def test_stages_keep_the_columns_of_documents_and_end_in_tokens(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    out = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, sf_small)
        assert out.columns == docs.columns
    tokens = corpus_pipeline.run(spark, sf_small)
    assert tokens.columns == ["doc_id", "token_ids", "text"]
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == {r.doc_id for r in out.select("doc_id").collect()}
