"""The corpus pipeline keeps its contract between stages."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_hand_on_documents(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(path := os.path.join(tmp_path, str(k)))
        docs = spark.read.parquet(path)
        assert docs.count() > 0
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert docs.where("size(ids) != n_tokens").isEmpty()
