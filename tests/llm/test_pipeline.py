"""The corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_pass_documents_on(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        empty = stage(spark, docs.limit(0), odd)
        assert empty.count() == 0
        if i < len(corpus_pipeline.STAGES) - 1:
            assert empty.columns == docs.columns
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.where("not intact or n_tokens = 0").count() == 0 and tokens.count() > 500
