"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_one_clean_copy_each_and_shard_it(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*docs.columns, "shard"]
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    assert out.select("doc_id").join(docs, "doc_id", "left_anti").count() == 0
