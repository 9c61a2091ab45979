"""The jobs over the corpus tables, and the whole pipeline, on the tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from sensorflow.llm import jobs


def test_models_on_documents_held_out(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rated = jobs.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["selected"] == (r["quality"] == 1) for r in rated) >= 0.97 * len(rated)
    judged = jobs.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in judged) >= 0.95 * len(judged)


def test_pipeline_keeps_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, odd)
        assert kept.dtypes == docs.dtypes, name
        kept = kept.checkpoint()
        share = kept.select("doc_id").distinct().count() / before.select("doc_id").distinct().count()
        assert 0.75 < share <= 1, name
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, odd)
    assert tokens.count() == kept.count()
