"""The corpus pipeline on the smallest tables: every stage keeps its promise."""

from __future__ import annotations

import corpus_pipeline
from logflow.llm.storage import stored
from logflow.sources.tables import read_table


def test_stages_pass_documents_on(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tiny), "stage")
        counts.append(docs.count())
        if name != "token ids":
            assert docs.columns == columns
    assert counts[0] >= counts[1] > counts[2] >= counts[3] and counts[4] == counts[5] > 0


def test_empty_documents_give_an_empty_corpus(spark, tiny):
    docs = read_table(spark, tiny, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tiny), "stage")
    assert docs.count() == 0
