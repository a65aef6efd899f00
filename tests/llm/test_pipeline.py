"""The corpus pipeline keeps good, different documents and all their columns."""

from __future__ import annotations

import corpus_pipeline
from weft.sources.files import read_table


def test_stages(spark, tables):
    docs = read_table(spark, tables, "documents")
    columns, before = docs.columns, docs.count()
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*columns, "token_ids"]
    assert 0.6 * before < result.count() < before
    assert result.select("text").distinct().count() == result.count() == result.select("doc_id").distinct().count()
