"""Every corpus operator on tables without rows, and beside columns whose names it uses itself."""

from __future__ import annotations

import os

import pytest

from weft.llm.bpe import token_ids
from weft.llm.chat import format_conversations, read_back
from weft.llm.contamination import clean_documents, contamination
from weft.llm.exact import distinct_texts, exact_duplicates
from weft.llm.passages import without_repeated_passages
from weft.llm.private import replace_private
from weft.llm.quality import accepted_documents, quality
from weft.llm.similar import near_duplicates, one_of_each_class
from weft.llm.toxicity import toxicity
from weft.llm.warc import read_captures, write_archives

CLASHING = (
    "digest, body, row, id, unit, start, end, removed, labels, node, copies, size, label, found, spans, items, host, path, "
    "text_score, n, good, kept, keep_id, attempts, names, token_ids, score, class_id, `a.b`"
).split(", ")
ROWS = [(1, "one two three four five six", "en", "s"), (1, "one two three four five six", "en", "s"), (2, None, None, None), (None, "", "", "")]



@pytest.fixture(params=["no rows", "clashing names"])
def case(request, spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", *[f"'x' AS {name}" for name in CLASHING])
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(7, "two three")], "item_id long, text string")
    if request.param == "no rows":
        return 0, docs.limit(0), labels.limit(0), items.limit(0)
    return len(ROWS), docs, labels, items


def test_one_row_for_each_document(case):
    n, docs, labels, items = case
    for result in (
        exact_duplicates(docs),
        without_repeated_passages(docs),
        replace_private(docs, "key"),
        quality(docs, labels),
        toxicity(docs, labels),
        contamination(docs, items),
    ):
        assert result.count() == n, result.columns
    assert near_duplicates(docs).count() == docs.where("doc_id IS NOT NULL").count()


def test_filters_keep_all_columns(case):
    n, docs, labels, items = case
    kept = [distinct_texts(docs), one_of_each_class(docs), clean_documents(docs, items), accepted_documents(docs, labels)]
    assert all(k.columns == docs.columns and k.count() <= n for k in kept)
    assert clean_documents(docs, items).count() == n // 2
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert token_ids(docs, ranks_path).where("token_ids IS NOT NULL").count() == n


def test_conversations_and_pages_without_rows(spark, scratch):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string, formatted string")
    assert read_back(format_conversations(turns)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string, digest string")
    write_archives(pages, f"{scratch}/no-archives")
    assert read_captures(spark, f"{scratch}/no-archives").count() == 0
