"""A training corpus from raw documents: drop poor texts, copies, near copies and test items, then tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the last return the columns of
``documents``; the last adds ``token_ids``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weft.llm.bpe import token_ids
from weft.llm.contamination import clean_documents
from weft.llm.exact import distinct_texts
from weft.llm.quality import accepted_documents
from weft.llm.similar import one_of_each_class
from weft.operators.groups import stored
from weft.sources.files import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return accepted_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return distinct_texts(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_class(docs)


def keep_texts_without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_distinct_texts),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", keep_texts_without_test_items),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read back before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
