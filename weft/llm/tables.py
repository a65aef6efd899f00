"""Filters of documents by id and text, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash(text: str = "text") -> Column:
    """Tells apart the texts of documents that share an id."""
    return F.xxhash64(text)


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` and text are in ``gone`` (``doc_id``, ``text_hash``); null ids stay."""
    gone = gone.select(F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_text")).distinct()
    same = (docs["doc_id"] == F.col("_gone_id")) & (text_hash() == F.col("_gone_text"))
    return docs.join(gone, same, "left_anti")
