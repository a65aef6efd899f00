"""Exact deduplication: documents with identical text, found by content hash and compared byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.groups import attach_groups, stored
from weft.sources.files import read_table


def _text(column: str):
    return F.coalesce(F.col(column), F.lit(""))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the document that stays for its text, and how many share it.

    Documents meet on a 128-bit hash of their text, and the text itself is part of the grouping key, so two
    texts that share a hash stay apart. Copies collapse within each task before the shuffle, whatever the
    size of their group. The largest id stays.

    Null text counts as empty, and all empty texts are copies of each other. Rows that repeat an id and its
    text count in ``group_size`` and share ``kept``. A null id stays only where no copy has one. Other columns
    are ignored. Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    text = _text(text_column)
    digest, content = F.md5(text).alias("digest"), F.sha2(text, 256).alias("text_sha256")
    rows = stored(docs.select(F.col(id_column).alias("id"), digest, content), "text-hashes")
    groups = (
        docs.select(F.col(id_column).alias("id"), digest, text.alias("body"))
        .groupBy("digest", "body")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    joined = attach_groups(rows, stored(groups, "text-groups"), ["digest", "text_sha256"], "group_size")
    alone = F.col("group_size").isNull()
    return joined.select(
        F.col("id").alias(id_column),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def distinct_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns: exactly one row for each different text.

    The row with the largest id stays (any one of them, if that id is repeated). One shuffle carries each text
    once per task that holds it. Null and empty texts count as the same text; the row that stays is unchanged.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col(id_column).isNotNull(), F.col(id_column))
    text = _text(text_column)
    kept = docs.groupBy(F.md5(text).alias("digest"), text.alias("body")).agg(F.max_by(row, order).alias("row"))
    return kept.select("row.*")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
