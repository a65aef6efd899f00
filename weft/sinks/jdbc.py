"""Relational database sink: replace a table with a DataFrame's rows over JDBC.

The database address and credentials always come from the caller; nothing here stores them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    truncate: bool = False,
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Overwrite ``table`` with the rows of ``df``.

    The table is dropped and recreated from the DataFrame's schema (or truncated and kept, with
    ``truncate=True``, which preserves its indexes and grants); each task then inserts its rows in
    batches. ``partitions`` caps the number of concurrent connections the write opens.
    """
    if partitions:
        df = df.coalesce(partitions)
    options = {"truncate": "true" if truncate else "false", "batchsize": str(batch_size)}
    df.write.mode("overwrite").options(**options).jdbc(url, table, properties=dict(properties))


def read_jdbc(spark, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    """Read a table back over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties))
