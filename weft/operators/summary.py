"""Whole-table summaries: row counts, sums, hit ratios, partition profiles and previews.

All of them are single global aggregates: each task folds its rows into one partial result and only those
partials travel, so the work is spread over the cluster whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BIGINT = 2**63 - 1


def row_counts(sources: Mapping[str, DataFrame], union_label: str = "union") -> DataFrame:
    """``(source, rows)``: one row per named source, then one for their union, in one pass.

    Every source is scanned once with no columns read; a source with no rows still gets its row.
    """
    names = list(sources)
    tagged = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias("source"))
        tagged = part if tagged is None else tagged.unionAll(part)
    counts = tagged.agg(
        *[F.count_if(F.col("source") == F.lit(n)).alias(f"n{i}") for i, n in enumerate(names)],
        F.count(F.lit(1)).alias("total"),
    )
    rows = [F.struct(F.lit(n).alias("source"), F.col(f"n{i}").alias("rows")) for i, n in enumerate(names)]
    rows.append(F.struct(F.lit(union_label).alias("source"), F.col("total").alias("rows")))
    return counts.select(F.inline(F.array(*rows)))


def checked_sum(c: Column | str) -> Column:
    """Sum of a whole-number column as bigint; fails if the sum does not fit in 64 bits.

    The sum is taken as a 38-digit decimal, so the check does not depend on the session's ANSI setting.
    """
    col = F.col(c) if isinstance(c, str) else c
    wide = F.sum(col.cast("decimal(38,0)"))
    return F.when(
        wide.isNull() | wide.between(-MAX_BIGINT - 1, MAX_BIGINT), wide.cast("bigint")
    ).otherwise(F.raise_error(F.lit("sum exceeds 64 bits")).cast("bigint"))


def total(df: DataFrame, column: Column | str) -> DataFrame:
    """``(total, rows)``: the sum of a whole-number column (nulls ignored, null if none) and the row count."""
    return df.agg(checked_sum(column).alias("total"), F.count(F.lit(1)).alias("rows"))


def hit_ratio(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """``(hits, rows, ratio)``: rows meeting ``predicate``, all rows, and ``scale * hits / rows``.

    A null predicate is not a hit. The ratio is null for an empty table.
    """
    counts = df.agg(F.count_if(predicate).alias("hits"), F.count(F.lit(1)).alias("rows"))
    ratio = F.try_divide(F.lit(float(scale)) * F.col("hits"), F.col("rows"))
    return counts.select("hits", "rows", ratio.cast("double").alias("ratio"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows in each non-empty partition: ``(partition, rows)``."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in no declared order unless ``order_by`` names a unique key."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
