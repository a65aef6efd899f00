"""Set operators: bag unions by name or by position, and amplifying a table into copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union that aligns columns by name; every side must have the same set of names."""
    first, *rest = frames
    names = set(first.columns)
    for other in rest:
        if set(other.columns) != names:
            raise ValueError(f"column names differ: {sorted(names)} vs {sorted(other.columns)}")
    out = first
    for other in rest:
        out = out.unionByName(other)
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column position; the first table names the columns and repeats are kept."""
    first, *rest = frames
    for other in rest:
        if len(other.columns) != len(first.columns):
            raise ValueError(f"column counts differ: {len(first.columns)} vs {len(other.columns)}")
    out = first
    for other in rest:
        out = out.union(other)
    return out


def replicate(df: DataFrame, copies: int) -> DataFrame:
    """Every row ``copies`` times, from a single scan of the input.

    A chain of self-unions would rescan the source once per copy; exploding a fixed-size array instead
    multiplies rows inside the scanning stage, with no shuffle.
    """
    if copies < 0:
        raise ValueError("copies must be >= 0")
    if copies == 1:
        return df
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy"), *cols).drop("_copy")
