"""Stored intermediate tables, and joins to groups of very uneven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import scratch_path
from weft.sinks.files import write_and_reload

# Most groups that can be called large, and so the most rows broadcast by attach_groups.
LARGE_GROUPS = 10_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back, which cuts their lineage."""
    return write_and_reload(df.sparkSession, df, scratch_path(df.sparkSession, label))


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join of ``rows`` to the one group each belongs to, without sending a large group to one task.

    ``groups`` has one row per ``keys`` and its row count in ``size``. A group is large when it holds more
    than one in ``LARGE_GROUPS`` of all grouped rows, so there are never more than ``LARGE_GROUPS`` of them,
    whatever the input: those are broadcast. Rows of all other groups meet theirs in a shuffle, where none
    is large. Keys must not be null. Both inputs are read more than once, so pass stored or cheap ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_GROUPS > F.lit(total)
    hot = F.broadcast(groups.where(large))
    in_large = rows.join(hot, keys, "inner")
    others = rows.join(F.broadcast(groups.where(large).select(*keys)), keys, "left_anti")
    return in_large.unionByName(others.join(groups.where(~large), keys, "left"))
