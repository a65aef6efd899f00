"""Evaluate a whole pipeline without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> int:
    """Compute every row and every column of ``df`` and return the row count.

    ``count()`` lets the optimizer prune columns it does not need, so a failing cast in an unused column
    would go unnoticed. Writing to the ``noop`` sink evaluates every column on the executors and discards
    the rows there; the count travels back as an observed metric, not as data.
    """
    obs = Observation("materialize")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])
