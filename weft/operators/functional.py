"""User functions over rows: map every row, or fold a column with an associative function.

These are the only operators that run Python on the data. Rows reach Python in Arrow batches, never one
at a time across the JVM boundary.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_rows(
    df: DataFrame,
    fn: Callable,
    schema: T.StructType | str,
    vectorized: bool = False,
) -> DataFrame:
    """Apply ``fn`` to every row and return rows of the declared ``schema``.

    With ``vectorized=False``, ``fn`` takes one row as a dict of plain Python values (null is None, integers
    stay exact) and returns a tuple (or dict) of output values. With ``vectorized=True``, ``fn`` takes a pandas
    DataFrame batch and returns one with the output columns, which avoids a Python call per row.
    """
    out_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]

    def run_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)[names]

    def run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [fn(r) for r in batch.to_pylist()]
            rows = [r if isinstance(r, dict) else dict(zip(names, r)) for r in rows]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    if vectorized:
        return df.mapInPandas(run_batches, out_schema)
    arrow_schema = to_arrow_schema(out_schema)
    return df.mapInArrow(run_rows, out_schema)


def _fold(fn: Callable, values: pa.Array):
    values = values.drop_null()
    if len(values) == 0:
        return None
    if isinstance(fn, np.ufunc):
        return fn.reduce(values.to_numpy(zero_copy_only=False)).item()
    return functools.reduce(fn, values.to_pylist())


def reduce_rows(
    df: DataFrame,
    column: str,
    fn: Callable,
    dtype: str = "bigint",
    fanout: int = 64,
) -> DataFrame:
    """Fold ``column`` with an associative, commutative ``fn`` into one row ``result``.

    Each partition folds its non-null values into one partial, ``fanout`` tasks fold those, and one task folds
    the rest. Only partials are shuffled, so the scan keeps its own tasks whatever the table's size. Nulls are skipped; with no values the result is null. A NumPy ufunc (``np.add``) folds whole
    batches at once; any other callable is applied pairwise.
    """
    out = f"result {dtype}"
    schema = pa.schema([("result", _arrow(dtype))])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            v = _fold(fn, batch.column(0))
            if v is not None:
                acc = v if acc is None else fn(acc, v)
        if acc is not None:
            yield pa.RecordBatch.from_pylist([{"result": _py(acc)}], schema=schema)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            v = _fold(fn, batch.column(0))
            if v is not None:
                acc = v if acc is None else fn(acc, v)
        yield pa.RecordBatch.from_pylist([{"result": _py(acc)}], schema=schema)

    partials = df.select(F.col(column).alias("result")).mapInArrow(partial, out)
    return partials.repartition(fanout).mapInArrow(partial, out).repartition(1).mapInArrow(final, out)


def _py(v):
    return v.item() if isinstance(v, np.generic) else v


def _arrow(dtype: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}[dtype]
