"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = [
    "authors", "books", "venues_flat", "venues_nested", "rate_estimates", "contact_lines", "name_lists",
    "record_specs", "customer", "supplier", "part", "orders", "lineitem", "nation", "region", "events",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{sf_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit_report: int = 5) -> list[str]:
    """Problems found, or an empty list when both sides hold the same rows under the same names."""
    rel = con.sql(sql)
    d_cols = [c for c in rel.columns]
    d_rows = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    s_cols = spark_df.columns
    s_rows = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
    if s_rows != d_rows:
        only_s = s_rows - d_rows
        only_d = d_rows - s_rows
        problems.append(
            f"rows differ: spark {sum(s_rows.values())} vs sql {sum(d_rows.values())}; "
            f"only in spark {sum(only_s.values())} e.g. {list(only_s)[:limit_report]}; "
            f"only in sql {sum(only_d.values())} e.g. {list(only_d)[:limit_report]}"
        )
    return problems
