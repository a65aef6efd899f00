"""Feeds whose small files come in packs: each file once, whatever the pack, and across restarts."""

from __future__ import annotations

import datetime as dt
from weft.streaming.packs import FILES_PER_PACK, write_packs


def _deliver(spark, folder, pack):
    files = [(name, bytearray(text.encode())) for name, text in pack.items()]
    write_packs(spark.createDataFrame(files, "file_name string, content binary"), folder, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_large_partition_becomes_several_packs(spark, scratch):
    files = spark.range(FILES_PER_PACK + 1).coalesce(1).selectExpr("CAST(id AS STRING) AS file_name", "CAST('x' AS BINARY) AS content")
    write_packs(files, f"{scratch}/feed")
    packs = spark.read.parquet(f"{scratch}/feed").groupBy("_metadata.file_name").count().select("count")
    assert _rows(packs) == [(1,), (FILES_PER_PACK,)]
