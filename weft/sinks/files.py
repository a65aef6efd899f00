"""File sinks: delimited text for other tools, Parquet for tables that later jobs read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.sources.files import CSV_QUOTING

# Writer options that keep text as it is: no trimming, null as an empty field, an empty string quoted.
CSV_WRITE = {
    **CSV_QUOTING,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": '""',
}


def write_delimited(
    df: DataFrame,
    path: str,
    header: bool = True,
    max_records_per_file: int | None = None,
    mode: str = "append",
) -> None:
    """Write rows as comma-separated lines in column order.

    A value holding a comma, a double quote or a line break is quoted with inner quotes doubled; null is
    an empty field; spaces are kept. Each task writes its own files, each starting with the header when
    ``header`` is set and holding at most ``max_records_per_file`` records. ``append`` adds new files next
    to those already in the folder.
    """
    writer = df.write.mode(mode).options(header=header, **CSV_WRITE)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as line-delimited JSON (null fields are left out of each object).

    By default an existing path is an error, never silently replaced.
    """
    df.write.mode(mode).json(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as Parquet. By default an existing path is an error, never silently replaced."""
    df.write.mode(mode).parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and return the written table, cutting the lineage behind it.

    Later actions read the files instead of recomputing the plan, and a lost executor costs a re-read
    rather than a rerun of everything upstream.
    """
    write_table(df, path)
    return spark.read.parquet(path)
