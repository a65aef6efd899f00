"""People jobs: display names, delimited export and loading a database table from CSV."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from weft.functions.columns import join_columns
from weft.session import scratch_path
from weft.sinks.files import write_delimited
from weft.sinks.jdbc import write_jdbc
from weft.sources.files import read_csv, read_table


def with_display_name(people: DataFrame) -> DataFrame:
    """``name = lname + ", " + fname``, null when either part is null; text is not trimmed or recased."""
    return people.withColumn("name", join_columns(["lname", "fname"], ", "))


def csv_to_database(
    spark: SparkSession, csv_path: str, url: str, table: str, properties: Mapping[str, str]
) -> DataFrame:
    """Load people from CSV (every column text), add the display name and replace ``table`` with them.

    The address and credentials are the caller's. Returns the rows that were written.
    """
    people = with_display_name(read_csv(spark, csv_path))
    write_jdbc(people, url, table, properties)
    return people


def export_people(people: DataFrame, folder: str, max_records_per_file: int, header: bool = True) -> None:
    """Append people to ``folder`` as comma-separated files of at most ``max_records_per_file`` records."""
    write_delimited(people.select("lname", "fname"), folder, header, max_records_per_file, mode="append")


def exported_lines(spark: SparkSession, tables: str, max_records_per_file: int = 1000) -> DataFrame:
    """Export the authors as delimited files with headers and return every line written, as ``value``."""
    folder = scratch_path(spark, "people-export")
    export_people(read_table(spark, tables, "authors"), folder, max_records_per_file)
    return spark.read.text(folder)


def display_names(spark: SparkSession, tables: str) -> DataFrame:
    """Every author with a display name."""
    return with_display_name(read_table(spark, tables, "authors"))


DISPLAY_NAMES_SQL = "SELECT lname, fname, lname || ', ' || fname AS name FROM authors"
