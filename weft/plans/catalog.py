"""Book-catalogue jobs: type the records and turn month/day/year release text into dates.

Release dates arrive as ``M/d/yy`` text with one-, two- and four-digit years, out-of-range days and
months, trailing notes and junk. :func:`weft.functions.dates.normalize_mdy` cleans them with column
expressions only; the jobs here apply it, expose the date as a year-1900 / zero-based-month record for
consumers that expect one, rebuild it, and format it. All are single narrow projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.dates import MAX_DAY_PART, MAX_MONTH_PART, format_date, from_parts, normalize_mdy, to_parts
from weft.operators.conform import typed_records
from weft.sources.files import read_csv_inferred, read_table

# The declared book record: id is required, everything else may be null.
BOOK_SCHEMA = "id bigint, authorId bigint, title string, releaseDate string, link string"
BOOK_REQUIRED = ("id",)

# The date that places two-digit years in the jobs below: years ending in yy fall in [as_of - 80, as_of + 19].
AS_OF = dt.date(2026, 7, 1)

SHOWN_PATTERN = "dd/MM/yyyy"


def catalog_normalize(books: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Typed book records with ``releaseDate`` as a parts record and ``releaseDateAsDate`` added."""
    typed = typed_records(books, BOOK_SCHEMA, BOOK_REQUIRED)
    release = normalize_mdy("releaseDate", as_of)
    return typed.select(
        "id", "authorId", "title", to_parts(release).alias("releaseDate"), "link", release.alias("releaseDateAsDate")
    )


def catalog_normalize_csv(spark: SparkSession, csv_path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The catalogue read from CSV with inferred types, then normalized."""
    return catalog_normalize(read_csv_inferred(spark, csv_path), as_of)


def _release(spark: SparkSession, tables: str, as_of: dt.date) -> DataFrame:
    books = read_table(spark, tables, "books")
    return books.select("id", normalize_mdy("releaseDate", as_of).alias("release_date"))


# Jobs over the book table.


def release_dates(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each book's release text and the cleaned date."""
    books = read_table(spark, tables, "books")
    return books.select("id", "releaseDate", normalize_mdy("releaseDate", as_of).alias("release_date"))


def release_date_parts(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each cleaned release date and its year-1900 / zero-based-month / day record."""
    return _release(spark, tables, as_of).withColumn("parts", to_parts("release_date"))


def rebuilt_release_dates(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The parts record of each release date and the date rebuilt from it."""
    parts = _release(spark, tables, as_of).select("id", to_parts("release_date").alias("parts"))
    return parts.withColumn("rebuilt", from_parts("parts"))


def shown_release_dates(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each cleaned release date rendered as ``dd/MM/yyyy``."""
    return _release(spark, tables, as_of).withColumn("shown", format_date("release_date", SHOWN_PATTERN))


def typed_books(spark: SparkSession, tables: str) -> DataFrame:
    """The book table picked into the declared book record."""
    return typed_records(read_table(spark, tables, "books"), BOOK_SCHEMA, BOOK_REQUIRED)


# SQL stating each job's result over the book table registered as a view.


def release_date_sql(text: str, as_of: dt.date = AS_OF) -> str:
    """The cleaned date of month/day/year text, as DuckDB SQL."""
    m = f"regexp_extract({text}, '^([0-9]+)/([0-9]+)/([0-9]+)', 1)"
    d = f"regexp_extract({text}, '^([0-9]+)/([0-9]+)/([0-9]+)', 2)"
    y = f"regexp_extract({text}, '^([0-9]+)/([0-9]+)/([0-9]+)', 3)"
    start = as_of.year - 80
    year = f"(CASE WHEN length({y}) = 2 THEN {start} + ((TRY_CAST({y} AS INTEGER) - {start}) % 100 + 100) % 100 ELSE TRY_CAST({y} AS INTEGER) END)"
    rolled = (
        f"CAST(make_date({year}, 1, 1) + to_months(TRY_CAST({m} AS INTEGER) - 1) "
        f"+ to_days(TRY_CAST({d} AS INTEGER) - 1) AS DATE)"
    )
    return (
        f"(CASE WHEN regexp_matches({text}, '^[0-9]+/[0-9]+/[0-9]+') AND {year} BETWEEN 1 AND 9999 "
        f"AND TRY_CAST({m} AS INTEGER) BETWEEN 0 AND {MAX_MONTH_PART} AND TRY_CAST({d} AS INTEGER) BETWEEN 0 AND {MAX_DAY_PART} "
        f"AND year({rolled}) BETWEEN 1 AND 9999 THEN {rolled} END)"
    )


_RELEASE = release_date_sql("releaseDate")
_PARTS = (
    f"CASE WHEN {_RELEASE} IS NOT NULL THEN {{'year': CAST(year({_RELEASE}) - 1900 AS INTEGER), "
    f"'month': CAST(month({_RELEASE}) - 1 AS INTEGER), 'date': CAST(day({_RELEASE}) AS INTEGER)}} END"
)

RELEASE_DATES_SQL = f"SELECT id, releaseDate, {_RELEASE} AS release_date FROM books"

RELEASE_DATE_PARTS_SQL = f"SELECT id, {_RELEASE} AS release_date, {_PARTS} AS parts FROM books"

REBUILT_RELEASE_DATES_SQL = f"SELECT id, {_PARTS} AS parts, {_RELEASE} AS rebuilt FROM books"

SHOWN_RELEASE_DATES_SQL = (
    f"SELECT id, {_RELEASE} AS release_date, "
    f"lpad(CAST(day({_RELEASE}) AS VARCHAR), 2, '0') || '/' || lpad(CAST(month({_RELEASE}) AS VARCHAR), 2, '0') || '/' "
    f"|| lpad(CAST(year({_RELEASE}) AS VARCHAR), 4, '0') AS shown FROM books"
)

TYPED_BOOKS_SQL = "SELECT id, authorId, title, releaseDate, link FROM books"

CATALOG_NORMALIZED_SQL = f"SELECT id, authorId, title, {_PARTS} AS releaseDate, link, {_RELEASE} AS releaseDateAsDate FROM books"


def books_by_author(df: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per author: books, undated ones, first and last release, and the title released last.

    Rows that share an id are one book. Of several books released last, the one with the greatest id gives the
    title. Books without an author share a row. A prolific author's books are combined before the shuffle.
    """
    books = df.dropDuplicates(["id"]).withColumn("released", normalize_mdy("releaseDate", as_of))
    latest = F.max_by("title", F.when(F.col("released").isNotNull(), F.struct("released", "id")))
    return books.groupBy("authorId").agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if(F.col("released").isNull()).alias("undated"),
        F.min("released").alias("first_release"),
        F.max("released").alias("last_release"),
        latest.alias("latest_title"),
    )


def catalog_by_author(spark: SparkSession, tables: str) -> DataFrame:
    """The book catalogue summarised per author."""
    return books_by_author(read_table(spark, tables, "books"), AS_OF)


CATALOG_BY_AUTHOR_SQL = f"""
WITH b AS (SELECT DISTINCT id, authorId, title, {_RELEASE} AS released FROM books),
ranked AS (SELECT *, row_number() OVER (PARTITION BY authorId ORDER BY released DESC NULLS LAST, id DESC) AS place FROM b)
SELECT authorId, count(*) AS books, count(*) - count(released) AS undated, min(released) AS first_release,
       max(released) AS last_release, max(CASE WHEN place = 1 AND released IS NOT NULL THEN title END) AS latest_title
FROM ranked GROUP BY authorId
"""
