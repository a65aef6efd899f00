"""Date expressions: fixed-pattern parsing, lenient month/day/year cleaning, date parts and formatting."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from weft.functions.columns import _col, check_on_error

# Struct that exposes a date the way a legacy calendar object does: years since 1900, zero-based month.
PARTS_TYPE = "struct<year:int,month:int,date:int>"

# Largest month and day parts that are rolled over; larger ones cannot land in years 1..9999.
MAX_MONTH_PART = 12 * 10_000
MAX_DAY_PART = 366 * 10_000

# Month/day/year at the start of the text: three runs of digits separated by '/'.
MDY_PATTERN = r"^([0-9]+)/([0-9]+)/([0-9]+)"


def _digit_pattern(pattern: str) -> str | None:
    """A regular expression for the digits that a pattern of years, months and days takes, if it has only those."""
    parts = re.findall(r"y+|M+|d+|[^A-Za-z']+|.", pattern)
    if any(p.startswith("MMM") or p[0] not in "yMd" and (p[0].isalpha() or p[0] == "'") for p in parts):
        return None
    sizes = {"M": "{1,2}", "d": "{1,2}", "y": "{4}"}
    return "^" + "".join(f"[0-9]{sizes.get(p, f'{{{len(p)}}}')}" if p[0] in "yMd" else re.escape(p) for p in parts) + "$"


def parse_date(c: Column | str, pattern: str, on_error: str = "null") -> Column:
    """Parse text into a date with a Spark datetime pattern; the whole text must match.

    Years, months and days given by digits have as many as the pattern says: ``M`` and ``d`` take one or two,
    every longer run of letters exactly its own length.
    Null stays null. Text that does not match, or names an invalid date, gives null, or fails the job
    when ``on_error="raise"``.
    """
    check_on_error(on_error)
    parsed = F.try_to_date(_col(c), pattern)
    digits = _digit_pattern(pattern)
    if digits:
        parsed = F.when(_col(c).rlike(digits), parsed)
    if on_error == "null":
        return parsed
    return F.when(_col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"text does not match {pattern}: '"), _col(c), F.lit("'"))).cast("date")
    )


def normalize_mdy(c: Column | str, as_of: dt.date) -> Column:
    """Clean month/day/year text whose years have one, two or four digits.

    The first three runs of digits at the start, separated by ``/``, are month, day and year; text after
    them is ignored. A year of exactly two digits ``yy`` is the year ending in ``yy`` within
    ``[as_of.year - 80, as_of.year + 19]``; any other year is literal. The result is January 1 of that year,
    plus ``month - 1`` months, plus ``day - 1`` days, so parts out of range roll over. Null or other text,
    a year outside 1..9999 (before or after rolling over), or a month or day too large to roll over into
    that range, gives null.
    """
    text = _col(c)
    matched = text.rlike(MDY_PATTERN)
    month = F.regexp_extract(text, MDY_PATTERN, 1).try_cast("int")
    day = F.regexp_extract(text, MDY_PATTERN, 2).try_cast("int")
    year_text = F.regexp_extract(text, MDY_PATTERN, 3)
    literal_year = year_text.try_cast("int")
    start = as_of.year - 80
    year = F.when(
        F.length(year_text) == 2, F.lit(start) + F.pmod(literal_year - F.lit(start), F.lit(100))
    ).otherwise(literal_year)
    usable = (
        matched
        & year.between(1, 9999)
        & month.between(0, MAX_MONTH_PART)
        & day.between(0, MAX_DAY_PART)
    )
    # Rejected rows feed harmless parts to the arithmetic: Spark may evaluate shared subexpressions before
    # the CASE that guards them, and a huge month would overflow.
    safe_year = F.when(usable, year).otherwise(F.lit(2000))
    safe_month = F.when(usable, month).otherwise(F.lit(1))
    safe_day = F.when(usable, day).otherwise(F.lit(1))
    rolled = F.date_add(F.add_months(F.make_date(safe_year, F.lit(1), F.lit(1)), safe_month - 1), safe_day - 1)
    return F.when(usable & F.year(rolled).between(1, 9999), rolled)


def to_parts(d: Column | str) -> Column:
    """A date as ``struct(year - 1900, month - 1, day)``; null for a null date."""
    d = _col(d)
    return F.when(
        d.isNotNull(),
        F.struct(
            (F.year(d) - 1900).alias("year"),
            (F.month(d) - 1).alias("month"),
            F.dayofmonth(d).alias("date"),
        ),
    )


def from_parts(parts: Column | str) -> Column:
    """Rebuild a date from ``struct(year - 1900, month - 1, day)``; null parts give null."""
    p = _col(parts)
    return F.make_date(p["year"] + 1900, p["month"] + 1, p["date"])


def format_date(d: Column | str, pattern: str) -> Column:
    """Render a date as text with a Spark datetime pattern; null stays null."""
    return F.date_format(_col(d), pattern)


def utc(c: Column | str) -> Column:
    """A point in time as the clock showed it in UTC (``timestamp_ntz``), whatever the session's time zone."""
    seconds = F.unix_micros(_col(c)).cast("decimal(20,0)") / 1_000_000
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
