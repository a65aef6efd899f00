"""Property tests: Spark expressions against plain-Python versions of the same rules, on generated inputs.

Each property draws a whole list of inputs and checks them in one Spark job.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weft.functions.columns import NUMBER_PATTERN, to_double
from weft.functions.dates import MAX_DAY_PART, MAX_MONTH_PART, from_parts, normalize_mdy, to_parts
from weft.operators.unions import replicate

AS_OF = dt.date(2026, 3, 1)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def clean_mdy(text: str | None, as_of: dt.date) -> dt.date | None:
    """The month/day/year rule written out by hand, one value at a time."""
    if text is None:
        return None
    m = re.match(r"([0-9]+)/([0-9]+)/([0-9]+)", text)
    if not m:
        return None
    month, day, year_text = int(m.group(1)), int(m.group(2)), m.group(3)
    year = int(year_text)
    if len(year_text) == 2:
        start = as_of.year - 80
        year = start + (year - start) % 100
    if not (1 <= year <= 9999 and 0 <= month <= MAX_MONTH_PART and 0 <= day <= MAX_DAY_PART):
        return None
    total = year * 12 + (month - 1)
    y, mo = divmod(total, 12)
    if not 1 <= y <= 9999:
        return None
    try:
        return dt.date(y, mo + 1, 1) + dt.timedelta(days=day - 1)
    except (OverflowError, ValueError):
        return None


def parse_number(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(NUMBER_PATTERN.strip("^$"), t) else None


digits = st.integers(min_value=0, max_value=10**6).map(str)
mdy_text = st.one_of(
    st.builds(lambda m, d, y, tail: f"{m}/{d}/{y}{tail}", digits, digits, st.one_of(digits, st.integers(0, 99).map(lambda v: f"{v:02d}")),
              st.sampled_from(["", " tbc", "x", "/7"])),
    st.text(max_size=12),
    st.none(),
)


@SETTINGS
@given(st.lists(mdy_text, min_size=1, max_size=300))
def test_date_cleaning_matches_hand_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", normalize_mdy("t", AS_OF).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == clean_mdy(t, AS_OF), t


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=1, max_size=300))
def test_parts_invert(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    for r in df.select("d", from_parts(to_parts("d")).alias("r"), to_parts("d").alias("p")).collect():
        assert r["r"] == r["d"] and r["p"]["month"] == r["d"].month - 1 and r["p"]["year"] == r["d"].year - 1900


number_text = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-(10**12), 10**12).map(str),
    st.builds(lambda a, b: f"{' ' * a}{b}{' ' * a}", st.integers(0, 2), st.sampled_from(["1.5", ".5", "5.", "1e3", "-2E-2"])),
    st.text(alphabet="0123456789.eE+- na/", max_size=8),
    st.none(),
)


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=300))
def test_text_to_double_matches_hand_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", to_double("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        want = parse_number(t)
        assert (got[i] is None and want is None) or math.isclose(got[i], want, rel_tol=1e-12), t


@SETTINGS
@given(st.integers(0, 40), st.integers(0, 70))
def test_replicate_multiplies(spark, rows, copies):
    df = spark.range(rows).withColumn("k", F.col("id") % 3)
    out = replicate(df, copies)
    assert out.count() == rows * copies
    if rows and copies:
        assert {r["count"] for r in out.groupBy("id").count().collect()} == {copies}


def test_hand_rule_agrees_with_calendar():
    assert clean_mdy("2/29/24", AS_OF) == dt.date(2024, 2, 29)
    assert clean_mdy("2/29/23", AS_OF) == dt.date(2023, 3, 1)
    assert calendar.isleap(2024)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=5)), st.integers(-5, 5)), max_size=30),
       st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.text(max_size=5))), max_size=30))
def test_unions_add_up(spark, left_rows, right_rows):
    from weft.operators.unions import union_all, union_by_name

    left = spark.createDataFrame(left_rows, "name string, n int")
    right = spark.createDataFrame(right_rows, "n int, name string")
    by_name = union_by_name([left, right]).collect()
    assert len(by_name) == len(left_rows) + len(right_rows)
    assert sorted(map(tuple, by_name), key=repr) == sorted(left_rows + [(b, a) for a, b in right_rows], key=repr)
    assert union_all([left, right.select("name", "n")]).count() == len(left_rows) + len(right_rows)
