"""Column functions on small invented rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from weft.functions.columns import element, flag, join_columns, split_token, to_double, uniform, uniform_int
from weft.functions.dates import format_date, from_parts, normalize_mdy, parse_date, to_parts

AS_OF = dt.date(2026, 1, 1)

# Month/day/year text and the date it must clean to (None for text that is not a date).
DATE_CASES = [
    ("3/14/19", dt.date(2019, 3, 14)),
    ("8/2/88", dt.date(1988, 8, 2)),
    ("1/9/00", dt.date(2000, 1, 9)),
    ("10/5/07", dt.date(2007, 10, 5)),
    ("12/31/45", dt.date(2045, 12, 31)),
    ("1/1/46", dt.date(1946, 1, 1)),
    ("2/11/1995", dt.date(1995, 2, 11)),
    ("4/20/1701", dt.date(1701, 4, 20)),
    ("6/3/7", dt.date(7, 6, 3)),
    ("2/30/21", dt.date(2021, 3, 2)),
    ("13/1/20", dt.date(2021, 1, 1)),
    ("5/6/21 tbc", dt.date(2021, 5, 6)),
    ("soon", None),
    ("2019-03-14", None),
    ("n/a", None),
    ("99999999/1/2020", None),
    ("1/99999999/2020", None),
    ("0/1/1", None),
    ("12/31/9999", dt.date(9999, 12, 31)),
    ("13/1/9999", None),
    (None, None),
]


def test_normalize_mdy_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = dict(df.select("t", normalize_mdy("t", AS_OF).alias("d")).collect())
    for text, want in DATE_CASES:
        assert got[text] == want, text


def test_parts_round_trip_and_values(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string").select(normalize_mdy("t", AS_OF).alias("d"))
    rows = df.select("d", to_parts("d").alias("p"), from_parts(to_parts("d")).alias("r")).collect()
    for r in rows:
        assert r["r"] == r["d"]
        if r["d"] is None:
            assert r["p"] is None
        else:
            assert (r["p"]["year"], r["p"]["month"], r["p"]["date"]) == (r["d"].year - 1900, r["d"].month - 1, r["d"].day)


def test_format_date_pads_years(spark):
    df = spark.createDataFrame([(dt.date(2019, 3, 14),), (dt.date(7, 6, 3),), (None,)], "d date")
    assert [r[0] for r in df.select(format_date("d", "dd/MM/yyyy")).collect()] == ["14/03/2019", "03/06/0007", None]


def test_parse_date_tolerant_and_strict(spark):
    df = spark.createDataFrame([("2015-2-5",), ("2016-09-19T00:00:00Z",), ("09/16/2005",), ("2015-02-30",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_date("t", "yyyy-M-d")).collect()]
    assert got == [dt.date(2015, 2, 5), None, None, None, None]
    with pytest.raises(PySparkException):
        df.select(parse_date("t", "yyyy-M-d", "raise")).collect()


def test_to_double(spark):
    values = [" 28.3", "n/a", "", None, "1e3", "NaN", "12", "-3.5 ", "1d", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(to_double("t")).collect()]
    assert got == [28.3, None, None, None, 1000.0, None, 12.0, -3.5, None, 0.5]
    with pytest.raises(PySparkException):
        df.select(to_double("t", "raise")).collect()
    ok = spark.createDataFrame([(" 1",), (None,)], "t string")
    assert [r[0] for r in ok.select(to_double("t", "raise")).collect()] == [1.0, None]


def test_join_split_element_flag(spark):
    # Made-up names, facility types and coordinates.
    df = spark.createDataFrame(
        [("Núñez", "Inés María", "1 - Restaurant", [1.0, 2.0]), ("Solo", None, "3 - Mobile - Seasonal", [1.0]),
         (None, "x", "Other", None), ("a", "b", None, [1.0, 2.0, 3.0])],
        "l string, f string, t string, g array<double>",
    )
    rows = df.select(
        join_columns(["l", "f"], ", ").alias("n"), split_token("t", " - ", 1).alias("k"),
        element("g", 0).alias("x"), element("g", 1).alias("y"), flag(F.col("g")[0] > 0).alias("p"),
    ).collect()
    assert [r["n"] for r in rows] == ["Núñez, Inés María", None, None, "a, b"]
    assert [r["k"] for r in rows] == ["Restaurant", "Mobile", None, None]
    assert [(r["x"], r["y"]) for r in rows] == [(1.0, 2.0), (1.0, None), (None, None), (1.0, 2.0)]
    assert [r["p"] for r in rows] == [1, 1, 0, 1]


def test_split_token_separator_is_literal(spark):
    df = spark.createDataFrame([("a.b.c",)], "t string")
    assert df.select(split_token("t", ".", 1)).first()[0] == "b"


def test_uniform_ignores_partitioning(spark):
    one = spark.range(0, 5000, 1, 1).select("id", uniform("id", 7, "x").alias("u"), uniform_int("id", 7, "y", 10).alias("k"))
    many = spark.range(0, 5000, 1, 13).select("id", uniform("id", 7, "x").alias("u"), uniform_int("id", 7, "y", 10).alias("k"))
    assert sorted(one.collect()) == sorted(many.collect())
    stats = one.agg(F.min("u"), F.max("u"), F.min("k"), F.max("k")).first()
    assert 0 <= stats[0] and stats[1] < 1 and stats[2] == 0 and stats[3] == 9


def test_dates_have_the_digits_of_their_pattern(spark):
    texts = ["2015-4-1", "2015-04-01", "2015-004-001", "+12015-1-1", "12015-1-1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t", "yyyy-M-d").alias("d"))
    assert [str(r.d) for r in df.collect()] == ["2015-04-01", "2015-04-01", "None", "None", "None"]
