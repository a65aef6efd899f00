"""Every job over the test tables, compared with the SQL that states its result (run by DuckDB).

Jobs run over the whole tables of sf0.01 and of ``odd`` (nulls, repeated rows and keys).
"""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException

from tests.sqlcheck import compare, duck
from weft.plans import catalog, estimates, people, search, venues


def test_whole_catalogue_pipeline(spark, tables):
    normalized = catalog.catalog_normalize(spark.read.parquet(f"{tables}/books.parquet"))
    assert compare(normalized, duck(tables), catalog.CATALOG_NORMALIZED_SQL) == []


def test_interval_modes(spark, tables):
    rates = spark.read.parquet(f"{tables}/rate_estimates.parquet")
    con = duck(tables)
    assert compare(estimates.interval_midpoint(rates, "noop"), con, estimates.INTERVAL_MIDPOINT_NOOP_SQL) == []
    assert compare(estimates.interval_midpoint(rates, "Full"), con, estimates.INTERVAL_MIDPOINT_NOOP_SQL) == []
    assert compare(estimates.interval_midpoint(rates, "keep"), con, estimates.INTERVAL_MIDPOINT_KEEP_SQL) == []
    def plan(mode):
        text = estimates.interval_midpoint(rates, mode)._jdf.queryExecution().optimizedPlan().toString()
        return re.sub(r"#\d+", "", text)

    assert plan("full") == plan("noop")


def test_strict_bounds_fail(spark, tables):
    with pytest.raises(PySparkException):
        estimates.materialized_rows(spark, tables, on_error="raise")
    with pytest.raises(PySparkException):
        estimates.cast_bounds(spark, tables, on_error="raise").collect()


def test_partition_profile_covers_table(spark, tables):
    profile = venues.flat_partition_profile(spark, tables)
    assert profile.columns == ["partition", "rows"]
    assert profile.agg({"rows": "sum"}).first()[0] == spark.read.parquet(f"{tables}/venues_flat.parquet").count()


def test_delimited_export_reads_back(spark, tables):
    lines = people.exported_lines(spark, tables, max_records_per_file=100)
    authors = spark.read.parquet(f"{tables}/authors.parquet")
    headers = lines.where("value = 'lname,fname'").count()
    assert headers >= authors.count() / 100 and lines.count() == authors.count() + headers


def test_harmonized_files(spark, tables, scratch):
    from weft.sinks.files import write_delimited, write_json

    write_delimited(spark.read.parquet(f"{tables}/venues_flat.parquet"), f"{scratch}/flat", mode="overwrite")
    write_json(spark.read.parquet(f"{tables}/venues_nested.parquet"), f"{scratch}/nested")
    combined, counts = venues.harmonize_files(spark, f"{scratch}/flat", f"{scratch}/nested", f"{scratch}/out")
    assert counts["union"] == counts["flat"] + counts["nested"] == combined.count()
    assert compare(combined, duck(tables), venues.HARMONIZED_VENUES_SQL) == []


def test_command_line_jobs(spark, tables, scratch, capsys):
    from weft.__main__ import main
    from weft.sinks.files import write_delimited

    write_delimited(spark.read.parquet(f"{tables}/rate_estimates.parquet"), f"{scratch}/rates", mode="overwrite")
    main(["interval-midpoint", f"{scratch}/rates", "--mode", "Keep"])
    rows = spark.read.parquet(f"{tables}/rate_estimates.parquet").count()
    assert f"rows: {61 * rows}" in capsys.readouterr().out
    with pytest.raises(PySparkException):
        main(["interval-midpoint", f"{scratch}/rates", "--strict"])
    write_delimited(spark.read.parquet(f"{tables}/books.parquet"), f"{scratch}/books", mode="overwrite")
    main(["catalog", f"{scratch}/books", f"{scratch}/catalog", "--as-of", "2026-07-01"])
    assert compare(spark.read.parquet(f"{scratch}/catalog"), duck(tables), catalog.CATALOG_NORMALIZED_SQL) == []


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_harmonize_plan_has_no_shuffle_and_no_python(spark, tables):
    flat = spark.read.parquet(f"{tables}/venues_flat.parquet")
    nested = spark.read.parquet(f"{tables}/venues_nested.parquet")
    plan = _physical(venues.harmonize(flat, nested, ("North", "South")))
    assert "Exchange" not in plan and "Python" not in plan and "Union" in plan


def test_user_function_jobs_use_arrow_batches(spark, tables):
    plan = _physical(estimates.rate_in_interval_by_function(spark, tables))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan or "MapInArrow" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = _physical(venues.nested_venue_types(spark, tables))
    assert "ReadSchema: struct<recordid:string,fields:struct<type_description:string>>" in plan
    counts = _physical(venues.venue_row_counts(spark, tables))
    assert counts.count("ReadSchema: struct<>") == 2


def test_harmonize_small_feeds(spark):
    # Made-up venues: leading zeros, a missing state, a three-token type, a one-token type, a short array.
    flat = spark.createDataFrame(
        [("1", "0041", "Fig, Leaf", "1 Elm St", None, "Alder", "ZZ", "00101", "555-0101", "2015-04-01", "Restaurant", "7", "-10.5", "20.25", "M"),
         ("2", "0042", "Night Cart", "2 Oak St", "Unit 3", "Alder", None, "00102", None, "2018-09-12", "Food Stand", "8", None, None, "U")],
        ", ".join(f"{c} string" for c in venues.FLAT_COLUMNS),
    )
    nested_schema = (
        "recordid string, fields struct<id:string, premise_name:string, premise_address1:string, premise_address2:string, "
        "premise_city:string, premise_state:string, premise_zip:string, premise_phone:string, opening_date:string, "
        "closing_date:string, type_description:string, geolocation:array<double>>"
    )
    nested = spark.createDataFrame(
        [("r1", ("900", "Blue Pot", "9 Ash Rd", "Rear", "Birch", "ZZ", "00201", "555-0102", "2011-02-03", "2019-06-30", "1 - Restaurant", [-11.5, 21.75])),
         ("r2", ("901", "Van", None, None, None, "ZZ", None, None, None, None, "3 - Mobile - Seasonal", None)),
         ("r3", ("902", "Kiosk", None, None, None, "ZZ", None, None, None, None, "Other", [-12.0]))],
        nested_schema,
    )
    rows = {(r["id"], r["type"], r["geoX"], r["geoY"]) for r in venues.harmonize(flat, nested, ("North", "South")).collect()}
    assert rows == {
        ("ZZ_North_0041", "Restaurant", -10.5, 20.25),
        (None, "Food Stand", None, None),
        ("ZZ_South_900", "Restaurant", -11.5, 21.75),
        ("ZZ_South_901", "Mobile", None, None),
        ("ZZ_South_902", None, -12.0, None),
    }
    with pytest.raises(PySparkException):
        venues.harmonize(flat, nested, ("North", "South"), on_error="raise").collect()
