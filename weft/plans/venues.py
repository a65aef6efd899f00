"""Food-venue jobs: conform a flat CSV feed and a nested JSON feed to one schema and union them.

The flat feed has one text column per field; the nested feed keeps most fields in a ``fields`` struct,
the facility type as ``"N - Type"`` text and the location as an array. Both are mapped onto the 15-column
:data:`VENUE_SCHEMA` with one ``select`` each, tagged with their county and given a composite key, then
unioned by name. Nothing in the harmonization shuffles: it is two scans, two projections and a union.

The smaller jobs here are the single steps of that conformance, each run over a whole feed table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weft.functions.columns import element, join_columns, split_token, to_double
from weft.functions.dates import parse_date
from weft.operators.conform import (
    add_constant,
    add_null,
    conform,
    drop_columns,
    flatten_struct,
    rename_columns,
)
from weft.operators.functional import reduce_rows
from weft.operators.nearby import neighbours
from weft.operators.summary import partition_profile, row_counts, total
from weft.operators.unions import union_all, union_by_name
from weft.plans.sql import to_double as sql_double
from weft.sinks.files import write_table
from weft.sources.files import read_csv, read_json, read_table

VENUE_SCHEMA = (
    "datasetId string, name string, address1 string, address2 string, city string, state string, zip string, "
    "tel string, dateStart string, dateEnd string, type string, geoX double, geoY double, county string, id string"
)

# Flat feed columns, all text as read from the CSV header.
FLAT_COLUMNS = [
    "OBJECTID", "HSISID", "NAME", "ADDRESS1", "ADDRESS2", "CITY", "STATE", "POSTALCODE", "PHONENUMBER",
    "RESTAURANTOPENDATE", "FACILITYTYPE", "PERMITID", "X", "Y", "GEOCODESTATUS",
]

# Flat feed column -> conformed column.
FLAT_RENAMES = {
    "HSISID": "datasetId", "NAME": "name", "ADDRESS1": "address1", "ADDRESS2": "address2", "CITY": "city",
    "STATE": "state", "POSTALCODE": "zip", "PHONENUMBER": "tel", "RESTAURANTOPENDATE": "dateStart",
    "FACILITYTYPE": "type", "X": "geoX", "Y": "geoY",
}

# Only the nested fields the conformance reads; passing this to the JSON reader prunes the rest.
NESTED_READ_SCHEMA = (
    "recordid string, fields struct<id:string, premise_name:string, premise_address1:string, "
    "premise_address2:string, premise_city:string, premise_state:string, premise_zip:string, "
    "premise_phone:string, opening_date:string, closing_date:string, type_description:string, "
    "geolocation:array<double>>"
)

TYPE_SEPARATOR = " - "


def _with_key(df: DataFrame) -> DataFrame:
    return df.withColumn("id", join_columns(["state", "county", "datasetId"], "_"))


def conform_flat(flat: DataFrame, county: str, on_error: str = "null") -> DataFrame:
    """The flat feed on :data:`VENUE_SCHEMA`: renamed text columns, no end date, coordinates as doubles."""
    mapping = {target: source for source, target in FLAT_RENAMES.items()}
    mapping.update({"dateEnd": None, "county": F.lit(county), "id": F.lit(None)})
    return _with_key(conform(flat, VENUE_SCHEMA, mapping, on_error))


def conform_nested(nested: DataFrame, county: str, on_error: str = "null") -> DataFrame:
    """The nested feed on :data:`VENUE_SCHEMA`.

    The type is the second token of ``type_description`` split on ``" - "``; the coordinates are the
    first two elements of ``geolocation``. A missing token or element is null (or an error, with
    ``on_error="raise"``).
    """
    f = "fields."
    mapping = {
        "datasetId": f + "id", "name": f + "premise_name", "address1": f + "premise_address1",
        "address2": f + "premise_address2", "city": f + "premise_city", "state": f + "premise_state",
        "zip": f + "premise_zip", "tel": f + "premise_phone", "dateStart": f + "opening_date",
        "dateEnd": f + "closing_date",
        "type": split_token(F.col(f + "type_description"), TYPE_SEPARATOR, 1),
        "geoX": element(F.col(f + "geolocation"), 0, on_error),
        "geoY": element(F.col(f + "geolocation"), 1, on_error),
        "county": F.lit(county), "id": F.lit(None),
    }
    return _with_key(conform(nested, VENUE_SCHEMA, mapping, on_error))


def harmonize(flat: DataFrame, nested: DataFrame, counties: tuple[str, str], on_error: str = "null") -> DataFrame:
    """Both feeds conformed, tagged and unioned by name; every input row is kept."""
    return union_by_name([conform_flat(flat, counties[0], on_error), conform_nested(nested, counties[1], on_error)])


def harmonize_files(
    spark: SparkSession,
    flat_csv: str,
    nested_json: str,
    out_path: str,
    counties: tuple[str, str] = ("North", "South"),
    on_error: str = "null",
) -> tuple[DataFrame, dict[str, int]]:
    """Read both feeds, write the combined table to ``out_path`` and return it with row counts.

    The counts per source and after the union are observed while the table is written, so they cost
    no extra scan. Returns the written table (read back, so later actions start from the files) and
    ``{"flat": n, "nested": m, "union": n + m}``.
    """
    flat = read_csv(spark, flat_csv)
    nested = read_json(spark, nested_json, NESTED_READ_SCHEMA)
    obs_flat, obs_nested = Observation("flat"), Observation("nested")
    flat = flat.observe(obs_flat, F.count(F.lit(1)).alias("rows"))
    nested = nested.observe(obs_nested, F.count(F.lit(1)).alias("rows"))
    write_table(harmonize(flat, nested, counties, on_error), out_path)
    n_flat, n_nested = int(obs_flat.get["rows"]), int(obs_nested.get["rows"])
    counts = {"flat": n_flat, "nested": n_nested, "union": n_flat + n_nested}
    return spark.read.parquet(out_path), counts


# Jobs over the feed tables, one per conformance step.


def tag_flat_venues(spark: SparkSession, tables: str) -> DataFrame:
    """The flat feed with every row tagged ``county = North``."""
    return add_constant(read_table(spark, tables, "venues_flat"), "county", "North")


def add_end_date(spark: SparkSession, tables: str) -> DataFrame:
    """The flat feed with the ``dateEnd`` column it lacks, typed string and null."""
    return add_null(read_table(spark, tables, "venues_flat"), "dateEnd", "string")


def rename_flat_venues(spark: SparkSession, tables: str) -> DataFrame:
    """The flat feed with its columns renamed to the conformed names, in place."""
    return rename_columns(read_table(spark, tables, "venues_flat"), FLAT_RENAMES)


def drop_flat_bookkeeping(spark: SparkSession, tables: str) -> DataFrame:
    """The flat feed without its row id, permit id and geocoding status."""
    return drop_columns(read_table(spark, tables, "venues_flat"), ["OBJECTID", "PERMITID", "GEOCODESTATUS"])


def flatten_nested_venues(spark: SparkSession, tables: str) -> DataFrame:
    """The nested feed with every member of ``fields`` lifted to a top-level column."""
    return flatten_struct(read_table(spark, tables, "venues_nested"), "fields", keep=["recordid"])


def nested_venue_types(spark: SparkSession, tables: str) -> DataFrame:
    """The facility type: the token after ``" - "`` in ``type_description``."""
    df = read_table(spark, tables, "venues_nested")
    td = F.col("fields.type_description")
    return df.select("recordid", td.alias("type_description"), split_token(td, TYPE_SEPARATOR, 1).alias("type"))


def nested_venue_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """The first two elements of ``geolocation`` as ``geoX`` and ``geoY``."""
    df = read_table(spark, tables, "venues_nested")
    geo = F.col("fields.geolocation")
    return df.select("recordid", element(geo, 0).alias("geoX"), element(geo, 1).alias("geoY"))


def flat_open_dates(spark: SparkSession, tables: str, on_error: str = "null") -> DataFrame:
    """The flat feed's opening date parsed with the pattern ``yyyy-M-d``."""
    df = read_table(spark, tables, "venues_flat")
    return df.select(
        "OBJECTID", "RESTAURANTOPENDATE", parse_date("RESTAURANTOPENDATE", "yyyy-M-d", on_error).alias("open_date")
    )


def venue_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in each feed and in their union."""
    return row_counts({"flat": read_table(spark, tables, "venues_flat"), "nested": read_table(spark, tables, "venues_nested")})


def flat_partition_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in each non-empty partition of the flat feed as it is scanned."""
    return partition_profile(read_table(spark, tables, "venues_flat"))


def total_seats(spark: SparkSession, tables: str) -> DataFrame:
    """Total seats over the nested feed, and its row count."""
    return total(read_table(spark, tables, "venues_nested"), F.col("fields.seats"))


def total_risk(spark: SparkSession, tables: str) -> DataFrame:
    """The nested feed's risk scores folded with integer addition, one partial per partition.

    ``np.add`` is a NumPy ufunc, so each Arrow batch is folded in one vectorized call.
    """
    df = read_table(spark, tables, "venues_nested").select(F.col("fields.risk").alias("risk"))
    return reduce_rows(df, "risk", np.add)


def cities_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """City and state of both feeds, unioned by column name."""
    flat = read_table(spark, tables, "venues_flat").select(F.col("CITY").alias("city"), F.col("STATE").alias("state"))
    nested = read_table(spark, tables, "venues_nested").select(
        F.col("fields.premise_state").alias("state"), F.col("fields.premise_city").alias("city")
    )
    return union_by_name([flat, nested])


def names_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """Name and city of the flat feed stacked over city and name of the nested feed, by position."""
    flat = read_table(spark, tables, "venues_flat").select("NAME", "CITY")
    nested = read_table(spark, tables, "venues_nested").select("fields.premise_city", "fields.premise_name")
    return union_all([flat, nested])


def profile_columns(venues: DataFrame, counties: tuple[str, str]) -> DataFrame:
    """What each source fills: ``county``, ``column_name``, ``rows``, ``filled`` and ``distinct_values``.

    One row for each of ``counties`` and each other column of ``venues``, with zeros for a source without rows. Empty
    text counts as filled. Equal values are counted together before they are shuffled, so a common one costs no more
    than a rare one.
    """
    columns = [c for c in venues.columns if c != "county"]
    # Adding zero makes the two floating-point zeros one value.
    numbers = {f.name for f in venues.schema.fields if f.dataType.typeName() == "double"}
    cells = [
        F.struct(F.lit(c).alias("column_name"), (F.col(c) + 0.0 if c in numbers else F.col(c)).cast("string").alias("value"))
        for c in columns
    ]
    values = venues.select("county", F.explode(F.array(*cells)).alias("cell")).groupBy("county", "cell.column_name", "cell.value")
    found = values.agg(F.count(F.lit(1)).alias("n")).groupBy("county", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values")
    )
    one = venues.sparkSession.range(1)
    every = one.select(F.explode(F.array(*map(F.lit, counties))).alias("county"))
    every = every.select("county", F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "filled", "distinct_values")]
    return every.join(found, ["county", "column_name"], "left").select("county", "column_name", *counts)


def latest_records(nested: DataFrame) -> DataFrame:
    """The nested feed with only the latest record of each facility; records without a facility id all stay.

    The latest has the greatest ``record_timestamp`` as a point in time, then the greatest ``recordid``. A record
    without a readable time is older than any other.
    """
    facility = F.struct(F.col("fields.id").alias("id"), F.when(F.col("fields.id").isNull(), F.col("recordid")).alias("record"))
    order = F.struct(F.col("record_timestamp").try_cast("timestamp"), F.col("recordid"))
    return nested.groupBy(facility.alias("facility")).agg(F.max_by(F.struct(*nested.columns), order).alias("latest")).select("latest.*")


def venue_source_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Both feeds, harmonized, profiled per source and column."""
    counties = ("North", "South")
    flat, nested = read_table(spark, tables, "venues_flat"), read_table(spark, tables, "venues_nested")
    return profile_columns(harmonize(flat, nested, counties), counties)


def latest_nested_venues(spark: SparkSession, tables: str) -> DataFrame:
    """One current record per facility of the nested feed."""
    return latest_records(read_table(spark, tables, "venues_nested"))


def located(flat: DataFrame) -> DataFrame:
    """Flat-feed venues with a usable location, as ``id``, ``latitude`` and ``longitude``.

    A location is unusable if a coordinate is missing, not a number or out of range, or if both are 0.
    """
    rows = flat.select(F.col("OBJECTID").alias("id"), to_double("Y").alias("latitude"), to_double("X").alias("longitude"))
    return rows.where("abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)")


def venue_neighbours(spark: SparkSession, tables: str, metres: float = 250.0) -> DataFrame:
    """For each venue of the flat feed, all others within ``metres``."""
    return neighbours(located(read_table(spark, tables, "venues_flat")), metres).withColumnRenamed("id", "OBJECTID")


# SQL stating each job's result over the feed tables registered as views.

_FLAT_SELECT = ", ".join(FLAT_COLUMNS)

TAGGED_FLAT_VENUES_SQL = f"SELECT {_FLAT_SELECT}, 'North' AS county FROM venues_flat"

FLAT_VENUES_WITH_END_DATE_SQL = f"SELECT {_FLAT_SELECT}, CAST(NULL AS VARCHAR) AS dateEnd FROM venues_flat"

RENAMED_FLAT_VENUES_SQL = "SELECT " + ", ".join(f"{c} AS {FLAT_RENAMES.get(c, c)}" for c in FLAT_COLUMNS) + " FROM venues_flat"

FLAT_VENUES_WITHOUT_BOOKKEEPING_SQL = (
    "SELECT " + ", ".join(c for c in FLAT_COLUMNS if c not in ("OBJECTID", "PERMITID", "GEOCODESTATUS")) + " FROM venues_flat"
)

FLATTENED_NESTED_VENUES_SQL = "SELECT recordid, fields.* FROM venues_nested"

NESTED_VENUE_TYPES_SQL = (
    "SELECT recordid, fields.type_description AS type_description, "
    "string_split(fields.type_description, ' - ')[2] AS type FROM venues_nested"
)

NESTED_VENUE_COORDINATES_SQL = (
    "SELECT recordid, fields.geolocation[1] AS geoX, fields.geolocation[2] AS geoY FROM venues_nested"
)

FLAT_OPEN_DATES_SQL = (
    "SELECT OBJECTID, RESTAURANTOPENDATE, CASE WHEN regexp_full_match(RESTAURANTOPENDATE, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN TRY_CAST(TRY_STRPTIME(RESTAURANTOPENDATE, '%Y-%m-%d') AS DATE) END AS open_date FROM venues_flat"
)

VENUE_ROW_COUNTS_SQL = (
    "SELECT 'flat' AS source, (SELECT count(*) FROM venues_flat) AS rows UNION ALL "
    "SELECT 'nested', (SELECT count(*) FROM venues_nested) UNION ALL "
    "SELECT 'union', (SELECT count(*) FROM venues_flat) + (SELECT count(*) FROM venues_nested)"
)

TOTAL_SEATS_SQL = "SELECT CAST(sum(fields.seats) AS BIGINT) AS total, count(*) AS rows FROM venues_nested"

TOTAL_RISK_SQL = "SELECT CAST(sum(fields.risk) AS BIGINT) AS result FROM venues_nested"

CITIES_BY_NAME_SQL = (
    "SELECT CITY AS city, STATE AS state FROM venues_flat UNION ALL "
    "SELECT fields.premise_city, fields.premise_state FROM venues_nested"
)

NAMES_BY_POSITION_SQL = (
    "SELECT NAME, CITY FROM venues_flat UNION ALL SELECT fields.premise_city, fields.premise_name FROM venues_nested"
)

HARMONIZED_VENUES_SQL = f"""
SELECT HSISID AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2, CITY AS city,
       STATE AS state, POSTALCODE AS zip, PHONENUMBER AS tel, RESTAURANTOPENDATE AS dateStart,
       CAST(NULL AS VARCHAR) AS dateEnd, FACILITYTYPE AS type, {sql_double('X')} AS geoX, {sql_double('Y')} AS geoY,
       'North' AS county, STATE || '_North_' || HSISID AS id
FROM venues_flat
UNION ALL
SELECT fields.id, fields.premise_name, fields.premise_address1, fields.premise_address2, fields.premise_city,
       fields.premise_state, fields.premise_zip, fields.premise_phone, fields.opening_date, fields.closing_date,
       string_split(fields.type_description, ' - ')[2], fields.geolocation[1], fields.geolocation[2],
       'South', fields.premise_state || '_South_' || fields.id
FROM venues_nested
"""

VENUE_SOURCE_PROFILE_SQL = f"WITH venues AS ({HARMONIZED_VENUES_SQL})" + " UNION ALL ".join(
    f"""
SELECT tag AS county, '{column}' AS column_name, count(county) AS rows, count({column}) AS filled,
       count(DISTINCT {column}) AS distinct_values
FROM (VALUES ('North'), ('South')) t(tag) LEFT JOIN venues ON county = tag GROUP BY tag"""
    for column in (field.split()[0] for field in VENUE_SCHEMA.split(", "))
    if column != "county"
)

LATEST_NESTED_VENUES_SQL = """
SELECT * FROM venues_nested
QUALIFY fields.id IS NULL OR row_number() OVER (
    PARTITION BY fields.id ORDER BY TRY_CAST(record_timestamp AS TIMESTAMPTZ) DESC NULLS LAST, recordid DESC) = 1
"""

VENUE_NEIGHBOURS_SQL = f"""
WITH v AS (SELECT OBJECTID, {sql_double('Y')} AS lat, {sql_double('X')} AS lon FROM venues_flat
           WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)),
     p AS (SELECT a.OBJECTID, b.OBJECTID AS neighbour, pow(sin(radians(b.lat - a.lat) / 2), 2)
                  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h
           FROM v a JOIN v b ON a.OBJECTID <> b.OBJECTID AND abs(a.lat - b.lat) < 0.01)
SELECT OBJECTID, neighbour, 2 * 6371000 * asin(sqrt(least(h, 1))) AS metres FROM p WHERE metres <= 250
"""
