"""A register of food venues: one clean, current record of every facility of both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.columns import to_double
from weft.plans.sql import to_double as sql_double
from weft.session import scratch_path
from weft.sources.files import read_table

SPACES = r"[\s\p{Z}]+"
REGISTER_COLUMNS = "county facility_id record_id name address city zip tel opened closed latitude longitude".split()


def tidy(text: Column) -> Column:
    """Text without outer white space and with single spaces inside; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, SPACES, " ")), F.lit(""))


def zip_code(text: Column) -> Column:
    """The first five digits of ``ddddd`` or ``ddddd-dddd``; any other text is null."""
    return F.nullif(F.regexp_extract(text, r"^(\d{5})(?:-\d{4})?$", 1), F.lit(""))


def telephone(text: Column) -> Column:
    """The ten digits of a number, without a leading 1 if it has eleven; any other text is null."""
    return F.nullif(F.regexp_extract(F.regexp_replace(text, r"\D", ""), r"^1?(\d{10})$", 1), F.lit(""))


def any_date(text: Column) -> Column:
    """The date in ``yyyy-MM-dd``, whether a time follows or not, or in ``MM/dd/yyyy``; any other text is null."""
    iso = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})(?:[T ].*)?$", 1)
    slashed = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "MM/dd/yyyy"))
    return F.coalesce(F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd")), slashed)


def _place(latitude: Column, longitude: Column) -> Column:
    """Both coordinates, or null if either is missing, not a number or out of range, or if both are 0."""
    usable = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & ~((latitude == 0) & (longitude == 0))
    return F.when(usable, F.struct(latitude.alias("latitude"), longitude.alias("longitude")))


def _latest(rows: DataFrame) -> DataFrame:
    """The record of each facility that is the latest by ``at``, then by ``record_id``; one without a time is oldest."""
    content = F.struct(*[name for name in rows.columns if name not in ("county", "facility_id", "at", "reason")])
    latest = rows.groupBy("county", "facility_id").agg(F.max_by(content, F.struct("at", "record_id")).alias("latest"))
    return latest.select("county", "facility_id", "latest.*").select(*REGISTER_COLUMNS)


def clean_venues(flat: DataFrame, nested: DataFrame, counties: tuple[str, str] = ("North", "South")) -> DataFrame:
    """Every record of both feeds in one form, with ``at``, which orders the records of a facility.

    ``reason`` says why a record can't be registered; it is null for those that can.
    """
    opened = any_date(F.col("RESTAURANTOPENDATE"))
    first = flat.select(
        F.lit(counties[0]).alias("county"),
        F.col("HSISID").alias("facility_id"),
        F.col("OBJECTID").alias("record_id"),
        tidy(F.col("NAME")).alias("name"),
        tidy(F.col("ADDRESS1")).alias("address"),
        F.upper(tidy(F.col("CITY"))).alias("city"),
        zip_code(F.col("POSTALCODE")).alias("zip"),
        telephone(F.col("PHONENUMBER")).alias("tel"),
        opened.alias("opened"),
        F.lit(None).cast("date").alias("closed"),
        _place(to_double("Y"), to_double("X")).alias("place"),
        F.unix_date(opened).cast("long").alias("at"),
    )
    own = F.col("fields")
    second = nested.select(
        F.lit(counties[1]).alias("county"),
        own["id"].alias("facility_id"),
        F.col("recordid").alias("record_id"),
        tidy(own["premise_name"]).alias("name"),
        tidy(own["premise_address1"]).alias("address"),
        F.upper(tidy(own["premise_city"])).alias("city"),
        zip_code(own["premise_zip"]).alias("zip"),
        telephone(own["premise_phone"]).alias("tel"),
        any_date(own["opening_date"]).alias("opened"),
        any_date(own["closing_date"]).alias("closed"),
        _place(F.get(own["geolocation"], 0), F.get(own["geolocation"], 1)).alias("place"),
        F.unix_micros(F.col("record_timestamp").try_cast("timestamp")).alias("at"),
    )
    rows = first.unionByName(second).select("*", "place.latitude", "place.longitude").drop("place")
    return rows.withColumn("reason", F.when(F.col("facility_id").isNull(), "no facility id"))


def register_venues(flat: DataFrame, nested: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """The register, and the records set aside with a ``reason``; both are written below ``out_path``.

    The cleaned records are written once, split by whether they have a facility id, and the register is made from those.
    """
    spark = flat.sparkSession
    rows = clean_venues(flat, nested).withColumn("registered", F.col("reason").isNull())
    rows.write.partitionBy("registered").parquet(f"{out_path}/records")
    rows = spark.read.schema(rows.schema).parquet(f"{out_path}/records")
    _latest(rows.where("registered").drop("registered")).write.parquet(f"{out_path}/register")
    aside = rows.where("NOT registered").select(*REGISTER_COLUMNS, "reason")
    return spark.read.parquet(f"{out_path}/register"), aside


def venue_registry(spark: SparkSession, tables: str) -> DataFrame:
    """One current record of every facility of both venue feeds."""
    flat, nested = read_table(spark, tables, "venues_flat"), read_table(spark, tables, "venues_nested")
    return register_venues(flat, nested, scratch_path(spark, "venue-register"))[0]


# SQL stating the register over the feed tables registered as views.


def _tidy(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '[\\s\\p{{Z}}]+', ' ', 'g')), '')"


def _date(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?') THEN TRY_CAST(left({text}, 10) AS DATE) "
        f"WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(TRY_STRPTIME({text}, '%m/%d/%Y') AS DATE) END"
    )


def _feed(table: str, county: str, order: str, columns: dict[str, str], latitude: str, longitude: str) -> str:
    usable = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND NOT ({latitude} = 0 AND {longitude} = 0)"
    c = columns
    return f"""
SELECT '{county}' AS county, {c['id']} AS facility_id, {c['record']} AS record_id, {_tidy(c['name'])} AS name,
       {_tidy(c['address'])} AS address, upper({_tidy(c['city'])}) AS city,
       CASE WHEN regexp_full_match({c['zip']}, '[0-9]{{5}}(-[0-9]{{4}})?') THEN left({c['zip']}, 5) END AS zip,
       nullif(regexp_extract(regexp_replace({c['tel']}, '[^0-9]', '', 'g'), '^1?([0-9]{{10}})$', 1), '') AS tel,
       {_date(c['opened'])} AS opened, {_date(c['closed'])} AS closed,
       CASE WHEN {usable} THEN {latitude} END AS latitude, CASE WHEN {usable} THEN {longitude} END AS longitude
FROM {table} WHERE facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY {order} DESC NULLS LAST, record_id DESC) = 1"""


_FLAT = dict(
    id="HSISID", record="OBJECTID", name="NAME", address="ADDRESS1", city="CITY", zip="POSTALCODE", tel="PHONENUMBER",
    opened="RESTAURANTOPENDATE", closed="CAST(NULL AS VARCHAR)",
)
_NESTED = dict(
    id="fields.id", record="recordid", name="fields.premise_name", address="fields.premise_address1", city="fields.premise_city",
    zip="fields.premise_zip", tel="fields.premise_phone", opened="fields.opening_date", closed="fields.closing_date",
)
VENUE_REGISTRY_SQL = (
    _feed("venues_flat", "North", "opened", _FLAT, sql_double("Y"), sql_double("X"))
    + "\nUNION ALL"
    + _feed("venues_nested", "South", "TRY_CAST(record_timestamp AS TIMESTAMPTZ)", _NESTED, "fields.geolocation[1]", "fields.geolocation[2]")
)
