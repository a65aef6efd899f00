"""Histories of republished venue records: what was known on a date, and what changed when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.dates import utc
from weft.sources.files import read_table

# Dates for which the registered report shows the feed.
REPORT_DATES = tuple(dt.date(2026, month, 1) for month in range(2, 8))
# Nested fields that don't describe a venue's content: its key, and a list.
NOT_COMPARED = ("id", "geolocation")


def _dated(nested: DataFrame) -> DataFrame:
    """Records with a facility id and a readable time, with both as columns."""
    rows = nested.withColumn("facility_id", F.col("fields.id")).withColumn("at", F.col("record_timestamp").try_cast("timestamp"))
    return rows.where("facility_id IS NOT NULL AND at IS NOT NULL")


def records_as_of(nested: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The record of each facility that was valid at 00:00 UTC on each of ``dates``.

    A record is valid from its time until the facility's next record. Of records with the same time, the one with the
    greatest ``recordid`` counts. Facilities first published later have no row for a date.
    """
    order = Window.partitionBy("facility_id").orderBy("at", "recordid")
    rows = _dated(nested).select(
        "facility_id", "recordid", "fields.premise_name", "fields.status", "at", F.lead("at").over(order).alias("next")
    )
    rows = rows.where("next IS NULL OR next > at").withColumns({"valid_from": utc("at"), "valid_to": utc("next")})
    moments = F.array(*[F.lit(date) for date in dates]).cast("array<date>")
    start = F.col("valid_from")

    def valid(date):
        moment = date.cast("timestamp_ntz")
        return (start <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to")))

    rows = rows.withColumn("as_of", F.explode(F.filter(moments, valid)))
    return rows.select("as_of", "facility_id", "recordid", "premise_name", "status", "valid_from", "valid_to")


def record_changes(nested: DataFrame) -> DataFrame:
    """One row for every field that differs between a facility's record and the one just before it.

    Records are ordered by time, then ``recordid``. Values are compared exactly, as text; null equals only null.
    """
    names = [name for name in nested.schema["fields"].dataType.names if name not in NOT_COMPARED]
    content = F.struct(*[F.col(f"fields.`{name}`").cast("string").alias(name) for name in names])
    order = Window.partitionBy("facility_id").orderBy("at", "recordid")
    rows = _dated(nested).select("facility_id", "recordid", "at", content.alias("new"))
    rows = rows.withColumn("old", F.lag("new").over(order)).where("old IS NOT NULL")
    cells = F.array(
        *[F.struct(F.lit(n).alias("field"), F.col(f"old.`{n}`").alias("old_value"), F.col(f"new.`{n}`").alias("new_value")) for n in names]
    )
    changed = F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    rows = rows.select("facility_id", "recordid", utc("at").alias("changed_at"), F.explode(changed).alias("cell"))
    return rows.select("facility_id", "recordid", "changed_at", "cell.*")


def venues_as_of(spark: SparkSession, tables: str, dates: tuple[dt.date, ...] = REPORT_DATES) -> DataFrame:
    """The nested venue feed as it stood at the start of each month."""
    return records_as_of(read_table(spark, tables, "venues_nested"), list(dates))


def venue_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every change of the nested venue feed, field by field."""
    return record_changes(read_table(spark, tables, "venues_nested"))


# SQL stating each job's result over the feed table registered as a view.

_DATED = """
SELECT fields.id AS facility_id, *, TRY_CAST(record_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS moment
FROM venues_nested WHERE facility_id IS NOT NULL AND moment IS NOT NULL
"""

VENUES_AS_OF_SQL = f"""
WITH r AS (SELECT * FROM ({_DATED}) QUALIFY row_number() OVER (PARTITION BY facility_id, moment ORDER BY recordid DESC) = 1),
     v AS (SELECT *, lead(moment) OVER (PARTITION BY facility_id ORDER BY moment) AS valid_to FROM r),
     d AS (SELECT CAST(unnest(generate_series(DATE '2026-02-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS as_of)
SELECT as_of, facility_id, recordid, fields.premise_name AS premise_name, fields.status AS status, moment AS valid_from, valid_to
FROM v JOIN d ON moment <= as_of AND (valid_to IS NULL OR valid_to > as_of)
"""

_COMPARED = (
    "premise_name premise_address1 premise_address2 premise_city premise_state premise_zip premise_phone hours_of_operation "
    "opening_date closing_date seats water sewage insp_freq risk smoking_allowed type_description rpt_area_desc status"
).split()

VENUE_CHANGES_SQL = f"WITH r AS ({_DATED}), c AS (" + " UNION ALL ".join(
    f"""
SELECT facility_id, recordid, moment, '{name}' AS field, CAST(fields.{name} AS VARCHAR) AS new_value,
       lag(CAST(fields.{name} AS VARCHAR)) OVER w AS old_value, row_number() OVER w AS n
FROM r WINDOW w AS (PARTITION BY facility_id ORDER BY moment, recordid)"""
    for name in _COMPARED
) + """) SELECT facility_id, recordid, moment AS changed_at, field, old_value, new_value
FROM c WHERE n > 1 AND old_value IS DISTINCT FROM new_value"""
