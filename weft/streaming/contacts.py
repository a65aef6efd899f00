"""Contact lines: parse ``fname,mname,lname,age,ssn`` into typed contacts and quarantine the rest.

Parsing is one projection over the line stream. Every line is written once, to a Parquet file sink split
by outcome: ``outcome=good`` holds the typed contacts, ``outcome=quarantined`` the lines that break the
layout, with the reason. One read and one write per micro-batch; the sink's commit log makes the output
exactly-once across restarts, and readers of one outcome read only its folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions.columns import computed_once
from weft.streaming.lines import append_to_files, drain, read_line_stream

CONTACT_FIELDS = ["fname", "mname", "lname", "age", "ssn"]
MIN_AGE, MAX_AGE = 1, 114
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"


def _parts(value: Column) -> Column:
    return F.split(value, ",", -1)


def _broken_rule(parts: Column) -> Column:
    age_text = F.get(parts, 3)
    age = F.when(age_text.rlike("^[0-9]+$"), age_text.try_cast("bigint"))
    return (
        F.when(F.size(parts) != 5, "fields")
        .when(~F.coalesce(age.between(MIN_AGE, MAX_AGE), F.lit(False)), "age")
        .when(~F.get(parts, 4).rlike(SSN_PATTERN), "ssn")
    )


def broken_rule(value: Column) -> Column:
    """The first rule that a line breaks, ``fields``, ``age`` or ``ssn``; null for a good line."""
    return computed_once(_parts(value), _broken_rule)


def _rejection(value: Column, parts: Column, rule: Column) -> Column:
    """Why a line is not a contact, or null for a good line."""
    return (
        F.when(rule.isNull(), F.lit(None))
        .when(F.trim(value) == "", F.lit("blank line"))
        .when(rule == "fields", F.concat(F.lit("expected 5 fields, got "), F.size(parts).cast("string")))
        .when(rule == "age", F.lit("age is not a whole number from 1 to 114"))
        .otherwise(F.lit("ssn is not ddd-dd-dddd"))
    )


def parse_contacts(lines: DataFrame) -> DataFrame:
    """Lines ``(file_name, line_no, value)`` with the parsed fields and ``reason`` (null when good).

    Fields and rule are columns of their own on the way, so each line is split once and checked in compiled code. The fields
    come out of an ``explode``: a filter on the result stays behind it, and would else split the line again for every rule.
    """
    split = lines.select("file_name", "line_no", "value", F.explode(F.array(_parts(F.col("value")))).alias("parts"))
    parts = F.col("parts")
    return split.withColumn("rule", _broken_rule(parts)).select(
        "file_name",
        "line_no",
        "value",
        F.get(parts, 0).alias("fname"),
        F.get(parts, 1).alias("mname"),
        F.get(parts, 2).alias("lname"),
        F.get(parts, 3).try_cast("int").alias("age"),
        F.get(parts, 4).alias("ssn"),
        _rejection(F.col("value"), parts, F.col("rule")).alias("reason"),
    )


GOOD, QUARANTINED = "good", "quarantined"
# A task keeps a file open for each outcome, so lines need not be sorted by outcome before they are written.
_OUTCOMES_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def with_outcome(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit(GOOD)).otherwise(F.lit(QUARANTINED)))


def good_contacts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *CONTACT_FIELDS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def parse_contact_stream(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    packed: bool = False,
) -> StreamingQuery:
    """Start parsing the contact files that appear in ``folder`` (in packs if ``packed``) into ``out_path``, split by outcome."""
    lines = read_line_stream(spark, folder, settings=_OUTCOMES_CONF, packed=packed)
    parsed = with_outcome(parse_contacts(lines))
    return append_to_files(parsed, out_path, checkpoint, trigger, partition_by=["outcome"])


def parse_contacts_once(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str, timeout: float | None = None, packed: bool = False
) -> None:
    """Parse whatever contact files are new since the checkpoint, then stop; fail after ``timeout`` seconds, if given."""
    drain(parse_contact_stream(spark, folder, out_path, checkpoint, {"availableNow": True}, packed), timeout)


def read_good_contacts(spark: SparkSession, out_path: str) -> DataFrame:
    """The typed contacts parsed so far."""
    return good_contacts(spark.read.parquet(out_path).where(F.col("outcome") == GOOD))


def read_quarantined(spark: SparkSession, out_path: str) -> DataFrame:
    """The lines set aside so far, with the reason."""
    return quarantined(spark.read.parquet(out_path).where(F.col("outcome") == QUARANTINED))


def file_millis(file_name: Column) -> Column:
    """The epoch milliseconds in ``contact_<millis>.txt``; null for any other name.

    Numbers of more than 14 digits, beyond the year 5000, count as no time.
    """
    return F.regexp_extract(file_name, r"^contact_0*([0-9]{1,14})\.txt$", 1).try_cast("bigint")


def file_hour(file_name: Column) -> Column:
    """The UTC hour of a file's :func:`file_millis`."""
    hours = F.floor(file_millis(file_name) / 3_600_000).cast("int")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=hours)


def hourly_totals(lines: DataFrame) -> DataFrame:
    """``hour``, ``files``, ``lines``, ``contacts`` and ``rejected`` of ``(file_name, line_no, value)``.

    A file belongs to the hour in its name. It counts by its first line, so each file must be read once.
    """
    contacts = F.count_if(broken_rule(F.col("value")).isNull())
    return lines.groupBy(file_hour(F.col("file_name")).alias("hour")).agg(
        F.count_if(F.col("line_no") == 1).alias("files"),
        F.count(F.lit(1)).alias("lines"),
        contacts.alias("contacts"),
        (F.count(F.lit(1)) - contacts).alias("rejected"),
    )


def total_by_hour(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str, trigger: dict | None = None, packed: bool = False
) -> StreamingQuery:
    """Start keeping hourly totals of the contact files that appear in ``folder``, in packs if ``packed``.

    Every micro-batch writes what it adds to each hour to a folder of its own below ``out_path``, so a file counts however
    late it comes. A batch repeated after a restart replaces its folder, so nothing is counted twice. Read the totals with
    :func:`read_hourly_totals`.
    """

    def write(lines: DataFrame, batch: int) -> None:
        hourly_totals(lines).coalesce(1).write.mode("overwrite").parquet(f"{out_path}/batch={batch}")

    totals = read_line_stream(spark, folder, packed=packed).writeStream.foreachBatch(write)
    totals = totals.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "0 seconds"}))
    return totals.start()


def read_hourly_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The totals of every hour so far."""
    counts = [F.sum(c).alias(c) for c in ("files", "lines", "contacts", "rejected")]
    return spark.read.parquet(out_path).groupBy("hour").agg(*counts)
