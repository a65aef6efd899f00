"""Reports on the contact feed: files out of order, and ages and names of the contacts it brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.session import scratch_path
from weft.sinks.files import write_and_reload
from weft.sources.dictionaries import dictionary_entries
from weft.sources.files import read_table
from weft.streaming.contacts import MAX_AGE, MIN_AGE, good_contacts, parse_contacts
from weft.synth.records import FIRST_NAME_LISTS


def late_files(lines: DataFrame) -> DataFrame:
    """Files that arrived after a file with a greater name: ``file_name``, ``arrived_at``, ``late_us``.

    A file arrives with the first of its lines; later deliveries change nothing. ``late_us`` counts the microseconds
    since the earliest arrival among all files with greater names.

    Files are dealt out by ranges of names. Each range looks back over its own files and learns the earliest arrival
    beyond it from a table with one row per range, so no task sees the whole feed.
    """
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    files = files.repartitionByRange("file_name").withColumn("part", F.spark_partition_id())
    files = write_and_reload(lines.sparkSession, files, scratch_path(lines.sparkSession, "feed-arrivals"))
    beyond = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.min("arrived_at").alias("earliest"))
    parts = parts.select("part", F.min("earliest").over(beyond).alias("beyond"))
    greater = Window.partitionBy("part").orderBy(F.desc("file_name")).rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("within", F.min("arrived_at").over(greater)).join(F.broadcast(parts), "part")
    files = files.withColumn("earlier", F.least("within", "beyond")).where("arrived_at > earlier")
    seconds = (F.col("arrived_at") - F.col("earlier")).cast("interval second").cast("decimal(18, 6)")
    return files.select("file_name", "arrived_at", (seconds * 1_000_000).cast("bigint").alias("late_us"))


def age_histogram(contacts: DataFrame, name_lists: DataFrame) -> DataFrame:
    """Contacts per age and first-name list: ``age``, ``name_list``, ``contacts``, ``share``.

    ``name_list`` is the list that holds the contact's first name exactly as written, ``both`` or ``neither``. Every
    age and list has a row. ``share`` is null if there are no contacts. Contacts are counted by age and name before
    they meet the lists.
    """
    female, male = FIRST_NAME_LISTS
    names = dictionary_entries(name_lists.where(F.col("list_name").isin(female, male)))
    names = names.groupBy(F.col("value").alias("fname")).agg(
        F.when(F.count_distinct("list_name") == 2, "both").otherwise(F.min("list_name")).alias("name_list")
    )
    counts = contacts.groupBy("age", "fname").agg(F.count(F.lit(1)).alias("n")).join(names, "fname", "left")
    counts = counts.groupBy("age", F.coalesce("name_list", F.lit("neither")).alias("name_list")).agg(F.sum("n").alias("n"))
    lists = F.explode(F.array(*map(F.lit, (female, male, "both", "neither"))))
    cells = contacts.sparkSession.range(MIN_AGE, MAX_AGE + 1).select(F.col("id").cast("int").alias("age"), lists.alias("name_list"))
    filled = cells.join(counts, ["age", "name_list"], "left").select(
        "age", "name_list", F.coalesce("n", F.lit(0)).cast("bigint").alias("contacts")
    )
    # The window spans the cells of the histogram, whose number is fixed.
    return filled.withColumn("share", F.try_divide("contacts", F.sum("contacts").over(Window.partitionBy())))


# Jobs over the feed's table of delivered lines.


def feed_late_files(spark: SparkSession, tables: str) -> DataFrame:
    """Late files of the whole contact feed."""
    return late_files(read_table(spark, tables, "contact_lines"))


def feed_age_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Ages and first-name lists of all contacts in the feed, each delivered line counted once."""
    lines = read_table(spark, tables, "contact_lines").groupBy("file_name", "line_no")
    lines = lines.agg(F.min_by("value", "arrived_at").alias("value"))
    return age_histogram(good_contacts(parse_contacts(lines)), read_table(spark, tables, "name_lists"))


# SQL stating each job's result over the tables registered as views.

LATE_FILES_SQL = """
WITH files AS (SELECT file_name, min(arrived_at) AS arrived_at FROM contact_lines GROUP BY file_name),
     compared AS (SELECT *, min(arrived_at) OVER (
         ORDER BY file_name DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM files)
SELECT file_name, arrived_at, date_diff('microsecond', earlier, arrived_at) AS late_us
FROM compared WHERE arrived_at > earlier
"""

AGE_HISTOGRAM_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, string_split(value, ',') AS part FROM contact_lines),
     contacts AS (SELECT part[1] AS fname, CAST(part[4] AS INTEGER) AS age FROM lines
                  WHERE len(part) = 5 AND regexp_full_match(part[4], '[0-9]+')
                    AND TRY_CAST(part[4] AS BIGINT) BETWEEN 1 AND 114
                    AND regexp_full_match(part[5], '[0-9]{3}-[0-9]{2}-[0-9]{4}')),
     entries AS (SELECT * FROM name_lists WHERE NOT starts_with(value, '#')),
     placed AS (SELECT age, fname IN (SELECT value FROM entries WHERE list_name = 'female_first') AS female,
                       fname IN (SELECT value FROM entries WHERE list_name = 'male_first') AS male FROM contacts),
     named AS (SELECT age, CASE WHEN female AND male THEN 'both' WHEN female THEN 'female_first'
                                WHEN male THEN 'male_first' ELSE 'neither' END AS name_list FROM placed),
     cells AS (SELECT age, name_list FROM range(1, 115) a(age),
               (VALUES ('female_first'), ('male_first'), ('both'), ('neither')) l(name_list))
SELECT CAST(c.age AS INTEGER) AS age, c.name_list, count(n.age) AS contacts,
       count(n.age) / nullif((SELECT count(*) FROM named), 0) AS share
FROM cells c LEFT JOIN named n ON n.age = c.age AND n.name_list = c.name_list GROUP BY ALL
"""
