"""File sources: CSV with a header, nested JSON, Parquet tables and numbered text lines.

CSV and JSON readers take an optional explicit schema. Passing one skips Spark's inference pass over the
data, which at scale costs a full extra scan; ``read_csv_inferred`` exists for the cases that want types
discovered from the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.session import scratch_path

# How delimited text is quoted: double quotes around a value holding a comma, quote or line break, with
# inner quotes doubled. Readers and writers share these options so files round-trip.
CSV_QUOTING = {"quote": '"', "escape": '"'}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """CSV with a header. Without a schema every column is a string named by the header.

    Quoted commas and doubled quotes are kept, text is not trimmed, and an empty unquoted field is null.
    ``multiline=True`` allows line breaks inside quoted values; it makes each file one split, so leave it
    off for feeds that never hold them.
    """
    reader = spark.read.options(header=True, multiLine=multiline, **CSV_QUOTING)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(
    spark: SparkSession, path: str, whole_numbers_as: str = "bigint", sampling_ratio: float = 1.0
) -> DataFrame:
    """CSV with a header and column types inferred from the values.

    Spark infers the narrowest integer type that holds the values it sees; a feed whose numbers only
    happen to fit in 32 bits today would change type tomorrow, so inferred ``int`` columns are widened to
    ``whole_numbers_as``. Inference reads the data once more before the job; ``sampling_ratio`` below 1
    reads only that share of it, at the risk of missing a value that changes a column's type.
    """
    df = spark.read.options(header=True, inferSchema=True, samplingRatio=sampling_ratio, **CSV_QUOTING).csv(path)
    widened = {
        f.name: F.col(f"`{f.name}`").cast(whole_numbers_as)
        for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
    }
    return df.withColumns(widened) if widened else df


def read_json(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, multiline: bool = False
) -> DataFrame:
    """JSON records; nested objects become structs and lists become arrays.

    Records are one per line by default; ``multiline=True`` reads files that each hold one JSON document or
    an array of records (each file is then read by one task). An explicit schema reads only the fields it
    names, which prunes nested columns at the scan and skips the inference pass.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def from_values(spark: SparkSession, values: list, dtype: str = "string") -> DataFrame:
    """A one-column table ``value`` from a short list held by the caller."""
    return spark.createDataFrame([(v,) for v in values], f"value {dtype}")


def sequence(spark: SparkSession, n: int, start: int = 0, partitions: int | None = None) -> DataFrame:
    """The integers ``start`` to ``start + n - 1`` as ``value bigint``, generated on the executors."""
    return spark.range(start, start + n, 1, partitions).toDF("value")


def with_earlier_total(rows: DataFrame, amount: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``amount`` over all rows before each one in ``order``, which must be unique.

    Rows are dealt to tasks by ranges of ``order`` and summed there; only one total for each range, of which there are
    at most ``spark.sql.shuffle.partitions``, meets the others in one task.
    """
    ranged = scratch_path(rows.sparkSession, "ranges")
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(ranged)
    rows = rows.sparkSession.read.parquet(ranged)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range").agg(F.sum(amount).alias("_total"))
    totals = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(F.broadcast(totals), "_range")
    return summed.withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")


def read_lines(spark: SparkSession, path: str, across_files: bool = False) -> DataFrame:
    """Text files as ``(file_name, line_no, value)``, one row per line.

    ``line_no`` counts from 1 in each file, or, with ``across_files``, through all files of ``path`` taken
    in file-name order (a text written as several part files). Files are read in splits as usual, so a
    large file is spread over many tasks. A line's number is the count of lines in earlier splits plus its
    position in its own split. Where Spark splits files depends on the cores at hand, so the lines are written once
    to the checkpoint folder with their splits, and both counts and positions come from there. Only the table
    of splits, with one row for each, is windowed: by file, or by ranges of splits.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    stored = scratch_path(spark, "text-lines")
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    splits = lines.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    if across_files:
        splits = with_earlier_total(splits, "_n", ["_path", "_split"], "_offset")
    else:
        earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
        splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(splits.select("_path", "_split", "_offset", "_first"), ["_path", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        "value",
    )
