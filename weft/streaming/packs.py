"""Packs: many small files of a feed held in one Parquet file, for feeds of millions of files.

A file stream lists its whole folder on every trigger and keeps the name of every file it has read in the driver's memory.
With packs it sees one file for each ten thousand. A pack has one row for each file, ``(file_name, content)``. Names already
taken are remembered in a state store on the executors' disks, so a file that comes again in a later pack is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.session import feed_session

PACK_SCHEMA = "file_name string, content binary"

# Small files in a full pack, and the most packs that a micro-batch takes.
FILES_PER_PACK = 10_000
PACKS_PER_TRIGGER = 64

_STORE = "spark.sql.streaming.stateStore"
# The names taken so far outgrow memory, and each micro-batch adds few to them: a store on disk that saves only its changes.
_NAMES_CONF = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.maxMemoryUsageMB": "256",
}


def write_packs(files: DataFrame, folder: str, packs: int | None = None) -> None:
    """Add whole files ``(file_name, content)`` to ``folder`` as packs; readers never see part of one.

    Each partition of ``files`` is written where it is, in packs of at most ``FILES_PER_PACK`` files. With ``packs``, the files
    are first spread over so many partitions.
    """
    files = files.select("file_name", "content")
    if packs is not None:
        files = files.repartition(max(1, packs), "file_name")
    files.write.option("maxRecordsPerFile", FILES_PER_PACK).mode("append").parquet(folder)


def read_pack_stream(
    spark: SparkSession, folder: str, max_packs_per_trigger: int, max_file_age: str, settings: dict[str, str] | None = None
) -> DataFrame:
    """A streaming table ``(file_name, content)`` of the files in the packs that appear in ``folder``, each name once.

    The names are spread over one task for each core, a number that a checkpoint keeps.
    """
    own = {**_NAMES_CONF, "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism), **(settings or {})}
    reader = feed_session(spark, max_packs_per_trigger, own).readStream.schema(PACK_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", max_packs_per_trigger).option("maxFileAge", max_file_age)
    return reader.parquet(folder).select("file_name", "content").dropDuplicates(["file_name"])
