"""Session helpers: where jobs keep intermediate files, and settings that suit the jobs.

Intermediate files (staged feeds, stream checkpoints, written tables that cut lineage) live under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting points at shared storage that every
executor can reach, so nothing here ever falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins, splits skewed join partitions and coalesces small
# shuffle partitions at run time, so the initial shuffle partition count can be set for the largest input
# (about 2,000 for tens of terabytes of shuffle) without leaving thousands of tiny tasks on small data.
# Scans use 256 MiB splits; shuffle partitions aim at 256 MiB after coalescing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_CONF` applied (then ``overrides``)."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on storage that all executors share"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/weft-{label}-{uuid.uuid4().hex[:12]}"


# Most new files a feed micro-batch takes, and the path count up to which Spark lists them on the driver.
FEED_FILES_PER_TRIGGER = 10_000
# Estimated cost of opening one file, in bytes, when packing a feed's small files into tasks.
FEED_OPEN_COST = 64 * 1024
_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_OPEN_COST = "spark.sql.files.openCostInBytes"


def _size(text: str) -> int:
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
    text = text.strip().lower().rstrip("b")
    return int(float(text[:-1]) * units[text[-1]]) if text and text[-1] in units else int(text)


def feed_session(spark: SparkSession, files: int = FEED_FILES_PER_TRIGGER, settings: dict[str, str] | None = None) -> SparkSession:
    """A session of its own for a stream over a folder of many small files; the caller's session stays as it is.

    It starts with the caller's settings, then takes ``settings`` and two of its own. A micro-batch of a file stream
    names its new files one by one. Above the listing threshold (32 paths by default) Spark looks them up with a
    separate job of one task per file, which costs more than reading tiny files; the threshold is raised to ``files``,
    the per-trigger file cap. Spark also packs files into tasks as if opening each cost 4 MiB, which gives a feed of
    1 KiB files one task per 32 files; the estimate is lowered to 64 KiB. Settings already beyond these stay.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.get(key, None) != value:
            # Settings fixed for the whole application can't be set again, and all its sessions share them.
            with suppress(AnalysisException):
                own.conf.set(key, value)
    own.conf.set(_LISTING_THRESHOLD, str(max(int(own.conf.get(_LISTING_THRESHOLD, "32")), files)))
    if _size(own.conf.get(_OPEN_COST, "4194304")) > FEED_OPEN_COST:
        own.conf.set(_OPEN_COST, str(FEED_OPEN_COST))
    for key, value in (settings or {}).items():
        own.conf.set(key, value)
    return own
