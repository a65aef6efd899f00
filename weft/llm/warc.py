"""Web archives: pages written as WARC records, and records read back as one nested row per capture.

Each capture is a request, a response (or a revisit of an equal one) and a metadata record, tied together by
``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import io
import re
from typing import BinaryIO, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.groups import attach_groups, stored
from weft.session import scratch_path
from weft.sources.files import read_table

# Shortest payload, in bytes, that a later copy refers to instead of repeating.
REVISIT_FROM = 1000
# Records in one archive file at most; each file is read by one task.
RECORDS_PER_FILE = 3000

_BREAK = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
    "payload_digest string, http string, block binary"
)
_ARROW_TYPES = {"string": pa.string(), "array<string>": pa.list_(pa.string()), "binary": pa.binary()}
_RECORD_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (f.split() for f in _RECORD.split(", "))])
_HEADERS = {
    "warc-record-id": "record_id",
    "warc-type": "type",
    "warc-refers-to": "refers_to",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "warc-payload-digest": "payload_digest",
}


def _record_id(kind: str, page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(f":{kind}>"))


def page_of(record_id: Column) -> Column:
    """The page id in the id of a record written by :func:`write_archives`."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(-?[0-9]*):", 1), F.lit("")).cast("long")


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """A whole record but for the two line breaks that end it; headers with a null value are left out."""
    length = F.octet_length(block).cast("string")
    lines = [
        F.concat(F.lit(f"{name}: "), value)
        for name, value in {"WARC-Type": F.lit(kind), **headers, "Content-Length": length}.items()
    ]
    return F.concat(F.concat_ws(_BREAK, F.lit("WARC/1.1"), *lines), F.lit(_BREAK * 2), block)


def with_originals(pages: DataFrame, revisit_from: int = REVISIT_FROM) -> DataFrame:
    """Digest and size of each page's payload, and the page that keeps it for all equal ones.

    Columns: ``page_id``, ``url``, ``html`` (null as empty), ``digest``, ``bytes``, ``original_id``: the largest id
    among equal payloads of at least ``revisit_from`` bytes, null for payloads that are short or stand alone.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        "page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("bytes")
    )
    equal = pages.where(F.col("bytes") >= revisit_from).groupBy("digest", "bytes")
    equal = equal.agg(F.max("page_id").alias("original_id"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    return attach_groups(pages, stored(equal, "equal-pages"), ["digest", "bytes"], "pages").drop("pages")


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", revisit_from: int = REVISIT_FROM) -> None:
    """Write a request, a response or revisit, and a metadata record for every page, as gzipped WARC files.

    The payload is the page's html in UTF-8 (null: empty). A null url leaves out the target; line breaks in one are
    percent-encoded. The text writer puts down each record as it is and ends it with the two line breaks of the
    format. ``path`` must not exist.
    """
    page = with_originals(pages, revisit_from)
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("original_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original_id"))
    response_id = _record_id("response", F.col("page_id"))
    own = {"WARC-Date": F.lit(date), "WARC-Target-URI": uri}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(_BREAK * 2),
    )
    answer = {
        **own,
        "WARC-Record-ID": response_id,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    refers_to = {
        "WARC-Refers-To": _record_id("response", F.col("original_id")),
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
    }
    request = _record(
        "request",
        {
            **own,
            "WARC-Record-ID": _record_id("request", F.col("page_id")),
            "WARC-Concurrent-To": response_id,
            "Content-Type": F.lit("application/http; msgtype=request"),
        },
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_BREAK * 2}")),
    )
    response = F.when(revisit, _record("revisit", {**answer, **refers_to}, http)).otherwise(
        _record("response", answer, F.concat(http, F.col("html")))
    )
    metadata = _record(
        "metadata",
        {
            **own,
            "WARC-Record-ID": _record_id("metadata", F.col("page_id")),
            "WARC-Concurrent-To": response_id,
            "Content-Type": F.lit("application/warc-fields"),
        },
        F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_BREAK)),
    )
    records = page.select(F.explode(F.array(request, response, metadata)).alias("value"))
    options = {"lineSep": _BREAK * 2, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    records.write.options(**options).text(path)


def _archive(path: str) -> BinaryIO:
    """An archive, plain or gzipped, opened for reading from its start."""
    # Spark writes local paths with one slash.
    filesystem, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    with filesystem.open_input_stream(name, compression=None) as start:
        packed = start.read(2) == b"\x1f\x8b"
    content = filesystem.open_input_stream(name, compression=None, buffer_size=1 << 20)
    return gzip.GzipFile(fileobj=content) if packed else content


def parse_records(content: BinaryIO) -> Iterator[dict]:
    """The records of one unpacked archive, found by their declared lengths; only one is held at a time.

    ``http`` holds the HTTP header of a record that has one, and ``block`` what follows it. ``concurrent_to`` lists all ids.
    """
    lines = io.BufferedReader(content, 1 << 20)
    while version := lines.readline():
        if not version.strip():
            continue
        record = dict.fromkeys(_RECORD_SCHEMA.names) | {"concurrent_to": []}
        length = http = 0
        while (line := lines.readline().decode("utf-8", "replace").rstrip(_BREAK)):
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            if name in _HEADERS:
                record[_HEADERS[name]] = value
            elif name == "warc-concurrent-to":
                record["concurrent_to"].append(value)
            elif name == "content-length":
                length = int(value)
            elif name == "content-type":
                http = value.startswith("application/http")
        block = lines.read(length)
        if http:
            header, _, block = block.partition(b"\r\n\r\n")
            record["http"] = header.decode("utf-8", "replace")
        yield record | {"block": block}


def read_records(spark: SparkSession, path: str, types: tuple[str, ...], without_blocks: tuple[str, ...] = ()) -> DataFrame:
    """The records of the given types in all archives of a folder, one row each; blocks of types ``without_blocks`` are null.

    Spark deals the files to tasks by size. A task unpacks each of its own record by record, whatever the size of the file.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with _archive(file) as content:
                    for record in parse_records(content):
                        if record["type"] not in types:
                            continue
                        found.append(record | {"block": None} if record["type"] in without_blocks else record)
                        size += len(found[-1]["block"] or b"") + 500
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(found, _RECORD_SCHEMA)
                            found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, _RECORD_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("path").mapInArrow(parse, _RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: its ``response`` (or revisit), and all its ``requests`` and ``metadata`` records.

    A record belongs to a response if either names the other in ``WARC-Concurrent-To``. A capture without requests or metadata
    has an empty list there; records that belong to no response are left out. A revisit has an empty block: its payload is
    that of the record it refers to.
    """
    answers, others = ("response", "revisit"), ("request", "metadata")
    responses = read_records(spark, path, answers)
    own = F.struct("type", "record_id", "target_uri", "date", "http", "block")
    # Each request or metadata record meets the responses that name it, then goes to those and to the ones it names itself.
    nameless = F.concat(F.lit("nameless "), F.sha1("block"), F.array_join("concurrent_to", " "))
    own_tie = F.struct(F.coalesce("record_id", nameless).alias("id"), F.col("concurrent_to").alias("captures"), own.alias("record"))
    no_record = F.when(F.lit(False), own)
    named_tie = F.transform(
        "concurrent_to", lambda other: F.struct(other.alias("id"), F.array("record_id").alias("captures"), no_record.alias("record"))
    )
    ties = F.when(F.col("type").isin(*answers), named_tie).otherwise(F.array(own_tie))
    tied = read_records(spark, path, answers + others, without_blocks=answers).select(F.inline(ties))
    tied = tied.groupBy("id").agg(F.flatten(F.collect_list("captures")).alias("captures"), F.collect_set("record").alias("records"))
    tied = tied.select("records", F.explode(F.array_distinct("captures")).alias("capture")).select("capture", F.explode("records").alias("record"))
    grouped = tied.groupBy("capture").agg(F.array_sort(F.collect_list("record")).alias("records"))

    length = F.regexp_extract("http", r"(?i)(?:^|\n)content-length: *([0-9]+)", 1)
    revisit = F.col("type") == "revisit"
    digest = F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("block"))
    size = F.when(revisit, F.nullif(length, F.lit("")).cast("long")).otherwise(F.octet_length("block").cast("long"))
    response = F.struct(*responses.columns, digest.alias("sha1"), size.alias("payload_bytes")).alias("response")
    captures = responses.select(F.col("record_id").alias("capture"), response).join(grouped, "capture", "left")

    def of_type(kind: str) -> Column:
        records = F.filter(F.coalesce("records", F.array()), lambda r: r["type"] == kind)
        return F.transform(records, lambda r: r.dropFields("type"))

    return captures.select("response", of_type("request").alias("requests"), of_type("metadata").alias("metadata"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back: the size, digest and kind of each page's record, and its request."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    captures = read_captures(spark, path)
    page_id = F.regexp_extract(F.get("metadata", 0)["block"].cast("string"), "^pageId: (-?[0-9]+)", 1)
    return captures.select(
        F.nullif(page_id, F.lit("")).cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.sha1").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        page_of(F.col("response.refers_to")).alias("refers_to"),
        F.get("requests", 0)["http"].alias("request"),
    )
