"""Streams: line ingest with restarts, contact parsing with quarantine, and the generated feed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from weft.streaming.contacts import (
    good_contacts,
    parse_contact_stream,
    parse_contacts,
    parse_contacts_once,
    read_good_contacts,
    read_quarantined,
)


def _drop(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    tmp = f"{folder}/.{name}.tmp"
    with open(tmp, "w", encoding="utf-8") as f:
        f.write(text)
    os.replace(tmp, f"{folder}/{name}")


def test_contacts_parse_and_quarantine(spark, scratch):
    # Invented contact lines, good and broken.
    lines = [
        "Ada,,Okafor,42,123-45-6789", "ADA,Mé,Núñez,114,000-00-0000", "", "fname,mname,lname,age,ssn",
        "a,b,c,0,123-45-6789", "a,b,c,115,123-45-6789", "a,b,c, 42,123-45-6789", "a,b,c,abc,123-45-6789",
        "a,b,c,-3,123-45-6789", "a,b,c,42,123456789", "a,b,c,42", "a,b,c,42,123-45-6789,x", "a,b,c,042,123-45-6789",
    ]
    _drop(f"{scratch}/feed", "contact_9.txt", "\n".join(lines) + "\n")
    parse_contacts_once(spark, f"{scratch}/feed", f"{scratch}/parsed", f"{scratch}/ckpt")
    good = sorted(tuple(r) for r in read_good_contacts(spark, f"{scratch}/parsed").collect())
    assert good == [
        ("contact_9.txt", 1, "Ada", "", "Okafor", 42, "123-45-6789"),
        ("contact_9.txt", 2, "ADA", "Mé", "Núñez", 114, "000-00-0000"),
        ("contact_9.txt", 13, "a", "b", "c", 42, "123-45-6789"),
    ]
    bad = read_quarantined(spark, f"{scratch}/parsed")
    assert bad.count() == len(lines) - 3 and bad.where(F.col("reason").isNull()).count() == 0


# Made-up contact lines: good ones with a number each, and one broken line of each kind.
GOOD = ["Ann,,Lee,30,000-00-0001", "Bo,,Lee,31,000-00-0002"]


def test_contacts_are_parsed_without_lambdas(spark, capsys):
    """Spark does not compile functions over arrays, which doubled the time of a line."""
    parse_contacts(spark.createDataFrame([("a.txt", 1, "x")], "file_name string, line_no int, value string")).explain()
    assert "lambda" not in capsys.readouterr().out


def test_parsed_contacts_split_each_line_once(spark):
    # A made-up contact. The filter on good lines must not repeat the split for each rule.
    lines = spark.createDataFrame([("a.txt", 1, "Ann,,Lee,30,000-00-0001")], "file_name string, line_no int, value string")
    good = good_contacts(parse_contacts(lines.localCheckpoint()))
    assert good._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [tuple(r) for r in good.collect()] == [("a.txt", 1, "Ann", "", "Lee", 30, "000-00-0001")]


def test_lines_are_not_sorted_by_outcome(spark, scratch, monkeypatch):
    """A task writes both outcomes side by side, so the stream needs two open files for each task."""
    streams = []
    monkeypatch.setattr("weft.streaming.contacts.append_to_files", lambda stream, *_, **__: streams.append(stream))
    os.makedirs(f"{scratch}/feed")
    parse_contact_stream(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt")
    assert streams[0].sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "2"
