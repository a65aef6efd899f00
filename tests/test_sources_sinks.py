"""File sources and sinks: CSV round trips, numbered lines, dictionaries, delimited export, materialize."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from weft.sinks.files import write_delimited, write_json
from weft.sinks.materialize import materialize
from weft.sources.files import from_values, read_csv, read_csv_inferred, read_json, read_lines, sequence, with_earlier_total

# Invented names with the awkward cases: commas, quotes, accents, a curly apostrophe, spaces, nulls.
AWKWARD = [
    ("Okafor", "Ada"),
    ("Núñez", "Inés María"),
    ("Fig, Leaf", 'Say "hi"'),
    ("  padded ", " x"),
    ("Ol’Brennic", None),
    (None, "Solo"),
    ("Berg", "Karl-Erik"),
    ("Berg", "Karl-Erik"),
]


def test_csv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "lname string, fname string")
    write_delimited(df, f"{scratch}/people", header=True, mode="overwrite")
    back = read_csv(spark, f"{scratch}/people")
    assert back.columns == ["lname", "fname"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_delimited_files_have_header_and_bounded_size(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "lname string, fname string").repartition(2)
    write_delimited(df, f"{scratch}/out", header=True, max_records_per_file=3)
    write_delimited(df, f"{scratch}/out", header=True, max_records_per_file=3)
    files = [f for f in glob.glob(f"{scratch}/out/*.csv")]
    assert files
    for path in files:
        lines = open(path, encoding="utf-8").read().splitlines()
        assert lines[0] == "lname,fname" and 1 <= len(lines) - 1 <= 3
    assert read_csv(spark, f"{scratch}/out").count() == 2 * len(AWKWARD)
    text = "\n".join(open(p, encoding="utf-8").read() for p in files)
    assert '"Fig, Leaf","Say ""hi"""' in text and "  padded , x" in text and "Ol’Brennic," in text


def test_csv_inferred_widens_whole_numbers(spark, scratch):
    df = spark.createDataFrame([(1, 10, "a, b"), (2, None, "c")], "id long, authorId long, title string")
    write_delimited(df, f"{scratch}/books", mode="overwrite")
    back = read_csv_inferred(spark, f"{scratch}/books")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "bigint", "string"]
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_nested_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("r1", ("900", [-11.5, 21.75])), ("r2", ("901", None))], "recordid string, fields struct<id:string, geo:array<double>>"
    )
    write_json(df, f"{scratch}/j")
    assert sorted(read_json(spark, f"{scratch}/j", "recordid string, fields struct<id:string, geo:array<double>>").collect()) == sorted(
        df.collect()
    )


def test_json_schema_is_inferred(spark, scratch):
    df = spark.createDataFrame(
        [("r1", ("900", 4, [-11.5, 21.75])), ("r2", ("901", None, None)), ("r3", None)],
        "recordid string, fields struct<id:string, seats:bigint, geo:array<double>>",
    )
    write_json(df, f"{scratch}/inferred")
    back = read_json(spark, f"{scratch}/inferred")
    assert back.schema["recordid"].dataType.simpleString() == "string"
    assert back.schema["fields"].dataType.simpleString() == "struct<geo:array<double>,id:string,seats:bigint>"
    columns = ["recordid", "fields.id", "fields.seats", "fields.geo"]
    assert sorted(back.select(columns).collect()) == sorted(df.select(columns).collect())


def test_read_lines_numbers_across_splits(spark, scratch):
    path = f"{scratch}/big.txt"
    with open(path, "w", encoding="utf-8") as f:
        for i in range(1, 30_001):
            f.write(f"line {i}\n" if i % 1000 else "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        lines = read_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 1
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 30_000
    for r in rows:
        assert r["value"] == ("" if r["line_no"] % 1000 == 0 else f"line {r['line_no']}")


def test_values_and_sequence(spark):
    assert [r[0] for r in from_values(spark, ["a", "b"]).collect()] == ["a", "b"]
    seq = sequence(spark, 1000, start=5)
    assert seq.columns == ["value"] and seq.agg(F.min("value"), F.max("value")).first() == (5, 1004)


def test_materialize_evaluates_unused_columns(spark):
    df = spark.createDataFrame([("1",), ("n/a",)], "t string").withColumn(
        "bad", F.when(F.col("t") == "n/a", F.raise_error(F.lit("boom"))).otherwise(F.lit(1))
    )
    assert df.select("t").count() == 2
    with pytest.raises(PySparkException):
        materialize(df)
    assert materialize(df.where("t = '1'")) == 1


def test_read_lines_across_part_files(spark, scratch):
    lines = spark.range(1, 5001).select(F.col("id").cast("int").alias("n"), F.format_string("v%d", "id").alias("value"))
    lines.repartitionByRange(5, "n").sortWithinPartitions("n").select("value").write.text(f"{scratch}/parts")
    got = read_lines(spark, f"{scratch}/parts", across_files=True).collect()
    assert sorted((r["line_no"], r["value"]) for r in got) == [(i, f"v{i}") for i in range(1, 5001)]
    per_file = read_lines(spark, f"{scratch}/parts").groupBy("file_name").agg(F.min("line_no")).collect()
    assert {r[1] for r in per_file} == {1}


class _Recorder:
    """Stands in for a DataFrame's writer and records the calls a JDBC write makes."""

    def __init__(self):
        self.calls = []

    @property
    def write(self):
        return self

    def coalesce(self, n):
        self.calls.append(("coalesce", n))
        return self

    def mode(self, m):
        self.calls.append(("mode", m))
        return self

    def options(self, **kw):
        self.calls.append(("options", kw))
        return self

    def jdbc(self, url, table, properties):
        self.calls.append(("jdbc", url, table, properties))


def test_jdbc_write_replaces_the_table_with_caller_credentials():
    from weft.sinks.jdbc import write_jdbc

    rec = _Recorder()
    # Made-up address and credentials.
    props = {"user": "loader", "password": "not-a-real-password", "driver": "org.example.Driver"}
    write_jdbc(rec, "jdbc:example://db/people", "authors", props, partitions=4)
    assert rec.calls == [
        ("coalesce", 4),
        ("mode", "overwrite"),
        ("options", {"truncate": "false", "batchsize": "10000"}),
        ("jdbc", "jdbc:example://db/people", "authors", props),
    ]
    rec = _Recorder()
    write_jdbc(rec, "jdbc:example://db/people", "authors", props, truncate=True)
    assert ("options", {"truncate": "true", "batchsize": "10000"}) in rec.calls


def test_csv_to_database_writes_display_names(spark, scratch, monkeypatch):
    import weft.plans.people as people

    written = {}
    monkeypatch.setattr(people, "write_jdbc", lambda df, url, table, props: written.update(rows=df.collect(), table=table))
    df = spark.createDataFrame(AWKWARD, "lname string, fname string")
    write_delimited(df, f"{scratch}/people", mode="overwrite")
    people.csv_to_database(spark, f"{scratch}/people", "jdbc:example://db", "authors", {"user": "u"})
    names = {(r["lname"], r["fname"]): r["name"] for r in written["rows"]}
    assert written["table"] == "authors" and names[("Okafor", "Ada")] == "Okafor, Ada" and names[("Ol’Brennic", None)] is None


def test_json_array_file(spark, scratch):
    os.makedirs(f"{scratch}/arr")
    # A made-up feed exported as one JSON array.
    with open(f"{scratch}/arr/feed.json", "w", encoding="utf-8") as f:
        f.write('[{"recordid": "r1", "fields": {"id": "900", "geo": [1.5, 2.5]}},\n {"recordid": "r2", "fields": {"id": "901"}}]')
    df = read_json(spark, f"{scratch}/arr", "recordid string, fields struct<id:string, geo:array<double>>", multiline=True)
    assert sorted(df.collect()) == [("r1", ("900", [1.5, 2.5])), ("r2", ("901", None))]


def test_earlier_totals_span_all_tasks(spark):
    rows = [(f"k{i % 7}", i, i * i) for i in range(300)]
    got = with_earlier_total(spark.createDataFrame(rows, "name string, no int, amount long"), "amount", ["name", "no"], "before")
    seen, expected = 0, {}
    for name, no, amount in sorted(rows):
        expected[name, no] = seen
        seen += amount
    assert {(r["name"], r["no"]): r["before"] for r in got.collect()} == expected
    assert with_earlier_total(got.limit(0), "amount", ["name", "no"], "before").isEmpty()
