"""Benchmark decontamination: documents that repeat passages of test items, by Wu-Manber search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import chain
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.groups import stored
from weft.session import scratch_path
from weft.sources.files import read_table

# Words of an item that make one window; an item of fewer words is a window of its own.
WINDOW = 10
# Bytes of benchmark text searched for in one pass, which bounds the tables each task builds.
PASS_BYTES = 4 << 20
# Most bytes in a block of the shift table.
BLOCK = 10

# Bytes of a word: digits, letters (A-Z lower-cased) and everything outside ASCII. The rest become spaces.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.int64())),
    ]
)
_FOUND_DDL = "n_words long, spans array<struct<start: long, end: long>>, items array<long>"


def words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _joined(some: Iterable[bytes]) -> bytes:
    return b" " + b" ".join(some) + b" "


class PatternTables:
    """Wu-Manber tables for patterns of similar length.

    ``shift`` says how far the search can move when it sees a block; ``buckets`` lists the patterns whose first
    ``reach`` bytes end in a block, each of which is then compared in full.
    """

    def __init__(self, patterns: Iterable[bytes]):
        patterns = list(patterns)
        self.reach = min(map(len, patterns))
        self.block = min(BLOCK, max(1, self.reach // 2))
        self.leap = self.reach - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            self.buckets[pattern[self.reach - self.block : self.reach]].append(pattern)
            for end in range(self.block, self.reach + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.leap), self.reach - end)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        block, shift, leap, end, last = self.block, self.shift.get, self.leap, self.reach, len(text)
        while end <= last:
            tail = text[end - block : end]
            step = shift(tail, leap)
            if step:
                end += step
                continue
            start = end - self.reach
            for pattern in self.buckets[tail]:
                if text.startswith(pattern, start):
                    yield start, pattern
            end += 1


class ItemSearch:
    """Finds the windows of a set of ``(item_id, text)`` in documents."""

    def __init__(self, items: Iterable[tuple[int, str]], window: int = WINDOW):
        self.items_of: dict[bytes, set[int]] = defaultdict(set)
        classes: dict[int, set[bytes]] = defaultdict(set)
        for item_id, text in items:
            own = words(text)
            for i in range(max(1, len(own) - window + 1) if own else 0):
                pattern = _joined(own[i : i + window])
                self.items_of[pattern].add(item_id)
                # Short patterns shorten every leap, so those of short items are searched apart, by length.
                classes[len(pattern).bit_length() if len(own) < window else 0].add(pattern)
        self.tables = [PatternTables(patterns) for patterns in classes.values()]

    def __call__(self, text: str | None) -> dict:
        own = words(text)
        line = _joined(own)
        found = sorted(hit for table in self.tables for hit in table.occurrences(line))
        items: set[int] = set()
        spans: list[dict] = []
        seen = first = 0
        for start, pattern in found:
            first += line.count(b" ", seen, start)
            seen = start
            end = first + pattern.count(b" ") - 1
            if spans and first <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], end)
            else:
                spans.append({"start": first, "end": end})
            items |= self.items_of[pattern]
        return {"n_words": len(own), "spans": spans, "items": sorted(i for i in items if i is not None)}


def _passes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``PASS_BYTES`` (or one longer item); at least one block, maybe empty."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_column).cast("long"), text_column).toLocalIterator():
        length = len((row[1] or "").encode("utf-8", "replace"))
        if block and size + length > PASS_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += length
    yield block


def _search(items: list[tuple[int, str]], window: int):
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = ItemSearch(items, window)
        for texts in batches:
            yield pa.array([find(t.as_py()) for t in texts], _FOUND)

    return F.arrow_udf(search, _FOUND_DDL)


def _covered(spans: Column) -> Column:
    """Words inside any of the spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda a, s: F.struct(
            (a["words"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], a["end"]))).alias("words"),
            F.greatest(a["end"], s["end"]).alias("end"),
        ),
        lambda a: a["words"],
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """One row per document: its words, those inside a passage of a test item, and the items.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z are lower-cased. A
    passage is any ``window`` consecutive words of an item (the whole item, if it has fewer). Items go to the tasks in blocks of
    bounded size. A benchmark of one block is searched for without a shuffle. For a larger one, each block's hits are written
    before the next is fetched, and then combined by document, so the caller never holds more than one block.

    Null and empty texts have no words, and such items match nothing. Items that share an id count as one, and
    items with a null id mark words but aren't listed. Columns: the id, ``n_words``, ``n_hit``, ``items`` (ids in
    ascending order), ``spans`` (word positions, end exclusive; overlapping if the items took several passes).
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    blocks = _passes(benchmark, item_column, "text")
    first, second = next(blocks), next(blocks, None)
    if second is None:
        rows = rows.select("id", _search(first, window)("body").alias("found")).select("id", "found.*")
    else:
        keyed = rows.withColumn("row", _row_key("id", "body"))
        whole = stored(keyed.select("id", "row", _search(first, window)("body").alias("found")).select("id", "row", "found.*"), "first-items")
        hits = _hits(keyed, chain([second], blocks), window).groupBy("row")
        hits = hits.agg(F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
        none = F.array()
        rows = whole.join(hits, "row", "left").select(
            "id",
            "n_words",
            F.concat("spans", F.coalesce("more_spans", none)).alias("spans"),
            F.array_sort(F.array_distinct(F.concat("items", F.coalesce("more_items", none)))).alias("items"),
        )
    return rows.select(F.col("id").alias(id_column), "n_words", _covered(F.col("spans")).alias("n_hit"), "items", "spans")


def _row_key(id_column: str, text_column: str) -> Column:
    """A digest of a document's id and text: equal for rows that are equal in both, and so have equal results."""
    return F.sha2(F.concat_ws("|", F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.col(text_column)), 256)


def _hits(keyed: DataFrame, blocks: Iterable[list[tuple[int, str]]], window: int) -> DataFrame:
    """What each block of items finds in documents ``(row, body)``, written block by block: ``row``, ``spans``, ``items``."""
    path = scratch_path(keyed.sparkSession, "item-hits")
    for i, items in enumerate(blocks):
        found = keyed.select("row", _search(items, window)("body").alias("found")).select("row", "found.spans", "found.items")
        found.where("size(spans) > 0").dropDuplicates(["row"]).write.parquet(f"{path}/block={i}")
    return keyed.sparkSession.read.parquet(path).drop("block")


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text") -> DataFrame:
    """The documents that hold no passage of a test item, unchanged."""
    blocks = _passes(benchmark, "item_id", "text")
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.where(F.size(_search(first, window)(F.col(text_column))["spans"]) == 0)
    key = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    hits = _hits(docs.select(key.alias("row"), F.col(text_column).alias("body")), chain([first, second], blocks), window)
    hits = hits.select(F.col("row").alias("_contaminated")).distinct()
    return docs.join(hits, key == F.col("_contaminated"), "left_anti")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found in each."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
