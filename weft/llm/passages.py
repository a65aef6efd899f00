"""Substring deduplication: passages that earlier documents already hold.

Texts are cut into lines and these at the ends of their sentences, so that a passage is found inside a longer paragraph too.
A line that occurred before is removed by itself; sentences inside a line are removed in longer runs.
"""

from __future__ import annotations

from hashlib import md5
from typing import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.tables import text_hash
from weft.operators.groups import attach_groups, stored
from weft.sources.files import read_table

# Fewest words in a run of repeated units that is removed, wherever in its lines it begins and ends.
LEAST_WORDS = 40
# Fewest words in a repeated line that is removed by itself. Shorter ones, such as headings, repeat by nature.
LINE_WORDS = 5
# A sentence of fewer words forms one unit with the next one of its line.
SENTENCE_WORDS = 5

_END = regex.compile(r"(?<=[.!?])\s+|\n")
_UNIT = pa.struct(
    [("unit", pa.int32()), ("line", pa.bool_()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()), ("digest", pa.binary())]
)


def _piece(start: int, end: int, words: list[str]) -> dict:
    digest = md5(" ".join(words).encode("utf-8", "replace")).digest()
    return {"start": start, "end": end, "words": len(words), "digest": digest}


def text_units(text: str | None, line_words: int = LINE_WORDS, sentence_words: int = SENTENCE_WORDS) -> list[dict]:
    """The units of a text that hold words: number among those, character offsets, words, and a digest.

    A unit ends with its line or with a sentence of at least ``sentence_words`` words. ``line`` tells whether it is a
    whole line of at least ``line_words`` words. A line of several units follows them as one more entry, without a
    number. The digest ignores case and the amount of white space.
    """
    text = text or ""
    ends = [(m.start(), m.end(), "\n" in m[0]) for m in _END.finditer(text)]
    found, own, line, start, sentence, units = [], [], [], 0, 0, 0
    for end, after, line_ends in [*ends, (len(text), len(text), True)]:
        words = text[sentence:end].lower().split()
        own += words
        if line_ends or len(words) >= sentence_words:
            if own:
                line.append((start, end, own))
            own, start = [], after
        if line_ends:
            all_words = [word for *_, part in line for word in part]
            whole = len(all_words) >= line_words
            for part in line:
                found.append({"unit": units, "line": whole and len(line) == 1, **_piece(*part)})
                units += 1
            if whole and len(line) > 1:
                found.append({"unit": None, "line": True, **_piece(line[0][0], line[-1][1], all_words)})
            line = []
        sentence = after
    return found


def _units(line_words: int, sentence_words: int):
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_units(t.as_py(), line_words, sentence_words) for t in texts], pa.list_(_UNIT))

    return F.arrow_udf(cut, "array<struct<unit: int, line: boolean, start: int, end: int, words: int, digest: binary>>")


def repeated_passages(
    docs: DataFrame, least_words: int = LEAST_WORDS, line_words: int = LINE_WORDS, sentence_words: int = SENTENCE_WORDS
) -> DataFrame:
    """Passages to remove: one row for each run of units that all occur earlier.

    A unit is removed if it lies in a line of ``line_words`` or more words that occurs earlier, or in a run of
    ``least_words`` or more words in units that do. With all three numbers at 1, every line and sentence that occurs
    earlier is removed, however short. Of equal units, the first one in the document with the smallest id stays.
    Columns: ``doc_id``, ``text_hash``, ``start`` and ``end`` (character offsets in the original text, end exclusive),
    ``words``, ``first_id`` (smallest id of a document that holds one of the units). Documents with a null id are left
    out. Different texts with one id are documents of their own, in the order of ``text_hash``; repeated rows are one.
    """
    units = docs.where("doc_id IS NOT NULL").select(
        "doc_id", text_hash().alias("text_hash"), F.explode(_units(line_words, sentence_words)("text")).alias("u")
    )
    units = stored(units.select("doc_id", "text_hash", "u.*"), "units")
    groups = units.groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_hash", "start")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    joined = attach_groups(units, stored(groups.where("copies > 1"), "repeated-units"), ["digest"], "copies")
    later = joined.where(F.struct("doc_id", "text_hash", "start") > F.col("first"))
    own = ["doc_id", "text_hash"]
    later = later.select(*own, "unit", "line", "start", "end", "words", F.col("first.doc_id").alias("first_id")).distinct()
    # A line comes before the units that it holds.
    in_document = Window.partitionBy(*own).orderBy("start", F.desc("end"))
    line_end = F.max(F.when(F.col("line"), F.col("end"))).over(in_document)
    later = later.withColumn("in_line", F.coalesce(line_end >= F.col("end"), F.lit(False))).where("unit IS NOT NULL")
    run = F.col("unit") - F.dense_rank().over(in_document)
    run_words = F.sum("words").over(Window.partitionBy(*own, "run"))
    removed = later.withColumn("run", run).withColumn("run_words", run_words)
    removed = removed.where(F.col("in_line") | (F.col("run_words") >= least_words))
    return (
        removed.withColumn("run", run)
        .groupBy(*own, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            F.min("first_id").alias("first_id"),
        )
        .drop("run")
    )


def without_repeated_passages(
    docs: DataFrame, least_words: int = LEAST_WORDS, line_words: int = LINE_WORDS, sentence_words: int = SENTENCE_WORDS
) -> DataFrame:
    """Every document with its text less the passages that earlier documents hold.

    Columns: ``doc_id``, ``text``, ``removed`` (the passages in order, with offsets in the original text),
    ``words_removed``. Null text stays null. See :func:`repeated_passages` for the numbers of
    words, and for null and repeated ids.
    """
    passages = repeated_passages(docs, least_words, line_words, sentence_words)
    removed = passages.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "first_id"))).alias("removed"),
        F.sum("words").alias("words_removed"),
    )
    joined = docs.select("doc_id", "text", text_hash().alias("text_hash")).join(removed, ["doc_id", "text_hash"], "left")

    def kept(i):
        start = F.when(i == 0, F.lit(0)).otherwise(F.get("removed", i - 1)["end"])
        end = F.when(i == F.size("removed"), F.length("text")).otherwise(F.get("removed", i)["start"])
        return F.substring("text", start + 1, end - start)

    rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size("removed")), kept), "")
    none = F.array().cast("array<struct<start: int, end: int, first_id: bigint>>")
    return joined.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.coalesce("removed", none).alias("removed"),
        F.coalesce("words_removed", F.lit(0)).cast("long").alias("words_removed"),
    )


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that repeat across them."""
    return without_repeated_passages(read_table(spark, sf_dir, "documents"))
