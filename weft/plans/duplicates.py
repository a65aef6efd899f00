"""Permit records of the same venue, found by names and addresses that differ in a few letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.components import connected_components
from weft.operators.groups import attach_groups, stored
from weft.sources.files import read_table

# One edit is allowed for every so many characters of the longer text.
CHARACTERS_PER_EDIT = 5
# Longer names are looked up by their length alone: the number of pieces to look for grows with its square.
LONGEST_IN_PIECES = 40


def plain_words(text: Column) -> Column:
    """Lower-case letters and digits, with one space for each run of anything else and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def _edits(length: Column) -> Column:
    return F.floor(length / CHARACTERS_PER_EDIT).cast("int")


def _piece(length: Column, number: Column) -> Column:
    """Where a piece starts in a name of this length, which is cut into one piece more than it may have edits."""
    return F.floor(number * length / (_edits(length) + 1)).cast("int")


def _with_pieces(names: DataFrame) -> DataFrame:
    """One row for each piece ``number`` of a name of ``length`` characters."""
    last = F.when(F.col("length") <= LONGEST_IN_PIECES, _edits(F.col("length"))).otherwise(0)
    return names.withColumn("number", F.explode(F.sequence(F.lit(0), last)))


def _text_at(start: Column) -> Column:
    """The part of ``name`` from ``start`` that is as long as the piece; empty for names looked up by length."""
    length, number = F.col("length"), F.col("number")
    size = _piece(length, number + 1) - _piece(length, number)
    return F.when(length <= LONGEST_IN_PIECES, F.substring("name", start + 1, size)).otherwise("")


def _alike(a: str, b: str) -> Column:
    allowed = f"greatest(length({a}), length({b})) div {CHARACTERS_PER_EDIT}"
    return F.expr(f"abs(length({a}) - length({b})) <= {allowed} AND levenshtein({a}, {b}) <= {allowed}")


def alike_pairs(forms: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ``node`` whose ``name`` and ``address`` differ by few enough edits; no pair is missed.

    The longer name is cut into one piece more than the edits allowed, so at least one piece is left whole in the other
    name. Up to the first such piece there are at most as many edits as pieces before it, and likewise after it, which
    leaves few places to look for it. Names therefore meet by equal pieces, and only if their addresses start with the
    same word.
    """
    forms = forms.withColumn("word", F.substring_index("address", " ", 1))
    own = F.length("name")
    key = ["word", "length", "number", "piece"]
    longer = _with_pieces(forms.withColumn("length", own)).withColumn("piece", _text_at(_piece(F.col("length"), F.col("number"))))
    longer = longer.select(*key, F.col("node").alias("a"), F.col("name").alias("name_a"), F.col("address").alias("address_a"))

    # The greatest length whose edits can shorten it to this one.
    longest = own + F.floor(own / (CHARACTERS_PER_EDIT - 1)).cast("int")
    shorter = _with_pieces(forms.withColumn("length", F.explode(F.sequence(own, longest))))
    length, number = F.col("length"), F.col("number")
    start, missing, after = _piece(length, number), length - own, _edits(length) - number
    first = F.greatest(start - number, start - missing - after, F.lit(0))
    last = F.least(start + number, start - missing + after)
    shorter = shorter.withColumn("last", last).withColumn("start", F.explode(F.sequence(first, F.greatest(first, last))))
    shorter = shorter.where("start <= last").withColumn("piece", _text_at(F.col("start")))
    shorter = shorter.select(*key, F.col("node").alias("b"), "name", "address")

    pairs = longer.join(shorter, key).where(F.col("a") != F.col("b"))
    return pairs.where(_alike("address_a", "address") & _alike("name_a", "name")).select("a", "b").distinct()


def same_venues(flat: DataFrame) -> DataFrame:
    """Records of every venue that has several: ``OBJECTID``, ``venue`` (its smallest ``OBJECTID``) and ``records``.

    Names and addresses are compared as plain words. Two records match if their addresses start with the same word and
    both texts are at most a fifth of the longer one's length in edits apart. Chains of matches make one venue. Records
    without a letter or digit in the name or address, or without an ``OBJECTID``, match nothing. Equal texts are
    compared once, however many records have them.
    """
    records = flat.select("OBJECTID", plain_words(F.col("NAME")).alias("name"), plain_words(F.col("ADDRESS1")).alias("address"))
    records = stored(records.where("OBJECTID IS NOT NULL AND name != '' AND address != ''"), "venue-texts")
    forms = records.groupBy("name", "address").agg(F.min("OBJECTID").alias("node"), F.count(F.lit(1)).alias("copies"))
    forms = stored(forms, "venue-forms")
    venue = connected_components(alike_pairs(forms)).withColumnRenamed("component", "venue")
    forms = stored(forms.join(venue, "node", "left").withColumn("venue", F.coalesce("venue", "node")), "venue-chains")
    sizes = forms.groupBy("venue").agg(F.sum("copies").alias("records"), F.count(F.lit(1)).alias("forms"))
    forms = attach_groups(forms, stored(sizes.where("records > 1"), "venue-sizes"), ["venue"], "forms").where("records > 1")
    forms = stored(forms.select("name", "address", "venue", "records", "copies"), "repeated-venues")
    found = attach_groups(records, forms, ["name", "address"], "copies").where("venue IS NOT NULL")
    return found.select("OBJECTID", "venue", "records")


def venue_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Records of the flat feed that describe the same venue."""
    return same_venues(read_table(spark, tables, "venues_flat"))


# The same result by comparing all records whose addresses start alike. DuckDB counts edits in bytes, so the accented letters
# of the feed are made single bytes first.
VENUE_DUPLICATES_SQL = r"""
WITH RECURSIVE v AS (
    SELECT OBJECTID AS id, translate(trim(regexp_replace(lower(NAME), '[^\p{L}\p{Nd}]+', ' ', 'g')), 'éê', '#$') AS n,
           translate(trim(regexp_replace(lower(ADDRESS1), '[^\p{L}\p{Nd}]+', ' ', 'g')), 'éê', '#$') AS a
    FROM venues_flat WHERE n <> '' AND a <> ''),
p AS (
    SELECT x.id, y.id AS other FROM v x JOIN v y ON split_part(x.a, ' ', 1) = split_part(y.a, ' ', 1)
    WHERE levenshtein(x.n, y.n) <= greatest(length(x.n), length(y.n)) // 5
      AND levenshtein(x.a, y.a) <= greatest(length(x.a), length(y.a)) // 5),
r AS (SELECT id, other FROM p UNION SELECT r.id, p.other FROM r JOIN p ON r.other = p.id),
g AS (SELECT id, min(other) AS venue FROM r GROUP BY id)
SELECT id AS OBJECTID, venue, count(*) OVER (PARTITION BY venue) AS records FROM g
QUALIFY records > 1
"""
