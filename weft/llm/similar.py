"""Near-duplicate documents: a Jaccard join on word shingles, by a MinHash LSH forest.

Every text gets one signature per tree. Texts whose signatures begin alike in some tree are candidates; the beginning
that must match is shortened until pairs at the threshold are found with the wanted recall. Candidates are then
compared by their whole sets of shingles.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import groupby
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import text_hash, without_rows
from weft.operators.components import connected_components
from weft.operators.groups import attach_groups, stored
from weft.sources.files import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 20
# Values in a whole signature of one tree.
LONGEST_PREFIX = 10
# Least probability that a pair at the threshold becomes a candidate.
RECALL = 0.995
# Texts compared side by side; larger groups of candidates are split into pairs of such blocks.
BLOCK = 400
# Words whose hashes a task remembers.
REMEMBERED_WORDS = 1_000_000

_WORD = regex.compile(r"[^\W_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix that still finds pairs at the threshold with the wanted recall, at least one value."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


class Shingler:
    """Hashes the distinct runs of words in a text; a shorter text is one run, and one without words has none."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self.known: dict[str, int] = {}
        self.factors = np.random.default_rng(7).integers(1, 1 << 63, words, np.uint64) * np.uint64(2) + np.uint64(1)

    def _hash(self, word: str) -> int:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        value = self.known[word] = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest())
        return value

    def __call__(self, text: str | None) -> np.ndarray:
        words = _WORD.findall((text or "").lower())
        if not words:
            return np.empty(0, np.uint64)
        known, unseen = self.known.get, self._hash
        own = np.fromiter((known(w) or unseen(w) for w in words), np.uint64, len(words))
        n = min(self.words, len(own))
        mixed = sum(own[i : len(own) - n + 1 + i] * self.factors[i] for i in range(n))
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX
        return np.unique(mixed ^ mixed >> np.uint64(32))


def tree_labels(sets: list[np.ndarray], length: int, trees: int = TREES) -> np.ndarray:
    """For each set and tree, a hash of the first ``length`` values of its signature. Sets must not be empty."""
    rng = np.random.default_rng(11)
    flat, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    labels = np.zeros((len(sets), trees), np.uint64)
    for tree in range(trees):
        for factor, shift in rng.integers(1, 1 << 63, (LONGEST_PREFIX, 2), np.uint64)[:length]:
            lowest = np.minimum.reduceat(flat * (factor | np.uint64(1)) + shift, starts)
            labels[:, tree] = (labels[:, tree] ^ lowest) * _MIX
            labels[:, tree] ^= labels[:, tree] >> np.uint64(31)
    return labels


_SKETCH = pa.struct([("digest", pa.binary()), ("labels", pa.list_(pa.int64()))])
_SET = pa.struct([("digest", pa.binary()), ("shingles", pa.binary())])


def _sketch(length: int):
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingles = Shingler()
        for texts in batches:
            found = []
            # A few texts at a time keep the arrays in the processor's cache.
            for start in range(0, len(texts), 64):
                sets = [shingles(t.as_py()) for t in texts[start : start + 64]]
                some = [s for s in sets if len(s)]
                labels = iter(tree_labels(some, length).view(np.int64).tolist() if some else [])
                for own in sets:
                    found.append({"digest": _digest(own), "labels": next(labels) if len(own) else []})
            yield pa.array(found, _SKETCH)

    return F.arrow_udf(sketch, "digest binary, labels array<long>")


def _digest(own: np.ndarray) -> bytes:
    return blake2b(own.tobytes(), digest_size=16).digest()


def _sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    shingles = Shingler()
    for texts in batches:
        own = [shingles(t.as_py()) for t in texts]
        yield pa.array([{"digest": _digest(s), "shingles": s.tobytes()} for s in own], _SET)


def linked(sets: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of distinct-shingle sets have at least this Jaccard similarity, as a square of booleans."""
    sizes = np.array([len(s) for s in sets], np.float64)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = counts[column] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[row[part], column[part] - start] = 1
        common += held @ held.T
    # Half of 1e-9 keeps pairs at exactly the threshold.
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def _group_links(members: list[dict], threshold: float) -> Iterator[dict]:
    """Links between the texts of one group (or two blocks of one) that no earlier tree brings together."""
    tree, cross = members[0]["tree"], members[0]["first"] != members[0]["second"]
    link = linked([np.frombuffer(m["shingles"], np.uint64) for m in members], threshold)
    np.fill_diagonal(link, False)
    if cross:
        block = np.array([m["block"] for m in members])
        link &= block[:, None] != block[None, :]
    if tree:
        labels = np.array([m["labels"] for m in members])
        for earlier in range(tree):
            link &= labels[:, earlier][:, None] != labels[:, earlier][None, :]
    nodes = np.array([m["node"] for m in members])
    copies = np.array([m["copies"] for m in members])
    lowest = nodes.copy()
    while link.any():
        reached = np.minimum(lowest, np.where(link, lowest[None, :], lowest.max()).min(1))
        if (reached == lowest).all():
            break
        lowest = reached
    for i in np.flatnonzero(link.any(1)):
        yield {"node": int(nodes[i]), "root": int(lowest[i]), "links": int(copies[link[i]].sum())}


_LINK = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])


def _find_links(threshold: float):
    """Reads rows sorted by group and yields the links of each group."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield from batch.slice(start, 256).to_pylist()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, members in groupby(rows(batches), key=lambda r: (r["tree"], r["label"], r["first"], r["second"])):
            members = list(members)
            if len(members) > 1:
                found += _group_links(members, threshold)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_pylist(found, _LINK)
                found = []
        yield pa.RecordBatch.from_pylist(found, _LINK)

    return find


def _candidate_groups(texts: DataFrame) -> DataFrame:
    """Members ``(tree, label, size, node, labels, copies)`` of each different group of texts that share a prefix."""
    members = texts.select("node", "copies", "labels", F.posexplode("labels").alias("tree", "label"))
    groups = members.groupBy("tree", "label").agg(
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
    )
    # Trees often bring the same texts together; the first tree to do so compares them.
    groups = groups.where("size > 1").groupBy("size", "x", "y").agg(F.min(F.struct("tree", "label")).alias("first"))
    groups = stored(groups.select("first.tree", "first.label", "size"), "candidate-groups")
    return attach_groups(members, groups, ["tree", "label"], "size").where("size IS NOT NULL")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its class of near duplicates and how many documents it is linked to.

    Two documents are linked if their sets of five-word runs have a Jaccard similarity of ``threshold`` or more.
    Words are runs of letters and digits, in lower case. A class holds all documents that links connect, and
    ``class_id`` is the smallest id in it. Texts with equal sets are compared once, and count as often as they occur.

    Texts of fewer than five words are one run; null, empty and wordless texts are equal to each other. Rows with a
    null id are left out. Rows that repeat an id are documents of their own with the same id, so an id with several
    texts may appear in several classes, told apart by ``text_hash``. Other columns are ignored. Columns: ``doc_id``,
    ``class_id``, ``links``, ``text_hash``.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = docs.select("doc_id", text_hash().alias("text_hash"), _sketch(prefix_length(threshold))("text").alias("s"))
    sketches = sketches.select("doc_id", "text_hash", "s.*")
    sketches = stored(sketches, "sketches")
    texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("labels").alias("labels")
    )
    texts = stored(texts.withColumn("node", F.xxhash64("digest")), "different-texts")
    groups = stored(_candidate_groups(texts), "candidates")

    sets = docs.join(texts.join(groups, "node", "left_semi"), "doc_id", "left_semi")
    sets = sets.select(F.arrow_udf(_sets, "digest binary, shingles binary")("text").alias("s"))
    sets = sets.select(F.xxhash64("s.digest").alias("node"), "s.shingles").dropDuplicates(["node"])

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = groups.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    key = ["tree", "label", "first", "second"]
    dealt = dealt.join(sets, "node").select(*key, "block", "node", "copies", "labels", "shingles")
    links = dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(_find_links(threshold), "node long, root long, links long")
    links = stored(links, "links")

    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    texts = texts.join(components, "node", "left").join(counts, "node", "left").select(
        "digest",
        "copies",
        "doc_id",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    texts = stored(texts, "linked-texts")
    classes = texts.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("texts"))
    texts = attach_groups(texts.drop("doc_id"), stored(classes, "classes"), ["component"], "texts")
    texts = stored(texts.select("digest", "copies", "class_id", "links"), "text-classes")
    joined = attach_groups(sketches.select("doc_id", "text_hash", "digest"), texts, ["digest"], "copies")
    return joined.select("doc_id", "class_id", "links", "text_hash")


def one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with the smallest id of their class, unchanged, and those with a null id."""
    return without_rows(docs, near_duplicates(docs, threshold).where("doc_id <> class_id"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
