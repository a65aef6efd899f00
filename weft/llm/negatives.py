"""Hard negatives: for an anchor and one of its positives, the rows of other labels that score nearly as high.

Scores are integer inner products. Few of them are worked out: every vector is turned by one random rotation and kept as a
code, the signs of its components, with its alignment, the part of the vector along its code. For a rotated anchor, counts of
common bits give its product with the code, and so the score up to what lies across the code; the Cauchy-Schwarz inequality
bounds that rest. Only rows whose interval can reach the result are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.groups import stored

# Steps into which a unit is divided when components become whole numbers.
STEPS = 256
# Anchors are rotated with levels of this many bits.
LEVEL_BITS = 4
# Rows and anchors that meet in one task at a time, on average.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024
# Products beyond this are not exact as doubles.
_EXACT = 2.0**53


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def _matrix(lists: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), size)


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def _codes(size: int) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Code, alignment and the length of what lies across the code, for vectors of ``size`` components."""

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        turn = rotation(size)
        for vectors in batches:
            turned = _matrix(vectors, size) @ turn
            alignment = np.abs(turned).sum(1) / np.sqrt(size)
            across = np.sqrt(np.maximum((turned**2).sum(1) - alignment**2, 0))
            signs = [row.tobytes() for row in _words(turned > 0)]
            yield pa.StructArray.from_arrays([pa.array(signs, pa.binary()), pa.array(alignment), pa.array(across)], ["code", "along", "across"])

    return code


class Block:
    """Rows that anchors are compared with."""

    def __init__(self, rows: pa.Table, size: int):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"], size).astype(np.float64)
        self.codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)
        self.ones = np.bitwise_count(self.codes).sum(1, dtype=np.int64)
        self.along, self.across = rows["along"].to_numpy(), rows["across"].to_numpy()
        self.lengths = np.hypot(self.along, self.across)
        self.turn = rotation(size)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of every row's score with ``anchor``."""
        turned = anchor @ self.turn
        low, step = turned.min(), max(np.ptp(turned), 1e-9) / (2**LEVEL_BITS - 1)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rounded = low + step * levels
        planes = _words((levels >> np.arange(LEVEL_BITS)[:, None] & 1).astype(bool))
        common = sum(np.bitwise_count(self.codes & plane).sum(1, dtype=np.int64) << bit for bit, plane in enumerate(planes))
        # The rounded anchor's product with each code as a unit vector: components under its ones less the others.
        dot = (2 * (low * self.ones + step * common) - rounded.sum()) / np.sqrt(len(anchor))
        rest = np.sqrt(np.maximum(rounded @ rounded - dot**2, 0)) * self.across
        # What rounding the anchor can add, and room for the errors of doubles.
        rest += np.linalg.norm(turned - rounded) * self.lengths + 1e-9 * np.linalg.norm(anchor) * self.lengths + 1e-6
        return self.along * dot - rest, self.along * dot + rest

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Integer scores of the rows at ``at``; those beyond 64 bits become the greatest or least integer."""
        if np.linalg.norm(anchor) * self.lengths[at].max(initial=0) < _EXACT:
            return (self.vectors[at] @ anchor).astype(np.int64)
        exact = [sum(int(a) * int(b) for a, b in zip(row, anchor)) for row in self.vectors[at]]
        return np.array([min(max(score, -(2**63)), 2**63 - 1) for score in exact], np.int64)

    def best(self, at: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``n`` highest, ties by id."""
        order = np.lexsort((self.ids[at], -scores))[:n]
        return self.ids[at][order], scores[order]


def _nearest(size: int, n: int):
    """For each anchor, the ``n`` best rows of its label in a block."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(anchors):
            block = Block(rows, size)
            own = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels)}
            for anchor, label, vector in zip(
                anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"], size).astype(np.float64)
            ):
                at = own.get(label, np.empty(0, np.int64))
                at = at[block.ids[at] != anchor]
                low, high = block.intervals(vector)
                if len(at) > n:
                    at = at[high[at] >= np.partition(low[at], -n)[-n]]
                ids, scores = block.best(at, block.scores(vector, at), n)
                found += zip([anchor] * len(ids), ids.tolist(), scores.tolist())
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return find


def _near_misses(size: int, n: int, least_percent: int):
    """For each anchor and positive, the ``n`` best rows of other labels in a block that score nearly as high."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(anchors):
            block = Block(rows, size)
            for anchor, label, vector, positives in zip(
                anchors["vec_id"].to_pylist(),
                anchors["label"].to_pylist(),
                _matrix(anchors["vector"], size).astype(np.float64),
                anchors["positives"].to_pylist(),
            ):
                # A positive below zero leaves no room between its share and itself.
                positives = [p for p in positives if p["positive_score"] >= 0]
                if not positives:
                    continue
                low, high = block.intervals(vector)
                least = min(p["positive_score"] for p in positives) * least_percent / 100
                most = max(p["positive_score"] for p in positives)
                at = np.flatnonzero((high >= least) & (low <= most) & (block.labels != label))
                scores = block.scores(vector, at)
                for positive in positives:
                    top = positive["positive_score"]
                    # Whole numbers on both sides: the least score that is at least the share.
                    fits = (scores >= -(-least_percent * top // 100)) & (scores <= top)
                    ids, own = block.best(at[fits], scores[fits], n)
                    found += zip([anchor] * len(ids), [positive["positive_id"]] * len(ids), [top] * len(ids), ids.tolist(), own.tolist())
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return find


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)


def _first(found: DataFrame, keys: list[str], score: str, other: str, n: int) -> DataFrame:
    """The ``n`` best rows of each key with their ``rank``."""
    best = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Rows of other labels that score from ``least_percent`` of a positive's score up to that score.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``; ``is_anchor`` says which rows are anchors. Components are
    multiplied by 256 and rounded down. An anchor's positives are the ``positives`` best other rows of its label; for each, the
    ``negatives`` best fitting rows follow, or all, if fewer. Ties go to the smaller id. Every anchor meets every row.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id or label, a null or empty vector, or a component that is null or not finite take no part. Of vectors of
    different lengths, the shorter counts as filled up with zeros. Other columns are ignored.

    Rows and anchors are dealt to blocks by hashes of their ids, so no label or repeated vector fills a task.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(whole)
    rows = rows.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    size, n, n_anchors = rows.agg(F.max(F.size("vector")), F.count(F.lit(1)), F.count_if("is_anchor")).first()
    size, parts, chunks = size or 1, -(-n // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ANCHORS) or 1
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), size - F.size("vector"))))
    coded = F.arrow_udf(_codes(size), "code binary, along double, across double")("vector")
    index = stored(rows.withColumn("own", coded).select("vec_id", "label", "vector", "is_anchor", "own.*"), "vector-codes")

    def blocks(anchors: DataFrame, find, schema: str) -> DataFrame:
        part, chunk = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id"), F.lit(chunks))
        dealt = index.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
        asked = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), chunk.alias("chunk"))
        keys = [F.col("part").cast("long"), F.col("chunk").cast("long")]
        return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(find, schema)

    anchors = index.where("is_anchor").select("vec_id", "label", "vector")
    near = blocks(anchors, _nearest(size, positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    own = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(anchors.join(own, "vec_id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = blocks(asked, _near_misses(size, negatives, least_percent), schema)
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
