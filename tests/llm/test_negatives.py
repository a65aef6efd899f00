"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from weft.llm.negatives import Block, _codes, hard_negatives
from weft.sources.files import read_table

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, is_anchor):
    kept = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, vector, label in rows
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = set()
    for anchor, label, vector in filter(lambda row: is_anchor(row[0]), kept):
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in kept if i != anchor)
        for minus, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [row for row in scored if row[2] != label and -80 * minus <= -100 * row[0] <= -100 * minus][:5]
            found |= {(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fits, 1)}
    return found


def test_whole_tables_match_a_search_through_all_pairs(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        vectors = read_table(spark, folder, "embeddings")
        rows = [(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()]
        found = hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
        assert len(found) > 100 and {tuple(r) for r in found} == brute_force(rows, lambda i: i % 20 == 0)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Made up: ties, repeated and opposite vectors, zeros, different lengths, missing and endless components.
    rows = [(i, [1.0, 0.5, -0.25], i % 3) for i in range(40)] + [(40 + i, [0.9, i / 10], i % 3) for i in range(20)]
    rows += [(70, [-1.0, 0.0, 0.0], 7), (71, [0.5, 0.0, 0.0], 7), (72, [0.0] * 3, 8), (73, [0.0] * 3, 8), (74, [0.0] * 3, 9)]
    rows += [(80, None, 1), (81, [], 1), (82, [nan, 1.0], 1), (83, [inf, 1.0], 1), (84, [None, 1.0], 1), (85, [1.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS rank", "2 AS code", "'x' AS part")
    found = {tuple(r) for r in hard_negatives(vectors, F.col("vec_id") >= 0).collect()}
    assert found == brute_force(rows, lambda i: i >= 0)
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0


def test_intervals_hold_every_score():
    draw = np.random.default_rng(1)
    for size in (1, 3, 64, 100):
        vectors = np.floor(draw.standard_normal((300, size)) * draw.choice([1, 50, 4000], (300, 1)))
        lists = pa.array(vectors.astype(np.int64).tolist())
        (codes,) = _codes(size)(iter([lists]))
        rows = pa.table({"vec_id": range(300), "label": [0] * 300, "vector": lists} | {f.name: codes.field(f.name) for f in codes.type})
        block = Block(rows, size)
        for anchor in vectors[:20]:
            low, high = block.intervals(anchor)
            scores = vectors @ anchor
            assert (low <= scores).all() and (scores <= high).all()
