"""Hard negatives against a plain search over all vectors, which are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm.hard_negatives import Bucket, hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int"


def plainly(rows, is_anchor, low=30, high=90) -> set[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor_id, anchor, own in usable:
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), i, label) for i, v, label in usable if len(v) == len(anchor))
        for p, positive_id, _ in [x for x in scored if x[2] == own and x[1] != anchor_id][:5]:
            fits = [(n, i) for n, i, label in scored if label != own and low * -p <= 100 * -n <= high * -p]
            out |= {(anchor_id, positive_id, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:10], 1)}
    return out


def some_vectors(n: int, size: int, spread: float) -> list[tuple]:
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, size))
    return [(i, [float(np.float32(x)) for x in (centres[i % 6] + spread * draw.normal(size=size)) * draw.choice([0.1, 0.5, 2])], int(draw.integers(4))) for i in range(n)]


@pytest.mark.parametrize(("size", "spread"), [(3, 0.05), (24, 0.5)])
def test_same_as_a_plain_search(spark, size, spread):
    """With tight groups, where the sorted lists rule most vectors out, and with wide ones."""
    rows = some_vectors(500, size, spread)
    rows += [(1000, rows[0][1], 1), (1001, rows[0][1], 2), (1002, [0.0] * size, 1), (1003, [0.5] * (size + 1), 1), (1004, [0.25] * (size + 1), 1), (1005, [0.1] * (size + 1), 2)]
    rows += [(2000, None, 1), (2010, [1.0, None, 1.0], 2), (2020, [float("nan")] * size, 1), (2030, [float("inf")] * size, 1), (2040, [1.0] * size, None), (2050, [], 1)]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, part_rows=150)
    assert {tuple(r) for r in got.collect()} == plainly(rows, lambda i: i % 10 == 0)


def test_ties_go_to_smaller_ids(spark):
    rows = [(0, [1.0], 1), (5, [1.0], 1)] + [(i, [0.5], 2) for i in range(10, 40)]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.negative_id) for r in got) == [(i + 1, i + 10) for i in range(10)]


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []


def test_sorted_lists_lose_no_vector_and_rule_most_out():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(2000, 4)) * 256)
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = Bucket.of(np.arange(2000), np.zeros(2000), vectors, lengths)
    score = 0.9 * lengths[7] * lengths.max()
    places = bucket.reaching(vectors[7], score)
    assert set(np.flatnonzero(vectors @ vectors[7] >= score)) <= set(places)
    assert len(places) < 400
    assert bucket.reaching(vectors[7], 2 * lengths[7] * lengths.max()) is None
