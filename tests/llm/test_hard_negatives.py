"""Hard negatives compared with scoring every pair of vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from anamnesis.llm import hard_negatives
from anamnesis.llm.hard_negatives import mine_hard_negatives

_ROWS = "vec_id long, embedding array<double>, label int, score double, query string, rank long"


def expected(rows, step):
    known = {}
    for vec_id, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in vector):
            known.setdefault(vec_id, ([math.floor(256 * x) for x in vector], label))
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, (vector, label) in known.items():
        if anchor % step:
            continue
        scored = sorted((-score(vector, v), i, other) for i, (v, other) in known.items() if i != anchor)
        for positive, p, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [x for x in scored if x[2] != label and 30 * -positive <= 100 * -x[0] <= 90 * -positive][:10]
            for rank, (negative, n, _) in enumerate(fitting, 1):
                yield anchor, p, rank, n, -positive, -negative


@pytest.mark.parametrize("at_once", [hard_negatives.ANCHORS_AT_ONCE, 7])
def test_results_equal_scoring_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    rng = random.Random(1)
    # Made up for the test: clusters with many equal scores, a common vector, odd components and lengths.
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [round(x + rng.gauss(0, 0.2), 1) for x in centres[i % 5]], rng.randrange(4)) for i in range(700)]
    rows += [(i, [0.5] * 6, i % 2) for i in range(700, 800)]
    rows += [(800, None, 1), (801, [0.1, None], 1), (802, [float("nan")] * 6, 1), (803, [float("inf")], 1),
             (804, [1.0, 2.0], None), (810, [0.9, 0.9], 2), (820, [], 3), (830, [-0.5] * 6, 77), rows[0], rows[10]]
    vectors = spark.createDataFrame([(*r, 0.5, "x", 3) for r in rows], _ROWS)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 10))


def test_large_components_are_scored_exactly(spark):
    rows = [(i, [1e6 + i, 3e6 - 7 * i, 0.001 * i], i % 2) for i in range(30)]
    vectors = spark.createDataFrame([(*r, 0.5, "x", 3) for r in rows], _ROWS)
    # Scores of neighbours differ by less than a double of their size can tell.
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, low_percent=30, high_percent=100).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    assert found and all(r.negative_score == sum(a * b for a, b in zip(whole[r.anchor_id], whole[r.negative_id]))
                         for r in found)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], _ROWS), F.col("vec_id") % 10 == 0).collect() == []
