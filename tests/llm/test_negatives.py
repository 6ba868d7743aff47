"""Hard negatives match a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import negatives

ROWS = "vec_id long, embedding array<float>, label int, own string, rank int"


@pytest.mark.parametrize("m, k, n", [(70, 65, 131), (33, 64, 40), (1, 100, 3), (20, 0, 5)])
@pytest.mark.parametrize("size", [1 << 10, 1 << 26])
def test_recursive_product_is_exact(m, k, n, size):
    random = np.random.default_rng(m)
    a, b = random.integers(-size, size, (m, k)), random.integers(-size, size, (k, n))
    assert (negatives.strassen(a, b) == a @ b).all()


def plain_search(rows):
    sound = {r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in rows
             if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    out = []
    for anchor in [i for i in sound if i % 5 == 0]:
        label, own = sound[anchor]
        order = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in sound.items() if i != anchor)
        for score, positive, _ in [x for x in order if x[2] == label][:5]:
            fits = [x for x in order if x[2] != label and -50 * score <= -100 * x[0] <= -95 * score][:3]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_match_a_plain_search(spark, monkeypatch):
    pick = random.Random(3)
    # Vectors made up for the test, with ties, broken values and different lengths.
    rows = [(i, [pick.choice([-1.0, 0.25, 0.5, 0.75, 1.0]) for _ in range(pick.choice([6, 6, 6, 4]))], pick.randrange(4), "x", 7)
            for i in range(260)]
    rows += [(300, None, 1, "x", 7), (305, [None, 1.0], 1, "x", 7), (310, [float("nan")], 1, "x", 7),
             (315, [float("inf")], 1, "x", 7), (320, [1.0] * 6, None, "x", 7), (325, [], 2, "x", 7)]
    for name, value in (("ANCHORS_A_TILE", 20), ("CANDIDATES_A_TILE", 70), ("SCORES_AT_ONCE", 16)):
        monkeypatch.setattr(negatives, name, value)
    frame = spark.createDataFrame(rows, ROWS)
    expected = plain_search(rows)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 300
    # Repeated rows count once.
    twice = negatives.hard_negatives(frame.union(frame), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], ROWS)
    assert negatives.hard_negatives(empty, F.col("vec_id") % 5 == 0).collect() == []
    alone = spark.createDataFrame([(5, [1.0], 1, "x", 7)], ROWS)
    assert negatives.hard_negatives(alone, F.col("vec_id") % 5 == 0).collect() == []
