"""Hard negatives against brute force.  All vectors are made up for these tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.llm import hard_negatives
from retention.llm.hard_negatives import curve_places, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string, anchor int"


def _expected(rows, is_anchor, positives=5, negatives=10):
    usable = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), i, l) for i, other, l in usable if i != anchor
        )
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [x for x in scored if x[2] != label and -30 * score <= -100 * x[0] <= -90 * score]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fit[:negatives])]
    return sorted(out)


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 2), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        order = np.lexsort(curve_places(cells, bits).T[::-1])
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("at_once", [16_384, 3])
def test_all_are_found(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    draw = random.Random(at_once)
    rows = [(i, [round(draw.gauss(0.2, 0.4), 1) for _ in range(6)], draw.randrange(3), "p", 0) for i in range(400)]
    rows += [(i, rows[i - 400][1], draw.randrange(3), None, None) for i in range(400, 450)]  # equal vectors
    inf, nan = float("inf"), float("nan")
    rows += [(450, None, 1, "", 0), (500, [1.0, None], 1, "", 0), (550, [nan] * 6, 1, "", 0), (560, [inf] * 6, 2, "", 0)]
    rows += [(600, [1.0] * 6, None, "", 0), (650, [0.5, 0.5], 1, "", 0), (700, [], 1, "", 0), (750, [0.0] * 6, 2, "", 0)]
    # The extra columns carry names that the operator uses itself.
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, lambda i: i % 50 == 0)


def test_clustered_vectors(spark):
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + draw.gauss(0, 0.05) for x in centres[i % 12]], i % 5, "", 0) for i in range(3000)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 500 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, lambda i: i % 500 == 0)


def test_empty_and_too_large(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []
    large = spark.createDataFrame([(1, [1e20, 1.0], 1, "", 0)], SCHEMA)
    with pytest.raises(ValueError):
        mine_hard_negatives(large, F.lit(True))
