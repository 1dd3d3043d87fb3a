"""Hard negatives against a plain Python version, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmart.llm import negatives

COLUMNS = "vec_id bigint, label int, embedding array<float>"


def mined(rows):
    known = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            known[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    out = []
    for anchor, (label, v) in known.items():
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, (other, w) in known.items() if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            fit = [s for s in scores if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            out += [(anchor, i, k + 1, n[1], -positive, -n[0]) for k, n in enumerate(fit)]
    return sorted(out)


def found(spark, rows):
    vectors = spark.createDataFrame(rows, COLUMNS).withColumns({"slot": F.lit("x"), "score": F.lit("y"), "n": F.lit(1)})
    return sorted(tuple(r) for r in negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect())


def vectors(n, seed=1, spread=0.6):
    draw = np.random.default_rng(seed)
    centre = draw.normal(size=(4, 8))
    labels = draw.integers(0, 4, n)
    return [(i, int(k), (centre[k] * draw.integers(0, 2) + draw.normal(size=8) * spread).tolist()) for i, k in enumerate(labels)]


@pytest.mark.parametrize("values", [1 << 19, 200])  # one tile, and many
def test_mines_as_one_by_one(spark, monkeypatch, values):
    monkeypatch.setattr(negatives, "TILE_VALUES", values)
    monkeypatch.setattr(negatives, "CELLS", 500)
    rows = vectors(120)
    rows += [(200 + i, i % 2, rows[5][2]) for i in range(30)]  # equal scores
    rows += [rows[10], rows[10], (None, 1, rows[0][2]), (300, None, rows[0][2]), (305, 1, None), (306, 1, [float("nan")] * 8),
             (310, 1, [float("inf")] * 8), (315, 2, [None] + [1.0] * 7), (320, 2, [1.5, -0.2]), (325, 3, [0.0] * 8), (330, 9, rows[3][2])]
    expected = mined(rows)
    assert len(expected) > 100 and found(spark, rows) == expected


def test_few_rows(spark):
    assert found(spark, []) == [] and found(spark, [(0, 1, [1.0])]) == []
    assert found(spark, [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.75])]) == [(0, 1, 1, 2, 65536, 49152)]


def test_products_beyond_doubles_are_exact():
    a = np.array([[2.0**27 + 1, 1.0]])
    assert negatives._products(a, a)[0, 0] == (2**27 + 1) ** 2 + 1
