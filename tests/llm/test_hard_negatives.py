"""Hard negatives against a direct search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.llm import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, anchor_id string"


def direct(rows, every, positives, negatives):
    """The expected rows, from all pairs."""
    kept = {}
    for i, v, label, _ in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        kept[i] = min(kept.get(i, row), row)
    out = set()
    for a, (label, v) in kept.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, (other, w) in kept.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            hard = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out |= {(a, i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(hard, 1)}
    return out


def test_inner_products_are_exact():
    rng = np.random.default_rng(1)
    for largest in (1, 130, 2**20):
        a, b = rng.integers(-largest, largest, (300, 24), endpoint=True), rng.integers(-largest, largest, (700, 24), endpoint=True)
        assert (hard_negatives.inner_products(a, b) == a @ b.T).all()


def test_equal_to_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CELL", 20)
    rng = np.random.default_rng(2)
    # Few distinct values give many ties; one label holds most rows and one vector a third of them.
    rows = [(i, [float(x) for x in rng.integers(-2, 4, 11) / 4], int(rng.choice([0, 0, 0, 1, 2])), "x") for i in range(400)]
    rows += [(400 + i, [0.5] * 11, i % 2, "x") for i in range(200)]
    rows += [
        (700, None, 1, "x"), (701, [0.1] * 11, None, "x"), (702, [0.1, None], 1, "x"), (703, [math.nan] * 11, 1, "x"),
        (704, [math.inf], 1, "x"), (705, [], 1, "x"), (710, [0.75] * 20, 2, None), (3, [0.5] * 11, 0, "x"), (None, [0.1], 1, "x"), (720, [1.0], 9, "x"),
    ]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("id") % 10 == 0, 3, 4).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == direct(rows, 10, 3, 4)


def test_an_empty_table_and_too_large_numbers(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="larger than"):
        hard_negatives.mine_hard_negatives(spark.createDataFrame([(1, [1e5], 1, ""), (2, [1e5], 1, "")], VECTORS), F.lit(True)).count()
