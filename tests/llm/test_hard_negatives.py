"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import hard_negatives
from hearth.llm.hard_negatives import Segmented, mine_hard_negatives

ROWS = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, anchors, positives=5, negatives=10):
    fixed = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = set()
    for a in anchors:
        label, own = fixed[a]
        scored = sorted((-sum(int(x * y) for x, y in zip(own, v)), i, other) for i, (other, v) in fixed.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out |= {(a, i, k, n, -p, -s) for k, (s, n, _) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("blocks", [(2_000, 50_000), (7, 40)])
def test_equals_scoring_every_pair(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((3, 13))
    rows = [(i, [float(np.float32(x)) for x in (centres[i % 3] + rng.standard_normal(13)) / 4], int(rng.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 2) for i in range(40)]
    found = mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    expected = all_pairs(rows, range(0, 340, 10))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_bounds_hold():
    rng = np.random.default_rng(2)
    x = Segmented(np.floor(rng.standard_normal((50, 21)) * 1000 + 300))
    exact = x.vectors @ x.vectors.T
    for means, deviations in x.levels:
        assert (np.abs(exact - means @ means.T) <= deviations @ deviations.T).all()


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 1.0], 1), (1, [1.0, 0.9], 1), (2, [1.0, 0.5], 2), (2, [1.0, 0.5], 2), (3, None, 1), (4, [1.0, None], 1),
            (5, [nan, 1.0], 1), (6, [1.0, 1.0], None), (None, [1.0, 1.0], 2), (7, [], 2), (8, [0.6], 2), (9, [1e30, 1.0], 1)]
    df = spark.createDataFrame(rows, ROWS).selectExpr("*", "1 as id", "2 as x", "'n' as rank", "3 as anchor")
    found = [tuple(r)[:4] for r in mine_hard_negatives(df, F.col("vec_id") == 0).collect()]
    assert found == [(0, 1, 1, 2), (0, 1, 2, 8)]
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(df, F.lit(False)).count() == 0
