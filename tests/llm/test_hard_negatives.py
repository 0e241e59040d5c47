"""Mined negatives against scoring every pair, on small invented vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives

DF = "vec_id long, embedding array<double>, label int, score string"


def mined(rows, step, positives=5, negatives=3, scale=256):
    """The expected rows by plain Python over all pairs."""
    good = [(i, [math.floor(scale * c) for c in v], l) for i, v, l, _ in rows
            if i is not None and l is not None and v and all(c is not None and math.isfinite(c) for c in v)]
    out = set()
    for anchor in {r[0]: r for r in reversed(good) if r[0] % step == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(anchor[1], v)), i, l) for i, v, l in good if i != anchor[0] and len(v) == len(anchor[1]))
        for p, positive, _ in [s for s in scored if s[2] == anchor[2]][:positives]:
            fits = [(i, n) for n, i, l in scored if l != anchor[2] and -50 * p <= -100 * n <= -95 * p]
            out |= {(anchor[0], positive, rank, i, -p, -n) for rank, (i, n) in enumerate(fits[:negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(9)
    centres = random.normal(size=(6, 12))
    out = []
    for i in range(1500):
        c = random.integers(0, 6)
        v = centres[c] + random.normal(scale=0.7, size=12) if i % 9 else random.normal(size=12)
        out.append((i, (v * random.choice([0.2, 1, 3])).tolist(), int(c if i % 5 else random.integers(0, 6)), "x"))
    out += [(1500 + i, out[i * 10][1], out[i * 10 + 1][2], "x") for i in range(60)]  # ties
    odd = [(2000, None, 1), (2010, [1.0] * 11 + [None], 1), (2020, [1.0] * 11 + [math.nan], 1), (2030, [math.inf] * 12, 1), (2040, [1.0] * 12, None),
           (2050, [0.0] * 12, 1), (2060, [], 1), (None, [1.0] * 12, 1), (2070, [1.0, 2.0], 1), (2080, [1.0, 1.9], 1), (2090, [1.2, 1.4], 2)]
    return out + [(*r, "x") for r in odd]


@pytest.mark.parametrize("tile", [1 << 15, 60])
def test_negatives_match_all_pairs(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "GROUP", 16)
    df = spark.createDataFrame(rows, DF).repartition(3)
    got = hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 500 and set(found) == mined(rows, 10)


def test_large_components_and_few_rows(spark):
    rows = [(0, [3e8, 1e9], 1, ""), (1, [3e8, 1e9], 1, ""), (2, [2e8, 7e8], 2, ""), (3, [2e8, 6e8 + 0.01], 3, ""), (4, [-1e9, 1.0], 3, "")]
    df = spark.createDataFrame(rows, DF)
    expected = mined(rows, 2, scale=1)
    assert max(r[4] for r in expected) > 1 << 53
    assert {tuple(r) for r in hard_negatives.mine_negatives(df, F.col("vec_id") % 2 == 0, scale=1).collect()} == expected
    assert hard_negatives.mine_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_negatives(df.where("vec_id = 0"), F.lit(True)).count() == 0
