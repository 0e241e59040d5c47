"""Operators on small hand-made tables with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.grid import dimension_grid, round_measures, to_matrix, with_uniform
from tessera.operators.latest import latest_per_key
from tessera.operators.shares import (
    category_share, cumulative_bands, drilldown_share, group_total, percent_labels)

# Two-level shares invented for this test: 20 units, 8 of them on red.
BREAKDOWN = [("red", "small", 0, 2), ("red", "mid", 1, 5), ("red", "large", 2, 1), ("blue", None, 0, 12)]

EXPECTED = {
    ("red", "small"): (0.25, 0.00, 0.25, 2, "25%", "40.0%"),
    ("red", "mid"): (0.625, 0.25, 0.875, 1, "62%", "40.0%"),
    ("red", "large"): (0.125, 0.875, 1.00, 0, "12%", "40.0%"),
    ("blue", None): (1.00, 0.00, 1.00, 0, "100%", "60.0%"),
}


@pytest.fixture()
def breakdown(spark):
    return spark.createDataFrame(BREAKDOWN, "parent string, child string, ord long, weight long")


def test_two_level_breakdown(breakdown):
    split = drilldown_share(breakdown, "parent", ["child", "ord"], weight="weight")
    stacked = cumulative_bands(split, "parent", [F.col("ord")])
    labelled = percent_labels(stacked, {"label": ("share", 0), "parent_label": ("parent_share", 1)})
    got = {(r.parent, r.child): r for r in labelled.collect()}
    assert set(got) == set(EXPECTED)
    for k, (share, lo, hi, idx, label, parent_label) in EXPECTED.items():
        r = got[k]
        assert r.share == pytest.approx(share, abs=1e-12)
        assert r.band_lo == pytest.approx(lo, abs=1e-12)
        assert r.band_hi == pytest.approx(hi, abs=1e-12)
        assert (r.stack_index, r.label, r.parent_label) == (idx, label, parent_label)


def test_focus_keeps_the_whole(breakdown):
    rows = drilldown_share(breakdown, "parent", "child", focus="red", weight="weight").collect()
    assert {r.child for r in rows} == {"small", "mid", "large"}
    assert all(r.parent_share == pytest.approx(0.4) for r in rows)


def test_category_share_rules(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), (None, 3.0), ("b", 0.0)], "c string, w double")
    counted = {r.c: (r.rows, r.share) for r in category_share(df, "c").collect()}
    assert counted == {"a": (2, 0.5), None: (1, 0.25), "b": (1, 0.25)}
    weighted = {r.c: (r.rows, r.share) for r in category_share(df, "c", weight="w").collect()}
    assert weighted == {"a": (1.0, 0.25), None: (3.0, 0.75), "b": (0.0, 0.0)}
    zero = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "c string, w double")
    assert all(r.share is None for r in category_share(zero, "c", weight="w").collect())


def test_group_total(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (2, None)], "k long, w double")
    got = {r.k: (r.total, r.rows, r.weighted) for r in group_total(df, ["k"], "w").collect()}
    assert got == {1: (2.0, 2, 1), 2: (0.0, 1, 0)}


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x")],
                               "k long, t long, v string")
    got = {r.k: (r.t, r.v) for r in latest_per_key(df.repartition(3), "k", "t").collect()}
    assert got == {1: (3, "c"), 2: (5, "x")}


def test_country_process_grid_shape(spark):
    countries = spark.createDataFrame([("XA",), ("XB",), ("XC",)], "country string")
    processes = spark.createDataFrame([("BENDING",), ("DRAWING",)], "process string")
    values = round_measures(with_uniform(dimension_grid(countries, processes), ["country", "process"], 0.5, 6, seed=1), ["value"])
    rows = values.collect()
    assert len(rows) == len({(r.country, r.process) for r in rows}) == 6
    assert all(0.5 <= r.value <= 6 and round(r.value, 2) == r.value for r in rows)



def test_reshape_fifteen_draws(spark):
    draws = with_uniform(spark.range(15).withColumnRenamed("id", "idx").withColumn("g", F.lit(0)),
                         ["idx"], 0.5, 8, seed=3)
    draws = round_measures(draws, ["value"])
    matrix = to_matrix(draws, ["g"], "idx", "value", 3).orderBy("row_id").collect()
    assert len(matrix) == 5
    seven = draws.where("idx = 7").collect()[0].value
    assert matrix[2].c1 == seven
    assert all(0.5 <= v <= 8 for r in matrix for v in (r.c0, r.c1, r.c2))
