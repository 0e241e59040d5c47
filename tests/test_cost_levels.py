"""Stretches of cost series, against every way to cut short ones."""

from itertools import combinations

import numpy as np
import pytest

from tessera.plans.cost_levels import level_breaks, level_breaks_of, level_cuts


def every_way(values):
    """The cuts of the least total by trying all; ties within 1e-9 go to the fewest, then the earliest."""
    n = len(values)
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    ways = [list(cuts) for k in range(n) for cuts in combinations(range(1, n), k)]
    total = lambda cuts: penalty * len(cuts) + sum(((s - s.mean()) ** 2).sum() for s in np.split(values, cuts))
    totals = [total(cuts) for cuts in ways]
    return next(cuts for cuts, t in zip(ways, totals) if t <= min(totals) + 1e-9)


def test_cuts_equal_trying_every_way():
    rng, cut = np.random.default_rng(5), 0
    for case in range(250):
        steps = rng.integers(0, 4, rng.integers(1, 4)) * 2.0
        values = np.repeat(steps, rng.integers(1, 5, len(steps)))[:11] + rng.choice([0, 0, 0.001, 0.4]) * rng.integers(-1, 2)
        if case % 3 == 0:
            values = values + rng.integers(-2, 3, len(values)) / 8
        expected = every_way(values)
        assert level_cuts(values) == expected, values
        cut += len(expected)
    assert cut > 50


def test_equally_good_cuts_go_to_the_earliest():
    # Made-up readings: the one in the middle lies exactly between the levels.
    values = np.array([0.0] * 4 + [1.0] + [2.0] * 4)
    assert level_cuts(values) == every_way(values) == [4]


def test_a_long_series_is_cut_where_it_was_made_to_jump():
    rng = np.random.default_rng(1)
    values = np.repeat([3.0, 5.0, 4.0, 7.0], 700) + rng.normal(0, 0.1, 2800)
    assert level_cuts(values) == [700, 1400, 2100]


def test_rows_of_stretches(spark):
    rows = [(1, i, v) for i, v in enumerate([1.0, 1.0, None, 1.0, 1.0, 4.0, 4.0, 4.0, 4.0, 4.0])]
    rows += [(2, 0, 2.5), (3, 0, None), (4, 0, 0.1), (4, 1, 0.1), (4, 2, 0.1)]
    got = level_breaks_of(spark.createDataFrame(rows, "series_id long, seq long, value double")).orderBy("series_id", "stretch").collect()
    assert [tuple(r)[:5] for r in got] == [(1, 0, 0, 4, 4), (1, 1, 5, 9, 5), (2, 0, 0, 0, 1), (4, 0, 0, 2, 3)]
    assert [r.level for r in got] == pytest.approx([1, 4, 2.5, 0.1]) and [r.change for r in got] == [None, 3.0, None, None]


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_stretches_hold_every_reading_once(spark, request, table):
    folder = request.getfixturevalue(table)
    got = level_breaks(spark, folder).toPandas()
    readings = spark.read.parquet(folder + "/cost_series.parquet").where("value IS NOT NULL")
    assert got["readings"].sum() == readings.count() > 0
    assert got["series_id"].nunique() == readings.select("series_id").distinct().count()
