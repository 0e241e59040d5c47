"""Missing cost readings filled from their neighbours."""

import conftest
import pytest
from helpers import assert_matches_sql, duck

from tessera.plans import costs


@pytest.mark.parametrize("block", [3, costs.REPAIR_BLOCK])
def test_matches_sql(spark, sf_dir, block):
    repaired = costs.repaired_readings_of(costs._readings(spark, sf_dir), block)
    assert assert_matches_sql(repaired, duck(sf_dir), costs.REPAIRED_READINGS_SQL) > 0


@pytest.mark.parametrize("block", [1, 2, 100])
def test_gaps_edges_and_empty_series(spark, block):
    series = {1: [None, 2.0, None, None, 5.0, 1.0, None], 2: [None, None], 3: [4.0]}
    rows = [(s * 100 + i, s, i, v) for s, values in series.items() for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows, "point_id long, series_id long, seq long, value double")
    once = costs.repaired_readings_of(readings, block)
    got = {r.point_id: (r.value, r.filled) for r in once.collect()}
    assert [got[100 + i] for i in range(7)] == [(2.0, True), (2.0, False), (3.0, True), (4.0, True), (5.0, False), (1.0, False), (1.0, True)]
    assert [got[200], got[201], got[300]] == [(None, False), (None, False), (4.0, False)]
    again = costs.repaired_readings_of(once, block).collect()
    assert {r.point_id: r.value for r in again} == {k: v for k, (v, _) in got.items()}


def test_odd_rows_do_not_fail(spark, odd_dir):
    readings = costs._readings(spark, odd_dir)
    assert costs.repaired_readings_of(readings).count() == readings.count()
