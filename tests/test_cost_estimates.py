"""Estimates for the holes of the cost matrix."""

import numpy as np
import pytest

from tessera.plans import cost_estimates


def test_holes_are_filled_from_row_and_column(spark):
    # Made-up readings: XC has none, and XB none for CUTTING.
    rows = [("XA", "BENDING", 2.0), ("XA", "BENDING", 4.0), ("XA", "CUTTING", 5.0), ("XB", "BENDING", 1.0), ("XB", "CUTTING", None)]
    frame = lambda name, values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    lists = frame("country", ["XA", "XB", "XC"]), frame("process", ["BENDING", "CUTTING"])
    readings = spark.createDataFrame(rows, "country string, process string, value double")
    got = {(r.country, r.process): r for r in cost_estimates.estimated_costs_of(readings, *lists).collect()}
    assert len(got) == 6
    assert {k: (r.readings, r.cost) for k, r in got.items() if not r.estimated} == {
        ("XA", "BENDING"): (2, 3.0), ("XA", "CUTTING"): (1, 5.0), ("XB", "BENDING"): (1, 1.0)}
    # At the least sum, no effect (XA, XB, bending, cutting) can change: each equals its costs' sum of errors.
    effects = np.linalg.solve([[3, 0, 1, 1], [0, 2, 1, 0], [1, 1, 3, 0], [1, 0, 0, 2]], [2, -2, -2, 2])
    assert got["XB", "CUTTING"].cost == pytest.approx(3 + effects[1] + effects[3]) and got["XB", "CUTTING"].readings == 0
    assert got["XC", "BENDING"].cost == pytest.approx(3 + effects[2])
    empty = cost_estimates.estimated_costs_of(readings.limit(0), *lists).collect()
    assert len(empty) == 6 and all(r.cost is None and r.estimated for r in empty)


def test_the_given_matrix_is_whole(spark, sf_dir):
    got = cost_estimates.estimated_costs(spark, sf_dir).collect()
    assert len(got) == 32 * 12 and all(r.cost is not None and r.estimated == (r.readings == 0) for r in got)
