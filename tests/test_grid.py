"""Country by process grid, seeded measures, matrices and rounding."""

import pytest
from helpers import assert_matches_sql, duck
from pyspark.sql import functions as F

import conftest
from tessera.functions.numeric import percent_label, round_half_even, seeded_uniform
from tessera.operators.grid import dimension_grid, to_matrix
from tessera.plans import costs, grid

CASES = [
    (grid.dimension_pairs, grid.DIMENSION_PAIRS_SQL),
    (grid.seeded_values, grid.SEEDED_VALUES_SQL),
    (grid.country_totals, grid.COUNTRY_TOTALS_SQL),
    (grid.process_shares, grid.PROCESS_SHARES_SQL),
    (grid.value_bands, grid.VALUE_BANDS_SQL),
    (costs.rounded_readings, costs.ROUNDED_READINGS_SQL),
    (costs.quarter_matrix, costs.QUARTER_MATRIX_SQL),
    (costs.country_process_means, costs.COUNTRY_PROCESS_MEANS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, plan, sql):
    d = conftest.data_dir(scale)
    assert assert_matches_sql(plan(spark, d), duck(d), sql) > 0


def test_rounded_grid_and_year_matrix_match_sql(spark, sf_dir):
    con = duck(sf_dir)
    countries, processes = grid._lists(spark, sf_dir)
    assert assert_matches_sql(grid.rounded_grid_of(countries, processes), con, grid.COUNTRY_PROCESS_GRID_SQL) == 384
    assert assert_matches_sql(costs.year_matrix_of(costs._readings(spark, sf_dir)), con,
                              costs.COST_INDEX_MATRIX_SQL) > 0


def test_wide_grid_has_one_column_per_process(spark, sf_dir):
    countries, processes = grid._lists(spark, sf_dir)
    wide = grid.wide_grid_of(grid.rounded_grid_of(countries, processes), processes)
    names = [r.process for r in processes.orderBy("ord").collect()]
    assert wide.columns == ["country", "country_ord", *names]
    assert [r.country_ord for r in wide.collect()] == list(range(countries.count()))


def test_uniform_is_partition_independent(spark):
    keys = spark.createDataFrame([(c, p) for c in "ABCDEFG" for p in "xyz"], "c string, p string")
    one = keys.coalesce(1).select("c", "p", seeded_uniform(7, ["c", "p"], 0.5, 8).alias("v"))
    four = keys.repartition(4).select("c", "p", seeded_uniform(7, ["c", "p"], 0.5, 8).alias("v"))
    assert sorted(one.collect()) == sorted(four.collect())
    other = keys.select("c", "p", seeded_uniform(8, ["c", "p"], 0.5, 8).alias("v"))
    assert sorted(one.collect()) != sorted(other.collect())
    assert all(0.5 <= r.v < 8 for r in one.collect())


def test_known_uniform_value(spark):
    df = spark.createDataFrame([("AT", "WELDING")], "country string, process string")
    v = df.select(seeded_uniform(42, ["country", "process"], 0.5, 6).alias("v")).collect()[0].v
    assert v == 0.5 + 5.5 * (int("82ce8279", 16) / 2 ** 32)


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (None,), (2.675,)], "x double")
    got = [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()]
    # 2.675 * 100 is exactly 267.5 in double precision, so it rounds to even: 268.
    assert got == [0.12, 0.55, 1.01, None, 2.68]


def test_percent_labels(spark):
    df = spark.createDataFrame([(0.125,), (0.0625,), (1.0,), (0.0,)], "x double")
    rows = df.select(percent_label("x", 0).alias("a"), percent_label("x", 1).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("12%", "12.5%"), ("6%", "6.2%"), ("100%", "100.0%"), ("0%", "0.0%")]


def test_empty_dimension_gives_no_rows(spark):
    rows = spark.createDataFrame([("AT",)], "country string")
    cols = spark.createDataFrame([], "process string")
    assert dimension_grid(rows, cols).count() == 0


def test_matrix_drops_series_that_do_not_fill_rows(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(8)] + [(2, i, None) for i in range(6)],
                               "s long, i long, v double")
    m = to_matrix(df, ["s"], "i", "v", 4).orderBy("row_id").collect()
    assert [(r.s, r.row_id, r.c0, r.c3) for r in m] == [(1, 0, 0.0, 3.0), (1, 1, 4.0, 7.0)]


def test_quantiles_within_rank_error(spark, sf_dir):
    readings = costs._readings(spark, sf_dir)
    rows = costs.cost_quantiles_of(readings).collect()
    values = {}
    for r in readings.where(F.col("value").isNotNull()).select("process", "value").collect():
        values.setdefault(r.process, []).append(r.value)
    for r in rows:
        vals = sorted(values[r.process])
        n = len(vals)
        assert r.readings == n
        assert r.p10 <= r.p50 <= r.p90
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            below = sum(v < got for v in vals)
            upto = sum(v <= got for v in vals)
            assert below <= (q + 0.01) * n and upto >= (q - 0.01) * n


def test_monthly_cost_index(spark):
    from datetime import datetime

    from tessera.plans.costs import monthly_index_of
    rows = spark.createDataFrame([("XA", "BENDING", 1.0, datetime(2026, 1, 31, 23, 59)), ("XA", "BENDING", 2.0, datetime(2026, 1, 1)),
                                  ("XA", "BENDING", None, datetime(2026, 2, 1)), ("XA", "BENDING", 4.0, datetime(2026, 3, 1))],
                                 "country string, process string, value double, measured_at timestamp_ntz")
    got = [(str(r.month), r.readings, r.mean_value) for r in monthly_index_of(rows).orderBy("month").collect()]
    assert got == [("2026-01-01", 2, 1.5), ("2026-03-01", 1, 4.0)]
