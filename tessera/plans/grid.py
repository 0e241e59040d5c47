"""The country by process grid with a seeded measure.

Rows come from ``country_list``, columns from ``process_list``.  The measure is a
uniform value fixed by a seed and the pair's codes (see
``tessera.functions.numeric.uniform_unit``), so it is the same on every run,
partitioning and retry.  Both lists are small fixed dimension tables; the grid
is their product, and the process list is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_even
from tessera.operators.grid import dimension_grid, with_uniform
from tessera.operators.shares import cumulative_bands
from tessera.sources.tables import read_table, table_path, write_table

SEED = 42
LOW = 0.5
HIGH = 6.0


def pairs_of(countries: DataFrame, processes: DataFrame) -> DataFrame:
    """``country, country_ord, process, process_ord``: every pair, values as stored."""
    rows = countries.select("country", F.col("ord").alias("country_ord"))
    cols = processes.select("process", F.col("ord").alias("process_ord"))
    return dimension_grid(rows, cols).select("country", "country_ord", "process", "process_ord")


def seeded_values_of(countries: DataFrame, processes: DataFrame, seed: int = SEED,
                     low: float = LOW, high: float = HIGH) -> DataFrame:
    """``country, process, value``: the unrounded uniform measure in [low, high)."""
    grid = with_uniform(pairs_of(countries, processes), ["country", "process"], low, high, seed)
    return grid.select("country", "process", "value")


def rounded_grid_of(countries: DataFrame, processes: DataFrame, seed: int = SEED,
                    low: float = LOW, high: float = HIGH) -> DataFrame:
    """``country, country_ord, process, process_ord, value`` with the value at two decimals."""
    grid = with_uniform(pairs_of(countries, processes), ["country", "process"], low, high, seed)
    return grid.withColumn("value", round_half_even("value", 2))


def wide_grid_of(grid: DataFrame, processes: DataFrame) -> DataFrame:
    """One row per country in list order, one value column per process in list order.

    The column names come from the (small, fixed) process list; only those names
    reach the driver, to fix the output schema.
    """
    names = [r.process for r in processes.orderBy("ord").select("process").collect()]
    return (grid.groupBy("country", "country_ord")
                .pivot("process", names).agg(F.max("value"))
                .orderBy("country_ord"))


def country_totals_of(countries: DataFrame, processes: DataFrame) -> DataFrame:
    """``country, total, processes``: sum of the rounded measure per country."""
    grid = rounded_grid_of(countries, processes)
    return grid.groupBy("country").agg(F.sum("value").alias("total"),
                                       F.count(F.lit(1)).alias("processes"))


def process_shares_of(countries: DataFrame, processes: DataFrame) -> DataFrame:
    """``country, process, value, share, parent_share`` of the rounded grid."""
    grid = rounded_grid_of(countries, processes)
    totals = grid.groupBy("country").agg(F.sum("value").alias("_country_total"))
    whole = totals.agg(F.sum("_country_total")).scalar()
    return (grid.join(totals, "country")
                .select("country", "process", "value",
                        F.try_divide(F.col("value"), F.col("_country_total")).alias("share"),
                        F.try_divide(F.col("_country_total"), whole).alias("parent_share")))


def value_bands_of(countries: DataFrame, processes: DataFrame) -> DataFrame:
    """``country, process, share, band_lo, band_hi, stack_index``, processes in list order."""
    grid = rounded_grid_of(countries, processes)
    totals = grid.groupBy("country").agg(F.sum("value").alias("_country_total"))
    shares = (grid.join(totals, "country")
                  .withColumn("share", F.try_divide(F.col("value"), F.col("_country_total"))))
    stacked = cumulative_bands(shares, "country", [F.col("process_ord")])
    return stacked.select("country", "process", "share", "band_lo", "band_hi", "stack_index")


# -- (spark, data_dir) entry points --------------------------------------------------

def _lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "country_list"), read_table(spark, data_dir, "process_list")


def dimension_pairs(spark, data_dir):
    return pairs_of(*_lists(spark, data_dir))


def seeded_values(spark, data_dir):
    return seeded_values_of(*_lists(spark, data_dir))


def country_process_grid(spark, data_dir):
    """Write the rounded grid in long and wide form; return the long table."""
    countries, processes = _lists(spark, data_dir)
    grid = rounded_grid_of(countries, processes)
    long_table = write_table(grid, table_path(spark, "country_process_grid", data_dir, "long"))
    write_table(wide_grid_of(long_table, processes),
                table_path(spark, "country_process_grid", data_dir, "wide"))
    return long_table


def country_totals(spark, data_dir):
    return country_totals_of(*_lists(spark, data_dir))


def process_shares(spark, data_dir):
    return process_shares_of(*_lists(spark, data_dir))


def value_bands(spark, data_dir):
    return value_bands_of(*_lists(spark, data_dir))


# -- Reference SQL (DuckDB dialect) --------------------------------------------------

_GRID_SQL = """
WITH g AS (
  SELECT c.country, c.ord AS country_ord, p.process, p.ord AS process_ord,
         0.5 + 5.5 * (('0x' || substr(md5('42|' || c.country || '|' || p.process), 1, 8))::UBIGINT
                      / 4294967296.0) AS raw
  FROM country_list c CROSS JOIN process_list p
), r AS (SELECT *, round_even(raw * 100, 0) / 100 AS value FROM g)
"""

DIMENSION_PAIRS_SQL = """
SELECT c.country, c.ord AS country_ord, p.process, p.ord AS process_ord
FROM country_list c CROSS JOIN process_list p
"""

SEEDED_VALUES_SQL = _GRID_SQL + "SELECT country, process, raw AS value FROM g"

COUNTRY_PROCESS_GRID_SQL = _GRID_SQL + \
    "SELECT country, country_ord, process, process_ord, value FROM r"

COUNTRY_TOTALS_SQL = _GRID_SQL + \
    "SELECT country, sum(value) AS total, count(*)::BIGINT AS processes FROM r GROUP BY country"

PROCESS_SHARES_SQL = _GRID_SQL + """
SELECT country, process, value, value / sum(value) OVER (PARTITION BY country) AS share,
       sum(value) OVER (PARTITION BY country) / sum(value) OVER () AS parent_share
FROM r
"""

VALUE_BANDS_SQL = _GRID_SQL + """
, s AS (SELECT *, value / sum(value) OVER (PARTITION BY country) AS share FROM r)
SELECT country, process, share,
  coalesce(sum(share) OVER (PARTITION BY country ORDER BY process_ord
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS band_lo,
  coalesce(sum(share) OVER (PARTITION BY country ORDER BY process_ord
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + share AS band_hi,
  (count(*) OVER (PARTITION BY country)
   - row_number() OVER (PARTITION BY country ORDER BY process_ord))::BIGINT AS stack_index
FROM s
"""
