"""Cost index series: rounding, fixed-width matrices, country by process means, quantiles.

A series is one country and process's readings numbered by ``seq`` (dense,
0-based).  Matrices lay a series out row by row at a fixed width; series whose
length does not fill whole rows are set aside in a quarantine list rather than
padded or cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_even
from tessera.operators.grid import matrix_misfits, round_measures, to_matrix
from tessera.sources.tables import read_table, table_path, write_table

QUARTER_WIDTH = 4
YEAR_WIDTH = 12
QUANTILES = (0.1, 0.5, 0.9)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Readings of a series that are repaired together; a longer series spreads over several tasks.
REPAIR_BLOCK = 100_000


def rounded_readings_of(readings: DataFrame) -> DataFrame:
    """``point_id, value`` with the value rounded half-even to two decimals."""
    return round_measures(readings.select("point_id", "value"), ["value"], 2)


def quarter_matrix_of(readings: DataFrame, width: int = QUARTER_WIDTH) -> DataFrame:
    """``series_id, row_id, c0..c{width-1}``: readings as stored, ``width`` per row."""
    return to_matrix(readings, ["series_id"], "seq", "value", width)


def year_matrix_of(readings: DataFrame, width: int = YEAR_WIDTH) -> DataFrame:
    """``series_id, row_id, country, process, c0..c11`` of rounded readings."""
    rounded = readings.withColumn("value", round_half_even("value", 2))
    matrix = to_matrix(rounded, ["series_id"], "seq", "value", width, carry=["country", "process"])
    return matrix.select("series_id", "row_id", "country", "process",
                         *[f"c{j}" for j in range(width)])


def misfit_series_of(readings: DataFrame, width: int = YEAR_WIDTH) -> DataFrame:
    """``series_id, length`` of series that do not fill whole rows of ``width``."""
    return matrix_misfits(readings, ["series_id"], width)


def country_process_means_of(readings: DataFrame, countries: DataFrame,
                             processes: DataFrame) -> DataFrame:
    """``country, <one column per listed process>``: mean reading, rounded half-even.

    Readings are reduced to one mean per country and process by a partial
    aggregate before the pivot, so the pivot sees at most countries x processes
    rows.  Every listed country appears, with NULLs where it has no readings.
    """
    names = [r.process for r in processes.orderBy("ord").select("process").collect()]
    means = (readings.groupBy("country", "process").agg(F.avg("value").alias("mean"))
                     .withColumn("mean", round_half_even("mean", 2)))
    wide = means.groupBy("country").pivot("process", names).agg(F.max("mean"))
    return (countries.select("country").join(wide, "country", "left")
                     .select("country", *[F.col(f"`{n}`").cast("double").alias(n) for n in names]))


def monthly_index_of(readings: DataFrame) -> DataFrame:
    """``country, process, month, readings, mean_value``: each month's mean over all series."""
    return (readings.where(F.col("value").isNotNull())
                    .groupBy("country", "process", F.trunc("measured_at", "month").alias("month"))
                    .agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value")))


def repaired_readings_of(readings: DataFrame, block: int = REPAIR_BLOCK) -> DataFrame:
    """``point_id, series_id, seq, value, filled``: missing readings filled from their neighbours.

    A gap is bridged by the straight line over ``seq`` between the nearest readings on
    each side; before the first and after the last one, that reading holds.  A series
    without any reading stays NULL.  Each block of a series looks for neighbours in its
    own rows first, then in the edge readings of the blocks before and after it.
    """
    rows = readings.select("point_id", "series_id", "seq", "value", F.floor(F.col("seq") / block).alias("block"))
    known = F.when(F.col("value").isNotNull(), F.struct("seq", "value"))
    edges = rows.groupBy("series_id", "block").agg(F.min(known).alias("first"), F.max(known).alias("last"))
    series = Window.partitionBy("series_id")
    upto, beyond = Window.unboundedPreceding, -1
    outside = edges.select(
        F.col("series_id").alias("_series"), F.col("block").alias("_block"),
        F.last("last", True).over(series.orderBy("block").rowsBetween(upto, beyond)).alias("left"),
        F.last("first", True).over(series.orderBy(F.desc("block")).rowsBetween(upto, beyond)).alias("right"))
    here = Window.partitionBy("series_id", "block")
    near = rows.withColumns({"before": F.last(known, True).over(here.orderBy("seq")),
                             "after": F.last(known, True).over(here.orderBy(F.desc("seq")))})
    joined = near.join(outside, F.col("series_id").eqNullSafe(F.col("_series")) & F.col("block").eqNullSafe(F.col("_block")), "left")
    a, b = F.coalesce("before", "left"), F.coalesce("after", "right")
    way = F.try_divide(F.col("seq") - a["seq"], b["seq"] - a["seq"])
    line = a["value"] + (b["value"] - a["value"]) * way
    value = F.coalesce("value", line, a["value"], b["value"])
    return joined.select("point_id", "series_id", "seq", value.alias("value"),
                         (F.col("value").isNull() & value.isNotNull()).alias("filled"))


def cost_quantiles_of(readings: DataFrame) -> DataFrame:
    """``process, readings, p10, p50, p90``: approximate quantiles of non-NULL readings.

    ``percentile_approx`` keeps a mergeable summary per task, so a process with a
    third of all readings is summarised in parallel, not sorted in one task.
    """
    q = F.percentile_approx("value", list(QUANTILES), QUANTILE_ACCURACY)
    return (readings.where(F.col("value").isNotNull())
                    .groupBy("process")
                    .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
                    .select("process", "readings", F.col("_q")[0].alias("p10"),
                            F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


# -- (spark, data_dir) entry points --------------------------------------------------

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cost_series")


def rounded_readings(spark, data_dir):
    return rounded_readings_of(_readings(spark, data_dir))


def quarter_matrix(spark, data_dir):
    return quarter_matrix_of(_readings(spark, data_dir))


def monthly_index(spark, data_dir):
    return monthly_index_of(_readings(spark, data_dir))


def repaired_readings(spark, data_dir):
    """Write the repaired series as a table and return it."""
    return write_table(repaired_readings_of(_readings(spark, data_dir)),
                       table_path(spark, "repaired_readings", data_dir, "table"))


def cost_index_matrix(spark, data_dir):
    """Write the twelve-wide matrix and the quarantine list; return the matrix table."""
    readings = _readings(spark, data_dir)
    write_table(misfit_series_of(readings), table_path(spark, "cost_index_matrix", data_dir, "quarantine"))
    return write_table(year_matrix_of(readings), table_path(spark, "cost_index_matrix", data_dir, "matrix"))


def country_process_means(spark, data_dir):
    return country_process_means_of(_readings(spark, data_dir), read_table(spark, data_dir, "country_list"),
                                    read_table(spark, data_dir, "process_list"))


def cost_quantiles(spark, data_dir):
    return cost_quantiles_of(_readings(spark, data_dir))


# -- Reference SQL (DuckDB dialect) --------------------------------------------------

ROUNDED_READINGS_SQL = "SELECT point_id, round_even(value * 100, 0) / 100 AS value FROM cost_series"

QUARTER_MATRIX_SQL = """
WITH kept AS (SELECT series_id FROM cost_series GROUP BY series_id HAVING count(*) % 4 = 0)
SELECT series_id, (seq // 4)::BIGINT AS row_id,
  max(value) FILTER (WHERE seq % 4 = 0) AS c0, max(value) FILTER (WHERE seq % 4 = 1) AS c1,
  max(value) FILTER (WHERE seq % 4 = 2) AS c2, max(value) FILTER (WHERE seq % 4 = 3) AS c3
FROM cost_series JOIN kept USING (series_id)
GROUP BY series_id, seq // 4
"""

COST_INDEX_MATRIX_SQL = """
WITH kept AS (SELECT series_id FROM cost_series GROUP BY series_id HAVING count(*) % 12 = 0),
r AS (SELECT series_id, seq, country, process, round_even(value * 100, 0) / 100 AS value
      FROM cost_series JOIN kept USING (series_id))
SELECT series_id, (seq // 12)::BIGINT AS row_id, any_value(country) AS country,
       any_value(process) AS process,
""" + ",\n".join(f"  max(value) FILTER (WHERE seq % 12 = {j}) AS c{j}" for j in range(12)) + """
FROM r GROUP BY series_id, seq // 12
"""

COUNTRY_PROCESS_MEANS_SQL = """
WITH m AS (SELECT country, process, round_even(avg(value) * 100, 0) / 100 AS mean
           FROM cost_series GROUP BY country, process)
SELECT c.country,
""" + ",\n".join(
    f"  max(mean) FILTER (WHERE m.process = '{p}') AS {p}" for p in (
        "ASSEMBLY", "WELDING", "FORGE", "STAMPING", "SAND_CAST", "DIE_CAST", "CNC_TURN",
        "CNC_MILL", "GRINDING", "HEAT_TREAT", "PLATING", "POWDER_COAT")) + """
FROM country_list c LEFT JOIN m ON m.country = c.country
GROUP BY c.country
"""

MONTHLY_INDEX_SQL = """
SELECT country, process, date_trunc('month', measured_at)::DATE AS month, count(*)::BIGINT AS readings,
       avg(value) AS mean_value
FROM cost_series WHERE value IS NOT NULL GROUP BY ALL
"""

REPAIRED_READINGS_SQL = """
WITH known AS (SELECT series_id, seq, value FROM cost_series WHERE value IS NOT NULL),
near AS (
  SELECT c.*, a.seq AS s0, a.value AS v0, b.seq AS s1, b.value AS v1
  FROM cost_series c ASOF LEFT JOIN known a ON c.series_id = a.series_id AND c.seq >= a.seq
  ASOF LEFT JOIN known b ON c.series_id = b.series_id AND c.seq <= b.seq
)
SELECT point_id, series_id, seq,
       coalesce(value, v0 + (v1 - v0) * (seq - s0) / nullif(s1 - s0, 0), v0, v1) AS value,
       value IS NULL AND coalesce(v0, v1) IS NOT NULL AS filled
FROM near
"""
