"""The country by process cost matrix without holes: missing costs estimated from the rest of their row and column."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table, table_path, write_table


def with_estimates(pairs: pd.DataFrame) -> pd.DataFrame:
    """Fill missing costs with the mean cost plus an effect of the country and one of the process.

    The effects fit the measured costs by least squares, with their own squares added, which keeps those small
    that few costs speak for.
    """
    known = pairs["cost"].notna().to_numpy()
    sides = np.hstack([pd.get_dummies(pairs[c]).to_numpy(float) for c in ("country", "process")])
    mean = pairs["cost"].mean()
    fitted = sides[known]
    effects = np.linalg.solve(fitted.T @ fitted + np.eye(sides.shape[1]), fitted.T @ (pairs["cost"][known].to_numpy(float) - mean))
    return pairs.assign(cost=pairs["cost"].where(known, mean + sides @ effects), estimated=~known)


def estimated_costs_of(readings: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """``country, process, readings, cost, estimated`` for every listed pair; all costs are NULL if nothing is measured.

    Readings are averaged by Spark; the fit sees one row per listed pair.
    """
    means = readings.where("value IS NOT NULL").groupBy("country", "process").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("cost"))
    pairs = countries.select("country").crossJoin(processes.select("process")).join(means, ["country", "process"], "left").select(
        "country", "process", F.coalesce("readings", F.lit(0)).alias("readings"), "cost")
    filled = pairs.groupBy().applyInPandas(
        with_estimates, "country string, process string, readings long, cost double, estimated boolean")
    return filled.withColumn("cost", F.when(~F.isnan("cost"), F.col("cost")))


# -- (spark, data_dir) entry points --------------------------------------------------

def estimated_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed matrix and return it."""
    lists = (read_table(spark, data_dir, name) for name in ("country_list", "process_list"))
    return write_table(estimated_costs_of(read_table(spark, data_dir, "cost_series"), *lists),
                       table_path(spark, "estimated_costs", data_dir, "matrix"))
