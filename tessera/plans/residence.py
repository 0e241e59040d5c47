"""Poll answers by where respondents lived, and weighted to the population.

The panel registry tells where a person lived from a date on.  Its entries become
periods that end with the person's next entry, so each response meets at most one.
Everything after that join works on counts or weights per cell, whose number is set
by the country and band lists.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import trim_blanks
from tessera.plans.polls import current_responses, normalized_answer
from tessera.sources.tables import read_table, table_path, write_table

# How often weights are fitted to the bands and then to the areas.
FITTING_ROUNDS = 50


def with_home(responses: DataFrame, registry: DataFrame, countries: DataFrame) -> DataFrame:
    """``responses`` with ``country`` and ``area`` of the respondent's home at ``submitted_at``.

    Both are NULL for anonymous responses, before a person's first entry, and where the
    entry's country is NULL or not in the list.
    """
    entries = (registry.where("respondent_id IS NOT NULL AND since IS NOT NULL")
                       .groupBy("respondent_id", "since").agg(F.max("country").alias("code")))
    until = F.lead("since").over(Window.partitionBy("respondent_id").orderBy("since"))
    periods = entries.select(F.col("respondent_id").alias("_person"), F.col("since").alias("_since"),
                             until.alias("_until"), "code")
    listed = countries.select("country", "area")
    homes = periods.join(listed, periods["code"] == listed["country"]).drop("code")
    lived = ((F.col("respondent_id") == F.col("_person")) & (F.col("_since") <= F.col("submitted_at"))
             & (F.col("_until").isNull() | (F.col("submitted_at") < F.col("_until"))))
    return responses.join(homes, lived, "left").drop("_person", "_since", "_until")


def area_report_of(responses: DataFrame, registry: DataFrame, countries: DataFrame) -> DataFrame:
    """``level, area, country, answer, rows, share``: answers per country, per area and in all.

    Responses without a known home form a place of their own, with a NULL area and country.
    """
    current = current_responses(responses, ["respondent_id", "answer"])
    counts = (with_home(current, registry, countries)
              .groupBy("area", "country", normalized_answer().alias("answer")).agg(F.count(F.lit(1)).alias("n")))
    area, country, answer = F.col("area"), F.col("country"), F.col("answer")
    level = (F.when(F.grouping("area") == 1, F.lit("all")).when(F.grouping("country") == 1, F.lit("area"))
              .otherwise(F.lit("country")))
    levels = (counts.groupingSets([[answer], [area, answer], [area, country, answer]], area, country, answer)
                    .agg(level.alias("level"), F.sum("n").alias("rows")))
    place = Window.partitionBy("level", "area", "country")
    return levels.select("level", "area", "country", "answer", "rows",
                         (F.col("rows") / F.sum("rows").over(place)).alias("share"))


def placed_responses_of(responses: DataFrame, registry: DataFrame, countries: DataFrame,
                        bands: DataFrame) -> DataFrame:
    """``response_id, poll_id, answer, age_band, area, weight``: current responses that can be weighted.

    These have a poll, a listed age band, an area and a weight above 0.
    """
    current = current_responses(responses, ["poll_id", "respondent_id", "answer", "age_band", "weight"])
    typed = current.where("weight > 0 AND poll_id IS NOT NULL").withColumn("age_band", trim_blanks("age_band"))
    return (with_home(typed.join(bands.select("age_band"), "age_band"), registry, countries)
            .where("area IS NOT NULL")
            .select("response_id", "poll_id", normalized_answer().alias("answer"), "age_band", "area", "weight"))


def fitted_weights_of(placed: DataFrame, population: DataFrame, countries: DataFrame,
                      rounds: int = FITTING_ROUNDS) -> DataFrame:
    """``placed`` with ``final_weight``, fitted per poll to the population's age bands and areas.

    Each round scales the weights so that every band's share of the poll equals its share
    of the people in the bands present, then does the same for areas.  Responses of one
    band and area always scale alike, so the rounds run over sums per band and area.
    """
    people = population.join(countries.select("country", "area"), "country")
    in_band = people.groupBy("age_band").agg(F.sum("people").alias("band_people"))
    in_area = people.groupBy("area").agg(F.sum("people").alias("area_people"))
    cells = (placed.groupBy("poll_id", "age_band", "area").agg(F.sum("weight").alias("weight"))
                   .join(in_band, "age_band").join(in_area, "area"))

    def fit(poll: pd.DataFrame) -> pd.DataFrame:
        weight = poll["weight"].to_numpy(float)
        margins = []
        for name, size in (("age_band", "band_people"), ("area", "area_people")):
            _, first, member = np.unique(poll[name].to_numpy(str), return_index=True, return_inverse=True)
            sizes = poll[size].to_numpy(float)[first]
            margins.append((member, sizes / sizes.sum()))
        for _ in range(rounds):
            for member, share in margins:
                weight = weight * (share * weight.sum() / np.bincount(member, weight))[member]
        return poll[["poll_id", "age_band", "area"]].assign(factor=weight / poll["weight"])

    factors = cells.groupBy("poll_id").applyInPandas(fit, "poll_id long, age_band string, area string, factor double")
    return (placed.join(factors, ["poll_id", "age_band", "area"])
                  .select(*placed.columns, (F.col("weight") * F.col("factor")).alias("final_weight")))


def fitted_shares_of(weighted: DataFrame) -> DataFrame:
    """``poll_id, answer, responses, share``: each answer's share of its poll's final weights."""
    sums = weighted.groupBy("poll_id", "answer").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("final_weight").alias("weight"))
    total = F.sum("weight").over(Window.partitionBy("poll_id"))
    return sums.select("poll_id", "answer", "responses", (F.col("weight") / total).alias("share"))


# -- (spark, data_dir) entry points --------------------------------------------------

def area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of answers by area and country, and return it."""
    report = area_report_of(*(read_table(spark, data_dir, t) for t in ("poll_responses", "panel_registry", "country_list")))
    return write_table(report.coalesce(1), table_path(spark, "area_report", data_dir, "report"))


def population_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final weight of every response that takes part; return the weighted answer shares.

    The responses with their homes are written first, as both the fit and its result need them.
    """
    countries = read_table(spark, data_dir, "country_list")
    placed = placed_responses_of(read_table(spark, data_dir, "poll_responses"), read_table(spark, data_dir, "panel_registry"),
                                 countries, read_table(spark, data_dir, "band_order"))
    placed = write_table(placed, table_path(spark, "population_weighting", data_dir, "placed"))
    weighted = fitted_weights_of(placed, read_table(spark, data_dir, "population_list"), countries)
    return fitted_shares_of(write_table(weighted, table_path(spark, "population_weighting", data_dir, "weights")))


# -- Reference SQL (DuckDB dialect) --------------------------------------------------

AREA_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM poll_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) = 1
), entries AS (SELECT DISTINCT * FROM panel_registry),
placed AS (
  SELECT c.country, c.area,
    CASE lower(trim(answer, ' ' || chr(9) || chr(160)))
      WHEN 'support' THEN 'Support' WHEN 'oppose' THEN 'Oppose' WHEN 'unsure' THEN 'Unsure' END AS answer
  FROM cur ASOF LEFT JOIN entries e ON cur.respondent_id = e.respondent_id AND cur.submitted_at >= e.since
  LEFT JOIN country_list c ON c.country = e.country
), levels AS (
  SELECT 'all' AS level, NULL AS area, NULL AS country, answer FROM placed
  UNION ALL SELECT 'area', area, NULL, answer FROM placed
  UNION ALL SELECT 'country', area, country, answer FROM placed
)
SELECT level, area, country, answer, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY level, area, country) AS share
FROM levels GROUP BY level, area, country, answer
"""
