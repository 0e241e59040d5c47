"""Poll results for publication: groups too small to hide a person are merged, or left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import trim_blanks
from tessera.plans.polls import ANSWERS, current_responses, normalized_answer
from tessera.plans.residence import with_home
from tessera.sources.tables import read_table, table_path, write_table

# A published group stands for at least this many respondents.
LEAST_RESPONDENTS = 5
GROUP = ("poll_id", "country", "area", "age_band")
# Columns that small groups lose, one after another.
HIDDEN = ("country", "area", "age_band")


def grouped_responses_of(responses: DataFrame, registry: DataFrame, countries: DataFrame, bands: DataFrame) -> DataFrame:
    """``poll_id, country, area, age_band, respondent_id, answer`` of every current response."""
    # Typed values are brought to their few spellings before responses are sent anywhere.
    typed = responses.withColumns({"answer": normalized_answer(), "typed": trim_blanks("age_band")})
    current = current_responses(typed, ["poll_id", "respondent_id", "answer", "typed"])
    known = bands.select(F.col("age_band").alias("band"))
    return (with_home(current, registry, countries).join(known, F.col("typed") == F.col("band"), "left")
            .select("poll_id", "country", "area", F.col("band").alias("age_band"), "respondent_id", "answer"))


def release_of(grouped: DataFrame, least: int = LEAST_RESPONDENTS) -> DataFrame:
    """``poll_id, country, area, age_band, answer, responses`` of groups with ``least`` respondents or more.

    Small groups lose their country, then those still small their area, then their age band.  An anonymous
    response counts as one respondent.  Groups that merge may share respondents, so each group keeps a short sketch
    of them: up to ``least`` people it holds a 64-bit hash of each and counts exactly, and beyond that it never says less.
    """
    size = max(4, (least - 1).bit_length())  # as a power of two; 4 is the smallest there is
    counts = {f"n{i}": F.count_if(F.col("answer").eqNullSafe(a)) for i, a in enumerate([*ANSWERS, None])}
    counts["anonymous"] = F.count_if(F.col("respondent_id").isNull())
    people = F.theta_sketch_agg("respondent_id", size).alias("people")
    groups = grouped.groupBy(*GROUP).agg(*[c.alias(name) for name, c in counts.items()], people)
    # Groups merge within their poll only, and the lists of countries and bands bound how many it has.
    groups = groups.repartition("poll_id")
    enough = F.theta_sketch_estimate("people") + F.col("anonymous") >= least
    for column in HIDDEN:
        groups = (groups.withColumn(column, F.when(enough, F.col(column))).groupBy(*GROUP)
                  .agg(*[F.sum(name).alias(name) for name in counts], F.theta_union_agg("people", size).alias("people")))
    answers = F.array(*[F.struct(F.lit(a).cast("string").alias("answer"), F.col(f"n{i}").alias("responses"))
                        for i, a in enumerate([*ANSWERS, None])])
    return groups.where(enough).select(*GROUP, F.inline(answers)).where("responses > 0")


# -- (spark, data_dir) entry points --------------------------------------------------

def release_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the release table and return it; the responses with their groups are written first."""
    grouped = grouped_responses_of(*(read_table(spark, data_dir, t) for t in (
        "poll_responses", "panel_registry", "country_list", "band_order")))
    grouped = write_table(grouped, table_path(spark, "poll_release", data_dir, "grouped"))
    return write_table(release_of(grouped), table_path(spark, "poll_release", data_dir, "release"))


# -- Reference SQL (DuckDB dialect) --------------------------------------------------

_GROUPS = "poll_id, country, area, age_band"
_SMALL = f"count(DISTINCT person) OVER (PARTITION BY {_GROUPS}) < 5"

RELEASE_FILE_SQL = f"""
WITH cur AS (
  SELECT * FROM poll_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) = 1
), entries AS (SELECT DISTINCT * FROM panel_registry),
g0 AS (
  SELECT cur.poll_id, c.country, c.area, b.age_band,
    coalesce('p' || cur.respondent_id, 'r' || cur.response_id) AS person,
    CASE lower(trim(answer, ' ' || chr(9) || chr(160)))
      WHEN 'support' THEN 'Support' WHEN 'oppose' THEN 'Oppose' WHEN 'unsure' THEN 'Unsure' END AS answer
  FROM cur ASOF LEFT JOIN entries e ON cur.respondent_id = e.respondent_id AND cur.submitted_at >= e.since
  LEFT JOIN country_list c ON c.country = e.country
  LEFT JOIN band_order b ON b.age_band = trim(cur.age_band, ' ' || chr(9) || chr(160))
), g1 AS (SELECT * REPLACE (CASE WHEN {_SMALL} THEN NULL ELSE country END AS country) FROM g0),
g2 AS (SELECT * REPLACE (CASE WHEN {_SMALL} THEN NULL ELSE area END AS area) FROM g1),
g3 AS (SELECT * REPLACE (CASE WHEN {_SMALL} THEN NULL ELSE age_band END AS age_band) FROM g2),
g4 AS (SELECT *, {_SMALL} AS small FROM g3)
SELECT {_GROUPS}, answer, count(*)::BIGINT AS responses FROM g4 WHERE NOT small GROUP BY ALL
"""
