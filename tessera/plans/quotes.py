"""Supplier quote sheets: placeholder cleanup, census, validation and shares.

Every cell of a quote sheet arrives as text typed into a spreadsheet.  The jobs
here blank placeholder cells, count how dirty each column is, pull part codes
out of the remarks, validate rows into typed accepted rows and a quarantine of
rejected rows with a reason, and report quote shares by country and process.
All are narrow projections or partial aggregates; the country and process lists
are small fixed tables the planner broadcasts by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import blank_placeholder, trim_blanks
from tessera.functions.patterns import PRESETS
from tessera.operators.cells import placeholder_census, replace_cells
from tessera.operators.extract import extract_presets
from tessera.operators.shares import drilldown_share
from tessera.plans.parts import quotes_without_codes_of
from tessera.sources.tables import read_table, table_path, write_table

# Remarks are searched for these presets; ``kind`` names them in the output.
REMARK_KINDS = {"m_code": PRESETS["m_codes"], "c_code": PRESETS["c_codes"]}
# An amount: digits, optionally in comma-separated thousands groups, then an
# optional point and one or two decimals.
AMOUNT = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?\z"
CURRENCY_PREFIX = r"^(?i)usd "


def cleaned_sheet_of(quotes: DataFrame) -> DataFrame:
    """The sheet with every placeholder string cell made empty; all else byte for byte."""
    return replace_cells(quotes)


def census_of(quotes: DataFrame) -> DataFrame:
    """``column, placeholder, near, empty, nulls, total`` for each string column."""
    return placeholder_census(quotes)


def remark_codes_of(quotes: DataFrame) -> DataFrame:
    """``row_id, part_id, kind, pos, token``: M and C codes in the remarks."""
    remarks = quotes.select("row_id", "part_id", blank_placeholder("remarks").alias("remarks"))
    return extract_presets(remarks, ["row_id", "part_id"], "remarks", REMARK_KINDS, preset="kind")


def normalized_codes(quotes: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """Quote rows with ``country_code`` / ``process_code`` set when they are listed codes.

    Country: trimmed, upper-cased.  Process: trimmed, upper-cased, inner spaces
    made underscores.  A value not in its list gives NULL.
    """
    typed_country = F.upper(trim_blanks("country"))
    typed_process = F.regexp_replace(F.upper(trim_blanks("process")), " ", "_")
    rows = quotes.withColumn("_country", typed_country).withColumn("_process", typed_process)
    known_c = countries.select(F.col("country").alias("country_code"))
    known_p = processes.select(F.col("process").alias("process_code"))
    return (rows.join(known_c, rows["_country"] == known_c["country_code"], "left")
                .join(known_p, rows["_process"] == known_p["process_code"], "left")
                .drop("_country", "_process"))


def validated_rows_of(quotes: DataFrame, countries: DataFrame, processes: DataFrame,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """``row_id, part_id, country, process, unit_cost, lead_time_days, reason``.

    Checks in order: part number present, country listed, process listed, unit
    cost an amount (after an optional ``USD `` prefix).  ``reason`` names the
    first failed check; rejected rows carry no typed values.
    """
    rows = normalized_codes(quotes, countries, processes)
    part_number = trim_blanks("part_number")
    cost_text = F.regexp_replace(trim_blanks("unit_cost"), CURRENCY_PREFIX, "")
    lead = trim_blanks("lead_time_days")
    reason = (F.when(F.coalesce(part_number, F.lit("")) == F.lit(""), F.lit("part_number"))
               .when(F.col("country_code").isNull(), F.lit("country"))
               .when(F.col("process_code").isNull(), F.lit("process"))
               .when(~F.coalesce(cost_text.rlike(AMOUNT), F.lit(False)), F.lit("unit_cost")))
    checked = rows.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.select(
        "row_id", "part_id",
        F.when(ok, F.col("country_code")).alias("country"),
        F.when(ok, F.col("process_code")).alias("process"),
        F.when(ok, F.regexp_replace(cost_text, ",", "").cast("double")).alias("unit_cost"),
        F.when(ok & lead.rlike(r"^[0-9]+\z"), lead.try_cast("int")).alias("lead_time_days"),
        "reason", *keep)


def country_process_share_of(quotes: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """``country, process, rows, share, parent_share`` over rows with listed codes."""
    rows = normalized_codes(quotes.select("country", "process"), countries, processes)
    kept = (rows.where(F.col("country_code").isNotNull() & F.col("process_code").isNotNull())
                .select(F.col("country_code").alias("country"), F.col("process_code").alias("process")))
    return drilldown_share(kept, "country", "process").select(
        "country", "process", "rows", "share", "parent_share")


def cost_summary_of(quotes: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """``country, process, currency, quotes, min_cost, avg_cost, max_cost`` over accepted rows.

    Costs are only comparable within a currency, so the currency (trimmed,
    upper-cased; NULL when missing or a placeholder) is part of the key.
    """
    currency = F.upper(trim_blanks("currency"))
    typed = quotes.withColumn("currency", F.when(currency != F.lit(""), currency))
    accepted = validated_rows_of(typed, countries, processes, keep=("currency",)).where(F.col("reason").isNull())
    return accepted.groupBy("country", "process", "currency").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("unit_cost").alias("min_cost"),
        F.avg("unit_cost").alias("avg_cost"), F.max("unit_cost").alias("max_cost"))


def lead_time_summary_of(quotes: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """``country, process, quotes, with_lead_time, min_days, avg_days, max_days`` over accepted rows.

    Lead times count only where typed as a whole number of days; ``quotes``
    counts every accepted row, so the two counts show how often it is given.
    """
    accepted = validated_rows_of(quotes, countries, processes).where(F.col("reason").isNull())
    days = F.col("lead_time_days")
    return accepted.groupBy("country", "process").agg(
        F.count(F.lit(1)).alias("quotes"), F.count(days).alias("with_lead_time"),
        F.min(days).alias("min_days"), F.avg(days).alias("avg_days"), F.max(days).alias("max_days"))


# -- (spark, data_dir) entry points --------------------------------------------------

def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_sheet")


def _lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "country_list"), read_table(spark, data_dir, "process_list")


def clean_quote_sheet(spark, data_dir):
    """Write the cleaned sheet as a table and return it."""
    return write_table(cleaned_sheet_of(_quotes(spark, data_dir)),
                       table_path(spark, "clean_quote_sheet", data_dir, "table"))


def placeholder_cells(spark, data_dir):
    return census_of(_quotes(spark, data_dir))


def quotes_of_parts_without_codes(spark, data_dir):
    """Accepted quotes whose part no text names by a code, so that someone can identify it."""
    checked = validated_rows_of(_quotes(spark, data_dir), *_lists(spark, data_dir))
    return quotes_without_codes_of(checked.where(F.col("reason").isNull()), read_table(spark, data_dir, "part_texts"))


def remark_codes(spark, data_dir):
    return remark_codes_of(_quotes(spark, data_dir))


def validate_quotes(spark, data_dir):
    """Write accepted rows and the quarantine of rejected rows; return both, with reasons.

    The checked rows are written first, so the sheet is validated once.
    """
    checked = validated_rows_of(_quotes(spark, data_dir), *_lists(spark, data_dir))
    location = table_path(spark, "quote_rows_validation", data_dir)
    checked = write_table(checked, location + "/checked")
    accepted = write_table(checked.where(F.col("reason").isNull()).drop("reason"), location + "/accepted")
    rejected = write_table(checked.where(F.col("reason").isNotNull()), location + "/quarantine")
    return (accepted.withColumn("reason", F.lit(None).cast("string"))
                    .unionByName(rejected)
                    .select("row_id", "part_id", "country", "process", "unit_cost",
                            "lead_time_days", "reason"))


def cost_summary(spark, data_dir):
    return cost_summary_of(_quotes(spark, data_dir), *_lists(spark, data_dir))


def lead_time_summary(spark, data_dir):
    return lead_time_summary_of(_quotes(spark, data_dir), *_lists(spark, data_dir))


def country_process_share(spark, data_dir):
    return country_process_share_of(_quotes(spark, data_dir), *_lists(spark, data_dir))


# -- Reference SQL (DuckDB dialect) --------------------------------------------------

_BLANKS_SQL = "' ' || chr(9) || chr(160)"

CLEAN_QUOTE_SHEET_SQL = "SELECT row_id, part_id, " + ", ".join(
    f"CASE WHEN {c} = repeat(chr(160), 4) THEN '' ELSE {c} END AS {c}"
    for c in ("part_number", "supplier_code", "country", "process", "unit_cost",
              "currency", "lead_time_days", "remarks", "file_name")) + ", loaded_at FROM quote_sheet"

PLACEHOLDER_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column",
  count(*) FILTER (WHERE {c} = repeat(chr(160), 4))::BIGINT AS placeholder,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> repeat(chr(160), 4) AND {c} <> ''
                   AND (regexp_matches({c}, '^[ ' || chr(9) || chr(160) || ']+$')
                        OR contains({c}, repeat(chr(160), 4))))::BIGINT AS near,
  count(*) FILTER (WHERE {c} = '')::BIGINT AS empty,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
  count(*)::BIGINT AS total
FROM quote_sheet"""
    for c in ("part_number", "supplier_code", "country", "process", "unit_cost",
              "currency", "lead_time_days", "remarks", "file_name"))

REMARK_CODES_SQL = " UNION ALL ".join(
    f"""SELECT row_id, part_id, '{kind}' AS kind, (UNNEST(range(len(t))))::BIGINT AS pos, UNNEST(t) AS token
FROM (SELECT row_id, part_id, regexp_extract_all(remarks, '{pattern}', 0) AS t
      FROM quote_sheet WHERE remarks IS NOT NULL)"""
    for kind, pattern in REMARK_KINDS.items())

_NORMALIZED_SQL = f"""
WITH q AS (
  SELECT *, upper(trim(country, {_BLANKS_SQL})) AS c_typed,
         replace(upper(trim(process, {_BLANKS_SQL})), ' ', '_') AS p_typed,
         trim(part_number, {_BLANKS_SQL}) AS pn,
         regexp_replace(trim(unit_cost, {_BLANKS_SQL}), '^(?i)usd ', '') AS cost_text,
         trim(lead_time_days, {_BLANKS_SQL}) AS lead
  FROM quote_sheet
), n AS (
  SELECT q.*, cl.country AS country_code, pl.process AS process_code
  FROM q LEFT JOIN country_list cl ON q.c_typed = cl.country
         LEFT JOIN process_list pl ON q.p_typed = pl.process
)
"""

VALIDATE_QUOTES_SQL = _NORMALIZED_SQL + """
, r AS (
  SELECT *, CASE
    WHEN coalesce(pn, '') = '' THEN 'part_number'
    WHEN country_code IS NULL THEN 'country'
    WHEN process_code IS NULL THEN 'process'
    WHEN NOT coalesce(regexp_full_match(cost_text, '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\\.[0-9]{1,2})?'), false)
      THEN 'unit_cost'
  END AS reason FROM n
)
SELECT row_id, part_id,
  CASE WHEN reason IS NULL THEN country_code END AS country,
  CASE WHEN reason IS NULL THEN process_code END AS process,
  CASE WHEN reason IS NULL THEN CAST(replace(cost_text, ',', '') AS DOUBLE) END AS unit_cost,
  CASE WHEN reason IS NULL AND regexp_full_match(lead, '[0-9]+') THEN TRY_CAST(lead AS INTEGER) END
    AS lead_time_days,
  reason
FROM r
"""

COUNTRY_PROCESS_SHARE_SQL = _NORMALIZED_SQL + """
SELECT country_code AS country, process_code AS process, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share,
       sum(count(*)) OVER (PARTITION BY country_code) / sum(count(*)) OVER () AS parent_share
FROM n WHERE country_code IS NOT NULL AND process_code IS NOT NULL
GROUP BY country_code, process_code
"""

COST_SUMMARY_SQL = VALIDATE_QUOTES_SQL.replace(
    "  reason\nFROM r\n",
    "  reason, CASE WHEN upper(trim(currency, ' ' || chr(9) || chr(160))) <> '' "
    "THEN upper(trim(currency, ' ' || chr(9) || chr(160))) END AS currency\nFROM r\n")
COST_SUMMARY_SQL = ("SELECT country, process, currency, count(*)::BIGINT AS quotes, min(unit_cost) AS min_cost, "
                    "avg(unit_cost) AS avg_cost, max(unit_cost) AS max_cost FROM ("
                    + COST_SUMMARY_SQL + ") WHERE reason IS NULL GROUP BY country, process, currency")

LEAD_TIME_SUMMARY_SQL = ("SELECT country, process, count(*)::BIGINT AS quotes, "
                         "count(lead_time_days)::BIGINT AS with_lead_time, min(lead_time_days) AS min_days, "
                         "avg(lead_time_days) AS avg_days, max(lead_time_days) AS max_days FROM ("
                         + VALIDATE_QUOTES_SQL + ") WHERE reason IS NULL GROUP BY country, process")

QUOTES_OF_PARTS_WITHOUT_CODES_SQL = ("SELECT q.row_id, q.part_id, coalesce(t.texts, 0)::BIGINT AS texts FROM (" + VALIDATE_QUOTES_SQL + """) q
LEFT JOIN (SELECT part_id, count(DISTINCT text_id) AS texts,
                  bool_or(coalesce(regexp_matches(text, 'M[1-4][\\p{Nd}]{4}|C[\\p{Nd}]{5}'), false)) AS coded
           FROM part_texts GROUP BY part_id) t USING (part_id)
WHERE q.reason IS NULL AND NOT coalesce(t.coded, false)""")
