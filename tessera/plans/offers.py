"""Supplier offers side by side: the cheapest, those worth choosing from, those that look mistyped, and old ones at the latest cost level.

Only accepted quotes take part (see ``validated_rows_of``).  Offers are reduced to
one per supplier before they are ranked, so a part that many quotes name is ranked
over its suppliers, not over its quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import trim_blanks
from tessera.plans.costs import monthly_index_of
from tessera.plans.quotes import CURRENCY_PREFIX, VALIDATE_QUOTES_SQL, validated_rows_of
from tessera.sources.tables import read_table, table_path, write_table


def comparable_quotes_of(quotes: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """Accepted quotes with ``supplier`` and ``currency`` in upper case; those without either are left out.

    A cost typed with ``USD`` is in dollars whatever the currency cell says.
    """
    in_dollars = trim_blanks("unit_cost").rlike(CURRENCY_PREFIX)
    typed = quotes.withColumns({
        "supplier": F.upper(trim_blanks("supplier_code")),
        "currency": F.when(in_dollars, F.lit("USD")).otherwise(F.upper(trim_blanks("currency")))})
    return (validated_rows_of(typed, countries, processes, keep=("supplier", "currency"))
            .where("reason IS NULL AND supplier <> '' AND currency <> ''"))


def best_offers_of(quotes: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """The cheapest quote per part, process and currency, and what it saves against the next supplier.

    Ties go to the smallest ``row_id``; ``next_cost`` and ``saving`` are NULL where only one supplier quotes.
    """
    accepted = comparable_quotes_of(quotes, countries, processes)
    offers = (accepted.groupBy("part_id", "process", "currency", "supplier")
                      .agg(F.min(F.struct("unit_cost", "row_id")).alias("offer")))
    rivals = Window.partitionBy("part_id", "process", "currency")
    ranking = rivals.orderBy("offer", "supplier")
    ranked = offers.withColumns({
        "suppliers": F.count(F.lit(1)).over(rivals),
        "next_cost": F.lead("offer.unit_cost").over(ranking),
        "place": F.row_number().over(ranking)})
    return ranked.where("place = 1").select(
        "part_id", "process", "currency", "offer.row_id", "supplier", "offer.unit_cost", "suppliers", "next_cost",
        (F.col("next_cost") - F.col("offer.unit_cost")).alias("saving"))


def undominated_offers_of(quotes: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """Quotes that no other for the same part, process and currency beats on cost and lead time together.

    Only quotes with a lead time in whole days take part; equally good ones all stay.  Quotes are first reduced to the
    lowest cost per lead time, so a part that very many quotes name is compared over its lead times.
    """
    rivals = ["part_id", "process", "currency"]
    typed = comparable_quotes_of(quotes.where(trim_blanks("lead_time_days").rlike(r"^[0-9]{1,9}\z")), countries, processes)
    lowest = typed.groupBy(*rivals, "lead_time_days").agg(F.min("unit_cost").alias("unit_cost"))
    sooner = Window.partitionBy(*rivals).orderBy("lead_time_days").rowsBetween(Window.unboundedPreceding, -1)
    front = lowest.withColumn("sooner", F.min("unit_cost").over(sooner)).where("sooner IS NULL OR unit_cost < sooner").drop("sooner")
    return typed.join(front, [*rivals, "lead_time_days", "unit_cost"], "left_semi").select(
        "row_id", *rivals, "supplier", "unit_cost", "lead_time_days")


def suspicious_quotes_of(quotes: DataFrame, countries: DataFrame, processes: DataFrame) -> DataFrame:
    """Quotes at more than ten times, or less than a tenth of, the median of all others for the same part, process and currency.

    Costs are counted before they are ordered.  A quote's own cost leaves the order at its place, so the
    median of the others is found among the three costs in the middle of all.
    """
    rivals = ["part_id", "process", "currency"]
    typed = comparable_quotes_of(quotes, countries, processes).withColumn("cost", F.col("unit_cost").cast("decimal(30,2)"))
    counts = typed.groupBy(*rivals, "cost").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*rivals)
    placed = counts.withColumns({"upto": F.sum("n").over(group.orderBy("cost")), "peers": F.sum("n").over(group) - 1})
    at = lambda more: F.min(F.when(F.col("upto") >= F.floor((F.col("peers") + 1) / 2) + more, F.col("cost")))
    middle = placed.where("peers > 0").groupBy(*rivals, "peers").agg(F.array(at(0), at(1), at(2)).alias("middle"))
    other = lambda place: F.when(F.get("middle", place) < F.col("cost"), F.get("middle", place)).otherwise(F.get("middle", place + 1))
    twice = other(F.lit(0)) + other(F.when(F.col("peers") % 2 == 1, 0).otherwise(1))
    return (typed.join(middle, rivals).withColumn("twice", twice)
            .where("cost * 2 > twice * 10 OR cost * 20 < twice")
            .select("row_id", *rivals, "unit_cost", "peers", (F.col("twice") / 2).cast("double").alias("peer_median")))


def repriced_quotes_of(quotes: DataFrame, readings: DataFrame, countries: DataFrame,
                       processes: DataFrame) -> DataFrame:
    """Accepted quotes with their cost moved from the month they were loaded to the last indexed month.

    A month without an index takes the latest earlier one.  ``current_cost`` is NULL
    where either index is missing or the quoted one is 0.  The index joins as one row
    per country and process that holds its months, so no quote is multiplied.
    """
    index = monthly_index_of(readings).groupBy("country", "process").agg(
        F.array_sort(F.collect_list(F.struct("month", "mean_value"))).alias("months"))
    accepted = validated_rows_of(quotes, countries, processes, keep=("loaded_at",)).where("reason IS NULL")
    known = F.filter("months", lambda m: m["month"] <= F.to_date("loaded_at"))
    last = lambda months: F.try_element_at(months, F.lit(-1))["mean_value"]
    priced = accepted.join(index, ["country", "process"], "left").withColumns(
        {"quoted_index": last(known), "latest_index": last(F.col("months"))})
    # The ratio first: it is exactly 1 for a quote of the last month, which keeps its cost.
    ratio = F.try_divide("latest_index", "quoted_index")
    return priced.select("row_id", "part_id", "country", "process", "unit_cost", "quoted_index", "latest_index",
                         (F.col("unit_cost") * ratio).alias("current_cost"))


# -- (spark, data_dir) entry points --------------------------------------------------

def _sheet_and_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"quotes": read_table(spark, data_dir, "quote_sheet"),
            "countries": read_table(spark, data_dir, "country_list"),
            "processes": read_table(spark, data_dir, "process_list")}


def best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offer table and return it."""
    return write_table(best_offers_of(**_sheet_and_lists(spark, data_dir)),
                       table_path(spark, "best_offers", data_dir, "table"))


def undominated_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return undominated_offers_of(**_sheet_and_lists(spark, data_dir))


def suspicious_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspicious_quotes_of(**_sheet_and_lists(spark, data_dir))


def repriced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quotes at the latest cost level and return them."""
    readings = read_table(spark, data_dir, "cost_series")
    return write_table(repriced_quotes_of(readings=readings, **_sheet_and_lists(spark, data_dir)),
                       table_path(spark, "repriced_quotes", data_dir, "table"))


# -- Reference SQL (DuckDB dialect) --------------------------------------------------

_BLANKS_SQL = "' ' || chr(9) || chr(160)"

_COMPARABLE_SQL = "WITH checked AS (" + VALIDATE_QUOTES_SQL.replace("  reason\nFROM r\n", f"""
  reason, upper(trim(supplier_code, {_BLANKS_SQL})) AS supplier,
  CASE WHEN upper(trim(unit_cost, {_BLANKS_SQL})) LIKE 'USD %' THEN 'USD'
       ELSE upper(trim(currency, {_BLANKS_SQL})) END AS currency,
  trim(lead_time_days, {_BLANKS_SQL}) AS typed_lead
FROM r
""") + """), offers AS (
  SELECT * FROM checked WHERE reason IS NULL AND supplier <> '' AND currency <> ''
)"""

BEST_OFFERS_SQL = _COMPARABLE_SQL + """, best AS (
  SELECT * FROM offers
  QUALIFY row_number() OVER (PARTITION BY part_id, process, currency ORDER BY unit_cost, row_id) = 1
)
SELECT b.part_id, b.process, b.currency, b.row_id, b.supplier, b.unit_cost,
       count(DISTINCT o.supplier)::BIGINT AS suppliers,
       min(o.unit_cost) FILTER (WHERE o.supplier <> b.supplier) AS next_cost,
       min(o.unit_cost) FILTER (WHERE o.supplier <> b.supplier) - b.unit_cost AS saving
FROM best b JOIN offers o ON o.part_id IS NOT DISTINCT FROM b.part_id AND o.process = b.process AND o.currency = b.currency
GROUP BY b.part_id, b.process, b.currency, b.row_id, b.supplier, b.unit_cost
"""

UNDOMINATED_OFFERS_SQL = _COMPARABLE_SQL + """, timed AS (
  SELECT * FROM offers WHERE regexp_full_match(typed_lead, '[0-9]{1,9}')
)
SELECT row_id, part_id, process, currency, supplier, unit_cost, lead_time_days FROM timed q
WHERE NOT EXISTS (
  SELECT 1 FROM timed o WHERE o.part_id = q.part_id AND o.process = q.process AND o.currency = q.currency
  AND o.unit_cost <= q.unit_cost AND o.lead_time_days <= q.lead_time_days
  AND (o.unit_cost < q.unit_cost OR o.lead_time_days < q.lead_time_days))
"""

SUSPICIOUS_QUOTES_SQL = _COMPARABLE_SQL + """, priced AS (SELECT *, CAST(unit_cost AS DECIMAL(18, 2)) AS cost FROM offers),
others AS (
  SELECT q.row_id, q.part_id, q.process, q.currency, q.unit_cost, q.cost, list_sort(list(o.cost)) AS costs
  FROM priced q JOIN priced o ON o.part_id = q.part_id AND o.process = q.process AND o.currency = q.currency AND o.row_id <> q.row_id
  GROUP BY ALL
), medians AS (SELECT *, costs[(len(costs) + 1) // 2] + costs[len(costs) // 2 + 1] AS twice FROM others)
SELECT row_id, part_id, process, currency, unit_cost, len(costs) AS peers, CAST(twice AS DOUBLE) / 2 AS peer_median
FROM medians WHERE cost * 2 > twice * 10 OR cost * 20 < twice
"""

REPRICED_QUOTES_SQL = "WITH checked AS (" + VALIDATE_QUOTES_SQL.replace("  reason\nFROM r\n", "  reason, loaded_at\nFROM r\n") + """
), monthly AS (
  SELECT country, process, date_trunc('month', measured_at) AS month, avg(value) AS level
  FROM cost_series WHERE value IS NOT NULL GROUP BY ALL
), levels AS (
  SELECT c.*, (SELECT max_by(level, month) FROM monthly m WHERE m.country = c.country AND m.process = c.process
               AND m.month <= c.loaded_at) AS quoted_index,
         (SELECT max_by(level, month) FROM monthly m WHERE m.country = c.country AND m.process = c.process) AS latest_index
  FROM checked c WHERE reason IS NULL
)
SELECT row_id, part_id, country, process, unit_cost, quoted_index, latest_index,
       unit_cost * latest_index / nullif(quoted_index, 0) AS current_cost
FROM levels
"""
