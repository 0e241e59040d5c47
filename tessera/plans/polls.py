"""Opinion-poll reports over current responses.

A response can be resent (identical copies) or resubmitted (same ``response_id``,
later ``submitted_at``, possibly another answer).  Every report counts *current*
responses: per ``response_id`` the row with the latest ``submitted_at``.  Typed-in
answers are normalised to Support / Oppose / Unsure (anything else is NULL, a
category of its own) and age bands are matched against ``band_order``.

Plan shape, the same for every report: one shuffle on ``response_id`` to pick
current rows (each task pre-selects its own latest row per id first, so resend
storms do not skew it), then a partial aggregate down to a handful of rows per
category, after which joins to the band list, windows and totals touch only
those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import normalize_choice, trim_blanks
from tessera.operators.latest import latest_per_key
from tessera.operators.shares import (
    category_share, cumulative_bands, drilldown_share, group_total, percent_labels)
from tessera.sources.tables import read_table, table_path, write_table

# Answers a respondent can give, in their canonical spelling.
ANSWERS = ("Support", "Oppose", "Unsure")
FOCUS_ANSWER = "Support"


def current_responses(responses: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """``response_id, submitted_at, cols...``: the latest submission of each response."""
    keep = ["response_id", "submitted_at", *[c for c in cols if c not in ("response_id", "submitted_at")]]
    return latest_per_key(responses.select(*keep), "response_id", "submitted_at")


def normalized_answer(col: str = "answer"):
    return normalize_choice(col, ANSWERS)


def answer_band_counts(responses: DataFrame, bands: DataFrame, by: Sequence[str] = (),
                       weighted: bool = False) -> DataFrame:
    """``by..., answer, age_band, ord, rows[, weight]`` over current responses.

    ``weight`` (with ``weighted=True``) sums the non-NULL survey weights.

    The band list is joined after aggregating on the trimmed band text, so the join
    sees one row per distinct typed band, not one per response.  A band not in the
    list (NULL, blank, placeholder, typo) becomes NULL with ord NULL.
    """
    by = list(by)
    cur = current_responses(responses, [*by, "answer", "age_band", *(["weight"] if weighted else [])])
    sums = [F.count(F.lit(1)).alias("rows")]
    if weighted:
        sums.append(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"))
    typed = (cur.groupBy(*by, normalized_answer().alias("answer"),
                         trim_blanks("age_band").alias("_typed"))
                .agg(*sums))
    known = bands.select(F.col("age_band").alias("_band"), F.col("ord"))
    resolved = typed.join(known, typed["_typed"] == known["_band"], "left")
    totals = [F.sum("rows").alias("rows")] + ([F.sum("weight").alias("weight")] if weighted else [])
    return (resolved.groupBy(*by, "answer", F.col("_band").alias("age_band"), "ord")
                    .agg(*totals))


def answer_share_of(responses: DataFrame) -> DataFrame:
    """``answer, rows, share``: share of current responses per normalised answer."""
    cur = current_responses(responses, ["answer"])
    return category_share(cur.select(normalized_answer().alias("answer")), "answer")


def answer_band_drilldown_of(responses: DataFrame, bands: DataFrame) -> DataFrame:
    """``answer, age_band, rows, share, parent_share``; shares relative to the answer."""
    counts = answer_band_counts(responses, bands)
    return (drilldown_share(counts, "answer", "age_band", weight="rows")
            .select("answer", "age_band", "rows", "share", "parent_share"))


def answer_band_stack_of(responses: DataFrame, bands: DataFrame) -> DataFrame:
    """Answer-by-band shares with their stack bounds, bands in list order, NULL last."""
    counts = answer_band_counts(responses, bands)
    shares = drilldown_share(counts, ["answer"], ["age_band", "ord"], weight="rows")
    stacked = cumulative_bands(shares, "answer", [F.col("ord").asc_nulls_last()])
    return stacked.select("answer", "age_band", "ord", "rows", "share",
                          "band_lo", "band_hi", "stack_index")


def answer_band_labels_of(responses: DataFrame, bands: DataFrame) -> DataFrame:
    """``answer, age_band, label, parent_label``: whole-percent band labels, one-decimal answer labels."""
    shares = answer_band_drilldown_of(responses, bands)
    return (percent_labels(shares, {"label": ("share", 0), "parent_label": ("parent_share", 1)})
            .select("answer", "age_band", "label", "parent_label"))


def poll_weight_totals_of(responses: DataFrame) -> DataFrame:
    """``poll_id, total_weight, responses, weighted`` over current responses."""
    cur = current_responses(responses, ["poll_id", "weight"])
    return group_total(cur, ["poll_id"], "weight", total="total_weight",
                       rows="responses", weighted="weighted")


def weighted_answer_share_of(responses: DataFrame) -> DataFrame:
    """``answer, weight, share``: share of survey weight per answer (NULL share on a zero total)."""
    cur = current_responses(responses, ["answer", "weight"])
    per_answer = (cur.groupBy(normalized_answer().alias("answer"))
                     .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")))
    total = per_answer.agg(F.sum("weight")).scalar()
    return per_answer.withColumn(
        "share", F.when(total != F.lit(0.0), F.try_divide(F.col("weight"), total)))


def answer_share_by_poll_of(responses: DataFrame) -> DataFrame:
    """``poll_id, answer, rows, share``: answer shares within each poll."""
    cur = current_responses(responses, ["poll_id", "answer"])
    per = cur.select("poll_id", normalized_answer().alias("answer"))
    return (drilldown_share(per, "poll_id", "answer")
            .select("poll_id", "answer", "rows", "share"))


def answer_channel_drilldown_of(responses: DataFrame) -> DataFrame:
    """``answer, channel, rows, share, parent_share``: each answer split by channel."""
    cur = current_responses(responses, ["answer", "channel"])
    per = cur.select(normalized_answer().alias("answer"), "channel")
    return (drilldown_share(per, "answer", "channel")
            .select("answer", "channel", "rows", "share", "parent_share"))


def daily_answer_share_of(responses: DataFrame) -> DataFrame:
    """``day, answer, rows, share``: answer shares per calendar day of submission."""
    cur = current_responses(responses, ["answer"])
    per = cur.select(F.to_date("submitted_at").alias("day"), normalized_answer().alias("answer"))
    return drilldown_share(per, "day", "answer").select("day", "answer", "rows", "share")


def weekly_answer_trend_of(responses: DataFrame) -> DataFrame:
    """``poll_id, week_start, answer, rows, responses, share``: answer shares per poll and week.

    ``week_start`` is the Monday of the submission's calendar week; ``responses``
    counts the poll's current responses in that week and ``share`` is
    ``rows / responses``, so a poll's line over time is read week by week.
    The window that totals a poll-week runs over the aggregated rows (at most
    four answers per poll and week), never over the responses themselves.
    """
    cur = current_responses(responses, ["poll_id", "answer"])
    per = cur.select("poll_id", F.trunc(F.to_date("submitted_at"), "week").alias("week_start"),
                     normalized_answer().alias("answer"))
    return (drilldown_share(per, ["poll_id", "week_start"], "answer", parent_measure="responses")
            .select("poll_id", "week_start", "answer", "rows", "responses", "share"))


def support_by_band_per_poll_of(responses: DataFrame, bands: DataFrame) -> DataFrame:
    """``poll_id, age_band, rows, share, parent_share`` for Support answers in each poll.

    ``share`` is relative to the poll's Support responses, ``parent_share`` is the
    poll's Support responses over all its current responses.
    """
    counts = answer_band_counts(responses, bands, by=["poll_id"])
    split = drilldown_share(counts, ["poll_id", "answer"], "age_band", weight="rows")
    return (split.where(F.col("answer") == F.lit(FOCUS_ANSWER))
                 .select("poll_id", "age_band", "rows", "share", "parent_share"))


def breakdown_report_of(responses: DataFrame, bands: DataFrame, focus: str = FOCUS_ANSWER) -> DataFrame:
    """The share of ``focus`` answers, split by age band, stacked and labelled.

    ``age_band, ord, weight, share, parent_share, band_lo, band_hi, stack_index,
    label, parent_label``; bands in list order with the unmatched band last.
    """
    counts = answer_band_counts(responses, bands)
    split = drilldown_share(counts, ["answer"], ["age_band", "ord"], focus=focus,
                            weight="rows", measure="weight")
    stacked = cumulative_bands(split, "answer", [F.col("ord").asc_nulls_last()])
    labelled = percent_labels(stacked, {"label": ("share", 0), "parent_label": ("parent_share", 1)})
    return labelled.select("age_band", "ord", "weight", "share", "parent_share",
                           "band_lo", "band_hi", "stack_index", "label", "parent_label")


def weighted_breakdown_of(responses: DataFrame, bands: DataFrame, focus: str = FOCUS_ANSWER) -> DataFrame:
    """The breakdown report with survey weights in place of row counts.

    ``weight`` is the sum of non-NULL weights of current ``focus`` responses in
    the band; shares are NULL when the weights they divide by are all zero.
    """
    counts = answer_band_counts(responses, bands, weighted=True).drop("rows")
    split = drilldown_share(counts, ["answer"], ["age_band", "ord"], focus=focus,
                            weight="weight", measure="weight")
    stacked = cumulative_bands(split, "answer", [F.col("ord").asc_nulls_last()])
    labelled = percent_labels(stacked, {"label": ("share", 0), "parent_label": ("parent_share", 1)})
    return labelled.select("age_band", "ord", "weight", "share", "parent_share",
                           "band_lo", "band_hi", "stack_index", "label", "parent_label")


# -- (spark, data_dir) entry points --------------------------------------------------

def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poll_responses")


def _bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "band_order")


def answer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_share_of(_responses(spark, data_dir))


def answer_band_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_band_drilldown_of(_responses(spark, data_dir), _bands(spark, data_dir))


def answer_band_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_band_stack_of(_responses(spark, data_dir), _bands(spark, data_dir))


def answer_band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_band_labels_of(_responses(spark, data_dir), _bands(spark, data_dir))


def poll_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_weight_totals_of(_responses(spark, data_dir))


def weighted_answer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_answer_share_of(_responses(spark, data_dir))


def answer_share_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_share_by_poll_of(_responses(spark, data_dir))


def answer_channel_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_channel_drilldown_of(_responses(spark, data_dir))


def daily_answer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_answer_share_of(_responses(spark, data_dir))


def support_by_band_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_by_band_per_poll_of(_responses(spark, data_dir), _bands(spark, data_dir))


def weekly_answer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_answer_trend_of(_responses(spark, data_dir))


def weighted_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_breakdown_of(_responses(spark, data_dir), _bands(spark, data_dir))


def breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Support breakdown as a lazy frame, written nowhere."""
    return breakdown_report_of(_responses(spark, data_dir), _bands(spark, data_dir))


def breakdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Support breakdown and write it as the report table."""
    report = breakdown_report_of(_responses(spark, data_dir), _bands(spark, data_dir))
    return write_table(report.coalesce(1), table_path(spark, "poll_breakdown_report", data_dir, "report"))


# -- Reference SQL (DuckDB dialect) stating what each report returns -------------------
# Views are named after the input tables.  Used by the test-suite as an
# independent statement of each report's result.

_CURRENT_SQL = """
WITH cur AS (
  SELECT * FROM poll_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) = 1
), norm AS (
  SELECT *,
    CASE lower(trim(answer, ' ' || chr(9) || chr(160)))
      WHEN 'support' THEN 'Support' WHEN 'oppose' THEN 'Oppose' WHEN 'unsure' THEN 'Unsure'
    END AS ans,
    trim(age_band, ' ' || chr(9) || chr(160)) AS band_typed
  FROM cur
), banded AS (
  SELECT norm.*, b.age_band AS band, b.ord AS band_ord
  FROM norm LEFT JOIN band_order b ON norm.band_typed = b.age_band
)
"""

ANSWER_SHARE_SQL = _CURRENT_SQL + """
SELECT ans AS answer, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM norm GROUP BY ans
"""

ANSWER_BAND_DRILLDOWN_SQL = _CURRENT_SQL + """
SELECT ans AS answer, band AS age_band, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY ans) AS share,
       sum(count(*)) OVER (PARTITION BY ans) / sum(count(*)) OVER () AS parent_share
FROM banded GROUP BY ans, band
"""

ANSWER_BAND_STACK_SQL = _CURRENT_SQL + """
, shares AS (
  SELECT ans AS answer, band AS age_band, band_ord AS ord, count(*)::BIGINT AS rows,
         count(*) / sum(count(*)) OVER (PARTITION BY ans) AS share
  FROM banded GROUP BY ans, band, band_ord
)
SELECT answer, age_band, ord, rows, share,
  coalesce(sum(share) OVER (PARTITION BY answer ORDER BY ord NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS band_lo,
  coalesce(sum(share) OVER (PARTITION BY answer ORDER BY ord NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + share AS band_hi,
  (count(*) OVER (PARTITION BY answer)
   - row_number() OVER (PARTITION BY answer ORDER BY ord NULLS LAST))::BIGINT AS stack_index
FROM shares
"""

ANSWER_BAND_LABELS_SQL = _CURRENT_SQL + """
, shares AS (
  SELECT ans AS answer, band AS age_band,
         count(*) / sum(count(*)) OVER (PARTITION BY ans) AS share,
         sum(count(*)) OVER (PARTITION BY ans) / sum(count(*)) OVER () AS parent_share
  FROM banded GROUP BY ans, band
)
SELECT answer, age_band, printf('%.0f', share * 100) || '%' AS label,
       printf('%.1f', parent_share * 100) || '%' AS parent_label
FROM shares
"""

POLL_WEIGHT_TOTALS_SQL = _CURRENT_SQL + """
SELECT poll_id, coalesce(sum(weight), 0.0) AS total_weight,
       count(*)::BIGINT AS responses, count(weight)::BIGINT AS weighted
FROM cur GROUP BY poll_id
"""

WEIGHTED_ANSWER_SHARE_SQL = _CURRENT_SQL + """
SELECT ans AS answer, coalesce(sum(weight), 0.0) AS weight,
       coalesce(sum(weight), 0.0) / nullif(sum(coalesce(sum(weight), 0.0)) OVER (), 0.0) AS share
FROM norm GROUP BY ans
"""

ANSWER_SHARE_BY_POLL_SQL = _CURRENT_SQL + """
SELECT poll_id, ans AS answer, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY poll_id) AS share
FROM norm GROUP BY poll_id, ans
"""

ANSWER_CHANNEL_DRILLDOWN_SQL = _CURRENT_SQL + """
SELECT ans AS answer, channel, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY ans) AS share,
       sum(count(*)) OVER (PARTITION BY ans) / sum(count(*)) OVER () AS parent_share
FROM norm GROUP BY ans, channel
"""

DAILY_ANSWER_SHARE_SQL = _CURRENT_SQL + """
SELECT CAST(submitted_at AS DATE) AS day, ans AS answer, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(submitted_at AS DATE)) AS share
FROM norm GROUP BY CAST(submitted_at AS DATE), ans
"""

WEEKLY_ANSWER_TREND_SQL = _CURRENT_SQL + """
, weekly AS (
  SELECT poll_id, CAST(date_trunc('week', submitted_at) AS DATE) AS week_start, ans AS answer,
         count(*)::BIGINT AS rows
  FROM norm GROUP BY poll_id, CAST(date_trunc('week', submitted_at) AS DATE), ans
)
SELECT poll_id, week_start, answer, rows,
       (sum(rows) OVER (PARTITION BY poll_id, week_start))::BIGINT AS responses,
       rows / sum(rows) OVER (PARTITION BY poll_id, week_start) AS share
FROM weekly
"""

SUPPORT_BY_BAND_PER_POLL_SQL = _CURRENT_SQL + """
, per_poll AS (SELECT poll_id, count(*) AS n FROM cur GROUP BY poll_id)
SELECT b.poll_id, b.band AS age_band, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY b.poll_id) AS share,
       sum(count(*)) OVER (PARTITION BY b.poll_id) / any_value(p.n) AS parent_share
FROM banded b JOIN per_poll p USING (poll_id)
WHERE b.ans = 'Support'
GROUP BY b.poll_id, b.band
"""

BREAKDOWN_REPORT_SQL = _CURRENT_SQL + """
, split AS (
  SELECT band AS age_band, band_ord AS ord, count(*)::BIGINT AS weight,
         count(*) / sum(count(*)) OVER () AS share,
         sum(count(*)) OVER () / (SELECT count(*) FROM cur) AS parent_share
  FROM banded WHERE ans = 'Support' GROUP BY band, band_ord
), stacked AS (
  SELECT *,
    coalesce(sum(share) OVER (ORDER BY ord NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS band_lo,
    (count(*) OVER () - row_number() OVER (ORDER BY ord NULLS LAST))::BIGINT AS stack_index
  FROM split
)
SELECT age_band, ord, weight, share, parent_share, band_lo, band_lo + share AS band_hi,
       stack_index, printf('%.0f', share * 100) || '%' AS label,
       printf('%.1f', parent_share * 100) || '%' AS parent_label
FROM stacked
"""


# -- Current-responses table and sketches ---------------------------------------------

def merge_responses(responses: DataFrame, root: str) -> DataFrame:
    """Upsert raw responses into the current-responses table at ``root``; return it."""
    from tessera.operators.upsert import upsert_latest
    cols = [f.name for f in responses.schema.fields]
    return upsert_latest(responses.select(*cols), root, "response_id", "submitted_at")


def response_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the poll responses into the current-responses table (idempotent)."""
    return merge_responses(_responses(spark, data_dir),
                           table_path(spark, "poll_response_upsert", data_dir, "current"))


# Relative standard error asked of the distinct-respondent sketch (HyperLogLog++):
# 4096 registers, about 1.6% standard error, so within 5% for well over 99% of polls.
RESPONDENT_RSD = 0.02


def distinct_respondents_of(responses: DataFrame, rsd: float = RESPONDENT_RSD) -> DataFrame:
    """``poll_id, rows, respondents``: exact rows and estimated distinct respondents per poll.

    The sketch is merged from per-task partial sketches, so the busy poll costs
    one fixed-size sketch per task rather than a shuffle of its respondents.
    """
    return responses.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("respondent_id", rsd).cast("bigint").alias("respondents"))


def distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_respondents_of(_responses(spark, data_dir))


RESPONSE_UPSERT_SQL = """
SELECT * FROM poll_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) = 1
"""

WEIGHTED_BREAKDOWN_SQL = _CURRENT_SQL + """
, split AS (
  SELECT band AS age_band, band_ord AS ord, coalesce(sum(weight), 0.0) AS weight,
         coalesce(sum(weight), 0.0) / nullif(sum(coalesce(sum(weight), 0.0)) OVER (), 0.0) AS share,
         sum(coalesce(sum(weight), 0.0)) OVER ()
           / nullif((SELECT coalesce(sum(weight), 0.0) FROM cur), 0.0) AS parent_share
  FROM banded WHERE ans = 'Support' GROUP BY band, band_ord
), stacked AS (
  SELECT *,
    coalesce(sum(share) OVER (ORDER BY ord NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS band_lo,
    (count(*) OVER () - row_number() OVER (ORDER BY ord NULLS LAST))::BIGINT AS stack_index
  FROM split
)
SELECT age_band, ord, weight, share, parent_share, band_lo, band_lo + share AS band_hi,
       stack_index, printf('%.0f', share * 100) || '%' AS label,
       printf('%.1f', parent_share * 100) || '%' AS parent_label
FROM stacked
"""
