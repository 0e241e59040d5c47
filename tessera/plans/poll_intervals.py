"""Margins of error for poll shares, from polls redrawn among the people who answered.

A poll is redrawn by taking as many people as it has, at random and with replacement,
each with all of their responses.  Polls of very many people are redrawn by random
groups instead: the sums of groups vary from draw to draw as those of people do, so one
task handles a few thousand sums whatever the size of the poll.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.polls import current_responses, normalized_answer
from tessera.sources.tables import read_table

# People of a poll that are drawn one by one, or groups beyond; redrawn polls; and draws held in memory at once.
GROUPS, DRAWS, AT_ONCE = 4096, 4000, 250


def redrawn_shares(weights: np.ndarray, seed: int, draws: int = DRAWS) -> np.ndarray:
    """Each column's share of the total in polls whose rows are drawn from ``weights``; those without weight are left out."""
    random, rows = np.random.default_rng(seed), len(weights)
    polls = np.arange(AT_ONCE)[:, None] * rows
    times = lambda: np.bincount((random.integers(0, rows, (AT_ONCE, rows)) + polls).ravel(), minlength=AT_ONCE * rows).reshape(AT_ONCE, rows)
    drawn = np.concatenate([times() @ weights for _ in range(draws // AT_ONCE)])
    drawn = drawn[drawn.sum(axis=1) > 0]
    return drawn / drawn.sum(axis=1, keepdims=True)


def share_intervals_of(responses: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``poll_id, answer, responses, share, low, high``: weighted answer shares with their 95% bounds.

    Responses without a respondent count as a person each.  A missing weight adds nothing, but its response is
    counted.  Share and bounds are NULL for a poll without any weight.
    """
    current = current_responses(responses, ["poll_id", "respondent_id", "answer", "weight"])
    # Names of people and of single responses never meet, as the second part tells them apart.
    person = F.xxhash64(F.coalesce("respondent_id", "response_id"), F.col("respondent_id").isNull())
    people = (current.groupBy("poll_id", person.alias("person"), normalized_answer().alias("answer"))
              .agg(F.count(F.lit(1)).alias("responses"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")))
    sizes = people.groupBy("poll_id").agg(F.count_distinct("person").alias("people"))
    drawn_as = F.when(F.col("people") <= groups, F.col("person")).otherwise(F.pmod("person", F.lit(groups)))
    sums = (people.join(sizes, "poll_id").groupBy("poll_id", drawn_as.alias("person"), "answer")
            .agg(F.sum("responses").alias("responses"), F.sum("weight").alias("weight")))

    def bounds(poll: pd.DataFrame) -> pd.DataFrame:
        poll = poll.sort_values(["person", "answer"], na_position="last")
        answers, columns = np.unique(poll["answer"].fillna("").to_numpy(str), return_inverse=True)
        rows = np.unique(poll["person"], return_inverse=True)[1]
        weights = np.zeros((rows.max() + 1, len(answers)))
        weights[rows, columns] = poll["weight"]
        total = weights.sum()
        share = low = high = np.full(len(answers), np.nan)
        if total > 0:
            share = weights.sum(axis=0) / total
            drawn = redrawn_shares(weights, abs(int(poll["poll_id"].iloc[0])))
            low, high = (np.quantile(drawn, q, axis=0, method=m) for q, m in ((0.025, "inverted_cdf"), (0.975, "higher")))
        counts = np.bincount(columns, poll["responses"]).astype(np.int64)
        return pd.DataFrame({"poll_id": poll["poll_id"].iloc[0], "answer": [a or None for a in answers], "responses": counts,
                             "share": share, "low": low, "high": high})

    # The number of tasks is given, as polls take long for their size and would otherwise be put together.
    tasks = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = sums.repartition(tasks, "poll_id").groupBy("poll_id").applyInPandas(
        bounds, "poll_id long, answer string, responses long, share double, low double, high double")
    known = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return out.select("poll_id", "answer", "responses", known("share"), known("low"), known("high"))


# -- (spark, data_dir) entry points --------------------------------------------------

def share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted answer shares of every poll with a 95% margin of error."""
    return share_intervals_of(read_table(spark, data_dir, "poll_responses"))


# -- Reference SQL (DuckDB dialect) --------------------------------------------------

# The shares alone; their bounds are drawn at random.
WEIGHTED_POLL_SHARES_SQL = """
WITH cur AS (
  SELECT poll_id, weight, lower(trim(answer, ' ' || chr(9) || chr(160))) AS typed FROM poll_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) = 1
), named AS (
  SELECT poll_id, weight, CASE WHEN typed IN ('support', 'oppose', 'unsure')
                          THEN upper(typed[1]) || typed[2:] END AS answer FROM cur
)
SELECT poll_id, answer, count(*) AS responses,
       coalesce(sum(weight), 0) / nullif(sum(sum(weight)) OVER (PARTITION BY poll_id), 0) AS share
FROM named GROUP BY poll_id, answer
"""
