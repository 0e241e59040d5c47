"""When cost series moved to a new level: each series cut into stretches around a steady mean."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# A cut has to pay for itself: this many times ln(readings) times the noise between neighbours.
CUT_WEIGHT = 3.0
# Ways to cut a series whose totals differ by less are equally good.
TIE = 1e-9


class Spread:
    """Squared distances of stretches of ``values`` from their own mean, from running sums."""

    def __init__(self, values: np.ndarray):
        centred = values - values.mean()
        self.sums = np.concatenate([[0.0], np.cumsum(centred)])
        self.squares = np.concatenate([[0.0], np.cumsum(centred * centred)])

    def __call__(self, start, end):
        total = self.sums[end] - self.sums[start]
        return np.maximum(self.squares[end] - self.squares[start] - total * total / (end - start), 0.0)


def least_totals(values: np.ndarray, penalty: float) -> np.ndarray:
    """For every length n, the least total of the first n values; each stretch costs ``penalty``, the first none.

    A start that is worse by now than cutting here can't win later, so it is dropped (pruned exact segmentation).
    """
    spread, least = Spread(values), np.full(len(values) + 1, -penalty)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        totals = least[starts] + spread(starts, end)
        least[end] = totals.min() + penalty
        starts = np.append(starts[totals <= least[end] + TIE], end)
    return least


def level_cuts(values: np.ndarray) -> list[int]:
    """Where to cut ``values`` for the least total; of equally good ways, the fewest cuts, then the earliest."""
    n = len(values)
    if n < 2:
        return []
    penalty = CUT_WEIGHT * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    spread, before = Spread(values), least_totals(values, penalty)
    limit = before[n] + TIE
    if spread(0, n) <= limit:
        return []
    after = least_totals(values[::-1], penalty)[::-1]
    # Only cuts that some good enough way has; ``rest[p]`` is the least total from p on with as many cuts as tried.
    places = np.flatnonzero(before + penalty + after <= limit)
    places = places[(places > 0) & (places < n)]
    rest = [spread(places, n)]
    while True:
        first = spread(0, places) + penalty + rest[-1]
        if first.min() <= limit:
            break
        rest.append(np.array([np.min(spread(p, places[i + 1:]) + penalty + rest[-1][i + 1:], initial=np.inf)
                              for i, p in enumerate(places)]))
    cuts, spent, start = [], 0.0, 0
    for following in reversed(rest):
        later = places > start
        totals = spent + spread(start, places[later]) + penalty
        chosen = np.flatnonzero(totals + following[later] <= limit)[0]
        spent, start = totals[chosen], int(places[later][chosen])
        cuts.append(start)
    return cuts


def level_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per stretch for batches of whole series (``series_id, seqs, readings``)."""
    for batch in batches:
        rows = []
        for series, seqs, readings in zip(batch["series_id"], batch["seqs"], batch["readings"]):
            values = np.asarray(readings, float)
            edges, level = [0, *level_cuts(values), len(values)], None
            for i, (start, end) in enumerate(zip(edges, edges[1:])):
                last, level = level, values[start:end].mean()
                rows.append((series, i, seqs[start], seqs[end - 1], end - start, level, None if last is None else level - last))
        yield pd.DataFrame(rows, columns=["series_id", "stretch", "first_seq", "last_seq", "readings", "level", "change"])


def level_breaks_of(readings: DataFrame) -> DataFrame:
    """``series_id, stretch, first_seq, last_seq, readings, level, change``: one row per stretch of a series.

    Missing readings are left out.  Spark brings each series together as one row in order; a task
    needs memory in proportion to its longest series.
    """
    series = (readings.where("value IS NOT NULL").groupBy("series_id")
              .agg(F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("points"))
              .select("series_id", F.col("points.seq").alias("seqs"), F.col("points.value").alias("readings")))
    stretches = series.mapInPandas(level_stretches, "series_id long, stretch long, first_seq long, last_seq long, "
                                                    "readings long, level double, change double")
    return stretches.withColumn("change", F.when(F.col("stretch") > 0, F.col("change")))


# -- (spark, data_dir) entry points --------------------------------------------------

def level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_breaks_of(read_table(spark, data_dir, "cost_series"))
