"""Shares of a whole: totals, category shares, drill-downs, stacks and labels.

Every operator aggregates first and only then applies windows or divides by a
total, so windows and totals see one row per category, never the fact rows.
The grand total is a one-row scalar subquery: Spark computes it once and inlines
it into each row's division.  Divisions use ``try_divide``, so a zero total gives
NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import percent_label


def _measure(weight: str | None) -> Column:
    """Sum of ``weight`` (NULLs skipped), or a row count when ``weight`` is None."""
    return F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))


def group_total(df: DataFrame, keys: Sequence[str], weight: str,
                total: str = "total", rows: str = "rows", weighted: str = "weighted") -> DataFrame:
    """``keys..., total, rows, weighted`` per group (one row overall with no keys).

    ``total`` sums the non-NULL weights (0.0 when there are none), ``rows`` counts
    rows and ``weighted`` counts rows with a weight.
    """
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.col(weight)), F.lit(0.0)).alias(total),
        F.count(F.lit(1)).alias(rows),
        F.count(F.col(weight)).alias(weighted))


def category_share(df: DataFrame, category: str | Sequence[str], weight: str | None = None,
                   measure: str = "rows", share: str = "share") -> DataFrame:
    """``category..., measure, share``: each category's part of the whole.

    ``weight=None`` counts rows; otherwise non-NULL weights are summed.  A NULL
    category is a group of its own.  ``share`` is NULL when the total is 0.
    """
    cats = [category] if isinstance(category, str) else list(category)
    agg = df.groupBy(*cats).agg(_measure(weight).alias(measure))
    total = agg.agg(F.sum(measure)).scalar()
    return agg.withColumn(share, F.try_divide(F.col(measure), total))


def drilldown_share(df: DataFrame, parent: str | Sequence[str], child: str | Sequence[str],
                    focus: object = None, weight: str | None = None,
                    measure: str = "rows", share: str = "share",
                    parent_share: str = "parent_share", parent_measure: str | None = None) -> DataFrame:
    """``parent..., child..., measure, share, parent_share``.

    ``share`` is relative to the parent, ``parent_share`` relative to the whole.
    The whole is taken before ``focus`` (a parent value) narrows the output, so a
    focused parent keeps its true share.  ``parent`` may list several columns
    (for example a poll and an answer); then the whole is per first column.
    """
    parents = [parent] if isinstance(parent, str) else list(parent)
    children = [child] if isinstance(child, str) else list(child)
    agg = df.groupBy(*parents, *children).agg(_measure(weight).alias(measure))
    pw = F.sum(measure).over(Window.partitionBy(*parents))
    if len(parents) == 1:
        whole = agg.agg(F.sum(measure)).scalar()
    else:
        whole = F.sum(measure).over(Window.partitionBy(*parents[:-1]))
    out = (agg.withColumn("_parent", pw)
              .withColumn(share, F.try_divide(F.col(measure), F.col("_parent")))
              .withColumn(parent_share, F.try_divide(F.col("_parent"), whole)))
    if parent_measure:
        out = out.withColumnRenamed("_parent", parent_measure)
    else:
        out = out.drop("_parent")
    if focus is not None:
        out = out.where(F.col(parents[-1]) == F.lit(focus))
    return out


def cumulative_bands(df: DataFrame, partition: str | Sequence[str], order: Sequence[Column | str],
                     share: str = "share", lo: str = "band_lo", hi: str = "band_hi",
                     index: str = "stack_index") -> DataFrame:
    """Stack each partition's shares in ``order``.

    ``band_lo`` is the sum of the shares before the row, ``band_hi`` is
    ``band_lo + share`` and ``stack_index`` counts the rows after it (the last row
    is 0, on top).  ``order`` must be unique within a partition.  Apply to
    aggregated shares: the window sorts one row per category.
    """
    parts = [partition] if isinstance(partition, str) else list(partition)
    ordered = Window.partitionBy(*parts).orderBy(*order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(lo, F.coalesce(F.sum(share).over(before), F.lit(0.0)))
              .withColumn(hi, F.col(lo) + F.col(share))
              .withColumn(index, (F.count(F.lit(1)).over(Window.partitionBy(*parts))
                                  - F.row_number().over(ordered)).cast("bigint")))


def percent_labels(df: DataFrame, labels: Mapping[str, tuple[str, int]]) -> DataFrame:
    """Add percent labels: ``{out_col: (fraction_col, decimals)}``.

    Each label is rounded on its own, so labels need not add up to 100%.
    """
    for out, (col, decimals) in labels.items():
        df = df.withColumn(out, percent_label(col, decimals))
    return df
