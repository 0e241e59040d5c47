"""Placeholder cells in spreadsheet-style text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cleaning import BLANKS, PLACEHOLDER, blank_placeholder


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def replace_cells(df: DataFrame, old: str = PLACEHOLDER, new: str = "",
                  cols: Sequence[str] | None = None) -> DataFrame:
    """Replace cells equal to ``old`` by ``new`` in ``cols`` (default: every string column).

    Matches whole cells only and keeps column order, names and types, so applying
    it twice gives the same frame.  A narrow projection: no shuffle.
    """
    targets = set(string_columns(df) if cols is None else cols)
    return df.select(*[
        blank_placeholder(F.col(f"`{c}`"), old, new).alias(c) if c in targets else F.col(f"`{c}`")
        for c in df.columns])


def placeholder_census(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per string column: counts of placeholder, near-placeholder, empty and NULL cells.

    ``near`` is a non-NULL, non-empty cell that is not the placeholder yet holds
    only blanks (space, tab, no-break space) or holds the placeholder inside other
    text.  One global aggregate over the table (partial counts per task, one
    final row), then one output row per column.
    """
    cols = list(string_columns(df) if cols is None else cols)
    blank_only = "^[" + BLANKS + r"]+\z"
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        is_ph = v == F.lit(PLACEHOLDER)
        near = (v.isNotNull() & ~is_ph & (v != F.lit(""))
                & (v.rlike(blank_only) | (F.instr(v, PLACEHOLDER) > 0)))
        aggs += [
            F.count_if(is_ph).alias(f"p{i}"),
            F.count_if(near).alias(f"n{i}"),
            F.count_if(v == F.lit("")).alias(f"e{i}"),
            F.count_if(v.isNull()).alias(f"z{i}"),
        ]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"p{i}").alias("placeholder"),
                 F.col(f"n{i}").alias("near"), F.col(f"e{i}").alias("empty"),
                 F.col(f"z{i}").alias("nulls"), F.col("total").alias("total"))
        for i, c in enumerate(cols)])
    return counts.select(F.inline(rows))
