"""Dimension grids, seeded measures, matrices and rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_even, seeded_uniform


def dimension_grid(rows: DataFrame, cols: DataFrame) -> DataFrame:
    """One row per pair of a ``rows`` member and a ``cols`` member.

    The grid is the Cartesian product by definition, so its size is the product of
    the two list sizes; Spark picks the join from the lists' sizes.  An empty list
    gives no rows.
    """
    return rows.crossJoin(cols)


def with_uniform(df: DataFrame, keys: Sequence[str], low: float, high: float,
                 seed: int | str, out: str = "value") -> DataFrame:
    """Add a uniform measure in [low, high) fixed by ``seed`` and each row's keys."""
    return df.withColumn(out, seeded_uniform(seed, keys, low, high))


def round_measures(df: DataFrame, cols: Sequence[str], decimals: int = 2) -> DataFrame:
    """Round ``cols`` half to even at ``decimals`` places; other columns unchanged."""
    targets = set(cols)
    return df.select(*[
        round_half_even(F.col(c), decimals).alias(c) if c in targets else F.col(c)
        for c in df.columns])


def to_matrix(df: DataFrame, keys: Sequence[str], index: str, value: str, n_cols: int,
              row_id: str = "row_id", prefix: str = "c",
              carry: Sequence[str] = ()) -> DataFrame:
    """Lay each group's sequence out as rows of ``n_cols`` values.

    ``index`` is dense and 0-based within a group (``keys``).  The value at ``i``
    goes to row ``i div n_cols``, column ``{prefix}{i mod n_cols}``.  Groups whose
    length is not a multiple of ``n_cols`` are left out (see :func:`matrix_misfits`).
    ``carry`` columns are constant per group and copied to each row.

    The width is fixed by ``n_cols``, never by the data.  Values are pivoted with
    one hash aggregate on ``(keys, row)``, which spreads a long group over many
    tasks; group lengths come from a separate aggregate with one row per group,
    joined back to the (n_cols times smaller) matrix rows.
    """
    keys = list(keys)
    k = F.col(index) % F.lit(n_cols)
    cells = [F.max(F.when(k == F.lit(j), F.col(value))).alias(f"{prefix}{j}") for j in range(n_cols)]
    carried = [F.first(c).alias(c) for c in carry]
    matrix = (df.groupBy(*keys, (F.col(index) / F.lit(n_cols)).cast("bigint").alias(row_id))
                .agg(*carried, *cells))
    kept = group_lengths(df, keys).where(F.col("length") % F.lit(n_cols) == 0).select(*keys)
    return matrix.join(kept, on=keys, how="left_semi")


def group_lengths(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., length``: number of rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("length"))


def matrix_misfits(df: DataFrame, keys: Sequence[str], n_cols: int) -> DataFrame:
    """``keys..., length`` for the groups :func:`to_matrix` leaves out."""
    return group_lengths(df, keys).where(F.col("length") % F.lit(n_cols) != 0)
