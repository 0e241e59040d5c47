"""Latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns kept.

    Rows tied on ``(key, order)`` must be identical; any one of them is returned.
    An aggregate, not a window: each task keeps only its latest row per key before
    the shuffle, so a key with millions of resent copies moves a handful of rows.
    Select the columns you need before calling; every column is carried along.
    """
    others = [c for c in df.columns if c != key]
    picked = F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(f"`{order}`"))
    return (df.groupBy(key).agg(picked.alias("_latest"))
              .select(key, *[F.col("_latest").getField(c).alias(c) for c in others]))
