"""Keyed upsert: merge new rows into a table, keeping each key's latest row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators.latest import latest_per_key
from tessera.sources.snapshots import read_current, write_generation


def upsert_latest(updates: DataFrame, root: str, key: str, order: str) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` and return it; a row wins only if its ``order`` is later.

    Rows tied on ``(key, order)`` must be identical.  So batches can arrive in any order, be split any way,
    or be merged twice after a restart, and the table ends the same.  Stored and new rows are reduced to the
    latest per key in one job, whose result becomes the table's next version; read it with ``read_current``.
    One writer at a time; readers may run at any time.
    """
    stored = read_current(updates.sparkSession, root, updates.schema)
    rows = updates if stored is None else stored.unionByName(updates)
    return write_generation(latest_per_key(rows, key, order).select(*updates.columns), root)
