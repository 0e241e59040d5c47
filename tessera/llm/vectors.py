"""Near-duplicate vectors: a pigeonhole join over low-dimensional blocks of rotated vectors.

Unit vectors of cosine ``c`` are ``2 - 2c`` apart in squared distance.  After a
rotation that spreads this evenly, at least one of ``m`` blocks of coordinates holds
no more than its proportional part.  So each block is joined on its own, by distance
within that budget, and pairs that any block finds are checked on the whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import components, stored
from tessera.sources.tables import read_table

# Vectors that a task compares with one another at most, and a block's coordinates.
TILE, BLOCK = 1 << 15, 8
# Rows that are sent to tiles at a time: so many for each vector, or so many in all if that is more.
SENT, LEAST_SENT = 4, 1 << 20


def by_length(embeddings: DataFrame, vector_col: str) -> list[DataFrame]:
    """The rows of each vector length; rows without a vector are with the most common one.

    A table has a few lengths, one for each model that made its vectors.
    """
    size = F.coalesce(F.size(vector_col), F.lit(-1))
    counts = embeddings.where(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").collect()
    others = [r["size"] for r in counts[1:]]
    return [embeddings.where(~size.isin(others))] + [embeddings.where(size == n) for n in others]


def usable_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int, str]:
    """Rows ``id``, ``vector`` (its numbers as bytes, or null), the vectors' length and number type.

    All vectors have one length.  Null where the vector is null, empty, zero, or holds a null or a number that is not finite.
    """
    kind = "<f4" if dict(embeddings.dtypes)[vector_col] == "array<float>" else "<f8"
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    size = rows.where("size(vector) > 0").agg(F.max(F.size("vector"))).first()[0] or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            fits = pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False)
            some = column.filter(pa.array(fits))
            x = some.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            good = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
            out = np.full(len(batch), None, object)
            out[np.flatnonzero(fits)[good]] = [v.tobytes() for v in x[good].astype(kind)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "vector"])

    return rows.mapInArrow(pack, f"id {dict(rows.dtypes)['id']}, vector binary"), size, kind


def unit(vectors, kind: str, size: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix, of length 1 in double precision."""
    x = np.frombuffer(b"".join(vectors), kind).reshape(-1, size).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def close_pairs(x: np.ndarray, y: np.ndarray, block: slice, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose ``block`` coordinates are about ``budget`` apart in squared distance, a strip at a time."""
    a, b = x[:, block].astype(np.float32), y[:, block].astype(np.float32)
    least = ((b * b).sum(axis=1) - np.float32(budget + 1e-5)) / 2
    for lo in range(0, len(a), 256):
        strip = a[lo:lo + 256]
        i, j = np.nonzero(strip @ b.T >= least + (strip * strip).sum(axis=1)[:, None] / 2)
        for at in range(0, len(i), 100_000):
            yield i[at:at + 100_000] + lo, j[at:at + 100_000]


def joined(low: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``low``, each member's smallest fellow, after the groups of ``i`` and ``j`` are joined pair by pair.

    Only a group's smallest member is given a new fellow, so all the others follow it.
    """
    while True:
        a, b = low[i], low[j]
        apart = a != b
        if not apart.any():
            return low
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        low = low.copy()
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low != low[low]).any():
            low = low[low]


def link_vectors(embeddings: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, ``n_links`` (other rows at ``cosine`` or nearer), ``component_id``, ``kept``.

    ``component_id`` is the smallest id that links reach and ``kept`` marks the row with that id.
    Vectors that are null, zero, or hold nulls or numbers that aren't finite link with nothing, nor
    do vectors of different lengths.  Equal vectors are compared once and counted as often
    as they come; an empty table gives no rows.
    """
    return reduce(DataFrame.union, (_link(rows, cosine, id_col, vector_col) for rows in by_length(embeddings, vector_col)))


def _link(embeddings: DataFrame, cosine: float, id_col: str, vector_col: str) -> DataFrame:
    rows, size, kind = usable_vectors(embeddings, id_col, vector_col)
    rows = stored(rows.withColumn("key", F.xxhash64("vector")))
    distinct = rows.where("vector is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count("*").alias("times"))
    cuts = [slice(lo, min(lo + BLOCK, size)) for lo in range(0, size, BLOCK)]
    budgets = [(2 - 2 * cosine) * (c.stop - c.start) / size for c in cuts]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Home cells, and cells next to them from which a vector is within reach.

        A block's first two coordinates are cut at twice its reach, so only one side of each is near.
        Of two neighbouring cells the upper one's vectors visit the lower one.
        """
        for batch in batches:
            x = unit(batch.column(1).to_pylist(), kind, size) @ rotation(size) if len(batch) else np.zeros((0, size))
            out = [(np.zeros(0, np.int64),) * 2]
            for b, (cut, budget) in enumerate(zip(cuts, budgets)):
                at = x[:, cut][:, :2] / (2 * budget ** 0.5 + 1e-6)
                at = np.c_[at, np.zeros((len(at), 2 - at.shape[1]))]
                home = np.floor(at).astype(np.int64)
                near = np.where(at - home < 0.5, -1, 1)
                for dx, dy in ((0, 0), (1, 0), (0, 1), (1, 1)):
                    step = near * (dx, dy)
                    goes = (step[:, 0] < 0) | ((step[:, 0] == 0) & (step[:, 1] <= 0))
                    cell = home[goes] + step[goes] + 4096
                    cell = (b << 32) + (cell[:, 0] << 16) + cell[:, 1]
                    out.append((np.flatnonzero(goes), 2 * cell + bool(dx or dy)))
            who, cell = (np.concatenate(c) for c in zip(*out))
            ends = np.r_[0, np.cumsum(np.bincount(who, minlength=len(batch)))]
            cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cell[np.argsort(who, kind="stable")]))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], ["key", "vector", "times", "cells"])

    # A vector is stored once, with all its cells: each is doubled, and odd where the vector is a guest.
    placed = stored(distinct.select("key", "vector", "times").mapInArrow(place, "key long, vector binary, times long, cells array<long>"))
    # Cells over a tile are cut into parts, and every two parts meet. There are no more cells than the unit cube has.
    cell = F.shiftright("seat", 1)
    parts = stored(placed.select(F.explode("cells").alias("seat")).groupBy(cell.alias("of")).count()
                   .withColumn("parts", F.ceil(F.col("count") / (TILE // 2))))
    sent = parts.agg(F.sum(F.col("count") * F.col("parts"))).first()[0] or 0
    turns = max(1, -(-sent // max(SENT * placed.count(), LEAST_SENT)))

    def seated(turn: int) -> DataFrame:
        """The vectors of the tiles whose ``turn`` it is: two parts' numbers and the cell's hash add up to it, modulo ``turns``."""
        first = F.pmod(F.lit(turn) - F.col("part") - F.pmod(F.xxhash64("cell"), F.lit(turns)), F.lit(turns))
        return (placed.select("key", "vector", "times", F.explode("cells").alias("seat"))
                .select("key", "vector", "times", (F.col("seat") % 2 == 1).alias("guest"), cell.alias("cell"))
                .join(F.broadcast(parts.select("of", "parts")), F.col("cell") == F.col("of"))
                .withColumn("part", F.pmod(F.xxhash64("key", "cell"), "parts")).withColumn("first", first).where("first < parts")
                .withColumn("other", F.explode(F.sequence("first", F.col("parts") - 1, F.lit(turns).cast("long"))))
                .select("key", "vector", "times", "guest", "part", "cell", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")))

    def join(tile: pd.DataFrame) -> pd.DataFrame:
        b = int(tile["cell"].iloc[0]) >> 32
        x = unit(tile["vector"], kind, size)
        turned = x @ rotation(size)
        guest, part, times = (tile[c].to_numpy() for c in ("guest", "part", "times"))
        one, two = tile["one"].iloc[0], tile["two"].iloc[0]
        sides = [(~guest & (part == one), part == two)] if one == two else \
            [(~guest & (part == one), part == two), (guest & (part == one), ~guest & (part == two))]
        links, low = np.zeros(len(x), np.int64), np.arange(len(x))
        for left, right in sides:
            left, right = np.flatnonzero(left), np.flatnonzero(right)
            for i, j in close_pairs(turned[left], turned[right], cuts[b], budgets[b]):
                i, j = left[i], right[j]
                use = (i < j) | guest[j] if one == two else np.ones(len(i), bool)
                i, j = i[use], j[use]
                i, j = (v[np.einsum("ij,ij->i", x[i], x[j]) >= cosine] for v in (i, j))
                # The first block that finds a pair counts it.
                apart = np.add.reduceat((turned[i] - turned[j]) ** 2, [c.start for c in cuts], axis=1)
                use = (apart <= np.array(budgets) + 1e-9).argmax(axis=1) == b
                i, j = i[use], j[use]
                links += np.bincount(i, times[j], len(x)).astype(np.int64) + np.bincount(j, times[i], len(x)).astype(np.int64)
                low = joined(low, i, j)
        keys = tile["key"].to_numpy()
        return pd.DataFrame({"key": keys, "links": links, "head": keys[low]})[(links > 0) | (low != np.arange(len(x)))]

    found = reduce(DataFrame.union, (stored(seated(turn).groupBy("cell", "one", "two").applyInPandas(join, "key long, links long, head long"))
                                     for turn in range(turns)))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = components(found.where("key <> head").select(F.col("key").alias("a"), F.col("head").alias("b")))
    copies = placed.select("key", "times")
    named = (rows.select("id", F.when(F.col("vector").isNotNull(), F.col("key")).alias("key")).join(copies, "key", "left")
             .join(counts, "key", "left").join(groups, F.col("key") == F.col("node"), "left")
             .select("id", (F.coalesce("links", F.lit(0)) + F.coalesce("times", F.lit(1)) - 1).alias("n_links"),
                     F.coalesce("component", "key").alias("group")))
    names = named.where("group is not null").groupBy("group").agg(F.min("id").alias("name"))
    name = F.coalesce("name", "id")
    return named.join(names, "group", "left").select(
        F.col("id").alias(id_col), "n_links", name.alias("component_id"), (F.col("id") == name).alias("kept"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all ``embeddings`` at a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
