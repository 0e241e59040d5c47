"""Shared pieces: written intermediate tables, components of a link graph, text as arrays.

Texts are handled inside tasks as one byte array per Arrow batch, so hashing
words or windows is a handful of numpy calls for about a megabyte of text at a
time and a task's memory does not depend on how many rows it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import shared_root

BLOCK_BYTES = 1 << 20
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint location and read it back.

    Later steps then start from files every executor can reach: a lost executor
    costs its running tasks, not the steps before.  Spark drops the shuffle files of
    the step once it is written, so the disk in use is that of one step at a time.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tessera-llm/{uuid.uuid4().hex}"
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns ``a``, ``b``) as rows ``node``, ``component``.

    ``component`` is the smallest node of the component.  A smallest node has no row
    of its own, nor has a node without links: left-join and fall back to the node.
    Alternates two star contractions until the links no longer change, which takes
    about log(nodes) rounds; each is a grouped minimum and a join on it, so a node
    with very many links is never gathered in one task.
    """
    ordered = lambda df: df.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    mark = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
    edges = stored(ordered(links.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = ordered(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(low).distinct())
        now = mark(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def text_blocks(column: pa.Array, block: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``block`` bytes.

    Yields the first row, the texts' bounds and their UTF-8 bytes; a null is an empty
    text, and a text longer than a block is a block of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + block, side="right")) - 1)
        yield lo, bounds[lo:hi + 1] - bounds[lo], data[bounds[lo]:bounds[hi]]
        lo = hi


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0xD1342543DE82EF95
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _running_sums(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums whose differences tell spans apart, and the factors that make these independent of the place."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=total[1:])
    return total, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``: equal bytes give equal hashes wherever they stand."""
    total, down = _running_sums(data, values)
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """``span_hashes`` of every ``width`` bytes of ``data``, which holds at least so many."""
    total, down = _running_sums(data, BYTE_VALUES)
    hashes = total[width:] - total[:-width]
    hashes *= down[:len(hashes)]
    hashes += np.uint64(width)
    return mixed(hashes)


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, and each text's bounds among them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    space = SPACE[data]
    first = np.r_[True, space[:-1]]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    last = np.r_[space[1:], True]
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(first & ~space), np.flatnonzero(last & ~space) + 1
    return span_hashes(data, starts, ends, values), np.searchsorted(starts, bounds)


def long_id(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as a Spark ``long`` column."""
    return pa.array(values.view(np.int64), pa.int64())
