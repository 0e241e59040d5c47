"""Approximate nearest neighbours: a pruned directed graph per shard, searched by beam.

Each shard of vectors gets a graph: a greedy search from the middle proposes a new
vector's neighbours, and one of them is kept only if no kept one is much nearer to it
than the new vector is, which leaves edges in all directions.  Queries go through
every shard's graph in blocks and the best of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.vectors import by_length, unit, usable_vectors
from tessera.sources.tables import read_table

# Vectors of a shard, queries sent to it together, and queries searched at once.
SHARD, QUERY_BLOCK, SEARCHED = 8192, 8192, 512
EDGES, BEAM, STARTS, RELAXED = 32, 64, 32, 1.2


def beam_search(x: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest found per query, nearest first: rows of ``x`` (-1: none) and their cosines."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids, near = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
    ids[:, :len(starts)], near[:, :len(starts)] = starts, queries @ x[starts].T
    opened, seen = np.zeros((n, beam), bool), np.zeros((n, len(x)), np.int16)
    seen[:, starts] = -1
    while True:
        # Open each query's four nearest unopened vectors at once.
        rank = np.where(opened | (ids < 0), -np.inf, near)
        best = np.argpartition(-rank, 3, axis=1)[:, :4]
        live = np.take_along_axis(rank, best, 1) > -np.inf
        if not live.any():
            break
        opened[np.broadcast_to(rows, best.shape)[live], best[live]] = True
        new = edges[np.where(live, np.take_along_axis(ids, best, 1), -1)]
        new[~live] = -1
        new = new.reshape(n, -1)
        fresh = (new >= 0) & (seen[rows, new] == 0)
        turn = np.arange(1, new.shape[1] + 1, dtype=np.int16)
        r, c = np.nonzero(fresh)
        seen[r, new[r, c]] = turn[c]
        once = seen[r, new[r, c]] == turn[c]
        r, c = r[once], c[once]
        seen[r, new[r, c]] = -1
        score = np.full(new.shape, -np.inf, np.float32)
        score[r, c] = np.einsum("ij,ij->i", x[new[r, c]], queries[r])
        all_near = np.concatenate([near, score], axis=1)
        keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near = np.take_along_axis(all_near, keep, 1)
        ids = np.where(near > -np.inf, np.take_along_axis(np.concatenate([ids, new], axis=1), keep, 1), -1)
        opened = np.take_along_axis(np.concatenate([opened, np.zeros(new.shape, bool)], axis=1), keep, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def pruned(x: np.ndarray, own: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``EDGES`` of each row's candidates (nearest first): the next nearest that no kept one is
    ``RELAXED`` times nearer to than the row's own vector is."""
    out = np.full((len(own), EDGES), -1)
    vectors = x[ids]
    apart = 2 - 2 * near
    left = (ids >= 0) & (ids != own[:, None])
    rows = np.arange(len(own))
    for k in range(EDGES):
        some = left.any(axis=1)
        if not some.any():
            break
        first = left.argmax(axis=1)
        out[some, k] = ids[rows, first][some]
        between = 2 - 2 * np.einsum("ijk,ik->ij", vectors, vectors[rows, first])
        left &= RELAXED ** 2 * between > apart
        left[rows, first] = False
    return out


def build_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the graph over unit vectors (float32), and the vectors to start from.

    Starting from some vectors of everywhere keeps a dense cluster from closing off the rest.
    """
    edges = np.full((len(x) + 1, EDGES), -1)  # the last row serves the index -1
    order = np.random.default_rng(11).permutation(len(x))
    starts = order[:STARTS]
    near = x[starts] @ x[starts].T
    by = np.argsort(-near, axis=1)
    edges[starts] = pruned(x, starts, starts[by], np.take_along_axis(near, by, 1))
    lo, step = len(starts), STARTS
    while lo < len(x):
        new = order[lo:lo + step]
        ids, near = beam_search(x, edges, starts, x[new])
        edges[new] = pruned(x, new, ids, near)
        # Back edges: each neighbour chooses again among what it has and its new visitors.
        to = edges[new]
        source, target = np.repeat(new, EDGES)[to.ravel() >= 0], to[to >= 0]
        touched = np.unique(target)
        old = edges[touched]
        target = np.r_[target, np.repeat(touched, EDGES)[old.ravel() >= 0]]
        source = np.r_[source, old[old >= 0]]
        target, source = np.unique(np.c_[target, source], axis=0).T
        near = np.einsum("ij,ij->i", x[target], x[source])
        by = np.lexsort((-near, target))
        target, source, near = target[by], source[by], near[by]
        first = np.searchsorted(target, touched)
        place = np.arange(len(target)) - first[np.searchsorted(touched, target)]
        keep = place < 2 * EDGES
        row = np.searchsorted(touched, target[keep])
        ids, score = np.full((len(touched), 2 * EDGES), -1), np.full((len(touched), 2 * EDGES), -np.inf, np.float32)
        ids[row, place[keep]], score[row, place[keep]] = source[keep], near[keep]
        many = (ids[:, EDGES] >= 0)
        edges[touched[~many]] = ids[~many, :EDGES]
        if many.any():
            edges[touched[many]] = pruned(x, touched[many], ids[many], score[many])
        lo, step = lo + step, min(512, 2 * step)
    return edges, starts


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows by cosine found for each row where ``is_query`` holds.

    Columns ``query_id``, ``rank`` from 1, the id and ``score``, the cosine in double precision; ties
    go to the smaller id.  A query's own id is no candidate, and equal rows count once.  Rows without
    an id and vectors that are null, zero or not finite take no part; vectors of different lengths don't meet.
    Equal vectors are one node of the graph, and give up to ``k + 1`` of their smallest ids.
    """
    both = F.struct(F.col(id_col).alias("id"), F.coalesce(is_query, F.lit(False)).alias("query")).alias("both")
    rows = embeddings.select(both, F.col(vector_col).alias("vector"))
    return reduce(DataFrame.union, (_nearest(some, k) for some in by_length(rows, "vector"))).withColumnRenamed("id", id_col)


def _nearest(embeddings: DataFrame, k: int) -> DataFrame:
    rows, size, kind = usable_vectors(embeddings, "both", "vector")
    rows = stored(rows.where("vector is not null and id.id is not null").select("id.id", "id.query", "vector").distinct())
    id_type = dict(rows.dtypes)["id"]
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = stored(rows.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-nodes.count() // SHARD))
    blocks = max(1, -(-rows.where("query").count() // QUERY_BLOCK))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        x = unit(shard["vector"], kind, size).astype(np.float32)
        edges, starts = build_graph(x)
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "starts": [starts], "edges": [edges.astype(np.int32).tobytes()],
                             "vectors": [b"".join(shard["vector"])], "ids": [list(shard["ids"])]})

    graphs = stored(nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).groupBy("shard").applyInPandas(
        build, f"shard long, starts array<long>, edges binary, vectors binary, ids array<array<{id_type}>>"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                starts, edges, vectors, ids, queries = (batch.column(i)[row].as_py() for i in range(5))
                x = unit([vectors], kind, size)
                q = unit([v["vector"] for v in queries], kind, size)
                small, edges, out = x.astype(np.float32), np.frombuffer(edges, np.int32).reshape(-1, EDGES), []
                for lo in range(0, len(q), SEARCHED):
                    some = q[lo:lo + SEARCHED]
                    found = beam_search(small, edges, np.array(starts), some.astype(np.float32))[0][:, :4 * k]
                    score = np.where(found >= 0, np.einsum("ijk,ik->ij", x[found], some), -np.inf)
                    for query, near, marks in zip(queries[lo:lo + SEARCHED], found, score):
                        best = sorted((-s, i) for n, s in zip(near, marks) if n >= 0 for i in ids[n] if i != query["id"])[:k]
                        out += [(query["id"], i, -s) for s, i in best]
                columns = list(zip(*out)) if out else [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.column(5).type), pa.array(columns[1], batch.column(5).type),
                                                  pa.array(columns[2], pa.float64())], ["query_id", "id", "score"])

    # Every block of queries meets every graph.  Tasks read both from files, so neither is broadcast or sent once per meeting.
    asked = stored(rows.where("query").groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
                   .agg(F.collect_list(F.struct("id", "vector")).alias("queries")).select("queries"))
    found = (graphs.hint("shuffle_replicate_nl").crossJoin(asked)
             .select("starts", "edges", "vectors", "ids", "queries", F.lit(None).cast(id_type))
             .mapInArrow(search, f"query_id {id_type}, id {id_type}, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
