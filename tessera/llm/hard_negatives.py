"""Hard negatives: for each anchor and positive, the nearest vectors of other labels that are not too near.

Every vector keeps its angles to a few reference directions.  By the triangle
inequality, two vectors' angles to one direction bound the angle between them, and
so, with their lengths, their inner product.  Vectors are gathered in groups that
lie alike, and a group is scored for an anchor only if its bounds reach into a window
in which that anchor still looks for something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

# Reference directions and the sample they are chosen from, vectors of a tile and of a group.
DIRECTIONS, SAMPLE, TILE, GROUP = 16, 2048, 1 << 15, 128
# Stored angles are right to about 3e-7, so bounds are widened by more.
SLACK = 1e-6
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def whole(values, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    return np.floor(scale * np.asarray(values, np.float64))


def spread_directions(sample: list[np.ndarray]) -> np.ndarray:
    """Unit vectors of the sample that lie far from one another; all-ones where there is none."""
    x = np.array(sample) / np.array([[np.linalg.norm(v)] for v in sample])
    chosen, nearest = [0], x @ x[0]
    while len(chosen) < min(DIRECTIONS, len(x)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    return np.resize(x[chosen], (DIRECTIONS, x.shape[1]))


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray,
                 most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product each vector can have with a member of each group.

    Groups are known by the range of their angles to each direction and of their lengths.
    """
    near = np.maximum(low - angles[:, None], angles[:, None] - high).max(axis=2)
    far = np.minimum(angles[:, None] + high, 2 * np.pi - angles[:, None] - low).min(axis=2)
    top, bottom = np.cos(np.clip(near - SLACK, 0, np.pi)), np.cos(np.clip(far + SLACK, 0, np.pi))
    norms, within = norms[:, None], lambda v: np.clip(v, LEAST, MOST)
    room = within(norms * most * 1e-9 + 1)
    return (within(within(norms * bottom * np.where(bottom > 0, least, most)) - room),
            within(within(norms * top * np.where(top > 0, most, least)) + room))


class Tile:
    """Candidates of one tile, in groups of one label and like angles."""

    def __init__(self, rows: pa.Table):
        ids, labels, self.vectors, norms, angles = columns_of(rows)
        order = np.lexsort((ids, angles[:, angles.mean(axis=0).argmin()], labels))
        self.ids, self.vectors, labels, norms, angles = (v[order] for v in (ids, self.vectors, labels, norms, angles))
        first = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
        place = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
        starts = np.flatnonzero(place % GROUP == 0)
        self.groups = np.split(np.arange(len(order)), starts[1:])
        self.labels, self.peak = labels[starts], np.abs(self.vectors).max(initial=0)
        self.ranges = (np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts),
                       np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts))

    def scores(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond 64 bits become the nearest such number."""
        if self.peak * np.abs(vector).max(initial=0) * len(vector) < 1 << 53:
            return (self.vectors[rows] @ vector).astype(np.int64)
        other = [int(c) for c in vector]
        return np.array([min(max(sum(int(a) * b for a, b in zip(v, other)), LEAST), MOST) for v in self.vectors[rows]], np.int64)

    def search(self, name: int, vector: np.ndarray, fits: np.ndarray, bottom: np.ndarray, top: np.ndarray,
               windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window the ``count`` highest scores inside and their ids, among groups that fit."""
        order = np.flatnonzero(fits)
        order = order[np.argsort(-top[order], kind="stable")]
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        need = np.array([low for low, _ in windows], np.int64)
        high = np.array([high for _, high in windows], np.int64)
        for at in range(0, len(order), 8):
            groups = order[at:at + 8]
            if top[groups[0]] < need.min():
                break
            groups = groups[((top[groups, None] >= need) & (bottom[groups, None] <= high)).any(axis=1)]
            if not len(groups):
                continue
            rows = np.concatenate([self.groups[g] for g in groups])
            score = self.scores(rows, vector)
            for w in np.flatnonzero(need <= high):
                use = (score >= need[w]) & (score <= high[w]) & (self.ids[rows] != name)
                if use.any():
                    ids, values = np.r_[found[w][0], self.ids[rows[use]]], np.r_[found[w][1], score[use]]
                    best = np.lexsort((ids, ~values))[:count]
                    found[w] = ids[best], values[best]
                    if len(best) == count:
                        need[w] = values[best[-1]]
        return found


def columns_of(rows) -> tuple[np.ndarray, ...]:
    """Ids, labels, vectors, their lengths and their angles as arrays."""
    ids, labels, norms = (rows[c].to_numpy() if isinstance(rows, pa.Table) else rows.column(c).to_numpy() for c in ("id", "label", "norm"))
    stack = lambda c, kind: np.frombuffer(b"".join(rows.column(c).to_pylist()), kind).reshape(len(ids), -1).astype(np.float64)
    return ids, labels, stack("vector", "<f8"), norms, stack("angles", "<f4")


def mine_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and positive the ``negatives`` nearest vectors of other labels within the window.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and
    rounded down.  An anchor's positives are the ``positives`` highest-scoring others of its label; a negative scores
    from ``low`` to ``high`` percent of the positive.  Ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``; fewer rows where there are
    fewer such vectors, and all of it exact.

    Ids and labels are whole numbers.  Rows without id, label or vector, or with a null or non-finite
    component, take no part; vectors of different lengths don't meet.  Repeated rows count as often as they come, but
    never for an anchor of their own id; an anchor given twice is asked once.  An empty table gives no rows.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                             F.col(vector_col).cast("array<double>").alias("x"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    usable = rows.where("id is not null and label is not null and size(x) > 0 and forall(x, c -> c is not null and not isnan(c) and abs(c) < 1e150)")
    sample: dict[int, list[np.ndarray]] = {}
    for row in usable.orderBy(F.xxhash64("id"), "id").select("x").limit(SAMPLE).collect():
        vector = whole(row.x, scale)
        if vector.any():
            sample.setdefault(len(vector), []).append(vector)
    directions = {size: spread_directions(vectors) for size, vectors in sample.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = []
            for values in batch.column(2):
                x = whole(values.values.to_numpy(), scale)
                norm = float(np.linalg.norm(x))
                toward = directions.get(len(x), np.full((DIRECTIONS, len(x)), len(x) ** -0.5))
                angles = np.arccos(np.clip(toward @ (x / (norm or 1)), -1, 1)).astype("<f4")
                told.append((x.tobytes(), norm, angles.tobytes(), len(x) * DIRECTIONS + int(angles.argmin()), angles.tolist()))
            vectors, norms, angles, cells, listed = zip(*told) if told else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(vectors, pa.binary()), pa.array(norms, pa.float64()),
                 pa.array(angles, pa.binary()), pa.array(cells, pa.int64()), pa.array(listed, pa.list_(pa.float32()))],
                ["id", "label", "anchor", "vector", "norm", "angles", "cell", "listed"])

    measured = stored(usable.mapInArrow(measure, "id long, label long, anchor boolean, vector binary, norm double, "
                                                 "angles binary, cell long, listed array<float>"))
    # One row for each direction and vector length, whatever the table's size.
    each = [F.array(*(f(F.col("listed")[i]) for i in range(DIRECTIONS))).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))]
    cells = measured.groupBy("cell").agg(F.count("*").alias("count"), *each, F.min("norm").alias("least"), F.max("norm").alias("most")).collect()
    if not cells:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    parts = {c.cell: c["count"] // TILE + 1 for c in cells}
    part = F.pmod(F.xxhash64("id"), F.create_map(*(F.lit(v) for item in parts.items() for v in item))[F.col("cell")])
    placed = measured.withColumn("tile", F.shiftleft("cell", 24) + part).drop("cell", "listed")
    asking = placed.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "norm", "angles", "tile")).alias("row")).select("id", "row.*")
    asking = stored(asking)

    def windows(scores: list[int], same: bool) -> list[tuple[int, int]]:
        return [(s, MOST) if same else (-(-s * low // 100), s * high // 100) for s in scores]

    def deal(same: bool):
        """Name the tiles that may hold what an anchor looks for, but for its own when looking for more positives."""
        def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles = []
                for row in batch.select(["vector", "norm", "angles", "tile", "scores"]).to_pylist():
                    size = len(row["vector"]) // 8
                    near = [c for c in cells if c.cell // DIRECTIONS == size]
                    bottom, top = score_bounds(np.frombuffer(row["angles"], "<f4")[None].astype(float), np.array([row["norm"]]),
                                               *(np.array([c[k] for c in near], float) for k in ("low", "high", "least", "most")))
                    wanted = windows(row["scores"], same)
                    tiles.append([(c.cell << 24) + p for i, c in enumerate(near) for p in range(parts[c.cell])
                                  if any(a <= b and a <= top[0, i] and bottom[0, i] <= b for a, b in wanted)
                                  and not (same and (c.cell << 24) + p == row["tile"])])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tiles, pa.list_(pa.int64()))], [*batch.schema.names, "tiles"])
        return name

    def look(asks: DataFrame, same: bool) -> DataFrame:
        """Rows ``anchor``, ``of`` (the window's number), ``id``, ``score``: the best of each tile asked."""
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number, held, tile = None, [], None
            for batch in batches:
                found = [[np.empty(0, np.int64)] for _ in range(4)]
                numbers, asked = batch.column("tile").to_numpy(), batch.column("asks").to_numpy()
                cuts = np.flatnonzero(np.r_[True, (numbers[1:] != numbers[:-1]) | (asked[1:] != asked[:-1])][:len(numbers)])
                for lo, hi in zip(cuts, [*cuts[1:], len(numbers)]):
                    run = batch.slice(lo, hi - lo)
                    if numbers[lo] != number:
                        number, held, tile = numbers[lo], [], None
                    if not asked[lo]:
                        held.append(run)
                        continue
                    if tile is None:
                        if not held:
                            continue
                        tile, held = Tile(pa.Table.from_batches(held)), [None]
                    names, labels, vectors, norms, angles = columns_of(run)
                    scores = run.column("scores").to_pylist()
                    for at in range(0, len(names), 64):
                        some = slice(at, at + 64)
                        bottom, top = score_bounds(angles[some], norms[some], *tile.ranges)
                        for i, name in enumerate(names[some].tolist()):
                            best = tile.search(name, vectors[at + i], (tile.labels == labels[at + i]) == same, bottom[i], top[i],
                                               windows(scores[at + i], same), positives if same else negatives)
                            for of, (ids, values) in enumerate(best):
                                for column, value in zip(found, (np.full(len(ids), name), np.full(len(ids), of), ids, values)):
                                    column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["anchor", "of", "id", "score"])

        columns = ["id", "label", "vector", "norm", "angles", "scores"]
        there = placed.withColumn("scores", F.array().cast("array<long>")).select("tile", F.lit(0).alias("asks"), *columns)
        # A tile's candidates come first, then any number of anchors, a batch at a time.  The number of tasks is given,
        # as tiles take long for their size and would otherwise be put together.
        tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (there.union(asks.select("tile", F.lit(1), *columns)).repartition(tasks, "tile").sortWithinPartitions("tile", "asks")
                .mapInArrow(search, "anchor long, of long, id long, score long"))

    def best(found: DataFrame, count: int) -> DataFrame:
        order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def dealt(asks: DataFrame, same: bool) -> DataFrame:
        kinds = ", ".join(f"{n} {t}" for n, t in asks.dtypes)
        return asks.mapInArrow(deal(same), f"{kinds}, tiles array<long>").withColumn("tile", F.explode("tiles"))

    # An anchor's own tile tells what a further positive must score at least.
    own = stored(look(asking.withColumn("scores", F.array(F.lit(LEAST))), True))
    least = own.groupBy("anchor").agg(F.when(F.count("*") >= positives, F.min("score")).alias("least"))
    more = asking.join(least, F.col("id") == F.col("anchor"), "left").withColumn(
        "scores", F.array(F.coalesce("least", F.lit(LEAST)))).drop("anchor", "least")
    near = stored(best(own.union(look(dealt(more, True), True)), positives))
    listed = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    asks = asking.join(listed, F.col("id") == F.col("anchor")).withColumn("scores", F.col("near.score")).drop("anchor", "near")
    found = best(look(dealt(asks, False), False), negatives)
    positive = near.select(F.col("anchor").alias("anchor_id"), (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, (F.col("anchor") == F.col("anchor_id")) & (F.col("of") == F.col("place"))).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
