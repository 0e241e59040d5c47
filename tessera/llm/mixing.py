"""Mix sources to target weights: equal-word blocks, apportioned by highest quotients.

Every source's documents are laid end to end in a seeded order and cut into blocks
of equal word counts.  The mix's blocks are shared out among the sources by the
Sainte-Lague method (the next block goes to the source with the highest
``target / (2 * blocks + 1)``), each source's quota is spread evenly over its shards
of consecutive blocks, and a seeded permutation picks the blocks inside a shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.sources.tables import read_table

BLOCK_WORDS = 32
SHARD_BLOCKS = 64


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a size goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if total * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else total * weights[i] / weight
        total -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def highest_quotients(weights: list[float], most: list[int], blocks: int) -> list[int]:
    """Sainte-Lague: hand out ``blocks`` one by one to the highest ``weight / (2 * held + 1)``.

    No party gets more than ``most``.  All blocks that a slightly too high quotient
    would give are handed out at once; only the last few need the queue.
    """
    total = sum(weights)
    blocks = min(blocks, sum(m for m, w in zip(most, weights) if w > 0))
    given = [min(m, max(0, int(w / total * blocks) - 1)) if w > 0 else 0 for w, m in zip(weights, most)]
    queue = [(-w / (2 * g + 1), i) for i, (w, g, m) in enumerate(zip(weights, given, most)) if w > 0 and g < m]
    heapq.heapify(queue)
    for _ in range(blocks - sum(given)):
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < most[i]:
            heapq.heappush(queue, (-weights[i] / (2 * given[i] + 1), i))
    return given


def mix_sources(documents: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float = 1.5,
                most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 7) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``weigh`` gets the sources in code point order, null last, and returns their
    weights.  The mix holds ``share`` times all words; no source is taken more than
    ``most`` times, and what it can't give goes to the others by weight.  One row per
    input row: the id, ``size`` (words), ``source``, ``source_size``, ``target`` (its
    source's words in the mix) and ``taken`` (its own, repeats counted).  Null and
    empty texts have size 0 and are not taken; equal rows are told apart by nothing
    but their place, so they get interchangeable results; an empty table gives no rows.

    Sources are a configured list (they have weights), so their totals are the only
    rows that reach the driver, with one total per written partition.
    """
    spark = documents.sparkSession
    sized = stored(documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))
    totals = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                    key=lambda r: (r[0] is None, (r[0] or "").encode("utf-8")))
    sizes = [n for _, n in totals]
    targets = capped_targets(sizes, weigh([s for s, _ in totals]), share * sum(sizes), most)
    blocks = [-(-n // block_words) for n in sizes]
    quotas = highest_quotients(targets, [int(most * b) for b in blocks],
                               round(sum(targets) / block_words)) if sum(targets) else [0] * len(sizes)
    table = spark.createDataFrame(
        [(s, n, float(t), b, q) for (s, n), t, b, q in zip(totals, targets, blocks, quotas)],
        "name string, source_size long, target double, blocks long, quota long")

    # First pass: the words of each range of the order; second pass: running sums inside the ranges.
    order = [F.col("source"), F.xxhash64("id", F.lit(seed)), F.col("id"), F.col("size")]
    ranged = stored(sized.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    parts = ranged.groupBy("part", "source").agg(F.sum("size").alias("n")).collect()
    before, running = [], {}
    for r in sorted(parts, key=lambda r: r["part"]):
        before.append((r["part"], r["source"], running.get(r["source"], 0)))
        running[r["source"]] = running.get(r["source"], 0) + r["n"]
    before = spark.createDataFrame(before, "part int, of string, before long")

    inside = Window.partitionBy("part", "source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.withColumn("end", F.sum("size").over(inside))
              .join(F.broadcast(before), (ranged["part"] == before["part"]) & F.col("source").eqNullSafe(F.col("of")))
              .join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
              .withColumn("end", F.col("end") + F.col("before")))
    return placed.select(
        F.col("id").alias(id_col), "size", "source", "source_size", "target",
        (_taken_before(F.col("end"), block_words, shard_blocks, seed)
         - _taken_before(F.col("end") - F.col("size"), block_words, shard_blocks, seed)).alias("taken"))


def _taken_before(words: Column, block_words: int, shard_blocks: int, seed: int) -> Column:
    """Words the mix takes from the first ``words`` words of a source.

    Every block is taken ``quota / blocks`` times on average: whole passes over the
    source, and for the rest each shard takes its even part of the quota, starting
    at a seeded block and going round.
    """
    whole = lambda a, b: F.floor(a / b).cast("long")
    blocks = F.greatest(F.col("blocks"), F.lit(1))
    passes, rest = F.expr("quota div greatest(blocks, 1)"), F.expr("quota % greatest(blocks, 1)")
    block = whole(words, F.lit(block_words))
    first = whole(block, F.lit(shard_blocks)) * shard_blocks
    width = F.greatest(F.least(F.lit(shard_blocks), F.col("blocks") - first), F.lit(1))
    due = lambda b: F.floor(b.cast("decimal(18,0)") * rest.cast("decimal(18,0)") / blocks).cast("long")
    spots = due(first + width) - due(first)
    turn = F.pmod(F.xxhash64("source", first, F.lit(seed)), width)
    chosen = lambda n: whole(n, width) * spots + F.least(n % width, spots)
    here = block - first + turn
    return (passes * words + block_words * (due(first) + chosen(here) - chosen(turn))
            + F.when(here % width < spots, words - block * block_words).otherwise(0)).cast("long")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of ``documents``: weights 5, 2, 1 in turn, half as many words again as there are."""
    return mix_sources(read_table(spark, data_dir, "documents"), lambda names: [(5, 2, 1)[i % 3] for i in range(len(names))])
