"""Score texts by a stupid-backoff language model counted on the rest of the corpus.

A word's score is its n-gram's count over its context's count, or 0.4 times the score
with one word less where the n-gram is new.  Texts are gathered in blocks.  Each
block's distinct n-grams go, with their counts, to the count tables' partitions by
hash; those add up the corpus counts and send them back to the block, where the scores
are summed per document.  A frequent n-gram costs one entry per block, not per use.
The n-grams are counted a range of hashes at a time, as all of them together take
several times the disk of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import LOWER_VALUES, mixed, stored, text_blocks, word_hashes
from tessera.sources.tables import read_table

BLOCK_BYTES, PARTITION_NGRAMS, BACKOFF = 2 << 20, 1 << 22, 0.4
# The n-grams are counted in so many ranges, one after the other.
RANGES = 4


def ngrams(data: np.ndarray, bounds: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams of 1 to ``order`` words that end at each word, each word's text, and its place there."""
    words, at = word_hashes(data, bounds, LOWER_VALUES)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
    grams = [mixed(words + np.uint64(1))]
    for _ in range(order - 1):
        grams.append(mixed(np.r_[np.zeros(1, np.uint64), grams[-1][:-1]][:len(words)] * np.uint64(3) + words))
    return grams, text, np.arange(len(words)) - at[text]


def numbered(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """How many different hashes there are, and each one's place in their order."""
    # Sorting numbers is much faster than finding their order, so each takes its place along in its last bits.
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    if (hashes[order[1:]] < hashes[order[:-1]]).any():  # some differ in their last bits only
        order = np.argsort(hashes)
    rank = np.cumsum(np.r_[False, hashes[order[1:]] != hashes[order[:-1]]][:len(hashes)])
    places = np.empty(len(hashes), np.int64)
    places[order] = rank
    return (int(rank[-1]) + 1 if len(rank) else 0), places


def packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well in ordered and in small numbers."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def score_ngrams(documents: DataFrame, order: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``log_score`` (natural, summed) and ``mean_log_score``.

    Counts leave out the document's own words, so it is scored by the others, copies included.  A
    word that no other document has counts as half an occurrence.  Words are split at ASCII white
    space, A-Z in lower case.  Texts without words, null included, score 0 with a null mean; equal
    rows are documents of their own; an empty table gives no rows.  N-grams are known by 64-bit hashes.
    """
    id_type = dict(documents.dtypes)[id_col]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, bounds, data in text_blocks(batch.column(1), BLOCK_BYTES):
                words = len(word_hashes(data, bounds)[0])
                ids = batch.column(0).slice(lo, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([bounds.tolist()], pa.list_(pa.int64())), pa.array([zstandard.compress(data.tobytes())], pa.binary()), pa.array([words])],
                    ["block", "ids", "bounds", "data", "words"])
                number += 1

    blocks = stored(documents.select(id_col, text_col).mapInArrow(
        gather, f"block long, ids array<{id_type}>, bounds array<long>, data binary, words long"))
    total = blocks.agg(F.sum("words")).first()[0] or 0
    parts = max(1, -(-total * order // PARTITION_NGRAMS))

    def read(row: dict) -> tuple:
        grams, text, place = ngrams(np.frombuffer(zstandard.decompress(row["data"]), np.uint8), np.array(row["bounds"]), order)
        return grams, text, place, [place >= k for k in range(order)]

    def send(first: int, last: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """The blocks' n-grams that belong to the parts from ``first`` up to ``last``."""
        limits = np.arange(first, last + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(parts)

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    grams, _, _, used = read(row)
                    some = [g[u & (g >> np.uint64(32) >= limits[0]) & (g >> np.uint64(32) < limits[-1])] for g, u in zip(grams, used)]
                    found, counts = np.unique(np.concatenate(some), return_counts=True)
                    edges = np.searchsorted(found >> np.uint64(32), limits)
                    some = np.flatnonzero(np.diff(edges))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some + first), pa.array(np.full(len(some), row["block"])),
                         pa.array([packed(found[edges[p]:edges[p + 1]]) for p in some], pa.binary()),
                         pa.array([packed(counts[edges[p]:edges[p + 1]].astype(np.uint32)) for p in some], pa.binary())],
                        ["part", "block", "grams", "counts"])

        return of

    def add(part: pd.DataFrame) -> pd.DataFrame:
        grams = [unpacked(g, np.uint64) for g in part["grams"]]
        _, index = numbered(np.concatenate(grams))
        sums = np.bincount(index, np.concatenate([unpacked(c, np.uint32) for c in part["counts"]])).astype(np.uint64)[index]
        cuts = np.cumsum([len(g) for g in grams])[:-1]
        return pd.DataFrame({"block": part["block"], "part": part["part"], "counts": [zstandard.compress(packed(s)) for s in np.split(sums, cuts)]})

    def scored(row: dict) -> list:
        """The ids of a block, their numbers of words and their scores."""
        grams, text, place, used = read(row)
        found, index = numbered(np.concatenate([g[u] for g, u in zip(grams, used)]))
        known = np.concatenate([np.zeros(0, np.uint64), *(unpacked(zstandard.decompress(c["counts"]), np.uint64) for c in row["counts"] or ())])
        # What is left of each n-gram's count without the document's own uses; of a single use, nothing is.
        others = []
        for u, i in zip(used, np.split(index, np.cumsum([u.sum() for u in used])[:-1])):
            left = known[i].astype(np.float64) - 1
            more = np.flatnonzero(left)
            _, own, uses = np.unique(text[u][more] * max(1, found) + i[more], return_inverse=True, return_counts=True)
            left[more] -= uses[own] - 1
            others.append(left)
        size = np.bincount(text, minlength=len(row["ids"]))
        rest = np.maximum(total - size[text], 1)
        value = np.maximum(others[0], 0.5) / rest
        context = others[0]
        for k in range(1, order):
            count, before = np.zeros(len(text)), np.r_[0.0, context[:-1]][:len(text)]
            count[used[k]] = others[k]
            seen = (count > 0) & (before > 0)
            value = np.where(seen, count / np.maximum(before, 1), np.where(place >= k, BACKOFF, 1) * value)
            context = count
        return [row["ids"], size, np.bincount(text, np.log(value), len(row["ids"]))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = (batch.column(1).type.value_type, pa.int64(), pa.float64())
            for at in range(len(batch)):
                columns = scored(batch.slice(at, 1).to_pylist()[0])
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["id", "n_words", "log_score"])

    step = -(-parts // RANGES)
    sums = [stored(blocks.select("block", "bounds", "data")
                   .mapInArrow(send(first, min(first + step, parts)), "part long, block long, grams binary, counts binary")
                   .groupBy("part").applyInPandas(add, "block long, part long, counts binary")) for first in range(0, parts, step)]
    back = (reduce(DataFrame.union, sums)
            .groupBy(F.col("block").alias("of")).agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("counts")))
    return (blocks.join(back, F.col("block") == F.col("of"), "left").select("block", "ids", "bounds", "data", "counts")
            .mapInArrow(score, f"id {id_type}, n_words long, log_score double")
            .select(F.col("id").alias(id_col), "n_words", "log_score",
                    F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of ``documents`` predicts each document, each word by up to four words before it."""
    return score_ngrams(read_table(spark, data_dir, "documents"), order=5)
