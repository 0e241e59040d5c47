"""Score texts for quality: random-indexing word vectors, pooled, then a small network.

A token's index vector is a few random signs drawn from its hash; a known token's
vector is the sum of its neighbours' index vectors in the labelled sample.  A
document is the mean of its tokens' vectors, which a two-layer network turns into a
probability, calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.common import SPACE, span_hashes, text_blocks
from tessera.sources.tables import read_table

# The classifier is fitted on at most so many labelled rows, and knows at most one token per slot.
SAMPLE_ROWS, SLOTS, WIDTH, HIDDEN, NEAR = 6000, 1 << 16, 32, 32, 2

# Space, letters and all bytes beyond ASCII, digits, other signs: a token ends where the kind changes.
KIND = np.full(256, 3, np.uint8)
KIND[128:] = KIND[65:91] = KIND[97:123] = 1
KIND[48:58] = 2
KIND[SPACE] = 0


def token_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of one kind of character, and each text's bounds among them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    kind = KIND[data]
    new = np.r_[True, kind[1:] != kind[:-1]]
    new[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.r_[starts[1:], len(data)]
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def index_vectors() -> np.ndarray:
    """Ternary vectors, a quarter of each not zero; a token's is the one at its hash modulo their number."""
    signs = np.random.default_rng(1).integers(0, 8, (4096, WIDTH))
    return ((signs == 0).astype(np.float32) - (signs == 1)) * np.float32(2 / WIDTH ** 0.5)


@dataclass
class Model:
    """What scoring needs; a few megabytes whatever the corpus."""

    keys: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, column: pa.Array) -> np.ndarray:
        """The mean token vector of each text; zeros for a text without tokens."""
        out = [np.zeros((0, WIDTH), np.float32)]
        for _, bounds, data in text_blocks(column):
            hashes, at = token_hashes(data, bounds)
            slot = (hashes >> np.uint64(48)).astype(np.int64)
            rows = np.where(self.keys[slot] == hashes, slot, SLOTS + (hashes & np.uint64(4095)).astype(np.int64))
            sums = np.zeros((len(bounds) - 1, WIDTH), np.float32)
            full = at[1:] > at[:-1]
            for lo in np.flatnonzero(full)[::64]:
                some = np.flatnonzero(full[lo:])[:64] + lo
                part = self.vectors[rows[at[some[0]]:at[some[-1] + 1]]]
                sums[some] = np.add.reduceat(part, at[some] - at[some[0]], axis=0)
            out.append(sums / np.maximum(at[1:] - at[:-1], 1)[:, None])
        return np.concatenate(out)

    def logits(self, x: np.ndarray) -> np.ndarray:
        mean, scale, w1, b1, w2, b2 = self.layers
        return np.tanh((x - mean) / scale @ w1 + b1) @ w2 + b2

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pooled(column)).astype(np.float64) / self.temperature, -500, 500)))


def word_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors: each slot's most frequent token, with its neighbours' index vectors summed."""
    blocks = [token_hashes(data, bounds) for _, bounds, data in text_blocks(column)]
    index = index_vectors()
    found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *(h for h, _ in blocks)]), return_counts=True)
    found, counts = found[counts > 2], counts[counts > 2]
    keys = np.zeros(SLOTS, np.uint64)
    order = np.argsort(counts, kind="stable")
    keys[(found[order] >> np.uint64(48)).astype(np.int64)] = found[order]
    vectors = np.zeros((SLOTS, WIDTH), np.float32)
    for hashes, at in blocks:
        own = index[(hashes & np.uint64(4095)).astype(np.int64)]
        text = np.searchsorted(at, np.arange(len(hashes)), side="right")
        slot = (hashes >> np.uint64(48)).astype(np.int64)
        known = keys[slot] == hashes
        for step in range(1, NEAR + 1):
            same = text[step:] == text[:-step]
            for here, there in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                use = same & known[here]
                np.add.at(vectors, slot[here][use], own[there][use])
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    own = index[(keys & np.uint64(4095)).astype(np.int64)]
    return keys, np.concatenate([np.where(norm > 0, vectors / np.maximum(norm, 1e-9), 0) + own, index]).astype(np.float32)


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 60, seed: int = 3) -> Model:
    """Train on four fifths of the rows with Adam, then set the temperature on the rest."""
    model = Model(*word_vectors(texts), layers=[])
    x, y = model.pooled(texts), labels.astype(np.float32)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    train, held = order[len(x) // 5:], order[:len(x) // 5]
    weights = [rng.normal(0, WIDTH ** -0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    weights = [w.astype(np.float32) for w in weights]
    scale = [x[train].mean(0), x[train].std(0) + 1e-4] if len(train) else [np.zeros(WIDTH), np.ones(WIDTH)]
    model.layers = [*scale, *weights]
    first, second = [0 * w for w in weights], [0 * w for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            if not len(rows):
                continue
            step += 1
            mean, deviation, w1, b1, w2, b2 = model.layers
            z = (x[rows] - mean) / deviation
            h = np.tanh(z @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -60, 60))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - h * h)
            slopes = [z.T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum()]
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
                model.layers[2 + i] = (model.layers[2 + i] - 0.003 * move).astype(np.float32)
    if len(held):
        z, t = model.logits(x[held]).astype(np.float64), y[held]
        choices = np.geomspace(0.25, 8, 41)
        loss = [np.mean(np.logaddexp(0, np.clip(-(2 * t - 1) * z / c, -500, 500))) for c in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def held_out(id_col: Column) -> Column:
    """True for the fifth of the ids that no classifier learns from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` labelled rows outside the held-out fifth, chosen by hash.

    An id labelled twice with different labels and rows without id, label or text are left
    out.  Without any labelled row every score is near a half.
    """
    marks = (labels.where(~held_out(F.col(id_col)) & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("of"))
             .agg(F.min(label_col).alias("low"), F.max(label_col).alias("label")).where("low = label")
             .orderBy(F.xxhash64("of"), "of").limit(sample_rows))
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(marks), F.col("id") == F.col("of")).select("id", "text", "label")
            .orderBy(F.xxhash64("id"), "id", "text").limit(sample_rows).toArrow())
    return fit(rows["text"].combine_chunks(), np.array(rows["label"].to_pylist(), np.float32))


def score_texts(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                score_col: str = "score") -> DataFrame:
    """The documents' columns plus ``score``, the probability of a good text.

    Every row gets a score from its text alone; null and empty texts get that of an
    empty text.  A column of the score's name is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(score_col)
    place = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.value.scores(batch.column(place)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(score_col, DoubleType())]))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every document; good from ``threshold`` on."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents, read_table(spark, data_dir, "labels"))
    scored = score_texts(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
