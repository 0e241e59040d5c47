"""Find and remove long byte strings that occur more than once in a corpus.

Equal strings of ``length`` bytes have equal smallest hashes of the shorter strings
inside them.  That mark cuts each text into runs, and brings equal strings to the same
shard wherever they stand.  Runs whose mark occurs once can't repeat and go no further.
Each shard of the rest is sorted as one suffix array, whose common prefixes tell every
start of a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import long_id, mixed, stored, text_blocks, window_hashes
from tessera.llm.suffixes import like_previous, suffix_array
from tessera.sources.tables import read_table

# Bytes of a shard's suffix array, and starts in a run.
SHARD_BYTES, RUN = 1 << 20, 4096


def marked_runs(data: np.ndarray, bounds: np.ndarray, length: int, inner: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one mark: text, mark, first start in the text, number of starts, and
    whether the marking string comes again inside the run, which may then repeat itself."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none.view(np.uint64), none, none, none > 0
    least = inside = window_hashes(data, inner)
    width, done = length - inner + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, bounds[:-1], 1)
    np.add.at(edge, np.maximum(bounds[:-1], bounds[1:] - length + 1), -1)
    whole = np.cumsum(edge)[:len(least)] > 0
    first = np.r_[True, ~whole[:-1] | (least[1:] != least[:-1])]
    sizes = np.diff(bounds)
    for at in range(0, int(sizes.max()), RUN):
        first[bounds[:-1][sizes >= at + length] + at] = True
    starts = np.flatnonzero(first & whole)
    text = np.searchsorted(bounds, starts, side="right") - 1
    stops = np.flatnonzero(np.r_[whole[1:] <= False, True] & whole) + 1
    ends = np.minimum(np.r_[starts[1:], len(least)], stops[np.searchsorted(stops, starts, side="right")]) if len(starts) else starts
    # The run goes on after the marking string has left its first place.
    left = np.r_[0, np.cumsum(inside[:len(least)] == least)]
    again = left[np.maximum(ends - 1, 0)] > left[starts]
    return text, mixed(least[starts]), starts - bounds[text], ends - starts, again


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which starts of ``length`` bytes also start elsewhere in the pieces."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    bounds = np.cumsum([0, *map(len, pieces)])
    # Only strings that lie in their pieces as a whole are sorted, by just their own bytes.
    whole = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= length)
    order = suffix_array(data, starts=whole, most=length)
    same = like_previous(data, order, length)
    twice = np.zeros(len(data), bool)
    twice[order[same]] = twice[order[same - 1]] = True
    return [twice[a:a + len(p) - length + 1] for a, p in zip(bounds, pieces)]


def spans_of(flags: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by strings of ``length`` that start where a flag is set."""
    at = np.flatnonzero(flags)
    if not len(at):
        return []
    gap = np.flatnonzero(np.diff(at) > 1)
    return [(int(a), int(b) + length) for a, b in zip(at[np.r_[0, gap + 1]], at[np.r_[gap, len(at) - 1]])]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(documents: DataFrame, length: int = 200, inner: int = 64, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document's byte ranges that a ``length``-byte string covers which also starts elsewhere.

    Columns: the id, ``n_bytes``, ``n_removed``, ``spans`` (array of ``start``, ``end`` in UTF-8 bytes,
    maximal) and ``kept_sha256`` of the bytes outside them.  Matches never cross documents and are
    judged on the input, so no copy is left over.  Null and empty texts have no bytes; of equal rows
    each repeats the other; an empty table gives no rows.  ``inner`` is the length of the strings
    whose hashes mark the runs.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for lo, bounds, data in text_blocks(batch.column(1)):
                text, marks, starts, counts, own = marked_runs(data, bounds, length, inner)
                key = keys[lo + text]
                new = ~np.isin(key, [k for k in np.unique(key).tolist() if k in seen])
                if len(seen) < 1_000_000:
                    seen.update(np.unique(key).tolist())
                columns = [long_id(marks[new]), *(pa.array(c[new]) for c in (key, starts, counts, own))]
                yield pa.RecordBatch.from_arrays(columns, ["mark", "key", "start", "starts", "again"])

    runs = docs.select("key", "text").mapInArrow(mark, "mark long, key long, start long, starts long, again boolean")
    place = F.xxhash64("key", "start")
    same = Window.partitionBy("mark")
    wanted = (runs.withColumn("place", place).withColumn("several", F.min("place").over(same) != F.max("place").over(same))
              .withColumn("any", F.max("again").over(same)).where("several or any")).groupBy("key").agg(F.collect_set(F.struct("mark", "start", "starts", "again")).alias("runs"))
    whole = docs.select("id", "key").groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("one"))
    named = wanted.join(whole, "key").select(F.col("key").alias("of"), "one", "copies", "runs")
    found = stored(docs.join(named, (F.col("key") == F.col("of")) & F.col("id").eqNullSafe(F.col("one"))).select("key", "text", "copies", "runs"))
    # Texts with copies go whole, below; only the others, one row each, need their own spans.
    single = found.where("copies = 1")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run's bytes; with them its place, or the bytes alone."""
        for batch in batches:
            for lo in range(0, len(batch), 100):
                rows = [(r["mark"], key, r["start"], r["again"], text[r["start"]:r["start"] + r["starts"] + length - 1])
                        for key, text, runs in zip(*(c.to_pylist() for c in batch.slice(lo, 100).columns)) for r in runs]
                columns = list(zip(*rows)) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.bool_()),
                                                  pa.array(columns[4], pa.binary())], ["mark", "key", "start", "again", "piece"])

    def cuts(texts: DataFrame) -> DataFrame:
        return texts.select("key", F.col("text").cast("binary"), "runs").mapInArrow(
            cut, "mark long, key long, start long, again boolean, piece binary")

    pieces = stored(cuts(found).groupBy("mark", "piece").agg(F.count("*").alias("times"), F.max("again").alias("again")))
    # Copies of one run repeat as a whole; what must be sorted are marks with runs that differ.
    several = (pieces.groupBy("mark").agg(F.count("*").alias("kinds"), F.max("again").alias("again"))
               .where("kinds > 1 or again").select("mark"))
    differing = pieces.join(several, "mark")
    total = differing.agg(F.sum(F.length("piece"))).first()[0] or 0
    shards = max(1, total // SHARD_BYTES)

    def sort(shard: pd.DataFrame) -> pd.DataFrame:
        flags = repeated_starts(list(shard["piece"]), length)
        spans = [spans_of(f | (t > 1), length) for f, t in zip(flags, shard["times"])]
        return pd.DataFrame({"part": shard["part"], "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})[[bool(s) for s in spans]]

    part = F.xxhash64("mark", "piece").alias("part")
    copied = (pieces.where("times > 1").join(several, "mark", "left_anti")
              .select(part, F.expr("array(named_struct('start', 0L, 'end', cast(length(piece) AS long)))").alias("spans")))
    repeated = (differing.select(F.pmod(F.xxhash64("mark"), F.lit(shards)).alias("shard"), part, "piece", "times")
                .groupBy("shard").applyInPandas(sort, "part long, spans array<struct<start:long,end:long>>")
                .union(copied))
    spots = (cuts(single).select("key", "start", part).join(repeated, "part")
             .groupBy("key").agg(F.flatten(F.collect_list(F.expr(
                 "transform(spans, s -> named_struct('start', s.start + start, 'end', s.end + start))"))).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 100):
                out = []
                for key, text, spans in zip(*(c.to_pylist() for c in batch.slice(lo, 100).columns)):
                    spans = merged([(s["start"], s["end"]) for s in spans])
                    edges = [0, *(e for span in spans for e in span), len(text)]
                    kept = hashlib.sha256(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))).hexdigest()
                    out.append((key, [{"start": a, "end": b} for a, b in spans], kept))
                columns = list(zip(*out)) if out else [()] * 3
                kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "spans", "kept"])

    changed = (single.select(F.col("key").alias("of"), F.col("text").cast("binary")).join(spots, F.col("of") == F.col("key"))
               .select("of", "text", "spans").mapInArrow(remove, "of long, spans array<struct<start:long,end:long>>, kept string"))
    # A text with a copy of its own goes whole, if it is long enough.
    size = F.octet_length("text").cast("long")
    plain = docs.select("id", "key", size.alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    none = F.expr("cast(array() AS array<struct<start:long,end:long>>)")
    return (plain.join(whole.select("key", "copies"), "key").join(changed, F.col("key") == F.col("of"), "left")
            .withColumn("spans", F.when(gone, all_of_it).otherwise(F.coalesce("spans", none)))
            .select(F.col("id").alias(id_col), "n_bytes",
                    F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                    "spans", F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "sha")).alias("kept_sha256")))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of ``documents`` without strings of 200 bytes that occur again."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
