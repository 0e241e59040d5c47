"""Link texts whose word n-grams nearly agree, by cutting the n-gram order into fragments.

N-grams are ordered by their hash.  Two sets that differ in at most ``d`` n-grams
agree in at least one of ``d + 1`` fragments of that order, so texts that share no
fragment can't link.  Those that do are compared by parity bitmaps, which never
overstate a difference; the pairs that stay join into families.  Inside a family the
order is cut again, into a few wide fragments: each counts the partial overlaps of its
texts on its own, and the sums over the fragments give every pair's exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import LOWER_VALUES, components, long_id, mixed, stored, text_blocks, word_hashes
from tessera.sources.tables import read_table

# Small families share a tile of so many texts, larger ones are cut into runs of which two meet in
# a task, and each text's n-grams are dealt to so many fragments.
TILE, RUN, WIDE = 128, 1024, 4
# Bitmaps are compared in runs of so many.  A bitmap has at most so many bits: for still larger sets
# it admits more pairs than it could, never fewer.
SCREEN_RUN, MOST_BITS = 512, 1 << 16
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def ngram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashed n-grams in order; a text of fewer words is one n-gram."""
    for _, bounds, data in text_blocks(column):
        words, at = word_hashes(data, bounds, LOWER_VALUES)
        for lo, hi in zip(at[:-1], at[1:]):
            n = min(width, hi - lo)
            if not n:
                yield words[:0]
                continue
            grams = np.full(hi - lo - n + 1, n, np.uint64)
            for i in range(n):
                grams = mixed(grams * _MIX[0] + words[lo + i:hi - n + 1 + i])
            yield np.unique(grams)


def set_key(grams: np.ndarray) -> int:
    return int(mixed(np.array([np.sum(mixed(grams ^ _MIX[1])) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def fragment_counts(size: int, percent: int) -> tuple[int, list[int]]:
    """Into how many fragments a set of ``size`` is cut to meet its possible partners, and how much they may differ.

    A pair uses the number that its larger set needs, taken from a coarse ladder so that
    most partners share it; an eighth more than needed leaves room for empty fragments.
    """
    differ = lambda n: (100 - percent) * 2 * n // (100 + percent)
    low, high = ((differ(n) + 1) * 9 // 8 for n in (size, size * 100 // percent))
    steps = [1]
    while steps[-1] < high:
        steps.append(steps[-1] + max(1, steps[-1] // 2))
    return differ(size * 100 // percent), [n for i, n in enumerate(steps) if i + 1 == len(steps) or n >= low]


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the fragments by which a near set can be found."""
    differ, plans = fragment_counts(len(grams), percent)
    mass = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams ^ _MIX[2]))])
    out = []
    for pieces in plans:
        cut = np.arange(1, pieces, dtype=np.uint64) * np.uint64((1 << 64) // max(pieces, 2))
        at = np.r_[0, np.searchsorted(grams, cut), len(grams)]
        number = np.arange(pieces, dtype=np.uint64) + np.uint64(pieces << 32)
        found = mixed(mass[at[1:]] - mass[at[:-1]] + mixed(number))
        empty = at[1:] == at[:-1]
        # The agreeing fragments can all be empty only if that many are.
        out.append(found if empty.sum() >= pieces - differ else found[~empty])
    return np.concatenate(out)


def parity_bits(grams: np.ndarray) -> bytes:
    """For each of at least two slots per n-gram, whether an odd number of n-grams falls into it."""
    slots = min(MOST_BITS, max(64, 1 << int(2 * len(grams) - 1).bit_length()))
    odd = np.bincount((grams & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(bits: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets can be similar: each slot whose parity differs stands for an n-gram that only one has."""
    width = min(map(len, bits)) // 8
    rows = np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, width), axis=0) for b in bits])
    out = np.empty((len(rows), len(rows)), bool)
    step = max(1, (1 << 21) // rows.size)
    for lo in range(0, len(rows), step):
        differ = np.bitwise_count(rows[lo:lo + step, None] ^ rows).sum(axis=2, dtype=np.int64)
        differ = np.maximum(differ, np.abs(sizes[lo:lo + step, None] - sizes))
        out[lo:lo + step] = differ * (100 + percent) <= (100 - percent) * (sizes[lo:lo + step, None] + sizes)
    return out


def lowest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix with a true diagonal, the smallest row that links lead to."""
    low = np.arange(len(linked))
    while True:
        new = np.where(linked, low, len(linked)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == low).all():
            return low
        low = new


def joined_groups(group: np.ndarray, head: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` groups the smallest one it is joined to, where each member is joined to its ``head``."""
    low = np.arange(count)
    while True:
        new = low.copy()
        a, b = low[group], low[group[head]]
        np.minimum.at(new, np.maximum(a, b), np.minimum(a, b))
        new = new[new]
        if (new == low).all():
            return low
        low = new


def partial_overlaps(docs: np.ndarray, grams: np.ndarray, size: int) -> np.ndarray:
    """How many n-grams each two of ``size`` texts share, from pairs of text and n-gram."""
    counts = np.zeros((size, size), np.float32)
    order = np.argsort(grams, kind="stable")
    docs, grams = docs[order], grams[order]
    first = np.r_[True, grams[1:] != grams[:-1]] if len(grams) else np.zeros(0, bool)
    column = np.cumsum(first) - 1
    shared = np.bincount(column, minlength=1)[column] > 1 if len(grams) else first
    docs, column = docs[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1] if len(column) else column
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (lo, lo + 4096))
        grid = np.zeros((size, 4096), np.float32)
        grid[docs[a:b], column[a:b] - lo] = 1
        counts += grid @ grid.T
    return counts.astype(np.int32)


def link_similar(documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, its group's smallest id.

    Words are split at ASCII white space with A-Z in lower case; a text's set holds its
    distinct ``width``-word n-grams, or all its words as one if it has fewer.  Two texts link
    when ``100 * common >= percent * union``; groups are what links connect.  A text without
    words has an empty set and is its own group.  A null id is never a group's name unless the
    whole group has none.  Equal rows give equal rows; an empty table gives no rows.

    Equal sets are compared once; n-grams are known by 64-bit hashes.
    """
    id_type = dict(documents.dtypes)[id_col]
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(g), set_key(g), parity_bits(g)) if len(g) else (0, None, None) for g in ngram_sets(batch.column(1), width)]
            sizes, keys, bits = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bits, pa.binary())],
                ["id", "text_key", "size", "key", "bits"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            signed, keys = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for grams in ngram_sets(batch.column(0), width):
                if len(grams) and (key := set_key(grams)) not in seen:
                    if len(seen) < 1_000_000:
                        seen.add(key)
                    signed.append(signatures(grams, percent))
                    keys.append(np.full(len(signed[-1]), key, np.int64))
            yield pa.RecordBatch.from_arrays([long_id(np.concatenate(signed)), pa.array(np.concatenate(keys))], ["part", "key"])

    described = stored(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        describe, f"id {id_type}, text_key long, size long, key long, bits binary"))

    one = described.where("key is not null").groupBy("key").agg(
        F.min("size").alias("size"), F.min("text_key").alias("text_key"), F.min("bits").alias("bits"))
    sharing = _sharing_fragments(texts.select("text").mapInArrow(sign, "part long, key long"))
    families = stored(components(_possible_links(stored(sharing), one.drop("text_key"), percent)))
    families = families.union(families.select("component", "component").distinct())

    members = one.join(families, one["key"] == families["node"]).select("key", "size", "text_key", "component")
    links = _similar_in_families(texts, stored(members), width, percent)
    groups = components(links)

    named = (described.join(groups, described["key"] == groups["node"], "left")
             .select("id", "size", F.coalesce("component", "key").alias("group")))
    names = named.where("group is not null").groupBy("group").agg(F.min("id").alias("name"))
    return named.join(names, "group", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("name", "id").alias("component_id"))


def _sharing_fragments(signed: DataFrame) -> DataFrame:
    """Rows ``crowd``, ``key``, ``n``, ``first``: the sets that agree in a fragment, their number and one of them.

    Fragments with the same sets are one crowd.  Crowds with much the same sets mostly have the same first one.
    """
    part = Window.partitionBy("part")
    once = signed.withColumn("before", F.lag("key").over(part.orderBy("key"))).where("before is null or before <> key")
    return (once.withColumn("n", F.count("*").over(part)).withColumn("crowd", F.bit_xor(F.xxhash64("key")).over(part))
            .withColumn("first", F.min_by("key", F.xxhash64("key")).over(part))
            .where("n > 1").select("crowd", "key", "n", "first").distinct())


def _possible_links(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets of a crowd whose bitmaps allow them to be similar.

    In a large crowd every set is first compared with its first one, once for all crowds that the two share.  What these links connect, over all crowds, is one
    group.  A crowd inside one group is done; in the others, the sets outside the group of their crowd's first one
    are compared with all sets of the crowd, a run of each at a time.
    """
    pairs = crowds.where("key <> first").groupBy("key", "first").agg(F.max("n").alias("n"))
    heads = sets.select(F.col("key").alias("head"), F.struct("key", "size", "bits").alias("first"))
    large = pairs.where(F.col("n") > SCREEN_RUN).select("key", F.col("first").alias("head")).join(sets, "key").join(heads, "head")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("key", "size", "bits", "first")]
            near = [(key, first["key"]) for key, size, bits, first in zip(*columns)
                    if may_link([bits, first["bits"]], np.array([size, first["size"]]), percent)[0, 1]]
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in near], pa.int64()) for i in (0, 1)], ["a", "b"])

    known = components(large.select("key", "size", "bits", "first").mapInArrow(compare, "a long, b long"))
    known = stored(known.union(known.select("component", "component").distinct()))
    sets = stored(sets.join(known, sets["key"] == known["node"], "left").select("key", "size", "bits", F.coalesce("component", "key").alias("group")))
    heads = sets.select(F.col("key").alias("first"), F.col("group").alias("first_group"))
    apart = pairs.select("key", "first").join(sets.select("key", "group"), "key").join(heads, "first").where("group <> first_group")
    open_crowds = crowds.join(apart.select("key", "first", "first_group"), ["key", "first"]).select("crowd", "first_group").distinct()
    grouped = stored(crowds.select("crowd", "key", "n").join(open_crowds, "crowd").join(sets, "key")
                     .select("crowd", "key", "size", "bits", "group", "n", F.col("first_group").alias("first")))
    small, compared = grouped.where(F.col("n") <= SCREEN_RUN), grouped.where(F.col("n") > SCREEN_RUN)
    tiles = max(1, small.count() // (4 * SCREEN_RUN))
    left = F.col("group") != F.col("first")
    place = lambda: F.floor((F.row_number().over(Window.partitionBy("crowd").orderBy("size", "key")) - 1) / SCREEN_RUN)
    others, every = compared.where(left).withColumn("run", place()), compared.withColumn("run", place())
    last = lambda df, name: df.groupBy("crowd").agg(F.max("run").alias(name))
    meeting = last(others, "runs_left").join(last(every, "runs"), "crowd")
    tile = lambda one, two: F.xxhash64("crowd", one, two).alias("tile")
    columns = ("crowd", "key", "size", "bits", "group")
    seats = (others.join(meeting, "crowd").withColumn("with", F.explode(F.sequence(F.lit(0), "runs"))).select(tile("run", "with"), *columns)
             .union(every.join(meeting, "crowd").withColumn("with", F.explode(F.sequence(F.lit(0), "runs_left"))).select(tile("with", "run"), *columns))
             .union(small.select(F.pmod(F.xxhash64("crowd"), F.lit(tiles)), *columns)))

    def screen(rows: pd.DataFrame) -> pd.DataFrame:
        """One link for every two groups that the tile's sets may join."""
        rows = rows.drop_duplicates(["crowd", "key"]).sort_values(["crowd", "key"])
        crowd, groups, sizes, bits = (rows[c].to_numpy() for c in ("crowd", "group", "size", "bits"))
        cuts = np.r_[0, np.flatnonzero(crowd[1:] != crowd[:-1]) + 1, len(crowd)]
        links = []
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            names, own = np.unique(groups[lo:hi], return_inverse=True)
            low = joined_groups(own, lowest_reached(may_link(list(bits[lo:hi]), sizes[lo:hi], percent)), len(names))
            links.append(np.c_[names, names[low]][low != np.arange(len(names))])
        return pd.DataFrame(np.concatenate(links), columns=["a", "b"]).drop_duplicates()

    found = seats.groupBy("tile").applyInPandas(screen, "a long, b long")
    return found.union(known.where("node <> component")).distinct()


def _similar_in_families(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of each family."""
    # A family in order of size is cut into runs; every two runs that can link meet in a tile.
    place = F.row_number().over(Window.partitionBy("component").orderBy("size", "key")) - 1
    runs = members.withColumn("run", F.floor(place / RUN))
    spans = runs.groupBy("component", "run").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.count("*").alias("n"))
    other = spans.select(F.col("component").alias("of"), F.col("run").alias("next"), F.col("low").alias("least"), F.col("n").alias("m"))
    many = spans.join(other, F.expr(f"component = of and run <= next and high * 100 >= least * {percent}"))
    # Small families share tiles: a pair is judged by its overlap alone, whoever meets it.
    alone = (F.col("run") == F.col("next")) & (F.col("n") < TILE // 8)
    counted = many.agg(F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0))).first()[0]
    shared = max(1, -(-counted // TILE))
    tile = F.when((F.col("run") == 0) & (F.col("next") == 0) & (F.col("n") < TILE // 8), F.pmod(F.xxhash64("component"), F.lit(shared))) \
        .otherwise(F.xxhash64("component", "run", "next"))
    tiles = many.select(F.col("component").alias("of"), tile.alias("tile"), F.explode(F.array_distinct(F.array("run", "next"))).alias("part"))
    seats = (runs.join(tiles, F.expr("component = of and run = part")).groupBy("key", "size", "text_key")
             .agg(F.collect_set("tile").alias("tiles")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for grams, key, size, tiles in zip(ngram_sets(batch.column(0), width), *(c.to_pylist() for c in batch.columns[1:])):
                cut = np.searchsorted(grams, np.arange(1, WIDE, dtype=np.uint64) * np.uint64((1 << 64) // WIDE))
                rows += [(t, i, key, size, part.tobytes()) for i, part in enumerate(np.split(grams, cut)) for t in tiles]
            columns = list(zip(*rows)) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["tile", "fragment", "key", "size", "grams"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("key").sort_values("key")
        grams = np.frombuffer(b"".join(group["grams"]), np.uint64)
        docs = np.repeat(np.arange(len(group)), [len(g) // 8 for g in group["grams"]])
        common = partial_overlaps(docs, grams, len(group))
        return pd.DataFrame({"tile": group["tile"].iloc[:1], "keys": [group["key"].to_numpy().tobytes()],
                             "sizes": [group["size"].to_numpy().tobytes()], "common": [zstandard.compress(common.tobytes())]})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        keys, sizes = (np.frombuffer(group[c].iloc[0], np.int64) for c in ("keys", "sizes"))
        common = sum(np.frombuffer(zstandard.decompress(c), np.int32).astype(np.int64) for c in group["common"]).reshape(len(keys), -1)
        similar = common * (100 + percent) >= percent * (sizes[:, None] + sizes)
        np.fill_diagonal(similar, True)
        # Keep what connects: every set to the smallest it reaches inside the tile.
        low = lowest_reached(similar)
        return pd.DataFrame({"a": keys, "b": keys[low]})[low != np.arange(len(keys))]

    dealt = (texts.withColumn("of", F.xxhash64("text")).join(seats, F.col("of") == F.col("text_key"))
             .select("text", "key", "size", "tiles")
             .mapInArrow(deal, "tile long, fragment int, key long, size long, grams binary"))
    return (dealt.groupBy("tile", "fragment").applyInPandas(count, "tile long, keys binary, sizes binary, common binary")
            .groupBy("tile").applyInPandas(join, "a long, b long").distinct())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` whose three-word shingles agree to nine tenths."""
    return link_similar(read_table(spark, data_dir, "documents"), width=3, percent=90)
