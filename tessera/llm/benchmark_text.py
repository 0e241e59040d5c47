"""Benchmark items inside training texts: one suffix automaton of all items reads every text once.

The automaton knows every sequence of words that occurs in an item.  While it reads a
text it holds the longest such sequence that ends at the current word, so a passage
is seen whole however long it is, and items that share a passage are all named.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Items are read by automata of so many bytes of text, one pass over the texts for each; longer items
# are cut into pieces, and texts are read in strips.
AUTOMATON_BYTES, PIECE_WORDS, STRIP_BYTES = 1 << 23, 1 << 16, 1 << 20
# ASCII letters in lower case, digits and all bytes beyond ASCII make up words; the rest parts them.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class Automaton:
    """A suffix automaton over the words of many items, with the items of each ``width``-word window.

    An item of fewer words is a window by itself.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], width: int):
        self.width, self.codes = width, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        items = [(name, [self.codes.setdefault(w, len(self.codes) + 1) for w in words]) for name, words in items if words]
        self.shortest = min((min(width, len(words)) for _, words in items), default=width)
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # Where a window ends, by the state that holds it and no longer sequence's other endings.
        self.items: dict[int, set[str | None]] = {}
        self.short: dict[int, set[str | None]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= width:
                    self.items.setdefault(self._window(state), set()).add(name)
            if len(words) < width:
                self.short.setdefault(state, set()).add(name)

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """The state of only those sequences of ``state`` that continue ``before`` or its suffixes."""
        if self.length[state] == self.length[before] + 1:
            return state
        part = self._new(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = part
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.next[last][word])
        return state

    def _window(self, state: int) -> int:
        """The state that holds the last ``width`` words of ``state``'s sequences."""
        while self.length[self.link[state]] >= self.width:
            state = self.link[state]
        return state

    def read(self, text: bytes) -> tuple[int, list[list[int]], set[str | None]]:
        """How many words ``text`` has, its runs of words inside windows as ``[start, end]``, and whose windows they are."""
        total, runs, found, before = 0, [], set(), np.zeros(0, np.int64)
        for words in strips(text):
            # The last words are read again, so that a window across two strips is whole in one.
            codes = np.r_[before, np.fromiter(map(self.codes.get, words, repeat(0)), np.int64, len(words))]
            at = total - len(before)
            edge = np.flatnonzero(np.diff(np.r_[False, codes > 0, False]))
            for lo, hi in edge.reshape(-1, 2)[edge[1::2] - edge[::2] >= self.shortest].tolist():
                self._follow(codes[lo:hi].tolist(), at + lo, runs, found)
            total, before = total + len(words), codes[max(0, len(codes) - self.width + 1):]
        return total, merged(runs), found

    def _follow(self, codes: list[int], at: int, runs: list[list[int]], found: set[str | None]) -> None:
        state = matched = 0
        for end, word in enumerate(codes, at + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            if matched >= self.width:
                runs.append([end - matched, end])
                found |= self.items[self._window(state)]
            if self.short:
                # Only a whole sequence counts: the current one if all of it matched, and its shorter endings.
                ending = state if matched == self.length[state] else self.link[state]
                while ending > 0:
                    if ending in self.short:
                        runs.append([end - self.length[ending], end])
                        found |= self.short[ending]
                    ending = self.link[ending]


def strips(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``, about a megabyte of text at a time."""
    text, lo = text.translate(FOLD), 0
    while lo < len(text):
        hi = text.find(b" ", lo + STRIP_BYTES)
        hi = len(text) if hi < 0 else hi
        yield text[lo:hi].split()
        lo = hi


def merged(runs: Iterable[list[int]]) -> list[list[int]]:
    """``runs`` in order, those that touch or overlap as one."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _pieces(benchmark: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Rows ``name``, ``piece``: the items' words, long items in pieces that overlap by a window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name, b" ".join(words[lo:lo + PIECE_WORDS + width - 1]))
                    for name, text in zip(*(c.to_pylist() for c in batch.columns))
                    for words in [(text or "").encode().translate(FOLD).split()]
                    for lo in range(0, max(len(words) - width + 1, 1), PIECE_WORDS)]
            names, pieces = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(pieces, pa.binary())], ["name", "piece"])

    return (benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).mapInArrow(cut, "name string, piece binary")
            .where("length(piece) > 0").distinct())


def find_items(documents: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, ``text_key``, ``n_words``, ``runs`` and ``item_ids``.

    A window is ``width`` consecutive words of an item, or a shorter item whole.  ``runs`` are the
    document's words that lie in any window's occurrence, as ``start`` and ``end`` (exclusive) in words;
    ``item_ids`` are the items, as distinct strings, whose windows occur.  ``text_key`` is the text's hash.
    Nulls and texts without words hold nothing, as documents and as items; an item without an id marks
    words but isn't named.  Repeated rows stay; an empty table of documents gives no rows.
    """
    session = documents.sparkSession
    pieces = _pieces(benchmark, width, item_id_col, item_text_col)
    passes = max(1, -(-(pieces.agg(F.sum(F.length("piece"))).first()[0] or 0) // AUTOMATON_BYTES))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    kind = "text_key long, n_words long, runs array<struct<start: long, end: long>>, item_ids array<string>"
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def read(number: int) -> DataFrame:
        items = pieces.where(F.pmod(F.xxhash64("piece"), F.lit(passes)) == number).collect()
        sent = session.sparkContext.broadcast([(r.name, bytes(r.piece)) for r in items])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = Automaton(((name, piece.split()) for name, piece in sent.value), width)
            for batch in batches:
                rows = [automaton.read(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in batch.column(1)]
                counts, runs, names = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(counts, pa.int64()),
                     pa.array([[{"start": a, "end": b} for a, b in r] for r in runs], run_type),
                     pa.array([sorted(n - {None}) for n in names], pa.list_(pa.string()))],
                    ["id", "text_key", "n_words", "runs", "item_ids"])

        return texts.mapInArrow(scan, f"id {dict(texts.dtypes)['id']}, {kind}")

    found = read(0)
    if passes > 1:
        # What the other automata find is few rows; each text's runs are joined to one list.
        every = [read(number).where("size(runs) > 0").dropDuplicates(["text_key"]) for number in range(1, passes)]
        rest = every[0]
        for more in every[1:]:
            rest = rest.union(more)
        rest = rest.groupBy(F.col("text_key").alias("of")).agg(
            F.flatten(F.collect_list("runs")).alias("more"), F.flatten(F.collect_list("item_ids")).alias("others"))
        join_runs = F.udf(lambda runs: merged([r.start, r.end] for r in runs), "array<struct<start: long, end: long>>")
        found = found.join(rest, F.col("text_key") == F.col("of"), "left").select(
            "id", "text_key", "n_words",
            F.when(F.col("of").isNull(), F.col("runs")).otherwise(join_runs(F.concat("runs", F.coalesce("more", F.array())))).alias("runs"),
            F.array_sort(F.array_union("item_ids", F.coalesce("others", F.array().cast("array<string>")))).alias("item_ids"))
    return found.withColumnRenamed("id", id_col)


def without_runs(text: str, runs: list[list[int]]) -> str:
    """``text`` without the given runs of words and what stands between their words."""
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data)]
    out, at = [], 0
    for start, end in runs:
        out.append(data[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*out, data[at:]]).decode()


def remove_items(documents: DataFrame, benchmark: DataFrame, width: int = 10, most_share: float = 0.2,
                 text_col: str = "text", **columns: str) -> DataFrame:
    """``documents`` without benchmark passages, and without those of which they were more than ``most_share``.

    All columns and repeated rows stay, in the text only the passages go; rows without words stay as they are.
    """
    found = find_items(documents.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text")), benchmark, width, **columns)
    words = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    hit = found.where("size(runs) > 0").dropDuplicates(["text_key"]).select(
        F.struct("text_key", "runs", (words > most_share * F.col("n_words")).alias("drop")).alias("hit"))
    cut = F.udf(lambda text, runs: text and without_runs(text, [[r.start, r.end] for r in runs]), "string")
    joined = documents.select(F.struct("*").alias("row")).join(
        hit, F.xxhash64(F.col("row")[text_col]) == F.col("hit.text_key"), "left").where("hit is null or not hit.drop")
    # Python sees the texts that hold passages only.
    text = F.when(F.col("hit").isNull(), F.col("row")[text_col]).otherwise(
        cut(F.when(F.col("hit").isNotNull(), F.col("row")[text_col]), F.col("hit.runs")))
    return joined.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` lies in ten-word windows of ``benchmark`` items, and in whose."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
                        (F.size("runs") > 0).alias("contaminated"))
