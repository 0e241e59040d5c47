"""Pack tokenised documents into full sequences: concatenate, then cut.

The first pass tokenises each partition once, writes the ids with their place in the
partition and so knows every partition's total.  Prefix sums over those totals give
each document its place in the one long stream, which the second pass cuts at every
sequence boundary.  Only the last sequence of all has padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.sources.tables import read_table

# Words whose ids a Python worker remembers.
REMEMBERED = 300_000
# The fast encoder gives up on white space of a million characters.
_LONG_BLANK = re.compile(r"\s{50000}")


class _Words(dict):
    """Ids of `` word`` by ``word``, as little-endian 32-bit bytes."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of whole texts by a ``tokenizers`` file, special tokens in a text included.

    Byte-level BPE never joins a space to what stands before it, so there a text's ids
    are those of its words, and a word's ids are looked up after its first use.  Texts
    with runs of spaces and other kinds of tokenizer go through the tokenizer whole.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            plan = json.load(file)
        split = plan.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in plan.get("added_tokens", [])]
        self.by_word = (plan["model"]["type"] == "BPE" and not plan.get("normalizer") and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space"))
        if self.by_word:
            # Byte-level vocabularies write the bytes that aren't printable as the characters from U+0100 on.
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
            hidden = [b for b in range(256) if b not in shown]
            byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
            ranks = {bytes(byte[c] for c in token): i for token, i in plan["model"]["vocab"].items() if token not in self.special}
            pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
            words = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            self.encode = lambda text: np.array(words.encode_ordinary(text), "<u4").tobytes()
            self.words = _Words(self.encode)

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(s in text for s in self.special) or (len(text) >= 50_000 and _LONG_BLANK.search(text)):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if "  " in text or text[-1:].isspace():
            return self.encode(text)
        first, *rest = text.split(" ")
        return (self.encode(first) if first else b"") + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a file, read once per Python worker."""
    return Encoder(path)


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the stream of all documents' ids, each closed by ``end_id``, into ``length``-long sequences.

    ``tokenizer`` is a file that every executor has.  One row per piece of a document in a
    sequence: its id, ``start`` (its document's ids before it), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Null and empty texts are the closing id alone; equal rows are packed once
    each; an empty table gives no rows.  Other columns are ignored.
    """
    spark, id_type = documents.sparkSession, dict(documents.dtypes)[id_col]
    id_schema = f"id {id_type}, part int, place long, doc_tokens long, ids binary"

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = encoder(tokenizer), TaskContext.get().partitionId(), 0
        closing = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for lo in range(0, len(batch), 500):
                few = batch.slice(lo, 500)
                ids = [encode(t or "") + closing for t in few.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = place + np.cumsum(sizes)
                place = int(ends[-1])
                yield pa.RecordBatch.from_arrays([few.column(0), pa.array(np.full(len(few), part, np.int32)),
                                                  pa.array(ends - sizes), pa.array(sizes), pa.array(ids, pa.binary())],
                                                 ["id", "part", "place", "doc_tokens", "ids"])

    tokens = stored(documents.select(id_col, text_col).mapInArrow(tokenise, id_schema))
    totals = tokens.groupBy("part").agg(F.max(F.col("place") + F.col("doc_tokens")).alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(r["n"] for r in totals)])
    offsets = spark.createDataFrame([(r["part"], int(b)) for r, b in zip(totals, before)], "of int, before long")

    # Positions at which a document's ids meet a sequence boundary, its own start included.
    first = F.floor(F.col("at") / length)
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)
    return (tokens.join(F.broadcast(offsets), F.col("part") == F.col("of"))
            .withColumn("at", F.col("place") + F.col("before"))
            .withColumn("sequence_id", F.explode(F.sequence(first, last)))
            .withColumn("from", F.greatest(F.col("sequence_id") * length, F.col("at")))
            .withColumn("to", F.least((F.col("sequence_id") + 1) * length, F.col("at") + F.col("doc_tokens")))
            .select(F.col("id").alias(id_col), (F.col("from") - F.col("at")).alias("start"),
                    (F.col("to") - F.col("from")).alias("length"),
                    F.expr("substring(ids, cast(4 * (from - at) + 1 as int), cast(4 * (to - from) as int))").alias("ids"),
                    "doc_tokens", "sequence_id", (F.col("from") % length).alias("offset")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of ``documents`` packed into 1024-token sequences, its ids as a checksum.

    ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
