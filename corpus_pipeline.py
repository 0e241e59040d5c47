"""From raw documents to packed training sequences, in five steps.

Each step takes the documents that the one before kept, written as Parquet in the
shared checkpoint folder, so a failed run loses one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, ngram_join, packing, quality, secrets
from tessera.llm.common import stored
from tessera.sources.tables import read_table


def whole_rows(docs: DataFrame, *columns) -> DataFrame:
    """The documents as one column ``row`` and ``columns`` beside it, so that no name of theirs can clash."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Drop documents that the quality classifier, fitted on this folder's labels, rejects.

    Null and empty texts share the score of an empty text; repeated rows go or stay together; an
    empty table stays empty.
    """
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.score_texts(whole_rows(docs, "text"), model).where(F.col("score") >= threshold).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one text of each group of near copies, that of the smallest id: five-word shingles, four fifths in common.

    Null ids come last, so they stay only where the whole group has none; texts that share an id are told apart.
    Null, empty and blank texts are near copies of nothing; of rows with one id and text, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")).alias("key")
    keyed = whole_rows(docs, key, "text")
    groups = ngram_join.link_similar(keyed, width=5, percent=80, id_col="key")
    first = groups.where("key = component_id").select(F.col("key").alias("first")).distinct()
    return keyed.join(first, F.col("key") == F.col("first"), "left_semi").dropDuplicates(["key"]).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials that a single owner has; widely copied examples stay.

    Null and empty texts and all rows stay as they are; repeated rows are masked alike.
    """
    return secrets.mask_live(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; a part taken rounds by chance of the id.

    Documents without words have nothing to take and are left out; a null source is one of its own; rows equal in
    id, text and source are taken alike.
    """
    keyed = whole_rows(docs, F.xxhash64("doc_id", "text", "source").alias("key"), "text", "source")
    taken = (mixing.mix_sources(keyed, lambda names: [(5, 2, 1)[i % 3] for i in range(len(names))], id_col="key")
             .where("taken > 0").groupBy(F.col("key").alias("of")).agg((F.max("taken") / F.max("size")).alias("times")))
    chance = F.pmod(F.col("key"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("times") + chance).cast("int")
    return (keyed.join(taken, F.col("key") == F.col("of")).withColumn("times", times).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in full sequences of 1024; the tokenizer's folder is the environment's ``TOKENIZER_DIR``.

    Null and empty texts are a closing id alone, repeated rows are packed once each, and other columns are left behind.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("similar", keep_one_of_similar), ("secrets", mask_secrets), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over ``documents``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, step in STAGES:
        docs = stored(step(spark, docs, data_dir))
    return docs
