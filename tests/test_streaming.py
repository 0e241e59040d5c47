"""Streams and upserts: batch split, arrival order, replays and restarts."""

import datetime as dt
import os

import pytest
from helpers import assert_matches_sql, duck
from pyspark.sql import functions as F

import conftest
from tessera.operators.upsert import upsert_latest
from tessera.plans import parts, polls
from tessera.sources.schemas import POLL_RESPONSES
from tessera.sources.snapshots import committed_generations, read_current
from tessera.sources.tables import read_table


def _split(df, folder, n, order=None):
    """Write ``df`` as ``n`` files.

    With ``order``, the files are written one after another in that column's
    order, so a file stream (which takes files oldest first) sees them arrive in
    that order; without it the rows are spread at random.
    """
    if order is None:
        df.repartition(n, F.rand(3)).write.mode("overwrite").parquet(folder)
        return folder
    bounds = df.select(F.percentile_approx(order, [i / n for i in range(1, n)], 10000)).collect()[0][0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        piece = df
        if lo is not None:
            piece = piece.where(F.col(order) >= F.lit(lo))
        if hi is not None:
            piece = piece.where(F.col(order) < F.lit(hi))
        piece.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_upsert_order_and_split_independent(spark, scratch, sf_dir):
    responses = read_table(spark, sf_dir, "poll_responses")
    con = duck(sf_dir)
    pieces = responses.randomSplit([1.0, 1.0, 1.0], seed=11)
    forward, backward = scratch + "/fwd", scratch + "/bwd"
    for piece in pieces:
        upsert_latest(piece, forward, "response_id", "submitted_at")
    for piece in reversed(pieces):
        upsert_latest(piece, backward, "response_id", "submitted_at")
    for root in (forward, backward):
        table = read_current(spark, root, POLL_RESPONSES)
        assert assert_matches_sql(table, con, polls.RESPONSE_UPSERT_SQL) > 0
    again = upsert_latest(responses, forward, "response_id", "submitted_at")
    assert assert_matches_sql(again, con, polls.RESPONSE_UPSERT_SQL) > 0


def test_upsert_matches_columns_by_name(spark, scratch, sf_dir):
    responses = read_table(spark, sf_dir, "poll_responses")
    first, second = responses.randomSplit([1.0, 1.0], seed=4)
    root = scratch + "/t"
    upsert_latest(first, root, "response_id", "submitted_at")
    reordered = second.select(*reversed(second.columns))
    upsert_latest(reordered, root, "response_id", "submitted_at")
    table = read_current(spark, root, POLL_RESPONSES)
    assert assert_matches_sql(table, duck(sf_dir), polls.RESPONSE_UPSERT_SQL) > 0


def test_upsert_of_empty_batches(spark, scratch, sf_dir):
    empty = spark.createDataFrame([], POLL_RESPONSES)
    root = scratch + "/t"
    assert upsert_latest(empty, root, "response_id", "submitted_at").count() == 0
    assert upsert_latest(empty, root, "response_id", "submitted_at").count() == 0
    some = read_table(spark, sf_dir, "poll_responses").orderBy("response_id", "submitted_at").limit(50)
    assert upsert_latest(some, root, "response_id", "submitted_at").count() == \
        some.select("response_id").distinct().count()
    assert upsert_latest(empty, root, "response_id", "submitted_at").count() == \
        some.select("response_id").distinct().count()


def test_uncommitted_generation_is_ignored(spark, scratch, sf_dir):
    responses = read_table(spark, sf_dir, "poll_responses")
    root = scratch + "/t"
    upsert_latest(responses.limit(10), root, "response_id", "submitted_at")
    os.makedirs(os.path.join(root, "gen-000000099"))
    assert read_current(spark, root, POLL_RESPONSES).count() == 10


def test_a_replaced_table_stays_readable(spark, scratch):
    from tessera.sources.snapshots import write_generation
    first = write_generation(spark.range(5), scratch + "/t")
    write_generation(spark.range(3), scratch + "/t")
    assert first.count() == 5
    write_generation(spark.range(2), scratch + "/t", keep_seconds=0)
    assert len(committed_generations(spark, scratch + "/t")) == 1


def _hot_copy_responses(spark, sf_dir):
    """The sf0.01 responses plus enough resent copies of one row to make it half the input."""
    responses = read_table(spark, sf_dir, "poll_responses")
    n = responses.count()
    hot = responses.orderBy("response_id", "submitted_at").limit(1)
    return responses.unionByName(hot.crossJoin(spark.range(n).select()))


def read_stream_of(spark, src):
    from tessera.sources.tables import read_stream
    return read_stream(spark, src, "poll_responses")
