"""Cheapest offers and quotes at the latest cost level."""

import datetime as dt

import conftest
import pytest
from helpers import assert_matches_sql, duck

from tessera.plans import offers
from tessera.sources.schemas import QUOTE_SHEET


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", [(offers.best_offers, offers.BEST_OFFERS_SQL),
                                      (offers.repriced_quotes, offers.REPRICED_QUOTES_SQL),
                                      (offers.undominated_offers, offers.UNDOMINATED_OFFERS_SQL),
                                      (offers.suspicious_quotes, offers.SUSPICIOUS_QUOTES_SQL)],
                         ids=["best_offers", "repriced_quotes", "undominated_offers", "suspicious_quotes"])
def test_matches_sql(spark, scale, plan, sql):
    d = conftest.data_dir(scale)
    assert assert_matches_sql(plan(spark, d), duck(d), sql) > 0


def _lists(spark):
    return spark.createDataFrame([("XA",)], "country string"), spark.createDataFrame([("BENDING",)], "process string")


def _sheet(spark, rows):
    """Made-up quotes: supplier, cost, currency and load time."""
    return spark.createDataFrame([(i, 1, "PN-1", s, "xa", "bending", cost, cur, None, None, "f.csv", at)
                                  for i, (s, cost, cur, at) in enumerate(rows)], QUOTE_SHEET)


def test_the_cheapest_offer_and_its_saving(spark):
    rows = [("s1", "12", "EUR", None), ("S1 ", "10", "eur", None), ("s2", "10", "EUR", None), ("s3", "11", "EUR", None),
            ("s4", "usd 3", "EUR", None), ("s5", "1", None, None), (" ", "1", "EUR", None)]
    got = {r.currency: tuple(r)[3:] for r in offers.best_offers_of(_sheet(spark, rows), *_lists(spark)).collect()}
    assert got == {"EUR": (1, "S1", 10.0, 3, 10.0, 0.0), "USD": (4, "S4", 3.0, 1, None, None)}


def test_offers_worth_choosing_from(spark):
    # Made-up quotes: cost and lead time.
    quotes = [("10", "5"), ("9", "5"), ("9.00", "05"), ("8", "7"), ("8", "9"), ("9", "6"), ("20", "1"), ("7", "ASAP"), ("1", None), ("30", "1 ")]
    sheet = spark.createDataFrame([(i, 1, "PN-1", "s", "xa", "bending", cost, "EUR", lead, None, "f.csv", None)
                                   for i, (cost, lead) in enumerate(quotes)], QUOTE_SHEET)
    got = offers.undominated_offers_of(sheet, *_lists(spark)).collect()
    assert {r.row_id: (r.unit_cost, r.lead_time_days) for r in got} == {1: (9.0, 5), 2: (9.0, 5), 3: (8.0, 7), 6: (20.0, 1)}


@pytest.mark.parametrize("costs,listed", [
    ("5", {}), ("1 11", {0: 11.0, 1: 1.0}), ("1 10", {}), ("1 1 1 10.01", {3: 1.0}), ("10 10 0.99 12 14", {2: 11.0})])
def test_quotes_far_from_their_peers(spark, costs, listed):
    sheet = _sheet(spark, [("s", c, "EUR", None) for c in costs.split()])
    assert {r.row_id: r.peer_median for r in offers.suspicious_quotes_of(sheet, *_lists(spark)).collect()} == listed


def test_quotes_move_to_the_last_indexed_month(spark):
    day = lambda month: dt.datetime(2026, month, 15)
    readings = spark.createDataFrame(
        [("XA", "BENDING", day(2), 2.0), ("XA", "BENDING", day(2), 4.0), ("XA", "BENDING", day(4), 6.0),
         ("XA", "BENDING", day(6), None)], "country string, process string, measured_at timestamp_ntz, value double")
    sheet = _sheet(spark, [("s", "10", "EUR", day(m)) for m in (1, 2, 3, 4, 9)])
    got = sorted((r.row_id, r.quoted_index, r.latest_index, r.current_cost)
                 for r in offers.repriced_quotes_of(sheet, readings, *_lists(spark)).collect())
    assert got == [(0, None, 6.0, None), (1, 3.0, 6.0, 20.0), (2, 3.0, 6.0, 20.0), (3, 6.0, 6.0, 10.0), (4, 6.0, 6.0, 10.0)]
