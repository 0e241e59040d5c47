"""Answers by home area, and weights fitted to the population."""

import datetime as dt

import conftest
import pytest
from helpers import assert_matches_sql, duck

from tessera.plans import residence


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_area_report_matches_sql(spark, scale):
    d = conftest.data_dir(scale)
    assert assert_matches_sql(residence.area_report(spark, d), duck(d), residence.AREA_REPORT_SQL) > 0


def test_home_is_where_the_person_lived_then(spark):
    # Made-up people: 1 moves on the 10th, 2 has no entry yet, 3 lives in an unlisted country.
    day = lambda d: dt.datetime(2026, 3, d)
    registry = spark.createDataFrame([(1, "XA", day(1)), (1, "XA", day(1)), (1, "XB", day(10)), (2, "XA", day(9)), (3, "ZZ", day(1))],
                                     "respondent_id long, country string, since timestamp_ntz")
    countries = spark.createDataFrame([("XA", "NO"), ("XB", "SO")], "country string, area string")
    responses = spark.createDataFrame([(1, 1, day(9)), (2, 1, day(10)), (3, 2, day(8)), (4, 3, day(9)), (5, None, day(9))],
                                      "response_id long, respondent_id long, submitted_at timestamp_ntz")
    got = {r.response_id: (r.country, r.area) for r in residence.with_home(responses, registry, countries).collect()}
    assert got == {1: ("XA", "NO"), 2: ("XB", "SO"), 3: (None, None), 4: (None, None), 5: (None, None)}


PLACED = "response_id long, poll_id long, answer string, age_band string, area string, weight double"


def test_fitted_weights_meet_both_margins(spark):
    # Two bands and two areas of made-up people: 3 in 4 are young, half live in each area.
    population = spark.createDataFrame([("XA", "young", 150), ("XB", "young", 150), ("XA", "old", 50), ("XB", "old", 50)],
                                       "country string, age_band string, people long")
    countries = spark.createDataFrame([("XA", "NO"), ("XB", "SO")], "country string, area string")
    rows = [(1, 7, "Support", "young", "NO", 1.0), (2, 7, "Oppose", "young", "SO", 2.0), (3, 7, None, "old", "NO", 3.0),
            (4, 7, "Support", "old", "SO", 1.0), (5, 7, "Support", "old", "SO", 2.0), (6, 8, "Oppose", "old", "SO", 0.5)]
    fit = lambda factor: residence.fitted_weights_of(
        spark.createDataFrame([(*r[:5], r[5] * factor) for r in rows], PLACED), population, countries)
    got = fit(1.0).collect()
    seven = [r for r in got if r.poll_id == 7]
    total = sum(r.final_weight for r in seven)
    assert abs(sum(r.final_weight for r in seven if r.age_band == "young") / total - 0.75) < 1e-9
    assert abs(sum(r.final_weight for r in seven if r.area == "NO") / total - 0.5) < 1e-9
    final = {r.response_id: r.final_weight for r in seven}
    assert abs(final[5] / final[4] - 2) < 1e-9
    shares = lambda factor: {(r.poll_id, r.answer): (r.responses, round(r.share, 9))
                             for r in residence.fitted_shares_of(fit(factor)).collect()}
    assert shares(1.0) == shares(3.0)
    assert shares(1.0)[8, "Oppose"] == (1, 1.0)


def test_weighted_shares_sum_to_one_per_poll(spark, sf_dir):
    from pyspark.sql import functions as F
    sums = residence.population_weighting(spark, sf_dir).groupBy("poll_id").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)
