"""Released poll groups never stand for fewer people than allowed."""

import conftest
import pytest
from helpers import assert_matches_sql, duck

from tessera.plans import poll_release
from tessera.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    d = conftest.data_dir(scale)
    assert assert_matches_sql(poll_release.release_file(spark, d), duck(d), poll_release.RELEASE_FILE_SQL) > 0


SCHEMA = "poll_id long, country string, area string, age_band string, respondent_id long, answer string"


def _release(spark, rows, **least):
    """Made-up responses: country, area, age band, respondent and answer, all in poll 1."""
    got = poll_release.release_of(spark.createDataFrame([(1, *r) for r in rows], SCHEMA), **least).collect()
    return {tuple(r)[1:5]: r.responses for r in got}


def test_small_groups_merge_step_by_step(spark):
    large = [("XA", "X", "18-24", i, "Support") for i in range(5)]
    two_small = [("XB", "X", "18-24", 10 + i, None) for i in range(3)] + [("XC", "X", "18-24", 20 + i, "Oppose") for i in range(2)]
    alone = [("YA", "Y", "25-34", 30, "Support")]
    assert _release(spark, large + two_small + alone) == {
        ("XA", "X", "18-24", "Support"): 5, (None, "X", "18-24", None): 3, (None, "X", "18-24", "Oppose"): 2}


def test_people_are_counted_and_not_responses(spark):
    again = [("XA", "X", "18-24", i % 4, "Support") for i in range(40)]
    assert _release(spark, again) == {}
    # The same four people in two countries stay four when the countries merge.
    assert _release(spark, again + [("XB", "X", "18-24", i, "Oppose") for i in range(4)]) == {}
    assert _release(spark, again + [("XA", "X", "18-24", None, "Oppose")]) == {
        ("XA", "X", "18-24", "Support"): 40, ("XA", "X", "18-24", "Oppose"): 1}
    assert _release(spark, [(None, None, None, None, "Unsure")] * 5) == {(None, None, None, "Unsure"): 5}


@pytest.mark.parametrize("least", [5, 16, 40])
def test_groups_of_any_size_are_told_apart(spark, least):
    # Made-up groups of 1 to 90 people in areas of their own; everyone answers three times.
    groups = {f"X{n}": n for n in [*range(1, 50), 90]}
    rows = [(g, g, g, 1000 * n + i, "Support") for g, n in groups.items() for i in range(n)] * 3
    got = _release(spark, rows, least=least)
    assert {k[0]: v for k, v in got.items() if k[0]} == {g: 3 * n for g, n in groups.items() if n >= least}


def test_groups_are_shuffled_twice_at_most(spark):
    plan = poll_release.release_of(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_answers_are_spelled_alike_before_they_are_sent(spark):
    tables = ("poll_responses", "panel_registry", "country_list", "band_order")
    grouped = poll_release.grouped_responses_of(*(read_table(spark, conftest.data_dir("sf0.001"), t) for t in tables))
    # A plan is written from its last step to its first.
    plan = grouped._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("max_by(") < plan.index("lower(trim(")
