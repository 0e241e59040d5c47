"""Poll reports against their reference SQL and against the laws they must keep."""

import pytest
from helpers import assert_matches_sql, duck

from tessera.plans import polls

CASES = [
    (polls.answer_share, polls.ANSWER_SHARE_SQL),
    (polls.answer_band_drilldown, polls.ANSWER_BAND_DRILLDOWN_SQL),
    (polls.answer_band_stack, polls.ANSWER_BAND_STACK_SQL),
    (polls.answer_band_labels, polls.ANSWER_BAND_LABELS_SQL),
    (polls.poll_weight_totals, polls.POLL_WEIGHT_TOTALS_SQL),
    (polls.weighted_answer_share, polls.WEIGHTED_ANSWER_SHARE_SQL),
    (polls.answer_share_by_poll, polls.ANSWER_SHARE_BY_POLL_SQL),
    (polls.answer_channel_drilldown, polls.ANSWER_CHANNEL_DRILLDOWN_SQL),
    (polls.daily_answer_share, polls.DAILY_ANSWER_SHARE_SQL),
    (polls.support_by_band_per_poll, polls.SUPPORT_BY_BAND_PER_POLL_SQL),
    (polls.breakdown_report, polls.BREAKDOWN_REPORT_SQL),
    (polls.weighted_breakdown, polls.WEIGHTED_BREAKDOWN_SQL),
    (polls.weekly_answer_trend, polls.WEEKLY_ANSWER_TREND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, plan, sql):
    import conftest
    d = conftest.data_dir(scale)
    n = assert_matches_sql(plan(spark, d), duck(d), sql)
    assert n > 0


def test_shares_sum_to_one(spark, sf_dir):
    df = polls.answer_share(spark, sf_dir)
    assert abs(sum(r.share for r in df.collect()) - 1.0) < 1e-12
    per = polls.answer_band_drilldown(spark, sf_dir).groupBy("answer").sum("share").collect()
    assert all(abs(r[1] - 1.0) < 1e-12 for r in per)


def test_weekly_shares_sum_to_one_and_weeks_start_monday(spark, sf_dir):
    from pyspark.sql import functions as F
    df = polls.weekly_answer_trend(spark, sf_dir)
    per = df.groupBy("poll_id", "week_start").agg(
        F.sum("share").alias("s"), F.sum("rows").alias("n"), F.max("responses").alias("r")).collect()
    assert per and all(abs(r.s - 1.0) < 1e-12 and r.n == r.r for r in per)
    assert all(r.week_start.weekday() == 0 for r in per)


def test_weekly_trend_on_built_rows(spark):
    # Made-up responses: a Sunday and the following Monday fall in different weeks;
    # a resubmission moves response 1 from the first week's Support to Oppose.
    rows = [(1, 7, None, "Support", None, 1.0, "web", "2026-03-01 23:59:59", "2026-03-02 00:00:00"),
            (1, 7, None, "Support", None, 1.0, "web", "2026-03-01 23:59:59", "2026-03-02 00:00:00"),
            (1, 7, None, "OPPOSE", None, 1.0, "web", "2026-03-02 00:00:00", "2026-03-02 00:01:00"),
            (2, 7, None, "support", None, 1.0, "web", "2026-02-23 00:00:00", "2026-02-23 00:01:00"),
            (3, 7, None, None, None, 1.0, "app", "2026-03-08 12:00:00", "2026-03-08 12:01:00"),
            (4, 8, None, "Unsure", None, 1.0, "app", "2026-03-03 12:00:00", "2026-04-08 12:01:00")]
    from pyspark.sql import functions as F

    from tessera.sources.schemas import POLL_RESPONSES
    df = spark.createDataFrame(rows, "response_id long, poll_id long, respondent_id long, answer string, "
                               "age_band string, weight double, channel string, submitted_at string, received_at string")
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in POLL_RESPONSES.fields])
    got = sorted([(r.poll_id, str(r.week_start), r.answer, r.rows, r.responses, r.share)
                  for r in polls.weekly_answer_trend_of(df).collect()], key=str)
    assert got == sorted([
        (7, "2026-02-23", "Support", 1, 1, 1.0),
        (7, "2026-03-02", "Oppose", 1, 2, 0.5),
        (7, "2026-03-02", None, 1, 2, 0.5),
        (8, "2026-03-02", "Unsure", 1, 1, 1.0)], key=str)


def test_bands_tile_unit_interval(spark, sf_dir):
    rows = polls.answer_band_stack(spark, sf_dir).collect()
    by_answer = {}
    for r in rows:
        by_answer.setdefault(r.answer, []).append(r)
    for bands in by_answer.values():
        bands.sort(key=lambda r: -r.stack_index)
        assert bands[0].band_lo == 0.0
        assert abs(bands[-1].band_hi - 1.0) < 1e-12
        assert bands[-1].stack_index == 0
        for a, b in zip(bands, bands[1:]):
            assert a.band_hi == b.band_lo


def test_current_response_is_latest_submission(spark):
    rows = [(1, 9, None, "Support", "18-24", 1.0, "web", "2026-01-01 00:00:00", "2026-01-01 00:01:00"),
            (1, 9, None, "Support", "18-24", 1.0, "web", "2026-01-01 00:00:00", "2026-01-01 00:01:00"),
            (1, 9, None, " oppose ", "18-24", 1.0, "web", "2026-01-02 00:00:00", "2026-01-02 00:01:00"),
            (2, 9, None, "\u00a0" * 4, None, None, "app", "2026-01-01 00:00:00", "2026-01-01 00:01:00")]
    from tessera.sources.schemas import POLL_RESPONSES
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "response_id long, poll_id long, respondent_id long, answer string, "
                               "age_band string, weight double, channel string, submitted_at string, received_at string")
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in POLL_RESPONSES.fields])
    got = {r.answer: (r.rows, r.share) for r in polls.answer_share_of(df).collect()}
    assert got == {"Oppose": (1, 0.5), None: (1, 0.5)}


def test_distinct_respondents_within_five_percent(spark, sf_dir):
    from pyspark.sql import functions as F

    from tessera.sources.tables import read_table
    responses = read_table(spark, sf_dir, "poll_responses")
    est = {r.poll_id: (r.rows, r.respondents) for r in polls.distinct_respondents_of(responses).collect()}
    exact = {r.poll_id: (r.rows, r.n) for r in responses.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("respondent_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    within = sum(abs(est[p][1] - exact[p][1]) <= 0.05 * exact[p][1] for p in exact)
    assert all(est[p][0] == exact[p][0] for p in exact)
    assert within >= 0.95 * len(exact)


def test_reports_on_the_maintained_table(spark, sf_dir, scratch):
    from tessera.operators.upsert import upsert_latest
    from tessera.sources.tables import read_table
    responses = read_table(spark, sf_dir, "poll_responses")
    first, second = responses.randomSplit([1.0, 1.0], seed=8)
    root = scratch + "/current"
    upsert_latest(first, root, "response_id", "submitted_at")
    current = upsert_latest(second, root, "response_id", "submitted_at")
    bands = read_table(spark, sf_dir, "band_order")
    con = duck(sf_dir)
    for report, sql in [(polls.answer_share_of(current), polls.ANSWER_SHARE_SQL),
                        (polls.answer_share_by_poll_of(current), polls.ANSWER_SHARE_BY_POLL_SQL),
                        (polls.breakdown_report_of(current, bands), polls.BREAKDOWN_REPORT_SQL)]:
        assert assert_matches_sql(report, con, sql) > 0
