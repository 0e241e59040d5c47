"""Margins of error of poll shares, against all redrawn polls and against known populations."""

import collections
import itertools

import conftest
import numpy as np
import pytest
from helpers import duck

from tessera.plans import poll_intervals

SCHEMA = ("response_id long, poll_id long, respondent_id long, answer string, age_band string, weight double, channel string, "
          "submitted_at timestamp_ntz, received_at timestamp_ntz")


def rows_of(spark, rows):
    """Responses made up for the test: poll, respondent, answer, weight."""
    import datetime as dt
    at = dt.datetime(2026, 5, 1)
    return spark.createDataFrame([(i, p, r, a, None, w, "web", at, at) for i, (p, r, a, w) in enumerate(rows)], SCHEMA)


def test_bounds_of_small_polls_among_all_redrawn_ones(spark):
    small = {1: [(1, "Support", 1.0), (2, "Oppose", 1.0), (3, "support ", 2.5), (3, "Oppose", 1.0), (None, "x", 0.5), (None, None, 0.25)],
             2: [(1, "Support", 3.0)], 3: [(1, "Oppose", 0.0), (None, "Support", None)], 4: [(1, "Support", 0.0), (2, "Oppose", 2.0), (3, "Support", 1.0)]}
    df = rows_of(spark, [(p, *r) for p, rows in small.items() for r in rows])
    got = {(r.poll_id, r.answer): r for r in poll_intervals.share_intervals_of(df).collect()}
    assert len(got) == 3 + 1 + 2 + 2
    for poll, rows in small.items():
        people = collections.defaultdict(lambda: collections.Counter())
        for i, (who, answer, weight) in enumerate(rows):
            name = (answer or "").strip().capitalize()
            people[who if who else ("row", i)][name if name in ("Support", "Oppose") else None] += weight or 0
        shares = collections.defaultdict(list)
        for drawn in itertools.product(people.values(), repeat=len(people)):
            total = sum(sum(p.values()) for p in drawn)
            for answer in {a for p in people.values() for a in p}:
                if total:
                    shares[answer].append(sum(p[answer] for p in drawn) / total)
        for answer in {a for p in people.values() for a in p}:
            row, x = got[poll, answer], np.array(shares[answer])
            if not len(x):
                assert row.share is row.low is row.high is None
                continue
            assert np.mean(x < row.low - 1e-9) < 0.05 and np.mean(x <= row.low + 1e-9) > 0.005
            assert np.mean(x > row.high + 1e-9) < 0.05 and np.mean(x >= row.high - 1e-9) > 0.005


def test_groups_of_people_give_the_same_bounds(spark):
    random = np.random.default_rng(1)
    answers = random.choice(["Support", "Oppose", "Unsure", "none"], 9000, p=[0.6, 0.35, 0.049, 0.001])
    df = rows_of(spark, [(1, int(r), a, float(w)) for r, a, w in zip(random.integers(0, 7000, 9000), answers, random.gamma(2, 1, 9000))])
    one, many = ({r.answer: r for r in poll_intervals.share_intervals_of(df, n).collect()} for n in (10_000, 2048))
    for answer, row in one.items():
        assert row.share == pytest.approx(many[answer].share)
        width = row.high - row.low
        assert abs(row.low - many[answer].low) < 0.12 * width and abs(row.high - many[answer].high) < 0.12 * width


def test_bounds_hold_the_true_share_about_as_often_as_claimed(spark):
    random = np.random.default_rng(2)
    rows = [(p, i, "Support" if random.random() < 0.3 else "Oppose", float(random.gamma(2, 1))) for p in range(400) for i in range(150)]
    got = poll_intervals.share_intervals_of(rows_of(spark, rows)).where("answer = 'Support'").collect()
    assert 0.91 <= np.mean([r.low <= 0.3 <= r.high for r in got]) <= 0.98


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shares_match_sql(spark, scale):
    d = conftest.data_dir(scale)
    got = {(r.poll_id, r.answer): r for r in poll_intervals.share_intervals(spark, d).collect()}
    expected = duck(d).execute(poll_intervals.WEIGHTED_POLL_SHARES_SQL).fetchall()
    assert len(got) == len(expected) > 0
    for poll, answer, responses, share in expected:
        row = got[poll, answer]
        assert row.responses == responses and row.share == pytest.approx(share) and row.low <= row.share <= row.high
