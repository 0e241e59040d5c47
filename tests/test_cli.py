"""The command-line runner resolves jobs by module path and writes their result."""

import pytest
from helpers import assert_matches_sql, duck

from tessera.__main__ import main, resolve
from tessera.plans import polls


def test_runner_writes_result(spark, sf_dir, scratch):
    out = scratch + "/answer_share"
    main(["plans.polls.answer_share", sf_dir, "--out", out])
    assert assert_matches_sql(spark.read.parquet(out), duck(sf_dir), polls.ANSWER_SHARE_SQL) > 0


@pytest.mark.parametrize("job", ["os.system", "plans.polls.nothing_here", "plans.polls.ANSWERS",
                                 "plans.polls.group_total", "plans.polls.answer_share_of", "plans.nowhere.job"])
def test_runner_rejects_unknown_jobs(job):
    with pytest.raises(SystemExit):
        resolve(job)
