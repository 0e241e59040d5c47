"""Plan shape of the read-only reports: JVM-side expressions and pruned scans."""

import pytest

from tessera.plans import costs, grid, parts, polls, quotes

REPORTS = [
    parts.m_codes, parts.word_chunks, parts.leading_m_code, parts.blanked_texts,
    parts.m_code_frequency, parts.phone_numbers_per_part, parts.texts_without_codes,
    parts.m_code_c_code_pairs, parts.code_share_by_source, parts.digit_pair_histogram,
    parts.m_code_first_seen, parts.part_word_chunk_counts, parts.approx_distinct_m_codes,
    parts.top_m_codes, quotes.placeholder_cells, quotes.remark_codes, quotes.country_process_share,
    grid.dimension_pairs, grid.seeded_values, grid.country_totals, grid.process_shares,
    grid.value_bands, costs.rounded_readings, costs.quarter_matrix, costs.country_process_means,
    costs.cost_quantiles, polls.answer_share, polls.answer_band_drilldown, polls.answer_band_stack,
    polls.answer_band_labels, polls.poll_weight_totals, polls.weighted_answer_share,
    polls.answer_share_by_poll, polls.answer_channel_drilldown, polls.daily_answer_share,
    polls.support_by_band_per_poll, polls.distinct_respondents, polls.weekly_answer_trend,
    parts.c_code_frequency, parts.late_load_share_by_source, parts.part_code_profile,
    quotes.lead_time_summary, parts.m_code_weekly_counts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_in_plan(spark, small_dir, report):
    plan = _plan(report(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_poll_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(polls.answer_share(spark, small_dir))
    assert "ReadSchema: struct<response_id:bigint,answer:string,submitted_at:timestamp_ntz>" in plan


def test_current_responses_shuffle_once(spark, small_dir):
    plan = _plan(polls.answer_share_by_poll(spark, small_dir))
    assert plan.count("hashpartitioning(response_id") == 1
    assert plan.count("partial_max_by") == 1


def test_quantiles_and_sketches_are_partial(spark, small_dir):
    assert "partial_percentile_approx" in _plan(costs.cost_quantiles(spark, small_dir))
    assert "partial_approx_count_distinct" in _plan(polls.distinct_respondents(spark, small_dir))


def test_row_wise_operators_do_not_shuffle(spark, sf_dir):
    from pyspark.sql import functions as F

    from tessera.operators.cells import replace_cells
    from tessera.operators.grid import round_measures, with_uniform
    from tessera.operators.shares import percent_labels
    from tessera.sources.tables import read_table

    quotes_df = read_table(spark, sf_dir, "quote_sheet")
    readings = read_table(spark, sf_dir, "cost_series")
    frames = [
        replace_cells(quotes_df),
        with_uniform(readings, ["country", "process", "seq"], 0.5, 6, seed=42),
        round_measures(readings, ["value"]),
        percent_labels(readings.withColumn("f", F.col("value") / 8), {"label": ("f", 1)}),
    ]
    for df in frames:
        assert "Exchange" not in _plan(df)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from tessera.sources.tables import read_table

    responses = read_table(spark, sf_dir, "poll_responses")
    bands = read_table(spark, sf_dir, "band_order")
    one = polls.answer_band_stack_of(responses.coalesce(1), bands).collect()
    many = polls.answer_band_stack_of(responses.repartition(7), bands).collect()
    key = lambda r: (r.answer or "", r.age_band or "")
    assert sorted(one, key=key) == sorted(many, key=key)


def test_part_profile_spreads_the_busy_part_before_counting(spark, small_dir):
    plan = _plan(parts.part_code_profile(spark, small_dir))
    assert plan.count("Exchange") == 2
    assert "hashpartitioning(part_id#" in plan and ", kind#" in plan and ", value#" in plan
    assert plan.count("Generate") == 1
