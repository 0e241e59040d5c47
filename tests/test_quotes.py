"""Quote sheet cleanup, census, remark codes, validation and shares."""

import pytest
from helpers import assert_matches_sql, duck

import conftest
from tessera.functions.cleaning import PLACEHOLDER
from tessera.plans import quotes
from tessera.sources.schemas import QUOTE_SHEET

CASES = [
    (quotes.placeholder_cells, quotes.PLACEHOLDER_CELLS_SQL),
    (quotes.remark_codes, quotes.REMARK_CODES_SQL),
    (quotes.country_process_share, quotes.COUNTRY_PROCESS_SHARE_SQL),
    (quotes.cost_summary, quotes.COST_SUMMARY_SQL),
    (quotes.lead_time_summary, quotes.LEAD_TIME_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, plan, sql):
    d = conftest.data_dir(scale)
    assert assert_matches_sql(plan(spark, d), duck(d), sql) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaned_and_validated_match_sql(spark, scale):
    d = conftest.data_dir(scale)
    con = duck(d)
    sheet = quotes._quotes(spark, d)
    assert assert_matches_sql(quotes.cleaned_sheet_of(sheet), con, quotes.CLEAN_QUOTE_SHEET_SQL) > 0
    checked = quotes.validated_rows_of(sheet, *quotes._lists(spark, d))
    assert assert_matches_sql(checked, con, quotes.VALIDATE_QUOTES_SQL) == sheet.count()


def _sheet(spark, rows):
    full = [(i, 1, *r, "f.csv", None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, QUOTE_SHEET)


def test_validation_reasons(spark, sf_dir):
    # Made-up quote rows covering each rejection reason.
    rows = [
        ("PN-1", "S1", " at ", "cnc turn", "USD 1,234.50", "USD", " 12 ", None),
        (PLACEHOLDER, "S1", "AT", "FORGE", "10", "USD", "1", None),
        ("PN-1", "S1", "XX", "FORGE", "10", "USD", "1", None),
        ("PN-1", "S1", "AT", "forging", "10", "USD", "1", None),
        ("PN-1", "S1", "AT", "FORGE", "12,5", "USD", "1", None),
        ("PN-1", "S1", "AT", "FORGE", "TBD", "USD", "6 wks", None),
        ("PN-1", "S1", "AT", "FORGE", "usd 40", "USD", "6 wks", None),
        ("PN-1", "S1", "AT", "FORGE", "1234.5\u00a0", "USD", PLACEHOLDER, None),
    ]
    out = {r.row_id: r for r in quotes.validated_rows_of(_sheet(spark, rows), *quotes._lists(spark, sf_dir)).collect()}
    assert (out[0].country, out[0].process, out[0].unit_cost, out[0].lead_time_days, out[0].reason) == \
        ("AT", "CNC_TURN", 1234.5, 12, None)
    assert [out[i].reason for i in range(1, 6)] == ["part_number", "country", "process", "unit_cost", "unit_cost"]
    assert out[1].country is None and out[1].unit_cost is None
    assert (out[6].unit_cost, out[6].lead_time_days, out[6].reason) == (40.0, None, None)
    assert (out[7].unit_cost, out[7].lead_time_days) == (1234.5, None)


def test_cleanup_is_idempotent(spark, sf_dir):
    sheet = quotes._quotes(spark, sf_dir)
    once = quotes.cleaned_sheet_of(sheet)
    assert once.schema == sheet.schema
    assert sorted(quotes.cleaned_sheet_of(once).collect()) == sorted(once.collect())


def test_a_trailing_line_break_is_part_of_the_cell(spark):
    from tessera.operators.cells import placeholder_census
    from tessera.plans.quotes import validated_rows_of
    cells = "row_id long, part_id long, part_number string, country string, process string, unit_cost string, lead_time_days string"
    rows = spark.createDataFrame([(1, 1, "PN-1", "XA", "BENDING", "10\n", "3"), (2, 1, "PN-1", "XA", "BENDING", "10", "12\n")], cells)
    lists = (spark.createDataFrame([("XA",)], "country string"), spark.createDataFrame([("BENDING",)], "process string"))
    got = {r.row_id: r for r in validated_rows_of(rows, *lists).collect()}
    assert got[1].reason == "unit_cost"
    assert got[2].reason is None and got[2].lead_time_days is None
    assert placeholder_census(spark.createDataFrame([(" \n",)], "c string")).first().near == 0
