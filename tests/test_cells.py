"""Placeholder cells: whole-cell replacement and the census."""

from tessera.functions.cleaning import PLACEHOLDER
from tessera.operators.cells import placeholder_census, replace_cells

NB = "\u00a0"


def test_only_exact_placeholder_is_blanked(spark):
    cells = [PLACEHOLDER, "a" + PLACEHOLDER + "b", NB * 3, NB * 8, "    ", "\t", None, " " + PLACEHOLDER]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cells)], "id long, note string")
    out = {r.id: r.note for r in replace_cells(df).collect()}
    assert out[0] == ""
    for i, v in enumerate(cells[1:], start=1):
        assert out[i] == v
    assert replace_cells(replace_cells(df)).collect() == replace_cells(df).collect()
    assert replace_cells(df).schema == df.schema


def test_non_string_columns_untouched(spark):
    df = spark.createDataFrame([(1, 2.5, PLACEHOLDER)], "id long, x double, s string")
    assert replace_cells(df).collect()[0] == (1, 2.5, "")


def test_census_counts(spark):
    cells = [PLACEHOLDER, PLACEHOLDER, "", None, NB * 3, "    ", "x" + PLACEHOLDER, "ok", " \t"]
    df = spark.createDataFrame([(v,) for v in cells], "c string")
    r = placeholder_census(df).collect()[0]
    assert (r.column, r.placeholder, r.near, r.empty, r.nulls, r.total) == ("c", 2, 4, 1, 1, 9)
