"""DataFrame -> DataFrame building blocks; each composes with ``DataFrame.transform``."""

from tessera.operators.cells import placeholder_census, replace_cells
from tessera.operators.extract import extract_matches, extract_presets
from tessera.operators.grid import dimension_grid, round_measures, to_matrix, with_uniform
from tessera.operators.latest import latest_per_key
from tessera.operators.shares import (
    category_share, cumulative_bands, drilldown_share, group_total, percent_labels)
from tessera.operators.upsert import upsert_latest

__all__ = [
    "placeholder_census", "replace_cells", "extract_matches", "extract_presets",
    "dimension_grid", "round_measures", "to_matrix", "with_uniform", "latest_per_key",
    "category_share", "cumulative_bands", "drilldown_share", "group_total", "percent_labels",
    "upsert_latest",
]
