"""Column expressions shared by the operators and reports."""

from tessera.functions.cleaning import (
    BLANKS, PLACEHOLDER, blank_placeholder, normalize_choice, trim_blanks)
from tessera.functions.numeric import percent_label, round_half_even, seeded_uniform
from tessera.functions.patterns import PRESETS, matches

__all__ = [
    "BLANKS", "PLACEHOLDER", "blank_placeholder", "normalize_choice", "trim_blanks",
    "percent_label", "round_half_even", "seeded_uniform", "PRESETS", "matches",
]
