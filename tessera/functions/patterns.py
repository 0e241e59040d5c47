"""Extraction patterns for codes and numbers in free text.

Patterns are Java regular expressions evaluated by Spark.  ``\\p{Nd}`` is any Unicode
decimal digit (full-width and Arabic-Indic digits included) while bracketed ranges
such as ``[1-4]`` are ASCII only.  ``\\w`` and ``\\d`` are deliberately not used:
in Java they are ASCII-only and would miss words and digits in other scripts.
No pattern has word boundaries, so codes glued into words (``ATRM12345``) match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven extraction presets, in their conventional order:
#   m_codes         M, one of 1-4, four digits
#   digit_pairs     one of 0-4 then one of 5-9
#   phone_numbers   0, three or four digits, hyphen, seven or eight digits; else 1 and ten digits
#   word_chunks     four characters, each a Unicode letter, Unicode number or underscore
#   series_numbers  4 or 5, three digits
#   leading_m_code  at the start of the text only: a comma or the letter s, then an M code
#   c_codes         C, five digits
PRESETS: dict[str, str] = {
    "m_codes": r"M[1-4]\p{Nd}{4}",
    "digit_pairs": r"[0-4][5-9]",
    "phone_numbers": r"0\p{Nd}{3,4}-\p{Nd}{7,8}|1\p{Nd}{10}",
    "word_chunks": r"[\p{L}\p{N}_]{4}",
    "series_numbers": r"[4-5]\p{Nd}{3}",
    "leading_m_code": r"^[,s]M[1-4]\p{Nd}{4}",
    "c_codes": r"C\p{Nd}{5}",
}

# Presets whose matches are dense (about one per word).  Their token lists are as
# large as the text itself, which decides where de-duplication is cheapest.
DENSE_PRESETS = frozenset({"word_chunks"})


def pattern_of(preset_or_pattern: str) -> str:
    return PRESETS.get(preset_or_pattern, preset_or_pattern)


def matches(col: Column | str, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern`` in ``col``, left to right.

    NULL text gives NULL, text without a match an empty array.  Group index 0 is
    passed explicitly: the default (1) fails on patterns without groups.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(pattern_of(pattern)), F.lit(0))


def contains_match(col: Column | str, pattern: str) -> Column:
    """True when ``col`` holds at least one match of ``pattern`` (NULL for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(pattern_of(pattern))
