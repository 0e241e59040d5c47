"""Cell cleanup expressions: placeholder cells, blank trimming, typed-in choices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"
# A spreadsheet placeholder cell: exactly four no-break spaces.
PLACEHOLDER = NBSP * 4
# Characters trimmed from typed-in values: space, tab and no-break space.
BLANKS = " \t" + NBSP
# The same plus line breaks, for deciding whether free text is empty.
BLANKS_AND_NEWLINES = " \t\n" + NBSP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_placeholder(col: Column | str, old: str = PLACEHOLDER, new: str = "") -> Column:
    """Replace a cell that is exactly ``old`` by ``new``; keep every other value.

    Whole-cell comparison: ``old`` inside longer text, near misses (three or eight
    no-break spaces, four ordinary spaces) and NULL are returned unchanged.
    """
    c = _col(col)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def trim_blanks(col: Column | str, chars: str = BLANKS) -> Column:
    """Strip ``chars`` from both ends (``trim`` alone leaves no-break spaces)."""
    return F.btrim(_col(col), F.lit(chars))


def normalize_choice(col: Column | str, choices: Iterable[str]) -> Column:
    """Map a typed-in value to one of ``choices``, ignoring case and blanks.

    Anything that is not one of the choices (NULL, empty, the placeholder, typos)
    becomes NULL.
    """
    key = F.lower(trim_blanks(col))
    expr = None
    for choice in choices:
        cond = key == F.lit(choice.lower())
        expr = F.when(cond, F.lit(choice)) if expr is None else expr.when(cond, F.lit(choice))
    return expr
