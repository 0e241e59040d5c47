"""Numeric expressions: half-even rounding, seeded uniforms, percent labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(col: Column | str, decimals: int = 2) -> Column:
    """Scale by 10**decimals in double precision, round half to even, unscale.

    This is NumPy's ``around``.  Spark's ``round`` rounds half up and ``bround``
    rounds the decimal expansion; both give 1.02 for 1.015, whose double lies
    below the half, where this gives 1.01.  NULL stays NULL.
    """
    scale = float(10 ** decimals)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def uniform_unit(seed: int | str, keys: Sequence[Column | str]) -> Column:
    """A value in [0, 1) fixed by ``seed`` and the row's keys.

    The first eight hex digits of MD5 of ``seed|key1|key2...`` (UTF-8), read as an
    unsigned 32-bit integer and divided by 2**32.  Unlike ``rand(seed)`` it does not
    depend on partitioning, row order or retries of a lost task.  Keys must not be
    NULL or contain ``|``.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[_col(k) for k in keys]))
    word = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return word / F.lit(float(2 ** 32))


def seeded_uniform(seed: int | str, keys: Sequence[Column | str],
                   low: float = 0.0, high: float = 1.0) -> Column:
    """``low + (high - low) * u`` with ``u`` from :func:`uniform_unit`; in [low, high)."""
    return F.lit(float(low)) + F.lit(float(high) - float(low)) * uniform_unit(seed, keys)


def percent_label(col: Column | str, decimals: int = 0) -> Column:
    """Format a fraction as a percent: ``0.125`` -> ``12%``, ``0.0625`` -> ``6.2%`` (1 decimal).

    The double times 100 is printed with ``decimals`` places, exact halves to even
    (``format_number`` rounds half-even on the exact binary value, unlike
    ``format_string``, which rounds half up).  Fractions are at most 1 here, so
    no grouping separator appears.
    """
    return F.concat(F.format_number(_col(col) * F.lit(100.0), decimals), F.lit("%"))
