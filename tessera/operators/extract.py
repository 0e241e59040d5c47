"""Pattern extraction: one output row per match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.patterns import PRESETS, matches


def extract_matches(df: DataFrame, keys: Sequence[str], col: str, pattern: str,
                    pos: str = "pos", token: str = "token") -> DataFrame:
    """``keys..., pos, token``: every non-overlapping match of ``pattern`` in ``col``.

    ``pattern`` is a regular expression or a preset name.  ``pos`` is the 0-based
    ordinal of the match within its row, not a character offset.  NULL text and
    text without a match give no rows.  A generator in the scan's stage: no shuffle.
    """
    return (df.select(*keys, F.posexplode(matches(col, pattern)).alias(pos, token))
              .select(*keys, F.col(pos).cast("bigint").alias(pos), token))


def extract_presets(df: DataFrame, keys: Sequence[str], col: str,
                    presets: Mapping[str, str] | Sequence[str] = PRESETS,
                    preset: str = "preset", pos: str = "pos",
                    token: str = "token") -> DataFrame:
    """``keys..., preset, pos, token`` for several patterns in one pass over the text.

    ``presets`` maps a name to a pattern, or lists preset names.  ``pos`` counts
    matches within one row and preset.
    """
    if not isinstance(presets, Mapping):
        presets = {name: PRESETS[name] for name in presets}
    per_preset = F.array(*[
        F.struct(F.lit(name).alias(preset), matches(col, pattern).alias("_tokens"))
        for name, pattern in presets.items()])
    return (df.select(*keys, F.inline(per_preset))
              .select(*keys, preset, F.posexplode("_tokens").alias(pos, token))
              .select(*keys, preset, F.col(pos).cast("bigint").alias(pos), token))


def preset_tokens(col: str, presets: Mapping[str, str] = PRESETS) -> Column:
    """All matches in ``col`` as one array of ``preset, pos, token``; empty without a match or text."""
    def named(name: str):
        return lambda token, pos: F.struct(F.lit(name).alias("preset"), pos.cast("bigint").alias("pos"), token.alias("token"))

    none = F.array().cast("array<struct<preset:string,pos:bigint,token:string>>")
    return F.concat(*[F.coalesce(F.transform(matches(col, pattern), named(name)), none) for name, pattern in presets.items()])
