"""Recoding categorical text into numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c, mapping: Sequence[tuple[object, object]], default) -> Column:
    """Map exact values to codes in order; anything else becomes ``default``."""
    c = _col(c)
    expr = None
    for value, code in mapping:
        expr = (F.when(c == F.lit(value), F.lit(code)) if expr is None
                else expr.when(c == F.lit(value), F.lit(code)))
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)


def recode_contains(c, mapping: Sequence[tuple[str, object]], default) -> Column:
    """First substring match wins (case-sensitive); else ``default``."""
    c = _col(c)
    expr = None
    for needle, code in mapping:
        cond = F.coalesce(c.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def indicator(c, value: str, normalise: bool = True) -> Column:
    """1.0 when the value equals ``value`` (trimmed, any case by default), else 0.0."""
    c = _col(c)
    if normalise:
        c = F.lower(F.trim(c))
        value = value.strip().lower()
    return F.coalesce((c == F.lit(value)).cast("double"), F.lit(0.0))
