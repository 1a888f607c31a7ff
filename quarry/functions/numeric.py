"""Numeric parsing and rounding rules for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field counts as numeric when it entirely matches this pattern (``\z`` is the
# very end; ``$`` would also accept a trailing line break).
NUMERIC_PATTERN = r"^[-+]?[0-9]*\.?[0-9]+\z"
# A decimal number as exports write it: no exponent, hexadecimal, type suffix, infinity or NaN.
DECIMAL_PATTERN = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[-+]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(c) -> Column:
    """True when the whole field matches NUMERIC_PATTERN (null stays false)."""
    return F.coalesce(_col(c).rlike(NUMERIC_PATTERN), F.lit(False))


def numeric_or_zero(c) -> Column:
    """The field as a double when it is numeric, else 0.0."""
    c = _col(c)
    return F.when(is_numeric(c), c.cast("double")).otherwise(F.lit(0.0))


def parse_number(c, dtype: str = "double") -> Column:
    """Trimmed text read as a decimal number; null when it is anything else."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))


def parse_integer(c, dtype: str = "int") -> Column:
    """A field holding a whole number as an integer, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(dtype))


def round_half_up(c) -> Column:
    """Round to a whole number with halves going up: floor(x + 0.5)."""
    return F.floor(_col(c) + F.lit(0.5))


def bucket_nearest(c, width: float) -> Column:
    """Nearest multiple of ``width``, halves going up (25 -> 30 for 10)."""
    return F.floor(_col(c) / F.lit(width) + F.lit(0.5)) * F.lit(width)


def round_away(c) -> Column:
    """SQL ROUND to a whole number: halves go away from zero."""
    return F.round(_col(c), 0)
