"""Numeric coercions that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions._util import col

# Integer text: optional sign and decimal digits only ('' and '7.0' are not).
_INT_TEXT = r"^[+-]?[0-9]+$"
# Decimal number text: sign, digits with an optional fraction, optional exponent ('NaN' is not).
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def int_text(c, type_name: str = "int") -> Column:
    """Read text as an integer; NULL for '' or any non-integer text or overflow."""
    c = col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast(type_name))


def number_text(c) -> Column:
    """Read text as a double; NULL unless it is a plain decimal number (no NaN or infinity)."""
    c = col(c)
    return F.when(c.rlike(_NUMBER_TEXT), c.try_cast("double"))


def truncate_or_zero(c, type_name: str = "int") -> Column:
    """NULL becomes 0, then the number is truncated toward zero to an integer."""
    return F.coalesce(col(c), F.lit(0.0)).try_cast(type_name)


def round_half_even(c, places: int = 3) -> Column:
    """Round on doubles with ties to even, as rint(x * 10^p) / 10^p.

    ``round`` rounds ties up and ``bround`` works on the decimal expansion, so
    each gives a different answer on some binary ties (0.5015 -> 0.501 here).
    """
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def whole_decimal(c, precision: int = 18) -> Column:
    """Coerce a number to ``decimal(precision, 0)``: halves round up, overflow gives NULL."""
    return col(c).try_cast(f"decimal({precision},0)")
