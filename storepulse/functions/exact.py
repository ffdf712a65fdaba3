"""Exact decimal arithmetic with a single half-away-from-zero rounding.

Spark's decimal division rounds its quotient to a fixed scale; rounding that
quotient again to 2 or 4 places can move the last digit. These helpers scale
decimals to whole numbers and divide integers exactly, so each published
figure is rounded once from the exact rational value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def scaled(col: Column, places: int) -> Column:
    """``col * 10**places`` as a whole number (exact for values with at most
    ``places`` decimals)."""
    return (col * F.lit(Decimal(10) ** places)).cast(WHOLE)


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor of ``num / den`` for non-negative whole numbers, den > 0."""
    return ((num - num % den) / den).cast(WHOLE)


def div_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, for whole-number columns.

    Null when ``den`` is zero or either side is null.
    """
    a, b = F.abs(num), F.abs(den)
    magnitude = floor_div(a * 2 + b, b * 2)
    negative = (num < 0) != (den < 0)
    return (F.when(den == 0, F.lit(None).cast(WHOLE))
            .when(negative, -magnitude).otherwise(magnitude))


def unscale(whole: Column, places: int, to_type: str) -> Column:
    """Turn a whole number of ``10**-places`` units back into a decimal."""
    return (whole.cast(WHOLE) / F.lit(Decimal(10) ** places)).cast(to_type)


def pct_change_half_away(new: Column, old: Column, places: int, to_type: str) -> Column:
    """``(new - old) / old * 100`` for 2-place decimals, rounded once."""
    n = (scaled(new, 2) - scaled(old, 2)) * F.lit(Decimal(10) ** (places + 2))
    d = scaled(old, 2)
    return unscale(div_half_away(n.cast(WHOLE), d), places, to_type)
