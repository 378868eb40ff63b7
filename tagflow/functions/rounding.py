"""Exact rounding of a ratio of integers, ties to even.

Adjustments and factors are ratios whose exact value decides the last stored
digit. Floating point division, or a decimal division cut to a fixed scale,
can move a tie to the wrong side, so the quotient is taken on whole numbers:
``q = n div d``, ``r = n mod d``, and ``q`` goes up by one if ``2r > d``, or if
``2r = d`` and ``q`` is odd. Everything stays in built-in decimal expressions,
so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def whole(c: Column) -> Column:
    """Cast a count or an already scaled value to a whole-number decimal."""
    return c.cast(WHOLE)


def half_even_quotient(n: Column, d: Column) -> Column:
    """``round(n / d)`` with ties to even, for whole ``n >= 0`` and ``d > 0``.

    Both arguments must be whole-number decimals (see :func:`whole`). The
    result is a whole-number decimal; it is null when either input is null.
    """
    r = n % d
    q = ((n - r) / d).cast(WHOLE)
    twice = r * F.lit(2)
    up = (twice > d) | ((twice == d) & ((q % F.lit(2)) == F.lit(1)))
    return F.when(up, q + F.lit(1)).otherwise(q).cast(WHOLE)


def units_to_decimal(units: Column, scale: int, precision: int) -> Column:
    """Turn a whole number of ``10**-scale`` units into ``decimal(precision, scale)``."""
    return (units / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
