"""Adjustments and the expansion factor as column expressions.

An adjustment scales the decoded tags up for fish whose tag could not be read:
``(d + t) / d`` for the count ``t`` of that outcome over a denominator ``d`` of
the outcomes it is spread over. It is 1.000 unless both are above zero, and it
is rounded to three decimals before it enters the factor.

The expansion factor is the number of fish in the catch that one recovered tag
stands for: ``a8 * a3 * a4 * C / (S + (C - S) * w)`` with catch ``C``, sample
``S`` and the voluntary-return share ``w``, rounded to two decimals and limited
to 9999.00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..codes import FACTOR_CAP
from .rounding import half_even_quotient, units_to_decimal, whole

ADJUSTMENT_TYPE = "decimal(7,3)"
FACTOR_TYPE = "decimal(6,2)"


def one() -> Column:
    """The neutral adjustment, 1.000."""
    return F.lit(1).cast(ADJUSTMENT_TYPE)


def adjustment(t: Column, d: Column) -> Column:
    """``(d + t) / d`` in thousandths, ties to even; 1.000 unless ``t > 0`` and ``d > 0``."""
    units = half_even_quotient(whole(d + t) * F.lit(1000), whole(d))
    ratio = units_to_decimal(units, 3, 7)
    return F.when((t > 0) & (d > 0), ratio).otherwise(one())


def no_snout_adjustment(t: dict[str, Column]) -> Column:
    """adj8: fish that arrived without a snout, over every fish with a lab outcome."""
    d = t["1"] + t["2"] + t["3"] + t["4"] + t["7"] + t["9"]
    return adjustment(t["8"], d)


def lost_tag_adjustment(t: dict[str, Column]) -> Column:
    """adj3: tags lost before reading, over fish that had a tag."""
    d = t["1"] + t["4"] + t["7"] + t["9"]
    return adjustment(t["3"], d)


def unreadable_adjustment(t: dict[str, Column]) -> Column:
    """adj4: unreadable tags, over fish whose tag was read or was a discrepancy or blank."""
    d = t["1"] + t["7"] + t["9"]
    return adjustment(t["4"], d)


def result_columns(prefix: str = "t") -> dict[str, Column]:
    """Map each counted result code to its column ``t1`` ... ``t9``."""
    return {code: F.col(f"{prefix}{code}") for code in ("1", "2", "3", "4", "7", "8", "9")}


def expansion_factor(
    catch: Column,
    sample: Column,
    awareness: Column,
    adj8: Column,
    adj3: Column,
    adj4: Column,
) -> Column:
    """The capped expansion factor as ``decimal(6,2)``, or null when it cannot be computed.

    Null awareness counts as 0 and a missing adjustment as 1.000. There is no
    factor when catch or sample is null or not above 0, or when the
    denominator is not above 0. The ratio is exact: adjustments and awareness
    are taken in thousandths, so the value in hundredths is
    ``A8*A3*A4*C / (10^4 * (1000*S + (C - S)*W))``. A ratio of 9999 or more is
    9999.00 whatever it rounds to, which is decided without dividing. A numerator of
    more than 38 digits is always far beyond that, whatever the denominator.
    """
    w = whole(F.coalesce(awareness, F.lit(0).cast(ADJUSTMENT_TYPE)) * F.lit(1000))
    a8_, a3_, a4_ = (F.coalesce(a, one()) for a in (adj8, adj3, adj4))
    a8u, a3u, a4u = (whole(a * F.lit(1000)) for a in (a8_, a3_, a4_))
    c = whole(catch)
    s = whole(sample)
    den_units = s * F.lit(1000) + (c - s) * w
    num = F.try_multiply(F.try_multiply(F.try_multiply(a8u, a3u), a4u), c)
    den = den_units * F.lit(10000)
    cap = F.lit(FACTOR_CAP).cast(FACTOR_TYPE)
    exact = units_to_decimal(half_even_quotient(num, den), 2, 6)
    valid = (catch > 0) & (sample > 0) & (den_units > 0)
    return (
        F.when(~valid | valid.isNull(), F.lit(None).cast(FACTOR_TYPE))
        .when(num.isNull() | (num >= den * F.lit(999900)), cap)
        .otherwise(exact)
    )


# DataFrame-level forms. The column expressions above repeat their operands
# inside the exact rounding, so a single expression tree grows large and is
# slow to analyse. These helpers compute the whole-number operands in their own
# projections first; the results are identical.

ADJ_DENOMINATORS = {
    "8": ("1", "2", "3", "4", "7", "9"),
    "3": ("1", "4", "7", "9"),
    "4": ("1", "7", "9"),
}


def add_adjustments(df: DataFrame, prefix: str = "t") -> DataFrame:
    """Add adj8, adj3 and adj4 computed from count columns ``t1`` ... ``t9``."""
    keep = df.columns
    t = {c: F.col(f"{prefix}{c}") for c in ("1", "2", "3", "4", "7", "8", "9")}
    dens = {k: sum((t[c] for c in cs[1:]), t[cs[0]]) for k, cs in ADJ_DENOMINATORS.items()}
    step = df.select(
        "*",
        *[whole(dens[k]).alias(f"_d{k}") for k in dens],
        *[(whole(dens[k] + t[k]) * F.lit(1000)).alias(f"_n{k}") for k in dens],
    )
    step = step.select(
        "*",
        *[
            F.when(F.col(f"_d{k}") > 0, half_even_quotient(F.col(f"_n{k}"), F.col(f"_d{k}"))).alias(f"_u{k}")
            for k in dens
        ],
    )
    return step.select(
        *keep,
        *[
            F.when((t[k] > 0) & (F.col(f"_d{k}") > 0), units_to_decimal(F.col(f"_u{k}"), 3, 7))
            .otherwise(one())
            .alias(f"adj{k}")
            for k in dens
        ],
    )


def add_expansion_factor(
    df: DataFrame,
    catch: str = "catch_count",
    sample: str = "tag_checked_count",
    awareness: str = "awareness_qty",
    adjustments: tuple[str, str, str] = ("adj8", "adj3", "adj4"),
    name: str = "expansion_factor_qty",
) -> DataFrame:
    """Add the capped expansion factor (see :func:`expansion_factor`) as column ``name``."""
    keep = df.columns
    a8, a3, a4 = (F.coalesce(F.col(a), one()) for a in adjustments)
    w = whole(F.coalesce(F.col(awareness), F.lit(0).cast(ADJUSTMENT_TYPE)) * F.lit(1000))
    c, s = whole(F.col(catch)), whole(F.col(sample))
    step = df.select(
        "*",
        (s * F.lit(1000) + (c - s) * w).alias("_den_units"),
        F.try_multiply(
            F.try_multiply(F.try_multiply(whole(a8 * F.lit(1000)), whole(a3 * F.lit(1000))), whole(a4 * F.lit(1000))),
            c,
        ).alias("_num"),
    )
    valid = (F.col(catch) > 0) & (F.col(sample) > 0) & (F.col("_den_units") > 0)
    step = step.select(
        "*",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        (F.col("_den_units") * F.lit(10000)).alias("_den"),
    )
    exact_units = F.when(
        F.col("_valid") & F.col("_num").isNotNull(), half_even_quotient(F.col("_num"), F.col("_den"))
    )
    step = step.select("*", exact_units.alias("_units"))
    cap = F.lit(FACTOR_CAP).cast(FACTOR_TYPE)
    factor = (
        F.when(~F.col("_valid"), F.lit(None).cast(FACTOR_TYPE))
        .when(F.col("_num").isNull() | (F.col("_num") >= F.col("_den") * F.lit(999900)), cap)
        .otherwise(units_to_decimal(F.col("_units"), 2, 6))
    )
    return step.select(*keep, factor.alias(name))
