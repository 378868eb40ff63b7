"""Adjustment and factor formulas on hand-picked cases, including exact ties."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagflow.functions.estimators import (
    expansion_factor,
    lost_tag_adjustment,
    no_snout_adjustment,
    result_columns,
    unreadable_adjustment,
)
from tagflow.functions.rounding import half_even_quotient, whole

# t1, t2, t3, t4, t7, t8, t9, catch, sample, awareness -> adj8, adj3, adj4, factor
CASES = {
    "no adjustments": ((10, 0, 0, 0, 0, 0, 0), 1000, 200, None, ("1.000", "1.000", "1.000"), "5.00"),
    "all three": ((10, 2, 1, 1, 0, 2, 0), 1000, 250, None, ("1.143", "1.091", "1.100"), "5.49"),
    "awareness": ((5, 0, 0, 0, 0, 0, 0), 1000, 200, "0.250", ("1.000", "1.000", "1.000"), "2.50"),
    "zero denominator": ((0, 0, 0, 0, 0, 3, 0), 300, 100, None, ("1.000", "1.000", "1.000"), "3.00"),
    "tie 17/16 rounds to even before use": ((16, 0, 0, 0, 0, 1, 0), 10000, 100, None, ("1.062", "1.000", "1.000"), "106.20"),
    "numeric cap": ((1, 0, 0, 0, 0, 0, 0), 50000, 2, None, ("1.000", "1.000", "1.000"), "9999.00"),
    "no fish, tie at 1.125": ((0, 0, 0, 0, 0, 0, 0), 90, 80, None, ("1.000", "1.000", "1.000"), "1.12"),
    "no sample": ((4, 0, 0, 0, 0, 0, 0), 500, 0, None, ("1.000", "1.000", "1.000"), None),
    "t7 and t9 in denominators": ((2, 0, 0, 1, 1, 0, 1), 400, 100, None, ("1.000", "1.000", "1.250"), "5.00"),
    "sample above catch": ((3, 0, 0, 0, 0, 0, 0), 50, 100, None, ("1.000", "1.000", "1.000"), "0.50"),
    "pooled counts": ((8, 1, 1, 0, 0, 2, 0), 1000, 200, None, ("1.200", "1.125", "1.000"), "6.75"),
}

SCHEMA = "t1 bigint, t2 bigint, t3 bigint, t4 bigint, t7 bigint, t8 bigint, t9 bigint, c bigint, s bigint, w decimal(7,3)"


def _row(t, c, s, w):
    return (*t, c, s, None if w is None else Decimal(w))


@pytest.mark.parametrize("name", sorted(CASES))
def test_formula_case(spark, name):
    t, c, s, w, adjs, factor = CASES[name]
    df = spark.createDataFrame([_row(t, c, s, w)], SCHEMA)
    cols = result_columns()
    out = df.select(
        "*",
        no_snout_adjustment(cols).alias("a8"),
        lost_tag_adjustment(cols).alias("a3"),
        unreadable_adjustment(cols).alias("a4"),
    )
    out = out.select(
        "a8", "a3", "a4",
        expansion_factor(F.col("c"), F.col("s"), F.col("w"), F.col("a8"), F.col("a3"), F.col("a4")).alias("f"),
    )
    row = out.collect()[0]
    assert (str(row.a8), str(row.a3), str(row.a4)) == adjs
    assert (None if row.f is None else str(row.f)) == factor


def _half_even(n: int, d: int) -> int:
    q, r = divmod(n, d)
    if 2 * r > d or (2 * r == d and q % 2 == 1):
        q += 1
    return q


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_half_even_quotient_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [int(r.q) for r in df.select(half_even_quotient(whole(F.col("n")), whole(F.col("d"))).alias("q")).collect()]
    want = [round(Fraction(n, d)) for n, d in pairs]  # Python rounds fractions half to even
    assert got == want == [_half_even(n, d) for n, d in pairs]


def test_missing_adjustments_are_one_and_null_awareness_is_zero(spark):
    df = spark.createDataFrame([(1000, 200)], "c bigint, s bigint")
    none = F.lit(None).cast("decimal(7,3)")
    f = df.select(expansion_factor(F.col("c"), F.col("s"), none, none, none, none).alias("f")).collect()[0].f
    assert f == Decimal("5.00")


def test_factor_with_stored_adjustments_used_exactly(spark):
    # 1.143 * 1.091 * 1.1 * 1000 / 250 = 5.48700... -> 5.49
    df = spark.createDataFrame([(1000, 250, Decimal("1.143"), Decimal("1.091"), Decimal("1.100"))],
                               "c bigint, s bigint, a8 decimal(7,3), a3 decimal(7,3), a4 decimal(7,3)")
    f = df.select(expansion_factor(F.col("c"), F.col("s"), F.lit(None).cast("decimal(7,3)"),
                                   F.col("a8"), F.col("a3"), F.col("a4")).alias("f")).collect()[0].f
    assert f == Decimal("5.49")


@pytest.mark.parametrize("name", sorted(CASES))
def test_dataframe_helpers_agree_with_column_forms(spark, name):
    from tagflow.functions.estimators import add_adjustments, add_expansion_factor

    t, c, s, w, adjs, factor = CASES[name]
    df = spark.createDataFrame([_row(t, c, s, w)], SCHEMA)
    out = add_expansion_factor(
        add_adjustments(df), catch="c", sample="s", awareness="w", name="f"
    ).collect()[0]
    assert (str(out.adj8), str(out.adj3), str(out.adj4)) == adjs
    assert (None if out.f is None else str(out.f)) == factor
