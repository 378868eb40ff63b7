"""Awareness and factors of sport fisheries on hand-built strata."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tagflow import jobs
from tagflow.operators import counts, sport
from tagflow.operators.context import ExpansionContext
from tagflow.sources.tables import read_table

from .builders import C2, C3, fish, make_tables, stratum
from .conftest import data_dir
from .helpers import spark_rows


def awareness(spark, strata, caught):
    ctx = ExpansionContext(make_tables(spark, expansion=strata, recovery_fish=caught))
    found = sport.scope_awareness(ctx, counts.stratum_fish_counts(ctx)).collect()
    return [(r.run_year, r.voluntary_count, r.sampled_count, r.awareness_qty) for r in found]


@pytest.mark.parametrize(
    "catch, sample, sampled, voluntary, expected",
    [
        (1000, 200, 2, 1, "0.125"),  # 2 tags in 200 sampled fish are 8 in the other 800
        (3000, 1000, 125, 1, "0.004"),  # 1/250
        (2000, 1000, 400, 1, "0.002"),  # 0.0025 is a tie and goes to the even digit
        (2000, 1000, 2000, 7, "0.004"),  # 0.0035 is one too
        (1000, 900, 1, 5, "1.000"),  # more tags than the unsampled catch should hold
        (1000, 1000, 5, 1, None),  # everything was sampled
        (900, 1000, 5, 1, None),  # more sampled than caught
        (1000, 0, 5, 1, None),
        (1000, 200, 0, 1, None),
        (None, 200, 3, 1, None),
        (1000, None, 3, 1, None),
    ],
)
def test_awareness(spark, catch, sample, sampled, voluntary, expected):
    strata = [stratum("E1", catch=catch, sample=sample, awareness="0.500"), stratum("V1", category=C2, catch=None, sample=None)]
    caught = fish("E1", "R1", n=sampled) + fish("V1", "R1", n=voluntary) + fish("V1", "R3", n=4)
    counted = 0 if None in (catch, sample) else sampled
    assert awareness(spark, strata, caught) == [(2018, voluntary, counted, expected and Decimal(expected))]


def test_awareness_needs_a_voluntary_stratum_and_counts_copies_once(spark):
    strata = [stratum("E1"), stratum("V1", category=C2), stratum("E2", year=2019), stratum("X2", year=2019, category=C3), stratum("V3", year=2020, category=C2)]
    caught = (fish("E1", "R1", n=2) + fish("V1", "R1", n=1)) * 3
    assert sorted(awareness(spark, strata, caught)) == [(2018, 1, 2, Decimal("0.125")), (2020, 0, 0, None)]


def test_companions_of_the_same_period_join_the_adjustments(spark):
    strata = [stratum("E1", period=1), stratum("E2", period=2), stratum("V1", period=1, category=C2), stratum("V2", period=3, category=C2)]
    caught = fish("E1", "R1", n=4) + fish("V1", "R1", n=2) + fish("V1", "R8", n=3) + fish("V2", "R8", n=50)
    ctx = ExpansionContext(make_tables(spark, expansion=strata, recovery_fish=caught))
    got = {r.expansion_id: r for r in sport.sport_factors(ctx, counts.stratum_fish_counts(ctx)).collect()}
    # Two strata with 200 of 1000 sampled and 4 tags in all: 16 in the rest, 2 of them handed in.
    assert {r.awareness_qty for r in got.values()} == {Decimal("0.125")}
    assert (got["E1"].adj8, got["E2"].adj8) == (Decimal("1.500"), Decimal("1.000"))  # (6 + 3) / 6
    assert got["E2"].expansion_factor_qty == Decimal("3.33")  # 1000 / (200 + 800 / 8)
    assert got["E1"].expansion_factor_qty == Decimal("5.00")


def test_companions_do_not_count_without_awareness(spark):
    strata = [stratum("E1"), stratum("V1", category=C2)]
    caught = fish("E1", "R2", n=4) + fish("V1", "R8", n=3)
    ctx = ExpansionContext(make_tables(spark, expansion=strata, recovery_fish=caught))
    [row] = sport.sport_factors(ctx, counts.stratum_fish_counts(ctx)).collect()
    assert (row.awareness_qty, row.adj8, row.expansion_factor_qty) == (None, Decimal("1.000"), Decimal("5.00"))


def test_sport_run_writes_the_next_tables(spark, scratch_dir):
    base, out = data_dir("sf0.01"), os.path.join(scratch_dir, "sport")
    computed = {r.expansion_id: r for r in jobs.sport_expansion_run(spark, base, out=out).collect()}
    assert computed
    old, new = (read_table(spark, folder, "expansion") for folder in (base, out))
    done = list(computed)
    assert spark_rows(new.filter(~new["id"].isin(done))) == spark_rows(old.filter(~old["id"].isin(done)))
    for row in new.filter(new["id"].isin(done)).collect():
        assert (row.awareness_qty, row.expansion_factor_qty) == (computed[row.id].awareness_qty, computed[row.id].expansion_factor_qty)
    types = {r.id: r.code for r in read_table(spark, base, "result_type_lut").collect()}
    old, new = (read_table(spark, folder, "expansion_adjustment") for folder in (base, out))
    own = {(r.expansion_id, types[r.result_type_id]): r.adjustment_qty for r in new.filter(new["expansion_id"].isin(done)).collect()}
    assert own == {(i, k): r[f"adj{k}"] for i, r in computed.items() for k in "834" if r[f"adj{k}"] > 1}
    assert spark_rows(new.filter(~new["expansion_id"].isin(done))) == spark_rows(old.filter(~old["expansion_id"].isin(done)))
