"""Scope is data: narrowing or splitting the scopes never changes a stratum's result."""

from __future__ import annotations

from collections import Counter

import pytest

from tagflow import jobs
from tagflow.operators import counts
from tagflow.operators.context import ExpansionContext

from .builders import fish, make_tables, stratum
from .conftest import data_dir
from .helpers import spark_rows

KEYED = {
    "recovery_counts": "expansion_id",
    "expansion_factor": "expansion_id",
    "sync_results": "expansion_id",
    "strata_snapshot": "expansion_id",
}


@pytest.fixture(scope="module")
def two_scopes(spark):
    base = data_dir("sf0.01")
    rows = jobs.scope_strata(spark, base).select("run_year", "fishery_code", "species_code").distinct()
    picked = rows.orderBy("run_year", "fishery_code", "species_code").take(2)
    return base, [(r.run_year, r.fishery_code, r.species_code) for r in picked]


@pytest.mark.parametrize("name", sorted(KEYED))
def test_scopes_split_and_restrict(spark, two_scopes, name):
    base, scopes = two_scopes
    job = getattr(jobs, name)
    together = spark_rows(job(spark, base, scopes=scopes))
    apart = sorted(spark_rows(job(spark, base, scopes=[scopes[0]])) + spark_rows(job(spark, base, scopes=[scopes[1]])))
    assert together == apart
    ids = jobs.scope_strata(spark, base, scopes=scopes).select("expansion_id")
    full = job(spark, base)
    everything = full.join(ids, KEYED[name], "left_semi").select(*full.columns)
    assert together == spark_rows(everything)


def test_hot_stratum_and_many_copies_count_exactly(spark):
    # Made-up skewed input: one stratum holds a third of the fish and one fish
    # is delivered hundreds of times.
    hot = fish("HOT", "R1", n=600) + fish("HOT", "R8", n=300)
    cold = [row for i in range(30) for row in fish(f"C{i}", "R2", n=60)]
    copies = fish("C0", "R3", n=1, prefix="copied") * 400
    tables = make_tables(
        spark,
        expansion=[stratum("HOT")] + [stratum(f"C{i}") for i in range(30)],
        recovery_fish=hot + cold + copies,
    )
    got = {r.expansion_id: (r.t1, r.t2, r.t3, r.t8) for r in counts.stratum_fish_counts(ExpansionContext(tables)).collect()}
    distinct = {f["id"]: f for f in hot + cold + copies}.values()
    want = Counter((f["expansion_id"], f["result_type_id"]) for f in distinct)
    for sid, (t1, t2, t3, t8) in got.items():
        assert (t1, t2, t3, t8) == (want[(sid, "R1")], want[(sid, "R2")], want[(sid, "R3")], want[(sid, "R8")])
    assert got["HOT"] == (600, 0, 0, 300) and got["C0"] == (0, 60, 1, 0)


def test_scopes_as_dataframe_match_scopes_as_list(spark, two_scopes):
    base, scopes = two_scopes
    frame = spark.createDataFrame(scopes, "run_year int, fishery_code string, species_code string")
    assert spark_rows(jobs.adjustment_change_set(spark, base, scopes=frame)) == spark_rows(
        jobs.adjustment_change_set(spark, base, scopes=scopes)
    )


@pytest.mark.parametrize("name", ["recovery_counts", "adjustment_change_set", "sync_checked_marks", "pooled_factor_slice"])
def test_partitioning_changes_nothing(spark, name):
    base = data_dir("sf0.001")
    before = spark_rows(getattr(jobs, name)(spark, base))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        after = spark_rows(getattr(jobs, name)(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after
