"""Loading fish and strata: one row per id, quarantine reasons, partitioned output."""

from __future__ import annotations

import os

import pandas as pd

from tagflow.operators.context import ExpansionContext
from tagflow.operators.counts import expanded_tag_estimates, stratum_fish_counts
from tagflow.sources.loaders import load_expansion_strata, load_recovery_fish, quarantine_recovery_fish
from tagflow.sources.tables import Tables, read_table

from .conftest import data_dir
from .helpers import spark_rows


def test_load_recovery_fish_matches_brute_force(spark, scratch_dir):
    base = data_dir("odd")
    fish = read_table(spark, base, "recovery_fish").toPandas()
    strata = read_table(spark, base, "expansion").select("id", "run_year").toPandas()
    types = set(read_table(spark, base, "result_type_lut").toPandas()["id"])
    years = dict(zip(strata["id"], strata["run_year"]))
    want_ids, reasons = set(), {}
    for row in fish.drop_duplicates("id").itertuples():
        if row.expansion_id is None or pd.isna(row.expansion_id):
            reasons[row.id] = "missing_stratum"
        elif row.expansion_id not in years:
            reasons[row.id] = "unknown_stratum"
        elif row.result_type_id is None or pd.isna(row.result_type_id):
            reasons[row.id] = "missing_result_type"
        elif row.result_type_id not in types:
            reasons[row.id] = "unknown_result_type"
        else:
            want_ids.add(row.id)
    out = os.path.join(scratch_dir, "fish-load")
    loaded = load_recovery_fish(spark, base, out).toPandas()
    assert set(loaded["id"]) == want_ids and len(loaded) == len(want_ids)
    assert all(years[e] == y for e, y in zip(loaded["expansion_id"], loaded["run_year"]))
    got = {r.id: r.reason for r in quarantine_recovery_fish(spark, base).collect()}
    assert got == reasons
    assert any("run_year=" in f for f in spark.read.parquet(f"{out}/recovery_fish.parquet").inputFiles())


def test_scoped_recount_skips_other_years_of_loaded_fish(spark, scratch_dir):
    base = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "fish-by-year")
    load_recovery_fish(spark, base, out)
    stored = Tables.load(spark, base)
    year, fishery, species = ExpansionContext(stored).strata.select("run_year", "fishery_code", "species_code").first()
    by_year = stored.with_(recovery_fish=read_table(spark, out, "recovery_fish"))
    for count in (stratum_fish_counts, expanded_tag_estimates):
        pruned = count(ExpansionContext(by_year, scopes=[(year, fishery, species)]))
        plan = pruned._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(run_year" in plan
        assert spark_rows(pruned) == spark_rows(count(ExpansionContext(stored, scopes=[(year, fishery, species)])))


def test_load_expansion_strata_keeps_text_as_stored(spark, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "strata-load")
    loaded = load_expansion_strata(spark, base, out)
    raw = read_table(spark, base, "expansion")
    fisheries = read_table(spark, base, "fishery_lut").select("id")
    species = read_table(spark, base, "species_lut").select("id")
    matched = raw.join(fisheries.withColumnRenamed("id", "fishery_id"), "fishery_id", "left_semi").join(
        species.withColumnRenamed("id", "species_id"), "species_id", "left_semi"
    )
    assert loaded.count() == matched.count()
    codes = {r.id: r.expansion_location_code for r in raw.collect()}
    assert all(codes[r.id] == r.expansion_location_code for r in loaded.collect())


def test_jdbc_reads_split_by_run_year():
    from tagflow.sources.jdbc import year_predicates

    assert year_predicates([2018, 2019]) == ["run_year = 2018", "run_year = 2019"]
