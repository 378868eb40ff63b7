"""Plan shape: built-in expressions only, no cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from tagflow import jobs
from tagflow.operators import counts
from tagflow.operators.context import ExpansionContext
from tagflow.sources.tables import Tables

from .conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")
NAMES = [
    "recovery_counts", "mark_code_counts", "result_grid", "sync_results", "sync_checked_marks",
    "adjustment_change_set", "sync_pool_adjustments", "expansion_factor", "unpooled_factor_slice",
    "pooled_factor_slice", "refresh_pool_totals", "data_quality_findings", "expanded_tag_estimates",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan uses {op}"


def test_scope_years_reach_the_scan(spark):
    for scopes, pushed in [
        ([(2018, "45", "1")], "EqualTo(run_year,2018)"),
        ([(2018, "45", "1"), (2019, "45", "1")], "In(run_year, [2018,2019])"),
    ]:
        ctx = ExpansionContext(Tables.load(spark, data_dir("sf0.001")), scopes=scopes)
        text = plan_text(counts.stratum_fish_counts(ctx))
        scans = [line for line in text.splitlines() if "expansion.parquet" in line]
        assert scans and all(pushed in line for line in scans)


def test_fish_scan_reads_only_needed_columns(spark):
    ctx = ExpansionContext(Tables.load(spark, data_dir("sf0.001")))
    text = plan_text(counts.stratum_fish_counts(ctx))
    fish_scan = [line for line in text.splitlines() if "recovery_fish" in line]
    assert fish_scan
    assert all("tag_code" not in line and "lab_entry_datetime" not in line for line in fish_scan)


def test_counts_pre_aggregate_before_shuffling_by_stratum(spark):
    """Copies and the hot stratum collapse map-side before any shuffle keyed by them."""
    ctx = ExpansionContext(Tables.load(spark, data_dir("sf0.001")))
    lines = plan_text(counts.stratum_fish_counts(ctx)).splitlines()
    partial_counts = [i for i, l in enumerate(lines) if "HashAggregate(keys=[expansion_id" in l and "partial_count" in l]
    assert partial_counts, "per-stratum counts must have a map-side partial aggregate"
    below = lines[partial_counts[0]:]
    assert any("HashAggregate" in l and "functions=[]" in l for l in below), "repeats removed by hash aggregate"
    assert not any("SortAggregate" in l for l in lines)
