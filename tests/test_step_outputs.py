"""Single steps publish their next-state tables and change sets where they say."""

from __future__ import annotations

import os

import pytest

from tagflow import jobs
from tagflow.sources.tables import read_table

from .conftest import data_dir
from .helpers import spark_rows

STEPS = {
    "recount_results": ["fish_counts", "result_changes", "result_count_changes", "recovery_result"],
    "recount_clip_marks": ["mark_changes", "history_appended", "checked_mark_history", "checked_tag", "checked_mark"],
    "refresh_pool_totals": ["pool_findings", "pooled_expansion"],
    "sync_pool_adjustments": ["adjustment_changes", "adjustment_findings", "pooled_adjustment"],
    "sync_stratum_adjustments": ["adjustment_changes", "purged_results", "recovery_result", "expansion_adjustment"],
    "update_expansion_factors": ["computed_factors", "factor_findings", "expansion"],
    "update_snout_counts": ["snout_changes", "expansion"],
}


@pytest.mark.parametrize("name", sorted(STEPS))
def test_step_writes_its_outputs(spark, scratch_dir, name):
    out = os.path.join(scratch_dir, f"step-{name}")
    returned = getattr(jobs, name)(spark, data_dir("sf0.001"), out=out)
    for output in STEPS[name]:
        assert spark.read.parquet(os.path.join(out, f"{output}.parquet")).columns
    if name == "update_expansion_factors":
        written = read_table(spark, out, "expansion").select("id", "expansion_factor_qty")
        assert spark_rows(written) == spark_rows(returned)
        assert any("run_year=" in f for f in spark.read.parquet(os.path.join(out, "expansion.parquet")).inputFiles())
