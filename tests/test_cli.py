"""The command line writes a job's result and runs the whole expansion."""

from __future__ import annotations

import os

from tagflow.__main__ import main

from .conftest import data_dir


def test_job_and_run_commands(spark, scratch_dir):
    base = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "cli-job")
    main(["job", "expansion_factor", "--tables", base, "--out", out])
    assert spark.read.parquet(out).columns == ["expansion_id", "expansion_factor_qty"]
    run_out = os.path.join(scratch_dir, "cli-run")
    main(["run", "--tables", base, "--out", run_out, "--scope", "1995,41,1"])
    listed = {r["table_name"]: r["path"] for r in spark.read.parquet(os.path.join(run_out, "manifest.parquet")).collect()}
    assert spark.read.parquet(listed["findings"]).columns[0] == "check"
