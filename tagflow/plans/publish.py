"""Publishing a run's next state, and proving a run is safe to repeat."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.context import Scopes
from .run import FINAL_TABLES, ExpansionRun, RunStopped, new_run_dir, run_expansion, run_outputs


def published_manifest(run: ExpansionRun) -> DataFrame:
    """(table_name, path, row_count) for every next-state table of a complete run."""
    if not run.complete():
        raise RuntimeError(f"run at {run.out} is not complete")
    parts = []
    for name, stage in FINAL_TABLES.items():
        path = run.output_path(stage, name)
        parts.append(
            run.read(stage, name)
            .agg(F.count("*").alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rerun_changes(
    spark: SparkSession, base: str, scopes: Scopes = None, stop_after: str = "pools", run_ts: dt.datetime = dt.datetime(2000, 1, 1)
) -> DataFrame:
    """Changes made by running again on a complete run's own output (empty by law).

    The first run is stopped after ``stop_after`` and resumed, as after a
    failure; the second run reads the first run's tables and writes to a new
    folder. Its net change set over all tables is returned.
    """
    out = new_run_dir(spark, "first")
    try:
        run_expansion(spark, base, out=out, scopes=scopes, stop_after=stop_after, run_ts=run_ts)
    except RunStopped:
        pass
    first = run_expansion(spark, base, out=out, scopes=scopes, run_ts=run_ts)
    second = run_expansion(
        spark, out=new_run_dir(spark, "again"), scopes=scopes, tables=first.next_tables(), run_ts=run_ts
    )
    return run_outputs(second, "changes")
