"""The whole run: resumable, repeatable, and leaves rows outside the scope alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tagflow.operators.context import ExpansionContext
from tagflow.plans.run import FINAL_TABLES, ExpansionRun, RunStopped, _build_stage, change_counts, run_expansion, run_outputs
from tagflow.sources.tables import Tables

from .conftest import data_dir
from .helpers import spark_rows


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def full_run(spark, base, scratch_dir):
    return run_expansion(spark, base, out=os.path.join(scratch_dir, "full"))


def _tables(run):
    return {name: spark_rows(getattr(run.next_tables(), name)) for name in FINAL_TABLES}


@pytest.mark.parametrize("stop_after", ["marks", "adjustments"])
def test_resumed_run_writes_the_same_tables(spark, base, scratch_dir, full_run, stop_after):
    out = os.path.join(scratch_dir, f"stopped-{stop_after}")
    with pytest.raises(RunStopped):
        run_expansion(spark, base, out=out, stop_after=stop_after)
    assert not os.path.exists(f"{out}/manifest.parquet"), "a stopped run shows no tables"
    resumed = run_expansion(spark, base, out=out)
    listed = {r.table_name: r.path for r in spark.read.parquet(f"{out}/manifest.parquet").collect()}
    assert set(listed) > set(FINAL_TABLES) and all(os.path.isdir(path) for path in listed.values())
    assert _tables(resumed) == _tables(full_run)


def compared(name, before, after, key) -> set:
    """(table_name, action, row_key) of every row that two versions of a table don't share."""
    keys = lambda rows: {":".join(str(r[k]) for k in key): tuple(r) for r in rows.collect()}
    before, after = keys(before), keys(after.select(before.columns))
    actions = {k: "insert" if k not in before else "delete" if k not in after else "update" for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    return {(name, action, k) for k, action in actions.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_net_changes_are_those_between_whole_tables(spark, scratch_dir, folder):
    before = Tables.load(spark, data_dir(folder))
    run = run_expansion(spark, data_dir(folder), out=os.path.join(scratch_dir, f"net-{folder}"))
    changes = [tuple(r) for r in run_outputs(run, "changes").collect()]
    wanted = set()
    for name in FINAL_TABLES:
        key = {"recovery_result": ["expansion_id", "result_type_id"], "checked_mark_history": ["checked_mark_id", "create_history_datetime"]}.get(name, ["id"])
        wanted |= compared(name, getattr(before, name), getattr(run.next_tables(), name), key)
    assert len(changes) == len(set(changes)) and set(changes) == wanted


def test_second_run_on_own_output_changes_nothing(spark, scratch_dir, full_run):
    again = run_expansion(spark, out=os.path.join(scratch_dir, "again"), tables=full_run.next_tables())
    assert run_outputs(again, "changes").count() == 0
    history_before = full_run.next_tables().checked_mark_history.count()
    assert again.next_tables().checked_mark_history.count() == history_before


def test_first_run_changes_every_kind_of_table(full_run):
    tables = {r.table_name for r in run_outputs(full_run, "changes").select("table_name").distinct().collect()}
    assert {"recovery_result", "checked_mark", "expansion"} <= tables


def test_rows_outside_the_scope_are_untouched(spark, base, scratch_dir):
    original = Tables.load(spark, base)
    scope = original.expansion.join(
        original.fishery_lut.withColumnRenamed("id", "fishery_id"), "fishery_id"
    ).join(original.species_lut.withColumnRenamed("id", "species_id"), "species_id").select(
        "run_year", "code", "cwt_species_code"
    ).orderBy("run_year", "code", "cwt_species_code").first()
    scopes = [(scope.run_year, scope.code, scope.cwt_species_code)]
    run = run_expansion(spark, base, out=os.path.join(scratch_dir, "narrow"), scopes=scopes)
    after = run.next_tables()
    in_scope = original.expansion.filter(
        (original.expansion.run_year == scope.run_year)
    ).select("id")
    for name, key in [("recovery_result", "expansion_id"), ("expansion_adjustment", "expansion_id")]:
        before_out = getattr(original, name).join(in_scope.withColumnRenamed("id", key), key, "left_anti")
        after_out = getattr(after, name).join(in_scope.withColumnRenamed("id", key), key, "left_anti")
        assert spark_rows(before_out) == spark_rows(after_out)
    others = original.expansion.filter(original.expansion.run_year != scope.run_year)
    others_after = after.expansion.filter(after.expansion.run_year != scope.run_year)
    assert spark_rows(others) == spark_rows(others_after)


def test_strata_are_published_partitioned_by_run_year(spark, full_run):
    path = full_run.output_path("strata", "expansion")
    assert spark.read.parquet(path).inputFiles()
    assert any("run_year=" in f for f in spark.read.parquet(path).inputFiles())


def test_resume_with_other_scopes_or_time_is_refused(spark, base, scratch_dir):
    out = os.path.join(scratch_dir, "settled")
    with pytest.raises(RunStopped):
        run_expansion(spark, base, out=out, scopes=[(2018, "45", "1")], stop_after="results")
    with pytest.raises(ValueError):
        run_expansion(spark, base, out=out, scopes=[(2018, "45", "1"), (2019, "45", "1")], stop_after="results")
    with pytest.raises(ValueError):
        run_expansion(spark, base, out=out, scopes=[(2018, "45", "1")], run_ts=dt.datetime(2024, 5, 1), stop_after="results")


def test_stage_counts_as_done_only_with_its_marker(spark, base, scratch_dir):
    out = os.path.join(scratch_dir, "unmarked")
    run = ExpansionRun(spark, None, out)
    spark.range(1).write.parquet(run.output_path("results", "fish_counts"))
    assert not run.done("results")
    later = ExpansionRun(spark, None, out)
    assert later.output_path("results", "fish_counts") != run.output_path("results", "fish_counts")
    spark.range(2).write.parquet(later.output_path("results", "fish_counts"))
    later.mark_done("results")
    assert ExpansionRun(spark, None, out).read("results", "fish_counts").count() == 2


def test_change_counts_name_every_table(full_run):
    counts = {r["table_name"]: r for r in change_counts(run_outputs(full_run, "changes")).collect()}
    assert set(counts) == set(FINAL_TABLES)
    assert sum(r["inserted_count"] + r["updated_count"] + r["deleted_count"] for r in counts.values()) == run_outputs(full_run, "changes").count()


def test_marks_are_compared_with_the_recount_once(spark, base, scratch_dir):
    """Outputs of the marks stage read kept comparisons; none joins the recount again."""
    out, tables, shared = os.path.join(scratch_dir, "recounted"), Tables.load(spark, base), []
    with pytest.raises(RunStopped):
        run_expansion(spark, base, out=out, stop_after="results")
    outputs = _build_stage("marks", ExpansionRun(spark, tables, out), ExpansionContext(tables), shared)
    try:
        for name in ("checked_tag", "checked_mark", "checked_mark_history", "net_changes"):
            leaves = outputs[name]._jdf.queryExecution().withCachedData().collectLeaves()
            read = [(leaf.nodeName(), leaf.output().mkString()) for leaf in map(leaves.apply, range(leaves.size()))]
            assert any(kind == "InMemoryRelation" for kind, _ in read)
            assert not any("total_count" in columns for kind, columns in read if kind != "InMemoryRelation"), name
    finally:
        for df in shared:
            df.unpersist()
