"""Submission records, and forecasts from earlier years."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tagflow import jobs
from tagflow.operators import forecasts, submission
from tagflow.operators.context import ExpansionContext
from tagflow.sources.tables import read_table

from .builders import fish, make_tables, stratum
from .conftest import data_dir
from .helpers import spark_rows


def test_every_recovery_record_has_its_catch_sample_record(spark, scratch_dir):
    base, out = data_dir("odd"), os.path.join(scratch_dir, "submission")
    records = jobs.coastwide_submission(spark, base, out=out)
    strata = spark.read.parquet(os.path.join(out, "catch_sample_records.parquet"))
    assert records.count() > 0
    assert records.join(strata, "catch_sample_id", "left_anti").count() == 0
    assert strata.count() == strata.select("catch_sample_id").distinct().count() == jobs.scope_strata(spark, base).count()


def test_changes_turn_the_last_submission_into_the_new_one(spark, scratch_dir):
    base, out, cutoff = data_dir("sf0.01"), os.path.join(scratch_dir, "submission-changes"), "2015-01-01 00:00:00"
    changes = jobs.submission_changes(spark, base, cutoff, out)
    actions = {r.action: r["count"] for r in changes.groupBy("action").count().collect()}
    assert actions["insert"] > 0 and actions["update"] > 0
    entered = spark.read.parquet(os.path.join(base, "recovery_fish.parquet")).filter(F.col("lab_entry_datetime") <= F.lit(cutoff).cast("timestamp"))
    last = jobs.coastwide_submission(spark, base).join(entered, F.col("recovery_id") == F.col("id"), "left_semi")
    applied = last.join(changes, "recovery_id", "left_anti").select("recovery_id", "estimated_number").unionByName(
        changes.select("recovery_id", F.col("new_estimated_number").alias("estimated_number"))
    )
    # The new submission, made from strata that hold the recomputed factors.
    renewed = os.path.join(scratch_dir, "renewed")
    jobs.update_expansion_factors(spark, base, out=renewed)
    ctx = jobs.context(spark, base)
    ctx = ctx.with_tables(ctx.tables.with_(expansion=read_table(spark, renewed, "expansion")))
    new = submission.recovery_records(ctx).select("recovery_id", "estimated_number")
    assert spark_rows(applied) == spark_rows(new)
    strata = spark.read.parquet(os.path.join(out, "catch_sample_records.parquet"))
    assert {r[0] for r in strata.select("catch_sample_id").collect()} == {r[0] for r in changes.select("catch_sample_id").distinct().collect()}


def entered(stratum_id, year, n, prefix):
    """``n`` made-up fish of a stratum that the lab entered in the middle of a year."""
    return [row | {"lab_entry_datetime": dt.datetime(year, 7, 1)} for row in fish(stratum_id, "R2", n=n, prefix=prefix)]


def test_outstanding_recoveries_follow_the_growth_of_earlier_years(spark):
    strata = [stratum(f"E{y}", year=y) for y in (2020, 2021, 2022)]
    caught = (
        entered("E2020", 2020, 10, "a") + entered("E2020", 2021, 10, "b") + entered("E2020", 2022, 5, "c")
        + entered("E2021", 2021, 20, "d") + entered("E2021", 2022, 10, "e") + entered("E2022", 2022, 30, "f")
    )
    late = entered("E2022", 2023, 70, "g")  # entered after the last year: not known yet
    for rows in (caught, caught + caught[:3] + late):
        ctx = ExpansionContext(make_tables(spark, expansion=strata, recovery_fish=rows))
        got = {r.run_year: (r.entered_count, r.expected_count) for r in forecasts.outstanding_recoveries(ctx, 2022).collect()}
        # In their first year counts grew from 30 to 50, in the second from 20 to 25.
        assert got[2020] == (25, 25.0)
        assert got[2021] == (30, pytest.approx(30 * 25 / 20))
        assert got[2022] == (30, pytest.approx(30 * 50 / 30 * 25 / 20))


def test_standard_error_of_single_strata_and_pools(spark):
    cv = {"catch_coefficient_of_variation_qty": Decimal("10.00")}
    strata = [
        stratum("E1", factor="4.00") | cv,
        stratum("P1", pool="P", flag=True, factor="2.00") | cv,
        stratum("P2", pool="P", flag=True, factor="0.50") | cv,
        stratum("N1", factor=None),
    ]
    caught = [row for s, n in (("E1", 5), ("P1", 10), ("P2", 20), ("N1", 9)) for row in fish(s, "R1", n=n, tag="012345")]
    pools = [("P", 1, 2, 100, 10, Decimal("50.00"))]
    ctx = ExpansionContext(make_tables(spark, expansion=strata, recovery_fish=caught * 2, pooled_expansion=pools))
    [row] = forecasts.estimate_precision(ctx).collect()
    assert row.estimated_count == Decimal("50.00")
    # Sampling: 5*4*3 + 10*2*1; catch: 10 % of 20 fish, and 50 % of the pool's 30.
    assert row.standard_error == pytest.approx((60 + 20 + 2**2 + 15**2) ** 0.5)


def test_season_impact_grows_with_the_plan(spark, scratch_dir):
    base, out = data_dir("sf0.01"), os.path.join(scratch_dir, "impact")
    plan = forecasts.latest_season(jobs.context(spark, base))
    unknown = spark.createDataFrame([("none", "1", None, 1, 500)], plan.schema)
    single = {(r[0], r[1], r[2]): r.expected_count for r in jobs.season_impact_estimate(spark, base).collect()}
    doubled = {(r[0], r[1], r[2]): r.expected_count for r in jobs.season_impact_estimate(spark, base, plan.unionByName(plan).unionByName(unknown), out).collect()}
    assert single and doubled == {k: pytest.approx(2 * v) for k, v in single.items()}
    missing = spark.read.parquet(os.path.join(out, "cells_without_base.parquet"))
    assert ("none", 500) in {(r.fishery_code, r.planned_catch) for r in missing.collect()}
