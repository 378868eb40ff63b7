"""Estimates with their precision, and forecasts from the recoveries of earlier years.

Everything starts from distinct fish counted per stratum, so later steps see a few rows
per stratum, however many fish one of them holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import timestamp_literal
from .context import ExpansionContext
from .counts import decoded_tags
from .pools import SCOPE, flag_true

CELL = ["fishery_code", "species_code", "time_period_type_id", "time_period_number"]


def estimate_precision(ctx: ExpansionContext) -> DataFrame:
    """Estimated catch per scope and tag code, with its standard error.

    The variance has two parts. A stratum with ``n`` decoded fish and stored factor ``f``
    adds ``n * f * (f - 1)`` from sampling (0 where ``f`` is below 1). Uncertain catch adds
    ``(e * c / 100) ** 2`` for each unit with its own catch figure: all strata flagged with
    the same pool, or any other single stratum. ``e`` is the unit's part of the estimate
    and ``c`` its catch's coefficient of variation in percent (0 if unknown).
    """
    pooled = F.coalesce(flag_true(), F.lit(False)) & F.col("pooled_expansion_id").isNotNull()
    strata = ctx.strata.filter(ctx.category_1 & F.col("expansion_factor_qty").isNotNull()).select(
        F.col("id").alias("expansion_id"),
        *SCOPE,
        F.col("expansion_factor_qty").alias("f"),
        F.when(pooled, F.col("pooled_expansion_id")).alias("pool"),
        F.when(~pooled, F.col("id")).alias("single"),
        F.when(~pooled, F.col("catch_coefficient_of_variation_qty")).alias("own_cv"),
    )
    pools = ctx.tables.pooled_expansion.select(
        F.col("id").alias("pool"), F.col("pooled_catch_coefficient_of_variation_qty").alias("pool_cv")
    )
    estimate = F.col("decoded_count").cast("decimal(20,0)") * F.col("f")
    above_one = F.greatest(F.col("f") - F.lit(1), F.lit(0)).cast("decimal(7,2)")
    units = (
        decoded_tags(ctx)
        .join(strata, "expansion_id")
        .groupBy(*SCOPE, "tag_code", "pool", "single")
        .agg(
            F.sum(estimate).cast("decimal(27,2)").alias("estimate"),
            F.sum((estimate * above_one).cast("double")).alias("sampling"),
            F.max("own_cv").alias("own_cv"),
        )
        .join(pools, "pool", "left")
    )
    cv = F.coalesce(F.col("own_cv"), F.col("pool_cv"), F.lit(0)).cast("double")
    uncertain_catch = F.pow(F.col("estimate").cast("double") * cv / F.lit(100.0), F.lit(2.0))
    return units.groupBy(*SCOPE, "tag_code").agg(
        F.sum("estimate").cast("decimal(27,2)").alias("estimated_count"),
        F.sqrt(F.sum(F.col("sampling") + uncertain_catch)).alias("standard_error"),
    )


def outstanding_recoveries(ctx: ExpansionContext, last_year: int) -> DataFrame:
    """Fish of each species and run year entered by the end of ``last_year``, and how many to expect.

    Late entries follow the pattern of earlier run years. From one year's end to the next,
    a run year's count grows by the species' growth at that age: the sum over all run years
    seen at both ages, one divided by the other, or 1 where none had fish. Fish entered after
    ``last_year`` are not looked at. Fish entered before their run year count from its end on.
    """
    species = ctx.tables.species_lut.select(F.col("id").alias("species_id"), F.col("cwt_species_code").alias("species_code"))
    strata = (
        ctx.tables.expansion.filter(F.col("run_year") <= F.lit(last_year))
        .select(F.col("id").alias("expansion_id"), "species_id", "run_year")
        .join(species, "species_id")
    )
    entered = (
        ctx.tables.recovery_fish.filter(F.col("lab_entry_datetime") < timestamp_literal(f"{last_year + 1}-01-01 00:00:00"))
        .filter(F.col("expansion_id").isNotNull())
        .select("id", "expansion_id", F.year("lab_entry_datetime").alias("entry_year"))
        .distinct()
        .groupBy("expansion_id", "entry_year")
        .agg(F.count("*").alias("fish"))
    )
    # One row per species, run year and age (years from run year to entry) that has fish.
    ages = (
        entered.join(strata, "expansion_id")
        .groupBy("species_code", "run_year", F.greatest(F.col("entry_year") - F.col("run_year"), F.lit(0)).alias("age"))
        .agg(F.sum("fish").alias("fish"))
    )
    # Fish of age a are in the counts of a year's end at a and after. The last growth that a
    # run year shows is the one up to last_year.
    last_step = F.lit(last_year - 1) - F.col("run_year")
    first_step = F.greatest(F.col("age") - F.lit(1), F.lit(0))
    steps = ages.filter(first_step <= last_step).select(
        "species_code", "age", "fish", F.explode(F.sequence(first_step, last_step)).alias("step")
    )
    before = F.sum(F.when(F.col("age") <= F.col("step"), F.col("fish")).otherwise(0))
    growth = steps.groupBy(F.col("species_code").alias("_species"), "step").agg(
        F.when(before > 0, F.sum("fish") / before).otherwise(1.0).alias("growth")
    )
    counts = ages.groupBy("species_code", "run_year").agg(F.sum("fish").alias("entered_count"))
    ahead = (F.col("species_code") == F.col("_species")) & (F.col("step") >= F.lit(last_year) - F.col("run_year"))
    return (
        counts.join(growth, ahead, "left")
        .groupBy("species_code", "run_year", "entered_count")
        .agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("_growth"))
        .select("species_code", "run_year", "entered_count", (F.col("entered_count") * F.col("_growth")).alias("expected_count"))
    )


def fished_strata(ctx: ExpansionContext) -> DataFrame:
    """In-scope category 1 strata with catch, the ones that a season's plan and its base come from."""
    return ctx.strata.filter(ctx.category_1 & (F.col("catch_count") > 0))


def latest_year(ctx: ExpansionContext) -> Column:
    """The greatest run year with catch, as a scalar subquery."""
    return fished_strata(ctx).agg(F.max("run_year").alias("run_year")).scalar()


def latest_season(ctx: ExpansionContext) -> DataFrame:
    """Catch per cell of the greatest run year, a stand-in for next season's plan."""
    season = fished_strata(ctx).filter(F.col("run_year") == latest_year(ctx))
    return season.groupBy(*CELL).agg(F.sum("catch_count").alias("planned_catch"))


def _same_cell(left: str, right: str) -> Column:
    """Whether two cells are the same; missing period types are alike."""
    same = F.col(f"{left}.time_period_type_id").eqNullSafe(F.col(f"{right}.time_period_type_id"))
    for column in CELL:
        if column != "time_period_type_id":
            same = same & (F.col(f"{left}.{column}") == F.col(f"{right}.{column}"))
    return same


def base_strata(ctx: ExpansionContext) -> DataFrame:
    """Strata of all years before the greatest one that have a stored factor."""
    return fished_strata(ctx).filter(
        (F.col("run_year") < latest_year(ctx)) & F.col("expansion_factor_qty").isNotNull()
    )


def cells_without_base(ctx: ExpansionContext, plan: DataFrame) -> DataFrame:
    """Planned cells in which no earlier year had catch; they add nothing to the impact."""
    known = base_strata(ctx).select(*CELL).distinct()
    return plan.alias("plan").join(known.alias("known"), _same_cell("plan", "known"), "left_anti")


def season_impact(ctx: ExpansionContext, plan: DataFrame) -> DataFrame:
    """Expected fish per fishery, species and tag code if the ``plan`` is caught.

    ``plan`` has a ``planned_catch`` per cell (fishery, species, period type and number);
    repeated cells add up. In each cell, a tag code's expanded recoveries of all earlier years
    over the cell's catch in those years give its rate.
    """
    base = base_strata(ctx)
    planned = plan.groupBy(*CELL).agg(F.sum("planned_catch").alias("planned_catch"))
    catch = base.groupBy(*CELL).agg(F.sum("catch_count").alias("base_catch"))
    strata = base.select(F.col("id").alias("expansion_id"), *CELL, "expansion_factor_qty")
    expanded = (
        decoded_tags(ctx)
        .join(strata, "expansion_id")
        .groupBy(*CELL, "tag_code")
        .agg(F.sum(F.col("decoded_count").cast("decimal(20,0)") * F.col("expansion_factor_qty")).alias("fish"))
    )
    share = planned.alias("p").join(catch.alias("c"), _same_cell("p", "c")).select(
        *[F.col(f"p.{column}") for column in CELL], (F.col("planned_catch").cast("double") / F.col("base_catch")).alias("share")
    )
    return (
        expanded.alias("e")
        .join(share.alias("s"), _same_cell("e", "s"))
        .groupBy(F.col("e.fishery_code"), F.col("e.species_code"), "tag_code")
        .agg(F.sum(F.col("fish").cast("double") * F.col("share")).alias("expected_count"))
    )
