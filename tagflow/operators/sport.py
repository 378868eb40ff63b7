"""Expansion of sport fisheries, whose anglers also hand in tags on their own.

Sampled catch (category 1 strata) tells how many tags the whole catch should hold.
Tags handed in voluntarily are stored under category 2 strata of the same run year,
fishery and species. Their share of the tags in the unsampled catch is the scope's
*awareness*, which the expansion factor uses. Where it is above 0, the voluntary fish of
a stratum's time period also count towards its adjustments.

All inputs are per-stratum counts, so a stratum or scope that holds most of the fish is
small by the time it is summed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import COUNTED_RESULT_CODES
from ..functions.estimators import ADJUSTMENT_TYPE, add_adjustments, add_expansion_factor, one
from ..functions.rounding import half_even_quotient, units_to_decimal, whole
from . import adjustments as adj
from .context import ExpansionContext
from .factors import unpooled_members
from .pools import SCOPE

PERIOD = "time_period_number"


def scope_awareness(ctx: ExpansionContext, counts: DataFrame) -> DataFrame:
    """Awareness of every scope that has a voluntary stratum, from decoded fish per stratum.

    ``counts`` has ``expansion_id`` and ``t1``. With ``V`` voluntary tags, and ``T`` tags,
    catch ``C`` and sample ``S`` of the sampled strata, awareness is ``V / (T * (C - S) / S)``,
    rounded to three decimals (ties to even) and limited to 1.000. It is null where ``T``,
    ``S`` or ``C - S`` is not above 0. Strata without catch or sample are no sampled strata.
    """
    voluntary = F.col("expansion_category_id") == F.lit(ctx.codes.category_2)
    sampled = ctx.category_1 & F.col("catch_count").isNotNull() & F.col("tag_checked_count").isNotNull()
    strata = ctx.strata.filter(voluntary | sampled).withColumnRenamed("id", "expansion_id")
    total = lambda which, column: F.coalesce(F.sum(F.when(which, F.col(column).cast("decimal(20,0)"))), F.lit(0))
    sums = (
        strata.join(counts.select("expansion_id", "t1"), "expansion_id", "left")
        .groupBy(*SCOPE)
        .agg(
            F.count_if(voluntary).alias("_voluntary_strata"),
            total(voluntary, "t1").cast("bigint").alias("voluntary_count"),
            total(sampled, "t1").cast("bigint").alias("sampled_count"),
            whole(total(sampled, "catch_count")).alias("_catch"),
            whole(total(sampled, "tag_checked_count")).alias("_sample"),
        )
        .filter(F.col("_voluntary_strata") > 0)
        .select(
            "*",
            (whole(F.col("voluntary_count")) * F.col("_sample") * F.lit(1000)).cast("decimal(38,0)").alias("_num"),
            (whole(F.col("sampled_count")) * (F.col("_catch") - F.col("_sample"))).cast("decimal(38,0)").alias("_den"),
        )
    )
    exact = units_to_decimal(half_even_quotient(F.col("_num"), F.col("_den")), 3, 7)
    known = (F.col("sampled_count") > 0) & (F.col("_sample") > 0) & (F.col("_catch") > F.col("_sample"))
    awareness = F.when(~known, F.lit(None).cast(ADJUSTMENT_TYPE)).when(F.col("_num") >= F.col("_den") * F.lit(1000), one())
    return sums.select(*SCOPE, "voluntary_count", "sampled_count", awareness.otherwise(exact).alias("awareness_qty"))


def sport_factors(ctx: ExpansionContext, counts: DataFrame) -> DataFrame:
    """Awareness, adjustments and factor of unpooled category 1 strata in scopes with voluntary strata.

    ``counts`` are all result counts per stratum. Companions of a stratum are the scope's
    voluntary strata of the same time period; their fish count only where awareness is above 0.
    """
    results = [f"t{code}" for code in COUNTED_RESULT_CODES]
    counts = counts.select("expansion_id", *results)
    companions = (
        ctx.strata.filter(F.col("expansion_category_id") == F.lit(ctx.codes.category_2))
        .select(F.col("id").alias("expansion_id"), *SCOPE, PERIOD)
        .join(counts, "expansion_id")
        .groupBy(*SCOPE, PERIOD)
        .agg(*[F.sum(t).alias(f"_{t}") for t in results])
    )
    members = unpooled_members(ctx).select(
        F.col("id").alias("expansion_id"), *SCOPE, PERIOD, "catch_count", "tag_checked_count"
    )
    joined = (
        members.join(scope_awareness(ctx, counts), SCOPE)
        .join(counts, "expansion_id", "left")
        .join(companions, [*SCOPE, PERIOD], "left")
    )
    zero = F.lit(0).cast("bigint")
    helped = F.col("awareness_qty") > 0
    fish = [(F.coalesce(F.col(t), zero) + F.coalesce(F.when(helped, F.col(f"_{t}")), zero)).alias(t) for t in results]
    inputs = joined.select("expansion_id", "catch_count", "tag_checked_count", "awareness_qty", *fish)
    return add_expansion_factor(add_adjustments(inputs)).select(
        "expansion_id", "awareness_qty", "adj8", "adj3", "adj4", "expansion_factor_qty"
    )


def sport_adjustment_changes(ctx: ExpansionContext, computed: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that leave the computed strata only adjustments above 1.000.

    Stored rows of types that carry no adjustment here stay.
    """
    owned = computed.select(F.lit(adj.STRATUM).alias("owner_kind"), F.col("expansion_id").alias("owner_id"), "adj8", "adj3", "adj4")
    targets = adj.long_adjustments(owned, ctx).filter(F.col("new_qty") > F.lit(1))
    stored = (
        ctx.tables.expansion_adjustment.select(
            F.lit(adj.STRATUM).alias("owner_kind"), F.col("expansion_id").alias("owner_id"), "result_type_id", F.col("id").alias("stored_id"), "adjustment_qty"
        )
        .join(owned.select("owner_id"), "owner_id", "left_semi")
        .join(adj.adjustment_types(ctx).select("result_type_id"), "result_type_id", "left_semi")
    )
    action = (
        F.when(F.col("stored_id").isNull(), F.lit("insert"))
        .when(F.col("new_qty").isNull(), F.lit("delete"))
        .when(~F.col("adjustment_qty").eqNullSafe(F.col("new_qty")), F.lit("update"))
    )
    pairs = stored.join(targets, ["owner_kind", "owner_id", "result_type_id"], "full_outer")
    return pairs.withColumn("action", action).filter(F.col("action").isNotNull())
