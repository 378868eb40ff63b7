"""Sums over the stored result table, per stratum and per pool.

``recovery_result`` holds at most one count per stratum and result type. Pools
sum their members' rows whatever the member's scope, flag or category, so the
pool sums join the result rows to the pool id of every stratum carrying it.
Both are single conditional aggregates keyed by the owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import COUNTED_RESULT_CODES
from .context import ExpansionContext
from .counts import RESULT_COUNT_COLUMNS
from .scope import candidate_strata, unpooled_candidates

ZERO = 0


def typed_results(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Stored result rows with the code of their type (null for unknown types)."""
    return result.join(ctx.result_types, "result_type_id", "left")


def result_sum_exprs() -> list:
    """t1 ... t9 as sums of stored counts, nulls skipped, 0 when none."""
    return [
        F.coalesce(
            F.sum(F.when(F.col("type_code") == F.lit(code), F.col("recovery_count"))),
            F.lit(ZERO).cast("bigint"),
        ).alias(f"t{code}")
        for code in COUNTED_RESULT_CODES
    ]


def processed_pools(ctx: ExpansionContext) -> DataFrame:
    """Distinct non-null pool ids of in-scope category 1 and 2 strata."""
    return ctx.memo(
        "processed_pools",
        lambda: candidate_strata(ctx)
        .filter(F.col("pooled_expansion_id").isNotNull())
        .select("pooled_expansion_id")
        .distinct(),
    )


def pool_members(ctx: ExpansionContext, pools: DataFrame | None = None) -> DataFrame:
    """(pooled_expansion_id, expansion_id) for every stratum carrying a processed pool id.

    Members are found in the whole strata table, whatever their scope, flag or
    category.
    """
    pools = processed_pools(ctx) if pools is None else pools
    return (
        ctx.tables.expansion.select(F.col("id").alias("expansion_id"), "pooled_expansion_id")
        .filter(F.col("pooled_expansion_id").isNotNull())
        .join(pools, "pooled_expansion_id", "left_semi")
    )


def pooled_result_counts(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """t1 ... t9 summed over all strata carrying each processed pool id.

    Pools whose members have no stored result row are absent.
    """
    members = pool_members(ctx)
    rows = typed_results(result, ctx).join(members, "expansion_id")
    return rows.groupBy("pooled_expansion_id").agg(*result_sum_exprs())


def stratum_result_counts(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """t1 ... t9 for each in-scope unpooled category 1 or 2 stratum with result rows."""
    owners = unpooled_candidates(ctx).select(F.col("id").alias("expansion_id"))
    rows = typed_results(result, ctx).join(owners, "expansion_id", "left_semi")
    return rows.groupBy("expansion_id").agg(*result_sum_exprs())


def pool_members_without_results(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Members of processed pools that have no stored result row at all."""
    return (
        pool_members(ctx)
        .join(result.select("expansion_id"), "expansion_id", "left_anti")
        .select("pooled_expansion_id", "expansion_id")
        .distinct()
    )


def result_grid(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Every in-scope stratum times every result type, with the stored count or 0.

    Each stratum is expanded to the rows of ``result_type_lut``, which are read once
    as an array, so the grid is built without a cartesian product.
    """
    strata = ctx.strata.select(F.col("id").alias("expansion_id"), "expansion_category_id")
    cells = strata.select(
        "expansion_id",
        "expansion_category_id",
        F.explode(ctx.result_type_cells).alias("cell"),
    ).select("expansion_id", "expansion_category_id", "cell.*")
    stored = result.select("expansion_id", "result_type_id", "recovery_count")
    return cells.join(stored, ["expansion_id", "result_type_id"], "left").select(
        "expansion_id",
        "expansion_category_id",
        "result_type_id",
        F.coalesce(F.col("recovery_count"), F.lit(ZERO).cast("bigint")).alias("old_count"),
    )


def snout_totals(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Each in-scope stratum's stored result counts summed over all types, 0 when none."""
    sums = result.groupBy("expansion_id").agg(F.sum("recovery_count").alias("_sum"))
    strata = ctx.strata.select(F.col("id").alias("expansion_id"))
    return strata.join(sums, "expansion_id", "left").select(
        "expansion_id",
        F.coalesce(F.col("_sum"), F.lit(ZERO).cast("bigint")).alias("snout_count"),
    )


def purge_empty_results(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """All result rows of unpooled category 1 and 2 strata whose seven counts sum to 0."""
    sums = stored_result_counts_with_total(result, ctx)
    empty = sums.filter(F.col("counted") == 0).select("expansion_id")
    return result.join(empty, "expansion_id", "left_semi").select("expansion_id", "result_type_id")


def stored_result_counts_with_total(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """stratum_result_counts plus ``counted``, the sum of the seven counts."""
    sums = stratum_result_counts(result, ctx)
    counted = sum((F.col(c) for c in RESULT_COUNT_COLUMNS[1:]), F.col(RESULT_COUNT_COLUMNS[0]))
    return sums.withColumn("counted", counted)
