"""Stratum selection: which strata a step works on.

Each stage of an expansion covers different strata. Recounts and the audit
cover every category in scope; adjustments cover categories 1 and 2; factors
cover category 1 only. Pooling is recorded twice, as a pool id and as a flag,
and the stages disagree on which one they follow, so both are kept visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .context import ExpansionContext


def scope_strata(ctx: ExpansionContext) -> DataFrame:
    """Strata of the requested run years, fisheries and species, every category."""
    return ctx.strata.select(
        F.col("id").alias("expansion_id"),
        "run_year",
        "fishery_code",
        "species_code",
        "expansion_category_id",
    )


def candidate_strata(ctx: ExpansionContext) -> DataFrame:
    """In-scope strata of category 1 or 2, all columns."""
    return ctx.memo("candidate_strata", lambda: ctx.strata.filter(ctx.adjusted))


def expansion_candidates(ctx: ExpansionContext) -> DataFrame:
    """In-scope strata of categories 1 and 2, the ones that get adjustments."""
    return candidate_strata(ctx).select(
        "id",
        "pooled_expansion_id",
        "run_year",
        "expansion_category_id",
        "catch_count",
        "tag_checked_count",
        "awareness_qty",
        "pooled_data_indicator",
    )


def pooled_strata(ctx: ExpansionContext) -> DataFrame:
    """In-scope strata marked as pooled by flag or by pool id, any category."""
    return ctx.strata.filter(
        (F.col("pooled_data_indicator") == F.lit(True)) | F.col("pooled_expansion_id").isNotNull()
    ).select(
        F.col("id").alias("expansion_id"), "pooled_expansion_id", "pooled_data_indicator"
    )


def split_pooled(ctx: ExpansionContext) -> DataFrame:
    """Route category 1 and 2 strata to the pooled or unpooled adjustment path by pool id."""
    return candidate_strata(ctx).select(
        F.col("id").alias("expansion_id"),
        F.when(F.col("pooled_expansion_id").isNotNull(), F.lit("pooled"))
        .otherwise(F.lit("unpooled"))
        .alias("adjustment_path"),
    )


def unpooled_candidates(ctx: ExpansionContext) -> DataFrame:
    """Category 1 and 2 strata without a pool id: owners of their own adjustments."""
    return ctx.memo(
        "unpooled_candidates",
        lambda: candidate_strata(ctx).filter(F.col("pooled_expansion_id").isNull()),
    )


def adjustment_eligible(ctx: ExpansionContext) -> DataFrame:
    """Unpooled category 1 and 2 strata that pass the adjustment eligibility predicate.

    The predicate keeps a row whose category is not 3, 4 or 5, or that is not
    category 2 and has a catch or sample above 0. Applied to categories 1 and 2
    it keeps every row, nulls included; it is evaluated as written so that a
    wider candidate set would be filtered the same way.
    """
    codes = ctx.codes
    cat = F.col("expansion_category_id")
    not_small = ~cat.isin(list(codes.small_categories))
    has_data = (cat != F.lit(codes.category_2)) & (
        (F.col("catch_count") > 0) | (F.col("tag_checked_count") > 0)
    )
    keep = F.coalesce(not_small, F.lit(False)) | F.coalesce(has_data, F.lit(False))
    return unpooled_candidates(ctx).filter(keep).select(
        F.col("id").alias("expansion_id"), "expansion_category_id"
    )


def factor_strata(ctx: ExpansionContext) -> DataFrame:
    """In-scope category 1 strata, all columns: the only ones that receive a factor."""
    return ctx.memo("factor_strata", lambda: candidate_strata(ctx).filter(ctx.category_1))


def factor_candidates(ctx: ExpansionContext) -> DataFrame:
    """In-scope category 1 strata with their pool id, flag, catch, sample and awareness."""
    return factor_strata(ctx).select(
        F.col("id").alias("expansion_id"),
        "pooled_expansion_id",
        "pooled_data_indicator",
        "catch_count",
        "tag_checked_count",
        "awareness_qty",
    )
