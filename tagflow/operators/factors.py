"""Expansion factors of category 1 strata, and the factor-input findings.

Factors follow the pool *flag*: a stratum flagged true takes its pool's catch,
sample and adjustments (a missing pool row gives no factor), one flagged false
takes its own, and a null flag takes neither. Awareness is always the
stratum's own. Strata without a computed factor keep the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.estimators import add_adjustments, add_expansion_factor
from .context import ExpansionContext
from .counts import RESULT_FACT, distinct_fish, fish_counts_by_stratum, fish_of_strata
from .pools import SCOPE, flag_false, flag_true
from .scope import factor_strata

INPUT_COLUMNS = [
    "expansion_id",
    "pooled_expansion_id",
    "catch_count",
    "tag_checked_count",
    "awareness_qty",
    "adj8",
    "adj3",
    "adj4",
]


def adjustments_wide(adjustments: DataFrame, owner_col: str, ctx: ExpansionContext) -> DataFrame:
    """Stored adjustments per owner as columns adj8, adj3, adj4 (null when absent)."""
    typed = adjustments.join(ctx.result_types, "result_type_id")
    return typed.groupBy(owner_col).agg(
        *[
            F.max(F.when(F.col("type_code") == F.lit(code), F.col("adjustment_qty"))).alias(
                f"adj{code}"
            )
            for code in ("8", "3", "4")
        ]
    )


def pooled_members(ctx: ExpansionContext) -> DataFrame:
    """In-scope category 1 strata flagged true that name a pool."""
    return factor_strata(ctx).filter(F.coalesce(flag_true(), F.lit(False)) & F.col("pooled_expansion_id").isNotNull())


def pooled_members_with_pool(ctx: ExpansionContext, pooled_expansion: DataFrame) -> DataFrame:
    """In-scope category 1 strata flagged true whose pool has a stored row, with that row."""
    pools = pooled_expansion.select(
        F.col("id").alias("pooled_expansion_id"),
        "pooled_catch_count",
        "pooled_tag_checked_count",
    )
    members = factor_strata(ctx).filter(F.coalesce(flag_true(), F.lit(False)))
    return members.join(pools, "pooled_expansion_id")


def pooled_factor_inputs(
    ctx: ExpansionContext, pooled_expansion: DataFrame, pooled_adjustment: DataFrame
) -> DataFrame:
    """Pool catch, sample and pool adjustments for flagged pooled category 1 strata."""
    adj = adjustments_wide(pooled_adjustment, "pooled_expansion_id", ctx)
    return (
        pooled_members_with_pool(ctx, pooled_expansion)
        .join(adj, "pooled_expansion_id", "left")
        .select(
            F.col("id").alias("expansion_id"),
            "pooled_expansion_id",
            F.col("pooled_catch_count").alias("catch_count"),
            F.col("pooled_tag_checked_count").alias("tag_checked_count"),
            "awareness_qty",
            "adj8",
            "adj3",
            "adj4",
        )
    )


def unpooled_members(ctx: ExpansionContext) -> DataFrame:
    """In-scope category 1 strata flagged false with catch and sample above 0."""
    return factor_strata(ctx).filter(
        F.coalesce(flag_false(), F.lit(False))
        & (F.col("catch_count") > 0)
        & (F.col("tag_checked_count") > 0)
    )


def unpooled_factor_inputs(ctx: ExpansionContext, expansion_adjustment: DataFrame) -> DataFrame:
    """Own catch, sample and stored adjustments for unflagged category 1 strata."""
    adj = adjustments_wide(expansion_adjustment, "expansion_id", ctx)
    return (
        unpooled_members(ctx)
        .withColumnRenamed("id", "expansion_id")
        .join(adj, "expansion_id", "left")
        .select(*INPUT_COLUMNS)
    )


def factor_inputs(
    ctx: ExpansionContext,
    pooled_expansion: DataFrame,
    pooled_adjustment: DataFrame,
    expansion_adjustment: DataFrame,
) -> DataFrame:
    """Both input branches together; a stratum is in at most one of them."""
    return pooled_factor_inputs(ctx, pooled_expansion, pooled_adjustment).unionByName(
        unpooled_factor_inputs(ctx, expansion_adjustment)
    )


def with_factor(inputs: DataFrame) -> DataFrame:
    """Inputs with ``expansion_factor_qty`` added from catch, sample, awareness and adjustments."""
    return add_expansion_factor(inputs)


def computed_factors(
    ctx: ExpansionContext,
    pooled_expansion: DataFrame,
    pooled_adjustment: DataFrame,
    expansion_adjustment: DataFrame,
) -> DataFrame:
    """(expansion_id, expansion_factor_qty) for every in-scope stratum that gets a factor."""
    inputs = factor_inputs(ctx, pooled_expansion, pooled_adjustment, expansion_adjustment)
    return (
        with_factor(inputs)
        .filter(F.col("expansion_factor_qty").isNotNull())
        .select("expansion_id", "expansion_factor_qty")
    )


def stored_factor_inputs(ctx: ExpansionContext):
    t = ctx.tables
    return t.pooled_expansion, t.pooled_adjustment, t.expansion_adjustment


def update_factors(factors: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Strata whose computed factor differs null-safely from the stored one."""
    stored = ctx.strata.select(
        F.col("id").alias("expansion_id"), F.col("expansion_factor_qty").alias("old_factor")
    )
    return (
        factors.join(stored, "expansion_id")
        .filter(~F.col("old_factor").eqNullSafe(F.col("expansion_factor_qty")))
        .select("expansion_id", "old_factor", F.col("expansion_factor_qty").alias("new_factor"))
    )


def apply_factors(expansion: DataFrame, factors: DataFrame) -> DataFrame:
    """The strata table with computed columns (the factor, and any others given) written in.

    Strata without a row in ``factors``, and all other columns, are unchanged.
    """
    columns = [c for c in factors.columns if c != "expansion_id"]
    new = factors.select(F.col("expansion_id").alias("id"), *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    cols = [
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in expansion.columns
    ]
    return expansion.join(new, "id", "left").select(*cols)


def _finding(df: DataFrame, check: str) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"),
        *SCOPE,
        F.col("id").alias("expansion_id"),
        "pooled_expansion_id",
    )


def check_pool_catch_sample(ctx: ExpansionContext, pooled_expansion: DataFrame) -> DataFrame:
    """Pooled category 1 strata whose pool catch or sample is null or not above 0."""
    bad = ~(
        F.coalesce(F.col("pooled_catch_count") > 0, F.lit(False))
        & F.coalesce(F.col("pooled_tag_checked_count") > 0, F.lit(False))
    )
    return _finding(pooled_members_with_pool(ctx, pooled_expansion).filter(bad), "pool_catch_sample")


def check_pooled_awareness(ctx: ExpansionContext, pooled_expansion: DataFrame) -> DataFrame:
    """Pooled category 1 strata that carry their own awareness; it is still used."""
    members = pooled_members_with_pool(ctx, pooled_expansion)
    return _finding(members.filter(F.col("awareness_qty").isNotNull()), "pooled_awareness")


def check_unpooled_has_pool_id(ctx: ExpansionContext) -> DataFrame:
    """Unflagged category 1 strata with catch and sample that still carry a pool id."""
    members = unpooled_members(ctx).filter(F.col("pooled_expansion_id").isNotNull())
    return _finding(members, "unpooled_has_pool_id")


def adjustments_from_counts(counts: DataFrame) -> DataFrame:
    """Add adj8, adj3, adj4 computed from t1 ... t9 columns."""
    return add_adjustments(counts)


def unpooled_factor_slice(ctx: ExpansionContext) -> DataFrame:
    """Factors of unpooled category 1 strata straight from their recovered fish."""
    members = unpooled_members(ctx).select(
        F.col("id").alias("expansion_id"), "catch_count", "tag_checked_count", "awareness_qty"
    )
    fish = distinct_fish(ctx.tables.recovery_fish, ctx, facts=(RESULT_FACT,))
    counts = fish_counts_by_stratum(fish)
    zero = F.lit(0).cast("bigint")
    joined = members.join(counts, "expansion_id", "left").select(
        "expansion_id",
        "catch_count",
        "tag_checked_count",
        "awareness_qty",
        *[F.coalesce(F.col(f"t{c}"), zero).alias(f"t{c}") for c in ("1", "2", "3", "4", "7", "8", "9")],
    )
    return with_factor(adjustments_from_counts(joined)).select(
        "expansion_id", "adj8", "adj3", "adj4", "expansion_factor_qty"
    )


def pooled_factor_slice(ctx: ExpansionContext) -> DataFrame:
    """Pooled category 1 factors straight from recovered fish and member catch.

    Pool counts are summed from per-stratum fish counts of every stratum
    carrying the pool id (a fish belongs to one stratum, so distinct fish add
    up); pool catch and sample are summed over in-scope members flagged true.
    """
    members = ctx.strata.filter(F.coalesce(flag_true(), F.lit(False)) & F.col("pooled_expansion_id").isNotNull())
    pool_cs = members.groupBy("pooled_expansion_id").agg(
        F.sum("catch_count").alias("pool_catch"), F.sum("tag_checked_count").alias("pool_sample")
    )
    targets = (
        factor_strata(ctx)
        .filter(F.coalesce(flag_true(), F.lit(False)) & F.col("pooled_expansion_id").isNotNull())
        .select(F.col("id").alias("expansion_id"), "pooled_expansion_id", "awareness_qty")
        .join(pool_cs, "pooled_expansion_id")
        .filter((F.col("pool_catch") > 0) & (F.col("pool_sample") > 0))
    )
    carriers = (
        ctx.tables.expansion.select(F.col("id").alias("expansion_id"), "pooled_expansion_id")
        .filter(F.col("pooled_expansion_id").isNotNull())
        .join(targets.select("pooled_expansion_id").distinct(), "pooled_expansion_id", "left_semi")
    )
    fish = ctx.tables.recovery_fish
    if ctx.scopes is not None:
        fish = fish_of_strata(fish, carriers)
    per_stratum = fish_counts_by_stratum(distinct_fish(fish, ctx, restrict_to_scope=False, facts=(RESULT_FACT,)))
    codes = ("1", "2", "3", "4", "7", "8", "9")
    pool_counts = (
        carriers.join(per_stratum, "expansion_id")
        .groupBy("pooled_expansion_id")
        .agg(*[F.sum(f"t{c}").alias(f"t{c}") for c in codes])
    )
    zero = F.lit(0).cast("bigint")
    joined = targets.join(pool_counts, "pooled_expansion_id", "left").select(
        "expansion_id",
        "pooled_expansion_id",
        F.col("pool_catch").alias("catch_count"),
        F.col("pool_sample").alias("tag_checked_count"),
        "awareness_qty",
        *[F.coalesce(F.col(f"t{c}"), zero).alias(f"t{c}") for c in codes],
    )
    return with_factor(adjustments_from_counts(joined)).select(
        "expansion_id", "pooled_expansion_id", "adj8", "adj3", "adj4", "expansion_factor_qty"
    )


def scope_factor_summary(ctx: ExpansionContext, computed: DataFrame) -> DataFrame:
    """Per scope: category 1 strata, how many get a factor, keep the stored one, hit the cap or change.

    A strata-sized left join and one grouped aggregate with a map-side partial
    step; a scope holding most strata is collapsed per task before the shuffle.
    """
    cap = F.lit("9999.00").cast("decimal(6,2)")
    joined = factor_strata(ctx).select(
        F.col("id").alias("expansion_id"), *SCOPE, F.col("expansion_factor_qty").alias("stored")
    ).join(computed, "expansion_id", "left")
    new = F.col("expansion_factor_qty")
    return joined.groupBy(*SCOPE).agg(
        F.count("*").alias("category_1_strata"),
        F.count(new).alias("with_factor"),
        F.count_if(new.isNull()).alias("kept_stored"),
        F.count_if(new == cap).alias("capped"),
        F.count_if(new.isNotNull() & ~new.eqNullSafe(F.col("stored"))).alias("changed"),
    )
