"""Pool totals, pool-level findings and the per-scope refresh gate.

A pool's catch and sample are the sums over its flagged members. Totals are
refreshed per scope: one inconsistent flag or one missing pool row in a scope
blocks every pool of that scope, while other scopes in the same job refresh. A
pool whose strata span several scopes is reported and left as stored, since
no single scope owns it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .context import ExpansionContext

SCOPE = ["run_year", "fishery_code", "species_code"]



def flag_true():
    return F.col("pooled_data_indicator") == F.lit(True)


def flag_false():
    return F.col("pooled_data_indicator") == F.lit(False)


def has_pool():
    return F.col("pooled_expansion_id").isNotNull()


def flagged_members(ctx: ExpansionContext) -> DataFrame:
    """In-scope strata of any category flagged true with a pool id."""
    return ctx.strata.filter(F.coalesce(flag_true(), F.lit(False)) & has_pool())


def pool_totals(ctx: ExpansionContext) -> DataFrame:
    """Per pool: period span and catch and sample sums over its flagged in-scope members."""
    return flagged_members(ctx).groupBy("pooled_expansion_id").agg(
        F.min("time_period_number").alias("period_begin_number"),
        F.max("time_period_number").alias("period_end_number"),
        F.sum("catch_count").alias("pooled_catch_count"),
        F.sum("tag_checked_count").alias("pooled_tag_checked_count"),
    )


def flag_errors(ctx: ExpansionContext) -> DataFrame:
    """In-scope strata whose pool flag contradicts their pool id (a null flag never does)."""
    bad = (flag_true() & ~has_pool()) | (flag_false() & has_pool())
    return ctx.strata.filter(F.coalesce(bad, F.lit(False)))


def check_pool_flag(ctx: ExpansionContext) -> DataFrame:
    return flag_errors(ctx).select(
        F.lit("pool_flag").alias("check"),
        *SCOPE,
        F.col("id").alias("expansion_id"),
        "pooled_expansion_id",
    )


def missing_pools(ctx: ExpansionContext) -> DataFrame:
    """(scope, pool id) carried by flagged members whose pool has no stored row."""
    pools = ctx.tables.pooled_expansion.select(F.col("id").alias("pooled_expansion_id"))
    return (
        flagged_members(ctx)
        .select(*SCOPE, "pooled_expansion_id")
        .join(pools, "pooled_expansion_id", "left_anti")
        .distinct()
    )


def spanning_pools(ctx: ExpansionContext) -> DataFrame:
    """Pool ids of in-scope strata whose carrying strata have several (year, fishery, species).

    One distinct triple means every column has min equal to max, so this is a
    plain min/max aggregate over the whole strata table, with no distinct
    aggregation.
    """
    in_scope = ctx.strata.filter(has_pool()).select("pooled_expansion_id").distinct()
    carriers = ctx.tables.expansion.filter(has_pool()).join(
        in_scope, "pooled_expansion_id", "left_semi"
    )
    spans = carriers.groupBy("pooled_expansion_id").agg(
        (
            (F.min("run_year") != F.max("run_year"))
            | (F.min("fishery_id") != F.max("fishery_id"))
            | (F.min("species_id") != F.max("species_id"))
        ).alias("spans")
    )
    return spans.filter("spans").select("pooled_expansion_id")


def check_missing_pool(ctx: ExpansionContext) -> DataFrame:
    """'missing_pool' and 'pool_spans_scopes' findings, one per scope and pool."""
    missing = missing_pools(ctx).select(
        F.lit("missing_pool").alias("check"),
        *SCOPE,
        F.lit(None).cast("string").alias("expansion_id"),
        "pooled_expansion_id",
    )
    spans = (
        ctx.strata.filter(has_pool())
        .select(*SCOPE, "pooled_expansion_id")
        .join(spanning_pools(ctx), "pooled_expansion_id", "left_semi")
        .distinct()
        .select(
            F.lit("pool_spans_scopes").alias("check"),
            *SCOPE,
            F.lit(None).cast("string").alias("expansion_id"),
            "pooled_expansion_id",
        )
    )
    return missing.unionByName(spans)


def blocked_pool_scopes(ctx: ExpansionContext) -> DataFrame:
    """Per scope with strata: flag errors, missing pools, and whether the refresh is blocked."""
    scopes = ctx.strata.groupBy(*SCOPE).agg(
        F.count_if(
            F.coalesce((flag_true() & ~has_pool()) | (flag_false() & has_pool()), F.lit(False))
        ).alias("flag_errors")
    )
    missing = missing_pools(ctx).groupBy(*SCOPE).agg(F.count("*").alias("missing_pools"))
    out = scopes.join(missing, SCOPE, "left").select(
        *SCOPE,
        "flag_errors",
        F.coalesce(F.col("missing_pools"), F.lit(0).cast("bigint")).alias("missing_pools"),
    )
    return out.withColumn("blocked", (F.col("flag_errors") > 0) | (F.col("missing_pools") > 0))


def refreshable_totals(ctx: ExpansionContext) -> DataFrame:
    """Totals of pools in unblocked scopes that do not span scopes."""
    members = flagged_members(ctx)
    totals = members.groupBy("pooled_expansion_id").agg(
        F.min("time_period_number").alias("period_begin_number"),
        F.max("time_period_number").alias("period_end_number"),
        F.sum("catch_count").alias("pooled_catch_count"),
        F.sum("tag_checked_count").alias("pooled_tag_checked_count"),
        *[F.min(c).alias(c) for c in SCOPE],
    )
    blocked = blocked_pool_scopes(ctx).filter("blocked").select(*SCOPE)
    return (
        totals.join(spanning_pools(ctx), "pooled_expansion_id", "left_anti")
        .join(blocked, SCOPE, "left_anti")
        .drop(*SCOPE)
    )


def _new_totals(ctx: ExpansionContext) -> DataFrame:
    return refreshable_totals(ctx).select(
        F.col("pooled_expansion_id").alias("id"),
        F.lit(True).alias("_refresh"),
        F.col("period_begin_number").alias("_begin"),
        F.col("period_end_number").alias("_end"),
        F.col("pooled_catch_count").alias("_catch"),
        F.col("pooled_tag_checked_count").alias("_sample"),
    )


def pool_changes(ctx: ExpansionContext) -> DataFrame:
    """(action, id) of the stored pools whose periods or totals the refresh changes."""
    pairs = {"period_begin_number": "_begin", "period_end_number": "_end", "pooled_catch_count": "_catch", "pooled_tag_checked_count": "_sample"}
    same = reduce(lambda x, y: x & y, [F.col(old).eqNullSafe(F.col(new)) for old, new in pairs.items()])
    return ctx.tables.pooled_expansion.join(_new_totals(ctx), "id").filter(~same).select(F.lit("update").alias("action"), "id")


def refresh_pool_totals(ctx: ExpansionContext) -> DataFrame:
    """The next pooled_expansion: every stored row, refreshed where allowed.

    Both periods and both totals are written, nulls included; the coefficient
    of variation is kept as stored. No row is added or removed.
    """
    totals = _new_totals(ctx)
    pools = ctx.tables.pooled_expansion
    joined = pools.join(totals, "id", "left")
    hit = F.coalesce(F.col("_refresh"), F.lit(False))
    return joined.select(
        "id",
        F.when(hit, F.col("_begin")).otherwise(F.col("period_begin_number")).alias("period_begin_number"),
        F.when(hit, F.col("_end")).otherwise(F.col("period_end_number")).alias("period_end_number"),
        F.when(hit, F.col("_catch")).otherwise(F.col("pooled_catch_count")).alias("pooled_catch_count"),
        F.when(hit, F.col("_sample"))
        .otherwise(F.col("pooled_tag_checked_count"))
        .alias("pooled_tag_checked_count"),
        "pooled_catch_coefficient_of_variation_qty",
    )
