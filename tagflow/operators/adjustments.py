"""Lost-tag, unreadable and no-snout adjustments of pools and unpooled strata.

An adjustment *owner* is either a processed pool (the pool id of an in-scope
category 1 or 2 stratum, its counts summed over every stratum carrying the id)
or an unpooled in-scope category 1 or 2 stratum with its own counts. Both kinds
go through one path: owner counts, three adjustments, a keyed comparison with
the stored rows, and one change set applied to both stored tables. Stored rows
only hold values above 1.000; a value of 1.000 is represented by no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import ADJUSTMENT_RESULT_CODES
from ..functions.estimators import add_adjustments, result_columns
from .context import ExpansionContext
from .ids import natural_id
from .scope import unpooled_candidates
from .stored import pooled_result_counts, processed_pools, stratum_result_counts

POOL = "pool"
STRATUM = "stratum"
ADJ_COLUMNS = {"8": "adj8", "3": "adj3", "4": "adj4"}


def owner_counts(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """(owner_kind, owner_id, t1 ... t9) for every owner with stored result rows."""
    pools = pooled_result_counts(result, ctx).select(
        F.lit(POOL).alias("owner_kind"),
        F.col("pooled_expansion_id").alias("owner_id"),
        *[c for c in result_columns().values()],
    )
    strata = stratum_result_counts(result, ctx).select(
        F.lit(STRATUM).alias("owner_kind"),
        F.col("expansion_id").alias("owner_id"),
        *[c for c in result_columns().values()],
    )
    return pools.unionByName(strata)


def owner_adjustments(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Owner counts with adj8, adj3, adj4 and ``lost_total`` = t3 + t4 + t8."""
    t = result_columns()
    counted = owner_counts(result, ctx).withColumn("lost_total", t["3"] + t["4"] + t["8"])
    return add_adjustments(counted)


def single_adjustment(result: DataFrame, ctx: ExpansionContext, code: str) -> DataFrame:
    """One adjustment column per owner: ``adj8``, ``adj3`` or ``adj4``."""
    name = ADJ_COLUMNS[code]
    return owner_adjustments(result, ctx).select("owner_kind", "owner_id", name)


def owners(ctx: ExpansionContext) -> DataFrame:
    """(owner_kind, owner_id) of every processed pool and unpooled stratum."""
    return ctx.memo("adjustment_owners", lambda: _owners(ctx))


def _owners(ctx: ExpansionContext) -> DataFrame:
    pools = processed_pools(ctx).select(
        F.lit(POOL).alias("owner_kind"), F.col("pooled_expansion_id").alias("owner_id")
    )
    strata = unpooled_candidates(ctx).select(
        F.lit(STRATUM).alias("owner_kind"), F.col("id").alias("owner_id")
    )
    return pools.unionByName(strata)


def stored_adjustments(ctx: ExpansionContext) -> DataFrame:
    """Both stored adjustment tables as (owner_kind, owner_id, id, result_type_id, adjustment_qty)."""
    return ctx.memo("stored_adjustments", lambda: _stored_adjustments(ctx))


def _stored_adjustments(ctx: ExpansionContext) -> DataFrame:
    pooled = ctx.tables.pooled_adjustment.select(
        F.lit(POOL).alias("owner_kind"),
        F.col("pooled_expansion_id").alias("owner_id"),
        "id",
        "result_type_id",
        "adjustment_qty",
    )
    own = ctx.tables.expansion_adjustment.select(
        F.lit(STRATUM).alias("owner_kind"),
        F.col("expansion_id").alias("owner_id"),
        "id",
        "result_type_id",
        "adjustment_qty",
    )
    return pooled.unionByName(own)


def current_adjustments(ctx: ExpansionContext) -> DataFrame:
    """Stored adjustment rows of the processed pools and unpooled strata."""
    return stored_adjustments(ctx).join(owners(ctx), ["owner_kind", "owner_id"], "left_semi")


def check_adjustment_floor(ctx: ExpansionContext) -> DataFrame:
    """Stored adjustments of processed owners below 1.000 (1.000 itself is fine)."""
    return current_adjustments(ctx).filter(F.col("adjustment_qty") < F.lit(1))


def adjustment_types(ctx: ExpansionContext) -> DataFrame:
    """(type_code, result_type_id) of the three adjustment types."""
    return ctx.result_types.filter(F.col("type_code").isin(list(ADJUSTMENT_RESULT_CODES)))


def long_adjustments(adjusted: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Three rows per owner with results: (owner_kind, owner_id, result_type_id, new_qty)."""
    cells = adjusted.select(
        "owner_kind",
        "owner_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(code).alias("type_code"), F.col(col).alias("new_qty"))
                    for code, col in ADJ_COLUMNS.items()
                ]
            )
        ).alias("cell"),
    ).select("owner_kind", "owner_id", "cell.type_code", "cell.new_qty")
    return cells.join(adjustment_types(ctx), "type_code").select(
        "owner_kind", "owner_id", "result_type_id", "new_qty"
    )


def compare_adjustments(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Recomputed against stored adjustments of types 3, 4 and 8, per owner and type."""
    new = long_adjustments(owner_adjustments(result, ctx), ctx)
    stored = current_adjustments(ctx).join(
        adjustment_types(ctx).select("result_type_id"), "result_type_id", "left_semi"
    ).select(
        "owner_kind",
        "owner_id",
        "result_type_id",
        F.col("adjustment_qty").alias("stored_qty"),
    )
    return new.join(stored, ["owner_kind", "owner_id", "result_type_id"], "full_outer").select(
        "owner_kind", "owner_id", "result_type_id", "new_qty", "stored_qty"
    )


def purged_owners(result: DataFrame, ctx: ExpansionContext, adjusted: DataFrame | None = None) -> DataFrame:
    """Processed owners with no result rows, or none lost, unreadable or without snout."""
    adjusted = owner_adjustments(result, ctx) if adjusted is None else adjusted
    with_losses = adjusted.filter(F.col("lost_total") > 0).select("owner_kind", "owner_id")
    return owners(ctx).join(with_losses, ["owner_kind", "owner_id"], "left_anti")


def purge_adjustments(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Stored adjustment rows, any type, of owners that are purged."""
    return (
        stored_adjustments(ctx)
        .join(purged_owners(result, ctx), ["owner_kind", "owner_id"], "left_semi")
        .select("owner_kind", "owner_id", "id", "result_type_id")
    )


def adjustment_change_set(result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Inserts, updates and deletes that bring both adjustment tables in line.

    Targets are the recomputed values above 1.000 of owners with results. A
    stored row of type 3, 4 or 8 is updated when its target differs and
    deleted when it has none; a stored row of another type is deleted only when
    its owner is purged; a target without a stored row is inserted.
    """
    adjusted = owner_adjustments(result, ctx)
    targets = long_adjustments(adjusted, ctx).filter(F.col("new_qty") > F.lit(1))
    stored = current_adjustments(ctx)
    types = adjustment_types(ctx).select("result_type_id", F.lit(True).alias("_adj_type"))
    purged = purged_owners(result, ctx, adjusted).withColumn("_purged", F.lit(True))
    key = ["owner_kind", "owner_id", "result_type_id"]
    pairs = (
        stored.join(targets, key, "full_outer")
        .join(types, "result_type_id", "left")
        .join(purged, ["owner_kind", "owner_id"], "left")
    )
    is_stored = F.col("id").isNotNull()
    adj_type = F.coalesce(F.col("_adj_type"), F.lit(False))
    purged_owner = F.coalesce(F.col("_purged"), F.lit(False))
    action = (
        F.when(~is_stored, F.lit("insert"))
        .when(adj_type & F.col("new_qty").isNull(), F.lit("delete"))
        .when(adj_type & ~F.col("adjustment_qty").eqNullSafe(F.col("new_qty")), F.lit("update"))
        .when(~adj_type & purged_owner, F.lit("delete"))
    )
    return (
        pairs.withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .select(
            "action",
            "owner_kind",
            "owner_id",
            "result_type_id",
            F.col("id").alias("stored_id"),
            F.col("adjustment_qty").alias("old_qty"),
            "new_qty",
        )
    )


def apply_adjustment_changes(stored: DataFrame, changes: DataFrame, kind: str, owner_col: str, table: str) -> DataFrame:
    """The next state of one adjustment table given the change set.

    Surviving rows keep their ids; inserted rows get an id derived from the
    owner and type, so repeated runs produce the same ids.
    """
    mine = changes.filter(F.col("owner_kind") == F.lit(kind))
    touched = mine.filter(F.col("action").isin("update", "delete")).select(
        F.col("stored_id").alias("id"), "action", "new_qty"
    )
    kept = stored.join(touched, "id", "left").filter(
        F.col("action").isNull() | (F.col("action") == F.lit("update"))
    ).select(
        "id",
        owner_col,
        "result_type_id",
        F.when(F.col("action") == F.lit("update"), F.col("new_qty"))
        .otherwise(F.col("adjustment_qty"))
        .alias("adjustment_qty"),
    )
    inserted = mine.filter(F.col("action") == F.lit("insert")).select(
        natural_id(table, F.col("owner_id"), F.col("result_type_id")).alias("id"),
        F.col("owner_id").alias(owner_col),
        "result_type_id",
        F.col("new_qty").alias("adjustment_qty"),
    )
    return kept.unionByName(inserted)


def public_change_set(changes: DataFrame) -> DataFrame:
    return changes.select("action", "owner_kind", "owner_id", "result_type_id", "old_qty", "new_qty")
