"""Records for submission to a coastwide database of recovered tags.

A submission has two record tables: a *recovery record* for each recovered fish, and a
*catch and sample record* for each stratum that recovery records refer to by
``catch_sample_id``.

Fish are the only large side. Repeated deliveries are removed by fish id, an even shuffle,
before strata are joined; adaptive execution splits the join's partition of a stratum that
holds many of the fish, since only a write follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import COUNTED_RESULT_CODES
from ..functions.times import timestamp_literal
from .context import ExpansionContext
from .counts import fish_of_scoped_years, fish_of_strata
from .pools import SCOPE

RECORD_COLUMNS = [
    "recovery_id", "catch_sample_id", *SCOPE, "tag_status", "tag_code", "recovery_datetime", "estimated_number",
]
DECODED = "1"


def catch_sample_records(ctx: ExpansionContext) -> DataFrame:
    """One record per in-scope stratum, with or without fish: where and when it was fished, its catch and sample."""
    return ctx.strata.select(
        F.col("id").alias("catch_sample_id"),
        *SCOPE,
        "expansion_category_id",
        "time_period_type_id",
        "time_period_number",
        "expansion_location_code",
        "sample_agency_id",
        "detect_method_id",
        "catch_count",
        F.col("tag_checked_count").alias("sample_count"),
        "mark_checked_count",
        "awareness_qty",
        "expansion_factor_qty",
    )


def submitted_fish(ctx: ExpansionContext, factors: dict[str, DataFrame]) -> DataFrame:
    """Distinct recovered fish with a lab outcome, as recovery records without their number.

    ``factors`` maps a column name to a table of (expansion_id, expansion_factor_qty). The
    column has that factor for decoded fish of category 1 strata, and null for all others.
    """
    strata = ctx.strata.select(F.col("id").alias("expansion_id"), *SCOPE, ctx.category_1.alias("_expanded"))
    fish = fish_of_scoped_years(ctx, ctx.tables.recovery_fish).filter(F.col("expansion_id").isNotNull())
    if ctx.scopes is not None:
        fish = fish_of_strata(fish, strata)
    types = ctx.result_types.filter(F.col("type_code").isin(list(COUNTED_RESULT_CODES)))
    fish = fish.select("id", "expansion_id", "result_type_id", "tag_code", "recovery_datetime", "lab_entry_datetime")
    for name, factor in factors.items():
        strata = strata.join(factor.select("expansion_id", F.col("expansion_factor_qty").alias(name)), "expansion_id", "left")
    records = fish.join(types, "result_type_id").distinct().join(strata, "expansion_id")
    expanded = F.col("_expanded") & (F.col("type_code") == F.lit(DECODED))
    return records.select(
        F.col("id").alias("recovery_id"),
        F.col("expansion_id").alias("catch_sample_id"),
        *SCOPE,
        F.col("type_code").alias("tag_status"),
        "tag_code",
        "recovery_datetime",
        "lab_entry_datetime",
        *[F.when(expanded, F.col(name)).alias(name) for name in factors],
    )


def stored_factors(ctx: ExpansionContext) -> DataFrame:
    """(expansion_id, expansion_factor_qty) of all in-scope strata, as stored."""
    return ctx.strata.select(F.col("id").alias("expansion_id"), "expansion_factor_qty")


def recovery_records(ctx: ExpansionContext) -> DataFrame:
    """A record for each in-scope recovered fish, with the stored factor as its estimated number."""
    return submitted_fish(ctx, {"estimated_number": stored_factors(ctx)}).select(*RECORD_COLUMNS)


def changed_records(ctx: ExpansionContext, computed: DataFrame, cutoff) -> DataFrame:
    """Recovery records added or changed since the submission made at ``cutoff``.

    That submission held the fish entered by then, with their stored factors. Now strata
    have their ``computed`` factor, or the stored one if they have none. ``action`` is
    'insert' or 'update'; ``old_estimated_number`` is null for inserts.
    """
    stored = stored_factors(ctx)
    renewed = stored.join(computed.withColumnRenamed("expansion_factor_qty", "_new"), "expansion_id", "left").select(
        "expansion_id", F.coalesce("_new", "expansion_factor_qty").alias("expansion_factor_qty")
    )
    fish = submitted_fish(ctx, {"_old": stored, "estimated_number": renewed})
    submitted = F.coalesce(F.col("lab_entry_datetime") <= timestamp_literal(cutoff), F.lit(False))
    action = F.when(~submitted, F.lit("insert")).when(~F.col("_old").eqNullSafe(F.col("estimated_number")), F.lit("update"))
    return (
        fish.withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .select(*RECORD_COLUMNS, "action", F.when(submitted, F.col("_old")).alias("old_estimated_number"))
    )
