"""Recounting recovered fish per stratum.

The fish table is by far the largest input, and one stratum can hold a tenth of
all fish. It is read once, with only the four columns the counts need. The
result-type and mark lookups are small code tables, so they join map-side and
turn two 36-character ids into a one-character type code and a short mark code
before anything is shuffled. Repeated deliveries are then removed by fish id,
a shuffle on a near-unique key that spreads evenly whatever the strata sizes.
All per-stratum counts come from one aggregate whose partial (map-side) step
collapses the hot stratum to one row per task before the final shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import COUNTED_RESULT_CODES
from ..functions.marks import clip_status, clip_status_id
from ..functions.times import timestamp_literal
from .context import ExpansionContext

RESULT_COUNT_COLUMNS = [f"t{c}" for c in COUNTED_RESULT_CODES]
CLIP_COUNT_COLUMNS = [
    "clipped_count",
    "not_clipped_count",
    "unknown_count",
    "undeterminable_count",
]

# What a recount can tell of a fish. A job names those it needs, and reads no others.
RESULT_FACT, MARK_FACT, CLIP_FACT = "type_code", "mark_code", "clip_status"
ALL_FACTS = (RESULT_FACT, CLIP_FACT)


def mark_codes(ctx: ExpansionContext) -> DataFrame:
    """mark_lut as (external_mark_id, mark_code, clip_status)."""
    return ctx.tables.mark_lut.select(
        F.col("id").alias("external_mark_id"),
        F.col("code").alias("mark_code"),
        clip_status(F.col("code")).alias("clip_status"),
    )


def classify_mark(ctx: ExpansionContext) -> DataFrame:
    """Each mark code with its adipose clip status (null when it has none)."""
    return ctx.tables.mark_lut.select(
        "id", "code", clip_status(F.col("code")).alias("clip_status")
    )


def fish_of_scoped_years(ctx: ExpansionContext, fish: DataFrame) -> DataFrame:
    """Fish of the scopes' years, if stored by run year: the scan skips the other years' folders."""
    if ctx.scope_years is None or "run_year" not in fish.columns:
        return fish
    return fish.filter(F.col("run_year").isin(ctx.scope_years))


def fish_of_strata(fish: DataFrame, strata: DataFrame) -> DataFrame:
    """Fish of the given strata (``expansion_id``), dealt out evenly by fish id.

    The join's own partitions would hold all fish of a hot stratum, and Spark splits
    those only where a shuffle follows.
    """
    return fish.join(strata.select("expansion_id"), "expansion_id", "left_semi").repartition("id")


def raw_fish(fish: DataFrame, ctx: ExpansionContext, restrict_to_scope: bool = True, facts: tuple = ALL_FACTS) -> DataFrame:
    """Fish rows reduced to id, stratum and the facts asked for (any of ``type_code``,
    ``mark_code`` and ``clip_status``); fish without any of them are left out.

    When the job has explicit scopes, fish of other strata are dropped first
    with a semi-join, so a narrow run does not shuffle the whole table.
    """
    lookups = {}
    if RESULT_FACT in facts:
        lookups["result_type_id"] = ctx.result_types
    if set(facts) - {RESULT_FACT}:
        lookups["external_mark_id"] = mark_codes(ctx)
    if restrict_to_scope:
        fish = fish_of_scoped_years(ctx, fish)
    fish = fish.select("id", "expansion_id", *lookups).filter(F.col("expansion_id").isNotNull())
    if restrict_to_scope and ctx.scopes is not None:
        fish = fish_of_strata(fish, ctx.strata.select(F.col("id").alias("expansion_id")))
    for key, lookup in lookups.items():
        fish = fish.join(lookup, key, "left")
    known = reduce(lambda x, y: x | y, [F.col(c).isNotNull() for c in facts])
    return fish.filter(known).select("id", "expansion_id", *facts)


def distinct_fish(fish: DataFrame, ctx: ExpansionContext, restrict_to_scope: bool = True, facts: tuple = ALL_FACTS) -> DataFrame:
    """One row per fish id: repeated deliveries are exact copies and count once.

    Copies agree in every column, so grouping on all the kept columns is the
    same as keeping one row per id; it runs as a hash aggregate with a
    map-side partial step (no sort), and the id in the key spreads the
    shuffle evenly.
    """
    return raw_fish(fish, ctx, restrict_to_scope, facts).distinct()


def count_exprs(facts: tuple = ALL_FACTS) -> list:
    """The per-stratum counts of the given facts, as one set of conditional aggregates."""
    exprs = []
    if RESULT_FACT in facts:
        exprs += [F.count_if(F.col("type_code") == F.lit(code)).alias(f"t{code}") for code in COUNTED_RESULT_CODES]
    if CLIP_FACT in facts:
        exprs += [
            F.count_if(F.col("clip_status") == F.lit(status)).alias(name)
            for status, name in enumerate(CLIP_COUNT_COLUMNS, start=1)
        ]
    return exprs


def fish_counts_by_stratum(facts: DataFrame) -> DataFrame:
    """Counts per expansion_id over distinct fish (only strata that have fish)."""
    return facts.groupBy("expansion_id").agg(*count_exprs(tuple(facts.columns)))


def stratum_fish_counts(ctx: ExpansionContext, facts: tuple = ALL_FACTS) -> DataFrame:
    """Every in-scope stratum with its seven result counts and four clip counts, or those of ``facts``.

    Strata without fish get zeros; fish of unknown strata are dropped by the join.
    ``total_count`` is the number of fish with a classified clip mark.
    """
    counts = fish_counts_by_stratum(distinct_fish(ctx.tables.recovery_fish, ctx, facts=facts))
    strata = ctx.strata.select(F.col("id").alias("expansion_id"), "expansion_category_id")
    joined = strata.join(counts, "expansion_id", "left")
    cols = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts.columns if c != "expansion_id"]
    out = joined.select("expansion_id", "expansion_category_id", *cols)
    if CLIP_FACT not in facts:
        return out
    total = sum((F.col(c) for c in CLIP_COUNT_COLUMNS[1:]), F.col(CLIP_COUNT_COLUMNS[0]))
    return out.withColumn("total_count", total)


def recovery_counts(counts: DataFrame) -> DataFrame:
    """Each in-scope stratum's distinct fish by lab result type (t1 ... t9)."""
    return counts.select("expansion_id", *RESULT_COUNT_COLUMNS)


def clip_status_counts(counts: DataFrame) -> DataFrame:
    """Each in-scope stratum's fish in the four adipose clip statuses, and their sum."""
    return counts.select("expansion_id", *CLIP_COUNT_COLUMNS, "total_count")


def zero_tag_strata(counts: DataFrame) -> DataFrame:
    """In-scope strata none of whose fish carries a classified clip mark."""
    return counts.filter(F.col("total_count") == 0).select("expansion_id")


def mark_code_counts(ctx: ExpansionContext) -> DataFrame:
    """Fish per mark code for each in-scope stratum, any result type.

    Fish with a null or unknown mark id are left out; a stratum without any
    matched fish gets one row with a null code and count 0.
    """
    facts = distinct_fish(ctx.tables.recovery_fish, ctx, facts=(MARK_FACT,))
    per_code = facts.groupBy("expansion_id", "mark_code").agg(F.count("*").alias("fish_count"))
    strata = ctx.strata.select(F.col("id").alias("expansion_id"))
    joined = strata.join(per_code, "expansion_id", "left")
    return joined.select(
        "expansion_id",
        "mark_code",
        F.coalesce(F.col("fish_count"), F.lit(0).cast("bigint")).alias("fish_count"),
    )


def unpivot_result_counts(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Seven long rows per stratum, one per counted result type, zeros kept."""
    long = counts.select(
        "expansion_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(code).alias("type_code"), F.col(f"t{code}").alias("recovery_count"))
                    for code in COUNTED_RESULT_CODES
                ]
            )
        ).alias("cell"),
    ).select("expansion_id", "cell.type_code", "cell.recovery_count")
    return long.join(ctx.result_types, "type_code").select(
        "expansion_id", "result_type_id", "recovery_count"
    )


def unpivot_clip_counts(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Four clip-status rows for each stratum with at least one classified fish."""
    long = counts.filter(F.col("total_count") > 0).select(
        "expansion_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(status).alias("clip_status"), F.col(name).alias("fish_count"))
                    for status, name in enumerate(CLIP_COUNT_COLUMNS, start=1)
                ]
            )
        ).alias("cell"),
    )
    return long.select(
        "expansion_id",
        clip_status_id(F.col("cell.clip_status"), ctx.codes).alias("adipose_clip_status_id"),
        F.col("cell.fish_count").alias("fish_count"),
    )


def decoded_tags(ctx: ExpansionContext) -> DataFrame:
    """Distinct decoded fish per stratum and tag code, as ``decoded_count``.

    With explicit scopes only the fish of their strata are counted. A stratum's
    fish collapse to a row per tag code in each task before they are shuffled by stratum.
    """
    fish = (
        fish_of_scoped_years(ctx, ctx.tables.recovery_fish).select("id", "expansion_id", "result_type_id", "tag_code")
        .filter(F.col("tag_code").isNotNull() & F.col("expansion_id").isNotNull())
        .join(ctx.result_types.filter(F.col("type_code") == F.lit("1")), "result_type_id", "left_semi")
    )
    if ctx.scopes is not None:
        fish = fish_of_strata(fish, ctx.strata.select(F.col("id").alias("expansion_id")))
    return (
        fish.select("id", "expansion_id", "tag_code")
        .distinct()
        .groupBy("expansion_id", "tag_code")
        .agg(F.count("*").alias("decoded_count"))
    )


def expanded_tag_estimates(ctx: ExpansionContext) -> DataFrame:
    """Decoded tags per tag code, scaled to the catch with the stored factor.

    ``estimated_count`` is ``decoded_count * expansion_factor_qty``, exact.
    """
    strata = ctx.strata.filter(ctx.category_1).select(
        F.col("id").alias("expansion_id"), "expansion_factor_qty"
    )
    return decoded_tags(ctx).join(strata, "expansion_id").select(
        "expansion_id",
        "tag_code",
        "decoded_count",
        (F.col("decoded_count").cast("decimal(20,0)") * F.col("expansion_factor_qty"))
        .cast("decimal(27,2)")
        .alias("estimated_count"),
    )


DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def incremental_recount(ctx: ExpansionContext, cutoff=None) -> DataFrame:
    """Result-type counts, over all their fish, of strata with fish entered after ``cutoff``.

    The cutoff filter reaches the fish scan (row groups with older lab entries
    are skipped); only the affected strata's fish are then deduplicated and
    counted, so a daily top-up costs in proportion to the strata it touches.
    """
    cutoff = timestamp_literal(cutoff or DEFAULT_CUTOFF)
    fish = ctx.tables.recovery_fish
    strata = ctx.tables.expansion.select(F.col("id").alias("expansion_id"))
    touched = (
        fish.filter(F.col("lab_entry_datetime") > cutoff)
        .select("expansion_id")
        .distinct()
        .join(strata, "expansion_id", "left_semi")
    )
    facts = distinct_fish(fish_of_strata(fish, touched), ctx, restrict_to_scope=False, facts=(RESULT_FACT,))
    counted = fish_counts_by_stratum(facts)
    return touched.join(counted, "expansion_id", "left").select(
        "expansion_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in RESULT_COUNT_COLUMNS],
    )


def estimated_recoveries_by_tag_code(ctx: ExpansionContext) -> DataFrame:
    """Decoded and expanded recoveries per scope and tag code, over category 1 strata.

    ``estimated_count`` sums decoded fish times the stored factor over strata
    that have a factor; decoded fish of strata without one are reported in
    ``unexpanded_count`` instead of being silently dropped. Per-stratum counts
    come first (map-side partial aggregation absorbs a hot stratum), then the
    small per-stratum rows are rolled up by scope.
    """
    per_stratum = expanded_tag_estimates(ctx)
    scope = ctx.strata.select(
        F.col("id").alias("expansion_id"), "run_year", "fishery_code", "species_code", "expansion_factor_qty"
    )
    joined = per_stratum.join(scope, "expansion_id")
    has_factor = F.col("expansion_factor_qty").isNotNull()
    return joined.groupBy("run_year", "fishery_code", "species_code", "tag_code").agg(
        F.sum("decoded_count").alias("decoded_count"),
        F.sum("estimated_count").cast("decimal(27,2)").alias("estimated_count"),
        F.coalesce(F.sum(F.when(~has_factor, F.col("decoded_count"))), F.lit(0).cast("bigint")).alias(
            "unexpanded_count"
        ),
    )


def pooled_tag_estimates(ctx: ExpansionContext, members: DataFrame, computed: DataFrame) -> DataFrame:
    """Decoded tags per pool and tag code, scaled with the factors of the pool's members.

    ``members`` are the pools' category 1 strata, ``computed`` their factors. The
    estimate is null if a member with such tags has no factor.
    """
    pools = members.select(F.col("id").alias("expansion_id"), "pooled_expansion_id").join(computed, "expansion_id", "left")
    factor = F.col("expansion_factor_qty")
    expanded = F.sum(F.col("decoded_count").cast("decimal(20,0)") * factor).cast("decimal(27,2)")
    return decoded_tags(ctx).join(pools, "expansion_id").groupBy("pooled_expansion_id", "tag_code").agg(
        F.sum("decoded_count").alias("decoded_count"),
        F.when(F.count_if(factor.isNull()) == 0, expanded).alias("estimated_count"),
    )
