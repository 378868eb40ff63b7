"""Ready-to-run jobs: each takes a SparkSession and the folder of stored tables.

Every job covers all run years, fisheries and species by default; pass
``scopes`` to narrow it. Jobs return lazy DataFrames; nothing runs until the
caller writes or collects the result. Jobs that write (the whole run,
loading, publishing) take an output folder, or use a fresh folder under the
session's checkpoint directory when none is given. They never replace a table
that is there already.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import adjustments as adj
from .operators import audit, counts, factors, forecasts, pools, reconcile, scope, sport, stored, submission
from .operators.context import ExpansionContext, Scopes
from .sources.tables import Tables, write_table

# Time stamped on new rows unless a job is given another one.
RUN_TS = dt.datetime(2000, 1, 1)


def context(spark: SparkSession, base: str, scopes: Scopes = None, **kw) -> ExpansionContext:
    """The tables under ``base`` with the scopes and code book a job works on."""
    return ExpansionContext(Tables.load(spark, base), scopes, **kw)


# ------------------------------------------------------------ stratum selection


def scope_strata(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """In-scope strata with their run year, fishery code, species code and category."""
    return scope.scope_strata(context(spark, base, scopes))


def expansion_candidates(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """In-scope strata of categories 1 and 2, the ones that get adjustments."""
    return scope.expansion_candidates(context(spark, base, scopes))


def pooled_strata(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """In-scope strata marked as pooled by flag or by pool id."""
    return scope.pooled_strata(context(spark, base, scopes))


def split_pooled(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Category 1 and 2 strata routed to the pooled or unpooled adjustment path by pool id."""
    return scope.split_pooled(context(spark, base, scopes))


def adjustment_eligible(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Unpooled category 1 and 2 strata that pass the adjustment eligibility rule."""
    return scope.adjustment_eligible(context(spark, base, scopes))


def factor_candidates(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """In-scope category 1 strata, the only ones that receive an expansion factor."""
    return scope.factor_candidates(context(spark, base, scopes))


def classify_mark(spark: SparkSession, base: str) -> DataFrame:
    """Each mark code with its adipose clip status (null when it has none)."""
    return counts.classify_mark(context(spark, base))


# ------------------------------------------------------------ recounts from fish


RESULTS, CLIPS = (counts.RESULT_FACT,), (counts.CLIP_FACT,)


def _counts(spark, base, scopes, facts):
    ctx = context(spark, base, scopes)
    return ctx, counts.stratum_fish_counts(ctx, facts)


def recovery_counts(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Distinct recovered fish of each in-scope stratum by lab result type."""
    _, c = _counts(spark, base, scopes, RESULTS)
    return counts.recovery_counts(c)


def clip_status_counts(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Distinct recovered fish of each in-scope stratum by adipose clip status."""
    _, c = _counts(spark, base, scopes, CLIPS)
    return counts.clip_status_counts(c)


def mark_code_counts(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Distinct recovered fish of each in-scope stratum per external mark code."""
    return counts.mark_code_counts(context(spark, base, scopes))


def zero_tag_strata(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """In-scope strata none of whose fish carries a classified clip mark."""
    _, c = _counts(spark, base, scopes, CLIPS)
    return counts.zero_tag_strata(c)


def unpivot_result_counts(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Seven rows per in-scope stratum: its recount of each counted result type."""
    ctx, c = _counts(spark, base, scopes, RESULTS)
    return counts.unpivot_result_counts(c, ctx)


def unpivot_clip_counts(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Four clip-status rows per in-scope stratum with classified fish."""
    ctx, c = _counts(spark, base, scopes, CLIPS)
    return counts.unpivot_clip_counts(c, ctx)


def expanded_tag_estimates(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Decoded tags per stratum and tag code, scaled by the stored factor."""
    return counts.expanded_tag_estimates(context(spark, base, scopes))


# ------------------------------------------------------------ result reconciliation


def sync_results(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Insert, update and delete actions bringing stored result counts in line with the recount."""
    ctx, c = _counts(spark, base, scopes, RESULTS)
    return reconcile.sync_results(c, ctx.tables.recovery_result, ctx)


def new_result_rows(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Positive recounted result cells that have no stored row."""
    ctx, c = _counts(spark, base, scopes, RESULTS)
    return reconcile.new_result_rows(c, ctx.tables.recovery_result, ctx)


def result_count_changes(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Result grid cells of in-scope strata whose count changes in the recount."""
    ctx, c = _counts(spark, base, scopes, RESULTS)
    return reconcile.result_count_changes(c, ctx.tables.recovery_result, ctx)


def recount_results(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Recount the selected scopes and write the next recovery_result; returns it.

    Also written: the per-stratum counts, the insert/update/delete change set
    and the changed grid cells.
    """
    ctx = context(spark, base, scopes)
    out = out or _scratch(spark, "results")
    c = write_table(counts.stratum_fish_counts(ctx, RESULTS), out, "fish_counts")
    stored_result = ctx.tables.recovery_result
    write_table(reconcile.sync_results(c, stored_result, ctx), out, "result_changes")
    write_table(reconcile.result_count_changes(c, stored_result, ctx), out, "result_count_changes")
    return write_table(reconcile.next_results(c, stored_result, ctx), out, "recovery_result")


# ------------------------------------------------------------ tags and marks


def strata_needing_tag(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """In-scope strata with classified fish but no stored detected-tag row."""
    ctx, c = _counts(spark, base, scopes, CLIPS)
    return reconcile.strata_needing_tag(c, ctx)


def insert_checked_tags(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """New detected-tag rows, with ids derived from the stratum, for strata that need one."""
    ctx, c = _counts(spark, base, scopes, CLIPS)
    return reconcile.insert_checked_tags(c, ctx)


def delete_empty_tags(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Detected-tag rows and their marks removed because the stratum has no classified fish."""
    ctx, c = _counts(spark, base, scopes, CLIPS)
    return reconcile.delete_empty_tags(c, ctx)


def resolve_tag_mark_ids(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Recounted clip-status counts with the stored tag and mark ids they update."""
    ctx, c = _counts(spark, base, scopes, CLIPS)
    return reconcile.resolve_tag_mark_ids(c, ctx)


def sync_checked_marks(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Insert, update and delete actions on clip-status marks."""
    ctx, c = _counts(spark, base, scopes, CLIPS)
    return reconcile.sync_checked_marks(c, ctx)


def append_mark_history(spark: SparkSession, base: str, scopes: Scopes = None, **kw) -> DataFrame:
    """History rows for every stored mark the recount updates or deletes."""
    ctx = context(spark, base, scopes, **kw)
    return reconcile.append_mark_history(counts.stratum_fish_counts(ctx, CLIPS), ctx)


def recount_clip_marks(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None, **kw) -> DataFrame:
    """Recount clip statuses, write the next tag, mark and history tables; returns the marks with their tags."""
    ctx = context(spark, base, scopes, **kw)
    out = out or _scratch(spark, "marks")
    c = write_table(counts.stratum_fish_counts(ctx, CLIPS), out, "fish_counts")
    write_table(reconcile.sync_checked_marks(c, ctx), out, "mark_changes")
    tags, marks, history = reconcile.next_tags_and_marks(c, ctx)
    appended = write_table(history, out, "history_appended")
    write_table(ctx.tables.checked_mark_history.unionByName(appended), out, "checked_mark_history")
    tags = write_table(tags, out, "checked_tag")
    marks = write_table(marks, out, "checked_mark")
    return reconcile.marks_with_tags(marks, tags)


# ------------------------------------------------------------ stored result sums


def result_grid(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Every in-scope stratum times every result type, with the stored count or 0."""
    ctx = context(spark, base, scopes)
    return stored.result_grid(ctx.tables.recovery_result, ctx)


def snout_totals(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Each in-scope stratum's stored result counts summed over all types."""
    ctx = context(spark, base, scopes)
    return stored.snout_totals(ctx.tables.recovery_result, ctx)


def pooled_result_counts(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Stored result counts summed by type over every stratum carrying each processed pool id."""
    ctx = context(spark, base, scopes)
    return stored.pooled_result_counts(ctx.tables.recovery_result, ctx)


def stratum_result_counts(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Stored result counts by type of each unpooled category 1 or 2 stratum."""
    ctx = context(spark, base, scopes)
    return stored.stratum_result_counts(ctx.tables.recovery_result, ctx)


def pool_members_without_results(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Members of processed pools that have no stored result row."""
    ctx = context(spark, base, scopes)
    return stored.pool_members_without_results(ctx.tables.recovery_result, ctx)


def purge_empty_results(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Stored result rows of unpooled strata whose seven counts sum to 0."""
    ctx = context(spark, base, scopes)
    return stored.purge_empty_results(ctx.tables.recovery_result, ctx)


def update_snout_counts(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Write snout counts into the next strata table; returns the strata whose count changed."""
    ctx = context(spark, base, scopes)
    out = out or _scratch(spark, "snouts")
    changes = write_table(audit.snout_changes(ctx, ctx.tables.recovery_result), out, "snout_changes")
    write_table(audit.apply_snout_counts(ctx.tables.expansion, changes), out, "expansion")
    return changes


# ------------------------------------------------------------ pools


def pool_totals(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Period span and catch and sample totals of each pool over its flagged in-scope members."""
    return pools.pool_totals(context(spark, base, scopes))


def check_pool_flag(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Findings: in-scope strata whose pool flag contradicts their pool id."""
    return pools.check_pool_flag(context(spark, base, scopes))


def check_missing_pool(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Findings: pools without a pool row, and pools whose strata span scopes."""
    return pools.check_missing_pool(context(spark, base, scopes))


def blocked_pool_scopes(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Per scope: flag errors, missing pools and whether the pool refresh is blocked."""
    return pools.blocked_pool_scopes(context(spark, base, scopes))


def refresh_pool_totals(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Write the next pooled_expansion and the pool findings; returns the pools."""
    ctx = context(spark, base, scopes)
    out = out or _scratch(spark, "pools")
    write_table(pools.check_pool_flag(ctx).unionByName(pools.check_missing_pool(ctx)), out, "pool_findings")
    return write_table(pools.refresh_pool_totals(ctx), out, "pooled_expansion")


# ------------------------------------------------------------ adjustments


def _adj(spark, base, scopes, code):
    ctx = context(spark, base, scopes)
    return adj.single_adjustment(ctx.tables.recovery_result, ctx, code)


def no_snout_adjustment(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """The no-snout adjustment of every processed pool and unpooled stratum."""
    return _adj(spark, base, scopes, "8")


def lost_tag_adjustment(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """The lost-tag adjustment of every processed pool and unpooled stratum."""
    return _adj(spark, base, scopes, "3")


def unreadable_adjustment(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """The unreadable-tag adjustment of every processed pool and unpooled stratum."""
    return _adj(spark, base, scopes, "4")


def current_adjustments(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Stored adjustment rows of the processed pools and unpooled strata."""
    return adj.current_adjustments(context(spark, base, scopes))


def check_adjustment_floor(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Findings: stored adjustments of processed owners below 1.000."""
    return adj.check_adjustment_floor(context(spark, base, scopes))


def compare_adjustments(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Recomputed against stored adjustments of types 3, 4 and 8, per owner."""
    ctx = context(spark, base, scopes)
    return adj.compare_adjustments(ctx.tables.recovery_result, ctx)


def purge_adjustments(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Stored adjustment rows removed because their owner has no losses or no results."""
    ctx = context(spark, base, scopes)
    return adj.purge_adjustments(ctx.tables.recovery_result, ctx)


def adjustment_change_set(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Inserts, updates and deletes that bring both adjustment tables in line."""
    ctx = context(spark, base, scopes)
    return adj.public_change_set(adj.adjustment_change_set(ctx.tables.recovery_result, ctx))


def sync_pool_adjustments(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Write the next pooled_adjustment, its change set and floor findings; returns the table."""
    ctx = context(spark, base, scopes)
    out = out or _scratch(spark, "pool-adjustments")
    changes = write_table(adj.adjustment_change_set(ctx.tables.recovery_result, ctx), out, "adjustment_changes")
    floor = adj.check_adjustment_floor(ctx).filter(F.col("owner_kind") == F.lit(adj.POOL))
    write_table(floor, out, "adjustment_findings")
    nxt = adj.apply_adjustment_changes(
        ctx.tables.pooled_adjustment, changes, adj.POOL, "pooled_expansion_id", "pooled_adjustment"
    )
    return write_table(nxt, out, "pooled_adjustment")


def sync_stratum_adjustments(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Write the next expansion_adjustment; empty results removed; floor findings. Returns the table."""
    ctx = context(spark, base, scopes)
    out = out or _scratch(spark, "stratum-adjustments")
    result = ctx.tables.recovery_result
    changes = write_table(adj.adjustment_change_set(result, ctx), out, "adjustment_changes")
    floor = adj.check_adjustment_floor(ctx).filter(F.col("owner_kind") == F.lit(adj.STRATUM))
    write_table(floor, out, "adjustment_findings")
    purged = write_table(stored.purge_empty_results(result, ctx), out, "purged_results")
    write_table(reconcile.remove_results(result, purged), out, "recovery_result")
    nxt = adj.apply_adjustment_changes(
        ctx.tables.expansion_adjustment, changes, adj.STRATUM, "expansion_id", "expansion_adjustment"
    )
    return write_table(nxt, out, "expansion_adjustment")


# ------------------------------------------------------------ factors


def pooled_factor_inputs(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Pool catch, sample and pool adjustments of flagged pooled category 1 strata."""
    ctx = context(spark, base, scopes)
    return factors.pooled_factor_inputs(ctx, ctx.tables.pooled_expansion, ctx.tables.pooled_adjustment)


def unpooled_factor_inputs(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Own catch, sample and adjustments of unflagged category 1 strata."""
    ctx = context(spark, base, scopes)
    return factors.unpooled_factor_inputs(ctx, ctx.tables.expansion_adjustment)


def expansion_factor(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Expansion factors of in-scope category 1 strata from stored pools and adjustments."""
    ctx = context(spark, base, scopes)
    return factors.computed_factors(ctx, *factors.stored_factor_inputs(ctx))


def update_factors(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Category 1 strata whose computed factor differs from the stored one."""
    ctx = context(spark, base, scopes)
    computed = factors.computed_factors(ctx, *factors.stored_factor_inputs(ctx))
    return factors.update_factors(computed, ctx)


def update_expansion_factors(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Write the next strata table (every column) with computed factors and the factor findings.

    Returns every stratum's id and factor as written.
    """
    ctx = context(spark, base, scopes)
    out = out or _scratch(spark, "factors")
    pe = ctx.tables.pooled_expansion
    computed = write_table(
        factors.computed_factors(ctx, *factors.stored_factor_inputs(ctx)), out, "computed_factors"
    )
    findings = (
        factors.check_pool_catch_sample(ctx, pe)
        .unionByName(factors.check_pooled_awareness(ctx, pe))
        .unionByName(factors.check_unpooled_has_pool_id(ctx))
    )
    write_table(findings, out, "factor_findings")
    nxt = write_table(factors.apply_factors(ctx.tables.expansion, computed), out, "expansion")
    return nxt.select("id", "expansion_factor_qty")


def check_pool_catch_sample(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Findings: pooled category 1 strata whose pool catch or sample cannot give a factor."""
    ctx = context(spark, base, scopes)
    return factors.check_pool_catch_sample(ctx, ctx.tables.pooled_expansion)


def check_pooled_awareness(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Findings: pooled category 1 strata that carry their own awareness."""
    ctx = context(spark, base, scopes)
    return factors.check_pooled_awareness(ctx, ctx.tables.pooled_expansion)


def check_unpooled_has_pool_id(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Findings: unflagged category 1 strata that still carry a pool id."""
    return factors.check_unpooled_has_pool_id(context(spark, base, scopes))


def data_quality_findings(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Every pool and factor-input finding of the selected scopes, without repeats."""
    ctx = context(spark, base, scopes)
    pe = ctx.tables.pooled_expansion
    return (
        pools.check_pool_flag(ctx)
        .unionByName(pools.check_missing_pool(ctx))
        .unionByName(factors.check_pool_catch_sample(ctx, pe))
        .unionByName(factors.check_pooled_awareness(ctx, pe))
        .unionByName(factors.check_unpooled_has_pool_id(ctx))
        .distinct()
    )


def unpooled_factor_slice(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Unpooled category 1 factors computed straight from recovered fish."""
    return factors.unpooled_factor_slice(context(spark, base, scopes))


def pooled_factor_slice(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Pooled category 1 factors computed straight from recovered fish and member catch."""
    return factors.pooled_factor_slice(context(spark, base, scopes))


# ------------------------------------------------------------ audit


def strata_snapshot(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Each in-scope stratum's stored counts, factor, awareness and own adjustments."""
    return audit.strata_snapshot(context(spark, base, scopes))


# ------------------------------------------------------------ the whole run


def _run(spark, base, scopes=None, out=None, **kw):
    from .plans.run import run_expansion

    return run_expansion(spark, base, out=out, scopes=scopes, **kw)


def expansion_run(
    spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None, run_ts: dt.datetime | None = RUN_TS
) -> DataFrame:
    """Run the whole sequence for ``scopes``; returns the net change set of every table."""
    from .plans.run import run_outputs

    return run_outputs(_run(spark, base, scopes, out, run_ts=run_ts), "changes")


def run_change_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rows that a whole run over every scope inserts, updates and deletes in each stored table."""
    from .plans.run import change_counts, run_outputs

    return change_counts(run_outputs(_run(spark, base, None, out), "changes"))


def backfill_all_scopes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the whole sequence over every scope in one job; rows changed per table and action."""
    from .plans.run import change_summary, run_outputs

    return change_summary(run_outputs(_run(spark, base, None, out), "changes"))


def run_change_report(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Old against new values of every stratum the whole run changed."""
    from .plans.run import run_outputs

    return run_outputs(_run(spark, base, scopes, out), "change_report")


def changed_strata(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Strata whose sample, snouts, marks checked, factor, awareness or adjustments changed."""
    from .plans.run import run_outputs

    return run_outputs(_run(spark, base, scopes, out), "changed_strata")


def publish_next_state(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Write every next-state table; returns (table_name, path, row_count) of what was published."""
    from .plans.publish import published_manifest

    return published_manifest(_run(spark, base, scopes, out))


def rerun_after_stop(spark: SparkSession, base: str, scopes: Scopes = None, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stop a run midway, resume it, then run again on its output: the change set must be empty."""
    from .plans.publish import rerun_changes

    return rerun_changes(spark, base, scopes, run_ts=run_ts)


# ------------------------------------------------------------ loading and validation


def _scratch(spark: SparkSession, label: str) -> str:
    from .plans.run import new_run_dir

    return new_run_dir(spark, label)


def load_recovery_fish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean fish deliveries written by run year (quarantine alongside); returns the clean table."""
    from .sources.loaders import load_recovery_fish as load

    return load(spark, base, out or _scratch(spark, "fish-load"))


def quarantine_recovery_fish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the fish that name no known stratum or result type, with the first failing reason; returns them."""
    from .sources.loaders import quarantine_recovery_fish as quarantine

    found = quarantine(spark, base)
    path = f"{out or _scratch(spark, 'fish-quarantine')}/recovery_fish_quarantine.parquet"
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def load_expansion_strata(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Strata with scope codes written by run year (unmatched strata quarantined)."""
    from .sources.loaders import load_expansion_strata as load

    return load(spark, base, out or _scratch(spark, "strata-load"))


def validate_stored_state(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows that break the references and floors the run relies on."""
    from .operators.validation import validate_stored_state as validate

    return validate(Tables.load(spark, base))


def incremental_recount(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Recount result types only for strata that received fish entered after ``cutoff``."""
    from .operators.counts import incremental_recount as recount

    return recount(context(spark, base), cutoff)


# ------------------------------------------------------------ streams


def recount_results_stream(spark: SparkSession, base: str, out: str | None = None, source: str | None = None) -> DataFrame:
    """Stream the fish deliveries into per-stratum result counts; returns the current counts."""
    from .streaming.recount import current_counts, run_count_stream

    out = out or _scratch(spark, "count-stream")
    run_count_stream(spark, base, out, source)
    return current_counts(spark, base, out)


def factor_refresh_stream(spark: SparkSession, base: str, out: str | None = None, source: str | None = None) -> DataFrame:
    """Stream the fish deliveries and return current unpooled category 1 factors."""
    from .streaming.recount import current_unpooled_factors, run_count_stream

    out = out or _scratch(spark, "factor-stream")
    run_count_stream(spark, base, out, source, refresh_factors=True)
    return current_unpooled_factors(spark, base, out)


def estimated_recoveries_by_tag_code(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Decoded and expanded recoveries per scope and tag code (category 1 strata)."""
    return counts.estimated_recoveries_by_tag_code(context(spark, base, scopes))


def scope_factor_summary(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Per scope: category 1 strata with a factor, kept at the stored one, capped, or changed."""
    ctx = context(spark, base, scopes)
    computed = factors.computed_factors(ctx, *factors.stored_factor_inputs(ctx))
    return factors.scope_factor_summary(ctx, computed)


def pooled_tag_estimates(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Decoded tags per pool and tag code, scaled to the catch with the members' factors."""
    ctx = context(spark, base, scopes)
    computed = factors.computed_factors(ctx, *factors.stored_factor_inputs(ctx))
    return counts.pooled_tag_estimates(ctx, factors.pooled_members(ctx), computed)


# ------------------------------------------------------------ sport fisheries


def sport_awareness(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Share of the unsampled catch's tags that anglers handed in, per scope with voluntary strata."""
    ctx, c = _counts(spark, base, scopes, RESULTS)
    return sport.scope_awareness(ctx, c)


def sport_expansion_run(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Derive awareness, adjustments and factors of sport fisheries; returns them per stratum.

    Also written: the next ``expansion`` and ``expansion_adjustment``, in which all other
    strata are as stored.
    """
    ctx = context(spark, base, scopes)
    out = out or _scratch(spark, "sport")
    c = write_table(counts.stratum_fish_counts(ctx, RESULTS), out, "fish_counts")
    computed = write_table(sport.sport_factors(ctx, c), out, "sport_factors")
    changes = write_table(sport.sport_adjustment_changes(ctx, computed), out, "adjustment_changes")
    nxt = adj.apply_adjustment_changes(
        ctx.tables.expansion_adjustment, changes, adj.STRATUM, "expansion_id", "expansion_adjustment"
    )
    write_table(nxt, out, "expansion_adjustment")
    strata = computed.select("expansion_id", "awareness_qty", "expansion_factor_qty")
    write_table(factors.apply_factors(ctx.tables.expansion, strata), out, "expansion")
    return computed


# ------------------------------------------------------------ submission and forecasts


def coastwide_submission(spark: SparkSession, base: str, scopes: Scopes = None, out: str | None = None) -> DataFrame:
    """Write the recovery records and the catch and sample records of a submission; returns the former."""
    ctx = context(spark, base, scopes)
    out = out or _scratch(spark, "submission")
    write_table(submission.catch_sample_records(ctx), out, "catch_sample_records")
    return write_table(submission.recovery_records(ctx), out, "recovery_records")


def submission_changes(
    spark: SparkSession, base: str, cutoff: dt.datetime | str = counts.DEFAULT_CUTOFF, out: str | None = None
) -> DataFrame:
    """Recovery records added or changed since the submission made at ``cutoff``.

    Written in full as ``recovery_records``, with the catch and sample records they refer to.
    """
    ctx = context(spark, base)
    out = out or _scratch(spark, "submission-changes")
    computed = factors.computed_factors(ctx, *factors.stored_factor_inputs(ctx))
    changed = write_table(submission.changed_records(ctx, computed, cutoff), out, "recovery_records")
    strata = submission.catch_sample_records(ctx).join(changed.select("catch_sample_id"), "catch_sample_id", "left_semi")
    write_table(strata, out, "catch_sample_records")
    return changed.select(
        "recovery_id", "catch_sample_id", "action", "old_estimated_number", F.col("estimated_number").alias("new_estimated_number")
    )


def estimate_precision(spark: SparkSession, base: str, scopes: Scopes = None) -> DataFrame:
    """Estimated catch per scope and tag code, with its standard error."""
    return forecasts.estimate_precision(context(spark, base, scopes))


def outstanding_recoveries(spark: SparkSession, base: str, last_year: int = 2023) -> DataFrame:
    """Fish entered by the end of ``last_year`` per species and run year, and how many to expect in the end."""
    return forecasts.outstanding_recoveries(context(spark, base), last_year)


def season_impact_estimate(
    spark: SparkSession, base: str, plan: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Fish of each tag code that a planned catch would take, from the recoveries of earlier years.

    ``plan`` has fishery_code, species_code, time_period_type_id, time_period_number and
    planned_catch; without one, the latest season's catch stands in. Planned cells that no
    earlier year can speak for are written as ``cells_without_base``.
    """
    ctx = context(spark, base)
    plan = forecasts.latest_season(ctx) if plan is None else plan
    write_table(forecasts.cells_without_base(ctx, plan), out or _scratch(spark, "season-impact"), "cells_without_base")
    return forecasts.season_impact(ctx, plan)
