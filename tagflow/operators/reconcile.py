"""Keyed reconciliation of stored counts with a recount.

The stored tables are never edited in place. Each step compares the recount
with the stored rows on the natural key, emits a change set (insert, update,
delete), and builds the table's next state from the stored rows and the
changes. Rows outside the scope never meet a change and pass through as they
are. All comparisons are null-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import timestamp_literal
from ..sources.schemas import columns_of
from .context import ExpansionContext
from .counts import unpivot_clip_counts, unpivot_result_counts
from .ids import natural_id

KEY = ["expansion_id", "result_type_id"]


# ---------------------------------------------------------------- results


def result_pairs(counts: DataFrame, result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Recounted cells (seven per in-scope stratum) with the stored row, if any."""
    new = unpivot_result_counts(counts, ctx).withColumnRenamed("recovery_count", "new_count")
    stored = result.select(*KEY, F.col("recovery_count").alias("old_count"), F.lit(True).alias("_stored"))
    return new.join(stored, KEY, "left").withColumn(
        "_stored", F.coalesce(F.col("_stored"), F.lit(False))
    )


def result_action() -> F.Column:
    stored = F.col("_stored")
    old, new = F.col("old_count"), F.col("new_count")
    return (
        F.when(~stored & (new > 0), F.lit("insert"))
        .when(stored & (old > 0) & (new == 0), F.lit("delete"))
        .when(stored & ~old.eqNullSafe(new), F.lit("update"))
    )


def sync_results(counts: DataFrame, result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """The change set that brings stored result counts in line with the recount."""
    pairs = result_pairs(counts, result, ctx).withColumn("action", result_action())
    return pairs.filter(F.col("action").isNotNull()).select(
        "action", *KEY, "old_count", "new_count"
    )


def new_result_rows(counts: DataFrame, result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Positive recounted cells with no stored row (a stored null count is not new)."""
    pairs = result_pairs(counts, result, ctx)
    return pairs.filter(~F.col("_stored") & (F.col("new_count") > 0)).select(
        *KEY, F.col("new_count").alias("recovery_count")
    )


def next_results(counts: DataFrame, result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """The next recovery_result: recounted cells applied, everything else as stored."""
    return apply_result_changes(result, sync_results(counts, result, ctx))


def apply_result_changes(result: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored results with the recount's change set applied."""
    changes = changes.select(*KEY, "action", "new_count")
    kept = result.join(changes, KEY, "left")
    kept = kept.filter(F.col("action").isNull() | (F.col("action") == F.lit("update"))).select(
        *KEY,
        F.when(F.col("action") == F.lit("update"), F.col("new_count"))
        .otherwise(F.col("recovery_count"))
        .alias("recovery_count"),
    )
    inserted = changes.filter(F.col("action") == F.lit("insert")).select(
        *KEY, F.col("new_count").alias("recovery_count")
    )
    return kept.unionByName(inserted)


def result_count_changes(counts: DataFrame, result: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Grid cells (every lookup type) of in-scope strata whose count changes in the recount."""
    strata = counts.select(
        "expansion_id",
        "expansion_category_id",
        F.explode(ctx.result_type_cells).alias("cell"),
        *[F.col(f"t{c}") for c in ("1", "2", "3", "4", "7", "8", "9")],
    ).select("*", "cell.*")
    stored = result.select(*KEY, "recovery_count")
    cells = strata.join(stored, KEY, "left")
    old = F.coalesce(F.col("recovery_count"), F.lit(0).cast("bigint"))
    new = F.coalesce(
        *[
            F.when(F.col("type_code") == F.lit(c), F.col(f"t{c}"))
            for c in ("1", "2", "3", "4", "7", "8", "9")
        ],
        old,
    )
    return (
        cells.select(
            "expansion_id",
            "expansion_category_id",
            "result_type_id",
            old.alias("old_count"),
            new.alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )


def remove_results(result: DataFrame, removed: DataFrame) -> DataFrame:
    """Stored result rows minus the (expansion_id, result_type_id) keys in ``removed``."""
    return result.join(removed.select(*KEY), KEY, "left_anti")


# ---------------------------------------------------------------- tags and marks


def detected_tags(ctx: ExpansionContext, checked_tag: DataFrame | None = None) -> DataFrame:
    """Each stratum's stored 'tag detected' row as (expansion_id, checked_tag_id)."""
    tags = ctx.tables.checked_tag if checked_tag is None else checked_tag
    return tags.filter(F.col("detected_id") == F.lit(ctx.codes.tag_detected)).select(
        "expansion_id", F.col("id").alias("checked_tag_id")
    )


def classified_strata(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("total_count") > 0).select("expansion_id")


def strata_needing_tag(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """In-scope strata with classified fish but no stored 'tag detected' row."""
    return classified_strata(counts).join(detected_tags(ctx), "expansion_id", "left_anti")


def insert_checked_tags(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """One new 'tag detected' row per stratum that needs one, with a deterministic id."""
    detected = F.lit(ctx.codes.tag_detected)
    return strata_needing_tag(counts, ctx).select(
        natural_id("checked_tag", F.col("expansion_id"), detected).alias("id"),
        "expansion_id",
        detected.alias("detected_id"),
    )


def empty_tag_rows(counts: DataFrame, ctx: ExpansionContext) -> tuple[DataFrame, DataFrame]:
    """Stored detected tags of in-scope strata without classified fish, and their marks."""
    empty = counts.filter(F.col("total_count") == 0).select("expansion_id")
    tags = detected_tags(ctx).join(empty, "expansion_id", "left_semi")
    marks = ctx.tables.checked_mark.join(
        tags.select(F.col("checked_tag_id")), "checked_tag_id", "left_semi"
    )
    return tags, marks


def delete_empty_tags(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Tag rows, and their mark rows, removed because the stratum has no classified fish."""
    tags, marks = empty_tag_rows(counts, ctx)
    return tags.select(F.lit("checked_tag").alias("table_name"), F.col("checked_tag_id").alias("id")).unionByName(
        marks.select(F.lit("checked_mark").alias("table_name"), "id")
    )


def resolve_tag_mark_ids(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Four clip-status counts per classified stratum with the stored tag and mark ids."""
    long = unpivot_clip_counts(counts, ctx)
    marks = ctx.tables.checked_mark.select(
        "checked_tag_id", "adipose_clip_status_id", F.col("id").alias("checked_mark_id")
    )
    return (
        long.join(detected_tags(ctx), "expansion_id", "left")
        .join(marks, ["checked_tag_id", "adipose_clip_status_id"], "left")
        .select("expansion_id", "adipose_clip_status_id", "fish_count", "checked_tag_id", "checked_mark_id")
    )


def mark_pairs(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Recounted statuses of classified strata full-joined with the marks under their detected tag.

    Stored marks of a status outside the code book count as recounted 0.
    """
    classified = classified_strata(counts)
    new = unpivot_clip_counts(counts, ctx).withColumnRenamed("fish_count", "new_count")
    tags = detected_tags(ctx).join(classified, "expansion_id", "left_semi")
    stored = ctx.tables.checked_mark.join(tags, "checked_tag_id").select(
        "expansion_id",
        "adipose_clip_status_id",
        F.col("id").alias("checked_mark_id"),
        "checked_tag_id",
        F.col("fish_count").alias("old_count"),
    )
    pairs = new.join(stored, ["expansion_id", "adipose_clip_status_id"], "full_outer")
    return pairs.withColumn("new_count", F.coalesce(F.col("new_count"), F.lit(0).cast("bigint")))


def mark_action() -> F.Column:
    stored = F.col("checked_mark_id").isNotNull()
    old, new = F.col("old_count"), F.col("new_count")
    return (
        F.when(~stored & (new > 0), F.lit("insert"))
        .when(stored & (new == 0), F.lit("delete"))
        .when(stored & ~old.eqNullSafe(new), F.lit("update"))
    )


def sync_checked_marks(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Insert, update and delete actions on the clip-status marks of classified strata.

    Only the four known clip statuses; ``changed_marks`` also removes stored marks of others.
    """
    pairs = mark_pairs(counts, ctx).withColumn("action", mark_action())
    known = F.col("adipose_clip_status_id").isin([ctx.codes.clip_status_id(s) for s in (1, 2, 3, 4)])
    return pairs.filter(F.col("action").isNotNull() & known).select(
        "action", "expansion_id", "adipose_clip_status_id", "old_count", "new_count"
    )


def changed_marks(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """Stored mark rows that the recount updates or deletes, with their stored values."""
    pairs = mark_pairs(counts, ctx).withColumn("action", mark_action())
    touched = pairs.filter(F.col("action").isin("update", "delete")).select(
        F.col("checked_mark_id").alias("id")
    )
    _, emptied = empty_tag_rows(counts, ctx)
    ids = touched.unionByName(emptied.select("id"))
    return ctx.tables.checked_mark.join(ids, "id", "left_semi")


def append_mark_history(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """History rows for every mark the recount updates or deletes, stamped ``run_ts``."""
    return changed_marks(counts, ctx).select(
        F.col("id").alias("checked_mark_id"),
        "checked_tag_id",
        "adipose_clip_status_id",
        "fish_count",
        "create_datetime",
        "create_user",
        "modify_datetime",
        "modify_user",
        timestamp_literal(ctx.run_ts).alias("create_history_datetime"),
    )


def tag_changes(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """(action, id) of the detected tags that the recount inserts or deletes."""
    dead, _ = empty_tag_rows(counts, ctx)
    return insert_checked_tags(counts, ctx).select(F.lit("insert").alias("action"), "id").unionByName(
        dead.select(F.lit("delete").alias("action"), F.col("checked_tag_id").alias("id"))
    )


def mark_changes(counts: DataFrame, inserted: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """(action, id) of the marks that the recount updates or deletes, and of those ``inserted``."""
    pairs = mark_pairs(counts, ctx).withColumn("action", mark_action()).filter(F.col("action").isin("update", "delete"))
    _, emptied = empty_tag_rows(counts, ctx)
    return (
        pairs.select("action", F.col("checked_mark_id").alias("id"))
        .unionByName(emptied.select(F.lit("delete").alias("action"), "id"))
        .unionByName(inserted.select(F.lit("insert").alias("action"), "id"))
    )


def inserted_marks(counts: DataFrame, ctx: ExpansionContext) -> DataFrame:
    """New marks of classified strata, under their stored detected tag or the one inserted for them."""
    actions = mark_pairs(counts, ctx).withColumn("action", mark_action())
    new_tags = insert_checked_tags(counts, ctx).select("expansion_id", F.col("id").alias("checked_tag_id"))
    return (
        actions.filter(F.col("action") == F.lit("insert"))
        .select("expansion_id", "adipose_clip_status_id", "new_count")
        .join(detected_tags(ctx).unionByName(new_tags), "expansion_id")
        .select(
            natural_id("checked_mark", F.col("checked_tag_id"), F.col("adipose_clip_status_id")).alias("id"),
            "checked_tag_id",
            "adipose_clip_status_id",
            F.col("new_count").alias("fish_count"),
            timestamp_literal(ctx.run_ts).alias("create_datetime"),
            F.lit(ctx.codes.run_user).alias("create_user"),
            F.lit(None).cast("timestamp").alias("modify_datetime"),
            F.lit(None).cast("string").alias("modify_user"),
        )
    )


def next_tags_and_marks(counts: DataFrame, ctx: ExpansionContext) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(next checked_tag, next checked_mark, history rows to append).

    A deleted tag takes its marks with it. New marks of a stratum attach to its
    stored detected tag, or to the tag inserted for it; they are stamped with
    ``run_ts`` and the code book's run user.
    """
    tags = ctx.tables.checked_tag
    marks = ctx.tables.checked_mark
    dead_tags, dead_tag_marks = empty_tag_rows(counts, ctx)
    new_tags = insert_checked_tags(counts, ctx)
    next_tags = tags.join(
        dead_tags.select(F.col("checked_tag_id").alias("id")), "id", "left_anti"
    ).unionByName(new_tags)

    pairs = mark_pairs(counts, ctx).withColumn("action", mark_action())
    touched = pairs.filter(F.col("action").isin("update", "delete")).select(
        F.col("checked_mark_id").alias("id"), "action", "new_count"
    )
    kept = (
        marks.join(dead_tag_marks.select("id"), "id", "left_anti")
        .join(touched, "id", "left")
        .filter(F.col("action").isNull() | (F.col("action") == F.lit("update")))
        .withColumn(
            "fish_count",
            F.when(F.col("action") == F.lit("update"), F.col("new_count")).otherwise(F.col("fish_count")),
        )
        .select(*columns_of("checked_mark"))
    )
    history = append_mark_history(counts, ctx)
    return next_tags, kept.unionByName(inserted_marks(counts, ctx)), history


def marks_with_tags(checked_mark: DataFrame, checked_tag: DataFrame) -> DataFrame:
    """Every mark row with its tag's stratum and detected id (null for orphan marks)."""
    tags = checked_tag.select(
        F.col("id").alias("checked_tag_id"), "expansion_id", "detected_id"
    )
    return checked_mark.join(tags, "checked_tag_id", "left").select(
        F.col("id").alias("checked_mark_id"),
        "checked_tag_id",
        "expansion_id",
        "detected_id",
        "adipose_clip_status_id",
        "fish_count",
    )

