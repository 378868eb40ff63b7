"""Mix sources to target weights along a curriculum, with built-in functions only.

Sources share all words by weight; no source is taken more than ``LIMIT`` times, and what
a source cannot give is shared by the others in proportion to their weights. Each source
has a schedule over training time t from 0 to 1: its weight times ``1 + tilt * (2t - 1)``,
so it fades in or out while its total stays the same. Its documents stand in a fixed
pseudo-random order; the words demanded up to t are the schedule's integral, and solving
that for t gives the time at which a document's words are due. Documents are then sorted
by range of that position.

Defined cases: a null text has no words; a null source is a source of its own, after all
others; a source without words has target 0; repeated rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import unused

WEIGHTS = (1.0, 2.0, 3.0)
TILTS = (-0.5, 0.0, 0.5)
LIMIT = 3
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Words between spaces and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS, limit: int = LIMIT) -> DataFrame:
    """Targets for (source, source_size), one row per source.

    Sources in order of how soon they reach their limit: one is full if the share left for
    it, after those before it took all they have, is more than its limit.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    pick = lambda values: F.element_at(F.lit([float(v) for v in values]), ((F.col("number") - 1) % len(values) + 1).cast("int"))
    most = F.lit(limit) * F.col("source_size")
    soonest = Window.orderBy(most / F.col("weight"), "number")
    before, everything = soonest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = left / weight_left
    return (
        sizes.withColumn("number", number)
        .withColumn("weight", pick(weights))
        .withColumn("tilt", pick(tilts))
        .withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= most)
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(most / F.col("weight"), "number", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("full"), most.cast("double")).otherwise(F.col("level") * F.col("weight")))
        .select("source", "source_size", "number", "tilt", "target")
    )


def due(share: Column, tilt: Column) -> Column:
    """The time t at which ``t + tilt * (t * t - t)``, a source's demand so far, reaches ``share``."""
    return 2 * share / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    tilts: Sequence[float] = TILTS,
    limit: int = LIMIT,
    carry: bool = False,
) -> DataFrame:
    """Per document: id, size, source_size, target, taken, and copies (pass, words, position).

    Running word counts within a source come in two steps, so that a source with most of
    the rows is spread out: first over 4096 ranges of the documents' hashes, then inside
    each range. Whole passes over a source are followed by a part of one; the document at
    its end is taken in part. With ``carry``, column ``doc`` holds the document's row.
    """
    own = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        *([F.struct(*(docs[c] for c in docs.columns)).alias("doc")] if carry else []),
    ).withColumn("place", F.xxhash64(F.lit(8), "id", "text_hash"))
    own = own.withColumn("bucket", F.shiftrightunsigned("place", 64 - BUCKET_BITS))
    ranges = own.groupBy("source", "bucket").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, tilts, limit)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("bucket").alias("at"), "range_start", "source_size", "number", "tilt", "target")
    )
    within = Window.partitionBy("number", "bucket").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    demand = F.round("target").cast("long")
    copies = F.transform(
        F.sequence(F.lit(0), F.lit(limit - 1)),
        lambda n: F.struct(
            n.alias("pass"),
            F.greatest(F.lit(0), F.least(F.col("size"), F.col("demand") - F.col("start") - n * F.col("source_size"))).alias("words"),
            due(F.least(F.lit(1.0), (F.col("start") + n * F.col("source_size")) / F.col("demand")), F.col("tilt")).alias("position"),
        ),
    )
    return (
        own.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
        .withColumn("start", F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("demand", demand)
        .withColumn("copies", F.filter(copies, lambda c: c["words"] > 0))
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"]))
        .select("id", "size", "source_size", "target", "taken", "copies", *(["doc"] if carry else []))
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Documents sorted by range of their first position; those not taken come last."""
    return mixed.withColumn("position", F.get("copies", F.lit(0))["position"]).orderBy(F.col("position").asc_nulls_last(), "id")


def training_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: a row per taken copy, in training order, with the documents' columns.

    ``mix_pass``, ``mix_words`` and ``mix_position`` are added, with underscores if they are taken.
    ``mix_words`` says how many of the text's words count: all but for the last copy of a source.
    """
    new = {name: unused(docs, f"mix_{name}") for name in ("pass", "words", "position")}
    mixed = mix(docs, id_col, text_col, source_col, carry=True, **options)
    return (
        mixed.select("doc", F.explode("copies").alias("copy"))
        .orderBy("copy.position", f"doc.{id_col}")
        .select("doc.*", *[F.col(f"copy.{name}").alias(free) for name, free in new.items()])
    )
