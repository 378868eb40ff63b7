"""Keeping result counts and unpooled factors current as fish deliveries stream in.

Fish arrive as parquet files in a folder, in any order and batching. A
repeated delivery must count once even when it arrives in a later batch, and
no fish is ever dropped for being late, so the stream keeps every fish id it
has seen in the state store (``dropDuplicates`` without a watermark; the state
is spread over the shuffle partitions by id hash and survives restarts through
the checkpoint). Per-stratum counts are a streaming aggregate in update mode,
whose partial step per micro-batch collapses a hot stratum before the shuffle.

Each micro-batch appends the strata whose counts changed to a changelog folder
``<out>/counts`` tagged with the batch id; the current counts are the latest
row per stratum. A batch replayed after a failure appends the same rows under the
same batch id once more, which leaves the latest row as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..codes import COUNTED_RESULT_CODES
from ..functions.estimators import add_expansion_factor
from ..operators.counts import RESULT_COUNT_COLUMNS
from ..operators.factors import adjustments_from_counts
from ..sources.schemas import TABLE_DDL
from ..sources.tables import read_table, table_path


def fish_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Recovered fish files under ``source`` as a stream, with the declared schema.

    A stream reads a folder. When ``source`` is a single local parquet file,
    its folder is read with a filter on the file name.
    """
    reader = spark.readStream.schema(TABLE_DDL["recovery_fish"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = source[len("file:") :] if source.startswith("file:") else source
    if local.startswith("/") and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def streaming_counts(fish: DataFrame, result_type_lut: DataFrame) -> DataFrame:
    """Per-stratum result-type counts over distinct fish ids, as a streaming aggregate.

    Repeats are dropped by the state store, by fish id, whatever batch they come in.
    """
    types = result_type_lut.select(F.col("id").alias("result_type_id"), F.col("code").alias("type_code"))
    distinct = (
        fish.select("id", "expansion_id", "result_type_id")
        .filter(F.col("expansion_id").isNotNull())
        .dropDuplicates(["id"])
    )
    typed = distinct.join(types, "result_type_id", "left")
    return typed.groupBy("expansion_id").agg(
        *[F.count_if(F.col("type_code") == F.lit(c)).alias(f"t{c}") for c in COUNTED_RESULT_CODES]
    )


def unpooled_strata(spark: SparkSession, base: str, codes=None) -> DataFrame:
    """Category 1 strata flagged unpooled with catch and sample above 0, any scope."""
    from ..codes import DEFAULT_CODES

    codes = codes or DEFAULT_CODES
    return read_table(spark, base, "expansion").filter(
        (F.col("expansion_category_id") == F.lit(codes.category_1))
        & (F.col("pooled_data_indicator") == F.lit(False))
        & (F.col("catch_count") > 0)
        & (F.col("tag_checked_count") > 0)
    ).select(F.col("id").alias("expansion_id"), "catch_count", "tag_checked_count", "awareness_qty")


def factors_from_counts(strata: DataFrame, counts: DataFrame | None) -> DataFrame:
    """Adjustments and factor of each stratum in ``strata`` from its counts.

    A stratum without a counts row, or every stratum when ``counts`` is None,
    has zero counts.
    """
    zero = F.lit(0).cast("bigint")
    if counts is None:
        joined = strata.select("*", *[zero.alias(c) for c in RESULT_COUNT_COLUMNS])
    else:
        joined = strata.join(counts, "expansion_id", "left")
    joined = joined.select(
        "expansion_id",
        "catch_count",
        "tag_checked_count",
        "awareness_qty",
        *[F.coalesce(F.col(c), zero).alias(c) for c in RESULT_COUNT_COLUMNS],
    )
    with_factor = add_expansion_factor(adjustments_from_counts(joined))
    return with_factor.select("expansion_id", "adj8", "adj3", "adj4", "expansion_factor_qty")


def _writer(out: str, strata: DataFrame | None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/counts/batch_id={batch_id}"
        batch.write.mode("append").parquet(path)
        if strata is not None:
            # Refresh the factors of the strata whose counts changed in this batch.
            changed = batch.sparkSession.read.parquet(path).distinct()
            refreshed = factors_from_counts(strata.join(changed.select("expansion_id"), "expansion_id", "left_semi"), changed)
            refreshed.write.mode("append").parquet(f"{out}/factors/batch_id={batch_id}")

    return write_batch


def run_count_stream(
    spark: SparkSession,
    base: str,
    out: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    refresh_factors: bool = False,
) -> None:
    """Process every fish file available now under ``source`` and stop.

    ``source`` defaults to the stored fish table under ``base``. Run it again
    after more files arrive: the checkpoint under ``out`` carries the seen ids
    and the counts over from the previous run. With ``refresh_factors`` each
    batch also writes the refreshed factors of unpooled category 1 strata whose
    counts changed to ``<out>/factors``.
    """
    fish = fish_stream(spark, source or table_path(base, "recovery_fish"), max_files_per_trigger)
    counts = streaming_counts(fish, read_table(spark, base, "result_type_lut"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_writer(out, unpooled_strata(spark, base) if refresh_factors else None))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The latest counts per stratum from the changelog, for strata in the strata table."""
    schema = ", ".join(["expansion_id string", *(f"{c} bigint" for c in RESULT_COUNT_COLUMNS), "batch_id bigint"])
    try:
        log = spark.read.parquet(f"{out}/counts")
    except AnalysisException:  # no fish has arrived yet
        log = spark.createDataFrame([], schema)
    latest = log.groupBy("expansion_id").agg(
        F.max_by(F.struct(*RESULT_COUNT_COLUMNS), F.col("batch_id")).alias("_latest")
    ).select("expansion_id", "_latest.*")
    strata = read_table(spark, base, "expansion").select(F.col("id").alias("expansion_id"))
    counted = sum((F.col(c) for c in RESULT_COUNT_COLUMNS[1:]), F.col(RESULT_COUNT_COLUMNS[0]))
    return (
        latest.join(strata, "expansion_id", "left_semi")
        .filter(counted > 0)
        .select("expansion_id", *[F.col(c).cast("bigint").alias(c) for c in RESULT_COUNT_COLUMNS])
    )


def current_unpooled_factors(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Current factors of unpooled category 1 strata from the refresh log.

    The latest refreshed row per stratum; strata that never received a counted
    fish keep the factor of zero counts (every adjustment 1.000).
    """
    strata = unpooled_strata(spark, base)
    cols = ["adj8", "adj3", "adj4", "expansion_factor_qty"]
    try:
        log = spark.read.parquet(f"{out}/factors")
    except AnalysisException:
        return factors_from_counts(strata, None)
    latest = log.groupBy("expansion_id").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_latest")
    ).select("expansion_id", "_latest.*")
    untouched = strata.join(latest.select("expansion_id"), "expansion_id", "left_anti")
    fresh = factors_from_counts(untouched, None)
    return latest.join(strata.select("expansion_id"), "expansion_id", "left_semi").unionByName(fresh)
