"""Loading raw deliveries into clean, partitioned tables, with a quarantine.

Raw fish deliveries repeat rows and can name strata or result types that do not
exist. Loading keeps one row per fish id, sets aside rows that fail the
reference checks with the first failing reason, attaches the stratum's run
year and writes the clean table partitioned by ``run_year``, so that a run over
a few years reads only those partitions.

The fish table is the large one and a single stratum may hold a tenth of it.
Repeats are removed by a shuffle on the fish id, which spreads evenly. The
stratum lookup is an equi-join on ``expansion_id``; with adaptive execution the
hot stratum's partition is split across tasks (skew join), and a strata table
small enough at run time is broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import columns_of
from .tables import read_table

FISH_REASONS = ("missing_stratum", "unknown_stratum", "missing_result_type", "unknown_result_type")


def _fish_checked(spark: SparkSession, base: str, fish: DataFrame | None = None) -> DataFrame:
    """Distinct fish with the stratum's run year and the first failing reason (null if valid)."""
    fish = read_table(spark, base, "recovery_fish") if fish is None else fish
    strata = read_table(spark, base, "expansion").select(
        F.col("id").alias("expansion_id"), "run_year", F.lit(True).alias("_stratum")
    )
    types = read_table(spark, base, "result_type_lut").select(
        F.col("id").alias("result_type_id"), F.lit(True).alias("_type")
    )
    # Copies agree in every column, so a plain distinct keeps one row per id
    # and runs as a hash aggregate.
    checked = (
        fish.select(*columns_of("recovery_fish"))
        .distinct()
        .join(strata, "expansion_id", "left")
        .join(types, "result_type_id", "left")
    )
    reason = (
        F.when(F.col("expansion_id").isNull(), F.lit(FISH_REASONS[0]))
        .when(F.col("_stratum").isNull(), F.lit(FISH_REASONS[1]))
        .when(F.col("result_type_id").isNull(), F.lit(FISH_REASONS[2]))
        .when(F.col("_type").isNull(), F.lit(FISH_REASONS[3]))
    )
    return checked.withColumn("reason", reason)


def clean_recovery_fish(spark: SparkSession, base: str, fish: DataFrame | None = None) -> DataFrame:
    """One row per valid fish id, every input column unchanged, plus ``run_year``."""
    checked = _fish_checked(spark, base, fish)
    return checked.filter(F.col("reason").isNull()).select(*columns_of("recovery_fish"), "run_year")


def quarantine_recovery_fish(spark: SparkSession, base: str, fish: DataFrame | None = None) -> DataFrame:
    """One row per failing fish id with its stratum, result type and first failing reason."""
    checked = _fish_checked(spark, base, fish)
    return checked.filter(F.col("reason").isNotNull()).select(
        "id", "expansion_id", "result_type_id", "reason"
    )


def load_recovery_fish(spark: SparkSession, base: str, out: str, fish: DataFrame | None = None) -> DataFrame:
    """Write the clean fish table by run year and the quarantine; return the clean table.

    ``fish`` defaults to the stored deliveries under ``base``, read with the
    declared schema. Outputs go to ``<out>/recovery_fish.parquet`` and
    ``<out>/recovery_fish_quarantine.parquet``. The checked rows are written once,
    to ``<out>/recovery_fish_checked.parquet``, and both are read from there: range
    partitioning looks at its input twice, and executors may be lost in between.
    """
    checked = _fish_checked(spark, base, fish)
    checked.write.parquet(f"{out}/recovery_fish_checked.parquet")
    checked = spark.read.schema(checked.schema).parquet(f"{out}/recovery_fish_checked.parquet")
    clean = checked.filter(F.col("reason").isNull()).select(*columns_of("recovery_fish"), "run_year")
    quarantine = checked.filter(F.col("reason").isNotNull()).select("id", "expansion_id", "result_type_id", "reason")
    # Range-partitioning on (year, stratum, fish) gives even tasks even with a
    # hot stratum, few files per year, and files sorted by stratum so later
    # scans can skip row groups by expansion_id.
    clean = clean.repartitionByRange("run_year", "expansion_id", "id")
    clean.write.partitionBy("run_year").parquet(f"{out}/recovery_fish.parquet")
    quarantine.write.parquet(f"{out}/recovery_fish_quarantine.parquet")
    loaded = spark.read.schema(clean.schema).parquet(f"{out}/recovery_fish.parquet")
    return loaded.select(*columns_of("recovery_fish"), F.col("run_year").cast("int"))


def _strata_checked(spark: SparkSession, base: str) -> DataFrame:
    exp = read_table(spark, base, "expansion")
    fishery = read_table(spark, base, "fishery_lut").select(
        F.col("id").alias("_fid"), F.col("code").alias("fishery_code")
    )
    species = read_table(spark, base, "species_lut").select(
        F.col("id").alias("_sid"), F.col("cwt_species_code").alias("species_code")
    )
    return (
        exp.join(fishery, exp["fishery_id"] == fishery["_fid"], "left")
        .join(species, exp["species_id"] == species["_sid"], "left")
        .withColumn(
            "reason",
            F.when(F.col("_fid").isNull(), F.lit("unknown_fishery")).when(
                F.col("_sid").isNull(), F.lit("unknown_species")
            ),
        )
    )


def coded_strata(spark: SparkSession, base: str) -> DataFrame:
    """Strata with lookup matches, every column plus fishery_code and species_code."""
    return _strata_checked(spark, base).filter(F.col("reason").isNull()).select(
        *columns_of("expansion"), "fishery_code", "species_code"
    )


def load_expansion_strata(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write coded strata by run year and the unmatched strata to a quarantine; return the strata."""
    checked = _strata_checked(spark, base)
    good = checked.filter(F.col("reason").isNull()).select(*columns_of("expansion"), "fishery_code", "species_code")
    bad = checked.filter(F.col("reason").isNotNull()).select("id", "fishery_id", "species_id", "reason")
    good.write.partitionBy("run_year").parquet(f"{out}/expansion.parquet")
    bad.write.parquet(f"{out}/expansion_quarantine.parquet")
    loaded = spark.read.schema(good.schema).parquet(f"{out}/expansion.parquet")
    return loaded.select(
        *[F.col(c).cast("int") if c == "run_year" else F.col(c) for c in columns_of("expansion")],
        "fishery_code",
        "species_code",
    )
