"""Streamed recounts agree with batch recounts across restarts and late repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagflow import jobs
from tagflow.sources.tables import read_table
from tagflow.streaming.recount import current_counts, current_unpooled_factors, run_count_stream

from .conftest import data_dir
from .helpers import spark_rows


def test_stream_restart_with_repeats_in_later_batches(spark, scratch_dir):
    base = data_dir("sf0.001")
    fish = read_table(spark, base, "recovery_fish")
    source = os.path.join(scratch_dir, "fish-arrivals")
    out = os.path.join(scratch_dir, "count-stream")
    # First delivery: half of the fish, split over several files.
    half = fish.filter(F.abs(F.hash("id")) % 2 == 0)
    half.repartition(3).write.mode("append").parquet(source)
    run_count_stream(spark, base, out, source, max_files_per_trigger=1, refresh_factors=True)
    # Restart: the rest arrives, plus every fish of the first half again.
    fish.filter(F.abs(F.hash("id")) % 2 == 1).unionByName(half).repartition(4).write.mode("append").parquet(source)
    run_count_stream(spark, base, out, source, max_files_per_trigger=2, refresh_factors=True)

    batch = jobs.recovery_counts(spark, base).filter("t1 + t2 + t3 + t4 + t7 + t8 + t9 > 0")
    streamed = current_counts(spark, base, out)
    # The stream covers every stratum, the batch query only those matching the lookups.
    streamed = streamed.join(batch.select("expansion_id"), "expansion_id", "left_semi")
    assert spark_rows(streamed) == spark_rows(batch)
    assert spark_rows(current_unpooled_factors(spark, base, out)) == spark_rows(jobs.unpooled_factor_slice(spark, base))
