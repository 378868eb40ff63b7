"""Intermediate tables of a job, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ..plans.run import shared_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: losing an executor later repeats only what reads the table.
    """
    spark = frame.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/llm-{name}-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until the frame has no such column (in any case)."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def widened(frame: DataFrame, **fields: str | DataType) -> StructType:
    """The frame's schema with fields added at its end."""
    schema = StructType(list(frame.schema.fields))
    for name, kind in fields.items():
        schema.add(name, kind)
    return schema


def sampled(rows: DataFrame, most: int, seed: int, *key: str) -> DataFrame:
    """At most so many rows, always the same ones: those whose key has the lowest hashes.

    A threshold from the number of rows leaves out nearly all others first, so that tasks
    together pass on about twice as many rows as are wanted, however many tasks there are.
    """
    place = F.xxhash64(F.lit(seed), *key)
    total, wanted = rows.count(), 2 * most + 100
    if total > wanted:
        rows = rows.filter(place < F.lit(wanted * 2**64 // total - 2**63))
    return rows.orderBy(place, *key).limit(most)
