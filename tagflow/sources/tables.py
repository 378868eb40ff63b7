"""Reading stored tables.

A table lives at ``<base>/<name>.parquet`` (a file or a directory of part files,
the layout Spark writes) or at ``<base>/<name>`` as a directory, for example a
table partitioned by ``run_year``. Every read uses the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from .schemas import INPUT_TABLES, columns_of, schema_of


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema.

    Column order follows the declared schema; a table written partitioned by
    ``run_year`` (which Spark lists last) is put back in its usual layout. Fish
    have no run year of their own: where they are stored by it, it stays as a last
    column, so that jobs can skip other years.
    """
    path = table_path(base, name)
    df = spark.read.schema(schema_of(name)).parquet(path)
    cols = columns_of(name)
    if name == "recovery_fish" and "run_year" in df.columns:
        cols = [*cols, "run_year"]
    return df if df.columns == cols else df.select(*cols)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))


def read_optional_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table that may not exist yet (such as history); empty if absent."""
    try:
        df = read_table(spark, base, name)
        df.schema  # resolves the path
        return df
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, name)


TABLE_NAMES = INPUT_TABLES + ("checked_mark_history",)


class Tables:
    """The stored tables one expansion run reads and rewrites.

    Tables open lazily: a job that touches four tables lists and plans only
    those four. ``Tables.load`` opens them from a folder; keyword frames
    (for example the next state of an earlier run) take precedence.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            loader = self.__dict__["_loader"]
            if loader is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = loader(name)
        return frames[name]

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Tables":
        """Open the tables under ``base``; each is read on first use."""

        def loader(name: str) -> DataFrame:
            if name == "checked_mark_history":
                return read_optional_table(spark, base, name)
            return read_table(spark, base, name)

        return cls(loader)

    def with_(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced by their next state."""
        return Tables(self._loader, **{**self._frames, **frames})

    def names(self) -> list[str]:
        return list(TABLE_NAMES)


# Stored tables written partitioned, and by which columns.
PARTITIONED_TABLES = {"expansion": ["run_year"]}


def write_frame(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a frame as parquet to a new ``path``; one that exists is an error.

    A partitioned write is range-partitioned on the partition columns and the
    row id first: tasks stay even and each task writes one or two partition
    folders, instead of one small file per task and folder.
    """
    if partition_by:
        df.repartitionByRange(*partition_by, "id").write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)


def write_table(df: DataFrame, base: str, name: str) -> DataFrame:
    """Write a next-state table (or any step output) to ``<base>/<name>.parquet`` and read it back.

    Stored tables read back under their declared schema; the strata table is
    written partitioned by ``run_year``.
    """
    path = table_path(base, name)
    write_frame(df, path, PARTITIONED_TABLES.get(name))
    if name in TABLE_NAMES:
        return read_table(df.sparkSession, base, name)
    return df.sparkSession.read.parquet(path)
