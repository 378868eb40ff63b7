"""Reading and writing the stored tables over JDBC (for example PostgreSQL).

The stored tables often live in a relational database. These helpers read a
table with its declared column types and in parallel: strata-keyed tables can
be split into one partition per run year with ``predicates``, so each executor
pulls its own slice. Writes go to a new table (or append), never in place; the
next state of a run is published as a whole, like the Parquet path.
The JDBC driver jar of the database must be on the Spark classpath.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_DDL, columns_of


def year_predicates(years: Iterable[int], column: str = "run_year") -> list[str]:
    """One WHERE clause per run year, for a partitioned JDBC read."""
    return [f"{column} = {int(y)}" for y in years]


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    schema: str = "",
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read ``<schema>.<name>`` with the declared column types.

    ``predicates`` splits the read into one partition per clause; without it
    the table is read by one task, which suits only the small lookups.
    """
    table = f"{schema}.{name}" if schema else name
    props = dict(properties)
    props["customSchema"] = TABLE_DDL[name]
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns_of(name))


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "errorifexists") -> None:
    """Write a next-state table to a new database table (or append with ``mode='append'``)."""
    df.write.jdbc(url, table, mode=mode, properties=properties)
