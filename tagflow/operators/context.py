"""What one expansion job works on: the tables, the scopes and the code book."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property
from typing import Callable, Iterable, Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..codes import DEFAULT_CODES, CodeBook
from ..sources.tables import Tables

Scope = tuple[int, str, str]
Scopes = Union[None, Iterable[Scope], DataFrame]

SCOPE_DDL = "run_year int, fishery_code string, species_code string"


def scope_frame(spark: SparkSession, scopes: Iterable[Scope]) -> DataFrame:
    """A DataFrame of (run_year, fishery_code, species_code) scope triples."""
    rows = [(int(y), str(f), str(s)) for y, f, s in scopes]
    return spark.createDataFrame(rows, SCOPE_DDL)


@dataclass
class ExpansionContext:
    """Inputs shared by every step of an expansion job.

    ``scopes`` is ``None`` for every run year, fishery and species, a list of
    ``(run_year, fishery_code, species_code)`` triples, or a DataFrame with
    those three columns. Scope is data: one job covers any number of scopes.
    ``run_ts`` stamps history rows and inserted marks, so repeated runs agree.
    """

    tables: Tables
    scopes: Scopes = None
    codes: CodeBook = DEFAULT_CODES
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime(2000, 1, 1))
    _memo: dict = field(default_factory=dict, repr=False, compare=False)

    def memo(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a context-level frame once; later steps reuse the same plan."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def spark(self) -> SparkSession:
        return self.tables.expansion.sparkSession

    def with_tables(self, tables: Tables) -> "ExpansionContext":
        return ExpansionContext(tables, self.scopes, self.codes, self.run_ts)

    @cached_property
    def scope_df(self) -> DataFrame | None:
        if self.scopes is None:
            return None
        if isinstance(self.scopes, DataFrame):
            return self.scopes.select(
                F.col("run_year").cast("int"),
                F.col("fishery_code").cast("string"),
                F.col("species_code").cast("string"),
            )
        return scope_frame(self.spark, list(self.scopes))

    @cached_property
    def scope_years(self) -> list[int] | None:
        """Run years of a literal scope list, pushed to the scan as a filter."""
        if self.scopes is None or isinstance(self.scopes, DataFrame):
            return None
        return sorted({int(s[0]) for s in self.scopes})

    @cached_property
    def coded_strata(self) -> DataFrame:
        """Every stratum with a fishery and species lookup match, with their codes."""
        fishery = self.tables.fishery_lut.select(
            F.col("id").alias("_fishery_id"), F.col("code").alias("fishery_code")
        )
        species = self.tables.species_lut.select(
            F.col("id").alias("_species_id"),
            F.col("cwt_species_code").alias("species_code"),
        )
        exp = self.tables.expansion
        if self.scope_years is not None:
            exp = exp.filter(F.col("run_year").isin(self.scope_years))
        return (
            exp.join(fishery, exp["fishery_id"] == fishery["_fishery_id"])
            .join(species, exp["species_id"] == species["_species_id"])
            .drop("_fishery_id", "_species_id")
        )

    @cached_property
    def strata(self) -> DataFrame:
        """In-scope strata of every category: expansion columns plus scope codes."""
        coded = self.coded_strata
        if self.scope_df is None:
            return coded
        return coded.join(
            self.scope_df, ["run_year", "fishery_code", "species_code"], "left_semi"
        )

    @cached_property
    def result_types(self) -> DataFrame:
        """result_type_lut as (result_type_id, type_code)."""
        return self.tables.result_type_lut.select(
            F.col("id").alias("result_type_id"), F.col("code").alias("type_code")
        )

    @cached_property
    def result_type_cells(self):
        """Every row of result_type_lut as an array of (result_type_id, type_code), to explode."""
        cells = F.collect_list(F.struct("result_type_id", "type_code"))
        return self.result_types.agg(cells.alias("cells")).scalar()

    def category_in(self, *categories: str):
        return F.col("expansion_category_id").isin(list(categories))

    @property
    def adjusted(self):
        """Predicate for categories 1 and 2, the strata that get adjustments."""
        return self.category_in(*self.codes.adjusted_categories)

    @property
    def category_1(self):
        return F.col("expansion_category_id") == F.lit(self.codes.category_1)
