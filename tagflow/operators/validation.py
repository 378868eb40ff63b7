"""Checks of the stored state that the expansion rules rely on.

Each finding names the failed check, the table and the row. All checks are
anti-joins or filters over the stored tables, so they scale with the tables and
never collect anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables


def _finding(df: DataFrame, check: str, table: str, key: F.Column) -> DataFrame:
    return df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"), key.alias("row_key"))


def result_key() -> F.Column:
    return F.concat_ws(":", F.col("expansion_id"), F.col("result_type_id"))


def validate_stored_state(tables: Tables) -> DataFrame:
    """Orphan rows, null counts and adjustments below 1.000 in the stored tables."""
    strata = tables.expansion.select(F.col("id").alias("expansion_id"))
    tags = tables.checked_tag.select(F.col("id").alias("checked_tag_id"))
    pools = tables.pooled_expansion.select(F.col("id").alias("pooled_expansion_id"))
    result = tables.recovery_result
    parts = [
        _finding(result.join(strata, "expansion_id", "left_anti"), "orphan_stratum", "recovery_result", result_key()),
        _finding(
            tables.checked_tag.join(strata, "expansion_id", "left_anti"),
            "orphan_stratum",
            "checked_tag",
            F.col("id"),
        ),
        _finding(
            tables.expansion_adjustment.join(strata, "expansion_id", "left_anti"),
            "orphan_stratum",
            "expansion_adjustment",
            F.col("id"),
        ),
        _finding(
            tables.checked_mark.join(tags, "checked_tag_id", "left_anti"),
            "orphan_tag",
            "checked_mark",
            F.col("id"),
        ),
        _finding(
            tables.pooled_adjustment.join(pools, "pooled_expansion_id", "left_anti"),
            "orphan_pool",
            "pooled_adjustment",
            F.col("id"),
        ),
        _finding(result.filter(F.col("recovery_count").isNull()), "null_count", "recovery_result", result_key()),
        _finding(
            tables.pooled_adjustment.filter(F.col("adjustment_qty") < 1),
            "adjustment_floor",
            "pooled_adjustment",
            F.col("id"),
        ),
        _finding(
            tables.expansion_adjustment.filter(F.col("adjustment_qty") < 1),
            "adjustment_floor",
            "expansion_adjustment",
            F.col("id"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
