"""Declared schemas of the stored tables.

Every table is read with its declared schema, never inferred, so a file with a
drifted type fails at the scan instead of producing silently different numbers.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

TABLE_DDL = {
    "expansion": (
        "id string, pooled_expansion_id string, run_year int, fishery_id string, "
        "species_id string, run_id string, time_period_number int, "
        "time_period_type_id string, expansion_location_code string, maturity_id string, "
        "sampled_mark_id string, expansion_category_id string, detect_method_id string, "
        "sampled_length_range_number int, expansion_level_number int, "
        "selective_fishery_type_id string, sample_agency_id string, catch_count bigint, "
        "catch_coefficient_of_variation_qty decimal(5,2), tag_checked_count bigint, "
        "mark_checked_count bigint, snout_count bigint, awareness_qty decimal(7,3), "
        "expansion_factor_qty decimal(6,2), "
        "expansion_factor_coefficient_of_variation_qty decimal(5,2), "
        "pooled_data_indicator boolean, data_completeness_id string, "
        "sample_pst_indicator boolean, sample_pst_datetime timestamp, comment_txt string"
    ),
    "recovery_fish": (
        "id string, expansion_id string, result_type_id string, external_mark_id string, "
        "tag_code string, recovery_datetime timestamp, lab_entry_datetime timestamp"
    ),
    "recovery_result": "expansion_id string, result_type_id string, recovery_count bigint",
    "checked_tag": "id string, expansion_id string, detected_id string",
    "checked_mark": (
        "id string, checked_tag_id string, adipose_clip_status_id string, fish_count bigint, "
        "create_datetime timestamp, create_user string, modify_datetime timestamp, "
        "modify_user string"
    ),
    "checked_mark_history": (
        "checked_mark_id string, checked_tag_id string, adipose_clip_status_id string, "
        "fish_count bigint, create_datetime timestamp, create_user string, "
        "modify_datetime timestamp, modify_user string, create_history_datetime timestamp"
    ),
    "pooled_expansion": (
        "id string, period_begin_number int, period_end_number int, "
        "pooled_catch_count bigint, pooled_tag_checked_count bigint, "
        "pooled_catch_coefficient_of_variation_qty decimal(5,2)"
    ),
    "pooled_adjustment": (
        "id string, pooled_expansion_id string, result_type_id string, "
        "adjustment_qty decimal(7,3)"
    ),
    "expansion_adjustment": (
        "id string, expansion_id string, result_type_id string, adjustment_qty decimal(7,3)"
    ),
    "fishery_lut": "id string, code string, description string",
    "species_lut": "id string, cwt_species_code string, common_name string",
    "result_type_lut": "id string, code string, description string",
    "mark_lut": "id string, code string, description string",
}

# Tables a run reads; checked_mark_history is optional and starts empty.
INPUT_TABLES = (
    "expansion",
    "recovery_fish",
    "recovery_result",
    "checked_tag",
    "checked_mark",
    "pooled_expansion",
    "pooled_adjustment",
    "expansion_adjustment",
    "fishery_lut",
    "species_lut",
    "result_type_lut",
    "mark_lut",
)

def schema_of(name: str) -> StructType:
    """The declared StructType of a stored table (needs an active session)."""
    return StructType.fromDDL(TABLE_DDL[name])


def columns_of(name: str) -> list[str]:
    """Column names of a stored table, in declared order."""
    parts = re.split(r",\s*(?![^()]*\))", TABLE_DDL[name])
    return [p.split()[0] for p in parts]
