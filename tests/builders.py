"""Small hand-built tables for rule tests.

All ids and rows here are made up for the tests. Lookups hold one fishery
(code 41), one species (code 1), the nine result types (ids R1 ... R9 with codes
'1' ... '9') and a few mark codes; categories, clip statuses and the detected
outcome use the default code book.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from tagflow.codes import DEFAULT_CODES as CB
from tagflow.sources.schemas import TABLE_DDL
from tagflow.sources.tables import Tables

C1, C2, C3 = CB.category_1, CB.category_2, CB.category_3
K1, K2, K3, K4 = CB.clip_clipped, CB.clip_not_clipped, CB.clip_unknown, CB.clip_undeterminable
DET = CB.tag_detected
T0 = dt.datetime(2020, 1, 1)

LOOKUPS = {
    "fishery_lut": [("F1", "41", "net"), ("F2", "42", "troll")],
    "species_lut": [("S1", "1", "chinook"), ("S4", "4", "coho")],
    "result_type_lut": [(f"R{i}", str(i), f"type {i}") for i in range(1, 10)],
    "mark_lut": [
        ("M5", "5000", "clipped"), ("M0", "0000", "not clipped"), ("M9", "9000", "unknown"),
        ("MU", "UNDT", "undeterminable"), ("MX", "1000", "other"), ("ML", "undt", "lower case"),
    ],
}


def stratum(id_, *, pool=None, year=2018, fishery="F1", species="S1", period=1, category=C1,
            catch=1000, sample=200, snouts=None, marks=None, awareness=None, factor=None, flag=False):
    """One expansion row; unlisted columns are null."""
    row = dict.fromkeys(
        ["run_id", "time_period_type_id", "expansion_location_code", "maturity_id", "sampled_mark_id",
         "detect_method_id", "sampled_length_range_number", "expansion_level_number",
         "selective_fishery_type_id", "sample_agency_id", "catch_coefficient_of_variation_qty",
         "expansion_factor_coefficient_of_variation_qty", "data_completeness_id",
         "sample_pst_indicator", "sample_pst_datetime", "comment_txt"]
    )
    row.update(
        id=id_, pooled_expansion_id=pool, run_year=year, fishery_id=fishery, species_id=species,
        time_period_number=period, expansion_category_id=category, catch_count=catch,
        tag_checked_count=sample, mark_checked_count=marks, snout_count=snouts,
        awareness_qty=None if awareness is None else Decimal(awareness),
        expansion_factor_qty=None if factor is None else Decimal(factor), pooled_data_indicator=flag,
    )
    return row


def fish(expansion_id, type_id, mark_id="M5", n=1, prefix=None, tag=None):
    """``n`` distinct fish of one stratum, type and mark."""
    prefix = prefix or f"{expansion_id}-{type_id}-{mark_id}"
    return [
        dict(id=f"{prefix}-{i}", expansion_id=expansion_id, result_type_id=type_id, external_mark_id=mark_id,
             tag_code=tag, recovery_datetime=T0, lab_entry_datetime=T0)
        for i in range(n)
    ]


def make_tables(spark: SparkSession, **rows) -> Tables:
    """Tables from lists of dicts (or tuples); missing tables are empty, lookups default."""
    frames = {}
    for name in list(TABLE_DDL):
        data = rows.get(name, LOOKUPS.get(name, []))
        ddl = TABLE_DDL[name]
        cols = [c.split()[0] for c in ddl.replace("decimal(7,3)", "d").replace("decimal(6,2)", "d")
                .replace("decimal(5,2)", "d").split(", ")]
        tuples = [tuple(r[c] for c in cols) if isinstance(r, dict) else tuple(r) for r in data]
        frames[name] = spark.createDataFrame(tuples, ddl)
    return Tables(**frames)
