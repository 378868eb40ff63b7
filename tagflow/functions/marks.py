"""Adipose clip status of an external mark code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..codes import CLIP_PREFIX_RULES, UNDETERMINABLE_MARK, CodeBook


def clip_status(code: Column) -> Column:
    """1 clipped, 2 not clipped, 3 unknown, 4 undeterminable, else null.

    Matching is case-sensitive on the code as stored, without trimming.
    """
    expr = None
    for prefix, status in CLIP_PREFIX_RULES:
        cond = code.startswith(prefix)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.when(code == F.lit(UNDETERMINABLE_MARK), F.lit(4)).cast("int")


def clip_status_id(status: Column, codes: CodeBook) -> Column:
    """The code-book ``adipose_clip_status_id`` of a clip status number."""
    expr = F.when(status == 1, F.lit(codes.clip_status_id(1)))
    for s in (2, 3, 4):
        expr = expr.when(status == s, F.lit(codes.clip_status_id(s)))
    return expr
