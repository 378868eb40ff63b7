"""Code book: the fixed identifiers the expansion rules are written against.

Result types are named by ``result_type_lut.code`` and mark codes by
``mark_lut.code``, so those need no ids here. Categories, clip statuses and the
"tag detected" outcome have no lookup table, so their ids are configuration.
The defaults are the ids used by the catch-sampling database this library
serves; a deployment with other ids passes its own :class:`CodeBook`.
"""

from __future__ import annotations

from dataclasses import dataclass

# Result type codes (result_type_lut.code): 1 decoded, 2 no tag, 3 lost tag,
# 4 unreadable, 7 discrepancy, 8 no snout, 9 blank wire. Codes 5 and 6 are other
# lab outcomes that the recount leaves alone.
COUNTED_RESULT_CODES = ("1", "2", "3", "4", "7", "8", "9")

# Result types that carry an adjustment: 8 no snout, 3 lost tag, 4 unreadable.
ADJUSTMENT_RESULT_CODES = ("8", "3", "4")

# Mark code rules for the adipose clip status: a code starting with "5" is
# clipped (1), "0" not clipped (2), "9" unknown (3), exactly "UNDT" is
# undeterminable (4); any other code has no clip status.
CLIP_PREFIX_RULES = (("5", 1), ("0", 2), ("9", 3))
UNDETERMINABLE_MARK = "UNDT"

# Largest expansion factor that is stored, and the adjustment neutral value.
FACTOR_CAP = "9999.00"


@dataclass(frozen=True)
class CodeBook:
    """Identifiers of categories, clip statuses and the detected-tag outcome."""

    # expansion_category_id values: 1 gets a factor, 2 voluntary recoveries, 3-5 others.
    category_1: str = "183cb1b9-01c4-598e-a0c7-5bee2f17f632"
    category_2: str = "83426204-edf2-b98e-7f31-26b3944217cc"
    category_3: str = "ca67d157-5838-168c-608f-e40deb381d0e"
    category_4: str = "75896354-e6fd-4200-b072-fef56a292e25"
    category_5: str = "24a7122e-2cd8-1270-9615-3d714b78ee02"
    # adipose_clip_status_id values: 1 clipped, 2 not clipped, 3 unknown, 4 undeterminable.
    clip_clipped: str = "10d5f216-9aae-d69d-c1cd-0328a78882b6"
    clip_not_clipped: str = "eae99399-1099-68d5-f945-b5c718c25863"
    clip_unknown: str = "f51588fd-6825-f13c-015a-bacf6916996c"
    clip_undeterminable: str = "ea8ab482-d1e1-55cb-44d9-3342c8156f53"
    # checked_tag.detected_id of a stratum's "tag detected" row.
    tag_detected: str = "d1c29275-0f2c-41cf-98a6-9ce738459b59"
    # create_user written on rows this library inserts.
    run_user: str = "expansion_run"

    @property
    def adjusted_categories(self) -> tuple[str, str]:
        """Categories whose strata get adjustments (1 and 2)."""
        return (self.category_1, self.category_2)

    @property
    def small_categories(self) -> tuple[str, str, str]:
        """Categories 3, 4 and 5, named by the adjustment eligibility rule."""
        return (self.category_3, self.category_4, self.category_5)

    def clip_status_id(self, status: int) -> str:
        return {
            1: self.clip_clipped,
            2: self.clip_not_clipped,
            3: self.clip_unknown,
            4: self.clip_undeterminable,
        }[status]


DEFAULT_CODES = CodeBook()
