"""Tag estimates with counts worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from tagflow.operators.context import ExpansionContext
from tagflow.operators.counts import pooled_tag_estimates

from .builders import fish, make_tables, stratum


def test_pooled_tags_are_scaled_with_their_members_factors(spark):
    caught = fish("A", "R1", n=3, tag="010203") + fish("B", "R1", n=2, tag="010203")
    caught += fish("A", "R1", n=1, tag="040506", prefix="other") + fish("C", "R1", n=2, tag="040506")
    caught += fish("A", "R2", n=5, tag="010203") + fish("A", "R1", n=4, prefix="untagged")  # not decoded
    caught += caught[:2] + fish("ALONE", "R1", n=1, tag="010203")  # delivered twice, and outside of any pool
    strata = [stratum("A", pool="P"), stratum("B", pool="P"), stratum("C", pool="P"), stratum("ALONE")]
    ctx = ExpansionContext(make_tables(spark, expansion=strata, recovery_fish=caught))
    members = ctx.tables.expansion.filter("pooled_expansion_id is not null")
    computed = spark.createDataFrame([("A", Decimal("1.50")), ("B", Decimal("4.00"))], "expansion_id string, expansion_factor_qty decimal(6,2)")
    found = {tuple(r) for r in pooled_tag_estimates(ctx, members, computed).collect()}
    # 3 * 1.5 + 2 * 4; C has no factor, so the other code has no estimate.
    assert found == {("P", "010203", 5, Decimal("12.50")), ("P", "040506", 3, None)}
