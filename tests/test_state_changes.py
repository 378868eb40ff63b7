"""Write rules: each stored-versus-recounted case gives the documented change."""

from __future__ import annotations

from decimal import Decimal

from tagflow.operators import adjustments as adj
from tagflow.operators import counts, pools, reconcile
from tagflow.operators.context import ExpansionContext

from .builders import C1, C2, DET, K1, K2, T0, fish, make_tables, stratum


def rowset(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_result_insert_update_delete_and_null(spark):
    tables = make_tables(
        spark,
        expansion=[stratum("E1"), stratum("E2", year=2019)],
        recovery_fish=fish("E1", "R1", n=3) + fish("E1", "R2", n=3) + fish("E1", "R4", n=3) + fish("E1", "R7", n=3),
        recovery_result=[
            ("E1", "R2", 2),     # stored 2, recount 3 -> update
            ("E1", "R3", 2),     # stored 2, recount 0 -> delete
            ("E1", "R4", 3),     # equal -> nothing
            ("E1", "R7", None),  # stored null, recount 3 -> update, no duplicate row
            ("E1", "R8", None),  # stored null, recount 0 -> update to 0
            ("E1", "R5", 7),     # other type -> untouched
            ("E2", "R1", 9),     # out of scope -> untouched
        ],
    )
    ctx = ExpansionContext(tables, scopes=[(2018, "41", "1")])
    c = counts.stratum_fish_counts(ctx)
    changes = rowset(reconcile.sync_results(c, tables.recovery_result, ctx), "action", "result_type_id", "old_count", "new_count")
    assert changes == [
        ("delete", "R3", 2, 0), ("insert", "R1", None, 3), ("update", "R2", 2, 3),
        ("update", "R7", None, 3), ("update", "R8", None, 0),
    ]
    nxt = rowset(reconcile.next_results(c, tables.recovery_result, ctx), "expansion_id", "result_type_id", "recovery_count")
    assert nxt == [
        ("E1", "R1", 3), ("E1", "R2", 3), ("E1", "R4", 3), ("E1", "R5", 7), ("E1", "R7", 3),
        ("E1", "R8", 0), ("E2", "R1", 9),
    ]


def test_repeated_deliveries_count_once(spark):
    rows = fish("E1", "R1", n=2)
    tables = make_tables(spark, expansion=[stratum("E1")], recovery_fish=rows + rows[:1] + rows[:1])
    ctx = ExpansionContext(tables)
    assert counts.stratum_fish_counts(ctx).collect()[0].t1 == 2


def test_tag_deleted_with_its_marks_when_no_classified_fish(spark):
    tables = make_tables(
        spark,
        expansion=[stratum("E1")],
        recovery_fish=fish("E1", "R1", mark_id="MX", n=2) + fish("E1", "R1", mark_id="ML"),  # no clip status
        checked_tag=[("T1", "E1", DET), ("T2", "E1", "OTHER")],
        checked_mark=[("M1", "T1", K1, 2, T0, "u", None, None), ("M2", "T2", K1, 1, T0, "u", None, None)],
    )
    ctx = ExpansionContext(tables)
    c = counts.stratum_fish_counts(ctx)
    assert rowset(reconcile.delete_empty_tags(c, ctx), "table_name", "id") == [("checked_mark", "M1"), ("checked_tag", "T1")]
    tags, marks, history = reconcile.next_tags_and_marks(c, ctx)
    assert rowset(tags, "id") == [("T2",)]
    assert rowset(marks, "id") == [("M2",)]
    assert rowset(history, "checked_mark_id", "fish_count") == [("M1", 2)]


def test_new_tag_and_mark_then_same_ids_on_rerun(spark):
    tables = make_tables(spark, expansion=[stratum("E1")], recovery_fish=fish("E1", "R1", mark_id="M5", n=2))
    ctx = ExpansionContext(tables)
    c = counts.stratum_fish_counts(ctx)
    tags, marks, history = reconcile.next_tags_and_marks(c, ctx)
    t = tags.collect()
    m = marks.collect()
    assert len(t) == 1 and t[0].detected_id == DET and t[0].expansion_id == "E1"
    assert [(r.checked_tag_id, r.adipose_clip_status_id, r.fish_count) for r in m] == [(t[0].id, K1, 2)]
    assert history.count() == 0
    tags2, marks2, _ = reconcile.next_tags_and_marks(c, ctx)
    assert tags2.collect()[0].id == t[0].id and marks2.collect()[0].id == m[0].id


def test_new_mark_attaches_to_existing_tag_and_update_writes_history(spark):
    tables = make_tables(
        spark,
        expansion=[stratum("E1"), stratum("E2")],
        recovery_fish=fish("E1", "R1", "M5", n=2) + fish("E1", "R2", "M0", n=1) + fish("E2", "R1", "M5", n=5),
        checked_tag=[("T1", "E1", DET), ("T2", "E2", DET)],
        checked_mark=[
            ("M1", "T1", K1, 2, T0, "u", None, None),
            ("M2", "T2", K1, 2, T0, "u", None, None),
            ("M3", "T2", K2, 1, T0, "u", None, None),
        ],
    )
    ctx = ExpansionContext(tables)
    c = counts.stratum_fish_counts(ctx)
    changes = rowset(reconcile.sync_checked_marks(c, ctx), "action", "expansion_id", "adipose_clip_status_id", "old_count", "new_count")
    assert changes == [
        ("delete", "E2", K2, 1, 0), ("insert", "E1", K2, None, 1), ("update", "E2", K1, 2, 5),
    ]
    tags, marks, history = reconcile.next_tags_and_marks(c, ctx)
    assert tags.count() == 2
    got = rowset(marks, "checked_tag_id", "adipose_clip_status_id", "fish_count")
    assert got == [("T1", K1, 2), ("T1", K2, 1), ("T2", K1, 5)]
    assert rowset(history, "checked_mark_id", "fish_count") == [("M2", 2), ("M3", 1)]


def test_adjustment_insert_update_delete_and_purge(spark):
    tables = make_tables(
        spark,
        expansion=[stratum("A"), stratum("B"), stratum("C"), stratum("D", category=C2), stratum("P1", pool="P", flag=True),
                   stratum("P2", pool="P", flag=True, year=2001)],
        recovery_result=[
            ("A", "R1", 8), ("A", "R3", 2),            # adj3 = 1.250 new -> insert
            ("B", "R1", 8), ("B", "R3", 2),            # stored 1.100 -> update to 1.250
            ("C", "R1", 8), ("C", "R2", 1),            # no losses -> purge every stored row
            ("P1", "R1", 6), ("P1", "R3", 1), ("P2", "R1", 2), ("P2", "R2", 1), ("P2", "R8", 2),  # pool counts
        ],
        expansion_adjustment=[
            ("XB", "B", "R3", Decimal("1.100")),
            ("XC3", "C", "R3", Decimal("1.100")),
            ("XC5", "C", "R5", Decimal("1.300")),
            ("XD", "D", "R4", Decimal("1.100")),      # no results at all -> delete
        ],
        pooled_adjustment=[("PA", "P", "R4", Decimal("1.100"))],
    )
    ctx = ExpansionContext(tables, scopes=[(2018, "41", "1")])
    changes = rowset(adj.public_change_set(adj.adjustment_change_set(tables.recovery_result, ctx)),
                     "action", "owner_kind", "owner_id", "result_type_id", "old_qty", "new_qty")
    assert changes == [
        ("delete", "pool", "P", "R4", Decimal("1.100"), None),
        ("delete", "stratum", "C", "R3", Decimal("1.100"), None),
        ("delete", "stratum", "C", "R5", Decimal("1.300"), None),
        ("delete", "stratum", "D", "R4", Decimal("1.100"), None),
        ("insert", "pool", "P", "R3", None, Decimal("1.125")),
        ("insert", "pool", "P", "R8", None, Decimal("1.200")),
        ("insert", "stratum", "A", "R3", None, Decimal("1.250")),
        ("update", "stratum", "B", "R3", Decimal("1.100"), Decimal("1.250")),
    ]
    changes = adj.adjustment_change_set(tables.recovery_result, ctx)
    pooled = adj.apply_adjustment_changes(tables.pooled_adjustment, changes, adj.POOL, "pooled_expansion_id", "pooled_adjustment")
    own = adj.apply_adjustment_changes(tables.expansion_adjustment, changes, adj.STRATUM, "expansion_id", "expansion_adjustment")
    assert rowset(own, "expansion_id", "result_type_id", "adjustment_qty") == [
        ("A", "R3", Decimal("1.250")), ("B", "R3", Decimal("1.250")),
    ]
    assert [r.id for r in own.collect() if r.expansion_id == "B"] == ["XB"]
    assert rowset(pooled, "pooled_expansion_id", "result_type_id", "adjustment_qty") == [
        ("P", "R3", Decimal("1.125")), ("P", "R8", Decimal("1.200")),
    ]


def test_pool_refresh_is_blocked_per_scope(spark):
    tables = make_tables(
        spark,
        expansion=[
            stratum("A1", pool="PA", flag=True, period=3, catch=100, sample=10),
            stratum("A2", pool="PA", flag=True, period=5, catch=None, sample=30),
            stratum("B1", pool="PB", flag=True, year=2019, catch=50, sample=5),
            stratum("B2", pool=None, flag=True, year=2019),        # flag error blocks 2019
            stratum("C1", pool="PC", flag=True, year=2020),        # PC has no row: blocks 2020
            stratum("D1", pool="PD", flag=True, year=2021), stratum("D2", pool="PD", flag=False, year=2022, category=C2),
        ],
        pooled_expansion=[
            ("PA", None, None, None, None, None),                   # all-null placeholder
            ("PB", 1, 1, 1, 1, Decimal("0.10")),
            ("PD", 1, 1, 1, 1, Decimal("0.10")),
        ],
    )
    ctx = ExpansionContext(tables)
    blocked = rowset(pools.blocked_pool_scopes(ctx), "run_year", "flag_errors", "missing_pools", "blocked")
    assert blocked == [(2018, 0, 0, False), (2019, 1, 0, True), (2020, 0, 1, True), (2021, 0, 0, False), (2022, 1, 0, True)]
    nxt = rowset(pools.refresh_pool_totals(ctx), "id", "period_begin_number", "period_end_number",
                 "pooled_catch_count", "pooled_tag_checked_count")
    assert nxt == [("PA", 3, 5, 100, 40), ("PB", 1, 1, 1, 1), ("PD", 1, 1, 1, 1)]
    findings = rowset(pools.check_missing_pool(ctx), "check", "run_year", "pooled_expansion_id")
    assert findings == [("missing_pool", 2020, "PC"), ("pool_spans_scopes", 2021, "PD"), ("pool_spans_scopes", 2022, "PD")]


def test_strata_without_lookup_match_are_never_in_scope(spark):
    tables = make_tables(spark, expansion=[stratum("E1"), stratum("E2", fishery="NOPE")],
                         recovery_fish=fish("E2", "R1"))
    ctx = ExpansionContext(tables)
    assert rowset(counts.stratum_fish_counts(ctx), "expansion_id") == [("E1",)]
