"""The whole expansion run as a sequence of restartable stages.

Stages run in the order the rules depend on each other:

1. ``results``     recount fish by result type and clip status; next ``recovery_result``.
2. ``marks``       next ``checked_tag`` and ``checked_mark``, with history rows.
3. ``pools``       pool findings and the next ``pooled_expansion``.
4. ``adjustments`` adjustments from the new results; both adjustment tables; empty
                   results purged.
5. ``strata``      factors from the new pools and adjustments, snout counts from the
                   final results; the next ``expansion``, partitioned by ``run_year``.
6. ``audit``       changed strata, the old-against-new report, all findings and the
                   net change set of every table, joined from what the stages changed.

Every stage writes its outputs under the run folder and later stages read them
back from there. That cuts the lineage at each stage (a lost executor only
recomputes the current stage) and makes the run resumable: a stage whose
completion marker exists is skipped, if scopes, codes, tables and run time are
the same (otherwise the run is refused), and since inserted ids derive from
natural keys and the run time is a parameter, a resumed run writes the same
tables as an uninterrupted one. Each attempt at a stage writes to a folder of its
own, so nothing is ever replaced. ``<run>/manifest.parquet`` lists the paths of the
next-state tables and reports; it is written last, so readers never see part of a run.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..codes import DEFAULT_CODES, CodeBook
from ..operators import adjustments as adj
from ..operators import audit, counts, factors, pools, reconcile, stored
from ..operators.context import ExpansionContext, Scopes
from ..sources.tables import PARTITIONED_TABLES, Tables, read_table, write_frame
from .diff import adjustment_changes, history_inserts, keyed, result_changes, strata_changes

STAGES = ("results", "marks", "pools", "adjustments", "strata", "audit")

# Stage that writes the final version of each next-state table.
FINAL_TABLES = {
    "recovery_result": "adjustments",
    "checked_tag": "marks",
    "checked_mark": "marks",
    "checked_mark_history": "marks",
    "pooled_expansion": "pools",
    "pooled_adjustment": "adjustments",
    "expansion_adjustment": "adjustments",
    "expansion": "strata",
}
REPORTS = ("changes", "change_report", "changed_strata", "findings")
PARTITION_BY = PARTITIONED_TABLES
WRITERS = 4  # outputs of a stage written at a time

class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a stage (used to rehearse restarts)."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings.

    On a cluster it must be set (``spark.checkpoint.dir``); a local-mode session
    without one gets a private temporary folder, since there all tasks share
    one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext (Spark Connect)
        sc = None
    if sc is not None:
        path = sc.getCheckpointDir() or path
        if not path and sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagflow-checkpoints-"))
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("No shared folder: set spark.checkpoint.dir or pass an output folder")
    return path


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/expansion-{label}-{uuid.uuid4().hex[:12]}"


@dataclass
class ExpansionRun:
    """Where a run writes, and how to read what it wrote."""

    spark: SparkSession
    inputs: Tables
    out: str
    _attempts: dict[str, str] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"

    def stage_dir(self, stage: str) -> str:
        """The folder of the stage's finished attempt, or else of a new one."""
        if stage not in self._attempts and not self.done(stage):
            self._attempts[stage] = uuid.uuid4().hex[:12]
        return self.path(f"{stage}/{self._attempts[stage]}")

    def output_path(self, stage: str, name: str) -> str:
        return f"{self.stage_dir(stage)}/{name}.parquet"

    def done(self, stage: str) -> bool:
        """A stage is done once an attempt's marker is readable, which is written after all its outputs."""
        marker = self._stored(self.path(f"{stage}/*/done.parquet"))
        if marker is not None:
            self._attempts[stage] = marker["attempt"]
        return marker is not None

    def mark_done(self, stage: str) -> None:
        path = self.output_path(stage, "done")
        self.spark.createDataFrame([(self._attempts[stage],)], "attempt string").coalesce(1).write.parquet(path)

    def publish(self) -> None:
        """List the next-state tables and reports of a complete run in its manifest."""
        if self._stored(self.path("manifest.parquet")) is None:
            outputs = FINAL_TABLES | dict.fromkeys(REPORTS, "audit")
            rows = [(name, self.output_path(stage, name)) for name, stage in outputs.items()]
            listed = self.spark.createDataFrame(rows, "table_name string, path string")
            listed.coalesce(1).write.mode("append").parquet(self.path("manifest.parquet"))

    def _stored(self, path: str):
        """The first row of a table of the run, or None if it isn't written yet."""
        try:
            return self.spark.read.parquet(path).first()
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def settle(self, settings: str, run_ts: dt.datetime | None) -> dt.datetime:
        """Store what the run works on, or check that a resumed run works on the same; returns its time."""
        path = self.path("settings.parquet")
        stored = self._stored(path)
        if stored is None:
            run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
            row = self.spark.createDataFrame([(settings, run_ts.isoformat())], "settings string, run_ts string")
            row.coalesce(1).write.mode("append").parquet(path)
            return run_ts
        if stored["settings"] != settings or run_ts not in (None, dt.datetime.fromisoformat(stored["run_ts"])):
            raise ValueError(f"The run in {self.out} has other scopes, codes, tables or time: resume it with the same, or use a new folder")
        return dt.datetime.fromisoformat(stored["run_ts"])

    def write(self, stage: str, name: str, df: DataFrame) -> None:
        write_frame(df, self.output_path(stage, name), PARTITION_BY.get(name))

    def read(self, stage: str, name: str) -> DataFrame:
        path = self.output_path(stage, name)
        if name in FINAL_TABLES:
            base = path.rsplit("/", 1)[0]
            return read_table(self.spark, base, name)
        return self.spark.read.parquet(path)

    def next_tables(self) -> Tables:
        """The run's next-state tables, with fish and lookups as the run read them."""
        frames = {name: self.read(stage, name) for name, stage in FINAL_TABLES.items()}
        return self.inputs.with_(**frames)

    def complete(self) -> bool:
        return self.done(STAGES[-1])


def run_expansion(
    spark: SparkSession,
    base: str | None = None,
    out: str | None = None,
    scopes: Scopes = None,
    codes: CodeBook = DEFAULT_CODES,
    run_ts: dt.datetime | None = dt.datetime(2000, 1, 1),
    stop_after: str | None = None,
    tables: Tables | None = None,
) -> ExpansionRun:
    """Run (or resume) the whole expansion for ``scopes`` and write every next-state table.

    ``base`` holds the stored tables; ``out`` is the run folder (a fresh one
    under the shared checkpoint folder when omitted). Rows outside the scopes
    are carried over unchanged. ``stop_after`` stops once that stage is
    written, as a job would stop if interrupted; calling again resumes.
    ``tables`` replaces ``base`` when the inputs are already open, for example
    the next state of an earlier run. ``run_ts`` stamps new rows; None takes the
    current time when the run starts and the same one when it is resumed.
    """
    original = Tables.load(spark, base) if tables is None else tables
    run = ExpansionRun(spark, original, out or new_run_dir(spark))
    run_ts = run.settle(f"{base}; {_scope_text(scopes)}; {codes}", run_ts)
    ctx0 = ExpansionContext(original, scopes, codes, run_ts)

    _run_stages(run, ctx0, stop_after)
    run.publish()
    return run


def _scope_text(scopes: Scopes) -> str:
    """Tells one set of scopes from another."""
    if isinstance(scopes, DataFrame):
        keys = scopes.select("run_year", "fishery_code", "species_code").distinct()
        row = keys.agg(F.count("*"), F.sum(F.xxhash64(*keys.columns).cast("decimal(38,0)"))).first()
        return f"{row[0]} scopes {row[1]}"
    return "all" if scopes is None else repr(sorted({(int(y), str(f), str(s)) for y, f, s in scopes}))


def _run_stages(run: ExpansionRun, ctx0: ExpansionContext, stop_after: str | None) -> None:
    for stage in STAGES:
        if not run.done(stage):
            shared: list[DataFrame] = []
            outputs = _build_stage(stage, run, ctx0, shared)
            try:
                _write_outputs(run, stage, outputs)
            finally:
                for df in shared:
                    df.unpersist()
        if stage == stop_after:
            raise RunStopped(stage)


def _write_outputs(run: ExpansionRun, stage: str, outputs: dict[str, DataFrame]) -> None:
    """Write a stage's outputs, and then its marker.

    Some outputs are written at a time: most are small, and one alone leaves executors idle.
    """
    run.stage_dir(stage)  # names this attempt's folder once, before writers ask for it
    with ThreadPoolExecutor(WRITERS) as writers:
        for written in [writers.submit(run.write, stage, name, df) for name, df in outputs.items()]:
            written.result()
    run.mark_done(stage)


def _build_stage(
    stage: str, run: ExpansionRun, ctx0: ExpansionContext, shared: list[DataFrame]
) -> dict[str, DataFrame]:
    """The outputs of one stage. Frames several outputs reuse are persisted and
    listed in ``shared`` (a lost executor recomputes them from their lineage)."""

    def keep(df: DataFrame) -> DataFrame:
        shared.append(df.persist())
        return df

    t0 = ctx0.tables
    if stage == "results":
        fish_counts = counts.stratum_fish_counts(ctx0)
        return {"fish_counts": fish_counts}

    fish_counts = run.read("results", "fish_counts")

    if stage == "marks":
        # The steps below compare tags and marks with the same recount; Spark reads equal frames from the kept ones.
        keep(reconcile.mark_pairs(fish_counts, ctx0))
        for emptied in reconcile.empty_tag_rows(fish_counts, ctx0):
            keep(emptied)
        keep(reconcile.insert_checked_tags(fish_counts, ctx0))
        cells = reconcile.result_count_changes(fish_counts, t0.recovery_result, ctx0)
        new_marks = keep(reconcile.inserted_marks(fish_counts, ctx0))
        tags, marks, history = reconcile.next_tags_and_marks(fish_counts, ctx0)
        history = keep(history)
        return {
            "checked_tag": tags,
            "checked_mark": marks,
            "result_changes": cells,
            "history_appended": history,
            "net_changes": keyed("checked_tag", reconcile.tag_changes(fish_counts, ctx0), "id")
            .unionByName(keyed("checked_mark", reconcile.mark_changes(fish_counts, new_marks, ctx0), "id"))
            .unionByName(history_inserts(history)),
            "checked_mark_history": t0.checked_mark_history.unionByName(history),
        }

    if stage == "pools":
        return {
            "pooled_expansion": pools.refresh_pool_totals(ctx0),
            "pool_findings": pools.check_pool_flag(ctx0).unionByName(pools.check_missing_pool(ctx0)),
            "blocked_scopes": pools.blocked_pool_scopes(ctx0),
            "net_changes": keyed("pooled_expansion", pools.pool_changes(ctx0), "id"),
        }

    if stage == "adjustments":
        recount = keep(reconcile.sync_results(fish_counts, t0.recovery_result, ctx0))
        return _adjustment_outputs(ctx0, recount, keep)

    if stage == "strata":
        ctx = ctx0.with_tables(
            t0.with_(
                pooled_expansion=run.read("pools", "pooled_expansion"),
                pooled_adjustment=run.read("adjustments", "pooled_adjustment"),
                expansion_adjustment=run.read("adjustments", "expansion_adjustment"),
                recovery_result=run.read("adjustments", "recovery_result"),
            )
        )
        tt = ctx.tables
        computed = keep(
            factors.computed_factors(ctx, tt.pooled_expansion, tt.pooled_adjustment, tt.expansion_adjustment)
        )
        snouts = keep(audit.snout_changes(ctx, tt.recovery_result))
        expansion = audit.apply_snout_counts(factors.apply_factors(t0.expansion, computed), snouts)
        findings = (
            factors.check_pool_catch_sample(ctx, tt.pooled_expansion)
            .unionByName(factors.check_pooled_awareness(ctx, tt.pooled_expansion))
            .unionByName(factors.check_unpooled_has_pool_id(ctx))
        )
        changed = keep(factors.update_factors(computed, ctx))
        return {
            "expansion": expansion,
            "net_changes": strata_changes(changed, snouts),
            "factor_changes": changed,
            "snout_changes": snouts,
            "factor_findings": findings,
        }

    if stage == "audit":
        after = run.next_tables()
        ctx_after = ctx0.with_tables(after)
        before_snap = keep(audit.strata_snapshot(ctx0))
        after_snap = keep(audit.strata_snapshot(ctx_after))
        changes = [run.read(earlier, "net_changes") for earlier in ("marks", "pools", "adjustments", "strata")]
        findings = (
            run.read("pools", "pool_findings")
            .unionByName(run.read("strata", "factor_findings"))
            .unionByName(_floor_findings(run.read("adjustments", "adjustment_findings")))
            .distinct()
        )
        return {
            "changed_strata": audit.changed_strata(before_snap, after_snap),
            "change_report": audit.change_report(before_snap, after_snap, ctx0.strata),
            "changes": reduce(DataFrame.unionByName, changes),
            "findings": findings,
        }
    raise ValueError(stage)


def _adjustment_outputs(ctx: ExpansionContext, recount: DataFrame, keep) -> dict[str, DataFrame]:
    """Adjustments from the results after the ``recount``, then empty results purged."""
    recounted = keep(reconcile.apply_result_changes(ctx.tables.recovery_result, recount))
    changes = keep(adj.adjustment_change_set(recounted, ctx))
    pooled = adj.apply_adjustment_changes(
        ctx.tables.pooled_adjustment, changes, adj.POOL, "pooled_expansion_id", "pooled_adjustment"
    )
    own = adj.apply_adjustment_changes(
        ctx.tables.expansion_adjustment, changes, adj.STRATUM, "expansion_id", "expansion_adjustment"
    )
    purged = keep(stored.purge_empty_results(recounted, ctx))
    final_results = reconcile.remove_results(recounted, purged)
    return {
        "recovery_result": final_results,
        "adjustment_changes": adj.public_change_set(changes),
        "pooled_adjustment": pooled,
        "expansion_adjustment": own,
        "purged_results": purged,
        "net_changes": result_changes(recount, purged).unionByName(adjustment_changes(changes)),
        "adjustment_findings": adj.check_adjustment_floor(ctx),
    }


def _floor_findings(found: DataFrame) -> DataFrame:
    """Adjustments below 1.000 as findings; an owner has no scope of its own."""
    owner = lambda kind: F.when(F.col("owner_kind") == F.lit(kind), F.col("owner_id"))
    return found.select(
        F.lit("adjustment_floor").alias("check"),
        F.lit(None).cast("int").alias("run_year"),
        F.lit(None).cast("string").alias("fishery_code"),
        F.lit(None).cast("string").alias("species_code"),
        owner(adj.STRATUM).alias("expansion_id"),
        owner(adj.POOL).alias("pooled_expansion_id"),
    )


def run_outputs(run: ExpansionRun, name: str) -> DataFrame:
    """Read one audit output (changes, change_report, changed_strata, findings) of a run."""
    return run.read("audit", name)


def change_summary(changes: DataFrame) -> DataFrame:
    """Rows changed per table and action."""
    return changes.groupBy("table_name", "action").agg(F.count("*").alias("row_count"))


def change_counts(changes: DataFrame) -> DataFrame:
    """Inserted, updated and deleted rows of every stored table, zeros included."""
    tables = changes.sparkSession.createDataFrame([(name,) for name in FINAL_TABLES], "table_name string")
    counted = changes.groupBy("table_name").agg(*[F.count_if(F.col("action") == F.lit(a)).alias(a) for a in ("insert", "update", "delete")])
    count = lambda action, name: F.coalesce(F.col(action), F.lit(0).cast("bigint")).alias(name)
    return tables.join(counted, "table_name", "left").select(
        "table_name", count("insert", "inserted_count"), count("update", "updated_count"), count("delete", "deleted_count")
    )
