"""Command line: run the whole expansion, or write one job's result.

    spark-submit -m tagflow run --tables /data/cwt --out /shared/runs/r1 \
        --scope 2018,45,1 --scope 2019,45,1 --run-ts "2024-05-01 06:00:00"
    spark-submit -m tagflow job expansion_factor --tables /data/cwt --out /shared/factors

``run`` resumes when ``--out`` already holds a partly finished run.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from . import jobs
from .plans.run import run_expansion
from .session import configure


def _scope(text: str) -> tuple[int, str, str]:
    year, fishery, species = text.split(",")
    return int(year), fishery.strip(), species.strip()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run the whole expansion and publish the next state")
    run.add_argument("--tables", required=True, help="folder of stored tables")
    run.add_argument("--out", required=True, help="run folder (resumed if it exists)")
    run.add_argument("--scope", action="append", type=_scope, help="run_year,fishery_code,species_code")
    run.add_argument("--run-ts", help="time stamped on history rows (default: when the run first starts)")
    job = sub.add_parser("job", help="write the result of one job as parquet")
    job.add_argument("name", help="job name, e.g. expansion_factor")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"tagflow-{args.command}").getOrCreate())
    if args.command == "run":
        run_expansion(
            spark,
            args.tables,
            out=args.out,
            scopes=args.scope,
            run_ts=dt.datetime.fromisoformat(args.run_ts) if args.run_ts else None,
        )
    else:
        getattr(jobs, args.name)(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
