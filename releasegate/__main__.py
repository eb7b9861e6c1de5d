"""Command line: run release QA over a folder of input tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files releasegate.zip \\
        releasegate/__main__.py run <input folder> <report root> [--force]
    python -m releasegate run <input folder> <report root> [--force]

``run`` resumes from the newest registry version saved under the report
root (the original registry on the first run), writes details, alerts,
summary and the new registry version, and prints the summary.
"""

from __future__ import annotations

import argparse
import datetime as dt
from pathlib import Path

from pyspark.sql import SparkSession

from releasegate.plans.deliver import resume_inputs, run_qa
from releasegate.plans.file_checks import read_check_queries
from releasegate.plans.profiles import read_profiles
from releasegate.plans.run import QaInputs
from releasegate.sources.snapshots import SnapshotStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="releasegate", description="Release QA for versioned deliveries.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="gate, check and report every registry dataset")
    run.add_argument("inputs", help="folder with qa_registry, cohort_runs and the snapshot tables")
    run.add_argument("reports", help="shared folder for reports and registry versions")
    run.add_argument("--registry", help="registry file to start from instead of the input folder's")
    run.add_argument("--release-tables", action="store_true", help="the input folder keeps each release and each database's history as separate tables")
    run.add_argument("--catalog", metavar="NAME", help="read each release from a catalog table, named like '{database}.{schema}.{table}_{release}'")
    run.add_argument("--profiles", help="JSON file with table profiles to add to the shipped ones")
    run.add_argument("--default-profile", help="profile whose checks fill in where a dataset's own profile is unknown")
    run.add_argument("--checks", help="folder with check queries, <profile>.sql and shared.sql, to run besides")
    run.add_argument("--force", action="store_true", help="recheck datasets already marked QA done")
    run.add_argument("--checked-at", help="run timestamp, ISO format (default: now)")
    run.add_argument("--drift-threshold", type=float, default=2.0)
    run.add_argument("--duplicate-threshold", type=float, default=0.0)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("releasegate").getOrCreate()
    read = QaInputs.from_release_tables if args.release_tables else QaInputs.from_directory
    inputs = resume_inputs(spark, read(spark, args.inputs, args.registry), args.reports)
    if args.catalog:
        inputs = QaInputs(inputs.registry, inputs.history, SnapshotStore.release_catalog(spark, args.catalog))
    when = dt.datetime.fromisoformat(args.checked_at) if args.checked_at else None
    out = run_qa(
        inputs,
        args.reports,
        checked_at=when,
        force=args.force,
        drift_threshold=args.drift_threshold,
        duplicate_threshold=args.duplicate_threshold,
        profiles=read_profiles(Path(args.profiles).read_text()) if args.profiles else None,
        default_profile=args.default_profile,
        check_queries=read_check_queries(Path(args.checks)) if args.checks else None,
    )
    out.summary.select("database", "schema", "status", "review_row_count", "latest_row_count").orderBy(
        "database", "schema"
    ).show(out.summary.count(), truncate=False)
    print(f"registry version: {out.registry_path}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
