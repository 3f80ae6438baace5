"""Run one monitoring job with the settings of a JSON file, as a scheduler would."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from driftmark.plans.audit import audit_fleet
from driftmark.plans.backfill import run_backfill
from driftmark.plans.baselines import refresh_baseline
from driftmark.plans.fleet import run_fleet
from driftmark.plans.incremental import run_incremental
from driftmark.plans.monitor import run_monitor
from driftmark.settings import FleetSettings, MonitorSettings
from driftmark.streaming.drift import run_stream

JOBS = {
    "monitor": (run_monitor, MonitorSettings),
    "incremental": (run_incremental, MonitorSettings),
    "stream": (run_stream, MonitorSettings),
    "backfill": (run_backfill, MonitorSettings),
    "refresh-baseline": (refresh_baseline, MonitorSettings),
    "fleet": (run_fleet, FleetSettings),
    "audit": (audit_fleet, FleetSettings),
}

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, settings_type = JOBS[args.job]
    try:
        raw_settings = json.loads(args.settings.read_text(encoding="utf-8"))
        if args.run_date:
            raw_settings["run_date"] = args.run_date
        settings = settings_type.from_mapping(raw_settings)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use {args.settings}: {error}")
    spark = SparkSession.builder.config(map=_SESSION_CONFIG).getOrCreate()
    job_kwargs = {"resume": args.resume} if job is run_backfill else {}
    job(spark, settings, **job_kwargs).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="driftmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job, settings_type) in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument(
            "settings",
            type=Path,
            help=f"a JSON object with the fields of {settings_type.__name__}",
        )
        subparser.add_argument(
            "--run-date",
            metavar="YYYY-MM-DD",
            help="overrides the run date of the settings",
        )
        if job is run_backfill:
            subparser.add_argument(
                "--no-resume",
                dest="resume",
                action="store_false",
                help="redo unchanged days too",
            )
    return parser
