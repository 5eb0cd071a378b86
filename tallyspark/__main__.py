"""Command line: run a configured reconciliation job.

    python -m tallyspark recon job.json [--master local[*]]
    python -m tallyspark sums job.json
    python -m tallyspark diff job.json

``sums`` prints the control totals of every column outside the key; ``diff`` prints
how many source rows match and writes the flagged rows to the settings' ``outputPath``.
``job.json`` holds the settings described in :mod:`tallyspark.plans.recon_jobs`.
Database users and passwords are read from the environment variables
``RECON_SOURCE_USER``, ``RECON_SOURCE_PASSWORD``, ``RECON_TARGET_USER`` and
``RECON_TARGET_PASSWORD`` when the job reads from databases. The record
summary and the column report are printed and written under the job's
output path.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from tallyspark.plans.recon_jobs import run_configured, run_configured_row_diff, run_configured_sums
from tallyspark.session import build_session


def _credentials() -> dict[str, tuple[str | None, str | None]]:
    creds = {}
    for side in ("source", "target"):
        user = os.environ.get(f"RECON_{side.upper()}_USER")
        password = os.environ.get(f"RECON_{side.upper()}_PASSWORD")
        if user is not None or password is not None:
            creds[side] = (user, password)
    return creds


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyspark")
    sub = parser.add_subparsers(dest="command", required=True)
    commands = {"recon": "record summary and column report", "sums": "control totals", "diff": "keyed row comparison"}
    for name, text in commands.items():
        command = sub.add_parser(name, help=text)
        command.add_argument("settings", help="path of a JSON settings file")
        command.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    with open(args.settings, encoding="utf-8") as fh:
        settings = json.load(fh)
    spark = build_session("tallyspark-recon", master=args.master)
    if args.command == "sums":
        run_configured_sums(spark, settings).show(1000, truncate=False)
        return 0
    if args.command == "diff":
        run_configured_row_diff(spark, settings).row_diff.groupBy("MATCHING").count().show()
        return 0
    out = run_configured(spark, settings, _credentials())
    out.record_summary.show(truncate=False)
    out.column_report.show(truncate=False)
    print(f"column report written to {out.output_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
