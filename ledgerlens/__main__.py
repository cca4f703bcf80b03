"""Run one job from the command line and save its result.

    python -m ledgerlens JOB TABLES_DIR OUTPUT [--format parquet|csv|json] [--master URL]
    python -m ledgerlens all_reports EXPORTS_DIR OUTPUT
    python -m ledgerlens --list

JOB is the name of a function in ``ledgerlens.jobs``; TABLES_DIR holds the
ledger tables as Parquet or CSV; OUTPUT must not exist yet.  ``all_reports``
saves every report from the CSV exports in EXPORTS_DIR and prints their totals.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens import jobs
from ledgerlens.plans.reports import save_all_reports
from ledgerlens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job == "all_reports":
        save_all_reports(build_session(args.master), args.tables_dir, args.output).show(truncate=False)
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
