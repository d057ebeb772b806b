"""Command line: ``spark-submit -m lakeshore`` or ``python -m lakeshore``.

    python -m lakeshore daily-refresh --sources S --lake L --run-date 2026-03-03
    python -m lakeshore backfill --sources S --lake L --first 2026-02-23 --last 2026-03-02
    python -m lakeshore job sales_per_state --sources S --date 2026-03-02 [--lake L]

The session comes from the ambient Spark configuration (master, checkpoint
folder). The first rows of the result are printed, or with ``--output FOLDER`` all are written there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeshore.plans import history, landing, raw, refresh, reports, steps, taxonomy

JOB_MODULES = (reports, raw, landing, refresh, history, taxonomy, steps)


def _job(name: str):
    for module in JOB_MODULES:
        f = getattr(module, name, None)
        if callable(f) and getattr(f, "__module__", None) == module.__name__:
            return f
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print its result."""
    parser = argparse.ArgumentParser(prog="lakeshore", description="Run lake jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-refresh", help="land, convert and report one run date")
    daily.add_argument("--sources", required=True)
    daily.add_argument("--lake", required=True)
    daily.add_argument("--run-date")
    daily.add_argument("--format", default="parquet")
    daily.add_argument("--database", help="register the reports as tables of this database")
    back = sub.add_parser("backfill", help="refresh every load date in a range, oldest first")
    back.add_argument("--sources", required=True)
    back.add_argument("--lake", required=True)
    back.add_argument("--first")
    back.add_argument("--last")
    one = sub.add_parser("job", help="run one job by name and print its result")
    one.add_argument("name")
    one.add_argument("--sources", required=True)
    one.add_argument("--date", help="load date for per-date jobs")
    one.add_argument("--lake", help="lake root for jobs that write")
    one.add_argument("--rows", type=int, default=50, help="rows to print")
    for command in sub.choices.values():
        command.add_argument("--output", help="new folder for the whole result as Parquet, instead of printing its first rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakeshore {args.command}").getOrCreate()
    if args.command == "daily-refresh":
        out = refresh.daily_refresh(spark, args.sources, args.run_date, args.lake, args.format, database=args.database)
        rows = 1000
    elif args.command == "backfill":
        out = refresh.backfill_refresh(spark, args.sources, args.first, args.last, args.lake)
        rows = 1000
    else:
        job = _job(args.name)
        kwargs = {}
        if args.lake and "lake_root" in job.__code__.co_varnames:
            kwargs["lake_root"] = args.lake
        positional = [args.date] if args.date is not None else []
        out = job(spark, args.sources, *positional, **kwargs)
        rows = args.rows
    if args.output:
        out.write.parquet(args.output)
    else:
        out.show(rows, truncate=False)  # says so itself when it leaves rows out
    return 0


if __name__ == "__main__":
    sys.exit(main())
