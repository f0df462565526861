"""Command line: run one report or job over a folder of tables.

    python -m fundscope list
    python -m fundscope run var_cvar_report --tables /data/funds --show 20
    python -m fundscope run sip_continuity --tables /data/funds --out /data/reports/sip_continuity

``run`` builds the report with a session from the environment (spark-submit
or a local session) and either shows rows or writes the whole result as
Parquet to ``--out`` (a new folder; nothing is overwritten).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fundscope.plans import (
    analytics_job,
    catalog_jobs,
    fund_reports,
    industry_reports,
    investor_reports,
    market_reports,
    nav_store,
    quality_jobs,
    risk_reports,
)

MODULES = [
    fund_reports,
    industry_reports,
    market_reports,
    investor_reports,
    risk_reports,
    quality_jobs,
    analytics_job,
    catalog_jobs,
    nav_store,
]


def reports() -> dict:
    """Every report and job taking (spark, root), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fundscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding the raw tables")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.name not in available:
        parser.error(f"unknown report {args.name!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fundscope-{args.name}").getOrCreate()
    result = available[args.name](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
