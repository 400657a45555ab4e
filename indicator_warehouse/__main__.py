"""Command line: ``python -m indicator_warehouse <command> <landing folder>``.

Commands:

* ``refresh``  rebuild every layer and print the six quality checks;
* ``export``   store the monthly publication table and write its CSV export
  (``--path`` to choose the folder);
* ``stream``   process everything landed since the last run with the continuous
  jobs (typing, payload ingest, current state, coverage) and stop;
* ``report``   print one report by name, e.g. ``indicator_summary``; with
  ``--stored`` from the tables of the last refresh instead of the landed feeds.

The Spark session comes from the environment (``spark-submit`` options or
``SparkSession.builder.getOrCreate()``); set ``spark.checkpoint.dir`` to the
shared folder where tables and stream progress are kept.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from indicator_warehouse.plans import publication_jobs, refresh, report_jobs
from indicator_warehouse.sources.tables import Warehouse
from indicator_warehouse.streaming import continuous

REPORTS = {
    "indicator_summary": report_jobs.indicator_summary,
    "latest_observations": report_jobs.latest_observations,
    "quality_checks": report_jobs.quality_checks,
    "coverage_gold": report_jobs.coverage_gold,
    "calendar_rollup": report_jobs.calendar_rollup,
    "monthly_table": publication_jobs.monthly_rows,
    "monthly_pivot": publication_jobs.monthly_pivot,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one command."""
    parser = argparse.ArgumentParser(prog="indicator_warehouse")
    parser.add_argument("command", choices=["refresh", "export", "stream", "report"])
    parser.add_argument("landing", help="folder holding the landed feed tables")
    parser.add_argument("--path", help="export folder (export)")
    parser.add_argument("--name", choices=sorted(REPORTS), default="indicator_summary", help="report (report)")
    parser.add_argument("--stored", action="store_true", help="read the stored silver and gold tables (report)")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"indicator_warehouse {args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "refresh":
        refresh.full_refresh(spark, args.landing).show(truncate=False)
    elif args.command == "export":
        rows = publication_jobs.monthly_export(spark, args.landing, path=args.path)
        print(f"exported {rows.count()} monthly rows")
    elif args.command == "stream":
        for job in (continuous.streaming_series_bronze, continuous.streaming_period_bronze,
                    continuous.streaming_payload_ingest, continuous.streaming_current_state,
                    continuous.streaming_coverage):
            job(spark, args.landing)
        print("continuous jobs are up to date")
    else:
        warehouse = Warehouse.for_landing(spark, args.landing) if args.stored else None
        REPORTS[args.name](spark, args.landing, warehouse=warehouse).show(50, truncate=False)


if __name__ == "__main__":
    main()
