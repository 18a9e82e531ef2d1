"""Run a job from the command line: `python -m transitloom --help`, or through `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from transitloom import (
    backfill_runs,
    build_network_report,
    build_session,
    generate_resource_list,
    run_daily,
)
from transitloom.plans.audit import audit_run
from transitloom.plans.national_table import compile_stored_tables
from transitloom.plans.unify import rebuild_unified_tables
from transitloom.queries import find_query
from transitloom.sources.filesystem import write_output
from transitloom.sources.portal import open_catalog
from transitloom.sources.tables import read_catalog_entries, read_feed_archives


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the job name and its options from the command line."""
    parser = argparse.ArgumentParser(
        prog="transitloom", description="Build national tables from many GTFS feeds."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting that overrides the library's",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    resource_list = subparsers.add_parser(
        "resource-list", help="fetch the archives, run the day's job, build the report"
    )
    daily = subparsers.add_parser(
        "daily", help="run the day's job on the archives in OUT_DIR/<date>/"
    )
    report = subparsers.add_parser(
        "report", help="build the network report from a finished run"
    )
    audit = subparsers.add_parser(
        "audit", help="print the failed downloads and the totals of a finished run"
    )
    unify = subparsers.add_parser(
        "unify", help="rebuild the unified tables of all runs from their raw tables"
    )
    compile_tables = subparsers.add_parser(
        "compile", help="compile stored station-by-route tables into a national one"
    )
    backfill = subparsers.add_parser(
        "backfill", help="rebuild every past run from stored downloads"
    )
    query = subparsers.add_parser(
        "query", help="run a ready-made query and write its result as Parquet"
    )

    for subparser in (resource_list, daily, report, audit, unify, backfill):
        subparser.add_argument("out_dir", help="the folder that holds the runs")
    for subparser in (resource_list, daily, report, audit):
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=date.today(),
            help="run date; today by default",
        )
    for subparser in (resource_list, daily):
        subparser.add_argument(
            "--catalog",
            help="the URL of the portal's JSON catalog, or the path of a saved copy",
        )
        subparser.add_argument(
            "--fresh", action="store_true", help="ignore what earlier attempts left"
        )
    for subparser in (backfill, query):
        subparser.add_argument(
            "--tables", required=True, help="the folder of stored tables"
        )
    resource_list.add_argument(
        "--no-fetch", action="store_true", help="use the archives already in place"
    )
    compile_tables.add_argument("output", help="the path to write")
    compile_tables.add_argument(
        "inputs", nargs="+", help="the Parquet tables to compile"
    )
    query.add_argument("name", help="the query, such as route_headways")
    query.add_argument("output", help="the path to write")
    query.add_argument(
        "--date", type=date.fromisoformat, help="run date, for a query that takes one"
    )
    return parser.parse_args(argv)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed command-line arguments."""

    def load_catalog() -> DataFrame | None:
        return open_catalog(spark, args.catalog, args.date) if args.catalog else None

    match args.job:
        case "resource-list":
            fetch = not args.no_fetch
            generate_resource_list(
                spark,
                args.out_dir,
                args.date,
                load_catalog(),
                fetch=fetch,
                fresh=args.fresh,
            )
        case "daily":
            run = run_daily(
                spark, args.out_dir, args.date, load_catalog(), fresh=args.fresh
            )
            run.status.read().groupBy("result").count().orderBy("result").show(
                100, truncate=False
            )
        case "report":
            build_network_report(spark, args.out_dir, args.date)
        case "audit":
            audit_df = audit_run(spark, args.out_dir, args.date).orderBy(
                "resources_id", "metric"
            )
            for row in audit_df.toLocalIterator():
                print(*(value for value in row if value is not None), sep="\t")
        case "unify":
            rebuild_unified_tables(
                spark, f"{args.out_dir}/raw_tables", f"{args.out_dir}/unified"
            )
        case "compile":
            compile_stored_tables(spark, args.inputs, args.output)
        case "backfill":
            archives_df = read_feed_archives(spark, args.tables)
            catalog_df = read_catalog_entries(spark, args.tables)
            backfill_runs(archives_df, catalog_df, args.out_dir).orderBy(
                "run_date"
            ).show(1000)
        case "query":
            date_args = [args.date] if args.date else []
            write_output(
                find_query(args.name)(spark, args.tables, *date_args), args.output
            )


def main() -> None:
    """Run the command-line interface."""
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("transitloom").setLevel(logging.INFO)
    with build_session(
        settings=dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        run_job(spark, args)


if __name__ == "__main__":
    main()
