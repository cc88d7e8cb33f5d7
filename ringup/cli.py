"""Command-line interface for reconciling an export or running a built-in query."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ringup.catalog import QUERIES
from ringup.jobs.publish import CSV_OPTIONS
from ringup.plans.reconciliation import match_orders
from ringup.rules import MatchRules
from ringup.session import build_session
from ringup.sources.order_table import CSV_SUFFIX, DEFAULT_MARKETPLACE
from ringup.sources.tables import read_table

SOURCE_HELP = "a Parquet path, or table:database.name"


def _run_match(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    is_csv = options.orders.lower().endswith(CSV_SUFFIX)
    return match_orders(
        options.orders if is_csv else read_table(spark, options.orders),
        *(
            read_table(spark, source)
            for source in (options.pos, options.stores, options.products)
        ),
        options.start,
        options.end,
        MatchRules(
            window_end=options.window_end,
            pos_totals=options.pos_totals,
            sales_gap=options.sales_gap,
        ),
        options.marketplace,
        multi_line=not options.split_csv,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.query]
    if "state_dir" in inspect.signature(query).parameters:
        return query(spark, options.data, state_dir=options.state)
    return query(spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    output_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )

    parser = argparse.ArgumentParser(prog="ringup", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    match_parser = subparsers.add_parser(
        "match",
        parents=[output_parser],
        help="find the transactions that rang up an export",
    )
    match_parser.set_defaults(compute=_run_match)
    match_parser.add_argument(
        "--orders", required=True, help=f"a CSV file, {SOURCE_HELP}"
    )
    for table in ("pos", "stores", "products"):
        match_parser.add_argument(f"--{table}", required=True, help=SOURCE_HELP)
    match_parser.add_argument(
        "--start", help="first till day, as YYYY-MM-DD or YYYYMMDD; needs --end"
    )
    match_parser.add_argument("--end", help="last till day; needs --start")
    match_parser.add_argument(
        "--marketplace",
        default=DEFAULT_MARKETPLACE,
        help="the name in the export's price headers",
    )
    match_parser.add_argument(
        "--split-csv",
        action="store_true",
        help="read in parallel; no field may hold a line break",
    )
    match_parser.add_argument(
        "--window-end", default="earliest", choices=["earliest", "latest"]
    )
    match_parser.add_argument(
        "--pos-totals", default="item", choices=["item", "transaction"]
    )
    match_parser.add_argument(
        "--sales-gap", default="signed", choices=["signed", "absolute"]
    )

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a ready-made query"
    )
    run_parser.set_defaults(compute=_run)
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--state",
        help="a folder in which to keep the tables, models and reports that the query writes",
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = options.compute(build_session(), options)
        if options.output:
            result.write.save(options.output, format=options.format, **CSV_OPTIONS)
        else:
            result.show(truncate=False)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
