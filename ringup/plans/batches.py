"""Batch many independent reconciliations, such as one per file or delivery date, into one Spark plan."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, xxhash64

from ringup.functions.aggregates import set_fingerprint
from ringup.operators import orders, till
from ringup.operators.joins import with_group_totals
from ringup.operators.runs import (
    ONLY_IN_SCOPE_COLUMN,
    RUN_ID_COLUMN,
    SCOPE,
    SCOPE_END,
    SCOPE_START,
)
from ringup.operators.scope import get_covering_range, order_cities, search_window
from ringup.operators.unions import union_tables
from ringup.plans.passes import Passes
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.session import run_concurrently
from ringup.sources.exports import (
    check_order_exports,
    read_export_files,
    read_order_csv,
    filter_rejected_exports,
)
from ringup.sources.order_table import DEFAULT_MARKETPLACE
from ringup.storage.scratch import materialize, materialize_all


class ExportMatchResult(NamedTuple):
    """The match table for all readable files, and the files that were rejected as unreadable."""

    matches: DataFrame
    refused: DataFrame


def _assign_scope_ids(cleaned_orders: DataFrame, windows: DataFrame) -> DataFrame:
    """Assign a shared ``scope_id`` to runs with the same date window and set of cities."""
    city_fingerprints = (
        order_cities(cleaned_orders)
        .groupBy(RUN_ID_COLUMN)
        .agg(set_fingerprint("city").alias("cities"))
    )
    scopes = windows.filter("start_date <= end_date").join(
        city_fingerprints, RUN_ID_COLUMN
    )
    return with_group_totals(
        scopes, ["start_date", "end_date", "cities"], F.min(RUN_ID_COLUMN).alias(SCOPE)
    ).drop("cities")


def build_scoped_pos_items(
    searched: DataFrame, scope_dates: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Build POS items once for all scopes, or per scope for transactions that span multiple dates or cities.

    Args:
        scope_dates: Each ``scope_id`` with every ``city`` and ``pos_date`` that it covers.
    """
    city_date_hash = xxhash64("city", "pos_date")
    span_flags = searched.groupBy("txn_id").agg(
        (F.min(city_date_hash) != F.max(city_date_hash)).alias("spans")
    )
    spanning_txns = materialize(span_flags.filter("spans").select("txn_id"))
    scopes = scope_dates.withColumnRenamed(SCOPE, ONLY_IN_SCOPE_COLUMN)
    shared_scans = till.fold_scans(searched).join(spanning_txns, "txn_id", "left_anti")
    per_scope_scans = till.fold_scans(
        searched.join(spanning_txns, "txn_id", "left_semi")
    ).join(scopes, ["city", "pos_date"])
    return union_tables(
        till.build_pos_items(scans, rules) for scans in (shared_scans, per_scope_scans)
    )


def match_runs(
    cleaned_orders: DataFrame,
    windows: DataFrame,
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile each run independently, reading the POS history once for all runs.

    Args:
        cleaned_orders: Cleaned order lines with a ``run_id``. This input is read multiple times.
        windows: The ``start_date`` and ``end_date`` of each ``run_id``. Runs without a window are skipped.

    Returns:
        The match table, with ``run_id`` as its first column.
    """
    spark = cleaned_orders.sparkSession
    scopes, merchandise = run_concurrently(
        spark,
        lambda: materialize(_assign_scope_ids(cleaned_orders, windows)),
        lambda: till.keep_merchandise(pos_lines, products, rules),
    )
    scope_dates = (
        scopes.filter(col(RUN_ID_COLUMN) == col(SCOPE))
        .join(order_cities(cleaned_orders), RUN_ID_COLUMN)
        .select(
            SCOPE, "city", explode(sequence("start_date", "end_date")).alias("pos_date")
        )
    )

    def prepare_order_book() -> orders.OrderBook:
        scoped_orders = cleaned_orders.join(
            scopes.withColumnsRenamed(
                {"start_date": SCOPE_START, "end_date": SCOPE_END}
            ),
            RUN_ID_COLUMN,
        )
        return orders.OrderBook(
            *materialize_all(
                orders.aggregate_order_items(scoped_orders),
                orders.order_parts(scoped_orders),
            )
        ).measured()

    def prepare_pos_items() -> DataFrame:
        date_range = get_covering_range(scopes, "start_date", "end_date")
        searched = till.searched_lines(
            merchandise, stores, cleaned_orders.select("city"), date_range
        )
        return materialize(build_scoped_pos_items(searched, scope_dates, rules))

    return Passes(
        *run_concurrently(spark, prepare_order_book, prepare_pos_items), rules
    ).final.drop(SCOPE, SCOPE_START, SCOPE_END)


def match_export_records(
    records: DataFrame,
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile parsed export records per file, using each file's own totals, date window and cities."""
    pos_lines, stores, products = till.conform_pos_tables(pos_lines, stores, products)
    order_lines = records.withColumnsRenamed(
        {"export_id": RUN_ID_COLUMN, "record_no": "line_id"}
    )
    cleaned_orders = materialize(
        orders.clean_order_lines(order_lines, stores, rules).drop("item")
    )
    matches = match_runs(
        cleaned_orders,
        search_window(cleaned_orders, rules),
        pos_lines,
        stores,
        products,
        rules,
    )
    return matches.withColumnRenamed(RUN_ID_COLUMN, "export_id")


def match_exports(
    exports: DataFrame | str,
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    marketplace: str = DEFAULT_MARKETPLACE,
) -> ExportMatchResult:
    """Reconcile raw CSV exports, one run per file. Invalid files are reported without failing the batch.

    Args:
        exports: A DataFrame of files, or a file path, directory path or glob pattern.
        marketplace: The marketplace name that prefixes the price and revenue headers.
    """
    if isinstance(exports, str):
        exports = read_export_files(pos_lines.sparkSession, exports)
    matches = match_export_records(
        read_order_csv(exports, marketplace), pos_lines, stores, products, rules
    )
    return ExportMatchResult(
        matches, filter_rejected_exports(check_order_exports(exports, marketplace))
    )
