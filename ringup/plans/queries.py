"""Entry points that run the reconciliation and its individual passes on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ringup.plans import passes, reconciliation
from ringup.plans.batches import match_exports
from ringup.plans.reconciliation import Reconciliation
from ringup.rules import WHOLE_BASKET_RULES, MatchRules
from ringup.session import run_concurrently
from ringup.sources.exports import (
    check_order_exports,
    log_rejected_exports,
    filter_rejected_exports,
)
from ringup.sources.tables import DataFolder


def match_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its POS transactions within the default date window."""
    data = DataFolder(spark, data_dir)
    return reconciliation.match_orders(data.order_lines, *data.till_tables)


def match_orders_date_range(
    spark: SparkSession, data_dir: str, start: str = "20250304", end: str = "20250313"
) -> DataFrame:
    """Match orders to POS transactions within the given date range."""
    data = DataFolder(spark, data_dir)
    return reconciliation.match_orders(data.order_lines, *data.till_tables, start, end)


def match_orders_basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders against whole-basket totals, preferring the closest amount."""
    data = DataFolder(spark, data_dir)
    return reconciliation.match_orders(
        data.order_lines, *data.till_tables, rules=WHOLE_BASKET_RULES
    )


def match_orders_full_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders using a date window that extends past the export's last delivery date."""
    data = DataFolder(spark, data_dir)
    return reconciliation.match_orders(
        data.order_lines, *data.till_tables, rules=MatchRules(window_end="latest")
    )


def match_orders_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the orders in each raw export file, logging any unreadable files."""
    data = DataFolder(spark, data_dir)
    files = data.order_exports
    result, _ = run_concurrently(
        spark,
        lambda: match_exports(files, *data.till_tables),
        lambda: log_rejected_exports(
            filter_rejected_exports(check_order_exports(files))
        ),
    )
    return result.matches


def store_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction that shares an item with an order in the same store."""
    pipeline = Reconciliation.from_folder(spark, data_dir).passes
    return passes.store_candidates(pipeline.orders, pipeline.till)


def match_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 1: select each order's best same-store transactions."""
    pipeline = Reconciliation.from_folder(spark, data_dir).passes
    return passes.match_by_store(pipeline.orders, pipeline.till)


def match_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 2: select the best marketplace-tender transactions in each unresolved order's city."""
    pipeline = Reconciliation.from_folder(spark, data_dir).passes
    return passes.match_by_city(pipeline.orders, pipeline.till, pipeline.by_store)


def merge_item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's best matches across the store and city passes."""
    pipeline = Reconciliation.from_folder(spark, data_dir).passes
    return passes.merge_item_matches(pipeline.by_store, pipeline.by_city)


def match_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 3: match each remaining unresolved order to same-store POS totals that equal its revenue."""
    return Reconciliation.from_folder(spark, data_dir).passes.by_amount
