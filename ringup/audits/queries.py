"""Queries that run each audit on a data directory with the default rules."""

from pyspark.sql import DataFrame, SparkSession

from ringup.audits import export_lines, identifiers, till_feed
from ringup.operators.orders import clean_order_lines, order_headers
from ringup.operators.till import basket_lines, filter_merchandise
from ringup.sources.tables import DataFolder, read_table
from ringup.storage.state import new_run_path


def _clean_orders(data: DataFolder) -> DataFrame:
    return clean_order_lines(data.order_lines, data.stores)


def order_line_rejects(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List each export line's data quality issues and whether they cause the line to be dropped."""
    data = DataFolder(spark, data_dir)
    raw_order_lines = read_table(spark, data.source("order_lines"))
    return export_lines.order_line_rejects(
        raw_order_lines, data.stores, new_run_path(spark, state_dir, "quarantine")
    )


def item_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export code's check digit and look up its normalized UPC in the product and POS tables."""
    data = DataFolder(spark, data_dir)
    return export_lines.item_code_quality(
        data.order_lines, data.pos_lines, data.products
    )


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and transactions that span multiple stores or dates."""
    data = DataFolder(spark, data_dir)
    return identifiers.identifier_conflicts(_clean_orders(data), data.pos_lines)


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced store ids and UPCs that are missing from the store and product tables."""
    data = DataFolder(spark, data_dir)
    return identifiers.unknown_references(_clean_orders(data), *data.till_tables)


def pos_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's POS lines and sales by the filter that excludes them from matching."""
    data = DataFolder(spark, data_dir)
    return till_feed.pos_filter_funnel(_clean_orders(data), *data.till_tables)


def pos_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each store's POS feed and count the orders due during each gap."""
    data = DataFolder(spark, data_dir)
    return till_feed.pos_feed_gaps(
        order_headers(_clean_orders(data)), data.pos_lines, data.stores
    )


def double_rung_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate marketplace-tender transactions within the same store and date."""
    return till_feed.double_rung_transactions(
        basket_lines(*DataFolder(spark, data_dir).till_tables)
    )


def tender_prefix_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of transactions per card prefix whose UPC set exactly matches an order's."""
    data = DataFolder(spark, data_dir)
    return till_feed.tender_prefix_discovery(
        _clean_orders(data), filter_merchandise(*data.till_tables)
    )
