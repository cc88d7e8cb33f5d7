"""Queries that run order and POS preparation on a data directory, either end to end or one step at a time.

Single-step queries show the effect of one rule on the raw lines, which helps debug why a line was not matched.
"""

from pyspark.sql import DataFrame, SparkSession

from ringup.operators import orders, scope, till
from ringup.sources.tables import DataFolder


def _load_cleaned_orders(data: DataFolder) -> DataFrame:
    return orders.clean_order_lines(data.order_lines, data.stores)


def prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines with normalized codes, imputed quantities, order totals and city."""
    data = DataFolder(spark, data_dir)
    return orders.prepare_orders(data.order_lines, data.stores)


def prepare_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS lines searched by the default run, with item totals and the tender flag."""
    data = DataFolder(spark, data_dir)
    return till.prepare_pos(*data.till_tables, _load_cleaned_orders(data))


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with its store, date and totals."""
    return orders.order_headers(_load_cleaned_orders(DataFolder(spark, data_dir)))


def pos_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction, with its totals and the amount paid by marketplace tender."""
    return till.pos_baskets(till.basket_lines(*DataFolder(spark, data_dir).till_tables))


def filter_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines for goods picked in a store."""
    return orders.filter_order_lines(DataFolder(spark, data_dir).order_lines)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with ``delivery_date`` parsed as a date."""
    return orders.parse_dates(DataFolder(spark, data_dir).order_lines, "delivery_date")


def flag_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a substitution flag."""
    return orders.flag_substitutions(DataFolder(spark, data_dir).order_lines)


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with product codes normalized to POS format."""
    return orders.normalize_codes(DataFolder(spark, data_dir).order_lines)


def impute_zero_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with quantities imputed for weighed goods."""
    return orders.impute_zero_qty(DataFolder(spark, data_dir).order_lines)


def attach_order_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the city of their store."""
    data = DataFolder(spark, data_dir)
    return orders.attach_order_city(data.order_lines, data.stores)


def add_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order lines with order-level totals."""
    lines = _load_cleaned_orders(DataFolder(spark, data_dir)).select(
        "line_id", "order_id", "qty", "revenue", "substituted"
    )
    return orders.add_order_totals(lines)


def search_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last POS dates searched by the default run."""
    return scope.search_window(_load_cleaned_orders(DataFolder(spark, data_dir)))


def order_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities searched by a run."""
    return scope.order_cities(_load_cleaned_orders(DataFolder(spark, data_dir)))


def filter_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines within the default date window."""
    data = DataFolder(spark, data_dir)
    return till.filter_date_window(
        data.pos_lines, scope.get_default_window(_load_cleaned_orders(data))
    )


def filter_positive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines, excluding returns and free items."""
    return till.filter_positive_sales(DataFolder(spark, data_dir).pos_lines)


def exclude_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines, excluding promotions."""
    return till.exclude_promotions(DataFolder(spark, data_dir).pos_lines)


def exclude_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines, excluding bag charge codes."""
    return till.exclude_codes(DataFolder(spark, data_dir).pos_lines)


def exclude_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines, excluding products described as a deposit, a fee or a bag."""
    data = DataFolder(spark, data_dir)
    return till.exclude_descriptions(data.pos_lines, data.products)


def flag_tender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines with a flag for payment by marketplace card."""
    return till.flag_tender(DataFolder(spark, data_dir).pos_lines)


def tender_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines paid with a marketplace card."""
    return till.tender_lines(flag_tender(spark, data_dir))


def attach_pos_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines with the city and division of their store."""
    data = DataFolder(spark, data_dir)
    return till.attach_pos_store(data.pos_lines, data.stores)


def attach_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines with their product description."""
    data = DataFolder(spark, data_dir)
    return till.attach_description(data.pos_lines, data.products)


def restrict_to_order_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS lines from cities that have orders."""
    data = DataFolder(spark, data_dir)
    return till.restrict_to_order_cities(
        till.attach_pos_store(data.pos_lines, data.stores), _load_cleaned_orders(data)
    )


def add_pos_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchandise lines for all dates, with totals per transaction and item."""
    data = DataFolder(spark, data_dir)
    return till.add_pos_totals(till.keep_merchandise(data.pos_lines, data.products))
