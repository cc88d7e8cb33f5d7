"""Reconcile a single order export against point-of-sale (POS) history."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from ringup import schemas
from ringup.operators import orders, till
from ringup.operators.joins import repartition_unless_skewed, prefilter
from ringup.operators.scope import (
    DateBound,
    DateRange,
    get_default_window,
    parse_explicit_window,
)
from ringup.plans.passes import Passes
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.session import run_concurrently
from ringup.sources.order_table import (
    DEFAULT_MARKETPLACE,
    header_key,
    load_order_table,
    read_order_file,
)
from ringup.sources.tables import DataFolder
from ringup.storage.scratch import materialize


def _align_store_id_types(*tables: DataFrame) -> list[DataFrame]:
    """Cast all store IDs to string if any are strings, since Spark would otherwise coerce them to numbers."""
    if all(dict(table.dtypes)["store_id"] != "string" for table in tables):
        return list(tables)
    return [
        table.withColumn("store_id", col("store_id").cast("string")) for table in tables
    ]


def _ensure_line_id(lines: DataFrame) -> DataFrame:
    """Add a constant ``line_id`` if the column is missing, so the other columns determine line order."""
    if header_key("line_id") in map(header_key, lines.columns):
        return lines
    return lines.select("*", lit(0).cast("bigint").alias("line_id"))


class Reconciliation:
    """A reconciliation run and its intermediate tables, shared by reports and audits.

    Inputs are validated on construction. Everything else is computed lazily.
    """

    def __init__(
        self,
        order_lines: DataFrame,
        pos_lines: DataFrame,
        stores: DataFrame,
        products: DataFrame,
        start: DateBound = None,
        end: DateBound = None,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        order_lines = schemas.conform_keeping_ids(
            order_lines, schemas.ORDER_LINES, "order_lines"
        )
        pos_lines, stores, self.products = till.conform_pos_tables(
            pos_lines, stores, products
        )
        self.order_lines, self.pos_lines, self.stores = _align_store_id_types(
            order_lines, pos_lines, stores
        )
        self.rules = rules
        self._explicit_window = parse_explicit_window(start, end)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a run with default settings from the tables in a :class:`~ringup.sources.tables.DataFolder`."""
        data = DataFolder(spark, data_dir)
        return cls(data.order_lines, *data.till_tables)

    @cached_property
    def cleaned_lines(self) -> DataFrame:
        """The cleaned order lines, enriched with their city."""
        return orders.clean_order_lines(self.order_lines, self.stores, self.rules)

    @cached_property
    def order_parts(self) -> DataFrame:
        """The stores and delivery dates of each order, with the order's totals."""
        return materialize(orders.order_parts(self.cleaned_lines))

    @cached_property
    def window(self) -> DateRange:
        """The date range to search."""
        return self._explicit_window or get_default_window(self.order_parts, self.rules)

    @cached_property
    def searched_lines(self) -> DataFrame:
        """The merchandise lines filtered to the date window and the orders' cities."""
        window, merchandise = run_concurrently(
            self.pos_lines.sparkSession,
            lambda: self.window,
            lambda: till.keep_merchandise(self.pos_lines, self.products, self.rules),
        )
        return till.searched_lines(merchandise, self.stores, self.order_parts, window)

    @cached_property
    def passes(self) -> Passes:
        """The three-pass matching pipeline, with order and POS inputs prepared and materialized once."""
        spark = self.pos_lines.sparkSession
        cleaned_lines = self.cleaned_lines
        order_items, searched_lines = run_concurrently(
            spark,
            lambda: materialize(orders.aggregate_order_items(cleaned_lines)),
            lambda: self.searched_lines,
        )
        order_book = orders.OrderBook(order_items, self.order_parts).measured()
        return Passes(
            order_book, till.PosItemCache(searched_lines, self.rules), self.rules
        )

    @cached_property
    def matches(self) -> DataFrame:
        """The match table, materialized for reuse."""
        return materialize(self.passes.final)

    @cached_property
    def headers(self) -> DataFrame:
        """The order headers, one row per order."""
        return orders.order_headers(
            repartition_unless_skewed(
                self.cleaned_lines.filter(isnotnull("order_id")), "order_id"
            )
        )

    @cached_property
    def goods(self) -> DataFrame:
        """The merchandise lines across all dates and stores, including replayed duplicates."""
        return till.filter_merchandise(
            self.pos_lines, self.stores, self.products, self.rules
        )

    @cached_property
    def merchandise(self) -> DataFrame:
        """The merchandise lines across all dates and stores, with replayed lines deduplicated."""
        return till.merchandise_lines(
            self.pos_lines, self.stores, self.products, self.rules
        )

    @cached_property
    def basket_lines(self) -> DataFrame:
        """The merchandise lines that belong to a transaction."""
        return till.basket_lines(self.pos_lines, self.stores, self.products, self.rules)

    @cached_property
    def baskets(self) -> DataFrame:
        """One row per transaction, across all dates and stores."""
        return till.pos_baskets(self.basket_lines)

    def basket_lines_of(self, txns: DataFrame) -> DataFrame:
        """Return all :attr:`basket_lines` for ``txns``. The prefilter may also keep other transactions."""
        return till.basket_lines(
            prefilter(self.pos_lines, txns, ["txn_id"]),
            self.stores,
            self.products,
            self.rules,
        )

    def baskets_of(self, txns: DataFrame) -> DataFrame:
        """Return the :attr:`baskets` for ``txns``. The prefilter may also keep other transactions."""
        return till.pos_baskets(self.basket_lines_of(txns))


def match_orders(
    order_lines: DataFrame | str,
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    start: DateBound = None,
    end: DateBound = None,
    rules: MatchRules = DEFAULT_RULES,
    marketplace: str = DEFAULT_MARKETPLACE,
    multi_line: bool = True,
) -> DataFrame:
    """Match each marketplace order to the POS transactions that recorded it.

    Ties are kept and there is no minimum score: an order can have several rows, a transaction can
    match several orders, and one shared item is enough if there is no better candidate. Orders missing
    a candidate, a delivery date, a total quantity or a total revenue are omitted.

    Tables can be passed as delivered by their source systems. IDs can be numeric or strings and keep their
    type. Without a ``line_id``, an order's first line is the one with the earliest delivery date, and a
    transaction's first line is determined by sorting on UPC, then date, then city.

    Args:
        order_lines: The marketplace export, as a DataFrame or a CSV file path, with either its original
            headers or the schema's column names.
        pos_lines: The POS history.
        stores: One row per store.
        products: One row per POS product code.
        start: First POS date to search, as a date, an ISO string or YYYYMMDD.
        end: Last POS date to search. Unless both bounds are given, the window is derived from
            the export's delivery dates.
        rules: The business rules.
        marketplace: The marketplace name that prefixes the export's price and revenue headers.
        multi_line: Whether CSV fields may contain line breaks. If false, the file is split across tasks.

    Returns:
        The match table, with the columns of :data:`ringup.schemas.MATCHES`.

    Raises:
        SchemaError: A table is missing a required column.
        ValueError: A date bound cannot be parsed or the export file cannot be read.
    """
    if isinstance(order_lines, str):
        has_string_ids = (
            schemas.with_source_id_types(schemas.STORES, stores)["store_id"] == "string"
        )
        order_lines = read_order_file(
            pos_lines.sparkSession, order_lines, marketplace, multi_line, has_string_ids
        )
    elif order_lines.dtypes != list(schemas.ORDER_LINES.items()):
        order_lines = load_order_table(_ensure_line_id(order_lines), marketplace)
    return Reconciliation(
        order_lines, _ensure_line_id(pos_lines), stores, products, start, end, rules
    ).passes.final
