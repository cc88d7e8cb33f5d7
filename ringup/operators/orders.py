"""Transform the marketplace export into cleaned order lines, the order book and order headers."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bround,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lower,
    try_divide,
    when,
    xxhash64,
)

from ringup import schemas
from ringup.functions.aggregates import first_line_values, strict_sum
from ringup.functions.codes import to_pos_code
from ringup.functions.dates import leading_date
from ringup.operators.joins import (
    broadcast_if_small,
    repartition_unless_skewed,
    prefilter,
    with_group_totals,
)
from ringup.operators.runs import with_run_keys, with_scope_keys
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import TOTAL_MONEY_TYPE, TOTAL_QTY_TYPE, conform_keeping_ids
from ringup.session import HOT_LOCATION_ORDERS
from ringup.storage.scratch import materialize, materialize_all

CLEAN_COLUMNS = (
    "line_id",
    "order_id",
    "store_id",
    "city",
    "delivery_date",
    "upc",
    "item",
    "qty",
    "revenue",
    "substituted",
)
ORDER_GROUP_KEY = ("order_id", "store_id", "city", "delivery_date")
ORDER_TOTAL_COLUMNS = (
    "order_line_count",
    "order_qty",
    "order_sales",
    "substituted_count",
)
ORDER_HEADERS_SCHEMA: schemas.Schema = {
    "order_id": "bigint",
    "store_id": "bigint",
    "city": "string",
    "delivery_date": "date",
    "order_line_count": "bigint",
    "item_count": "bigint",
    "order_qty": TOTAL_QTY_TYPE,
    "order_sales": TOTAL_MONEY_TYPE,
    "substituted_count": "bigint",
}


def get_drop_conditions(rules: MatchRules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each reason for dropping an order line to its predicate."""
    return {
        "no_qty": isnull("qty"),
        "redelivered": ~lower("is_redelivered").eqNullSafe("false"),
        "no_item": isnull("item"),
        "bag_fee": col("item").isin(*rules.ignored_items),
    }


def filter_order_lines(
    lines: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Keep lines for goods picked in a store, dropping redeliveries, fees and items that were not found."""
    return lines.filter(~reduce(or_, get_drop_conditions(rules).values()))


def parse_dates(df: DataFrame, column: str) -> DataFrame:
    """Replace a string column with the date parsed from its prefix."""
    return df.withColumn(column, leading_date(col(column)))


def flag_substitutions(
    lines: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Add a 0/1 ``substituted`` flag, which is null where the fulfilment type is null."""
    is_substitute = col("fulfilment_type").isin(*rules.substitution_types)
    return lines.withColumn("substituted", is_substitute.cast("int"))


def normalize_codes(lines: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Add ``upc``, the product code normalized to POS format."""
    return lines.withColumn("upc", to_pos_code(col("raw_code"), rules))


def impute_zero_qty(lines: DataFrame) -> DataFrame:
    """Impute the quantity of weighed goods, which is exported as zero, from revenue and unit price."""
    weight = bround(try_divide("revenue", "unit_price"), 2)
    return lines.withColumn(
        "qty", when(col("qty") == 0, weight).otherwise(col("qty")).cast(TOTAL_QTY_TYPE)
    )


def attach_order_city(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the ``city`` of each row's store, null for an unknown store."""
    return orders.join(
        broadcast_if_small(stores.select("store_id", "city")), "store_id", "left"
    )


def clean_order_lines(
    lines: DataFrame, stores: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Apply all row-level cleaning steps. Also supports streaming DataFrames."""
    return (
        filter_order_lines(lines, rules)
        .transform(parse_dates, "delivery_date")
        .transform(flag_substitutions, rules)
        .transform(normalize_codes, rules)
        .transform(impute_zero_qty)
        .transform(attach_order_city, stores)
        .select(with_run_keys(lines, *CLEAN_COLUMNS))
    )


def order_total_exprs() -> list[Column]:
    """Return the aggregate expressions that compute the four order totals from cleaned lines."""
    return [
        count("line_id").alias("order_line_count"),
        strict_sum("qty").cast(TOTAL_QTY_TYPE).alias("order_qty"),
        strict_sum("revenue").cast(TOTAL_MONEY_TYPE).alias("order_sales"),
        strict_sum("substituted").alias("substituted_count"),
    ]


def add_order_totals(cleaned_lines: DataFrame) -> DataFrame:
    """Add order-level totals to each cleaned line."""
    return with_group_totals(cleaned_lines, ["order_id"], *order_total_exprs())


def prepare_orders(
    order_lines: DataFrame, stores: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Validate and clean exported order lines, then add the city and order totals."""
    order_lines = conform_keeping_ids(order_lines, schemas.ORDER_LINES, "order_lines")
    stores = conform_keeping_ids(stores, schemas.STORES, "stores")
    return add_order_totals(clean_order_lines(order_lines, stores, rules))


def aggregate_order_items(cleaned_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order, UPC, store and date, with the line count in ``ordered_lines``.

    An item on m order lines and n POS lines then produces one joined row instead of m * n. An order's items
    stay colocated so that its IDs, which may be long strings, compress well in downstream shuffles.
    """
    valid_lines = repartition_unless_skewed(
        cleaned_lines.filter("order_id IS NOT NULL AND upc IS NOT NULL"), "order_id"
    )
    return valid_lines.groupBy(
        with_run_keys(cleaned_lines, *ORDER_GROUP_KEY, "upc")
    ).agg(count("*").alias("ordered_lines"))


def order_parts(cleaned_lines: DataFrame) -> DataFrame:
    """Return one row (a part) per order, store and delivery date, with the totals of the whole order.

    Most orders have a single part. ``is_first`` marks the part with the lowest ``line_id``, with ties broken by
    earliest delivery date. Lines with a null ``order_id`` never match, but still contribute to the dates and
    cities searched; each of their parts is treated as a separate order.
    """
    window = Window.partitionBy(
        *with_run_keys(cleaned_lines, "order_id"),
        when(isnull("order_id"), xxhash64(*ORDER_GROUP_KEY)),
    )
    totals = {
        name: when(
            bool_and(isnotnull(name)).over(window), F.sum(name).over(window)
        ).cast(ORDER_HEADERS_SCHEMA[name])
        for name in ORDER_TOTAL_COLUMNS
    }
    row_number = F.row_number().over(
        window.orderBy("line_id", asc_nulls_last("delivery_date"))
    )
    return (
        cleaned_lines.groupBy(with_run_keys(cleaned_lines, *ORDER_GROUP_KEY))
        .agg(F.min("line_id").alias("line_id"), *order_total_exprs())
        .withColumns({**totals, "is_first": row_number == 1})
        .drop("line_id")
    )


class OrderBook(NamedTuple):
    """Order input to the matching passes: the results of :func:`aggregate_order_items` and :func:`order_parts`.

    ``may_be_busy`` is false once it is known that no store or city has enough orders to need a bounded search.
    """

    items: DataFrame
    parts: DataFrame
    may_be_busy: bool = True

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "OrderBook":
        """Apply a function that filters orders to both DataFrames."""
        return self._replace(
            items=func(self.items, *args), parts=func(self.parts, *args)
        )

    def only(self, selected_orders: DataFrame) -> "OrderBook":
        """Filter to the selected orders and materialize. A Bloom filter drops most other items before the shuffle."""
        order_ids = materialize(selected_orders.select("order_id").distinct())
        dfs = prefilter(self.items, order_ids, ["order_id"]), self.parts
        items, parts = materialize_all(
            *(df.join(order_ids, "order_id", "left_semi") for df in dfs)
        )
        return self._replace(items=items, parts=parts)

    def busy_places(self, location_column: str) -> DataFrame | None:
        """Return the stores or cities above ``HOT_LOCATION_ORDERS`` with their scope keys; None if there are none."""
        if not self.may_be_busy:
            return None
        counts = (
            self.parts.groupBy(with_scope_keys(self.parts, location_column))
            .count()
            .dropna()
        )
        hot_locations = counts.filter(
            col("count") > HOT_LOCATION_ORDERS.of(counts.sparkSession)
        ).drop("count")
        return None if hot_locations.isEmpty() else hot_locations

    def measured(self) -> "OrderBook":
        """Compute ``may_be_busy`` once for all passes.

        Checking cities is enough, since a store never has more orders than its city.
        """
        return self._replace(may_be_busy=self.busy_places("city") is not None)


def order_headers(cleaned_lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines to one row per order, taking the store, city and date from its first line."""
    return (
        cleaned_lines.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            *first_line_values("store_id", "city", "delivery_date"),
            count_distinct("upc").alias("item_count"),
            *order_total_exprs(),
        )
        .select(*ORDER_HEADERS_SCHEMA)
    )


def order_codes(cleaned_lines: DataFrame) -> DataFrame:
    """Return the distinct UPCs of each order."""
    return cleaned_lines.select("order_id", "upc").dropna().distinct()
