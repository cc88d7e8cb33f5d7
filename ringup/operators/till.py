"""Transformations from the retailer's point-of-sale (POS) lines to merchandise lines, POS items and baskets."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lower,
    when,
)

from ringup import schemas
from ringup.functions.aggregates import money_sum, first_line_values
from ringup.functions.text import any_of
from ringup.operators.joins import (
    BLOOM_FILTER_CAPACITY,
    broadcast_if_small,
    repartition_unless_skewed,
    groups_fit_in_task,
    prefilter,
    with_group_totals,
)
from ringup.operators.runs import with_run_keys
from ringup.operators.scope import (
    DateBound,
    DateRange,
    get_default_window,
    parse_explicit_window,
    order_cities,
)
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import (
    TOTAL_MONEY_TYPE,
    TOTAL_QTY_TYPE,
    conform,
    conform_keeping_ids,
)
from ringup.session import LARGE_POS_LINES, run_concurrently
from ringup.storage.scratch import materialize

POS_TOTAL_COLUMNS = ("pos_line_count", "pos_qty", "pos_sales")
PREPARED_COLUMNS = (
    "line_id",
    "txn_id",
    "pos_date",
    "store_id",
    "city",
    "upc",
    "description",
    "qty",
    "net_sales",
    "account",
    "tender_flag",
    *POS_TOTAL_COLUMNS,
)
MERCHANDISE_SCHEMA: schemas.Schema = {
    "line_id": "bigint",
    "txn_id": "bigint",
    "pos_date": "date",
    "store_id": "bigint",
    "city": "string",
    "division": "string",
    "upc": "string",
    "qty": "decimal(18,4)",
    "net_sales": "decimal(18,2)",
    "account": "string",
    "tender_flag": "int",
}


def conform_pos_tables(
    pos_lines: DataFrame, stores: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Conform the retailer's three tables to their schemas, preserving id types. Raise if columns are missing."""
    return (
        conform_keeping_ids(pos_lines, schemas.POS_LINES, "pos_lines"),
        conform_keeping_ids(stores, schemas.STORES, "stores"),
        conform(products, schemas.PRODUCTS, "products"),
    )


def _is_null_or_not_in(column: str, values: Sequence[str]) -> Column:
    return isnull(column) | ~col(column).isin(*values)


def get_merchandise_filters(rules: MatchRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the row-level predicates for merchandise lines, keyed by name. All support predicate pushdown."""
    return {
        "qty": col("qty") > 0,
        "promo": _is_null_or_not_in("product_type", rules.excluded_product_types),
        "code": _is_null_or_not_in("upc", rules.excluded_codes),
        "sales": col("net_sales") > 0,
    }


def filter_date_window(pos: DataFrame, window: DateRange) -> DataFrame:
    """Keep the lines whose ``pos_date`` is within the window."""
    return pos.filter(window.holds("pos_date"))


def filter_positive_sales(pos: DataFrame) -> DataFrame:
    """Drop returns, free items and lines with a null quantity or amount."""
    filters = get_merchandise_filters()
    return pos.filter(filters["qty"] & filters["sales"])


def exclude_promotions(pos: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Drop promotion lines. Lines with a null product type are kept."""
    return pos.filter(get_merchandise_filters(rules)["promo"])


def exclude_codes(pos: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Drop bag charges by UPC. Lines with a null UPC are kept."""
    return pos.filter(get_merchandise_filters(rules)["code"])


def get_charge_codes(
    products: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the UPCs whose description indicates a deposit, fee or bag (case-insensitive)."""
    description = lower("description")
    prefix_matches = [
        description.startswith(prefix.lower())
        for prefix in rules.excluded_description_starts
    ]
    phrase_matches = [
        description.contains(phrase.lower())
        for phrase in rules.excluded_description_phrases
    ]
    return products.filter(
        isnotnull("upc") & any_of(prefix_matches + phrase_matches)
    ).select("upc")


def exclude_descriptions(
    pos: DataFrame, products: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Drop deposits, fees and bags. Descriptions are evaluated once per product, not once per line.

    Few UPCs match, but the planner estimates their size from the large product table and would shuffle
    all lines by UPC for the join. Materializing them first gives it accurate size statistics.
    """
    return pos.join(
        materialize(get_charge_codes(products, rules)), "upc", "left_anti"
    ).select(pos.columns)


def flag_tender(pos: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Add ``tender_flag``: 1 for a line paid with a marketplace card, else 0."""
    is_marketplace = any_of(
        col("account").startswith(prefix) for prefix in rules.tender_prefixes
    )
    return pos.withColumn("tender_flag", is_marketplace.cast("int"))


def tender_lines(pos: DataFrame) -> DataFrame:
    """Keep the rows paid with a marketplace card."""
    return pos.filter("tender_flag = 1")


def tender_sales() -> Column:
    """Return an aggregate expression that sums the net sales paid with marketplace cards."""
    return money_sum(when(col("tender_flag") == 1, col("net_sales"))).alias(
        "tender_sales"
    )


def attach_pos_store(pos: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the ``city`` and ``division`` of each line's store, null for an unknown store."""
    return pos.join(broadcast_if_small(stores), "store_id", "left")


def attach_description(pos: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``description`` of each line's product, null for an unknown UPC."""
    return pos.join(products, "upc", "left")


def restrict_to_order_cities(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep the rows whose city appears in ``orders``."""
    return df.join(order_cities(orders), "city", "left_semi")


def keep_merchandise(
    pos: DataFrame, products: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to merchandise lines and add ``tender_flag``, without deduplicating. Also supports streaming input."""
    return (
        filter_positive_sales(pos)
        .transform(exclude_promotions, rules)
        .transform(exclude_codes, rules)
        .transform(exclude_descriptions, products, rules)
        .transform(flag_tender, rules)
    )


def searched_lines(
    merchandise: DataFrame, stores: DataFrame, orders: DataFrame, window: DateRange
) -> DataFrame:
    """Filter :func:`keep_merchandise` output to the date window and the cities in ``orders``, and add ``city``."""
    stores_in_scope = materialize(
        restrict_to_order_cities(stores.select("store_id", "city"), orders)
    )
    return filter_date_window(merchandise, window).join(
        broadcast_if_small(stores_in_scope), "store_id"
    )


def _get_totals_key(pos: DataFrame, rules: MatchRules) -> list[str]:
    return (
        with_run_keys(pos, "txn_id", "upc")
        if rules.pos_totals == "item"
        else with_run_keys(pos, "txn_id")
    )


def add_pos_totals(pos: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Add totals to each line, per transaction and item or per transaction, depending on ``rules.pos_totals``."""
    return with_group_totals(
        pos,
        _get_totals_key(pos, rules),
        count("*").alias("pos_line_count"),
        F.sum("qty").alias("pos_qty"),
        F.sum("net_sales").alias("pos_sales"),
    )


def prepare_pos(
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    start: DateBound = None,
    end: DateBound = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate the retailer's tables and return the POS lines in scope for the cleaned ``orders``, with totals."""
    pos_lines, stores, products = conform_pos_tables(pos_lines, stores, products)
    window, merchandise = run_concurrently(
        pos_lines.sparkSession,
        lambda: parse_explicit_window(start, end) or get_default_window(orders, rules),
        lambda: keep_merchandise(pos_lines, products, rules),
    )
    searched = searched_lines(merchandise, stores, orders, window)
    return attach_description(add_pos_totals(searched, rules), products).select(
        *PREPARED_COLUMNS
    )


def fold_scans(searched: DataFrame) -> DataFrame:
    """Aggregate repeated scans of an item in a transaction into one row, with the count in ``rung_lines``.

    Lines with a null transaction id cannot be matched and are dropped.
    """
    return (
        repartition_unless_skewed(searched.filter(isnotnull("txn_id")), "txn_id")
        .groupBy("txn_id", "upc", "store_id", "city", "pos_date", "tender_flag")
        .agg(
            F.min("line_id").alias("line_id"),
            count("*").alias("rung_lines"),
            F.sum("qty").alias("qty"),
            F.sum("net_sales").alias("net_sales"),
        )
    )


def build_pos_items(
    aggregated_scans: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    txns_fit_in_task: bool = False,
) -> DataFrame:
    """Add the totals of :func:`add_pos_totals` to aggregated scans, producing the input of the matching passes.

    An item in a transaction has at most two aggregated rows per store and date, regardless of scan
    count, so a window function is safe for item totals. A whole transaction has no such bound, so
    transaction totals use a window function only if ``txns_fit_in_task`` is set.
    """
    group_keys = _get_totals_key(aggregated_scans, rules)
    sums = {
        "pos_line_count": F.sum("rung_lines"),
        "pos_qty": F.sum("qty"),
        "pos_sales": F.sum("net_sales"),
    }
    if rules.pos_totals == "item" or txns_fit_in_task:
        with_totals = aggregated_scans.withColumns(
            {
                name: total.over(Window.partitionBy(group_keys))
                for name, total in sums.items()
            }
        )
    else:
        with_totals = with_group_totals(
            materialize(aggregated_scans),
            group_keys,
            *(total.alias(name) for name, total in sums.items()),
        )
    casts = {
        "pos_qty": col("pos_qty").cast(TOTAL_QTY_TYPE),
        "pos_sales": col("pos_sales").cast(TOTAL_MONEY_TYPE),
    }
    return with_totals.withColumns(casts).drop("qty", "net_sales")


class PosItemCache:
    """Lazily materialized :func:`build_pos_items` output for the in-scope lines or subsets of them.

    Most transactions come from walk-in customers and are needed only for the few orders with no
    marketplace tender candidate. Each requested subset rescans the input lines.
    """

    def __init__(self, searched: DataFrame, rules: MatchRules = DEFAULT_RULES) -> None:
        self._searched = searched
        self._rules = rules

    @cached_property
    def is_worth_narrowing(self) -> bool:
        """Whether the input is large and prefiltering to marketplace transactions would drop much of it."""
        marketplace_txn_id = when(col("tender_flag") == 1, col("txn_id"))
        counts = (
            count("*"),
            count(marketplace_txn_id),
            approx_count_distinct(marketplace_txn_id, rsd=0.1),
        )
        line_count, tender_line_count, tender_txn_count = self._searched.agg(
            *counts
        ).first()
        return (
            line_count
            > max(
                LARGE_POS_LINES.of(self._searched.sparkSession), 2 * tender_line_count
            )
            and tender_txn_count <= BLOOM_FILTER_CAPACITY
        )

    @cached_property
    def items(self) -> DataFrame:
        """The items of all transactions."""
        return self._written(self._searched)

    @cached_property
    def marketplace_items(self) -> DataFrame:
        """The items of all transactions with any marketplace tender. May include false positives."""
        return self.items_of(tender_lines(self._searched))

    def items_of(self, txns: DataFrame) -> DataFrame:
        """Return all items of the transactions in ``txns``. May include false positives."""
        return self._written(prefilter(self._searched, txns, ["txn_id"]))

    def scans_shared_with(self, order_items: DataFrame) -> DataFrame:
        """Return aggregated scans, without totals, for the ordered store and UPC pairs. May include false positives."""
        return materialize(
            fold_scans(prefilter(self._searched, order_items, ["store_id", "upc"]))
        )

    def _written(self, lines: DataFrame) -> DataFrame:
        txns_fit_in_task = self._rules.pos_totals != "item" and groups_fit_in_task(
            lines.dropna(subset="txn_id"), "txn_id"
        )
        return materialize(
            build_pos_items(fold_scans(lines), self._rules, txns_fit_in_task)
        )


def filter_merchandise(
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate the full POS history and return its merchandise lines, with store and tender columns.

    Replayed rows are not deduplicated, which saves a shuffle when only basket membership is needed, not totals.
    """
    pos_lines, stores, products = conform_pos_tables(pos_lines, stores, products)
    return attach_pos_store(
        keep_merchandise(pos_lines, products, rules), stores
    ).select(*MERCHANDISE_SCHEMA)


def _deduplicate_merchandise(merchandise: DataFrame, stores: DataFrame) -> DataFrame:
    return attach_pos_store(merchandise.drop("product_type").distinct(), stores).select(
        *MERCHANDISE_SCHEMA
    )


def merchandise_lines(
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the output of :func:`filter_merchandise` with replayed rows deduplicated."""
    pos_lines, stores, products = conform_pos_tables(pos_lines, stores, products)
    return _deduplicate_merchandise(
        keep_merchandise(pos_lines, products, rules), stores
    )


def basket_lines(
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the :func:`merchandise_lines` with a non-null transaction id."""
    pos_lines, stores, products = conform_pos_tables(pos_lines, stores, products)
    merchandise = keep_merchandise(
        pos_lines.filter(isnotnull("txn_id")), products, rules
    )
    return _deduplicate_merchandise(
        repartition_unless_skewed(merchandise, "txn_id"), stores
    )


def pos_baskets(merchandise: DataFrame) -> DataFrame:
    """Aggregate merchandise lines to one row per transaction, taking store, city and date from its first line."""
    return (
        merchandise.filter(isnotnull("txn_id"))
        .groupBy("txn_id")
        .agg(
            *first_line_values("store_id", "city", "pos_date"),
            count("*").alias("line_count"),
            count_distinct("upc").alias("item_count"),
            F.sum("qty").alias("basket_qty"),
            F.sum("net_sales").alias("basket_sales"),
            tender_sales(),
        )
    )


def build_basket_headers(merchandise: DataFrame) -> DataFrame:
    """Return one row per transaction with the store, city and date of its first line and a ``marketplace`` flag."""
    transactions = merchandise.filter(isnotnull("txn_id")).groupBy("txn_id")
    is_marketplace = (F.max("tender_flag") == 1).alias("marketplace")
    return transactions.agg(
        *first_line_values("store_id", "city", "pos_date"), is_marketplace
    )


def filter_marketplace_baskets(baskets: DataFrame) -> DataFrame:
    """Keep the baskets paid at least in part with a marketplace card."""
    return baskets.filter("tender_sales > 0")


def basket_codes(merchandise: DataFrame) -> DataFrame:
    """Return the distinct UPCs in each transaction."""
    return merchandise.select("txn_id", "upc").dropna().distinct()
