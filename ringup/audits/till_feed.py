"""Data quality checks for the POS feed, and a breakdown of the lines excluded from matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    substring,
    when,
)

from ringup.functions.aggregates import (
    count_sum,
    set_fingerprint,
    money_sum,
    first_line_values,
)
from ringup.functions.dates import is_in_delivery_window
from ringup.operators import till
from ringup.operators.joins import with_group_totals
from ringup.operators.scope import get_default_window
from ringup.operators.unions import union_tables
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.storage.scratch import materialize

PREFIX_LENGTH = 4
# Smaller UPC sets match unrelated baskets too often to be a reliable signal.
MIN_MATCHING_CODES = 3


def pos_filter_funnel(
    cleaned_orders: DataFrame,
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate all POS lines by store and outcome: 'kept' for matching, or the first filter they fail."""
    in_scope_stores = till.restrict_to_order_cities(stores, cleaned_orders).select(
        "store_id", lit(True).alias("is_searched")
    )
    charge_codes = materialize(till.get_charge_codes(products, rules)).withColumn(
        "is_charge", lit(True)
    )
    filters = {
        "window": get_default_window(cleaned_orders, rules).holds("pos_date"),
        **till.get_merchandise_filters(rules),
        "city": isnotnull("is_searched"),
        "description": isnull("is_charge"),
    }
    outcome = coalesce(
        *(
            when(~condition.eqNullSafe(True), name)
            for name, condition in filters.items()
        ),
        lit("kept"),
    )
    return (
        pos_lines.join(in_scope_stores, "store_id", "left")
        .join(charge_codes, "upc", "left")
        .groupBy("store_id", outcome.alias("outcome"))
        .agg(count("*").alias("row_count"), money_sum("net_sales").alias("net_sales"))
    )


def pos_feed_gaps(
    order_headers: DataFrame, pos_lines: DataFrame, stores: DataFrame
) -> DataFrame:
    """Find date gaps in each store's POS feed and count the orders due during each gap."""
    active_dates = materialize(
        pos_lines.select("store_id", "pos_date")
        .filter(isnotnull("pos_date"))
        .distinct()
    )
    min_date, max_date = (
        active_dates.agg(agg_func("pos_date")).scalar() for agg_func in (F.min, F.max)
    )
    # Add sentinel dates just outside the range so that leading and trailing gaps are detected too.
    sentinel_dates = stores.select(
        "store_id", explode(array(min_date - 1, max_date + 1)).alias("pos_date")
    )
    next_date = lead("pos_date").over(
        Window.partitionBy("store_id").orderBy("pos_date")
    )
    gaps = (
        union_tables(
            [active_dates.join(stores, "store_id", "left_semi"), sentinel_dates]
        )
        .select(
            "store_id",
            (col("pos_date") + 1).alias("gap_start"),
            (next_date - 1).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter("gap_days > 0")
    )
    order_counts = order_headers.groupBy(
        col("store_id").alias("due_in"), "delivery_date"
    ).count()
    during_gap = expr(
        "due_in = store_id AND delivery_date BETWEEN gap_start AND gap_end"
    )
    return (
        gaps.join(order_counts, during_gap, "left")
        .groupBy(gaps.columns)
        .agg(count_sum("count").alias("order_count"))
    )


def _aggregate_by_code(
    lines: DataFrame, id_col: str, date_col: str, *aggs: Column
) -> DataFrame:
    """Aggregate to one row per ``id_col`` and UPC, taking the store and date from the first line."""
    grouped = lines.filter(isnotnull(id_col)).groupBy(id_col, "upc")
    return grouped.agg(
        *first_line_values("store_id", date_col),
        F.min("line_id").alias("line_id"),
        *aggs,
    )


def double_rung_transactions(merchandise: DataFrame) -> DataFrame:
    """Find marketplace-tender transactions that duplicate an earlier basket from the same store and date.

    Baskets are grouped by content fingerprint to avoid pairwise comparison.
    """
    aggs = (
        F.sum("qty").alias("qty"),
        F.sum("net_sales").alias("net_sales"),
        till.tender_sales(),
    )
    baskets = (
        _aggregate_by_code(merchandise, "txn_id", "pos_date", *aggs)
        .groupBy("txn_id")
        .agg(
            *first_line_values("store_id", "pos_date"),
            money_sum("net_sales").alias("basket_sales"),
            F.sum("tender_sales").alias("tender_sales"),
            set_fingerprint("upc", "qty", "net_sales").alias("content"),
        )
    )
    marketplace_baskets = materialize(
        till.filter_marketplace_baskets(baskets).dropna(subset=["store_id", "pos_date"])
    )
    with_group_stats = with_group_totals(
        marketplace_baskets,
        ["store_id", "pos_date", "content"],
        F.min("txn_id").alias("original_txn_id"),
        count("*").alias("group_size"),
    )
    return with_group_stats.filter("txn_id != original_txn_id").select(
        "txn_id",
        "original_txn_id",
        "store_id",
        "pos_date",
        "basket_sales",
        "group_size",
    )


def _fingerprint_code_sets(lines: DataFrame, id_col: str, date_col: str) -> DataFrame:
    return (
        _aggregate_by_code(lines, id_col, date_col)
        .groupBy(id_col)
        .agg(
            *first_line_values("store_id", date_col),
            count("upc").alias("item_count"),
            set_fingerprint("upc").alias("codes"),
        )
        .filter(col("item_count") >= MIN_MATCHING_CODES)
    )


def tender_prefix_discovery(
    cleaned_orders: DataFrame, merchandise: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of transactions per card prefix that match an order's UPC set, store and delivery window.

    A high rate on a prefix that is not ``listed`` suggests marketplace cards missing from the rules.
    """
    order_fingerprints = _fingerprint_code_sets(
        cleaned_orders, "order_id", "delivery_date"
    ).select("store_id", "codes", "delivery_date")
    matched_txns = (
        _fingerprint_code_sets(merchandise, "txn_id", "pos_date")
        .join(order_fingerprints.distinct(), ["store_id", "codes"])
        .filter(is_in_delivery_window(rules))
        .select("txn_id", lit(True).alias("is_mirror"))
        .distinct()
    )
    payments = merchandise.select(
        substring("account", 1, PREFIX_LENGTH).alias("prefix"), "txn_id"
    )
    return (
        payments.dropna()
        .distinct()
        .join(matched_txns, "txn_id", "left")
        .groupBy("prefix")
        .agg(count("*").alias("txn_count"), count("is_mirror").alias("mirror_count"))
        .withColumn("mirror_rate", col("mirror_count") / col("txn_count"))
        .withColumn("listed", col("prefix").isin(*rules.tender_prefixes))
    )
