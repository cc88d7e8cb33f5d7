"""Reports on the match status of each order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnull,
    lit,
    when,
)

from ringup.functions.aggregates import money_sum
from ringup.operators.unions import union_with_source
from ringup.plans.reconciliation import Reconciliation
from ringup.schemas import MATCHES

ORDER_DETAIL_COLUMNS = ("order_id", "store_id", "delivery_date", "order_sales")


def get_order_outcomes(headers: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each order's ``status`` ('unmatched', 'single' or 'tied') and lowest matched transaction ID."""
    matches_per_order = matches.groupBy("order_id").agg(
        count_distinct("txn_id").alias("txn_count"), F.min("txn_id").alias("txn_id")
    )
    txn_count = coalesce("txn_count", lit(0))
    status = (
        when(txn_count == 0, "unmatched")
        .when(txn_count == 1, "single")
        .otherwise("tied")
    )
    return headers.join(matches_per_order, "order_id", "left").select(
        *ORDER_DETAIL_COLUMNS,
        status.alias("status"),
        txn_count.alias("txn_count"),
        "txn_id",
    )


def order_match_status(run: Reconciliation) -> DataFrame:
    """Return each order's outcome with ``found_by``, the earliest pass that produced one of its final matches."""
    stage_matches = union_with_source(
        "stage",
        {
            "store": run.passes.by_store,
            "city": run.passes.by_city,
            "final": run.matches,
        },
    )
    stage_flags = (
        bool_or(col("stage") == stage).alias(f"in_{stage}")
        for stage in ("store", "city", "final")
    )
    found_by = (
        when(bool_or("in_store"), "store")
        .when(bool_or("in_city"), "city")
        .otherwise("amount")
    )
    earliest_passes = (
        stage_matches.groupBy(*MATCHES)
        .agg(*stage_flags)
        .filter("in_final")
        .groupBy("order_id")
        .agg(found_by.alias("found_by"))
    )
    return get_order_outcomes(run.headers, run.matches).join(
        earliest_passes, "order_id", "left"
    )


def unmatched_orders(run: Reconciliation) -> DataFrame:
    """Return the unmatched orders, each with its most likely ``reason``."""
    trading_days = run.searched_lines.selectExpr(
        "store_id", "pos_date AS delivery_date", "true AS traded"
    )
    reason = (
        when(isnull("delivery_date"), "no_date")
        .when(isnull("order_qty") | isnull("order_sales"), "no_totals")
        .when(isnull("city"), "no_city")
        .when(col("delivery_date") > lit(run.window.end), "after_window")
        .when(isnull("traded"), "no_till_lines")
        .otherwise("not_found")
    )
    return (
        run.headers.join(run.passes.final.select("order_id"), "order_id", "left_anti")
        .join(trading_days.distinct(), ["store_id", "delivery_date"], "left")
        .select(*ORDER_DETAIL_COLUMNS, reason.alias("reason"))
    )


def match_rate_rollup(outcomes: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up order outcomes by store, city and division, with a grand total."""
    is_unmatched = col("status") == "unmatched"
    level = (
        when(grouping("division") == 1, "total")
        .when(grouping("city") == 1, "division")
        .when(grouping("store_id") == 1, "city")
        .otherwise("store")
    )
    measures = {
        "order_count": count("*"),
        "matched_orders": count_if(~is_unmatched),
        "tied_orders": count_if(col("status") == "tied"),
        "match_rate": count_if(~is_unmatched) / count("*"),
        "unmatched_sales": money_sum(when(is_unmatched, col("order_sales"))),
    }
    return (
        outcomes.join(stores, "store_id", "left")
        .rollup("division", "city", "store_id")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", "division", "city", "store_id", *measures)
    )
