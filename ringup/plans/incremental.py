"""Incremental matching: recompute only the orders that newly added lines can affect."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from ringup.operators import orders, till
from ringup.operators.unions import union_tables
from ringup.plans.passes import Passes
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import MATCHES
from ringup.storage.scratch import materialize, materialize_all

# A change that reaches both this line count and this fraction of all lines affects most orders through
# popular UPCs. Identifying the few unaffected orders would then cost more than a full recompute.
LARGE_CHANGE_LINES = 10_000
LARGE_CHANGE_SHARE = 0.05


class RematchResult(NamedTuple):
    """The rematched order IDs, all their current match rows, and whether this was a full recompute."""

    order_ids: DataFrame
    matches: DataFrame
    is_whole: bool = False


def _semi_join(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    return left.join(right.select(*key).distinct(), list(key), "left_semi")


def _is_large_change(change: DataFrame, all_lines: DataFrame) -> bool:
    changed_count = change.count()
    return (
        changed_count >= LARGE_CHANGE_LINES
        and changed_count >= LARGE_CHANGE_SHARE * all_lines.count()
    )


def _find_affected_orders(
    cleaned_lines: DataFrame, changed_items: DataFrame
) -> list[DataFrame]:
    """Find the orders that have a changed transaction's POS items as candidates in any pass."""
    tender_items = till.tender_lines(changed_items)
    same_store_lines = _semi_join(
        cleaned_lines, _semi_join(cleaned_lines, tender_items, "store_id"), "order_id"
    )
    order_parts = materialize(orders.order_parts(same_store_lines)).withColumnRenamed(
        "order_sales", "pos_sales"
    )
    return [
        _semi_join(cleaned_lines, changed_items, "store_id", "upc"),
        _semi_join(cleaned_lines, tender_items, "city", "upc"),
        _semi_join(order_parts, tender_items, "store_id", "pos_sales"),
        # A match with a null date wins without producing a row, so the order may have depended on a previous amount.
        _semi_join(
            order_parts.filter(isnull("delivery_date")), tender_items, "store_id"
        ),
    ]


def rematch(
    cleaned_lines: DataFrame,
    searched_lines: DataFrame,
    existing_matches: DataFrame,
    changed_orders: DataFrame,
    changed_txns: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> RematchResult:
    """Recompute matches for the affected orders, producing the same rows as a full run.

    Orders do not compete for transactions, so an order is affected only if it changed, or if a changed
    transaction is one of its candidates or was matched to it on an amount that is now stale. Lines are
    append-only, so a shared item never disappears. Candidate transactions are loaded in full because their
    totals include lines recorded elsewhere. A large change triggers a full recompute.

    Args:
        cleaned_lines: All cleaned order lines.
        searched_lines: All POS lines in the scope of the run.
        existing_matches: The match table before the change.
        changed_orders: The ``order_id`` of each new order line.
        changed_txns: The ``txn_id`` of each new line in ``searched_lines``.
    """
    pos_cache = till.PosItemCache(searched_lines, rules)

    def build_order_book(lines: DataFrame) -> orders.OrderBook:
        return orders.OrderBook(
            *materialize_all(
                orders.aggregate_order_items(lines), orders.order_parts(lines)
            )
        )

    if _is_large_change(changed_orders, cleaned_lines) or _is_large_change(
        changed_txns, searched_lines
    ):
        order_book = build_order_book(cleaned_lines.filter(isnotnull("order_id")))
        order_ids = order_book.parts.filter("is_first").select("order_id")
        return RematchResult(
            order_ids, Passes(order_book, pos_cache, rules).final, is_whole=True
        )

    changed_items = pos_cache.items_of(changed_txns)
    affected_dfs = [
        changed_orders,
        _semi_join(existing_matches, changed_items, "txn_id"),
        *_find_affected_orders(cleaned_lines, changed_items),
    ]
    order_ids = materialize(
        union_tables(df.select("order_id") for df in affected_dfs).dropna().distinct()
    )

    order_book = build_order_book(
        cleaned_lines.join(order_ids, "order_id", "left_semi")
    )
    store_lines = _semi_join(searched_lines, order_book.parts, "store_id")
    city_lines = _semi_join(
        till.tender_lines(searched_lines), order_book.items, "city", "upc"
    )
    return RematchResult(
        order_ids,
        Passes(
            order_book, pos_cache.items_of(store_lines.unionByName(city_lines)), rules
        ).final,
    )


def diff_match_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows of both match tables, flagged ``was_there`` (before) and ``is_there`` (after)."""
    combined = before.withColumn("is_later", lit(False)).unionByName(
        after.withColumn("is_later", lit(True))
    )
    return combined.groupBy(*MATCHES).agg(
        bool_or(~col("is_later")).alias("was_there"),
        bool_or("is_later").alias("is_there"),
    )


def classify_pair_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each order-transaction pair in either table as 'added', 'removed', 'updated' or 'unchanged'."""
    pairs = (
        diff_match_rows(before, after)
        .groupBy("order_id", "txn_id")
        .agg(
            count_if("was_there").alias("rows_before"),
            count_if("is_there").alias("rows_after"),
            bool_and(col("was_there") & col("is_there")).alias("same_rows"),
        )
    )
    change_type = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .when(col("same_rows"), "unchanged")
        .otherwise("updated")
    )
    return pairs.select(
        "order_id", "txn_id", change_type.alias("change"), "rows_before", "rows_after"
    )
