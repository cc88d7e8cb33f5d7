"""Enrich and score order-transaction candidate pairs, and build the match table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    expr,
    inline,
    isnotnull,
    min_by,
    struct,
)

from ringup.functions.dates import date_diff
from ringup.functions.numbers import count_ratio, divide_by_count
from ringup.operators.joins import prefilter, with_group_totals
from ringup.operators.orders import ORDER_GROUP_KEY, ORDER_TOTAL_COLUMNS
from ringup.operators.overlap import line_pair_count_expr
from ringup.operators.runs import join_till, filter_in_scope, with_run_keys
from ringup.operators.till import POS_TOTAL_COLUMNS
from ringup.schemas import ID_COLUMNS, MATCHES

SCORE_DECIMALS = 2
MEAN_DECIMALS = 8


def summarize_orders(parts: DataFrame) -> DataFrame:
    """Return each order's totals and the delivery date of its first line."""
    return parts.filter("is_first").select(
        *with_run_keys(parts, "order_id"), "delivery_date", *ORDER_TOTAL_COLUMNS
    )


def attach_order_header(candidates: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the order's totals and, unless already present, the delivery date of its first line."""
    join_keys = with_run_keys(parts, "order_id")
    return candidates.join(
        summarize_orders(parts).drop(*set(candidates.columns).difference(join_keys)),
        join_keys,
    )


def summarize_txns(till: DataFrame) -> DataFrame:
    """Return the date, city and totals from each transaction's first line.

    Ties on ``line_id`` are broken by lowest UPC (nulls last), then date, then city.
    """
    txn_keys = with_run_keys(till, "txn_id")
    sort_key = expr("struct(line_id, upc IS NULL, upc, pos_date, city)")
    first_line = min_by(struct("pos_date", "city", *POS_TOTAL_COLUMNS), sort_key).alias(
        "first_line"
    )
    return till.groupBy(txn_keys).agg(first_line).select(*txn_keys, "first_line.*")


def attach_txn_header(candidates: DataFrame, till: DataFrame) -> DataFrame:
    """Add the date, city and totals of the transaction's first line, whether or not that line matched."""
    return filter_in_scope(candidates.join(summarize_txns(till), "txn_id"))


def add_candidate_count(candidates: DataFrame) -> DataFrame:
    """Add ``candidate_count``, the number of candidates for each row's order."""
    return with_group_totals(
        candidates,
        with_run_keys(candidates, "order_id"),
        count("*").alias("candidate_count"),
    )


def find_shared_city_items(candidates: DataFrame) -> DataFrame:
    """Explode each city candidate's ``shared`` array into one row per (order item, POS item) pair."""
    return candidates.select(
        *with_run_keys(candidates, *ORDER_GROUP_KEY, "txn_id", "pos_date"),
        inline("shared"),
    )


def aggregate_city_overlap(item_pairs: DataFrame) -> DataFrame:
    """Aggregate same-city item pairs into candidates, summing the POS totals over their line pairs."""
    return item_pairs.groupBy(
        with_run_keys(item_pairs, *ORDER_GROUP_KEY, "txn_id", "pos_date", "tender_flag")
    ).agg(
        F.sum(line_pair_count_expr()).alias("matched_lines"),
        *(
            F.sum(line_pair_count_expr() * col(total_col)).alias(total_col)
            for total_col in POS_TOTAL_COLUMNS
        ),
    )


def join_on_amount(parts: DataFrame, tender: DataFrame) -> DataFrame:
    """Join orders to same-store transactions whose POS total equals the order's revenue to the cent."""
    order_totals = (
        parts.filter(isnotnull("order_id"))
        .drop("city", "is_first")
        .withColumn("pos_sales", col("order_sales"))
    )
    txn_totals = tender.select(
        with_run_keys(
            tender, "txn_id", "store_id", "city", "pos_date", *POS_TOTAL_COLUMNS
        )
    )
    join_keys = ["store_id", "pos_sales"]
    return join_till(
        order_totals, prefilter(txn_totals, order_totals, join_keys), join_keys
    ).distinct()


def _score_expressions(
    pair_count: Column | int, qty_abs_diff: Column
) -> dict[str, Column]:
    return {
        "date_diff": date_diff(),
        "match_ratio": count_ratio(col("matched_lines"), col("order_line_count")),
        "line_count_ratio": count_ratio(
            col("order_line_count") * pair_count, col("pos_line_count")
        ),
        "qty_abs_diff": qty_abs_diff,
    }


def score_candidates(candidates: DataFrame) -> DataFrame:
    """Add the four scores that compare an order's totals with those of a POS line."""
    qty_diff = F.abs(col("order_qty") - col("pos_qty"))
    return candidates.withColumns(
        _score_expressions(1, bround(qty_diff, SCORE_DECIMALS))
    )


def score_city_candidates(summed: DataFrame) -> DataFrame:
    """Convert summed POS totals to means over the line pairs, and score against the unrounded means."""
    pair_count = col("matched_lines")
    qty_diff = F.abs(col("order_qty") * pair_count - col("pos_qty"))
    return summed.withColumns(
        {
            **_score_expressions(
                pair_count, divide_by_count(qty_diff, pair_count, SCORE_DECIMALS)
            ),
            "pos_line_count": col("pos_line_count") / pair_count,
            "pos_qty": divide_by_count(col("pos_qty"), pair_count, MEAN_DECIMALS),
            "pos_sales": divide_by_count(col("pos_sales"), pair_count, MEAN_DECIMALS),
        }
    )


def match_report(scored: DataFrame, *extra: str) -> DataFrame:
    """Select and cast the 19 match table columns in schema order, then append any ``extra``. Id columns are not cast."""
    columns = (
        name if name in ID_COLUMNS else f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in MATCHES.items()
    )
    return scored.selectExpr(*with_run_keys(scored), *columns, *extra)


def filter_confident_matches(matches: DataFrame, max_qty_diff: float) -> DataFrame:
    """Keep matches paid entirely by marketplace tender whose quantity difference is below ``max_qty_diff``."""
    return matches.filter(
        (col("tender_flag") == 1) & (col("qty_abs_diff") < max_qty_diff)
    )


def filter_unresolved_orders(
    orders: DataFrame, matches: DataFrame, max_qty_diff: float
) -> DataFrame:
    """Keep the rows of orders with no confident match, including orders with no match at all."""
    join_keys = with_run_keys(orders, "order_id")
    return orders.join(
        filter_confident_matches(matches, max_qty_diff).select(join_keys),
        join_keys,
        "left_anti",
    )


def union_matches(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union the results of two matching passes by column name."""
    return first.unionByName(second)


def deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate identical match rows produced by different passes."""
    return matches.distinct()


def select_matched_pairs(matches: DataFrame) -> DataFrame:
    """Return the distinct order-transaction pairs in a match table."""
    return matches.select("order_id", "txn_id").distinct()
