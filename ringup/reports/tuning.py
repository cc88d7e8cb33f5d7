"""Diagnostics on a run's scope, passes and cost, for tuning the match rules and date window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ringup.functions.aggregates import count_sum
from ringup.operators.candidates import add_candidate_count, filter_unresolved_orders
from ringup.operators.overlap import line_pair_count_expr
from ringup.operators.till import restrict_to_order_cities, tender_lines
from ringup.operators.unions import union_tables, union_with_source
from ringup.plans.passes import Passes, store_shortlist
from ringup.plans.reconciliation import Reconciliation
from ringup.storage.scratch import materialize

QTY_GAP_THRESHOLDS = (0.5, 1, 2, 3, 5, 10)


def search_scope(run: Reconciliation) -> DataFrame:
    """Preview a run per city: its date window, store, order and POS row counts, and orders after the window."""
    start, end = (lit(day).cast("date") for day in run.window)
    rows = union_with_source(
        "kind",
        {
            "store": restrict_to_order_cities(run.stores, run.order_parts).select(
                "city"
            ),
            "order": run.headers.filter(isnotnull("city")).select(
                "city", "delivery_date"
            ),
            "line": run.searched_lines.select("city", "tender_flag"),
        },
    )
    return rows.groupBy("city").agg(
        start.alias("start_date"),
        end.alias("end_date"),
        count_if(col("kind") == "store").alias("store_count"),
        count_if(col("kind") == "order").alias("order_count"),
        count_if(col("delivery_date") > end).alias("orders_after_window"),
        count_if(col("kind") == "line").alias("pos_rows"),
        count_sum("tender_flag").alias("tender_rows"),
    )


def match_pass_funnel(passes: Passes) -> DataFrame:
    """Count each stage's input orders, orders with a candidate, and orders that remain ambiguous."""
    all_order_ids = passes.orders.parts.filter("is_first").select("order_id").dropna()
    stage_inputs = {stage: all_order_ids for stage in passes.stages} | {
        "city": filter_unresolved_orders(
            all_order_ids, passes.by_store, passes.rules.store_settle_gap
        ),
        "amount": filter_unresolved_orders(
            all_order_ids, passes.merged, passes.rules.merged_settle_gap
        ),
    }
    pairs = materialize(passes.pairs_by_stage)
    txns_per_order = pairs.groupBy("stage", "order_id").count()
    counts = union_tables(
        [
            union_with_source(
                "stage",
                {
                    stage: ids.agg(count("*").alias("orders_in"))
                    for stage, ids in stage_inputs.items()
                },
            ),
            pairs.groupBy("stage").agg(
                F.sum("row_count").alias("row_count"),
                count_distinct("txn_id").alias("txns_found"),
            ),
            txns_per_order.groupBy("stage").agg(
                count("*").alias("orders_found"),
                count_if(col("count") > 1).alias("orders_tied"),
            ),
        ]
    )
    columns = ("orders_in", "row_count", "orders_found", "txns_found", "orders_tied")
    return counts.groupBy("stage").agg(
        *(count_sum(column).alias(column) for column in columns)
    )


def shortlist_sizes(passes: Passes) -> DataFrame:
    """Return the store pass's shortlist, with the number of remaining candidates per order."""
    shortlist = store_shortlist(passes.orders, passes.till)
    columns = ("store_id", "order_id", "txn_id", "tender_flag", "matched_lines")
    return add_candidate_count(materialize(shortlist.select(*columns)))


def settle_threshold_sweep(
    passes: Passes, thresholds: Sequence[float] = QTY_GAP_THRESHOLDS
) -> DataFrame:
    """Report the resolved order count and remaining city pass workload for each quantity gap threshold.

    The city pass's line pairs are counted from block sizes, without generating the pairs.
    """
    blocks = (
        tender_lines(passes.till)
        .groupBy("city", "upc")
        .agg(F.sum("rung_lines").alias("rung_lines"))
    )
    pair_counts = (
        passes.orders.items.join(blocks, ["city", "upc"])
        .groupBy("order_id")
        .agg(F.sum(line_pair_count_expr()).alias("pairs"))
    )
    workload = passes.orders.parts.filter("is_first AND order_id IS NOT NULL").join(
        pair_counts, "order_id", "left"
    )
    min_gaps = (
        tender_lines(passes.by_store)
        .groupBy("order_id")
        .agg(F.min("qty_abs_diff").alias("gap"))
    )

    def build_threshold_metrics(max_gap: float) -> Column:
        threshold = lit(max_gap).cast("decimal(18,2)")
        is_unresolved = isnull("gap") | (col("gap") >= threshold)
        return struct(
            threshold.alias("max_gap"),
            count_if(~is_unresolved).alias("settled_orders"),
            count_if(is_unresolved).alias("open_orders"),
            count_sum(when(is_unresolved, col("order_line_count"))).alias("open_lines"),
            count_sum(when(is_unresolved, col("pairs"))).alias("city_pairs"),
        )

    metrics = workload.join(min_gaps, "order_id", "left").agg(
        array(*map(build_threshold_metrics, thresholds)).alias("outcomes")
    )
    return metrics.select(inline("outcomes"))


def rule_change_impact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each order's matched transactions between two match tables."""
    pairs = union_with_source(
        "side",
        {
            "old": old.select("order_id", "txn_id"),
            "new": new.select("order_id", "txn_id"),
        },
    )
    counts = (
        pairs.groupBy("order_id", "txn_id")
        .agg(*(bool_or(col("side") == side).alias(side) for side in ("old", "new")))
        .groupBy("order_id")
        .agg(
            count_if("old").alias("old_count"),
            count_if("new").alias("new_count"),
            count_if(col("old") & col("new")).alias("common_count"),
        )
    )
    change = (
        when(col("old_count") == 0, "gained")
        .when(col("new_count") == 0, "lost")
        .when(col("common_count") == greatest("old_count", "new_count"), "same")
        .when(col("common_count") == 0, "replaced")
        .otherwise("overlapping")
    )
    return counts.withColumn("change", change)


def match_date_lags(matches: DataFrame) -> DataFrame:
    """Return the per-city distribution of the lag in days between delivery date and POS date."""
    distinct_matches = matches.select(
        "order_id", "txn_id", "city", "date_diff"
    ).distinct()
    lags = distinct_matches.groupBy("city", "date_diff").agg(
        count("*").alias("match_count")
    )
    city_window = Window.partitionBy("city")
    total = F.sum("match_count").over(city_window)
    return lags.withColumns(
        {
            "share": col("match_count") / total,
            "cumulative_share": F.sum("match_count").over(
                city_window.orderBy("date_diff")
            )
            / total,
            "within_share": F.sum("match_count").over(
                city_window.orderBy(F.abs("date_diff"))
            )
            / total,
        }
    )


def _compute_block_sizes(
    order_items: DataFrame, pos_items: DataFrame, location_column: str
) -> DataFrame:
    order_counts = order_items.groupBy(location_column, "upc").agg(
        F.sum("ordered_lines").alias("order_rows")
    )
    pos_counts = pos_items.groupBy(location_column, "upc").agg(
        F.sum("rung_lines").alias("pos_rows")
    )
    return order_counts.join(pos_counts, [location_column, "upc"]).withColumn(
        "pair_count", col("order_rows") * col("pos_rows")
    )


def pair_volume_by_block(passes: Passes, top_n: int = 100) -> DataFrame:
    """Return the (store, UPC) and (city, UPC) blocks with the most line pairs. Ties at the cutoff are kept.

    Ranks are computed from the histogram of block sizes, which is much smaller than the table of blocks.
    """
    blocks_by_level = {
        "store": _compute_block_sizes(passes.orders.items, passes.till, "store_id"),
        "city": _compute_block_sizes(
            passes.orders.items, tender_lines(passes.till), "city"
        ),
    }
    blocks = materialize(union_with_source("level", blocks_by_level))

    level_window = Window.partitionBy("level")
    larger_block_count = F.sum("count").over(
        level_window.orderBy(desc("pair_count"))
    ) - col("count")
    top_sizes = (
        blocks.groupBy("level", "pair_count")
        .count()
        .withColumn(
            "share",
            col("pair_count")
            / F.sum(col("pair_count") * col("count")).over(level_window),
        )
        .withColumn("block_rank", larger_block_count + 1)
        .filter(col("block_rank") <= top_n)
    )
    return blocks.join(top_sizes, ["level", "pair_count"]).select(
        *(
            "level",
            "store_id",
            "city",
            "upc",
            "order_rows",
            "pos_rows",
            "pair_count",
            "share",
        ),
        col("block_rank").cast("int"),
    )
