"""Reports on discrepancies between marketplace revenue and POS sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    stddev_samp,
    try_divide,
    when,
)

from ringup.functions.aggregates import money_sum
from ringup.operators.candidates import select_matched_pairs
from ringup.operators.joins import with_group_totals
from ringup.operators.till import (
    filter_date_window,
    filter_marketplace_baskets,
    tender_lines,
)
from ringup.operators.unions import union_tables
from ringup.plans.reconciliation import Reconciliation
from ringup.schemas import TOTAL_MONEY_TYPE, TOTAL_QTY_TYPE
from ringup.storage.scratch import materialize


def find_unmatched_transactions(run: Reconciliation) -> DataFrame:
    """Return the marketplace-tender transactions in the date window that have no matching order.

    ``searched`` is false for transactions that the run skipped because they are outside the orders' cities.
    """
    searched_txns = run.passes.till.select(
        "txn_id", lit(True).alias("searched")
    ).distinct()
    return (
        filter_date_window(
            filter_marketplace_baskets(run.baskets_of(tender_lines(run.goods))),
            run.window,
        )
        .join(run.passes.final.select("txn_id").distinct(), "txn_id", "left_anti")
        .join(searched_txns, "txn_id", "left")
        .select(
            *("txn_id", "store_id", "city", "pos_date", "basket_sales", "tender_sales"),
            isnotnull("searched").alias("searched"),
        )
    )


def shared_transactions(matches: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return transactions matched to multiple orders, with the ``excess`` of order sales over basket sales."""
    matched_pairs = matches.select("order_id", "txn_id", "order_sales").distinct()
    return (
        with_group_totals(matched_pairs, ["order_id"], count("*").alias("txn_count"))
        .groupBy("txn_id")
        .agg(
            count("*").alias("order_count"),
            F.min("order_id").alias("lowest_order_id"),
            count_if(col("txn_count") == 1).alias("sole_claims"),
            money_sum("order_sales").alias("claimed_sales"),
        )
        .filter("order_count > 1")
        .join(baskets.select("txn_id", "basket_sales"), "txn_id")
        .withColumn(
            "excess",
            (col("claimed_sales") - col("basket_sales")).cast(TOTAL_MONEY_TYPE),
        )
    )


def reconcile_lines(
    matches: DataFrame, cleaned_lines: DataFrame, merchandise: DataFrame
) -> DataFrame:
    """Compare each matched order and transaction by UPC. ``matches`` is read twice."""
    pairs = select_matched_pairs(matches)

    def aggregate_by_upc(
        lines: DataFrame, id_column: str, amount_column: str, prefix: str
    ) -> DataFrame:
        totals = (
            lines.filter(isnotnull("upc"))
            .groupBy(id_column, "upc")
            .agg(
                F.sum("qty").cast(TOTAL_QTY_TYPE).alias(f"{prefix}_qty"),
                F.sum(amount_column).cast(TOTAL_MONEY_TYPE).alias(f"{prefix}_sales"),
            )
        )
        return pairs.join(totals, id_column).withColumn(f"is_{prefix}", lit(True))

    order_totals = aggregate_by_upc(cleaned_lines, "order_id", "revenue", "ordered")
    pos_totals = aggregate_by_upc(merchandise, "txn_id", "net_sales", "rung")
    status = (
        when(isnull("is_rung"), "order_only")
        .when(isnull("is_ordered"), "pos_only")
        .when(col("ordered_qty") != col("rung_qty"), "qty_differs")
        .when(col("ordered_sales") != col("rung_sales"), "amount_differs")
        .otherwise("equal")
    )
    compared = order_totals.join(pos_totals, ["order_id", "txn_id", "upc"], "full")
    return compared.withColumn("status", status).drop("is_ordered", "is_rung")


def store_day_settlement(headers: DataFrame, merchandise: DataFrame) -> DataFrame:
    """Compare order revenue with marketplace-tender sales per store and day, without any matching."""
    order_sales = headers.selectExpr(
        "store_id", "delivery_date AS business_date", "order_id", "order_sales"
    )
    pos_sales = tender_lines(merchandise).selectExpr(
        "store_id", "pos_date AS business_date", "txn_id", "net_sales"
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("business_date")
    return (
        union_tables([order_sales, pos_sales])
        .dropna(subset=["store_id", "business_date"])
        .groupBy("store_id", "business_date")
        .agg(
            count("order_id").alias("order_count"),
            (count("order_id") - count("order_sales")).alias("unpriced_orders"),
            money_sum("order_sales").alias("order_sales"),
            count_distinct("txn_id").alias("txn_count"),
            money_sum("net_sales").alias("tender_sales"),
        )
        .withColumn(
            "sales_gap",
            (col("order_sales") - col("tender_sales")).cast(TOTAL_MONEY_TYPE),
        )
        .withColumn(
            "running_gap",
            F.sum("sales_gap").over(cumulative_window).cast(TOTAL_MONEY_TYPE),
        )
    )


def _filter_single_matches(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("status = 'single' AND store_id IS NOT NULL")


def cross_store_fulfilment(outcomes: DataFrame, pos_items: DataFrame) -> DataFrame:
    """Aggregate orders placed with one store and fulfilled by another, with the count in the reverse direction."""
    txn_stores = pos_items.groupBy("txn_id").agg(
        min_by("store_id", "line_id").alias("pos_store_id")
    )
    flows = materialize(
        _filter_single_matches(outcomes)
        .join(txn_stores, "txn_id")
        .groupBy(col("store_id").alias("order_store_id"), "pos_store_id")
        .agg(
            count("*").alias("order_count"),
            money_sum("order_sales").alias("order_sales"),
        )
    )
    reverse_flows = flows.selectExpr(
        "pos_store_id AS order_store_id",
        "order_store_id AS pos_store_id",
        "order_count AS reverse_count",
    )
    return (
        with_group_totals(
            flows, ["order_store_id"], F.sum("order_count").alias("store_orders")
        )
        .filter("order_store_id != pos_store_id")
        .join(reverse_flows, ["order_store_id", "pos_store_id"], "left")
        .select(
            *flows.columns,
            (col("order_count") / col("store_orders")).alias("share"),
            coalesce("reverse_count", lit(0)).alias("reverse_count"),
        )
    )


def find_sales_gap_outliers(
    outcomes: DataFrame, baskets: DataFrame, z_threshold: float = 3
) -> DataFrame:
    """Return orders whose gap between revenue and basket sales is a z-score outlier within their store."""
    sales_gap = (col("order_sales") - col("basket_sales")).cast(TOTAL_MONEY_TYPE)
    gaps = materialize(
        _filter_single_matches(outcomes)
        .join(baskets.select("txn_id", "basket_sales"), "txn_id")
        .select("order_id", "txn_id", "store_id", sales_gap.alias("sales_gap"))
    )
    return (
        with_group_totals(
            gaps,
            ["store_id"],
            (F.sum("sales_gap").cast("double") / count("*")).alias("mean_gap"),
            stddev_samp("sales_gap").alias("gap_deviation"),
            # Floating-point error can give identical gaps a standard deviation just above zero.
            (F.min("sales_gap") < F.max("sales_gap")).alias("gaps_differ"),
        )
        .filter("gaps_differ")
        .drop("gaps_differ")
        .withColumn(
            "z_score", try_divide(col("sales_gap") - col("mean_gap"), "gap_deviation")
        )
        .filter(F.abs("z_score") > z_threshold)
    )
