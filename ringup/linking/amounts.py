"""Match orders to transactions by sales amount, without comparing items."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log,
    sequence,
)

from ringup.functions.dates import date_diff, delivery_window_dates
from ringup.operators.joins import salted_join
from ringup.operators.ranking import keep_best, prefer_lowest
from ringup.operators.till import filter_marketplace_baskets
from ringup.operators.unions import union_tables
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import TOTAL_MONEY_TYPE
from ringup.storage.scratch import materialize

ORDER_AMOUNT_COLUMNS = ["store_id", "delivery_date", "order_sales"]
BASKET_AMOUNT_COLUMNS = ["store_id", "pos_date", "basket_sales"]


def _amount_bucket(amount: Column) -> Column:
    return floor(log(amount))


def _find_adjacent_amounts(
    orders: DataFrame, baskets: DataFrame, tolerance: Decimal, rules: MatchRules
) -> DataFrame:
    """Find the nearest basket amounts below and above each distinct order amount, per search date.

    Both sides are unioned and sorted within window partitions by store, date and amount bucket. Amounts are
    deduplicated, so partition size is bounded by the bucket's width in cents, regardless of store volume.
    """
    max_gap = col("order_sales") * lit(tolerance)
    buckets = sequence(
        _amount_bucket(col("order_sales") - max_gap),
        _amount_bucket(col("order_sales") + max_gap),
    )
    order_amounts = (
        orders.select(ORDER_AMOUNT_COLUMNS)
        .distinct()
        .withColumn("pos_date", explode(delivery_window_dates(rules)))
        .withColumn("band", explode(buckets))
    )
    basket_amounts = (
        baskets.select(BASKET_AMOUNT_COLUMNS)
        .distinct()
        .withColumn("band", _amount_bucket(col("basket_sales")))
    )

    bucket_window = Window.partitionBy("store_id", "pos_date", "band")
    amount = coalesce("order_sales", "basket_sales")
    nearest_below = F.max("basket_sales").over(bucket_window.orderBy(amount))
    nearest_above = F.min("basket_sales").over(bucket_window.orderBy(amount.desc()))
    return (
        union_tables([order_amounts, basket_amounts])
        .select(
            *ORDER_AMOUNT_COLUMNS,
            "pos_date",
            array_distinct(array(nearest_below, nearest_above)).alias("neighbours"),
        )
        .select(
            *ORDER_AMOUNT_COLUMNS,
            "pos_date",
            explode("neighbours").alias("basket_sales"),
        )
        .filter(F.abs(col("order_sales") - col("basket_sales")) <= max_gap)
    )


def near_amount_matches(
    headers: DataFrame,
    baskets: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Match each order to the marketplace-tender baskets closest in amount within its store and delivery window.

    Ties are broken by the nearest date; any remaining ties are all kept.

    Args:
        tolerance: The maximum amount difference, as a fraction of the order's revenue. Must be in [0, 1).
    """
    if not 0 <= tolerance < 1:
        raise ValueError(f"tolerance must be at least 0 and below 1, not {tolerance}")
    orders = materialize(
        headers.filter("order_sales > 0")
        .select("order_id", *ORDER_AMOUNT_COLUMNS)
        .dropna()
    )
    baskets = materialize(
        filter_marketplace_baskets(baskets)
        .select("txn_id", *BASKET_AMOUNT_COLUMNS)
        .dropna()
    )

    candidates = _find_adjacent_amounts(orders, baskets, tolerance, rules).withColumns(
        {
            "sales_gap": (col("order_sales") - col("basket_sales")).cast(
                TOTAL_MONEY_TYPE
            ),
            "date_diff": date_diff(),
        }
    )
    nearest = keep_best(
        candidates,
        ORDER_AMOUNT_COLUMNS,
        [prefer_lowest(F.abs("sales_gap")), prefer_lowest(F.abs("date_diff"))],
    )
    matches = salted_join(
        materialize(orders.join(nearest, ORDER_AMOUNT_COLUMNS)),
        baskets,
        BASKET_AMOUNT_COLUMNS,
    )
    return matches.select(
        "order_id",
        "txn_id",
        "store_id",
        "order_sales",
        "basket_sales",
        "sales_gap",
        "date_diff",
    )
