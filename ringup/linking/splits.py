"""Orders that were rung up as two transactions.

Two pieces that together hold four fifths of an order's codes can lack only a few of them. So one
piece holds one of the order's rarest codes, and the other holds one of the rarest that the first
lacks. Following rare codes in this way finds every split without pairing all of an order's pieces,
and without looking at every basket that merely shares its most popular item.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    row_number,
)

from ringup.functions.aggregates import money_sum
from ringup.operators.joins import join_within_delivery_window, salted_join
from ringup.operators.orders import order_codes, order_headers
from ringup.operators.till import basket_codes, build_basket_headers
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.storage.scratch import materialize

SIDES = ("first", "second")


def _select_rarest_codes(codes: DataFrame, *per: str) -> DataFrame:
    """Keep one more of each group's rarest codes than the two pieces may lack."""
    place = row_number().over(Window.partitionBy(*per).orderBy("holders", "upc"))
    return codes.withColumn("place", place).filter("place <= item_count - needed + 1")


def _is_partial_match(held: str, size: str) -> Column:
    """Most of the transaction belongs to the order, but it does not cover the order by itself."""
    return (col(held) * 2 > col(size)) & (col(held) < col("needed"))


def _find_candidate_splits(
    ordered: DataFrame, rung: DataFrame, rules: MatchRules
) -> DataFrame:
    small_enough = col("size") < 2 * (col("needed") - 1)
    openers = (
        join_within_delivery_window(
            materialize(_select_rarest_codes(ordered, "order_id")),
            rung,
            ["store_id", "upc"],
            rules,
        )
        .filter(small_enough)
        .select("order_id", col("txn_id").alias("opener"), "pos_date", "size")
        .distinct()
    )
    lacking = (
        openers.join(ordered, "order_id")
        .join(
            rung.selectExpr("txn_id AS opener", "upc", "true AS is_held"),
            ["opener", "upc"],
            "left",
        )
        .withColumn(
            "held", F.count("is_held").over(Window.partitionBy("order_id", "opener"))
        )
        .filter(_is_partial_match("held", "size") & isnull("is_held"))
        .transform(_select_rarest_codes, "order_id", "opener")
        .select("order_id", "opener", "needed", "store_id", "pos_date", "upc")
    )
    return (
        salted_join(materialize(lacking), rung, ["store_id", "pos_date", "upc"])
        .filter(small_enough)
        .select(
            "order_id",
            least("opener", "txn_id").alias("first_txn_id"),
            greatest("opener", "txn_id").alias("second_txn_id"),
            "pos_date",
        )
        .distinct()
    )


def _verify_splits(
    possible: DataFrame, ordered: DataFrame, rung: DataFrame
) -> DataFrame:
    codes = possible.join(ordered, "order_id")
    for side in SIDES:
        held = rung.selectExpr(
            f"txn_id AS {side}_txn_id", "upc", f"size AS {side}_size"
        )
        codes = codes.join(held, [f"{side}_txn_id", "upc"], "left")
    return (
        codes.groupBy(*possible.columns, "item_count", "needed")
        .agg(
            F.count(coalesce("first_size", "second_size")).alias("covered_items"),
            *(F.count(f"{side}_size").alias(f"{side}_held") for side in SIDES),
            *(F.max(f"{side}_size").alias(f"{side}_size") for side in SIDES),
        )
        .filter(
            _is_partial_match("first_held", "first_size")
            & _is_partial_match("second_held", "second_size")
        )
        .filter("covered_items >= needed")
        .select(*possible.columns, "item_count", "covered_items")
    )


def _add_combined_sales(splits: DataFrame, goods: DataFrame) -> DataFrame:
    pieces = splits.withColumn(
        "txn_id", explode(array("first_txn_id", "second_txn_id"))
    )
    lines = (
        goods.join(pieces, "txn_id", "left_semi")
        .select("txn_id", "line_id", "net_sales")
        .distinct()
    )
    sales = lines.groupBy("txn_id").agg(F.sum("net_sales").alias("basket_sales"))
    return (
        pieces.join(sales, "txn_id")
        .groupBy(splits.columns)
        .agg(money_sum("basket_sales").alias("combined_sales"))
    )


def split_transaction_matches(
    cleaned: DataFrame,
    goods: DataFrame,
    coverage: Fraction = Fraction(4, 5),
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Find two pieces of an order, rung on one day, that only together hold ``coverage`` of its codes.

    A piece is a marketplace-tender transaction in the order's store and days that has more than half
    of its own codes in the order.
    """

    def with_codes(owners: DataFrame, codes: DataFrame, count: str) -> DataFrame:
        owner = owners.columns[0]
        return codes.join(owners.dropna(), owner).withColumn(
            count, F.count("*").over(Window.partitionBy(owner))
        )

    pieces = (
        build_basket_headers(goods)
        .filter("marketplace")
        .select("txn_id", "store_id", "pos_date")
    )
    rung = materialize(with_codes(pieces, basket_codes(goods), "size"))
    orders = order_headers(cleaned).select("order_id", "store_id", "delivery_date")
    ordered = materialize(
        with_codes(orders, order_codes(cleaned), "item_count")
        .filter("item_count > 1")
        .join(rung.groupBy("upc").agg(F.count("*").alias("holders")), "upc", "left")
        .withColumn(
            "needed",
            ceil(col("item_count") * coverage.numerator / coverage.denominator),
        )
    )
    splits = _verify_splits(_find_candidate_splits(ordered, rung, rules), ordered, rung)
    return _add_combined_sales(materialize(splits), goods)
