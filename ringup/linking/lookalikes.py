"""Set-similarity joins on basket item codes and item name tokens."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, least, lit, log

from ringup.functions.dates import date_diff
from ringup.functions.text import words
from ringup.operators.joins import join_within_delivery_window
from ringup.operators.orders import order_codes, order_headers
from ringup.operators.ranking import prefer_highest, keep_best
from ringup.operators.similarity import find_similar_sets
from ringup.operators.till import basket_codes, build_basket_headers
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.storage.scratch import materialize, materialize_all

# Relaxes the candidate filters before the exact check, so that floating-point error cannot drop a valid pair.
TOLERANCE = 1e-9


def weighted_basket_matches(
    order_lines: DataFrame,
    pos_lines: DataFrame,
    threshold: float = 0.55,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Match orders to baskets of any tender in their city and delivery window by weighted Jaccard similarity.

    Codes are IDF-weighted over baskets. A pair's shared weight is bounded by each side's remaining weight
    from their rarest shared code onwards, so prefix filtering avoids most joins on frequent codes.
    """
    baskets, txn_codes = materialize_all(
        build_basket_headers(pos_lines).drop("store_id"), basket_codes(pos_lines)
    )
    code_frequencies = materialize(
        txn_codes.groupBy("upc").agg(count("*").alias("holders"))
    )
    idf_weight = 1 + log((1 + baskets.count()) / (1 + coalesce("holders", lit(0))))
    relaxed_threshold = threshold - TOLERANCE

    def add_weights(codes: DataFrame, headers: DataFrame, side: str) -> DataFrame:
        id_window = Window.partitionBy(f"{side}_id")
        return (
            codes.join(code_frequencies, "upc", "left")
            .join(headers.dropna(), f"{side}_id")
            .withColumn("weight", idf_weight)
            .withColumn(
                f"{side}_onwards",
                F.sum("weight").over(id_window.orderBy("weight", "upc")),
            )
            .withColumn(f"{side}_total", F.sum("weight").over(id_window))
            .drop("holders")
        )

    def select_prefix(weighted_codes: DataFrame, side: str) -> DataFrame:
        return weighted_codes.filter(
            col(f"{side}_onwards") >= relaxed_threshold * col(f"{side}_total")
        ).drop("weight")

    orders = order_headers(order_lines).select("order_id", "city", "delivery_date")
    order_weights, txn_weights = materialize_all(
        add_weights(order_codes(order_lines), orders, "order"),
        add_weights(txn_codes, baskets, "txn"),
    )

    combined_weight = col("order_total") + col("txn_total")
    max_overlap = least("order_onwards", "txn_onwards")
    candidates = (
        join_within_delivery_window(
            select_prefix(order_weights, "order"),
            select_prefix(txn_weights, "txn"),
            ["city", "upc"],
            rules,
        )
        .filter(max_overlap >= relaxed_threshold * (combined_weight - max_overlap))
        .select(
            "order_id",
            "txn_id",
            combined_weight.alias("totals"),
            date_diff().alias("date_diff"),
        )
        .distinct()
    )
    similarity = least(F.sum("weight") / (col("totals") - F.sum("weight")), lit(1.0))
    return (
        candidates.join(order_weights.select("order_id", "upc", "weight"), "order_id")
        .join(txn_codes, ["txn_id", "upc"])
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared_items"), similarity.alias("similarity"))
        .filter(col("similarity") >= threshold)
        .select("order_id", "txn_id", "shared_items", "similarity", "date_diff")
    )


def chain_wide_basket_matches(
    order_lines: DataFrame,
    pos_lines: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    min_codes: int = 3,
) -> DataFrame:
    """Match orders to baskets with similar code sets, across all stores, dates and tenders."""
    return find_similar_sets(
        order_codes(order_lines), basket_codes(pos_lines), threshold, min_codes
    )


def item_name_matches(
    order_lines: DataFrame, products: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Match order items with unknown codes to the products whose descriptions have the highest token similarity."""
    unknown_items = materialize(
        order_lines.select("upc", "item").distinct().join(products, "upc", "left_anti")
    )
    name_tokens = (
        unknown_items.select("item")
        .distinct()
        .select("item", explode(words(col("item"))))
    )
    description_tokens = products.select(
        col("upc").alias("product_upc"), explode(words(col("description")))
    )
    best_matches = keep_best(
        find_similar_sets(name_tokens, description_tokens, threshold),
        ["item"],
        [prefer_highest("similarity")],
    )
    return unknown_items.join(best_matches, "item").select(
        col("upc").alias("order_upc"), "item", "product_upc", "similarity"
    )
