"""Checks for reused ids and for referential integrity against the store and product tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull

from ringup.operators.unions import union_with_source


def _deduplicate_pos_lines(pos_lines: DataFrame, *columns: str) -> DataFrame:
    return (
        pos_lines.selectExpr("line_id", "pos_date AS day", *columns)
        .distinct()
        .drop("line_id")
    )


def _date_range_aggs() -> list[Column]:
    return [F.min("day").alias("first_date"), F.max("day").alias("last_date")]


def identifier_conflicts(cleaned_orders: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Find orders and transactions that span multiple stores or dates, making their first line unrepresentative."""
    lines = union_with_source(
        "kind",
        {
            "order": cleaned_orders.selectExpr(
                "order_id AS id", "store_id", "delivery_date AS day"
            ),
            "transaction": _deduplicate_pos_lines(
                pos_lines, "txn_id AS id", "store_id"
            ),
        },
    )
    store_day_counts = (
        lines.filter(isnotnull("id")).groupBy("kind", "id", "store_id", "day").count()
    )
    return (
        store_day_counts.groupBy("kind", "id")
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("store_id").alias("store_count"),
            count_distinct("day").alias("date_count"),
            *_date_range_aggs(),
        )
        .filter("store_count > 1 OR date_count > 1")
    )


def unknown_references(
    cleaned_orders: DataFrame,
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Find store ids and UPCs in order or POS lines that are missing from their dimension tables."""

    def find_missing_keys(join_key: str, dimension: DataFrame) -> DataFrame:
        def filter_unmatched(lines: DataFrame) -> DataFrame:
            return lines.filter(isnotnull(join_key)).join(
                dimension.select(join_key), join_key, "left_anti"
            )

        value_expr = f"CAST({join_key} AS string) AS missing_value"
        unmatched_orders = filter_unmatched(cleaned_orders).selectExpr(
            value_expr, "delivery_date AS day"
        )
        return union_with_source(
            "source",
            {
                "orders": unmatched_orders,
                "pos": _deduplicate_pos_lines(filter_unmatched(pos_lines), value_expr),
            },
        )

    lines = union_with_source(
        "field",
        {
            "store_id": find_missing_keys("store_id", stores),
            "upc": find_missing_keys("upc", products),
        },
    )
    return lines.groupBy("source", "field", "missing_value").agg(
        count("*").alias("line_count"), *_date_range_aggs()
    )
