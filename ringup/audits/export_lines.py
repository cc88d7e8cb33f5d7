"""Data quality checks for the marketplace export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from ringup.functions.codes import check_digit_status
from ringup.functions.dates import leading_date
from ringup.functions.text import any_of
from ringup.operators.joins import with_group_totals
from ringup.operators.orders import (
    attach_order_city,
    get_drop_conditions,
    filter_order_lines,
    normalize_codes,
)
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import ORDER_LINES, require_columns
from ringup.storage.scratch import materialize


def _collect_reasons(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, reason) for reason, condition in conditions.items()))
    )


def find_dropped_lines(
    order_lines: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the lines dropped during cleaning, with all applicable ``reasons``."""
    conditions = get_drop_conditions(rules)
    return order_lines.filter(any_of(conditions.values())).withColumn(
        "reasons", _collect_reasons(conditions)
    )


def flag_kept_line_issues(
    order_lines: DataFrame, stores: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the retained lines with a ``reasons`` array of any issues that could prevent a match."""
    missing_price = coalesce("unit_price", lit(0)) == 0
    conditions = {
        "no_order_id": isnull("order_id"),
        "bad_date": isnull(leading_date(col("delivery_date"))),
        "no_city": isnull("city"),
        "no_code": isnull("raw_code"),
        "no_revenue": isnull("revenue"),
        "qty_unknown": (col("qty") == 0) & (isnull("revenue") | missing_price),
    }
    return attach_order_city(filter_order_lines(order_lines, rules), stores).withColumn(
        "reasons", _collect_reasons(conditions)
    )


def order_line_rejects(
    order_lines: DataFrame,
    stores: DataFrame,
    quarantine_path: str,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per line and issue, for both dropped and retained lines.

    Dropped lines are written with all their columns and reasons to ``quarantine_path``, a new directory.
    """
    require_columns(order_lines, ORDER_LINES, "order_lines")
    quarantined = materialize(find_dropped_lines(order_lines, rules), quarantine_path)

    def explode_reasons(lines: DataFrame, dropped: bool) -> DataFrame:
        reason = explode("reasons").alias("reason")
        return lines.select(
            "line_id", reason, "order_id", lit(dropped).alias("dropped")
        )

    return explode_reasons(quarantined, True).union(
        explode_reasons(flag_kept_line_issues(order_lines, stores, rules), False)
    )


def item_code_quality(
    order_lines: DataFrame,
    pos_lines: DataFrame,
    products: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate each export code's check digit and look up its normalized UPC in the product and POS tables."""
    code_counts = (
        order_lines.filter(isnotnull("raw_code"))
        .groupBy("raw_code")
        .agg(count("*").alias("line_count"))
    )
    listed_upcs = products.select("upc", lit(True).alias("listed"))
    sold_upcs = pos_lines.select("upc").distinct().withColumn("sold", lit(True))
    return (
        with_group_totals(
            normalize_codes(code_counts, rules),
            ["upc"],
            count("*").alias("codes_sharing"),
        )
        .join(listed_upcs, "upc", "left")
        .join(sold_upcs, "upc", "left")
        .fillna(False)
        .withColumn("check_status", check_digit_status(col("raw_code"), rules))
        .select(
            "raw_code",
            "upc",
            "line_count",
            "check_status",
            "listed",
            "sold",
            "codes_sharing",
        )
    )
