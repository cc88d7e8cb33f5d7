"""Reports on marketplace prices, substitutions and sales volumes. None of them requires match results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    last,
    percentile_approx,
    rank,
    unix_date,
)

from ringup.operators import orders
from ringup.operators.joins import with_group_totals
from ringup.operators.median import exact_median
from ringup.operators.till import tender_sales
from ringup.operators.unions import union_tables
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.storage.scratch import materialize

DAYS_PER_WEEK = 7
BASKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def get_latest_pos_prices(lookup_keys: DataFrame, merchandise: DataFrame) -> DataFrame:
    """Return the latest ``till_price`` for each store and UPC as of ``delivery_date``.

    Prices are forward-filled over one row per day, regardless of how many lines a store has for a UPC.
    """
    item_key = ["store_id", "upc"]
    requested_days = lookup_keys.select(*item_key, col("delivery_date").alias("day"))
    pos_sales = merchandise.select(
        *item_key, col("pos_date").alias("day"), "net_sales", "qty"
    )
    daily_price = F.sum("net_sales").cast("double") / F.sum("qty").cast("double")
    latest_price = last("till_price", ignorenulls=True).over(
        Window.partitionBy(item_key).orderBy("day")
    )
    return (
        union_tables([requested_days, pos_sales])
        .dropna(subset=[*item_key, "day"])
        .groupBy(*item_key, "day")
        .agg(daily_price.alias("till_price"), bool_or(isnull("qty")).alias("is_asked"))
        .withColumn("till_price", latest_price)
        .filter("is_asked AND till_price IS NOT NULL")
        .select(*item_key, col("day").alias("delivery_date"), "till_price")
    )


def online_markup_by_item(
    order_lines: DataFrame, merchandise: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each item's online price with the latest POS price in the same store."""
    priced_lines = (
        orders.filter_order_lines(order_lines.filter("unit_price > 0"), rules)
        .transform(orders.parse_dates, "delivery_date")
        .transform(orders.normalize_codes, rules)
    )
    compared = priced_lines.join(
        get_latest_pos_prices(priced_lines, merchandise),
        ["store_id", "upc", "delivery_date"],
    )
    ratios = materialize(
        compared.selectExpr("upc", "store_id", "unit_price / till_price AS ratio")
    )
    summary = ratios.groupBy("upc").agg(
        count("*").alias("line_count"),
        count_distinct("store_id").alias("store_count"),
        avg("ratio").alias("mean_ratio"),
    )
    return summary.join(
        exact_median(ratios, "upc", "ratio").withColumnRenamed(
            "median", "median_ratio"
        ),
        "upc",
    )


def substitution_rates(cleaned_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each store's most substituted items and add their chain-wide rate. Ties at the cutoff are kept."""
    lines = cleaned_lines.dropna(subset=["store_id", "upc", "substituted"])
    chain_rates = lines.groupBy("upc").agg(avg("substituted").alias("chain_rate"))
    rank_window = Window.partitionBy("store_id").orderBy(desc("substituted_lines"))
    return (
        lines.groupBy("store_id", "upc")
        .agg(
            count("*").alias("line_count"),
            F.sum("substituted").alias("substituted_lines"),
            avg("substituted").alias("store_rate"),
        )
        .filter("substituted_lines > 0")
        .withColumn("item_rank", rank().over(rank_window))
        .filter(col("item_rank") <= top_n)
        .join(chain_rates, "upc")
        .select(
            "store_id",
            "upc",
            "line_count",
            "substituted_lines",
            "store_rate",
            "chain_rate",
            "item_rank",
        )
    )


def marketplace_share(merchandise: DataFrame) -> DataFrame:
    """Compute the marketplace's share of each city's sales, per day and over the trailing week."""
    week_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("pos_date"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        merchandise.dropna(subset=["city", "pos_date"])
        .groupBy("city", "pos_date")
        .agg(F.sum("net_sales").alias("total_sales"), tender_sales())
        .withColumn(
            "day_share", col("tender_sales").cast("double") / col("total_sales")
        )
        .withColumn(
            "week_share",
            F.sum("tender_sales").over(week_window).cast("double")
            / F.sum("total_sales").over(week_window),
        )
    )


def find_popular_items(
    merchandise: DataFrame, min_share_denominator: int = 200
) -> DataFrame:
    """Return the UPCs that are too frequent in a city to be strong evidence of a match.

    The counts are exact: partial aggregation before the shuffle makes them as cheap as a sketch.
    """
    counts = (
        merchandise.dropna(subset=["city", "upc"])
        .groupBy("city", "upc")
        .agg(count("*").alias("line_count"))
    )
    counts_with_totals = with_group_totals(
        counts, ["city"], F.sum("line_count").alias("city_lines")
    )
    return counts_with_totals.filter(
        col("line_count") * min_share_denominator >= col("city_lines")
    )


def estimate_basket_value_quantiles(baskets: DataFrame) -> DataFrame:
    """Estimate basket value quantiles per city, for marketplace and other transactions."""
    quantiles = percentile_approx(
        "basket_sales", list(BASKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return baskets.groupBy("city", (col("tender_sales") > 0).alias("marketplace")).agg(
        count("*").alias("basket_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(BASKET_QUANTILES)),
    )
