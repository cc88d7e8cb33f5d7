"""Entry points that run each report on a data directory with the default rules."""

from pyspark.sql import DataFrame, SparkSession

from ringup.operators import orders, till
from ringup.plans.reconciliation import Reconciliation
from ringup.reports import clerks, settlement, status, trade, tuning
from ringup.rules import WHOLE_BASKET_RULES
from ringup.session import map_concurrently
from ringup.sources.tables import DataFolder


def _get_order_outcomes(run: Reconciliation) -> DataFrame:
    return status.get_order_outcomes(run.headers, run.passes.final)


def _load_merchandise(spark: SparkSession, data_dir: str) -> DataFrame:
    return till.merchandise_lines(*DataFolder(spark, data_dir).till_tables)


def order_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order was matched, to how many transactions, and by which pass."""
    return status.order_match_status(Reconciliation.from_folder(spark, data_dir))


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched orders, each with the most likely reason."""
    return status.unmatched_orders(Reconciliation.from_folder(spark, data_dir))


def match_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up match rates and unmatched revenue by store, city and division, with a grand total."""
    run = Reconciliation.from_folder(spark, data_dir)
    return status.match_rate_rollup(_get_order_outcomes(run), run.stores)


def search_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date window, orders and POS volume for each city that a run would search."""
    return tuning.search_scope(Reconciliation.from_folder(spark, data_dir))


def match_pass_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that enter each stage, are matched in it, and remain tied."""
    return tuning.match_pass_funnel(Reconciliation.from_folder(spark, data_dir).passes)


def shortlist_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store pass's shortlist with each order's candidate count."""
    return tuning.shortlist_sizes(Reconciliation.from_folder(spark, data_dir).passes)


def settle_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resolved orders with the city pass workload across several quantity difference thresholds."""
    return tuning.settle_threshold_sweep(
        Reconciliation.from_folder(spark, data_dir).passes
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each order's matches change when comparing whole baskets instead of individual items."""
    run = Reconciliation.from_folder(spark, data_dir)
    basket_totals = till.PosItemCache(run.searched_lines, WHOLE_BASKET_RULES)
    pipelines = run.passes, run.passes.rescored(basket_totals, WHOLE_BASKET_RULES)
    return tuning.rule_change_impact(
        *map_concurrently(spark, lambda pipeline: pipeline.final, pipelines)
    )


def match_date_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between the delivery and POS dates of matched orders, per city."""
    return tuning.match_date_lags(
        Reconciliation.from_folder(spark, data_dir).passes.final
    )


def pair_volume_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocking keys (UPC within a store or city) that produce the most candidate pairs."""
    return tuning.pair_volume_by_block(
        Reconciliation.from_folder(spark, data_dir).passes
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three same-store candidates for each order that needs manual review."""
    return clerks.review_queue(Reconciliation.from_folder(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of orders, stratified by store and match status."""
    return clerks.audit_sample(
        _get_order_outcomes(Reconciliation.from_folder(spark, data_dir))
    )


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's precision and recall against reviewer verdicts."""
    verdicts = clerks.get_latest_verdicts(DataFolder(spark, data_dir).match_reviews)
    return clerks.match_accuracy(
        Reconciliation.from_folder(spark, data_dir).passes, verdicts
    )


def unclaimed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace-tender transactions in the date window that are not matched to any order."""
    return settlement.find_unmatched_transactions(
        Reconciliation.from_folder(spark, data_dir)
    )


def shared_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions matched to more than one order."""
    run = Reconciliation.from_folder(spark, data_dir)
    return settlement.shared_transactions(run.matches, run.baskets_of(run.matches))


def line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and mismatched items for each matched order-transaction pair."""
    run = Reconciliation.from_folder(spark, data_dir)
    return settlement.reconcile_lines(
        run.matches, run.cleaned_lines, run.basket_lines_of(run.matches)
    )


def store_day_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order revenue with marketplace-tender sales per store and day, including the running difference."""
    run = Reconciliation.from_folder(spark, data_dir)
    return settlement.store_day_settlement(run.headers, run.merchandise)


def cross_store_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders placed with one store but fulfilled by another, and their revenue."""
    run = Reconciliation.from_folder(spark, data_dir)
    return settlement.cross_store_fulfilment(_get_order_outcomes(run), run.passes.till)


def sales_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched orders with an unusually large difference between order revenue and POS sales."""
    run = Reconciliation.from_folder(spark, data_dir)
    return settlement.find_sales_gap_outliers(
        status.get_order_outcomes(run.headers, run.matches), run.baskets_of(run.matches)
    )


def online_markup_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each item's online price to its latest POS price in the same store."""
    return trade.online_markup_by_item(
        DataFolder(spark, data_dir).order_lines, _load_merchandise(spark, data_dir)
    )


def substitution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's ten most substituted items, with their chain-wide substitution rates."""
    data = DataFolder(spark, data_dir)
    return trade.substitution_rates(
        orders.clean_order_lines(data.order_lines, data.stores)
    )


def marketplace_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marketplace's share of each city's sales, daily and over the trailing week."""
    return trade.marketplace_share(_load_merchandise(spark, data_dir))


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the UPCs that appear on at least 0.5% of a city's merchandise lines."""
    return trade.find_popular_items(_load_merchandise(spark, data_dir))


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of basket value per city, for marketplace and other transactions."""
    lines = till.basket_lines(*DataFolder(spark, data_dir).till_tables)
    return trade.estimate_basket_value_quantiles(till.pos_baskets(lines))
