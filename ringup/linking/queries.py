"""Entry points for the additional linking strategies. Each reads ``data_dir`` and uses the default rules."""

from pyspark.sql import DataFrame, SparkSession

from ringup.linking import amounts, contention, crosswalk, lookalikes, reviews, splits
from ringup.operators.orders import clean_order_lines
from ringup.plans.reconciliation import Reconciliation
from ringup.reports.clerks import get_latest_verdicts
from ringup.sources.tables import DataFolder
from ringup.storage.state import get_state_path


def near_amount_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the marketplace-tender baskets closest in amount to each order, within 5%."""
    run = Reconciliation.from_folder(spark, data_dir)
    return amounts.near_amount_matches(run.headers, run.baskets)


def split_transaction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of transactions that cover an order's items together but not individually."""
    run = Reconciliation.from_folder(spark, data_dir)
    return splits.split_transaction_matches(run.cleaned_lines, run.goods)


def weighted_basket_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar baskets in each order's city, giving rare items more weight."""
    run = Reconciliation.from_folder(spark, data_dir)
    return lookalikes.weighted_basket_matches(run.cleaned_lines, run.goods)


def approx_basket_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baskets similar to each order across the chain, regardless of store, date and tender."""
    run = Reconciliation.from_folder(spark, data_dir)
    return lookalikes.chain_wide_basket_matches(run.cleaned_lines, run.goods)


def item_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products whose descriptions best match order items with unknown codes."""
    data = DataFolder(spark, data_dir)
    return lookalikes.item_name_matches(
        clean_order_lines(data.order_lines, data.stores), data.products
    )


def code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer POS codes for unknown marketplace codes from matched baskets."""
    return crosswalk.code_crosswalk(Reconciliation.from_folder(spark, data_dir))


def grow_code_crosswalk(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Learn code mappings by iteratively matching, remapping codes and rematching."""
    run = Reconciliation.from_folder(spark, data_dir)
    return crosswalk.grow_code_crosswalk(
        run, get_state_path(spark, state_dir, "crosswalk")
    )


def match_orders_with_crosswalk(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the match table with the stored code mappings applied, learning them first if none are stored."""
    run = Reconciliation.from_folder(spark, data_dir)
    path = get_state_path(spark, state_dir, "crosswalk")
    mappings = crosswalk.open_crosswalk_table(spark, path)
    if not mappings.next_version:
        crosswalk.grow_code_crosswalk(run, path)
    return crosswalk.match_with_crosswalk(run, mappings.read())


def apply_match_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final links: reviewer-confirmed pairs and the best remaining match for every other order."""
    verdicts = get_latest_verdicts(DataFolder(spark, data_dir).match_reviews)
    return reviews.apply_match_reviews(
        Reconciliation.from_folder(spark, data_dir), verdicts
    )


def match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked orders and transactions into clusters of competing matches."""
    return contention.match_clusters(Reconciliation.from_folder(spark, data_dir).passes)


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match orders and transactions one-to-one, taking the highest-ranked pairs first."""
    return contention.one_to_one_matches(
        Reconciliation.from_folder(spark, data_dir).passes
    )


def best_total_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-to-one assignment that maximizes total item overlap."""
    return contention.best_total_assignment(
        Reconciliation.from_folder(spark, data_dir).passes
    )
