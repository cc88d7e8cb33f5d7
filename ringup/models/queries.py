"""Queries that train and apply each model on the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringup.models import linkage, pairs, traits
from ringup.operators.orders import clean_order_lines
from ringup.operators.till import filter_merchandise
from ringup.plans.passes import store_candidates
from ringup.plans.reconciliation import Reconciliation
from ringup.reports.clerks import get_latest_verdicts
from ringup.sources.tables import DataFolder
from ringup.storage.state import get_state_path

FIRST_SCORED_DAY = date(2025, 3, 8)


def linkage_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly agreement on tender, items, day and amount indicates a true match."""
    run = Reconciliation.from_folder(spark, data_dir)
    basket_sales = run.baskets_of(run.passes.till).select("txn_id", "basket_sales")
    return linkage.linkage_weights(
        store_candidates(run.passes.orders, run.passes.till, baskets=basket_sales)
    )


def match_probability_model(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Predict the out-of-fold match probability for each pair reviewed by a clerk."""
    run = Reconciliation.from_folder(spark, data_dir)
    verdicts = get_latest_verdicts(DataFolder(spark, data_dir).match_reviews)
    return pairs.match_probability_model(
        run, verdicts, get_state_path(spark, state_dir, "match-models")
    )


def learned_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's best same-store candidate, ranked by a model trained on clerk verdicts."""
    verdicts = get_latest_verdicts(DataFolder(spark, data_dir).match_reviews)
    return pairs.learned_best_match(
        Reconciliation.from_folder(spark, data_dir), verdicts
    )


def marketplace_basket_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the out-of-fold probability that each basket is a marketplace purchase, without payment card features."""
    return traits.marketplace_basket_model(
        filter_merchandise(*DataFolder(spark, data_dir).till_tables)
    )


def substitution_risk_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the substitution probability of order lines from ``first_scored_day`` on, training on earlier days."""
    data = DataFolder(spark, data_dir)
    return traits.substitution_risk_model(
        clean_order_lines(data.order_lines, data.stores), first_scored_day
    )
