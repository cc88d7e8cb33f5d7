"""Intermediate results of the passes for a data directory, used to trace where a candidate was dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from ringup.operators import candidates, ranking
from ringup.operators.joins import salted_join
from ringup.operators.overlap import STORE_BLOCKING, ItemOverlapFinder
from ringup.operators.till import tender_lines
from ringup.plans import passes
from ringup.plans.passes import (
    Passes,
    build_city_candidates,
    score_store_overlaps,
    store_shortlist,
)
from ringup.plans.reconciliation import Reconciliation

CITY_CANDIDATE_KEY = (
    "store_id",
    "city",
    "order_id",
    "txn_id",
    "delivery_date",
    "pos_date",
)
LINE_COUNT_COLUMNS = ("upc", "ordered_lines", "rung_lines")


def _load_passes(spark: SparkSession, data_dir: str) -> Passes:
    return Reconciliation.from_folder(spark, data_dir).passes


def _get_city_item_pairs(pipeline: Passes) -> DataFrame:
    return passes.city_item_pairs(
        pipeline.orders, pipeline.till, pipeline.by_store, pipeline.rules
    )


def store_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each UPC shared by an order and a same-store transaction, with line counts for both sides."""
    pipeline = _load_passes(spark, data_dir)
    join_keys = ["store_id", "upc"]
    order_items = pipeline.orders.items.groupBy("order_id", *join_keys).agg(
        F.sum("ordered_lines").alias("ordered_lines")
    )
    tender_line_count = F.sum(col("rung_lines") * col("tender_flag")).alias(
        "tender_lines"
    )
    pos_items = pipeline.till.groupBy("txn_id", *join_keys).agg(
        F.sum("rung_lines").alias("rung_lines"), tender_line_count
    )
    return salted_join(order_items, pos_items, join_keys).select(
        "store_id", "order_id", "txn_id", *LINE_COUNT_COLUMNS, "tender_lines"
    )


def store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched line count and its marketplace-tender share for every same-store candidate."""
    pipeline = _load_passes(spark, data_dir)
    return ItemOverlapFinder(pipeline.orders, pipeline.till, STORE_BLOCKING).all()


def keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's largest same-store overlaps of any tender type, which the shortlist may omit."""
    pipeline = _load_passes(spark, data_dir)
    overlaps = ItemOverlapFinder(
        pipeline.orders, pipeline.till, STORE_BLOCKING
    ).leading()
    return ranking.keep_best(
        overlaps, ["order_id"], [ranking.prefer_highest("matched_lines")]
    )


def shortlist_store_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store pass's shortlist."""
    pipeline = _load_passes(spark, data_dir)
    return store_shortlist(pipeline.orders, pipeline.till)


def attach_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order's date and totals to the shortlist."""
    pipeline = _load_passes(spark, data_dir)
    return candidates.attach_order_header(
        store_shortlist(pipeline.orders, pipeline.till), pipeline.orders.parts
    )


def attach_txn_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the date, city and totals from each transaction's first line to the shortlist."""
    pipeline = _load_passes(spark, data_dir)
    return candidates.attach_txn_header(
        store_shortlist(pipeline.orders, pipeline.till), pipeline.till
    )


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored shortlist in the match table schema, before the store pass ranks it."""
    pipeline = _load_passes(spark, data_dir)
    return score_store_overlaps(
        store_shortlist(pipeline.orders, pipeline.till), pipeline.orders, pipeline.till
    )


def settled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confident store matches, whose orders skip the city pass."""
    pipeline = _load_passes(spark, data_dir)
    return candidates.filter_confident_matches(
        pipeline.by_store, pipeline.rules.store_settle_gap
    )


def unsettled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines of the unresolved orders that continue to the city pass."""
    run = Reconciliation.from_folder(spark, data_dir)
    lines_with_order_id = run.cleaned_lines.filter(isnotnull("order_id"))
    return candidates.filter_unresolved_orders(
        lines_with_order_id, run.passes.by_store, run.rules.store_settle_gap
    )


def city_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared UPCs for the city pass's shortlist (each unresolved order's largest overlaps)."""
    return _get_city_item_pairs(_load_passes(spark, data_dir)).select(
        *CITY_CANDIDATE_KEY, *LINE_COUNT_COLUMNS
    )


def city_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city pass's scored shortlist, before ranking by quantity difference."""
    pipeline = _load_passes(spark, data_dir)
    return build_city_candidates(_get_city_item_pairs(pipeline), pipeline.orders)


def city_qty_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute difference between mean POS quantity and order quantity per shortlisted city candidate."""
    return city_overlap(spark, data_dir).select(*CITY_CANDIDATE_KEY, "qty_abs_diff")


def union_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the store and city matches."""
    pipeline = _load_passes(spark, data_dir)
    return candidates.union_matches(pipeline.by_store, pipeline.by_city)


def distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the store and city matches, deduplicating rows found by both passes."""
    return candidates.deduplicate_matches(union_matches(spark, data_dir))


def best_merged_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked merged candidates. Those found by both passes appear twice."""
    return ranking.best_merged_candidates(union_matches(spark, data_dir))


def amount_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order, resolved or not, to same-store marketplace-tender POS totals that equal its revenue."""
    pipeline = _load_passes(spark, data_dir)
    return candidates.join_on_amount(pipeline.orders.parts, tender_lines(pipeline.till))


def best_final_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked final candidates. Those matched on both items and amount appear twice."""
    pipeline = _load_passes(spark, data_dir)
    return ranking.best_final_candidates(
        candidates.union_matches(pipeline.by_amount, pipeline.merged)
    )
