"""Cluster orders that compete for the same transactions, and resolve conflicts by greedy or maximum-weight matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from ringup.functions.dates import is_in_delivery_window
from ringup.operators.candidates import select_matched_pairs
from ringup.operators.graph.assignment import max_weight_matching
from ringup.operators.graph.components import assign_order_clusters
from ringup.operators.graph.greedy import greedy_matching
from ringup.operators.joins import with_group_totals
from ringup.operators.overlap import STORE_BLOCKING, ItemOverlapFinder
from ringup.operators.unions import union_tables, union_with_source
from ringup.plans.passes import Passes, score_store_overlaps
from ringup.storage.scratch import materialize

STRONG_MATCH_RATIO = 0.5
# The ratio is compared after rounding to two decimal places, which can increase it by up to this much.
RATIO_ROUNDING = 0.005


def match_clusters(passes: Passes) -> DataFrame:
    """Group the orders and transactions linked by any pass into connected components."""
    edges = materialize(
        select_matched_pairs(
            union_tables([passes.by_store, passes.by_city, passes.by_amount])
        )
    )
    clustered_edges = edges.join(assign_order_clusters(edges), "order_id")
    id_columns = {"order": "order_id", "transaction": "txn_id"}
    endpoints = {
        kind: clustered_edges.select(col(id_column).alias("id"), "cluster_id")
        for kind, id_column in id_columns.items()
    }
    vertices = materialize(
        union_with_source("kind", endpoints).groupBy("kind", "id", "cluster_id").count()
    )
    is_order = col("kind") == "order"
    return with_group_totals(
        vertices,
        ["cluster_id"],
        count_if(is_order).alias("order_count"),
        count_if(~is_order).alias("txn_count"),
        F.sum(when(is_order, col("count"))).alias("link_count"),
    ).drop("count")


def score_strong_candidates(passes: Passes) -> DataFrame:
    """Score the same-store candidates that match at least half of their order's lines."""
    overlaps = ItemOverlapFinder(passes.orders, passes.till, STORE_BLOCKING).covering(
        STRONG_MATCH_RATIO - RATIO_ROUNDING
    )
    scored = score_store_overlaps(overlaps, passes.orders, passes.till)
    return scored.filter(col("match_ratio") >= STRONG_MATCH_RATIO)


def one_to_one_matches(passes: Passes) -> DataFrame:
    """Greedily match orders and transactions one-to-one, taking the highest-ranked pairs first.

    An order whose best candidate is already assigned falls back to its next best.
    """
    columns = (
        "order_id",
        "txn_id",
        "store_id",
        "matched_lines",
        "tender_flag",
        "date_diff",
    )
    sort_keys = (-col("matched_lines"), -col("tender_flag"), F.abs("date_diff"))
    candidates = (
        score_strong_candidates(passes).filter(isnotnull("date_diff")).select(*columns)
    )
    return greedy_matching(
        candidates, [*sort_keys, *map(col, columns[:3])], near="store_id"
    )


def best_total_assignment(passes: Passes) -> DataFrame:
    """Match orders and marketplace-tender transactions one-to-one, maximizing total item overlap."""
    candidates = score_strong_candidates(passes).filter(
        (col("tender_flag") > 0) & is_in_delivery_window(passes.rules)
    )
    return max_weight_matching(
        candidates.groupBy("order_id", "txn_id").agg(
            F.max("matched_lines").alias("weight")
        )
    )
