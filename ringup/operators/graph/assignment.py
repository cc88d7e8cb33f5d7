"""Maximum-weight bipartite matching, using column generation around the Hungarian method.

The dual variables are a profit per order and a price per transaction. A matching is optimal if they sum to
the weight of every matched pair, are zero for unmatched nodes, and no other pair has a positive *gain*:
its weight minus its order's profit and its transaction's price.

Tasks therefore do not need all pairs, whose count grows quadratically with store volume. They solve a restricted
problem with a few candidate pairs per node. Spark then prices every pair, and all nodes with a positive gain
add candidates in the same iteration. When no positive gain remains, the matching is optimal.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    inline,
    lead,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ringup.operators.graph import kernels
from ringup.operators.graph.components import assign_order_clusters
from ringup.operators.graph.pieces import (
    ENDPOINT_COLUMNS,
    choose_partition_count,
    drop_conflicting_pairs,
)
from ringup.operators.unions import union_tables
from ringup.storage.scratch import materialize

PAIR_COLUMNS = ("order_id", "txn_id", "weight")
ASSIGNMENT_SCHEMA = (
    "cluster_id bigint, order_id bigint, txn_id bigint, weight bigint, profit bigint"
)
# Maximum candidate pairs each order or transaction adds per iteration, for each of the two selection strategies.
CANDIDATES_PER_NODE = 4


def _find_dominant_pairs(pairs: DataFrame) -> DataFrame:
    """Find pairs weighing at least the sum of their endpoints' second-best weights. Some optimal matching includes them."""

    def get_top_pairs(endpoint: str) -> DataFrame:
        weight_window = Window.partitionBy(endpoint).orderBy(
            desc("weight"), "lot", *ENDPOINT_COLUMNS
        )
        top_two = pairs.withColumn("place", row_number().over(weight_window)).where(
            "place <= 2"
        )
        next_weight = lead("weight", default=0).over(weight_window)
        return (
            top_two.withColumn(f"{endpoint}_rival", next_weight)
            .where("place = 1")
            .select(*PAIR_COLUMNS, f"{endpoint}_rival")
        )

    mutual_best = get_top_pairs("order_id").join(
        get_top_pairs("txn_id"), list(PAIR_COLUMNS)
    )
    return mutual_best.where("weight >= order_id_rival + txn_id_rival").select(
        *PAIR_COLUMNS
    )


def _select_candidate_pairs(improving_pairs: DataFrame, iteration: int) -> DataFrame:
    """Select each node's top pairs by ``gain``, plus as many pseudo-random ones to reduce contention for the same nodes."""
    random_key = xxhash64(lit(iteration), "lot")
    strategies = (
        expr(f"struct('{endpoint}' AS end, {endpoint} AS node, {by_gain} AS by_gain)")
        for endpoint in ENDPOINT_COLUMNS
        for by_gain in (0, 1)
    )
    rank_window = Window.partitionBy("end", "node", "by_gain").orderBy(
        desc(col("by_gain") * col("gain")), random_key
    )
    ranked = improving_pairs.select("*", inline(array(*strategies))).withColumn(
        "place", row_number().over(rank_window)
    )
    return (
        ranked.where(col("place") <= CANDIDATES_PER_NODE)
        .select("cluster_id", *PAIR_COLUMNS, "lot")
        .distinct()
    )


def _filter_positive_gain(pairs: DataFrame, matching: DataFrame) -> DataFrame:
    profits = matching.select("order_id", "profit")
    prices = matching.selectExpr("txn_id", "weight - profit AS price")
    priced = (
        pairs.join(profits, "order_id", "left")
        .join(prices, "txn_id", "left")
        .fillna(0, ["profit", "price"])
    )
    return priced.withColumn("gain", expr("weight - profit - price")).where("gain > 0")


def max_weight_matching(pairs: DataFrame) -> DataFrame:
    """Select the pairs that maximize total ``weight``, using each ``order_id`` and ``txn_id`` at most once.

    Dominant pairs are accepted first, which splits the rest into smaller clusters. Each task receives the
    candidates of whole clusters, and a cluster is skipped once its matching is optimal. The pairs must be
    distinct, with positive integer weights.
    """
    pairs = materialize(
        pairs.select(*PAIR_COLUMNS, xxhash64(*ENDPOINT_COLUMNS).alias("lot"))
    )
    accepted = [materialize(_find_dominant_pairs(pairs))]
    pairs = materialize(drop_conflicting_pairs(pairs, accepted[0]))
    pairs = pending_pairs = materialize(
        pairs.join(assign_order_clusters(pairs), "order_id")
    )

    candidates = materialize(
        _select_candidate_pairs(pairs.withColumn("gain", col("weight")), 0)
    )
    for iteration in count(1):
        bucket = pmod(
            xxhash64("cluster_id"),
            lit(choose_partition_count(candidates.sparkSession, candidates.count())),
        )
        matching = materialize(
            candidates.groupBy(bucket).applyInPandas(
                kernels.heaviest_assignment, ASSIGNMENT_SCHEMA
            )
        )
        new_candidates = materialize(
            _select_candidate_pairs(
                _filter_positive_gain(pending_pairs, matching), iteration
            )
        )
        if new_candidates.isEmpty():
            return union_tables([*accepted, matching.select(*PAIR_COLUMNS)])
        active_clusters = materialize(new_candidates.select("cluster_id").distinct())
        accepted.append(
            matching.join(active_clusters, "cluster_id", "left_anti").select(
                *PAIR_COLUMNS
            )
        )
        pending_pairs = pairs.join(active_clusters, "cluster_id", "left_semi")
        candidates = materialize(
            candidates.join(active_clusters, "cluster_id", "left_semi").unionByName(
                new_candidates
            )
        )
