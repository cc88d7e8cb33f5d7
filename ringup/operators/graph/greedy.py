"""Greedy one-to-one matching in strict preference order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ringup.operators.graph import kernels
from ringup.operators.graph.components import assign_order_clusters
from ringup.operators.graph.pieces import (
    ENDPOINT_COLUMNS,
    choose_partition_count,
    drop_conflicting_pairs,
)
from ringup.operators.joins import with_group_totals
from ringup.operators.unions import union_tables
from ringup.session import TASK_PAIRS
from ringup.storage.scratch import materialize


def _find_mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    best_pair = min_by(struct("*"), "preference").alias("pair")
    best_by_order, best_by_txn = (
        pairs.groupBy(endpoint).agg(best_pair).select("pair.*")
        for endpoint in ENDPOINT_COLUMNS
    )
    return best_by_order.join(best_by_txn, "preference", "left_semi")


def _flag_locally_decidable(partitioned: DataFrame) -> DataFrame:
    """Add ``in_sight``, true when every better pair with the same order or transaction is in the same partition."""
    flagged = partitioned.withColumn("in_sight", lit(True))
    for endpoint in ENDPOINT_COLUMNS:
        rank_window = Window.partitionBy(endpoint).orderBy("best")
        ranked_partitions = (
            partitioned.groupBy(endpoint, "piece")
            .agg(F.min("preference").alias("best"))
            .withColumns(
                {
                    "place": row_number().over(rank_window),
                    "horizon": lead("best").over(rank_window),
                }
            )
            .select(endpoint, "piece", "place", "horizon")
        )
        is_decidable = expr(
            "in_sight AND place = 1 AND (horizon IS NULL OR preference < horizon)"
        )
        flagged = (
            flagged.join(ranked_partitions, [endpoint, "piece"])
            .withColumn("in_sight", is_decidable)
            .drop("place", "horizon")
        )
    return flagged


def _assign_partitions(pairs: DataFrame, num_partitions: int, near: str) -> DataFrame:
    """Add a partition id (``piece``) and sequence number (``turn``). ``is_cut`` flags clusters too large for one task."""
    is_oversized = (count("*") > TASK_PAIRS.of(pairs.sparkSession)).alias("is_cut")
    split_key = when(col("is_cut"), struct(near, "preference"))
    return (
        with_group_totals(pairs, ["cluster_id"], is_oversized)
        .repartitionByRange(num_partitions, "cluster_id", split_key)
        .sortWithinPartitions("preference")
        .withColumns(
            {"piece": spark_partition_id(), "turn": monotonically_increasing_id()}
        )
    )


def greedy_matching(
    pairs: DataFrame, sort_keys: Sequence[Column], near: str
) -> DataFrame:
    """Accept each pair unless a better accepted pair shares its ``order_id`` or ``txn_id``.

    The result equals that of a sequential greedy scan. Pairs that rank first at both endpoints are accepted
    by aggregation. The rest form independent clusters, which are grouped into partitions. Each task scans
    one partition and resolves the pairs with no cross-partition dependencies, which is all of them unless
    a cluster had to be split. The best pending pair is always resolved, and dependency chains within
    a partition need no extra iterations.

    Args:
        sort_keys: Columns that define a strict total order on the pairs, with the lowest values preferred.
        near: A column that conflicting pairs tend to share, used to split large clusters. It affects only performance.
    """
    pending_pairs = materialize(pairs.withColumn("preference", struct(*sort_keys)))
    accepted = [materialize(_find_mutual_best_pairs(pending_pairs))]
    pending_pairs = materialize(drop_conflicting_pairs(pending_pairs, accepted[0]))
    pending_pairs = materialize(
        pending_pairs.join(assign_order_clusters(pending_pairs), "order_id")
    )
    while num_pending := pending_pairs.count():
        partitioned = materialize(
            _assign_partitions(
                pending_pairs,
                choose_partition_count(pairs.sparkSession, num_pending),
                near,
            )
        )
        unsplit = partitioned.where("NOT is_cut").withColumn("in_sight", lit(True))
        flagged = unsplit.unionByName(
            _flag_locally_decidable(partitioned.where("is_cut"))
        )
        by_partition = flagged.select(
            "piece", "turn", *ENDPOINT_COLUMNS, "in_sight"
        ).groupBy("piece")
        accepted_ids = by_partition.applyInPandas(kernels.accept_in_turn, "turn bigint")
        accepted.append(
            materialize(partitioned.join(accepted_ids, "turn", "left_semi"))
        )
        pending_pairs = materialize(drop_conflicting_pairs(pending_pairs, accepted[-1]))
    return union_tables(df.select(pairs.columns) for df in accepted)
