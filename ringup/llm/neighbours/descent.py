"""Build a k-NN graph with NN-descent (Dong, Charikar and Li, 2011), using neighbours of neighbours as candidates.

Each iteration collects every node's forward and reverse neighbours into a neighbourhood (keyed by ``circle``),
joins in the members' vectors, and scores the members pairwise. Every node then keeps the top-scoring edges
among its current neighbours and the new candidates. The graph is staged to Parquet after each iteration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from ringup.llm.common.arrays import flatten, positions_from_lengths, positions_in_runs
from ringup.llm.common.distributed import stage_to_parquet

EDGES_SCHEMA = "shard bigint, node bigint, neighbour bigint, score double"
# The initial neighbourhoods are random: each node is assigned to two groups of about this size.
RANDOM_GROUP_SIZE = 512
# A shard's neighbourhoods are scored in this many groups. A vector is shuffled once to each group that needs it.
GROUPS_PER_SHARD = 4
SCORE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Descent:
    """Configuration for NN-descent graph construction.

    Attributes:
        degree: Number of neighbours kept per node.
        shard_nodes: Upper bound on the average nodes per shard. A search task holds one shard in memory.
        min_shards: Minimum number of shards.
        iterations: Maximum number of iterations after random initialisation.
        settled: Convergence threshold. Iteration stops once the fraction of new edges is at most this value.
    """

    degree: int = 24
    shard_nodes: int = 32768
    min_shards: int = 4
    iterations: int = 8
    settled: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.degree, self.shard_nodes, self.min_shards) < 1:
            raise ValueError("degree, shard_nodes and min_shards must be at least 1")


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of the same dimension into a float64 matrix."""
    return flatten(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def _select_top_candidates(
    candidates: list[tuple], num_nodes: int, degree: int
) -> tuple[np.ndarray, ...]:
    node, neighbour, score = map(np.concatenate, zip(*candidates, strict=True))
    indices = np.unique(node * num_nodes + neighbour, return_index=True)[1]
    indices = indices[np.lexsort((-score[indices], node[indices]))]
    indices = indices[positions_in_runs(node[indices]) < degree]
    return node[indices], neighbour[indices], score[indices]


def local_join(neighbourhoods: pa.Table, members: pa.Table, degree: int) -> pa.Table:
    """Score all pairs within each neighbourhood and return each node's top candidates above its ``floor`` score."""
    members = members.sort_by("node")
    ids = members["node"].to_numpy()
    vectors = as_matrix(members["vector"])
    min_scores = members["floor"].fill_null(-np.inf).to_numpy()
    member_ids, sizes = flatten(neighbourhoods["members"])
    padded_indices = np.full((len(sizes), sizes.max()), -1)
    padded_indices[
        np.repeat(np.arange(len(sizes)), sizes), positions_from_lengths(sizes)
    ] = np.searchsorted(ids, member_ids)

    width, candidates = padded_indices.shape[1], []
    for batch in np.array_split(
        padded_indices,
        min(len(padded_indices), -(-padded_indices.size * width // SCORE_BATCH_SIZE)),
    ):
        batch_vectors = vectors[batch]
        scores = batch_vectors @ batch_vectors.swapaxes(1, 2)
        scores[
            (batch < 0)[:, None] | (batch < 0)[:, :, None] | np.eye(width, dtype=bool)
        ] = -np.inf
        thresholds = min_scores[batch]
        if width > degree + 1 and np.isneginf(thresholds).any():
            thresholds = np.maximum(
                thresholds,
                np.nextafter(np.partition(scores, -degree)[:, :, -degree], -np.inf),
            )
        row, source, target = np.nonzero(scores > thresholds[:, :, None])
        candidates.append(
            (batch[row, source], batch[row, target], scores[row, source, target])
        )
        if sum(len(chunk[0]) for chunk in candidates[1:]) > SCORE_BATCH_SIZE:
            candidates = [_select_top_candidates(candidates, len(ids), degree)]

    node, neighbour, score = _select_top_candidates(candidates, len(ids), degree)
    shard = pa.repeat(neighbourhoods["shard"][0], len(node))
    return pa.table(
        {"shard": shard, "node": ids[node], "neighbour": ids[neighbour], "score": score}
    )


def _generate_candidate_edges(
    neighbourhoods: DataFrame, nodes: DataFrame, degree: int
) -> DataFrame:
    group_cols = ["shard", "group"]
    grouped = neighbourhoods.select(
        "shard",
        pmod(xxhash64("circle"), lit(GROUPS_PER_SHARD)).alias("group"),
        "members",
    )
    grouped = grouped.repartition(*group_cols)
    member_ids = grouped.select(
        *(col(name).alias(name) for name in group_cols),
        explode("members").alias("node")
    ).distinct()
    members = member_ids.join(nodes.drop("shard"), "node")
    cogrouped = grouped.groupBy(*group_cols).cogroup(members.groupBy(*group_cols))
    return cogrouped.applyInArrow(
        lambda left, right: local_join(left, right, degree), EDGES_SCHEMA
    )


def _keep_top_edges(edges: DataFrame, degree: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("score"), "neighbour")
    )
    distinct_edges = (
        edges.repartition("node")
        .groupBy("shard", "node", "neighbour")
        .agg(F.max("score").alias("score"), F.min("is_new").alias("is_new"))
    )
    return stage_to_parquet(
        distinct_edges.withColumn("rank", rank).filter(col("rank") <= degree)
    )


def _build_neighbourhoods(edges: DataFrame, degree: int, seed: int) -> DataFrame:
    """Collect each node's forward neighbours and a sample of its reverse neighbours that varies with ``seed``."""
    forward = edges.selectExpr(
        "shard", "node AS circle", "neighbour AS member", "false AS reverse"
    )
    reverse = edges.selectExpr(
        "shard", "neighbour AS circle", "node AS member", "true AS reverse"
    )
    window = Window.partitionBy("circle").orderBy(
        "reverse", xxhash64(lit(seed), "circle", "member")
    )
    sampled = (
        forward.union(reverse)
        .withColumn("seat", row_number().over(window))
        .filter(col("seat") <= 2 * degree)
    )
    return sampled.groupBy("shard", "circle").agg(
        collect_set("member").alias("members")
    )


def build_neighbour_graph(
    nodes: DataFrame, max_shard_size: int, config: Descent
) -> DataFrame:
    """Return each ``node`` with its ``neighbours`` from the same shard, nearest first.

    Args:
        nodes: Materialised DataFrame with ``shard``, ``node`` and ``vector``.
        max_shard_size: Number of nodes in the largest shard.
    """
    nodes = nodes.select("shard", "node", "vector")
    degree = config.degree
    num_groups = -(-max_shard_size // RANDOM_GROUP_SIZE) or 1
    group_ids = (
        pmod(xxhash64(lit(config.seed), lit(i), "node"), lit(num_groups))
        + i * num_groups
        for i in (0, 1)
    )
    assignments = nodes.select(
        "shard", "node", explode(array(*group_ids)).alias("circle")
    )
    neighbourhoods = assignments.groupBy("shard", "circle").agg(
        collect_list("node").alias("members")
    )
    candidates = _generate_candidate_edges(
        neighbourhoods, nodes.withColumn("floor", lit(None).cast("double")), degree
    )
    edges = _keep_top_edges(candidates.withColumn("is_new", lit(True)), degree)

    for iteration in range(config.iterations):
        min_scores = edges.filter(col("rank") == degree).select(
            "node", col("score").alias("floor")
        )
        neighbourhoods = _build_neighbourhoods(edges, degree, config.seed + iteration)
        candidates = _generate_candidate_edges(
            neighbourhoods, nodes.join(min_scores, "node", "left"), degree
        ).withColumn("is_new", lit(True))
        edges = _keep_top_edges(
            candidates.unionByName(edges.drop("rank").withColumn("is_new", lit(False))),
            degree,
        )
        if (
            edges.agg(avg(col("is_new").cast("int"))).first()[0] or 0
        ) <= config.settled:
            break

    ranked = sort_array(collect_list(struct("rank", "neighbour")))
    return edges.groupBy("node").agg(ranked["neighbour"].alias("neighbours"))
