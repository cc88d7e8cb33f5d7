"""Build and search a DataFrame-backed nearest-neighbour index, and measure search recall."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    try_divide,
    xxhash64,
)

from ringup.llm.common.distributed import stage_to_parquet
from ringup.llm.common.tables import deduplicate_by_id
from ringup.llm.neighbours.descent import Descent, build_neighbour_graph
from ringup.llm.neighbours.search import search_shard
from ringup.schemas import conform

MAX_K = 255
QUERIES_PER_BLOCK = 8192


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector_type = (
        "array<float>"
        if ("embedding", "array<float>") in embeddings.dtypes
        else "array<double>"
    )
    conformed = conform(
        embeddings, {"vec_id": "bigint", "embedding": vector_type}, "embeddings"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return (
        deduplicate_by_id(conformed, "vec_id", ["embedding"])
        .filter(is_valid)
        .toDF("vec_id", "vector")
    )


def _count_splits_by_dimension(
    vectors: DataFrame, target_size: int, min_splits: int
) -> DataFrame:
    """Return the number of splits (``portions``) of about ``target_size`` rows needed for each vector dimension."""
    num_splits = greatest(ceil(count("*") / target_size), lit(min_splits))
    return stage_to_parquet(
        vectors.groupBy(size("vector").alias("length")).agg(
            num_splits.alias("portions")
        )
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded vector index with one nearest-neighbour graph per shard.

    Vectors are hash-partitioned into shards, so clusters and duplicates do not cause skew. A query traverses
    a small part of every shard's graph, so its cost grows with the number of shards.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are dropped, as are rows
    with a null ``vec_id``. Rows are deduplicated by id, keeping the greatest vector. Vectors of different
    dimensions are never compared. Other columns are ignored, and empty input gives an index that returns no hits.

    Attributes:
        nodes: One row per distinct vector: ``shard``, ``node``, ``vector``, ``neighbours`` and ``vec_ids``
            (the smallest ids with that vector, the only ones a search can return). Write this DataFrame to
            save the index, and pass it to the constructor to reload it.
    """

    nodes: DataFrame

    @classmethod
    def build(cls, embeddings: DataFrame, config: Descent = Descent()) -> Self:
        """Build an index from a DataFrame with ``vec_id`` and ``embedding``."""
        # Spark applies the rank limit in each task before the shuffle, so heavily duplicated vectors do not cause skew.
        rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        ranked_vectors = (
            _select_valid_vectors(embeddings)
            .withColumn("rank", rank)
            .filter(col("rank") <= MAX_K + 1)
        )
        id_aggs = (
            F.min("vec_id").alias("node"),
            sort_array(collect_list("vec_id")).alias("vec_ids"),
        )
        distinct_vectors = stage_to_parquet(
            ranked_vectors.groupBy("vector").agg(*id_aggs)
        )

        shard_counts = _count_splits_by_dimension(
            distinct_vectors, config.shard_nodes, config.min_shards
        )
        shard_id = shiftleft(col("length").cast("bigint"), 32) + pmod(
            xxhash64("node", "length"), "portions"
        )
        with_shard_counts = distinct_vectors.join(
            shard_counts, size("vector") == col("length")
        )
        nodes = stage_to_parquet(
            with_shard_counts.select(shard_id.alias("shard"), *distinct_vectors.columns)
        )
        max_shard_size = (
            nodes.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
        )
        graph = nodes.join(
            build_neighbour_graph(nodes, max_shard_size, config), "node", "left"
        )
        return cls(
            stage_to_parquet(
                graph.withColumn(
                    "neighbours", coalesce("neighbours", array().cast("array<bigint>"))
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam: int | None = 256,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return the top ``k`` indexed rows by inner product for each query, or all of them if there are fewer.

        Args:
            queries: DataFrame with ``vec_id`` and ``embedding``, filtered and deduplicated like the indexed rows.
            beam: Beam width per shard; larger values improve recall. None runs an exhaustive search.
            exclude_self: Whether to exclude the indexed row with the same id as the query.

        Returns:
            ``query_id``, ``rank`` (1-based, ties broken by the smaller id), ``vec_id`` and ``score``, the inner
            product of the original vectors in double precision.
        """
        if not 1 <= k <= MAX_K:
            raise ValueError(f"k must be from 1 to {MAX_K}, not {k}")
        valid_queries = stage_to_parquet(
            _select_valid_vectors(queries).toDF("query_id", "vector")
        )
        block_counts = _count_splits_by_dimension(valid_queries, QUERIES_PER_BLOCK, 1)
        same_dimension = size("vector") == col("length")
        shards = (
            self.nodes.select("shard")
            .distinct()
            .withColumn("length", shiftright("shard", 32).cast("int"))
        )
        shard_blocks = shards.join(block_counts, "length").select(
            "length",
            "shard",
            explode(sequence(lit(0), col("portions") - 1)).alias("block"),
        )
        replicated_nodes = self.nodes.join(
            shard_blocks.drop("length").toDF("shard", "block"), "shard"
        )
        query_blocks = valid_queries.join(block_counts, same_dimension).withColumn(
            "block", pmod(xxhash64("query_id"), "portions")
        )
        replicated_queries = query_blocks.join(
            shard_blocks.toDF(*shard_blocks.columns), ["length", "block"]
        )

        cogrouped = replicated_nodes.groupBy("shard", "block").cogroup(
            replicated_queries.groupBy("shard", "block")
        )
        schema = "query_id bigint, vec_id bigint, score double"
        hits = cogrouped.applyInArrow(
            lambda shard, block: search_shard(shard, block, k + 1, beam), schema
        )
        if exclude_self:
            hits = hits.filter("query_id != vec_id")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def recall(hits: DataFrame, exact_hits: DataFrame) -> float:
    """Return the fraction of exhaustive-search hits that also appear in ``hits``, or 1 if ``exact_hits`` is empty."""
    joined = exact_hits.join(
        hits.select("query_id", "vec_id", lit(1).alias("found")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(
        coalesce(try_divide(count("found"), count("*")), lit(1.0))
    ).first()[0]
