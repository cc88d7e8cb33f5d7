"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from ringup.operators.graph import kernels
from ringup.operators.joins import with_group_totals
from ringup.session import TASK_PAIRS
from ringup.storage.scratch import materialize


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with a connected representative, chosen by random priority."""
    label_edges = partial(
        kernels.label_links, piece_size=TASK_PAIRS.of(edges.sparkSession)
    )
    return (
        edges.withColumns(
            {f"{endpoint}_priority": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInPandas(label_edges, "node bigint, label bigint")
        .groupBy("node")
        .agg(min_by("label", xxhash64(lit(seed), "label")).alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with its ``component``: the lowest node id connected to it.

    Each iteration contracts adjacent nodes and drops the resulting self-loops. The graph shrinks by
    a constant factor per iteration, even if it is one long path. ``edges`` is read twice.
    """
    nodes = (
        edges.select(explode(array("a", "b")).alias("node"))
        .distinct()
        .withColumn("label", col("node"))
    )
    mappings = []
    for iteration in count():
        edges = materialize(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        mappings.append(materialize(_merge_neighbours(edges, iteration)))
        edges = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])

    # Compose the label mappings in reverse, starting with the smallest, so each is joined only once.
    labels, *earlier_mappings = reversed([nodes, *mappings])
    for mapping in earlier_mappings:
        labels = _relabel(mapping, "label", labels)
    return with_group_totals(
        materialize(labels), ["label"], F.min("node").alias("component")
    ).drop("label")


def assign_order_clusters(pairs: DataFrame) -> DataFrame:
    """Assign each ``order_id`` a ``cluster_id``: the lowest order id in its connected component.

    ``pairs`` is read several times.
    """
    with_min_order = with_group_totals(pairs, ["txn_id"], F.min("order_id").alias("b"))
    edges = with_min_order.select(col("order_id").alias("a"), "b")
    return connected_components(edges).toDF("order_id", "cluster_id")
