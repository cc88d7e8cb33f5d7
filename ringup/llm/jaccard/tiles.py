"""Tile selection for the matrix product. A tile is a pair of row blocks, possibly the same, multiplied in one task.

Two blocks can contain a link only if they share a leading column and pass the size filter. Counting links requires
all such tiles. Finding components requires far fewer, as links between already connected rows are redundant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    mode,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    xxhash64,
)

from ringup.llm.common.distributed import choose_group_count, stage_to_parquet
from ringup.llm.jaccard.product import multiply_tile
from ringup.operators.graph.components import connected_components

# Block size in matrix entries. Each row adds a fixed overhead, which also bounds the number of rows per block.
BLOCK_ENTRIES = 1 << 20
ROW_ENTRIES = 512
# An anchor is hot if its rows fill more than this fraction of a block. Hash partitioning balances smaller ones.
HOT_ANCHOR_SHARE = 1 / 8
SIZE_FILTER_CONDITION = (
    "own.smallest <= other.largest_partner AND other.smallest <= own.largest_partner"
)
LINKED_ROWS_SCHEMA = "doc_id bigint, root bigint, links bigint"


def assign_blocks(rows: DataFrame, block_entries: int) -> DataFrame:
    """Assign each matrix row to a ``block`` without sorting.

    Rows are hash-partitioned by anchor, so rows with the same anchor are co-located. Each hot anchor is
    salted across as many consecutive, dedicated blocks as its rows need.
    """
    row_cost = size("weights") + ROW_ENTRIES
    total_cost = rows.agg(F.sum(row_cost)).first()[0] or 0
    num_blocks = choose_group_count(rows.sparkSession, total_cost, block_entries)
    anchors = rows.groupBy("anchor").agg(
        (F.sum(row_cost) / (total_cost // num_blocks + 1)).alias("filled")
    )
    hot_anchors = stage_to_parquet(anchors.filter(col("filled") > HOT_ANCHOR_SHARE))

    shared_block = pmod(xxhash64("anchor"), lit(num_blocks))
    dedicated_block = shiftright(xxhash64("anchor"), 1) + pmod(
        xxhash64("doc_id"), ceil("filled")
    )
    return (
        rows.join(hot_anchors, "anchor", "left")
        .withColumn("block", coalesce(dedicated_block, shared_block))
        .drop("filled")
    )


def _summarize_column_blocks(rows: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute the size filter bounds and ``extra_aggs`` for each (leading column, block) pair."""
    size_aggs = ("min(size) AS smallest", "max(largest_partner) AS largest_partner")
    return (
        rows.select("*", inline("leading"))
        .groupBy("column", "block")
        .agg(*map(expr, (*size_aggs, *extra_aggs)))
    )


def _filter_block_pairs(
    pairs: DataFrame, sender: str = "own", receiver: str = "other"
) -> DataFrame:
    """Keep each column's (``own``, ``other``) block pairs that pass the size filter."""
    return pairs.filter(SIZE_FILTER_CONDITION).selectExpr(
        "column", f"{sender}.block AS block", f"{receiver}.block AS partner"
    )


def _multiply_block_pairs(
    rows: DataFrame, block_pairs: DataFrame, percent: int
) -> DataFrame:
    """Shuffle rows with a matching leading ``column`` to each (``block``, ``partner``) tile and multiply it."""
    pair_columns = block_pairs.groupBy("block", "partner").agg(
        collect_set("column").alias("meeting_columns")
    )
    tiles = (
        rows.join(pair_columns, "block")
        .filter(arrays_overlap("leading.column", "meeting_columns"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("leading", "meeting_columns", "partner")
    )
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: multiply_tile(tile, percent), LINKED_ROWS_SCHEMA
    )


def _merge_tile_results(tile_results: DataFrame) -> DataFrame:
    """Merge per-tile results into each linked row's ``component`` and number of ``links``.

    Each tile has already mapped its rows to local roots, so connected components only runs on the much smaller
    graph of roots that share a row.
    """
    doc_totals = tile_results.groupBy("doc_id").agg(
        F.sum("links").alias("links"), collect_set("root").alias("roots")
    )
    rows = stage_to_parquet(doc_totals).withColumn("node", array_min("roots"))
    root_edges = rows.selectExpr("node AS a", "explode(roots) AS b").filter("a != b")
    labelled = rows.join(connected_components(root_edges), "node", "left")
    return labelled.selectExpr(
        "doc_id", "coalesce(component, node) AS component", "links"
    )


def count_links(rows: DataFrame, percent: int) -> DataFrame:
    """Multiply all candidate tiles and return each linked row's ``component`` and number of ``links``."""
    block_stats = _summarize_column_blocks(rows)
    return _merge_tile_results(
        _multiply_block_pairs(
            rows,
            _filter_block_pairs(
                block_stats.alias("own").join(block_stats.alias("other"), "column")
            ),
            percent,
        )
    )


def pair_adjacent_blocks(rows: DataFrame) -> DataFrame:
    """Pair each block of a column with itself, the previous block and the next block."""
    column_window = Window.partitionBy("column").orderBy("block")
    current_block = struct("block", "smallest", "largest_partner")
    adjacent_blocks = array(
        lag(current_block).over(column_window),
        current_block,
        lead(current_block).over(column_window),
    )
    return _filter_block_pairs(
        _summarize_column_blocks(rows)
        .withColumns({"own": current_block, "near": adjacent_blocks})
        .withColumn("other", explode("near"))
    )


def pair_unconnected_blocks(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Pair a column's non-adjacent blocks, unless all their rows for that column are in the same component.

    Blocks entirely within the column's most common component appear on only one side of the join, so pairs
    of them are never generated.
    """
    labelled = rows.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    column_window = Window.partitionBy("column")
    block_stats = stage_to_parquet(
        _summarize_column_blocks(
            labelled,
            "if(min(component) = max(component), min(component), NULL) AS component",
        )
        .withColumns(
            {
                "blocks": count("*").over(column_window),
                "turn": row_number().over(column_window.orderBy("block")),
            }
        )
        .filter("blocks > 2")
        .withColumn("main_component", mode("component").over(column_window))
    )
    pairs = (
        block_stats.filter("(component = main_component) IS NOT TRUE")
        .alias("own")
        .join(block_stats.alias("other"), "column")
        .filter(
            "abs(own.turn - other.turn) > 1 AND (own.component = other.component) IS NOT TRUE"
        )
    )
    return _filter_block_pairs(pairs).union(
        _filter_block_pairs(pairs, sender="other", receiver="own")
    )


def find_components(rows: DataFrame, percent: int) -> DataFrame:
    """Return each linked row's exact ``component``, multiplying only tiles that can affect the result.

    The first pass covers adjacent blocks, connecting a near-duplicate group with a number of tiles linear in
    its size. The second pass multiplies only the remaining tiles whose rows are not yet connected.
    """
    initial_components = stage_to_parquet(
        _merge_tile_results(
            _multiply_block_pairs(rows, pair_adjacent_blocks(rows), percent)
        ).drop("links")
    )
    remaining_links = stage_to_parquet(
        _multiply_block_pairs(
            rows, pair_unconnected_blocks(rows, initial_components), percent
        )
    )
    if remaining_links.isEmpty():
        return initial_components
    return _merge_tile_results(
        remaining_links.unionByName(
            initial_components.selectExpr("doc_id", "component AS root", "0L AS links")
        )
    ).drop("links")
