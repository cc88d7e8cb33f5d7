"""Partition-local item overlap counting, so that only the top-ranked overlaps are shuffled.

Each location's orders and transactions are hash-partitioned by id into partitions of bounded size. A tile
pairs one order partition with one transaction partition; most locations fit in a single tile. Spark
co-locates the items of a tile, and the task counts their pairs in batches.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
)
from pyspark.sql.types import ArrayType

from ringup.operators.joins import prefilter
from ringup.operators.runs import ONLY_IN_SCOPE_COLUMN, SCOPE, SCOPE_END, SCOPE_START
from ringup.operators.unions import union_tables
from ringup.session import TASK_ROWS, TILE_PAIRS, get_task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_PARTITION_COLUMNS = ("order_part", "txn_part")
# Above this ratio of POS items to order items, it is worth dropping items that match no order before the shuffle.
SPARSE_ORDERS = 4


def count_rows_by_location(
    order_items: DataFrame, pos_items: DataFrame, location_key: str
) -> DataFrame:
    """Return the row count and approximate basket count of each side per location."""

    def count_side(df: DataFrame, side: str) -> DataFrame:
        basket_count = approx_count_distinct(f"{side}_id", rsd=0.3).alias(
            f"{side}_count"
        )
        return df.groupBy(location_key).agg(
            count("*").alias(f"{side}_rows"), basket_count
        )

    return (
        count_side(order_items, "order")
        .join(count_side(pos_items, "txn"), location_key, "full")
        .dropna(subset=location_key)
    )


def _factorize_columns(columns: Sequence[str], *tables: pa.Table) -> list[np.ndarray]:
    """Encode ``columns`` as one integer code per row, consistent across tables. Null is treated as a regular value."""
    codes = np.zeros(sum(map(len, tables)), np.int64)
    for column in columns:
        values = pa.concat_arrays(
            [chunk for table in tables for chunk in table[column].chunks]
        )
        encoded = values.dictionary_encode(null_encoding="encode")
        combined = pa.array(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        codes = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    return np.split(
        codes, np.cumsum([len(table) for table in tables[:-1]], dtype=np.int64)
    )


def _find_group_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _top_k_mask(
    group_ids: np.ndarray, criteria: Sequence[np.ndarray], depth: int | None
) -> np.ndarray:
    """Return a mask of the top ``depth`` rows in each contiguous group, including ties."""
    if depth is None:
        return np.ones(len(group_ids), bool)
    starts = _find_group_starts(group_ids)
    sizes = np.diff(starts, append=len(group_ids))
    is_selected = np.zeros(len(group_ids), bool)
    for _ in range(depth):
        is_best = ~is_selected & np.repeat(
            np.add.reduceat(is_selected, starts, dtype=np.int64) < depth, sizes
        )
        for values in criteria:
            is_best &= values == np.repeat(
                np.maximum.reduceat(np.where(is_best, values, -1), starts), sizes
            )
        is_selected |= is_best
    return is_selected


def _iter_item_pairs(
    order_table: pa.Table,
    pos_table: pa.Table,
    join_keys: Sequence[str],
    order_codes: np.ndarray,
    pairs_per_batch: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of in-scope order and POS row indices with equal join keys. An order never spans batches."""
    lower_keys, pos_keys = _factorize_columns(join_keys, order_table, pos_table)
    upper_keys = lower_keys
    is_scoped = ONLY_IN_SCOPE_COLUMN in pos_table.column_names
    if is_scoped:
        date_columns = (
            order_table[SCOPE_START],
            order_table[SCOPE_END],
            pos_table["pos_date"],
        )
        keys_with_dates = zip(
            (lower_keys, upper_keys, pos_keys), date_columns, strict=True
        )
        lower_keys, upper_keys, pos_keys = (
            (keys << 32) + dates.cast(pa.int32()).to_numpy()
            for keys, dates in keys_with_dates
        )
        order_scopes, pos_scopes = _factorize_columns(
            [SCOPE], order_table, pa.table({SCOPE: pos_table[ONLY_IN_SCOPE_COLUMN]})
        )
        in_any_scope = pc.is_null(pos_table[ONLY_IN_SCOPE_COLUMN]).to_numpy()

    order_sort_idx = np.argsort(order_codes, kind="stable")
    pos_sort_idx = np.argsort(pos_keys, kind="stable")
    match_starts = np.searchsorted(
        pos_keys[pos_sort_idx], lower_keys[order_sort_idx], "left"
    )
    match_counts = (
        np.searchsorted(pos_keys[pos_sort_idx], upper_keys[order_sort_idx], "right")
        - match_starts
    )
    pair_offsets = np.cumsum(match_counts) - match_counts
    order_starts = _find_group_starts(order_codes[order_sort_idx])
    for start, end in pairwise(
        [
            *order_starts[
                _find_group_starts(pair_offsets[order_starts] // pairs_per_batch)
            ],
            len(order_codes),
        ]
    ):
        order_idx = np.repeat(order_sort_idx[start:end], match_counts[start:end])
        offsets = np.repeat(
            match_starts[start:end] - pair_offsets[start:end] + pair_offsets[start],
            match_counts[start:end],
        )
        pos_idx = pos_sort_idx[offsets + np.arange(len(order_idx))]
        if is_scoped:
            in_scope = in_any_scope[pos_idx] | (
                pos_scopes[pos_idx] == order_scopes[order_idx]
            )
            order_idx = order_idx[in_scope]
            pos_idx = pos_idx[in_scope]
        yield order_idx, pos_idx


def find_top_overlaps_by_tile(
    order_items: DataFrame,
    pos_items: DataFrame,
    location_counts: DataFrame,
    txn_columns: Sequence[str],
    depth: int | None,
    tender_first: bool = False,
    barred: DataFrame | None = None,
    listed: Sequence[str] = (),
) -> DataFrame:
    """Return each order's top ``depth`` overlaps per tile, including ties, or all overlaps if ``depth`` is None.

    Args:
        order_items: ``upc``, ``ordered_lines`` and the columns that identify a candidate's order.
        pos_items: POS items, pruned to the required columns.
        location_counts: Output of :func:`count_rows_by_location` for the locations to search, ideally materialized.
        txn_columns: The columns that identify a candidate's transaction.
        tender_first: Whether to rank by share of marketplace tender before overlap size.
        barred: Pairs of ``order_id`` and ``txn_id`` to exclude from the candidates.
        listed: Columns from either side to return for each item pair of a candidate, in the ``shared`` array.

    Returns:
        The candidate's columns, ``matched_lines`` and ``tender_pairs`` (matched lines with marketplace tender).
    """
    spark = order_items.sparkSession
    location_key = location_counts.columns[0]
    rows_per_task = TASK_ROWS.of(spark)
    pairs_per_batch = TILE_PAIRS.of(spark)
    has_exclusions = barred is not None
    order_columns = [
        column
        for column in order_items.columns
        if column not in ("upc", "ordered_lines")
    ]
    if ONLY_IN_SCOPE_COLUMN not in pos_items.columns:
        pos_items = pos_items.drop(*{"pos_date"}.difference(txn_columns))
    all_items = union_tables([order_items, pos_items])
    schema = all_items.select(*order_columns, *txn_columns).schema.toNullable()
    schema = schema.add("matched_lines", "long").add("tender_pairs", "long")
    if listed:
        schema = schema.add(
            "shared", ArrayType(all_items.select(*listed).schema.toNullable())
        )
    output_names = schema.names
    if has_exclusions:
        # Encode each excluded pair as an order row with a null UPC so that it is shuffled with its order.
        excluded_pairs = barred.select(
            "order_id",
            col("txn_id").try_cast(pos_items.schema["txn_id"].dataType).alias("txn_id"),
        )
        exclusion_rows = (
            order_items.select(order_columns)
            .distinct()
            .join(excluded_pairs, "order_id")
        )
        order_items = order_items.unionByName(exclusion_rows, allowMissingColumns=True)

    def partition_count_sql(side: str) -> str:
        return f"coalesce(ceil({side}_rows / {rows_per_task}), 1)"

    larger_side_rows = greatest("order_rows", "txn_rows")
    shuffle_rows_expr = expr(
        f"sum(coalesce(order_rows, 0) * {partition_count_sql('txn')} + coalesce(txn_rows, 0) * {partition_count_sql('order')})"
    )
    is_sparse_expr = F.sum("order_rows") * SPARSE_ORDERS < F.sum("txn_rows")
    shuffle_rows, max_side_rows, is_sparse = (
        location_counts.agg(shuffle_rows_expr, F.max(larger_side_rows), is_sparse_expr)
        .fillna(0)
        .first()
    )
    if is_sparse:
        pos_items = prefilter(pos_items, order_items, [location_key, "upc"])
    oversized_locations = broadcast(
        location_counts.filter(larger_side_rows > rows_per_task)
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = df.withColumns(dict.fromkeys(TILE_PARTITION_COLUMNS, lit(0)))
        if max_side_rows > rows_per_task:
            tiled = df.join(oversized_locations, location_key, "left").select(
                *df.columns,
                expr(
                    f"pmod(xxhash64({side}_id), {partition_count_sql(side)}) AS {side}_part"
                ),
                expr(
                    f"explode(sequence(0, {partition_count_sql(other_side)} - 1)) AS {other_side}_part"
                ),
            )
        return tiled.filter(isnotnull(location_key))

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        order_table, pos_table = (
            table.filter(predicate(table["rung_lines"])).combine_chunks()
            for predicate in (pc.is_null, pc.is_valid)
        )
        if not (len(order_table) and len(pos_table)):
            return
        (order_codes,), (txn_codes,) = _factorize_columns(
            order_columns, order_table
        ), _factorize_columns(txn_columns, pos_table)
        order_line_counts = order_table["ordered_lines"].fill_null(0).to_numpy()
        pos_line_counts = pos_table["rung_lines"].to_numpy()
        tender_flag = pos_table["tender_flag"].to_numpy()
        if has_exclusions:
            excluded_id_codes, txn_id_codes = _factorize_columns(
                ["txn_id"], order_table, pos_table
            )
            excluded_keys = pa.array(
                ((order_codes << 32) + excluded_id_codes)[order_line_counts == 0]
            )

        for order_idx, pos_idx in _iter_item_pairs(
            order_table,
            pos_table,
            [location_key, *TILE_PARTITION_COLUMNS, "upc"],
            order_codes,
            pairs_per_batch,
        ):
            if has_exclusions:
                is_allowed = ~pc.is_in(
                    (order_codes[order_idx] << 32) + txn_id_codes[pos_idx],
                    excluded_keys,
                ).to_numpy(zero_copy_only=False)
                order_idx, pos_idx = order_idx[is_allowed], pos_idx[is_allowed]
            if not len(order_idx):
                continue
            candidate_keys = (order_codes[order_idx] << 32) + txn_codes[pos_idx]
            sort_idx = np.argsort(candidate_keys, kind="stable")
            order_idx, pos_idx, starts = (
                order_idx[sort_idx],
                pos_idx[sort_idx],
                _find_group_starts(candidate_keys[sort_idx]),
            )
            pair_counts = order_line_counts[order_idx] * pos_line_counts[pos_idx]
            matched_lines = np.add.reduceat(pair_counts, starts)
            tender_pairs = np.add.reduceat(pair_counts * tender_flag[pos_idx], starts)
            top_mask = _top_k_mask(
                order_codes[order_idx[starts]],
                (
                    [tender_pairs / matched_lines, matched_lines]
                    if tender_first
                    else [matched_lines]
                ),
                depth,
            )
            columns = [
                *order_table.select(order_columns)
                .take(order_idx[starts[top_mask]])
                .columns,
                *pos_table.select(txn_columns).take(pos_idx[starts[top_mask]]).columns,
                matched_lines[top_mask],
                tender_pairs[top_mask],
            ]
            if listed:
                lengths = np.diff(starts, append=len(order_idx))
                pair_mask = np.repeat(top_mask, lengths)
                order_idx, pos_idx = order_idx[pair_mask], pos_idx[pair_mask]
                values = [
                    pc.coalesce(
                        order_table[name].take(order_idx), pos_table[name].take(pos_idx)
                    )
                    for name in listed
                ]
                shared_items = pa.StructArray.from_arrays(
                    [column.combine_chunks() for column in values], list(listed)
                )
                columns.append(
                    pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(lengths[top_mask])), shared_items
                    )
                )
            yield from pa.table(columns, output_names).to_batches()

    tiled_items = union_tables(
        [
            assign_tiles(order_items, "order", "txn"),
            assign_tiles(pos_items.filter(isnotnull("upc")), "txn", "order"),
        ]
    )
    return tiled_items.repartition(
        get_task_count(spark, shuffle_rows), location_key, *TILE_PARTITION_COLUMNS
    ).mapInArrow(count_overlaps, schema)
