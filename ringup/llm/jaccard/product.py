"""Per-task kernel that computes one tile of the product of the incidence matrix and its transpose."""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ringup.llm.common.arrays import flatten, run_start_mask
from ringup.operators.graph.kernels import label_components

STRIP_ROWS = 512
PANEL_COLUMNS = 2048


class Strip(NamedTuple):
    """A sparse, column-major subset of a tile's rows. Entry ``i`` is at ``(rows[row[i]], columns[column[i]])``."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    row: np.ndarray
    column: np.ndarray

    def panel(self, column_indices: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense binary matrix. ``column_indices`` must be in ascending order."""
        panel_index = np.full(len(self.columns), -1)
        panel_index[column_indices] = np.arange(len(column_indices))
        span = slice(
            *np.searchsorted(self.column, [column_indices[0], column_indices[-1] + 1])
        )
        row = self.row[span]
        column = panel_index[self.column[span]]
        dense = np.zeros((len(self.rows), len(column_indices)))
        dense[row[column >= 0], column[column >= 0]] = 1
        return dense


def _iter_strips(tile: pa.Table, row_indices: np.ndarray) -> Iterator[Strip]:
    for start in range(0, len(row_indices), STRIP_ROWS):
        rows = row_indices[start : start + STRIP_ROWS]
        (columns, lengths), (weights, _) = (
            flatten(tile[name].take(rows)) for name in ("columns", "weights")
        )
        order = np.argsort(columns)
        is_first = run_start_mask(columns[order])
        entry_rows = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)[order]
        yield Strip(
            rows,
            columns[order[is_first]],
            weights[order[is_first]],
            entry_rows,
            np.cumsum(is_first, dtype=np.int32) - 1,
        )


def _count_overlaps(left: Strip, right: Strip) -> np.ndarray:
    """Count shared shingles for each pair of rows from two strips, using only columns present in both."""
    _, left_idx, right_idx = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    counts = np.zeros((len(left.rows), len(right.rows)))
    for start in range(0, len(left_idx), PANEL_COLUMNS):
        span = slice(start, start + PANEL_COLUMNS)
        counts += (
            left.panel(left_idx[span]) * left.weights[left_idx[span]]
        ) @ right.panel(right_idx[span]).T
    return counts


def multiply_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Find the links between the rows of blocks ``low`` and ``high``, which may be the same block.

    Links are aggregated within the task. Each linked row produces one output row with ``links``, the number of
    documents represented by its matching rows, and ``root``, the smallest id in its component within the tile.
    """
    tile = tile.sort_by("doc_id")
    doc_ids, sizes, doc_counts, anchors = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies", "anchor")
    )
    anchor_order = np.argsort(anchors, kind="stable")
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    block_ids = tile["block"].to_numpy()[anchor_order]
    low_strips, high_strips = (
        _iter_strips(tile, anchor_order[block_ids == block_id])
        for block_id in (low, high)
    )

    link_counts = np.zeros(len(doc_ids), dtype=np.int64)
    root = np.arange(len(doc_ids))
    for left, right in (
        combinations_with_replacement(low_strips, 2)
        if low == high
        else product(low_strips, high_strips)
    ):
        # The union size is |x| + |y| - overlap, so the minimum overlap for a link depends only on the set sizes.
        is_linked = (100 + percent) * _count_overlaps(
            left, right
        ) >= percent * np.add.outer(sizes[left.rows], sizes[right.rows])
        if left is right:
            is_linked = np.triu(is_linked, 1)
        link_counts[left.rows] += is_linked @ doc_counts[right.rows]
        link_counts[right.rows] += doc_counts[left.rows] @ is_linked
        left_idx, right_idx = np.nonzero(
            is_linked & np.not_equal.outer(root[left.rows], root[right.rows])
        )
        root = label_components(
            root[left.rows[left_idx]], root[right.rows[right_idx]], len(doc_ids)
        )[root]
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[root], "links": link_counts}
    ).filter(link_counts > 0)
