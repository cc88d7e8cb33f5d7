"""Graph algorithms that run within a single task on one partition of the graph."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

NO_INDEX = -1
FREE, DOUBTFUL, TAKEN = range(3)
SLAB_PAIRS = 256


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0, 1, ... with the lowest node in their connected component, given edges from ``a`` to ``b``."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _label_partition(links: pd.DataFrame) -> pd.DataFrame:
    endpoints = np.concatenate([links["a"], links["b"]])
    priorities = np.concatenate([links["a_priority"], links["b_priority"]])
    nodes = pd.Index(endpoints[np.argsort(priorities)]).unique()
    a, b = np.split(nodes.get_indexer(endpoints), 2)
    return pd.DataFrame(
        {"node": nodes, "label": nodes[label_components(a, b, len(nodes))]}
    )


def label_links(
    batches: Iterator[pd.DataFrame], piece_size: int
) -> Iterator[pd.DataFrame]:
    """Within each chunk of edges, label every node with the lowest-priority node in its connected component."""
    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        row_count += len(batch)
        if row_count >= piece_size:
            yield _label_partition(pd.concat(buffered_batches))
            buffered_batches, row_count = [], 0
    if row_count:
        yield _label_partition(pd.concat(buffered_batches))


def accept_in_turn(pairs: pd.DataFrame) -> pd.DataFrame:
    """Greedily match pairs in ``turn`` order and return those guaranteed to be accepted.

    ``in_sight`` means that all higher-ranked pairs sharing an endpoint are in this partition. Without it, neither
    the pair nor any later pair adjacent to it can be decided locally. Pairs with an already matched endpoint
    are filtered out in batches.
    """
    pairs = pairs.sort_values("turn")
    order, txn = (pd.factorize(pairs[column])[0] for column in ("order_id", "txn_id"))
    is_decidable = pairs["in_sight"].to_numpy()
    accepted = np.zeros(len(pairs), dtype=bool)
    order_state = np.full(order.max() + 1, FREE)
    txn_state = np.full(txn.max() + 1, FREE)
    for batch in np.array_split(np.arange(len(pairs)), len(pairs) // SLAB_PAIRS + 1):
        for pair in batch[
            np.maximum(order_state[order[batch]], txn_state[txn[batch]]) != TAKEN
        ]:
            state = max(order_state[order[pair]], txn_state[txn[pair]])
            if state != TAKEN:
                accepted[pair] = state == FREE and is_decidable[pair]
                order_state[order[pair]] = txn_state[txn[pair]] = (
                    TAKEN if accepted[pair] else DOUBTFUL
                )
    return pairs.loc[accepted, ["turn"]]


class _HungarianSolver:
    """Vectorized Hungarian algorithm for maximum-weight bipartite matching.

    The dual variables are a profit per order and a price per transaction. Only tight edges, whose weight equals
    profit plus price, can be matched. Each iteration searches alternating paths from all unmatched orders with
    positive profit at once, for a transaction that is unmatched or matched to an order with zero profit. If one
    is found, the matching is augmented along that path. Otherwise, the profits of visited orders are lowered
    and the prices of visited transactions are raised until another edge becomes tight.
    """

    def __init__(self, order: np.ndarray, txn: np.ndarray, weight: np.ndarray) -> None:
        self.order = order
        self.txn = txn
        self.weight = weight
        self.profit = np.zeros(order.max() + 1, dtype=np.int64)
        np.maximum.at(self.profit, order, weight)
        self.price = np.zeros(txn.max() + 1, dtype=np.int64)
        self.held_pair = np.full(len(self.profit), NO_INDEX)
        self.holder = np.full(len(self.price), NO_INDEX)

    def settle(self) -> np.ndarray:
        """Return the indices of the pairs in a maximum-weight matching."""
        while (
            roots := np.flatnonzero((self.held_pair == NO_INDEX) & (self.profit > 0))
        ).size:
            self._search(roots)
        return self.held_pair[self.held_pair != NO_INDEX]

    def _search(self, roots: np.ndarray) -> None:
        """Grow an alternating tree from each root order, then augment the matching or else update the duals."""
        slack = self.profit[self.order] + self.price[self.txn] - self.weight
        tight_edges = np.flatnonzero(slack == 0)
        root_by_order = np.full(len(self.profit), NO_INDEX)
        root_by_order[roots] = roots
        parent_edge = np.full(len(self.price), NO_INDEX)
        path_end_by_root = np.full(len(self.profit), NO_INDEX)

        while True:
            tight_edges = tight_edges[parent_edge[self.txn[tight_edges]] == NO_INDEX]
            edge_roots = root_by_order[self.order[tight_edges]]
            frontier = tight_edges[
                (edge_roots != NO_INDEX) & (path_end_by_root[edge_roots] == NO_INDEX)
            ]
            if not frontier.size:
                break
            txns, first_indices = np.unique(self.txn[frontier], return_index=True)
            parent_edge[txns] = frontier[first_indices]
            edge_roots = root_by_order[self.order[frontier[first_indices]]]
            matched_orders = self.holder[txns]
            is_path_end = (matched_orders == NO_INDEX) | (
                self.profit[matched_orders] == 0
            )
            path_end_by_root[edge_roots[is_path_end]] = txns[is_path_end]
            root_by_order[matched_orders[~is_path_end]] = edge_roots[~is_path_end]

        if (path_end_by_root != NO_INDEX).any():
            self._move(path_end_by_root[path_end_by_root != NO_INDEX], parent_edge)
        else:
            orders = root_by_order != NO_INDEX
            txns = parent_edge != NO_INDEX
            delta = slack[orders[self.order] & ~txns[self.txn]].min(
                initial=self.profit[orders].min()
            )
            self.profit[orders] -= delta
            self.price[txns] += delta

    def _move(self, txns: np.ndarray, parent_edge: np.ndarray) -> None:
        """Augment the matching along the path from each transaction back to its root order."""
        displaced_orders = self.holder[txns]
        self.held_pair[displaced_orders[displaced_orders != NO_INDEX]] = NO_INDEX
        while txns.size:
            orders = self.order[parent_edge[txns]]
            previous_edges = self.held_pair[orders]
            self.held_pair[orders], self.holder[txns] = parent_edge[txns], orders
            txns = self.txn[previous_edges[previous_edges != NO_INDEX]]


def heaviest_assignment(pairs: pd.DataFrame) -> pd.DataFrame:
    """Return a maximum-weight matching with each order's ``profit``.

    Sorting by ``lot`` spreads ties across candidates.
    """
    pairs = pairs.sort_values(["lot", "order_id", "txn_id"])
    order, txn = (pd.factorize(pairs[column])[0] for column in ("order_id", "txn_id"))
    solver = _HungarianSolver(order, txn, pairs["weight"].to_numpy())
    matched_indices = solver.settle()
    return (
        pairs.iloc[matched_indices]
        .drop(columns="lot")
        .assign(profit=solver.profit[order[matched_indices]])
    )
