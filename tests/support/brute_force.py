"""Single-machine reference implementations of the graph operators and model evaluation metrics."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import pandas as pd


def assign_greedily(pairs: Iterable[tuple]) -> list[tuple]:
    """Greedily accept each (order, transaction, ...) row whose order and transaction are both still unmatched."""
    matched_orders = set()
    matched_txns = set()
    matches = []
    for pair in pairs:
        if pair[0] not in matched_orders and pair[1] not in matched_txns:
            matched_orders.add(pair[0])
            matched_txns.add(pair[1])
            matches.append(pair)
    return matches


def max_assignment_weight(pairs: Iterable[tuple[int, int, int]]) -> int:
    """Return the maximum matching weight, adding each order along its best augmenting path (Bellman-Ford)."""
    edge_weights = defaultdict(dict)
    for order, txn, weight in pairs:
        edge_weights[order] |= {txn: weight, ("unpaired", order): 0}

    order_by_txn, txn_by_order = {}, {}
    for new_order in edge_weights:
        gain, predecessor, queue = {}, {}, [(new_order, 0)]
        for order, path_gain in queue:
            for txn, weight in edge_weights[order].items():
                if txn not in gain or path_gain + weight > gain[txn]:
                    gain[txn], predecessor[txn] = path_gain + weight, order
                    if txn in order_by_txn:
                        queue.append(
                            (
                                order_by_txn[txn],
                                gain[txn] - edge_weights[order_by_txn[txn]][txn],
                            )
                        )
        txn = max((txn for txn in gain if txn not in order_by_txn), key=gain.get)
        while txn is not None:
            order = order_by_txn[txn] = predecessor[txn]
            txn, txn_by_order[order] = txn_by_order.get(order), txn
    return sum(edge_weights[order][txn] for order, txn in txn_by_order.items())


def assert_optimal_assignment(matches: Sequence[tuple], pairs: Sequence[tuple]) -> None:
    assert set(matches) <= set(pairs)
    assert (
        len({order for order, _, _ in matches})
        == len({txn for _, txn, _ in matches})
        == len(matches)
    )
    assert sum(weight for _, _, weight in matches) == max_assignment_weight(pairs)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def brier_score(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return ((labels.astype(float) - probabilities) ** 2).mean()
