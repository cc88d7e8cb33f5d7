"""Unsupervised estimation of record linkage weights (Fellegi and Sunter, 1969)."""

from decimal import Decimal
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ringup.schemas import Schema, create_local_df

WEIGHTS_SCHEMA: Schema = {
    "feature": "string",
    "agree_count": "bigint",
    "m": "double",
    "u": "double",
    "match_share": "double",
}
# Probabilities are clipped away from 0 and 1, where the EM updates would get stuck.
PROBABILITY_EPSILON = 1e-6


class Mixture(NamedTuple):
    """The match proportion and each feature's agreement probability among matches (m) and non-matches (u)."""

    match_share: float
    m: np.ndarray
    u: np.ndarray


def _agreement_features() -> dict[str, Column]:
    sales_diff = F.abs(col("basket_sales") - col("order_sales"))
    return {
        "tender": col("tender_flag") > 0,
        "items": col("match_ratio") >= 0.5,
        "day": col("date_diff") == 0,
        "amount": sales_diff <= col("order_sales") * lit(Decimal("0.15")),
    }


def fit_mixture(patterns: np.ndarray, counts: np.ndarray, iterations: int) -> Mixture:
    """Run expectation-maximisation (EM) on distinct binary agreement patterns, weighted by their pair ``counts``."""

    def weighted_mean(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.clip(
            np.average(values, axis=0, weights=weights),
            PROBABILITY_EPSILON,
            1 - PROBABILITY_EPSILON,
        )

    num_features = patterns.shape[1]
    match_share = 0.1
    m = np.full(num_features, 0.9)
    u = np.full(num_features, 0.1)
    for _ in range(iterations):
        joint_match = match_share * np.where(patterns, m, 1 - m).prod(axis=1)
        joint_non_match = (1 - match_share) * np.where(patterns, u, 1 - u).prod(axis=1)
        marginal = joint_match + joint_non_match
        match_share = float(weighted_mean(joint_match / marginal, counts))
        m = weighted_mean(patterns, counts * joint_match / marginal)
        u = weighted_mean(patterns, counts * joint_non_match / marginal)
    return Mixture(match_share, m, u)


def linkage_weights(
    candidates: DataFrame, baskets: DataFrame | None = None, iterations: int = 25
) -> DataFrame:
    """Fit a match/non-match mixture model to scored candidates and return one row per feature.

    The counts of the sixteen possible agreement patterns are sufficient statistics, so EM needs only
    one pass over the data. Omit ``baskets`` if the candidates already have ``basket_sales``;
    they are then counted in their existing partitions, without a join.
    """
    if baskets is not None:
        candidates = candidates.join(
            baskets.select("txn_id", "basket_sales"), "txn_id", "left"
        )
    agreements = _agreement_features()
    pattern_counts = sorted(
        candidates.groupBy(
            *(
                condition.eqNullSafe(True).alias(feature)
                for feature, condition in agreements.items()
            )
        )
        .count()
        .collect()
    )
    rows = []
    if pattern_counts:
        table = np.array(pattern_counts, dtype=np.int64)
        patterns, counts = table[:, :-1], table[:, -1]
        match_share, m, u = fit_mixture(patterns, counts, iterations)
        feature_stats = zip(
            agreements,
            (counts @ patterns).tolist(),
            m.tolist(),
            u.tolist(),
            strict=True,
        )
        rows = [(*row, match_share) for row in feature_stats]
    return create_local_df(candidates.sparkSession, WEIGHTS_SCHEMA, rows)
