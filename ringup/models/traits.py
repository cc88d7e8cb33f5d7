"""Naive Bayes models over high-cardinality categorical features, such as UPCs and stores.

Training is one aggregation and scoring is one join, so the model stays a distributed table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    trim,
    xxhash64,
)

from ringup.functions.odds import to_log_odds, to_probability
from ringup.operators.till import basket_codes, build_basket_headers
from ringup.storage.scratch import materialize

# Pseudo-count that smooths each feature's rate towards the base rate, limiting the influence of rare features.
PRIOR_ROWS = 10


def _hash_feature(namespace: str, value: Column | str) -> Column:
    return xxhash64(lit(namespace), value)


def _label_counts(label: Column | str) -> list[Column]:
    return [count_if(label).alias("yes"), count("*").alias("rows")]


def _smoothed_base_rate(positives: int, total: int) -> float:
    return (positives + 1) / (total + 2)


def _log_odds_evidence(base_rate: Column) -> Column:
    """Return the log-odds contribution of a feature with ``yes`` positives out of ``rows`` training rows."""
    smoothed_rate = (col("yes") + PRIOR_ROWS * base_rate) / (col("rows") + PRIOR_ROWS)
    return (to_log_odds(smoothed_rate) - to_log_odds(base_rate)).alias("evidence")


def _aggregate_probability(base_rate: Column) -> Column:
    return to_probability(
        to_log_odds(base_rate) + coalesce(F.sum("evidence"), lit(0.0))
    ).alias("probability")


def marketplace_basket_model(merchandise: DataFrame, num_folds: int = 3) -> DataFrame:
    """Predict whether each basket is a marketplace purchase from its UPCs, store and day.

    The label comes from the tender, so a high probability on another tender suggests an unlisted
    card. Each fold is scored with the counts of the other folds only.
    """
    fold_expr = pmod("txn_id", lit(num_folds)).cast("int")
    baskets = materialize(
        build_basket_headers(merchandise).drop("city").withColumn("fold", fold_expr)
    )
    base_cols = ("txn_id", "fold", "marketplace")
    store_day_features = explode(
        array(_hash_feature("store", "store_id"), _hash_feature("day", "pos_date"))
    ).alias("trait")
    upc_features = baskets.join(basket_codes(merchandise), "txn_id").select(
        *base_cols, _hash_feature("code", "upc")
    )
    features = materialize(
        baskets.select(*base_cols, store_day_features).union(upc_features)
    )

    fold_counts = baskets.groupBy("fold").agg(*_label_counts("marketplace")).collect()
    training_counts = (
        [row for row in fold_counts if row.fold != fold] for fold in range(num_folds)
    )
    base_rates = [
        _smoothed_base_rate(sum(row.yes for row in rows), sum(row.rows for row in rows))
        for rows in training_counts
    ]
    base_rate = lit(base_rates)[col("fold")]

    feature_window = Window.partitionBy("trait")
    model = materialize(
        features.groupBy("trait", "fold")
        .agg(*_label_counts("marketplace"))
        .withColumns(
            {
                count_col: F.sum(count_col).over(feature_window) - col(count_col)
                for count_col in ("yes", "rows")
            }
        )
        .select("trait", "fold", _log_odds_evidence(base_rate))
    )
    return (
        features.join(model, ["trait", "fold"])
        .groupBy(*base_cols)
        .agg(_aggregate_probability(base_rate))
    )


def substitution_risk_model(
    cleaned_lines: DataFrame, first_scored_day: date
) -> DataFrame:
    """Train on earlier deliveries and predict each later line's substitution probability from its item and store.

    Items are identified by name, which the export provides even when the code is missing or export-specific.
    """
    lines = materialize(
        cleaned_lines.dropna(subset=["delivery_date", "substituted"]).select(
            *("line_id", "order_id", "upc", "substituted"),
            (col("delivery_date") < lit(first_scored_day)).alias("is_earlier"),
            array(
                _hash_feature("item", lower(trim("item"))),
                _hash_feature("store", "store_id"),
            ).alias("traits"),
        )
    )
    count_aggs = _label_counts(col("substituted") == 1)
    base_rate = lit(
        _smoothed_base_rate(*lines.filter("is_earlier").agg(*count_aggs).first())
    )

    features = lines.withColumn("trait", explode("traits"))
    model = (
        features.filter("is_earlier")
        .groupBy("trait")
        .agg(*count_aggs)
        .select("trait", _log_odds_evidence(base_rate))
    )
    return (
        features.filter("NOT is_earlier")
        .join(model, "trait", "left")
        .groupBy("line_id", "order_id", "upc", "substituted")
        .agg(_aggregate_probability(base_rate))
    )
