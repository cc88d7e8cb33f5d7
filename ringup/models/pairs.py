"""Match classification for order-transaction pairs, trained on clerk review verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
)

from ringup.functions.dates import date_diff
from ringup.functions.odds import to_probability
from ringup.models.logistic import FoldModels
from ringup.operators.joins import repartition_unless_skewed, filter_by_keys
from ringup.operators.orders import order_codes
from ringup.operators.tiles import find_top_overlaps_by_tile, count_rows_by_location
from ringup.operators.till import basket_codes
from ringup.operators.unions import union_tables
from ringup.plans.reconciliation import Reconciliation
from ringup.storage.scratch import materialize, materialize_all

NUM_FOLDS = 5


def _min_max_ratio(left_col: str, right_col: str) -> Column:
    """Return the smaller value divided by the larger, or null unless both are positive."""
    a = col(left_col).cast("double")
    b = col(right_col).cast("double")
    return when((a > 0) & (b > 0), least(a, b) / greatest(a, b))


def _feature_expressions() -> dict[str, Column]:
    shared_items = col("shared_items")
    order_items = col("order_items")
    basket_items = col("basket_items")
    days_apart = F.abs(date_diff())
    return {
        "log_shared_items": log1p(shared_items),
        "share_of_order": try_divide(shared_items, order_items),
        "share_of_basket": try_divide(shared_items, basket_items),
        "share_of_larger": try_divide(
            shared_items, greatest(order_items, basket_items)
        ),
        "sales_closeness": _min_max_ratio("order_sales", "basket_sales"),
        "qty_closeness": _min_max_ratio("order_qty", "basket_qty"),
        "same_qty": col("order_qty") == col("basket_qty"),
        "same_day": days_apart == 0,
        "day_closeness": 1 / (1 + days_apart),
        "same_store": col("order_store") == col("store_id"),
        "same_city": col("order_city") == col("city"),
        "marketplace_tender": col("tender_sales") > 0,
    }


def _select_features(enriched_pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    features = (
        coalesce(expr.cast("double"), lit(0.0)).alias(name)
        for name, expr in _feature_expressions().items()
    )
    return enriched_pairs.select(
        *passthrough_cols,
        pmod("order_id", lit(NUM_FOLDS)).cast("int").alias("fold"),
        *features
    )


class PairFeatures:
    """Builds features for pairs of a run's orders and any transactions. Null features default to 0 (no agreement).

    Args:
        txns: The ``txn_id`` of every transaction that will need features, if known in advance.
    """

    def __init__(self, run: Reconciliation, txns: DataFrame | None = None) -> None:
        self._run = run
        baskets = (run.baskets if txns is None else run.baskets_of(txns)).drop(
            "line_count"
        )
        headers = run.headers.drop("order_line_count", "substituted_count")
        order_renames = {
            "store_id": "order_store",
            "city": "order_city",
            "item_count": "order_items",
        }
        self._orders, self._baskets = materialize_all(
            headers.withColumnsRenamed(order_renames),
            baskets.withColumnRenamed("item_count", "basket_items"),
        )

    def of_overlaps(self, overlaps: DataFrame) -> DataFrame:
        """Add ``fold`` and the feature columns to pairs that already have a ``shared_items`` count."""
        return _select_features(
            overlaps.join(self._baskets, "txn_id").join(self._orders, "order_id"),
            *overlaps.columns
        )

    def of_store_candidates(self) -> DataFrame:
        """Build features per store for pairs that share items, flagging multi-store orders with ``spans_stores``.

        Headers are joined to the items, which are far fewer than the pairs, so the pairs are never shuffled.
        """
        orders = self._run.passes.orders
        till = self._run.passes.till
        multi_store_flags = orders.parts.groupBy("order_id").agg(
            (F.min("store_id") != F.max("store_id")).alias("spans_stores")
        )

        def get_distinct_codes(items: DataFrame, id_col: str) -> DataFrame:
            return repartition_unless_skewed(
                items.select(id_col, "store_id", "upc"), id_col
            ).distinct()

        order_codes = (
            get_distinct_codes(orders.items, "order_id")
            .join(self._orders, "order_id")
            .join(multi_store_flags, "order_id")
        )
        txn_codes = get_distinct_codes(till, "txn_id").join(
            self._baskets.withColumnRenamed("store_id", "txn_store"), "txn_id"
        )
        overlaps = find_top_overlaps_by_tile(
            order_codes.withColumn("ordered_lines", lit(1).cast("bigint")),
            txn_codes.withColumns({"rung_lines": lit(1), "tender_flag": lit(0)}),
            materialize(count_rows_by_location(orders.items, till, "store_id")),
            txn_columns=txn_codes.drop("store_id", "upc").columns,
            depth=None,
        )
        renames = {"txn_store": "store_id", "matched_lines": "shared_items"}
        enriched_pairs = overlaps.drop("store_id").withColumnsRenamed(renames)
        return _select_features(
            enriched_pairs, "order_id", "txn_id", "shared_items", "spans_stores"
        )

    def of_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add ``fold`` and the feature columns to distinct pairs. Pairs with an unknown id are dropped."""
        shared_counts = (
            pairs.join(order_codes(self._run.cleaned_lines), "order_id")
            .join(
                basket_codes(filter_by_keys(self._run.goods, pairs, "txn_id")),
                ["txn_id", "upc"],
            )
            .groupBy("order_id", "txn_id")
            .agg(count("*").alias("shared_items"))
        )
        return self.of_overlaps(
            pairs.join(shared_counts, ["order_id", "txn_id"], "left").fillna(
                0, "shared_items"
            )
        )


def train_fold_models(examples: DataFrame) -> FoldModels:
    """Fit the models on pair features labelled with ``verdict``. All pairs of an order are in the same fold."""
    return FoldModels.fit(examples, list(_feature_expressions()), "verdict", NUM_FOLDS)


def predict_match_probability(features_df: DataFrame, models: FoldModels) -> DataFrame:
    """Replace the feature columns with the ``probability`` that each pair is a true match."""
    return features_df.withColumn(
        "probability", to_probability(models.log_odds())
    ).drop("shared_items", *_feature_expressions())


def match_probability_model(
    run: Reconciliation, verdicts: DataFrame, model_path: str
) -> DataFrame:
    """Train on the verdicts, save the models, and return each reviewed pair's out-of-fold probability."""
    examples = materialize(PairFeatures(run).of_pairs(verdicts))
    models = train_fold_models(examples)
    models.save(examples.sparkSession, model_path)
    return predict_match_probability(examples, models).select(
        "order_id", "txn_id", "fold", "verdict", "probability"
    )


def learned_best_match(run: Reconciliation, verdicts: DataFrame) -> DataFrame:
    """Select the highest-scoring same-store candidate for each order, breaking ties by lowest ``txn_id``."""
    features = PairFeatures(
        run, union_tables(df.select("txn_id") for df in (run.passes.till, verdicts))
    )
    score = train_fold_models(materialize(features.of_pairs(verdicts))).log_odds()
    best_match_aggs = (
        min_by("txn_id", struct(-col("score"), "txn_id")).alias("txn_id"),
        F.max("score").alias("score"),
        F.sum("candidate_count").alias("candidate_count"),
    )

    def add_scores(features_df: DataFrame) -> DataFrame:
        return features_df.withColumns({"score": score, "candidate_count": lit(1)})

    # A multi-store order can pair with the same transaction in several stores, so sum those overlaps and rescore.
    split_txn = when(col("spans_stores"), col("txn_id")).alias("split_txn")
    by_order = add_scores(features.of_store_candidates()).groupBy("order_id", split_txn)
    best_matches = materialize(
        by_order.agg(*best_match_aggs, F.sum("shared_items").alias("shared_items"))
    )
    multi_store_pairs = features.of_overlaps(
        best_matches.filter(isnotnull("split_txn")).select(
            "order_id", "txn_id", "shared_items"
        )
    )
    return (
        union_tables(
            [best_matches.filter(isnull("split_txn")), add_scores(multi_store_pairs)]
        )
        .groupBy("order_id")
        .agg(*best_match_aggs)
    )
