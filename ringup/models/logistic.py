"""Cross-fitted logistic regression: one model per fold, trained on all the other folds."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringup.schemas import Schema, create_local_df
from ringup.session import map_concurrently
from ringup.storage.versioned import VersionedTable

INTERCEPT = "intercept"
WEIGHTS_SCHEMA: Schema = {"feature": "string", "weight_by_fold": "array<double>"}
# Light regularization keeps the weights finite on small, perfectly separable training sets.
REGULARIZATION_STRENGTH = 1e-3


@dataclass(frozen=True)
class FoldModels:
    """The feature weights and intercept of each fold's model."""

    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        num_folds: int,
    ) -> Self:
        """Train on a materialized DataFrame with a ``fold`` column, a boolean label and numeric features."""
        counts = examples.groupBy("fold", label_col).count().collect()
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(examples)
        vectors = assembled.select(
            "fold", "features", col(label_col).cast("double").alias("label")
        )

        def fit_fold(fold: int) -> list[float]:
            positives = sum(
                count for row_fold, label, count in counts if row_fold != fold and label
            )
            negatives = sum(
                count
                for row_fold, label, count in counts
                if row_fold != fold and not label
            )
            if not (positives and negatives):
                return [
                    log((positives + 1) / (negatives + 1)),
                    *(0.0 for _ in feature_cols),
                ]
            model = LogisticRegression(regParam=REGULARIZATION_STRENGTH, tol=1e-4).fit(
                vectors.filter(col("fold") != fold)
            )
            return [model.intercept, *model.coefficients.toArray().tolist()]

        weights_by_feature = zip(
            *map_concurrently(examples.sparkSession, fit_fold, range(num_folds)),
            strict=True,
        )
        return cls(
            dict(
                zip(
                    (INTERCEPT, *feature_cols),
                    map(list, weights_by_feature),
                    strict=True,
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest version of the models saved at ``path``."""
        rows = VersionedTable(spark, path, WEIGHTS_SCHEMA).read().collect()
        if not rows:
            raise FileNotFoundError(f"no models have been saved in {path}")
        return cls(dict(rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model weights to a small versioned table."""
        table = VersionedTable(spark, path, WEIGHTS_SCHEMA)
        table.rewrite(
            table.next_version,
            create_local_df(spark, WEIGHTS_SCHEMA, self.weights.items()),
        )

    def log_odds(self) -> Column:
        """Return a native column expression for each row's log-odds under the model for its ``fold``."""
        terms = (
            lit(fold_weights)[col("fold")]
            * (1 if feature == INTERCEPT else col(feature))
            for feature, fold_weights in sorted(self.weights.items())
        )
        return sum(terms, lit(0.0))
