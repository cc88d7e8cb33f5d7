"""Co-training. Classifiers are fitted on a bounded sample; their pseudo-labels are selected from the whole corpus."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, min_by, pmod, struct, xxhash64

from ringup.llm.common.distributed import stage_to_parquet
from ringup.llm.common.tables import LABELS_SCHEMA
from ringup.llm.quality.logistic import LogisticModel, probability
from ringup.llm.quality.views import (
    VIEWS,
    VIEW_DIMENSIONS,
    extract_views,
    unpack_features,
)
from ringup.schemas import conform

Classifiers = Mapping[str, LogisticModel]
# One in this many labelled documents of each class is held out from training for calibration.
CALIBRATION_SHARE = 4
VIEW_RIDGE, CALIBRATION_RIDGE = 0.2, 1.0


@dataclass(frozen=True)
class CoTraining:
    """Configuration for co-training the two classifiers.

    Attributes:
        max_labelled: Maximum number of labelled documents to use, sampled with the seed.
        exchanges: Maximum number of rounds in which the classifiers exchange pseudo-labels.
        pools: Number of pools that unlabelled documents are hashed into. In each round, a classifier
            pseudo-labels its highest-confidence document per class and pool.
        confidence: Minimum predicted class probability for a pseudo-label.
        pseudo_weight: Sample weight of a pseudo-label relative to a ground-truth label.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    pools: int = 250
    confidence: float = 0.9
    pseudo_weight: float = 0.25
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0.5 < self.confidence < 1:
            raise ValueError(
                f"confidence must lie between 0.5 and 1, not {self.confidence}"
            )


def _get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose labels are all 0 or all 1, with that ``label``."""
    valid_labels = conform(labels, LABELS_SCHEMA, "labels").filter(
        col("quality").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def _predict_by_view(
    batches: Iterable[pa.RecordBatch], classifiers: Classifiers
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for view, classifier in classifiers.items():
            log_odds = classifier.log_odds(unpack_features(batch, view))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "teacher": [view] * len(batch),
                    "log_odds": log_odds,
                }
            )


def _select_pseudo_labels(
    unlabelled: DataFrame, classifiers: Classifiers, config: CoTraining
) -> pa.Table:
    """Return the highest-confidence documents per ``teacher`` view, with their predicted ``label`` and features."""
    predictions = unlabelled.mapInArrow(
        partial(_predict_by_view, classifiers=classifiers),
        "doc_id bigint, teacher string, log_odds double",
    )
    margin = F.round(F.abs("log_odds"), 9)
    pool_id = pmod(xxhash64(lit(config.seed), "doc_id"), lit(config.pools))
    top_predictions = (
        predictions.filter(
            margin >= float(np.log(config.confidence / (1 - config.confidence)))
        )
        .groupBy("teacher", (col("log_odds") > 0).cast("int").alias("label"), pool_id)
        .agg(min_by("doc_id", struct(-margin, "doc_id")).alias("doc_id"))
    )
    pseudo_labelled = unlabelled.join(
        broadcast(top_predictions.select("doc_id", "teacher", "label")), "doc_id"
    )
    return pseudo_labelled.toArrow().sort_by(
        [("doc_id", "ascending"), ("teacher", "ascending")]
    )


def _refit(
    classifier: LogisticModel,
    view: str,
    labelled: pa.Table,
    pseudo_labels: list[pa.Table],
    config: CoTraining,
) -> LogisticModel:
    """Refit one view on the ground-truth labels and the other view's pseudo-labels, with balanced class weights."""
    train_tables = [
        labelled,
        *(table.filter(table["teacher"].to_numpy() != view) for table in pseudo_labels),
    ]
    train_data = pa.concat_tables(
        [table.select([view, "label"]) for table in train_tables],
        promote_options="default",
    )
    labels = train_data["label"].to_numpy()
    sample_weight = np.where(
        np.arange(len(train_data)) < len(labelled), 1, config.pseudo_weight
    )
    sample_weight = (
        sample_weight
        * sample_weight.sum()
        / (2 * np.bincount(labels, sample_weight, 2).clip(1)[labels])
    )
    return classifier.refit(
        unpack_features(train_data, view), labels, sample_weight, VIEW_RIDGE
    )


class QualityModel(NamedTuple):
    """Per-view classifiers and Platt scalers, the model that combines them, and the number of pseudo-labels used."""

    classifiers: Classifiers
    scalings: Classifiers
    combination: LogisticModel
    pseudo_labels: int


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTraining = CoTraining()
) -> QualityModel:
    """Co-train on the output of :func:`extract_views` and labels with ``doc_id`` and ``quality`` (1 for good)."""
    views_with_labels = stage_to_parquet(
        views.join(_get_unanimous_labels(labels), "doc_id", "left")
    )
    sort_key = xxhash64(lit(config.seed), "doc_id")
    sampled_ids = (
        views_with_labels.filter("label IS NOT NULL")
        .select("doc_id")
        .orderBy(sort_key, "doc_id")
        .limit(config.max_labelled)
    )
    sample = (
        views_with_labels.join(broadcast(sampled_ids), "doc_id")
        .withColumn("draw", sort_key)
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    is_holdout = np.arange(len(sample)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    labelled = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)

    unlabelled = views_with_labels.filter("label IS NULL").drop("label")
    pseudo_labels = []
    classifiers = {
        view: _refit(
            LogisticModel(np.zeros(VIEW_DIMENSIONS[view])),
            view,
            labelled,
            pseudo_labels,
            config,
        )
        for view in VIEWS
    }
    for _ in range(config.exchanges):
        new_pseudo_labels = _select_pseudo_labels(unlabelled, classifiers, config)
        if not len(new_pseudo_labels):
            break
        pseudo_labels.append(new_pseudo_labels)
        pseudo_labelled_ids = views.sparkSession.createDataFrame(
            new_pseudo_labels.select(["doc_id"])
        )
        unlabelled = unlabelled.join(
            broadcast(pseudo_labelled_ids), "doc_id", "left_anti"
        )
        classifiers = {
            view: _refit(classifiers[view], view, labelled, pseudo_labels, config)
            for view in VIEWS
        }

    def fit_calibrator(*log_odds: np.ndarray) -> LogisticModel:
        initial_model = LogisticModel(np.zeros(len(log_odds)))
        holdout_labels = holdout["label"].to_numpy()
        return initial_model.refit(
            np.column_stack(log_odds), holdout_labels, 1.0, CALIBRATION_RIDGE
        )

    raw_log_odds = {
        view: classifiers[view].log_odds(unpack_features(holdout, view))
        for view in VIEWS
    }
    calibrators = {view: fit_calibrator(raw_log_odds[view]) for view in VIEWS}
    combiner = fit_calibrator(
        *(calibrators[view].log_odds(raw_log_odds[view][:, None]) for view in VIEWS)
    )
    return QualityModel(
        classifiers, calibrators, combiner, sum(map(len, pseudo_labels))
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: QualityModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw_log_odds = {
            view: model.classifiers[view].log_odds(unpack_features(batch, view))
            for view in VIEWS
        }
        calibrated = {
            f"{view}_score": model.scalings[view].log_odds(raw_log_odds[view][:, None])
            for view in VIEWS
        }
        log_odds = {
            **calibrated,
            "score": model.combination.log_odds(
                np.column_stack(list(calibrated.values()))
            ),
        }
        scores = {name: probability(values) for name, values in log_odds.items()}
        yield pa.record_batch({"doc_id": batch["doc_id"], **scores})


def score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the per-view and combined probabilities of good quality, and a ``keep`` flag."""
    schema = "doc_id bigint, content_score double, metadata_score double, score double"
    return views.mapInArrow(partial(_score_batches, model=model), schema).withColumn(
        "keep", col("score") >= 0.5
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTraining = CoTraining()
) -> DataFrame:
    """Co-train text-content and page-metadata classifiers on a partly labelled corpus, and score every document.

    Labels that are null, not 0 or 1, conflicting or for unknown documents are ignored. With no valid labels, every
    score is 0.5; documents scoring exactly 0.5 are kept. Pseudo-label confidence ties are broken by the smaller id.
    Null text is treated as empty, long texts are not truncated, and a null source or language is its own category.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``. Other columns are
    ignored, and empty input returns an empty result.

    Args:
        docs: DataFrame with ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and optionally ``url``.
        labels: DataFrame with ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Returns:
        ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``keep``.
    """
    views = extract_views(docs)
    return score_views(views, co_train(views, labels, config))
