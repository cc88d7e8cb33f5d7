"""Held-out accuracy tests for co-training. The low-quality text and the sources are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ringup.llm.common.tables import LABELS_SCHEMA
from ringup.llm.quality import (
    CoTraining,
    co_train,
    extract_views,
    score_quality,
    score_views,
)
from ringup.llm.quality.logistic import LogisticModel, probability
from ringup.schemas import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    doc,
    create_documents_df,
    generate_text,
    texts_by_id,
    with_clashing_columns,
)

LABELLED = range(300)
BRIDGING = range(300, 900)
UNSEEN = range(900, 1100)


def is_high_quality(doc_id):
    return doc_id % 2


def page(doc_id):
    """Build a page, in English if labelled and otherwise Russian. Only UNSEEN pages use a source with no labels."""
    words = generate_text(
        doc_id,
        random.Random(doc_id).randint(40, 80),
        "en" if doc_id in LABELLED else "ru",
    ).split()
    if not is_high_quality(doc_id):
        words[::3] = ["$$$$$" if doc_id in LABELLED else "ЖЖЖЖЖ"] * len(words[::3])
    source = (
        "mixed"
        if doc_id in UNSEEN
        else "library" if is_high_quality(doc_id) else "farm"
    )
    return doc(doc_id, " ".join(words), None, source)


@pytest.fixture(scope="module")
def views(spark):
    return extract_views(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *map(page, range(1100))])
    )


@pytest.fixture(scope="module")
def labels(spark):
    return with_clashing_columns(
        create_local_df(
            spark,
            LABELS_SCHEMA,
            [(doc_id, is_high_quality(doc_id)) for doc_id in LABELLED[:200]],
        )
    )


@pytest.fixture(scope="module")
def scores(views, labels):
    return collect_by_id(score_views(views, co_train(views, labels)))


def accuracy(scores, ids, column):
    return np.mean(
        [(scores[doc_id][column] >= 0.5) == is_high_quality(doc_id) for doc_id in ids]
    )


def test_per_view_and_combined_scores_are_accurate_on_held_out_documents(scores):
    for column in ("content_score", "metadata_score", "score"):
        assert accuracy(scores, LABELLED[200:], column) >= 0.97
    assert (
        np.mean(
            [
                (scores[doc_id].score - is_high_quality(doc_id)) ** 2
                for doc_id in LABELLED[200:]
            ]
        )
        < 0.02
    )


def test_metadata_pseudo_labels_improve_content_model(views, labels, scores):
    baseline_scores = collect_by_id(
        score_views(views, co_train(views, labels, CoTraining(exchanges=0)))
    )
    assert (
        accuracy(scores, UNSEEN, "content_score")
        >= 0.95
        > accuracy(baseline_scores, UNSEEN, "content_score") + 0.1
    )


def test_edge_case_rows_get_valid_probabilities(scores):
    assert scores.keys() == {*range(1100), *texts_by_id(EDGE_CASE_ROWS)}
    assert all(
        0 <= row.score <= 1 and row.keep == (row.score >= 0.5)
        for row in scores.values()
    )


def test_invalid_labels_produce_neutral_scores(spark):
    docs = create_documents_df(spark, map(page, range(4))).withColumn(
        "url", lit("not a url")
    )
    labels = create_local_df(
        spark, LABELS_SCHEMA, [(0, None), (1, 7), (2, 0), (2, 1), (None, 0), (99, 0)]
    )
    assert {row[1:] for row in score_quality(docs, labels).collect()} == {
        (0.5, 0.5, 0.5, True)
    }


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_model = LogisticModel(np.array([2.0, -1.0]), 0.5)
    features = rng.normal(size=(50_000, 2))
    targets = rng.random(50_000) < probability(true_model.log_odds(features))
    fitted_model = LogisticModel(np.array([-30.0, 30.0])).refit(
        features, targets, 1.0, ridge=1.0
    )
    assert [*fitted_model.weights, fitted_model.bias] == pytest.approx(
        [2, -1, 0.5], abs=0.06
    )
