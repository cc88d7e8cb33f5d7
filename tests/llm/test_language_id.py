"""Gradient and invariance tests for the recurrent network, and held-out accuracy tests for the identifier."""

import numpy as np
import pyarrow as pa
import pytest

from ringup.llm.language_id import LanguageIdentifier, Training, keep_identified
from ringup.llm.language_id.identifier import predict_pooled_probabilities
from ringup.llm.language_id.network import (
    PADDING,
    Network,
    predict_positions,
    compute_loss_gradient,
    init_network,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    doc,
    create_documents_df,
    generate_text,
    texts_by_id,
)
from tests.support.compare import collect_sorted_rows

WINDOWS = np.array(
    [[1, 2, 3, 1, 2], [3, 1, PADDING, PADDING, PADDING]], dtype=np.int16
).T


def make_sample_docs(ids):
    languages = list(SYLLABLES)
    return [
        doc(n, generate_text(n, 8 + n % 60, languages[n % 3]), languages[n % 3])
        for n in ids
    ]


@pytest.fixture
def network():
    return Network(
        *(
            weights.astype(float)
            for weights in init_network(3, 2, np.random.default_rng(1))
        )
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *make_sample_docs(range(300))]),
        Training(steps=60),
    )


def test_backpropagation_matches_finite_differences(network):
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            predict_positions(network, WINDOWS)[:, labels, [0, 1]][WINDOWS != PADDING]
        ).mean()

    rng = np.random.default_rng(2)
    for weights, gradient in zip(
        network, compute_loss_gradient(network, WINDOWS, labels), strict=True
    ):
        for _ in range(5):
            delta = 1e-7 * rng.normal(size=weights.shape)
            base_loss = compute_loss()
            weights += delta
            assert compute_loss() - base_loss == pytest.approx(
                (gradient * delta).sum(), rel=1e-3, abs=1e-13
            )
            weights -= delta


def test_padding_does_not_affect_predictions(network):
    assert predict_positions(network, WINDOWS)[:2, :, 1] == pytest.approx(
        predict_positions(network, WINDOWS[:2])[:, :, 1]
    )


@pytest.mark.parametrize("neighbour", [0, 4])
def test_prediction_uses_bidirectional_context(network, neighbour):
    modified_windows = WINDOWS.copy()
    modified_windows[neighbour, 0] = 9
    assert predict_positions(network, modified_windows)[2, 0, 0] != pytest.approx(
        predict_positions(network, WINDOWS)[2, 0, 0]
    )


def test_identifies_held_out_documents_from_text_only(spark, identifier):
    held_out = make_sample_docs(range(1000, 1300))
    predictions = collect_by_id(
        identifier.identify(
            create_documents_df(spark, held_out).select("doc_id", "text")
        )
    )
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == lang for doc_id, _, lang, *_ in held_out]
        )
        >= 0.99
    )
    for row in predictions.values():
        assert row.score == max(row.probabilities.values()) and sum(
            row.probabilities.values()
        ) == pytest.approx(1)


def test_pooled_probabilities_are_weighted_by_length(identifier):
    en_text = generate_text(1, 3000, "en")
    de_text = generate_text(2, 9000, "de")
    (pooled,) = predict_pooled_probabilities(
        pa.array([f"{en_text} {de_text}"]), identifier.network, identifier.window
    )
    de_ratio = len(de_text.encode()) / len((en_text + de_text).encode())
    assert dict(zip(identifier.languages, pooled)) == pytest.approx(
        {"de": de_ratio, "en": 1 - de_ratio, "ru": 0}, abs=0.04
    )


def test_handles_edge_case_rows(spark, identifier):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    predictions = collect_by_id(identifier.identify(docs))
    assert predictions.keys() == texts_by_id(EDGE_CASE_ROWS).keys()
    assert {
        doc_id for doc_id, row in predictions.items() if row[1:] == ("und", 0, None)
    } == {-1, -2, -3, -4}
    assert predictions[-5].lang_pred == predictions[-6].lang_pred == "en"
    filtered_rows = collect_sorted_rows(
        keep_identified(docs, identifier, min_score=0.9), "doc_id", "score"
    )
    assert filtered_rows == sorted(
        (doc_id, "extra") for doc_id, row in predictions.items() if row.score >= 0.9
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = create_documents_df(spark, [doc(1, "some words", lang=None)])
    assert collect_sorted_rows(
        LanguageIdentifier.fit(docs).identify(docs), "lang_pred", "score"
    ) == [("und", 0)]


def test_breaks_language_ties_alphabetically(spark, network):
    uniform_identifier = LanguageIdentifier(
        ("de", "en"), network._replace(outputs=0 * network.outputs), window=8
    )
    assert collect_sorted_rows(
        uniform_identifier.identify(create_documents_df(spark, [doc(1, "word")])),
        "lang_pred",
        "score",
    ) == [("de", 0.5)]
