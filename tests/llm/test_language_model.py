"""Tests for deleted interpolation against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ringup.llm.language_model import InterpolatedModel
from ringup.llm.language_model.interpolation import FREQUENCY_CLASSES, uniform_weights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    doc,
    create_documents_df,
    fold,
    split,
    texts_by_id,
)
from tests.support.compare import collect_sorted_rows

ORDER = 3
START, END = 0, 1


def generate_markov_text(seed):
    """Generate text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(rng.randint(0, 80)):
        words.append(
            (3 * words[-1] + words[-2] + 1) % 30
            if rng.random() < 0.6
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"{rng.choice('wW')}{word}" for word in words[2:])


ROWS = [
    *EDGE_CASE_ROWS,
    *(doc(number, generate_markov_text(number % 290)) for number in range(300)),
]
TEXTS = texts_by_id(ROWS)
TRAINING_IDS = [doc_id for doc_id in TEXTS if doc_id % 5]


def extract_ngrams(text):
    tokens = [START] * (ORDER - 1) + split(fold(text)) + [END]
    return [tuple(tokens[end - ORDER : end]) for end in range(ORDER, len(tokens) + 1)]


def count(texts):
    ngram_counts = Counter(
        ngram[-n:]
        for text in texts
        for ngram in extract_ngrams(text)
        for n in range(1, ORDER + 1)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    return ngram_counts, context_counts


NGRAMS, CONTEXTS = count(TEXTS[doc_id] for doc_id in TRAINING_IDS)
VOCAB_SIZE = sum(len(ngram) == 1 for ngram in NGRAMS)


def estimate(ngram, held_out_counts=count([])):
    bucket, estimates = 0, [1 / (VOCAB_SIZE + 1)]
    for n in range(1, ORDER + 1):
        context_count = CONTEXTS[ngram[-n:-1]] - held_out_counts[1][ngram[-n:-1]]
        estimates.append(
            (NGRAMS[ngram[-n:]] - held_out_counts[0][ngram[-n:]]) / context_count
            if context_count
            else 0
        )
        if context_count:
            bucket = (
                1
                if n == 1
                else (n - 1) * FREQUENCY_CLASSES + context_count.bit_length()
            )
    return bucket, estimates


def probability(ngram, weights):
    bucket, estimates = estimate(ngram)
    return sum(
        weight * prob for weight, prob in zip(weights[bucket], estimates, strict=True)
    )


@pytest.fixture(scope="module")
def model(spark):
    return InterpolatedModel(
        create_documents_df(spark, ROWS), col("doc_id") % 5 != 0, ORDER
    )


@pytest.fixture(scope="module")
def weights(model):
    return dict(enumerate(uniform_weights(ORDER).tolist())) | dict(
        collect_sorted_rows(model.weights, "bucket", "weights")
    )


@pytest.fixture(scope="module")
def scores(model):
    return collect_by_id(model.scores())


def test_scores_match_reference_from_training_counts(scores, weights):
    assert scores.keys() == TEXTS.keys()
    for doc_id, row in scores.items():
        doc_ngrams = extract_ngrams(TEXTS[doc_id])
        counts = [NGRAMS[ngram[-1:]] for ngram in doc_ngrams]
        assert (row.training, row.n_tokens, row.n_known) == (
            doc_id in TRAINING_IDS,
            len(doc_ngrams),
            sum(map(bool, counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (CONTEXTS[()] + VOCAB_SIZE + 1)) for n in counts)
        )
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram, weights)) for ngram in doc_ngrams)
        )


def test_weights_maximise_leave_one_out_likelihood(model, weights):
    buckets = defaultdict(list)
    for doc_id in TRAINING_IDS:
        held_out_counts = count([TEXTS[doc_id]])
        for bucket, estimates in (
            estimate(ngram, held_out_counts) for ngram in extract_ngrams(TEXTS[doc_id])
        ):
            buckets[bucket].append(estimates)
    assert dict(collect_sorted_rows(model.weights, "bucket", "events")) == {
        bucket: len(events) for bucket, events in buckets.items()
    }

    for bucket, estimates in buckets.items():
        estimates = np.array(estimates)
        em_weights = uniform_weights(ORDER)[bucket]
        for _ in range(300):
            em_weights = (
                estimates * em_weights / (estimates @ em_weights)[:, None]
            ).mean(axis=0)
        log_likelihood_gap = np.log(
            estimates @ em_weights / (estimates @ weights[bucket])
        ).sum()
        assert log_likelihood_gap < ORDER + 1 + 0.002 * len(estimates)


@pytest.mark.parametrize(
    "context",
    [(START, START), (START, "w1"), ("w1", "w4"), ("new", "w1"), ("w1", "new")],
)
def test_next_token_probabilities_sum_to_one(weights, context):
    tokens = ["unknown", *(ngram[0] for ngram in NGRAMS if len(ngram) == 1)]
    assert sum(
        probability((*context, token), weights) for token in tokens
    ) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_texts(scores):
    held_out = [scores[doc_id] for doc_id in range(10, 290, 5)]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_all_tokens_are_unknown_without_training_data(spark):
    model = InterpolatedModel(
        create_documents_df(spark, [doc(1, "a b")]), lit(None).cast("boolean"), order=2
    )
    assert collect_sorted_rows(model.scores()) == [(1, False, 3, 0, 0, 0, 1)]
