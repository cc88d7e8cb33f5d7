"""Executor-side probability estimation, mixture weight fitting and scoring (Jelinek and Mercer, 1980).

Each token has a uniform estimate followed by one estimate per order, ``count(context, token) / count(context)``.
Its bucket encodes the length of its longest context seen in training and that context's count on a log2 scale.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ringup.llm.language_model.counts import Chunk, decode_totals

EVENTS_SCHEMA = "bucket bigint, pattern bigint, tally bigint"
WEIGHTS_SCHEMA = "bucket bigint, events bigint, weights array<double>"
SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"

MAX_ORDER = 5
FREQUENCY_CLASSES = 48
# Estimates are quantized to 255 log-scale levels so that identical events can be aggregated before EM.
STEPS_PER_OCTAVE = 3
ZERO_PROBABILITY_CODE = 255
EM_ITERATIONS, EM_TOLERANCE = 500, 1e-6


class CorpusStats(NamedTuple):
    """The model order and the training set's document count, token count and vocabulary size (``kinds``)."""

    order: int
    docs: int
    tokens: int
    kinds: int

    @property
    def uniform(self) -> float:
        """The uniform token probability, with one extra vocabulary entry for all out-of-vocabulary tokens."""
        return 1 / (self.kinds + 1)


def uniform_weights(order: int) -> np.ndarray:
    """Return uniform weights over the estimates available in each bucket."""
    highest_order = -(-np.arange(order * FREQUENCY_CLASSES + 1) // FREQUENCY_CLASSES)
    is_available = np.arange(order + 1) <= highest_order[:, None]
    return is_available / is_available.sum(axis=1, keepdims=True)


def _compute_estimates(
    counts: list[np.ndarray],
    lengths: np.ndarray,
    num_docs: int,
    num_tokens: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's bucket and probability estimates from the counts of the n-grams ending at it."""
    buckets = np.zeros(lengths.sum(), dtype=np.int64)
    estimates = np.zeros((len(counts), lengths.sum()))
    context_counts = np.broadcast_to(np.asarray(num_tokens, dtype=float), buckets.shape)
    for context_length, ngram_counts in enumerate(counts):
        np.divide(
            ngram_counts,
            context_counts,
            out=estimates[context_length],
            where=context_counts > 0,
        )
        frequency_class = (
            np.minimum(np.frexp(context_counts)[1], FREQUENCY_CLASSES)
            if context_length
            else 1
        )
        np.copyto(
            buckets,
            context_length * FREQUENCY_CLASSES + frequency_class,
            where=context_counts > 0,
        )
        # Every token except the end token has a successor, so a context's count equals its count as an n-gram.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[np.cumsum(lengths) - lengths] = num_docs
    return buckets, estimates


def count_held_out_events(
    chunk_row: pa.Table, responses: pa.Table, corpus: CorpusStats
) -> pa.Table:
    """Compute leave-one-document-out estimates for the training tokens and count the resulting events.

    Each event is encoded as an eight-byte ``pattern``: the quantized estimates, with the bucket in the last byte.
    """
    chunk = Chunk.read(chunk_row)
    lengths = chunk.lengths[chunk.training]
    is_training = np.repeat(chunk.training, chunk.lengths)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    counts = []
    for n in range(1, corpus.order + 1):
        ranks = chunk.ngram_ranks(n)[is_training]
        _, inverse, in_doc_counts = np.unique(
            doc_indices * len(chunk.codes) + ranks,
            return_inverse=True,
            return_counts=True,
        )
        counts.append(decode_totals(responses, n)[ranks] - in_doc_counts[inverse])
    token_buckets, estimates = _compute_estimates(
        counts, lengths, corpus.docs - 1, corpus.tokens - lengths[doc_indices]
    )

    pattern_bytes = np.zeros((len(token_buckets), 8), dtype=np.uint8)
    pattern_bytes[:, -1] = token_buckets
    with np.errstate(divide="ignore"):
        pattern_bytes[:, : corpus.order] = np.minimum(
            np.rint(-STEPS_PER_OCTAVE * np.log2(estimates)), ZERO_PROBABILITY_CODE
        ).T
    patterns, event_counts = np.unique(pattern_bytes.view(np.int64), return_counts=True)
    buckets = patterns.view(np.uint8)[7::8].astype(np.int64)
    return pa.table({"bucket": buckets, "pattern": patterns, "tally": event_counts})


def fit_interpolation_weights(events: pa.Table, corpus: CorpusStats) -> pa.Table:
    """Fit one bucket's weights with EM. A pseudocount of one keeps each available estimate's weight above zero."""
    events = events.sort_by("pattern")
    bucket = events["bucket"][0].as_py()
    event_counts = events["tally"].to_numpy()
    quantized = (
        events["pattern"].to_numpy().view(np.uint8).reshape(-1, 8)[:, : corpus.order]
    )
    estimates = np.where(
        quantized == ZERO_PROBABILITY_CODE, 0, 0.5 ** (quantized / STEPS_PER_OCTAVE)
    )
    estimates = np.insert(estimates, 0, corpus.uniform, axis=1)

    weights = uniform_weights(corpus.order)[bucket]
    for _ in range(EM_ITERATIONS):
        expected_counts = weights * (
            (event_counts / (estimates @ weights)) @ estimates
        ) + (weights > 0)
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            break
    return pa.table(
        {"bucket": [bucket], "events": [event_counts.sum()], "weights": [weights]}
    )


def score_chunk(
    chunk_row: pa.Table, responses: pa.Table, corpus: CorpusStats, weights: np.ndarray
) -> pa.Table:
    """Score a chunk's documents using n-gram counts from the full training set."""
    chunk = Chunk.read(chunk_row)
    counts = [
        decode_totals(responses, n)[chunk.ngram_ranks(n)]
        for n in range(1, corpus.order + 1)
    ]
    buckets, estimates = _compute_estimates(
        counts, chunk.lengths, corpus.docs, corpus.tokens
    )
    interpolated = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(
            weights.T, [corpus.uniform, *estimates], strict=True
        )
    )

    per_token = {
        "n_known": (counts[0] > 0).astype(np.int64),
        "base_score": np.log10((counts[0] + 1) / (corpus.tokens + corpus.kinds + 1)),
        "score": np.log10(interpolated),
    }
    starts = np.cumsum(chunk.lengths) - chunk.lengths
    per_doc = {
        name: np.add.reduceat(values, starts) for name, values in per_token.items()
    }
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "training": chunk.training,
            "n_tokens": chunk.lengths,
            **per_doc,
        }
    )
