"""Train a language identifier on a bounded sample and run inference over every byte of a corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from ringup.llm.common.arrays import (
    positions_from_lengths,
    to_utf8_buffer,
    iter_text_chunks,
)
from ringup.llm.common.tables import select_documents, drop_documents
from ringup.llm.language_id.network import (
    PADDING,
    Network,
    predict_positions,
    init_network,
    train,
)

UNDETERMINED = "und"
# Lowercase ASCII letters so that uppercase text is recognised without separate training samples.
BYTE_TO_SYMBOL = np.array(list(bytes(range(256)).lower()), dtype=np.int16)
WINDOW_BATCH_SIZE = 512
# Spark pushes rank limits of up to 1,000 below the shuffle, so each language is sampled in smaller salted groups.
SAMPLES_PER_GROUP = 500


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Attributes:
        units: Hidden state size per direction. More languages need more units, which increases run time.
        window: Sequence length in bytes, for both training and inference.
        samples_per_language: Maximum number of training documents per language. Each contributes one
            window at a random offset.
        max_samples: Maximum total number of documents, sampled round-robin across languages.
    """

    units: int = 8
    window: int = 96
    samples_per_language: int = 4000
    max_samples: int = 200_000
    steps: int = 200
    batch: int = 64
    rate: float = 0.05
    seed: int = 0


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> np.ndarray:
    offsets = starts + np.arange(width)[:, None]
    return np.where(
        offsets < stops, BYTE_TO_SYMBOL.take(data.take(offsets, mode="clip")), PADDING
    )


def predict_pooled_probabilities(
    texts: pa.Array, network: Network, window: int
) -> np.ndarray:
    """Classify every byte, window by window, and return the mean-pooled language probabilities of each text."""
    data, sizes = to_utf8_buffer(texts)
    window_counts = -(-sizes // window)
    stops = np.cumsum(sizes)
    doc_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (stops - sizes)[doc_indices] + positions_from_lengths(
        window_counts
    ) * window

    pooled = np.zeros((len(texts), len(network.bias)))
    for batch_start in range(0, len(doc_indices), WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + WINDOW_BATCH_SIZE)
        windows = _extract_windows(
            data, starts[batch], stops[doc_indices[batch]], window
        )
        np.add.at(
            pooled,
            doc_indices[batch],
            predict_positions(network, windows).sum(axis=0).T,
        )
    return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def _predict_batches(
    batches: Iterable[pa.RecordBatch], network: Network, window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        pooled = predict_pooled_probabilities(chunk["text"], network, window)
        pooled_column = pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * pooled.shape[1], pooled.ravel()
        )
        yield chunk.drop_columns("text").append_column("pooled", pooled_column)


def _sample_training_data(labelled_docs: DataFrame, config: Training) -> pa.Table:
    sample_hash = xxhash64(lit(config.seed), "doc_id")
    start = pmod(
        xxhash64(sample_hash),
        greatest(octet_length("text") - config.window + 1, lit(1)),
    ).cast("int")
    snippet = substring(col("text").cast("binary"), start + 1, config.window)
    num_groups = -(-config.samples_per_language // SAMPLES_PER_GROUP)
    rank = row_number().over(
        Window.partitionBy("lang", pmod("draw", lit(num_groups))).orderBy(
            "draw", "doc_id"
        )
    )
    return (
        select_documents(labelled_docs, "text", "lang")
        .filter(col("lang").isNotNull() & _has_letter(col("text")))
        .select("doc_id", "lang", sample_hash.alias("draw"), snippet.alias("snippet"))
        .withColumn("rank", rank)
        .filter(col("rank") <= config.samples_per_language // num_groups)
        .orderBy("rank", "draw", "doc_id")
        .limit(config.max_samples)
        .select("lang", "snippet")
        .toArrow()
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels. Picklable, and a few tens of kilobytes in size."""

    languages: tuple[str, ...]
    network: Network
    window: int

    @classmethod
    def fit(cls, labelled_docs: DataFrame, config: Training = Training()) -> Self:
        """Train on ``doc_id``, ``text`` and ``lang``. Rows with no id, no language or no letters are skipped.

        If there is no training data, the identifier has no languages and predicts ``und`` for every text.
        """
        sample = _sample_training_data(labelled_docs, config)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        data, sizes = to_utf8_buffer(sample["snippet"].combine_chunks())
        stops = np.cumsum(sizes)
        rng = np.random.default_rng(config.seed)

        def iter_minibatches() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
            # Balance the classes: every language is equally likely, regardless of its sample count.
            sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
            for step, indices in enumerate(
                rng.choice(len(labels), (config.steps, config.batch), p=sampling_probs)
            ):
                windows = _extract_windows(
                    data, stops[indices] - sizes[indices], stops[indices], config.window
                )
                yield windows, labels[indices], config.rate * (1 - step / config.steps)

        network = init_network(config.units, len(languages), rng)
        train(network, iter_minibatches() if len(labels) else ())
        return cls(tuple(languages), network, config.window)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language using only its full text, without shuffling the texts.

        Texts that are null or have no letters get ``und``, score 0 and null probabilities. Ties go to the
        language that sorts first. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id``
        are treated as one document. Other columns are ignored, and empty input gives an empty result.

        Returns:
            ``doc_id``, ``lang_pred``, its probability as ``score``, and the ``probabilities`` of all languages.
        """
        is_classifiable = _has_letter(col("text")) & lit(bool(self.languages))
        text = when(is_classifiable, col("text")).alias("text")
        texts = select_documents(docs, "text").select(
            "doc_id", is_classifiable.alias("readable"), text
        )
        languages = lit(list(self.languages)).cast("array<string>")
        max_probability = array_max("pooled")
        predicted_language = element_at(
            languages, array_position("pooled", max_probability).cast("int")
        )
        predict = partial(_predict_batches, network=self.network, window=self.window)
        return texts.mapInArrow(
            predict, "doc_id bigint, readable boolean, pooled array<double>"
        ).select(
            "doc_id",
            when(col("readable"), predicted_language)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(col("readable"), max_probability).otherwise(0.0).alias("score"),
            when(col("readable"), map_from_arrays(languages, "pooled")).alias(
                "probabilities"
            ),
        )


def keep_identified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep documents identified as a known language with a score of at least ``min_score``, preserving all columns."""
    is_rejected = (col("score") < min_score) | col("probabilities").isNull()
    return drop_documents(docs, identifier.identify(docs).filter(is_rejected))
