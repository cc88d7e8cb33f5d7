"""Spark orchestration of the model. Only the mixture weights are collected or broadcast, never n-gram tables."""

from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ringup.llm.common.distributed import choose_group_count, stage_to_parquet
from ringup.llm.common.tables import select_documents
from ringup.llm.language_model.counts import (
    COUNT_RESPONSES_SCHEMA,
    CHUNKS_SCHEMA,
    COUNT_REQUESTS_SCHEMA,
    aggregate_counts,
    ask,
    store_chunks,
)
from ringup.llm.language_model.interpolation import (
    EVENTS_SCHEMA,
    MAX_ORDER,
    SCORES_SCHEMA,
    WEIGHTS_SCHEMA,
    CorpusStats,
    count_held_out_events,
    uniform_weights,
    fit_interpolation_weights,
    score_chunk,
)

NGRAMS_PER_REDUCER = 1_000_000


class InterpolatedModel:
    """An n-gram model that trains on a subset of a corpus and scores all of it. N-grams are counted on construction.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Every n-gram
    in the training texts is counted, keyed by a 64-bit hash. The maximum-likelihood estimates are
    interpolated with weights that depend on context frequency. The weights are fitted by holding each
    training document out of the counts in turn and predicting it from the rest.

    A null text is treated as empty and has only the end token; long texts are not truncated. Identical
    texts are not deduplicated. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id``
    are treated as one document. Other columns are ignored. With no training data, every token is out of
    vocabulary and every score is 0. Empty input gives no scores.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        training: Predicate on those two columns that selects the training set (default: all). Null means false.
        order: Maximum n-gram length.
    """

    def __init__(
        self, docs: DataFrame, training: Column | None = None, order: int = 3
    ) -> None:
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
        is_training = lit(True) if training is None else coalesce(training, lit(False))
        chunks = stage_to_parquet(
            select_documents(docs, "text")
            .withColumn("training", is_training)
            .mapInArrow(store_chunks, CHUNKS_SCHEMA)
        )
        totals = chunks.groupBy().sum("tokens", "train_docs", "train_tokens").first()
        num_tokens, num_train_docs, num_train_tokens = (total or 0 for total in totals)
        num_reducers = choose_group_count(
            docs.sparkSession, num_tokens, NGRAMS_PER_REDUCER
        )

        def count_ngrams(n: int) -> DataFrame:
            requests = chunks.mapInArrow(
                partial(ask, n=n, counters=num_reducers), COUNT_REQUESTS_SCHEMA
            )
            return stage_to_parquet(
                requests.groupBy("address").applyInArrow(
                    lambda group: aggregate_counts(group, n), COUNT_RESPONSES_SCHEMA
                )
            )

        # Count one order at a time so that only one order's shuffled requests are on disk at once.
        responses = [count_ngrams(n) for n in range(1, order + 1)]
        self.corpus = CorpusStats(
            order,
            num_train_docs,
            num_train_tokens,
            responses[0].agg(F.sum("kinds")).first()[0] or 0,
        )
        self._counted = chunks.groupBy("chunk").cogroup(
            reduce(DataFrame.union, responses).groupBy("chunk")
        )

    @cached_property
    def weights(self) -> DataFrame:
        """One row per ``bucket`` with its held-out ``events`` count and ``weights`` (uniform first, then by order)."""
        corpus = self.corpus
        events = self._counted.applyInArrow(
            lambda chunk, responses: count_held_out_events(chunk, responses, corpus),
            EVENTS_SCHEMA,
        )
        event_counts = events.groupBy("bucket", "pattern").agg(
            F.sum("tally").alias("tally")
        )
        return stage_to_parquet(
            event_counts.groupBy("bucket").applyInArrow(
                lambda group: fit_interpolation_weights(group, corpus), WEIGHTS_SCHEMA
            )
        )

    def scores(self) -> DataFrame:
        """Score every document. Training documents are scored in-sample, so compare them only with each other.

        Returns:
            ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score``
            (log10 probability under add-one unigrams), ``score`` (under the model) and ``perplexity``.
        """
        corpus = self.corpus
        weights = uniform_weights(self.corpus.order)
        for row in self.weights.collect():
            weights[row.bucket] = row.weights
        scored = self._counted.applyInArrow(
            lambda chunk, responses: score_chunk(chunk, responses, corpus, weights),
            SCORES_SCHEMA,
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )
