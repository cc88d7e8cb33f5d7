"""Build training batches from length buckets whose boundaries minimise padding."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ringup.llm.common.distributed import add_running_total, stage_to_parquet
from ringup.llm.common.tables import select_documents
from ringup.llm.common.text import words
from ringup.schemas import create_local_df

Tokenizer = Callable[[Column], Column]
LENGTH_BUCKETS_SCHEMA = {
    "n_tokens": "int",
    "bucket": "int",
    "padded_length": "int",
    "batch_rows": "int",
    "first_batch": "bigint",
}


@dataclass(frozen=True)
class BatchShape:
    """Batching limits: ``max_length`` tokens per sequence and ``batch_tokens`` per batch, including padding."""

    max_length: int = 4096
    buckets: int = 16
    batch_tokens: int = 65536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.batch_tokens:
            raise ValueError(
                "there must be a bucket, and a batch must have room for a sequence of max_length"
            )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> np.ndarray:
    """Return the bucket upper bounds that minimise padding for a histogram. ``lengths`` must be ascending.

    ``cost[k, j]`` is the minimum padded size of the ``j`` shortest lengths in at most ``k`` buckets. Ties are
    broken by starting the last bucket as early as possible.
    """
    cumulative_counts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    cost = np.full(
        (max_buckets + 1, len(cumulative_counts)), np.iinfo(np.int64).max // 2
    )
    cost[:, 0] = 0
    best_start = np.zeros(cost.shape, dtype=np.int64)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = best_start[max_buckets + 1 - len(boundaries), end]
    return np.array(boundaries[::-1], dtype=np.int64)


def _build_bucket_table(sequences: DataFrame, shape: BatchShape) -> DataFrame:
    """Build the length-to-bucket lookup table. Like the collected histogram, it has at most ``max_length`` rows."""
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    boundaries = find_optimal_boundaries(lengths, counts, shape.buckets)

    bucket = np.searchsorted(boundaries, lengths)
    bucket_sizes = np.zeros(len(boundaries), dtype=np.int64)
    np.add.at(bucket_sizes, bucket, counts)
    batch_rows = shape.batch_tokens // boundaries
    batch_counts = -(-bucket_sizes // batch_rows)
    first_batch = np.cumsum(batch_counts) - batch_counts
    rows = np.stack(
        [lengths, bucket, boundaries[bucket], batch_rows[bucket], first_batch[bucket]],
        axis=1,
    )
    return create_local_df(sequences.sparkSession, LENGTH_BUCKETS_SCHEMA, rows.tolist())


def plan_batches(
    docs: DataFrame, shape: BatchShape = BatchShape(), tokenize: Tokenizer = words
) -> DataFrame:
    """Split a corpus into token sequences and assign each to a row of a padded batch.

    Bucket boundaries are chosen by dynamic programming over the sequence length histogram. Each bucket's
    sequences are then ordered by a seeded hash, with ties broken by the smaller id, and split into batches that
    fill the token budget. Only the last batch of a bucket can be partial. The text itself is never shuffled.

    A text longer than ``max_length`` is split into several sequences rather than truncated. Null and empty
    texts have no tokens and produce no rows. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``. Other columns are ignored, and empty input returns an empty result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        tokenize: Maps a text column to a token array; see :func:`ringup.llm.common.tokenizer.load_subword_tokenizer`.

    Returns:
        One row per sequence: ``doc_id``, ``token_start`` (0-based), ``n_tokens``, ``bucket``,
        ``padded_length``, ``batch_id`` (consecutive from 0) and ``slot`` (its row index in the batch).
    """
    token_counts = stage_to_parquet(
        select_documents(docs, "text").select(
            "doc_id", size(tokenize(col("text"))).alias("size")
        )
    )
    start_offsets = explode(sequence(lit(0), col("size") - 1, lit(shape.max_length)))
    sequences = (
        token_counts.filter("size > 0")
        .withColumn("token_start", start_offsets)
        .withColumn(
            "n_tokens", least(col("size") - col("token_start"), lit(shape.max_length))
        )
        .withColumn(
            "draw", xxhash64(lit(shape.seed).cast("bigint"), "doc_id", "token_start")
        )
    )
    bucketed = sequences.drop("size").join(
        broadcast(_build_bucket_table(sequences, shape)), "n_tokens"
    )
    return add_running_total(
        bucketed, ["bucket"], ["draw", "doc_id", "token_start"], lit(1), into="place"
    ).selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + place DIV batch_rows AS batch_id",
        "CAST(place % batch_rows AS int) AS slot",
    )


def fill_batches(
    docs: DataFrame, plan: DataFrame, pad_token: Column, tokenize: Tokenizer = words
) -> DataFrame:
    """Build the planned batches: one row per ``batch_id`` with ``doc_ids``, ``lengths`` and padded ``tokens``.

    ``docs`` and ``tokenize`` must match those passed to :func:`plan_batches`.
    """
    span_struct = struct("batch_id", "slot", "token_start", "n_tokens", "padded_length")
    doc_spans = plan.groupBy("doc_id").agg(collect_list(span_struct).alias("places"))

    def slice_and_pad(tokens: Column, span: Column) -> Column:
        span_tokens = F.slice(tokens, span["token_start"] + 1, span["n_tokens"])
        return span.withField(
            "tokens",
            concat(
                span_tokens,
                array_repeat(pad_token, span["padded_length"] - span["n_tokens"]),
            ),
        )

    # Bind the tokens to a lambda argument so that each text is tokenized once rather than once per sequence.
    wrapped_tokens = array(tokenize(col("text")))
    padded_spans = flatten(
        transform(
            wrapped_tokens,
            lambda tokens: transform(
                "places", lambda span: slice_and_pad(tokens, span)
            ),
        )
    )
    sequences = (
        select_documents(docs, "text")
        .join(doc_spans, "doc_id")
        .select("doc_id", inline(padded_spans))
    )
    rows = sort_array(collect_list(struct("slot", "doc_id", "n_tokens", "tokens")))
    batches = sequences.groupBy("batch_id").agg(rows.alias("rows"))
    return batches.selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.tokens AS tokens",
    )
