"""Executor-side functions for looking up n-gram counts across the training corpus.

Texts are tokenized and stored in chunks. Each chunk sends its distinct n-grams and their local counts to
reducers, partitioned by hash range. A reducer sums the counts and returns only the totals, in request order.
This map-side aggregation limits skew: a reducer gets at most one entry per n-gram from each chunk.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext

from ringup.llm.common.arrays import (
    GOLDEN,
    pack_binary,
    unpack_binary,
    pack_by_address,
    positions_from_lengths,
    mix_hash64,
    split_words,
    iter_text_chunks,
)

CHUNKS_SCHEMA = (
    "chunk bigint, tokens bigint, train_tokens bigint, train_docs bigint, "
    "doc_ids binary, lengths binary, training binary, codes binary, vocabulary binary"
)
COUNT_REQUESTS_SCHEMA = "address bigint, keys binary, counts binary, chunk bigint"
COUNT_RESPONSES_SCHEMA = "chunk bigint, n int, address bigint, kinds bigint, totals binary, large_totals binary"
# Totals are encoded in one byte. This sentinel means the actual value is the next entry in large_totals.
OVERFLOW_MARKER = 255
# Sentinel hashes for the end token and the start-of-text padding.
END = np.uint64(0x243F6A8885A308D3)
START = np.uint64(0x13198A2E03707345)
FIELD_TYPES = (np.int64, np.int64, np.bool_, np.int32, np.uint64)


def _compress_array(values: np.ndarray) -> bytes:
    """Split an array into byte planes and compress it. High-order bytes are mostly equal, so they compress well."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), level=1
    )


def _decompress_array(cell: bytes, kind: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return byte_planes.T.ravel().view(kind)


class Chunk(NamedTuple):
    """A batch of tokenized documents. ``vocabulary[codes]`` gives the token hashes, including end tokens."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    training: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> Self:
        """Deserialize a chunk from its stored row."""
        return cls(
            *map(
                _decompress_array,
                (row[name][0].as_py() for name in cls._fields),
                FIELD_TYPES,
            )
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram that ends at each token."""
        tokens = self.vocabulary[self.codes]
        positions = positions_from_lengths(self.lengths)
        hashes = tokens
        for lag in range(1, n):
            hashes = hashes * GOLDEN + np.where(
                positions >= lag, np.roll(tokens, lag), START
            )
        return mix_hash64(hashes)

    def ngram_ranks(self, n: int) -> np.ndarray:
        """Return the index of each token's n-gram in the chunk's distinct n-grams, sorted by hash."""
        return np.unique(self.ngrams(n), return_inverse=True)[1]


def store_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize ``text`` and serialize each chunk into one row."""
    for chunk_id, texts in enumerate(
        iter_text_chunks(batches), start=TaskContext.get().partitionId() << 32
    ):
        codes, vocabulary, doc_indices = split_words(texts["text"])
        word_counts = np.bincount(doc_indices, minlength=len(texts))
        is_training = texts["training"].to_numpy(zero_copy_only=False)
        terminated_codes = np.insert(codes, np.cumsum(word_counts), len(vocabulary))
        chunk = Chunk(
            texts["doc_id"].to_numpy(),
            word_counts + 1,
            is_training,
            terminated_codes,
            np.append(vocabulary, END),
        )
        stats = {
            "tokens": len(terminated_codes),
            "train_tokens": chunk.lengths[is_training].sum(),
            "train_docs": is_training.sum(),
        }
        compressed_fields = {
            name: _compress_array(values) for name, values in chunk._asdict().items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"chunk": chunk_id, **stats, **compressed_fields}]
        )


def ask(
    batches: Iterable[pa.RecordBatch], n: int, counters: int
) -> Iterator[pa.RecordBatch]:
    """Emit count requests with each chunk's n-grams and training counts, partitioned over ``counters`` reducers."""
    for batch in batches:
        for row_index, chunk_id in enumerate(batch["chunk"]):
            chunk = Chunk.read(batch.slice(row_index, 1))
            ngrams = chunk.ngrams(n)
            keys, counts = np.unique(ngrams, return_counts=True)
            held_out_keys, held_out_counts = np.unique(
                ngrams[np.repeat(~chunk.training, chunk.lengths)], return_counts=True
            )
            counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
            reducer_ids = (keys >> np.uint64(32)) * np.uint64(counters) >> np.uint64(32)
            requests = pack_by_address(
                reducer_ids, keys=keys, counts=counts.astype(np.uint32)
            )
            yield requests.append_column("chunk", pa.repeat(chunk_id, len(requests)))


def aggregate_counts(requests: pa.Table, n: int) -> pa.Table:
    """Sum one reducer's counts. ``kinds`` in the first row is its number of distinct training n-grams."""
    keys, lengths = unpack_binary(requests["keys"], np.uint64)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, unpack_binary(requests["counts"], np.uint32)[0])
    distinct_counts = np.zeros(len(lengths), dtype=np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    requested_totals = totals[key_indices].astype(np.int64)
    is_overflow = requested_totals >= OVERFLOW_MARKER
    return pa.table(
        {
            "chunk": requests["chunk"],
            "n": np.full(len(lengths), n, np.int32),
            "address": requests["address"],
            "kinds": distinct_counts,
            "totals": pack_binary(
                np.minimum(requested_totals, OVERFLOW_MARKER).astype(np.uint8), lengths
            ),
            "large_totals": pack_binary(
                requested_totals[is_overflow],
                np.add.reduceat(is_overflow, np.cumsum(lengths) - lengths),
            ),
        }
    )


def decode_totals(responses: pa.Table, n: int) -> np.ndarray:
    """Decode one chunk's count responses into the totals of its distinct n-grams, sorted by hash."""
    responses = responses.filter(responses["n"].to_numpy() == n).sort_by("address")
    totals = unpack_binary(responses["totals"], np.uint8)[0].astype(float)
    totals[totals == OVERFLOW_MARKER] = unpack_binary(
        responses["large_totals"], np.int64
    )[0]
    return totals
