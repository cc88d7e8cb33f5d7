"""Per-task kernels that build shingle sets and find shingles that occur in only one document."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ringup.llm.common.arrays import (
    GOLDEN,
    unpack_binary,
    pack_by_address,
    positions_from_lengths,
    run_start_mask,
    mix_hash64,
    split_words,
    iter_text_chunks,
)

Batches = Iterable[pa.RecordBatch]
# The prefilter samples this multiple of the maximum number of unshared shingles a linked document can have.
PREFILTER_MARGIN = 1.6


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking two texts: a Jaccard similarity of at least ``percent`` over ``words``-word shingles."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the size of each set."""
    codes, vocabulary, text_idx = split_words(texts)
    word_hashes = vocabulary[codes]
    lengths = np.bincount(text_idx, minlength=len(texts))
    positions = positions_from_lengths(lengths)
    remaining = lengths[text_idx] - positions

    hashes = word_hashes.copy()
    for offset in range(1, width):
        np.copyto(
            hashes[:-offset],
            hashes[:-offset] * GOLDEN + word_hashes[offset:],
            where=remaining[:-offset] > offset,
        )
    starts_shingle = (remaining >= width) | (positions == 0)
    hashes = mix_hash64(hashes[starts_shingle])
    text_idx = text_idx[starts_shingle]

    starts_text = run_start_mask(text_idx)
    for start, stop in pairwise([*np.flatnonzero(starts_text), len(text_idx)]):
        hashes[start:stop].sort()
    is_distinct = starts_text | run_start_mask(hashes)
    return hashes[is_distinct], np.bincount(text_idx[is_distinct], minlength=len(texts))


def describe_sets(batches: Batches, similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Compute the ``size`` and 128-bit ``digest`` of each document's shingle set."""
    for chunk in iter_text_chunks(batches):
        hashes, sizes = compute_shingle_sets(chunk["text"], similarity.words)
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "size": sizes, "digest": digests}
        )


def list_entries(batches: Batches, similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Yield the incidence matrix entries: one row per (``doc_id``, ``shingle``) pair."""
    for chunk in iter_text_chunks(batches):
        hashes, sizes = compute_shingle_sets(chunk["text"], similarity.words)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
        yield pa.record_batch({"doc_id": doc_ids, "shingle": hashes.view(np.int64)})


def send_probes(
    batches: Batches, similarity: Similarity, counters: int
) -> Iterator[pa.RecordBatch]:
    """Sample shingles from a fixed hash range, truncate them to 32 bits and partition them over ``counters`` reducers.

    Two documents prove that a shingle is shared, so a chunk emits it at most twice, and consecutive later chunks
    that also contain it skip it. A very common shingle therefore reaches its reducer about twice per task.
    Truncation can only make an unshared shingle look shared, so the prefilter remains conservative.
    """
    sample_fraction = min(1.0, PREFILTER_MARGIN * (1 - similarity.percent / 100))
    known_shared = np.empty(0, dtype=np.uint64)
    for chunk in iter_text_chunks(batches):
        hashes, sizes = compute_shingle_sets(chunk["text"], similarity.words)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
        sample_idx = np.flatnonzero(hashes >> np.uint64(32) < sample_fraction * 2**32)
        sample_idx = sample_idx[np.argsort(hashes[sample_idx])]
        sorted_hashes = hashes[sample_idx]
        is_first = run_start_mask(sorted_hashes)
        is_known_shared = known_shared.searchsorted(
            sorted_hashes
        ) < known_shared.searchsorted(sorted_hashes, "right")
        is_second = ~is_first & np.roll(is_first, 1)
        known_shared = sorted_hashes[np.where(is_known_shared, is_first, is_second)]
        sample_idx = np.sort(sample_idx[(is_first | is_second) & ~is_known_shared])
        reducer_ids = (hashes[sample_idx] >> np.uint64(32)) % np.uint64(counters)
        yield pack_by_address(
            reducer_ids,
            keys=hashes[sample_idx].astype(np.uint32),
            owners=doc_ids[sample_idx],
        )


def count_unshared_shingles(probes: pa.Table, counters: int) -> pa.Table:
    """Count, per document, the shingles that occur exactly once in this reducer's input."""
    (keys, _), (doc_ids, _) = unpack_binary(probes["keys"], np.uint32), unpack_binary(
        probes["owners"], np.int64
    )
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    doc_ids, counts = np.unique(
        doc_ids[order[is_first & np.roll(is_first, -1)]], return_counts=True
    )
    reducer_ids = mix_hash64(doc_ids.view(np.uint64)) % np.uint64(counters)
    return pa.Table.from_batches(
        [pack_by_address(reducer_ids, owners=doc_ids, counts=counts.astype(np.uint32))]
    )


def add_private(partial_counts: pa.Table) -> pa.Table:
    """Sum the reducers' partial counts of unshared shingles per document."""
    doc_ids, inverse_idx = np.unique(
        unpack_binary(partial_counts["owners"], np.int64)[0], return_inverse=True
    )
    unshared_counts = np.bincount(
        inverse_idx, unpack_binary(partial_counts["counts"], np.uint32)[0]
    )
    return pa.table({"doc_id": doc_ids, "private": unshared_counts.astype(np.int64)})
