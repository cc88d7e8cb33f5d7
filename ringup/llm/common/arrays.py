"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike

CHUNK_BYTES = 2 << 20
# The odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with ``size`` bytes of ``text``, to within one row."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        byte_offsets = np.cumsum(byte_lengths, dtype=np.int64) - byte_lengths
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(byte_offsets // size)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each text. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in order: word ``i`` has hash ``vocabulary[codes[i]]`` and text index ``owner[i]``."""

    codes: np.ndarray
    vocabulary: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Lowercase ASCII letters and tokenize on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    unique_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    return TokenizedWords(
        encoded.indices.to_numpy()[is_word],
        vocabulary,
        pc.list_parent_indices(token_lists).to_numpy()[is_word],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def positions_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return positions_from_lengths(
        np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))
    )


def flatten(lists: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive array slices into binary values, which Spark transfers without per-element processing."""
    offsets = (
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64) * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_binary(
    packed: pa.ChunkedArray | pa.Array, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack_binary`, returning the concatenated values and the element count of each row."""
    data, byte_lengths = to_utf8_buffer(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return (
        np.require(data.view(dtype), requirements="A"),
        byte_lengths // np.dtype(dtype).itemsize,
    )


def pack_by_address(address: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack elements into one row per shuffle key (``address``), preserving order, with a binary column per field.

    Shuffling one row per element would cost several times the size of the element itself.
    """
    order = np.argsort(
        address.astype(np.min_scalar_type(address.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(address[order]))
    lengths = np.diff(starts, append=len(order))
    packed_fields = {
        name: pack_binary(values[order], lengths) for name, values in fields.items()
    }
    return pa.record_batch(
        {"address": address[order[starts]].astype(np.int64), **packed_fields}
    )
