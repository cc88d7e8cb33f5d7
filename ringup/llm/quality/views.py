"""Two disjoint feature views of a document: text content and page metadata.

Each feature is a value in [0, 1] quantized to one byte, so a document takes a few hundred bytes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    lower,
    substring_index,
    try_parse_url,
    xxhash64,
)

from ringup.llm.common.arrays import (
    pack_binary,
    flatten,
    unpack_binary,
    run_start_mask,
    split_words,
    to_utf8_buffer,
    iter_text_chunks,
)
from ringup.llm.common.distributed import stage_to_parquet
from ringup.llm.common.tables import DOCUMENTS_SCHEMA, deduplicate_by_id
from ringup.schemas import conform

VIEWS = ("content", "metadata")
WORD_BINS = 128
TAG_BINS = 192
# Line lengths are bucketed by bit length, capped at this many buckets.
LINE_CLASSES = 12
VIEW_DIMENSIONS = {
    "content": 256 + WORD_BINS + 2,
    "metadata": TAG_BINS + LINE_CLASSES + 3,
}


def _sqrt_bin_frequencies(
    doc_idx: np.ndarray, bins: np.ndarray, num_docs: int, num_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency per document, which upweights rare features."""
    counts = np.bincount(
        doc_idx * num_bins + bins, minlength=num_docs * num_bins
    ).reshape(num_docs, num_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _content_features(texts: pa.Array) -> np.ndarray:
    """Compute byte frequencies, hashed word frequencies, and distinct unigram and bigram ratios."""
    data, sizes = to_utf8_buffer(texts)
    word_ids, vocabulary, doc_idx = split_words(texts)
    word_counts = np.maximum(np.bincount(doc_idx, minlength=len(texts)), 1)

    def distinct_ratio(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(doc_idx << 32 | (hashes >> np.uint64(32)).astype(np.int64))
        return (
            np.bincount(keys[run_start_mask(keys)] >> 32, minlength=len(texts))
            / word_counts
        )

    hashes = vocabulary[word_ids]
    prev_hashes = np.where(run_start_mask(doc_idx), np.uint64(0), np.roll(hashes, 1))
    byte_freqs = _sqrt_bin_frequencies(
        np.repeat(np.arange(len(texts)), sizes), data, len(texts), 256
    )
    word_freqs = _sqrt_bin_frequencies(
        doc_idx, (hashes % np.uint64(WORD_BINS)).astype(np.int64), len(texts), WORD_BINS
    )
    return np.column_stack(
        [
            byte_freqs,
            word_freqs,
            distinct_ratio(hashes),
            distinct_ratio(hashes + prev_hashes * np.uint64(3)),
        ]
    )


def _metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Compute hashed tag indicators, a line length histogram, and log-scaled document sizes."""
    tags, tag_counts = flatten(batch["tags"])
    tag_features = np.zeros((len(batch), TAG_BINS))
    tag_features[np.repeat(np.arange(len(batch)), tag_counts), tags % TAG_BINS] = 1

    data, sizes = to_utf8_buffer(batch["text"])
    text_ends = np.cumsum(sizes)
    line_ends = np.union1d(
        np.flatnonzero(data == ord("\n")) + 1, text_ends[text_ends > 0]
    )
    doc_idx = np.searchsorted(text_ends, line_ends)
    length_bins = (
        np.minimum(np.frexp(np.diff(line_ends, prepend=0))[1], LINE_CLASSES) - 1
    )
    size_metrics = [
        sizes,
        np.bincount(doc_idx, minlength=len(batch)),
        batch["n_chars"].fill_null(0).to_numpy().clip(0),
    ]
    log_sizes = (np.minimum(np.log2(metric + 1.0) / 24, 1) for metric in size_metrics)
    return np.column_stack(
        [
            tag_features,
            _sqrt_bin_frequencies(doc_idx, length_bins, len(batch), LINE_CLASSES),
            *log_sizes,
        ]
    )


def _extract_view_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        views = {"doc_id": batch["doc_id"]}
        for name, values in zip(
            VIEWS,
            (_content_features(batch["text"]), _metadata_features(batch)),
            strict=True,
        ):
            views[name] = pack_binary(
                np.rint(values * 255).astype(np.uint8),
                np.full(len(batch), VIEW_DIMENSIONS[name]),
            )
        yield pa.record_batch(views)


def unpack_features(views: pa.Table | pa.RecordBatch, view_name: str) -> np.ndarray:
    """Unpack one view into a feature matrix with one row per document."""
    return (
        unpack_binary(views[view_name], np.uint8)[0].reshape(
            len(views), VIEW_DIMENSIONS[view_name]
        )
        / 255
    )


def extract_views(docs: DataFrame) -> DataFrame:
    """Compute the ``content`` and ``metadata`` views per ``doc_id`` in one pass and stage them to Parquet.

    A document's tags are its source and language, plus its host and top-level domain if there is a ``url`` column.
    """
    docs_with_url = docs if "url" in docs.columns else docs.withColumn("url", lit(None))
    schema = {**DOCUMENTS_SCHEMA, "url": "string"}
    unique_docs = deduplicate_by_id(
        conform(docs_with_url, schema, "documents"), "doc_id", list(schema)[1:]
    )
    host = lower(try_parse_url("url", lit("HOST")))
    tag_exprs = {
        "source": col("source"),
        "lang": col("lang"),
        "host": host,
        "top": substring_index(host, ".", -1),
    }
    tags = array(*(xxhash64(lit(name), expr) for name, expr in tag_exprs.items()))
    tagged_docs = unique_docs.select("doc_id", "text", "n_chars", tags.alias("tags"))
    return stage_to_parquet(
        tagged_docs.mapInArrow(
            _extract_view_batches, "doc_id bigint, content binary, metadata binary"
        )
    )
