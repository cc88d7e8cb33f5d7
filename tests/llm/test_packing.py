"""Tests for length bucketing against a brute-force boundary search, and round-trip tests for batching."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ringup.llm.common.tokenizer import load_subword_tokenizer
from ringup.llm.packing import (
    BatchShape,
    fill_batches,
    find_optimal_boundaries,
    plan_batches,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    create_documents_df,
    generate_text,
    split,
    texts_by_id,
)
from tests.support.compare import assert_rows_equal

SHAPE = BatchShape(max_length=32, buckets=3, batch_tokens=500)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        doc(n, generate_text(n, random.Random(n).choice([32, 33, 64, n % 50])))
        for n in range(400)
    ),
]


def min_padded_size(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        splits + (max_length,)
        for splits in combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
    )
    return min(
        sum(
            n * min(bound for bound in boundaries if bound >= size)
            for size, n in histogram.items()
        )
        for boundaries in candidates
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimise_padding(histogram, num_buckets):
    lengths, counts = np.array(sorted(histogram.items())).T
    boundaries = find_optimal_boundaries(lengths, counts, num_buckets)
    assert len(boundaries) <= num_buckets
    assert counts @ boundaries[np.searchsorted(boundaries, lengths)] == min_padded_size(
        histogram, num_buckets
    )


@pytest.fixture(scope="module")
def plan(spark):
    return plan_batches(create_documents_df(spark, ROWS), SHAPE)


def test_batches_fill_token_budget_with_minimal_padding(plan):
    rows, batches = plan.collect(), defaultdict(list)
    assert sum(row.padded_length for row in rows) == min_padded_size(
        Counter(row.n_tokens for row in rows), 3
    )
    for row in rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    last_batch_by_bucket = {
        padded_length: batch_id for batch_id, padded_length in sorted(batches)
    }
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= SHAPE.batch_tokens
        )
        assert (
            len(slots) == SHAPE.batch_tokens // padded_length
            or batch_id == last_batch_by_bucket[padded_length]
        )


def test_batches_round_trip_all_documents(spark, plan):
    batches = {
        row.batch_id: row
        for row in fill_batches(
            create_documents_df(spark, ROWS), plan, lit("")
        ).collect()
    }
    restored_tokens = defaultdict(list)
    for row in plan.orderBy("token_start").collect():
        batch = batches[row.batch_id]
        assert (batch.doc_ids[row.slot], batch.lengths[row.slot]) == (
            row.doc_id,
            row.n_tokens,
        )
        assert batch.tokens[row.slot][row.n_tokens :] == [""] * (
            row.padded_length - row.n_tokens
        )
        restored_tokens[row.doc_id] += batch.tokens[row.slot][: row.n_tokens]
    assert restored_tokens == {
        doc_id: split(text) for doc_id, text in texts_by_id(ROWS).items() if split(text)
    }


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files"
)
def test_subword_batches_decode_to_original_texts(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = {n: generate_text(n, n, "de") for n in range(1, 40)}
    docs = create_documents_df(spark, map(doc, texts, texts.values()))
    tokenize = load_subword_tokenizer(path)
    batches = fill_batches(
        docs, plan_batches(docs, tokenize=tokenize), lit(-1), tokenize
    ).collect()
    rows = (
        row
        for batch in batches
        for row in zip(batch.doc_ids, batch.tokens, batch.lengths, strict=True)
    )
    tokenizer = Tokenizer.from_file(path)
    assert {
        doc_id: tokenizer.decode(token_ids[:length])
        for doc_id, token_ids, length in rows
    } == texts


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows_equal(
        plan_batches(create_documents_df(spark, ROWS[::-1]).repartition(5), SHAPE), plan
    )


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="room"):
        BatchShape(max_length=100, batch_tokens=99)
