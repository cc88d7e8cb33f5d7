"""Tests for the shared utilities in ringup.llm.common."""

import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, spark_partition_id
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from ringup.llm.common.arrays import (
    unpack_binary,
    pack_by_address,
    split_words,
    iter_text_chunks,
)
from ringup.llm.common.distributed import (
    salted_lookup_join,
    bloom_semi_join,
    add_running_total,
    split_by_bloom_filter,
    bloom_anti_join,
)
from ringup.llm.common.tables import select_documents, drop_documents
from ringup.llm.common.tokenizer import load_subword_tokenizer
from ringup.schemas import SchemaError
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    fold,
    split,
    texts_by_id,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def test_select_documents_deduplicates_by_id(spark):
    texts = collect_sorted_rows(
        select_documents(create_documents_df(spark, EDGE_CASE_ROWS), "text")
    )
    assert [(doc_id, text or "") for doc_id, text in texts] == sorted(
        texts_by_id(EDGE_CASE_ROWS).items()
    )


def test_schema_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match="text"):
        select_documents(create_documents_df(spark).drop("text"), "text")


def test_drop_documents_preserves_all_columns(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    remaining = drop_documents(
        docs, spark.range(-5, -1).selectExpr("int(id) AS doc_id")
    )
    assert remaining.dtypes == docs.dtypes
    assert collect_sorted_rows(remaining, "doc_id", "row") == [
        (-7, "extra"),
        (-6, "extra"),
        (-1, "extra"),
        (2**62, "extra"),
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(300_000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 10) AS key")
    joined = salted_lookup_join(
        df, df.groupBy("key").count(), ["key"], demand="count", salt="id"
    )
    partition_counts = Counter(
        collect_sorted_rows(joined.select("count", spark_partition_id()))
    )
    assert partition_counts.total() == 300_000
    assert (
        max(
            num_rows
            for (key_count, _), num_rows in partition_counts.items()
            if key_count == 100_000
        )
        < 30_000
    )


def test_running_total_carries_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5) AS key", "id % 7 AS weight"
    )
    expected, all_rows = [], collect_sorted_rows(df)
    for key in range(-1, 5):
        group = [row for row in all_rows if row[1] == key]
        expected += [
            (*row, prefix_sum)
            for row, prefix_sum in zip(
                group, accumulate((row[2] for row in group), initial=0)
            )
        ]
    assert_rows_equal(
        add_running_total(df, ["key"], ["id"], col("weight"), into="before"), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, rejected = split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 10), "id"
    )
    assert (
        rejected.filter("id % 10 = 0").isEmpty() and 5000 <= candidates.count() < 5100
    )


def test_bloom_joins_are_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr("ringup.llm.common.distributed.FILTER_WORDS", 2)
    df = spark.range(1000)
    keys = spark.range(0, 2000, 10)
    assert_rows_equal(bloom_semi_join(df, keys, "id"), df.filter("id % 10 = 0"))
    assert_rows_equal(bloom_anti_join(df, keys, "id"), df.filter("id % 10 != 0"))


def test_bloom_anti_join_with_no_keys_is_noop(spark):
    df = spark.range(10)
    assert bloom_anti_join(df, spark.range(0), "id") is df


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aAÉé \t\n\x0b\x0c\r\x00\x1c\x85\xa0", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_words_are_split_on_ascii_whitespace_only(texts):
    codes, vocabulary, row_indices = split_words(
        pa.array(["left out", *texts], pa.string()).slice(1)
    )
    expected = [
        (row, word.encode())
        for row, text in enumerate(texts)
        for word in split(fold(text or ""))
    ]
    assert list(zip(row_indices, vocabulary[codes])) == [
        (row, xxh3_64_intdigest(word)) for row, word in expected
    ]


def test_text_chunks_preserve_rows_and_limit_size():
    texts = ["ab", None, "x" * 50, "", "cde", "f" * 9, "g"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], size=10)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 10 for chunk in chunks)


def test_pack_by_address_preserves_order_within_address():
    packed = pack_by_address(
        np.array([7, 300, 7, 0]), values=np.array([1, 2, 3, 4], np.uint32)
    )
    values, lengths = unpack_binary(packed["values"], np.uint32)
    assert (packed["address"].to_pylist(), values.tolist(), lengths.tolist()) == (
        [0, 7, 300],
        [4, 1, 3, 2],
        [1, 2, 1],
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files"
)
def test_subword_tokenizer_round_trips(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [None, "", "Grüße <|endoftext|> 🙂\n" * 900]
    encoded = (
        spark.range(1)
        .select(explode(lit(texts)).alias("text"))
        .select(load_subword_tokenizer(path)(col("text")))
    )
    assert [Tokenizer.from_file(path).decode(ids) for (ids,) in encoded.collect()] == [
        text or "" for text in texts
    ]
