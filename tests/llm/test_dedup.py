"""Tests for exact deduplication, checked against a reference that groups by the full text."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from ringup.llm.common.text import fold_case
from ringup.llm.dedup import drop_exact_duplicates, find_exact_duplicates, md5_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    create_documents_df,
    fold,
    generate_text,
    texts_by_id,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *(doc(i, generate_text(i % 7, 5)) for i in range(30)),
    *(doc(i, "one very common text") for i in range(1000, 3500)),
    *(
        doc(100 + i, text)
        for i, text in enumerate(["Tea", "tEA", "tea ", "Été", "ÉTé", "été", "İ", "i̇"])
    ),
    doc(200, generate_text("long", 400_000)),
    doc(201, generate_text("long", 400_000)[:-1] + "#"),
]


def expected_rows(normalize, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(ROWS).items():
        groups[normalize(text)].append(doc_id)
    resolved_groups = [(select_keep_id(ids), ids) for ids in groups.values()]
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for keep_id, ids in resolved_groups
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, length], ids=["sound", "colliding"]
)
def test_keeps_smallest_id_per_text_regardless_of_hash_collisions(spark, content_hash):
    assert_rows_equal(
        find_exact_duplicates(
            create_documents_df(spark, ROWS), content_hash=content_hash
        ),
        expected_rows(str, min),
    )


def test_ascii_only_case_folding_with_keep_largest(spark):
    actual = find_exact_duplicates(
        create_documents_df(spark, ROWS),
        fold_case,
        keep="largest",
        describe={"hash": length},
    )
    texts = texts_by_id(ROWS)
    assert_rows_equal(
        actual, [(*row, len(texts[row[0]])) for row in expected_rows(fold, max)]
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    deduplicated = collect_sorted_rows(
        drop_exact_duplicates(create_documents_df(spark, ROWS)), "doc_id", "kept"
    )
    assert deduplicated == sorted(
        (doc_id, "extra") for doc_id, *_, is_kept in expected_rows(str, min) if is_kept
    )


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="keep must be"):
        find_exact_duplicates(create_documents_df(spark), keep="first")
