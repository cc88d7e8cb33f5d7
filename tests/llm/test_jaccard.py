"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringup.llm.common.arrays import unpack_binary
from ringup.llm.jaccard import (
    Similarity,
    jaccard_join,
    near_copy_groups,
    product,
    tiles,
)
from ringup.llm.jaccard.shingles import (
    count_unshared_shingles,
    send_probes,
    compute_shingle_sets,
)
from ringup.schemas import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    create_documents_df,
    fold,
    generate_text,
    split,
    texts_by_id,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def get_shingles(text, width):
    words = split(fold(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(sets, threshold_pct):
    """Return each set's neighbors in the similarity graph, and the minimum id of its connected component."""
    neighbors = {key: [] for key in sets}
    components = {key: {key} for key in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return neighbors, {key: min(members) for key, members in components.items()}


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_edge_case_docs():
    rng, texts = random.Random(1), []
    for cluster, size in enumerate([2, 3, 5, 8, 120]):
        for _ in range(size):
            words = generate_text(cluster, rng.choice([70, 80, 80, 90])).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y"])
            texts.append(" ".join(words))
    texts += [
        f"{generate_text('passage', 40)} {generate_text(('own', i), i // 2)}"
        for i in range(60)
    ]
    texts += [
        make_numbered_words("chain", start, start + 60) for start in range(0, 200, 7)
    ]
    at_threshold = [
        make_numbered_words("a", 0, 104),
        make_numbered_words("a", 0, 79),
        make_numbered_words("b", 0, 74),
        make_numbered_words("b", 10, 84),
    ]
    below_threshold = [
        make_numbered_words("c", 0, 104),
        make_numbered_words("c", 0, 78),
    ]
    texts += [
        *at_threshold,
        *below_threshold,
        "One two",
        "one\tTWO",
        "two one",
        "É",
        "é",
        "z " * 5,
        "z " * 90,
    ]
    texts.append(generate_text("long", 330_000))
    return [
        *EDGE_CASE_ROWS,
        *(
            doc(doc_id, text)
            for doc_id, text in zip(rng.sample(range(9999), len(texts)), texts)
        ),
    ]


@pytest.mark.parametrize(
    ("similarity", "block_entries"), [(Similarity(), 8000), (Similarity(2, 40), 10**6)]
)
def test_jaccard_join_matches_brute_force(spark, similarity, block_entries):
    rows = make_edge_case_docs()
    sets = {
        doc_id: get_shingles(text, similarity.words)
        for doc_id, text in texts_by_id(rows).items()
    }
    neighbors, component_ids = brute_force_pairs(sets, similarity.percent)
    expected = [
        (doc_id, len(shingles), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id, shingles in sets.items()
    ]
    assert_rows_equal(
        jaccard_join(create_documents_df(spark, rows), similarity, block_entries),
        expected,
    )


@pytest.mark.parametrize(
    ("similarity", "block_entries"), [(Similarity(), 600), (Similarity(2, 40), 3000)]
)
def test_skipping_connected_tiles_preserves_components(
    spark, similarity, block_entries
):
    rows = make_edge_case_docs()
    sets = {
        doc_id: get_shingles(text, similarity.words)
        for doc_id, text in texts_by_id(rows).items()
    }
    _, component_ids = brute_force_pairs(sets, similarity.percent)
    expected = [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in sets.items()
    ]
    assert_rows_equal(
        near_copy_groups(create_documents_df(spark, rows), similarity, block_entries),
        expected,
    )


def make_single_row_blocks(spark, columns):
    """Build one 100-shingle matrix row per block: 1 shingle in the shared leading column 0 and 99 in the given column."""
    return create_local_df(
        spark, {"doc_id": "bigint", "own": "bigint"}, enumerate(columns)
    ).selectExpr(
        "doc_id",
        "doc_id AS block",
        "own AS anchor",
        "100L AS size",
        "1L AS copies",
        "array(struct(0L AS column, 133L AS largest_partner)) AS leading",
        "array(0L, own) AS columns",
        "array(1, 99) AS weights",
    )


def test_finds_edge_between_non_adjacent_blocks(spark):
    df = make_single_row_blocks(spark, [7, 1, 1, 1, 2, 1, 7])
    assert_rows_equal(
        tiles.find_components(df, 75), [(0, 0), (6, 0), (1, 1), (2, 1), (3, 1), (5, 1)]
    )


def test_assign_blocks_splits_only_skewed_anchors(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id < 1e4, -1, id DIV 4) AS anchor", "array(1) AS weights"
    )
    assignments = collect_sorted_rows(
        tiles.assign_blocks(df, 500 * (1 + tiles.ROW_ENTRIES)), "anchor", "block"
    )
    assert len(assignments) == 30_000
    assert max(Counter(block for _, block in assignments).values()) < 600
    assert [
        anchor
        for anchor, num_blocks in Counter(
            anchor for anchor, _ in set(assignments)
        ).items()
        if num_blocks > 1
    ] == [-1]


def test_tile_count_of_connected_component_is_linear_in_blocks(spark):
    num_blocks = 300
    df = make_single_row_blocks(spark, [1] * num_blocks + [2])
    components = spark.range(num_blocks).selectExpr("id AS doc_id", "0L AS component")
    assert tiles.pair_adjacent_blocks(df).count() == 3 * num_blocks + 1
    assert tiles.pair_unconnected_blocks(df.filter("anchor = 1"), components).isEmpty()
    unconnected_pairs = [
        pair
        for block in range(num_blocks - 1)
        for pair in ((0, block, num_blocks), (0, num_blocks, block))
    ]
    assert_rows_equal(tiles.pair_unconnected_blocks(df, components), unconnected_pairs)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("aAb \n", max_size=24), min_size=2, max_size=2),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    hashes, sizes = compute_shingle_sets(pa.array(texts, pa.string()), width)
    first, second = (get_shingles(text or "", width) for text in texts)
    assert (*sizes, len(set(hashes))) == (len(first), len(second), len(first | second))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sets(st.integers(1, 7), min_size=1), min_size=1, max_size=14))
def test_blocked_tile_multiplication_matches_brute_force(column_sets):
    sets = {
        row: {(column, i) for column in columns for i in range(column)}
        for row, columns in enumerate(column_sets)
    }
    common_fields = {"low": 0, "high": 0, "block": 0, "copies": 1}
    tile = pa.Table.from_pylist(
        [
            {
                "doc_id": row,
                "size": sum(columns),
                "anchor": -row,
                "columns": [*columns],
                "weights": [*columns],
                **common_fields,
            }
            for row, columns in enumerate(column_sets)
        ]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(product, "STRIP_ROWS", 3)
        patch.setattr(product, "PANEL_COLUMNS", 2)
        actual = [
            tuple(row.values()) for row in product.multiply_tile(tile, 60).to_pylist()
        ]
    neighbors, component_ids = brute_force_pairs(sets, 60)
    assert actual == [
        (row, component_ids[row], len(neighbor_ids))
        for row, neighbor_ids in neighbors.items()
        if neighbor_ids
    ]


def build_probes(chunks):
    """Build the probes one task sends to a single counter for every word in the text chunks. Doc ids start at 0."""
    ids = iter(range(10**6))
    batches = [
        pa.record_batch({"doc_id": [next(ids) for _ in texts], "text": texts})
        for texts in chunks
    ]
    return pa.Table.from_batches(
        list(send_probes(batches, Similarity(1, 1), counters=1))
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("abc ", max_size=8), min_size=1, max_size=4),
        min_size=1,
        max_size=5,
    )
)
def test_probe_pruning_preserves_unshared_shingle_counts(chunks):
    sets = [get_shingles(text, 1) for texts in chunks for text in texts]
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    expected = Counter(
        doc_id
        for doc_id, shingles in enumerate(sets)
        for shingle in shingles
        if doc_freq[shingle] == 1
    )
    actual = count_unshared_shingles(build_probes(chunks), counters=1)
    assert (
        dict(
            zip(
                unpack_binary(actual["owners"], np.int64)[0],
                unpack_binary(actual["counts"], np.uint32)[0],
            )
        )
        == expected
    )


def test_task_emits_hot_shingle_only_twice():
    keys, _ = unpack_binary(build_probes([["common"] * 5] * 100)["keys"], np.uint32)
    assert len(keys) == 2
