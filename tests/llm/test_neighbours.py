"""Tests for nearest-neighbour graph construction and search against brute-force k-NN."""

import numpy as np
import pytest

from ringup.llm.neighbours import Descent, NeighbourIndex, recall
from ringup.schemas import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_rows_equal, collect_sorted_rows

EMBEDDINGS_SCHEMA = {"vec_id": "bigint", "embedding": "array<float>"}


def brute_force_knn(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        scores = {
            vec_id: float(np.dot(vectors[vec_id], vectors[query_id]))
            for vec_id in candidate_ids
        }
        top_ids = sorted(candidate_ids, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :k
        ]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


@pytest.fixture(scope="module")
def vectors():
    """Generate vectors with varying norms and one tight cluster. A third are duplicates of a single vector."""
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4500, 24)) * rng.lognormal(0, 0.3, (4500, 1))
    matrix[:300] = matrix[0] + rng.normal(0, 0.02, (300, 24))
    matrix[1::3] = matrix[4000]
    return dict(enumerate(matrix.astype(np.float32).astype(float)))


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    return create_local_df(
        spark,
        EMBEDDINGS_SCHEMA,
        ((vec_id, vector.tolist()) for vec_id, vector in vectors.items()),
    )


@pytest.fixture(scope="module")
def index(embeddings):
    return NeighbourIndex.build(embeddings, Descent(min_shards=1))


def test_descent_finds_most_true_neighbours(index):
    nodes = index.nodes.collect()
    matrix = np.array([row.vector for row in nodes])
    ids = np.array([row.node for row in nodes])
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    true_neighbours = ids[np.argsort(-scores)[:, :10]]
    assert (
        np.mean(
            [
                np.isin(expected, row.neighbours).mean()
                for expected, row in zip(true_neighbours, nodes, strict=True)
            ]
        )
        > 0.95
    )


def test_greedy_search_has_high_recall_against_exact_search(index, embeddings, vectors):
    queries = embeddings.filter("vec_id % 20 = 0")
    exact_df = index.search(queries, beam=None)
    approx_df = index.search(queries)
    expected = brute_force_knn(vectors, range(0, 4500, 20), 20)
    assert_rows_equal(exact_df, expected)
    hits = collect_sorted_rows(approx_df, "query_id", "vec_id", "score")
    assert len(hits) == len(expected)
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        for query_id, vec_id, score in hits
    )
    recall_at_k = len(
        {hit[:2] for hit in hits}
        & {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    ) / len(expected)
    assert recall_at_k >= 0.95 and recall(approx_df, exact_df) == pytest.approx(
        recall_at_k
    )


def test_search_reaches_disconnected_clusters(spark):
    rng = np.random.default_rng(2)
    matrix = np.repeat(np.eye(60), 20, axis=0) + rng.normal(0, 0.01, (1200, 60))
    embeddings = create_local_df(
        spark, EMBEDDINGS_SCHEMA, enumerate(rng.permutation(matrix).tolist())
    )
    index = NeighbourIndex.build(embeddings, Descent(degree=8, min_shards=1))
    queries = embeddings.filter("vec_id < 99")
    assert (
        recall(
            index.search(queries, k=5, beam=12), index.search(queries, k=5, beam=None)
        )
        >= 0.95
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        1: [1, 0],
        2: [0, 1],
        3: [0, 1],
        4: [-1, 0],
        5: [2.0**120, 1],
        6: [0, 2.0**-140],
        7: [1, 2, 3],
        8: [1, 1],
    }
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1, 0]),
        (8, [0, 5]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, start=20),
    ]
    embeddings = with_clashing_columns(create_local_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert_rows_equal(
        NeighbourIndex.build(embeddings).search(embeddings),
        brute_force_knn(valid_vectors, valid_vectors, 20),
    )
