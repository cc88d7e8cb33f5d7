"""Executor-side search of one graph shard for one block of queries."""

import numpy as np
import pyarrow as pa

from ringup.llm.common.arrays import flatten, positions_from_lengths, positions_in_runs
from ringup.llm.neighbours.descent import as_matrix

HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
QUERY_BATCH_SIZE = 64
EXPANSIONS_PER_STEP = 4


def _build_adjacency(shard: pa.Table) -> np.ndarray:
    """Build fixed-width adjacency lists: forward edges, then the top-ranked reverse edges, padded with self-loops."""
    ids = shard["node"].to_numpy()
    neighbour_ids, lengths = flatten(shard["neighbours"])
    source = np.repeat(np.arange(len(ids)), lengths)
    target = np.searchsorted(ids, neighbour_ids)
    rank = positions_from_lengths(lengths)
    degree = max(1, lengths.max())
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    rank = np.concatenate([rank, rank + degree])

    edges = np.unique(source * len(ids) + target, return_index=True)[1]
    edges = edges[np.lexsort((rank[edges], source[edges]))]
    positions = positions_in_runs(source[edges])
    in_bounds = positions < 2 * degree
    adjacency = np.repeat(np.arange(len(ids))[:, None], 2 * degree, axis=1)
    adjacency[source[edges[in_bounds]], positions[in_bounds]] = target[edges[in_bounds]]
    return adjacency


def _select_entry_points(adjacency: np.ndarray, min_count: int) -> np.ndarray:
    """Select search entry points so that every node is within two hops of one, even in isolated clusters."""
    is_entry_point, is_covered = np.zeros((2, len(adjacency)), dtype=bool)
    while len(uncovered := np.flatnonzero(~is_covered)):
        is_entry_point[uncovered[:: max(1, len(uncovered) // min_count)]] = True
        is_covered = is_entry_point.copy()
        for _ in range(2):
            neighbours = adjacency[is_covered]
            is_covered |= is_covered[adjacency].any(axis=1)
            is_covered[neighbours] = True
    return np.flatnonzero(is_entry_point)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1)[:, :k]


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the top ``beam`` nodes per query, expanding the best unexpanded ones until none remain."""
    query_idx = np.arange(len(queries))[:, None]
    scores = queries @ vectors[entry_points].T
    top_idx = _top_k_indices(scores, beam)
    candidates = entry_points[top_idx]
    scores = scores[query_idx, top_idx]
    in_frontier = np.ones(candidates.shape, dtype=bool)
    visited = np.zeros((len(queries), len(vectors)), dtype=bool)
    visited[:, entry_points] = True

    while in_frontier.any():
        expand_idx = _top_k_indices(
            np.where(in_frontier, scores, -np.inf), EXPANSIONS_PER_STEP
        )
        in_frontier[query_idx, expand_idx] = False
        neighbours = np.sort(
            adjacency[candidates[query_idx, expand_idx]].reshape(len(queries), -1)
        )
        is_new = ~visited[query_idx, neighbours] & (
            np.diff(neighbours, prepend=-1) != 0
        )
        visited[query_idx, neighbours] = True
        new_scores = np.full(neighbours.shape, -np.inf, dtype=scores.dtype)
        new_scores[is_new] = np.einsum(
            "ij,ij->i",
            vectors[neighbours[is_new]],
            np.repeat(queries, is_new.sum(axis=1), axis=0),
        )

        candidates = np.hstack([candidates, neighbours])
        scores = np.hstack([scores, new_scores])
        in_frontier = np.hstack([in_frontier, is_new])
        top_idx = _top_k_indices(scores, min(beam, len(entry_points)))
        candidates = candidates[query_idx, top_idx]
        scores = scores[query_idx, top_idx]
        in_frontier = in_frontier[query_idx, top_idx]
    return candidates, scores


def _rerank_hits(
    shard: pa.Table,
    vectors: np.ndarray,
    queries: pa.RecordBatch,
    candidates: np.ndarray,
    k: int,
) -> pa.Table:
    """Rescore candidate nodes on the original vectors, expand them to vector ids and return the top ``k`` per query."""
    scores = np.cumsum(
        vectors[candidates] * as_matrix(queries["vector"])[:, None], axis=2
    )[:, :, -1]
    vec_ids, counts = flatten(shard["vec_ids"].take(candidates.ravel()))
    query_ids = np.repeat(
        np.repeat(queries["query_id"].to_numpy(), candidates.shape[1]), counts
    )
    hit_scores = np.repeat(scores.ravel(), counts)
    order = np.lexsort((vec_ids, -hit_scores, query_ids))
    order = order[positions_in_runs(query_ids[order]) < k]
    return pa.table(
        [query_ids[order], vec_ids[order], hit_scores[order]], schema=HITS_SCHEMA
    )


def search_shard(
    shard: pa.Table, queries: pa.Table, k: int, beam: int | None
) -> pa.Table:
    """Return up to ``k`` hits per query using beam search, or exhaustive search if ``beam`` is None."""
    if not len(shard) or not len(queries):
        return HITS_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    vectors = as_matrix(shard["vector"])
    adjacency = _build_adjacency(shard)
    hits = []
    entry_points = _select_entry_points(adjacency, max(beam or 0, k))
    # Scaling preserves the ranking and lets the beam search run in float32 regardless of vector magnitude.
    scaled_vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    for batch in queries.combine_chunks().to_batches(QUERY_BATCH_SIZE):
        query_vectors = as_matrix(batch["vector"])
        if beam is None:
            candidates = np.argsort(-query_vectors @ vectors.T, kind="stable")[
                :, : 2 * k
            ]
        else:
            scaled_queries = (
                query_vectors / np.abs(query_vectors).max(axis=1, keepdims=True)
            ).astype(np.float32)
            beam_nodes, scores = _beam_search(
                scaled_vectors, adjacency, entry_points, scaled_queries, max(beam, k)
            )
            candidates = np.take_along_axis(
                beam_nodes, np.lexsort((beam_nodes, -scores))[:, : 2 * k], axis=1
            )
        hits.append(_rerank_hits(shard, vectors, batch, candidates, k))
    return pa.concat_tables(hits)
