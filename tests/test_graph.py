"""Tests for connected components and one-to-one matching against brute force, with batches far smaller than the graph."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from ringup.operators.graph import kernels
from ringup.operators.graph.assignment import PAIR_COLUMNS, max_weight_matching
from ringup.operators.graph.components import assign_order_clusters
from ringup.operators.graph.greedy import greedy_matching
from ringup.session import TASK_PAIRS
from tests.support.brute_force import assign_greedily, assert_optimal_assignment
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.rows import table

WEIGHTED_PAIRS_SCHEMA = dict.fromkeys(PAIR_COLUMNS, "bigint")


def generate_weighted_pairs(seed, num_nodes, num_samples, max_weight):
    rng = random.Random(seed)
    weights = {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)): rng.randint(1, max_weight)
        for _ in range(num_samples)
    }
    return [(*pair, weight) for pair, weight in weights.items()]


@pytest.mark.parametrize("piece", [5, 10_000])
def test_clusters_long_chain_star_and_isolated_pair(spark, configure, piece):
    configure(TASK_PAIRS, piece)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", piece)
    chain = [(order, order + step, 1) for order in range(-50, 250) for step in (0, 1)]
    star = [(2**60 + order, 5000, 1) for order in range(1, 100)]
    expected = (
        {(order, -50) for order, _, _ in chain}
        | {(order, 2**60 + 1) for order, _, _ in star}
        | {(5000, 5000)}
    )
    assert_rows_equal(
        assign_order_clusters(
            table(spark, WEIGHTED_PAIRS_SCHEMA, [*chain, *star, (5000, 6000, 1)])
        ),
        expected,
    )


@pytest.mark.parametrize("piece", [60, 10_000])
def test_greedy_matching_equals_sequential_reference(spark, configure, piece):
    configure(TASK_PAIRS, piece)
    displacement_chain = [
        (1000 + step // 2, 1000 + (step + 1) // 2, 1) for step in range(100)
    ]
    pairs = generate_weighted_pairs(1, 60, 250, 3) + displacement_chain
    pairs_df = table(spark, WEIGHTED_PAIRS_SCHEMA, pairs).withColumn(
        "store", floor(col("order_id") / 30)
    )
    accepted = greedy_matching(
        pairs_df, [-col("weight"), col("order_id"), col("txn_id")], near="store"
    )
    assert_rows_equal(
        accepted.drop("store"),
        assign_greedily(sorted(pairs, key=lambda pair: (-pair[2], pair))),
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 9), st.integers(0, 7)),
        st.integers(1, 6),
        min_size=1,
        max_size=60,
    )
)
def test_kernel_finds_max_weight_assignment(weights):
    pairs = [(*pair, weight) for pair, weight in weights.items()]
    assignment = kernels.heaviest_assignment(
        pd.DataFrame(pairs, columns=PAIR_COLUMNS).assign(lot=range(len(pairs)))
    )
    assert_optimal_assignment(
        list(assignment[list(PAIR_COLUMNS)].itertuples(index=False, name=None)), pairs
    )


def test_assignment_is_optimal_for_many_small_clusters(spark):
    greedy_counterexample = [(1001, 1001, 3), (1001, 1002, 2), (1002, 1001, 2)]
    tied_dominant_edge = [(1011, 1011, 4), (1011, 1012, 2), (1012, 1011, 2)]
    competing_orders = [(1021, 1021, 1), (1022, 1021, 3), (1023, 1021, 2)]
    pairs = [
        *generate_weighted_pairs(2, 400, 900, 30),
        *greedy_counterexample,
        *tied_dominant_edge,
        *competing_orders,
    ]
    assert_optimal_assignment(
        collect_sorted_rows(
            max_weight_matching(table(spark, WEIGHTED_PAIRS_SCHEMA, pairs))
        ),
        pairs,
    )


def test_assignment_is_optimal_for_clusters_far_larger_than_candidate_sets(
    spark, configure
):
    configure(TASK_PAIRS, 60)
    # Every order ranks the same transactions highest, so the initial candidate set cannot contain an optimal assignment.
    hot_store_pairs = [
        (1000 + a, 1000 + b, (1 + a // 8) * (1 + b // 8))
        for a in range(80)
        for b in range(90)
    ]
    pairs = [*generate_weighted_pairs(3, 60, 660, 9), *hot_store_pairs]
    assert_optimal_assignment(
        collect_sorted_rows(
            max_weight_matching(table(spark, WEIGHTED_PAIRS_SCHEMA, pairs))
        ),
        pairs,
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, WEIGHTED_PAIRS_SCHEMA, [])
    assert assign_order_clusters(empty_df).isEmpty()
    assert greedy_matching(empty_df, [col("weight")], near="order_id").isEmpty()
    assert max_weight_matching(empty_df).isEmpty()
