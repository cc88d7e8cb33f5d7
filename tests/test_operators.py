"""Test the generic operators against brute-force implementations on random data."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import count, spark_partition_id

from ringup.operators.joins import (
    join_within_delivery_window,
    salted_join,
    with_group_totals,
)
from ringup.operators.median import exact_median
from ringup.operators.ranking import prefer_highest, keep_best, prefer_lowest
from ringup.operators.similarity import find_similar_sets
from ringup.rules import MatchRules
from ringup.session import TILE_PAIRS
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.rows import day, table


def test_keep_best_matches_sequential_filtering_by_each_criterion(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(300), *rng.choices([None, 0, 1, 2], k=3)) for _ in range(1500)
    ]
    expected = []
    for group in range(300):
        remaining = [row for row in rows if row[0] == group]
        for position, agg_fn in ((1, max), (2, min), (3, max)):
            non_null = [row for row in remaining if row[position] is not None]
            remaining = [
                row
                for row in non_null
                if row[position] == agg_fn(other[position] for other in non_null)
            ]
        expected += remaining
    candidates = table(spark, dict.fromkeys("gabc", "int"), rows)
    assert_rows_equal(
        keep_best(
            candidates,
            ["g"],
            [prefer_highest("a"), prefer_lowest("b"), prefer_highest("c")],
        ),
        expected,
    )


def test_group_totals_treat_null_as_a_key(spark):
    keys = table(spark, {"key": "int"}, [(1,), (None,), (None,), (0,)])
    assert_rows_equal(
        with_group_totals(keys, ["key"], count("*")),
        [(0, 1), (1, 1), (None, 2), (None, 2)],
    )


def test_salted_join_matches_inner_join_with_different_key_types(spark, configure):
    configure(TILE_PAIRS, 50)
    sizes = {1: (90, 70), 2: (400, 1), 3: (2, 300), 4: (3, 2), 5: (99, 0), None: (9, 9)}
    left, right = (
        table(
            spark,
            {"key": key_type, name: "int"},
            [(key, n // 2) for key in sizes for n in range(sizes[key][side])],
        )
        for side, (name, key_type) in enumerate([("a", "int"), ("b", "bigint")])
    )
    assert_rows_equal(salted_join(left, right, ["key"]), left.join(right, "key"))


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(2000, 20_000), (20_000, 2000), (40, 1_000_000)]
)
def test_salted_join_distributes_skewed_key_across_partitions(
    spark, configure, left_rows, right_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    left = spark.range(left_rows).selectExpr("id DIV 1000000 AS key", "id AS a")
    right = spark.range(right_rows).selectExpr("id DIV 1000000 AS key", "id AS b")
    partition_sizes = dict(
        collect_sorted_rows(
            salted_join(left, right, ["key"]).groupBy(spark_partition_id()).count()
        )
    )
    assert (
        sum(partition_sizes.values()) == 40_000_000
        and max(partition_sizes.values()) < 10_000_000
    )


@pytest.mark.parametrize(("before", "after"), [(2, 6), (0, 0)])
def test_join_within_delivery_window_matches_range_join(spark, before, after):
    offsets = range(-12, 13)
    orders = table(
        spark,
        {"order_id": "int", "delivery_date": "date"},
        [(n, day(n)) for n in offsets],
    )
    txns = table(
        spark,
        {"txn_id": "int", "pos_date": "date"},
        [(n, day(n)) for n in offsets] + [(99, None)],
    )
    joined = join_within_delivery_window(
        orders, txns, [], MatchRules(days_before=before, days_after=after)
    )
    expected = [
        (order, txn)
        for order in offsets
        for txn in offsets
        if -before <= txn - order <= after
    ]
    assert_rows_equal(joined.select("order_id", "txn_id"), expected)


def test_exact_median(spark):
    rng = random.Random(2)
    samplers = (
        lambda: 1.0,
        lambda: 1 + rng.random() / 1000,
        lambda: rng.uniform(-1e6, 1e6),
    )
    groups = {
        size: [rng.choice(samplers)() for _ in range(size)]
        for size in [*range(1, 60), 3000]
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians = exact_median(
        table(spark, {"id": "int", "value": "double"}, rows), "id", "value"
    )
    assert_rows_equal(
        medians,
        [(group, statistics.median(values)) for group, values in groups.items()],
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(3, 5), 1), (Fraction(1, 4), 1), (Fraction(9, 10), 3)],
)
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold, min_size):
    rng = random.Random(3)
    sets_by_side = defaultdict(dict)
    for set_id, size in enumerate([*range(1, 13)] * 8 + [*range(13, 260, 6)]):
        base_tokens = rng.sample(range(8 + 3 * size), size)
        for side in ("left", "right"):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 3))
            sets_by_side[side][set_id] = {
                *sampled_tokens,
                *rng.sample(range(900), rng.randint(0, size // 8)),
            }
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for left_id, left in sets_by_side["left"].items()
        for right_id, right in sets_by_side["right"].items()
        if min(len(left), len(right)) >= min_size
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    token_tables = (
        table(
            spark,
            {side: "int", "token": "int"},
            [(key, token) for key, tokens in sets.items() for token in tokens],
        )
        for side, sets in sets_by_side.items()
    )
    assert expected
    assert_rows_equal(find_similar_sets(*token_tables, threshold, min_size), expected)
