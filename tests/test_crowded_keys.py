"""Tests that skew handling for hot stores and product codes gives the same results as the direct methods."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from ringup.catalog import QUERIES
from ringup.definitions import build_sql_definition
from ringup.linking.contention import one_to_one_matches
from ringup.operators import overlap
from ringup.operators.overlap import CITY_BLOCKING, STORE_BLOCKING, ItemOverlapFinder
from ringup.operators.runs import join_till
from ringup.plans.passes import match_by_store
from ringup.session import HOT_LOCATION_ORDERS, SKEWED_BLOCK_ROWS, TILE_PAIRS
from tests.support import rows
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.rows import make_order_line, make_pos_line


@pytest.fixture(autouse=True)
def low_limits(configure):
    configure(TILE_PAIRS, 100)
    configure(HOT_LOCATION_ORDERS, 20)
    configure(SKEWED_BLOCK_ROWS, 6)


def get_top_ranked_overlaps(overlaps, location_col, max_rank, *sort_cols):
    rank = F.rank().over(
        Window.partitionBy("order_id", location_col).orderBy(*map(desc, sort_cols))
    )
    return set(
        collect_sorted_rows(
            overlaps.withColumn("rank", rank)
            .filter(col("rank") <= max_rank)
            .drop("rank")
        )
    )


@pytest.mark.parametrize(
    ("blocking", "depth", "order"),
    [
        (STORE_BLOCKING, 1, ["tender_flag", "matched_lines"]),
        (STORE_BLOCKING, 4, ["matched_lines"]),
        (CITY_BLOCKING, 1, ["matched_lines"]),
    ],
)
def test_finds_all_top_ranked_overlaps_and_prunes_most_others(
    messy_run, blocking, depth, order
):
    finder = ItemOverlapFinder(messy_run.passes.orders, messy_run.passes.till, blocking)
    all_overlaps = finder.all()
    actual = set(
        collect_sorted_rows(finder.leading(depth, tender_first="tender_flag" in order))
    )
    assert (
        get_top_ranked_overlaps(all_overlaps, blocking.place, depth, *order)
        <= actual
        <= set(collect_sorted_rows(all_overlaps))
    )
    assert len(actual) < all_overlaps.count() / 2


def test_finds_all_overlaps_meeting_coverage_threshold(messy_run):
    finder = ItemOverlapFinder(
        messy_run.passes.orders, messy_run.passes.till, STORE_BLOCKING
    )
    line_counts = dict(
        collect_sorted_rows(messy_run.headers, "order_id", "order_line_count")
    )
    columns = ("order_id", "matched_lines", "txn_id", "store_id", "tender_flag")
    all_overlaps = set(collect_sorted_rows(finder.all(), *columns))
    actual = set(collect_sorted_rows(finder.covering(0.5), *columns))
    assert (
        {row for row in all_overlaps if 2 * row[1] >= line_counts[row[0]]}
        <= actual
        < all_overlaps
    )


@pytest.mark.parametrize(
    "name", ["match_orders", "match_orders_from_csv", "review_queue"]
)
def test_full_reconciliation_matches_sql(spark, messy_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, messy_dir), build_sql_definition(name), messy_dir
    )


def test_one_to_one_matches(messy_run, configure):
    with_skew_handling = collect_sorted_rows(one_to_one_matches(messy_run.passes))
    configure(HOT_LOCATION_ORDERS, HOT_LOCATION_ORDERS.default)
    assert_rows_equal(one_to_one_matches(messy_run.passes), with_skew_handling)


def test_store_pass_spreads_hot_code_in_normal_store_across_partitions(
    spark, configure, monkeypatch
):
    for limit in (TILE_PAIRS, HOT_LOCATION_ORDERS):
        configure(limit, limit.default)
    passes = rows.build_reconciliation(
        spark,
        (make_order_line(n, "a") for n in range(2000)),
        (make_pos_line(n, "a") for n in range(20_000)),
    ).passes
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joins = []

    def capture_join(*args):
        joins.append(join_till(*args))
        return joins[-1]

    monkeypatch.setattr(overlap, "join_till", capture_join)
    match_by_store(passes.orders, passes.till)
    (item_pairs,) = joins
    rows_per_partition = dict(
        collect_sorted_rows(item_pairs.groupBy(spark_partition_id()).count())
    )
    assert (
        sum(rows_per_partition.values()) == 40_000_000
        and max(rows_per_partition.values()) < 10_000_000
    )
