"""End-to-end reconciliation tests: nine orders with hand-computed results, plus invariant checks."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import rand

from ringup import MatchRules, Reconciliation, SchemaError, match_orders, schemas
from ringup.operators.candidates import filter_confident_matches
from ringup.plans.batches import match_exports
from ringup.rules import WHOLE_BASKET_RULES
from ringup.sources.tables import DataFolder
from tests.support import rows
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.rows import OTHER_CARD, day, make_order_line, make_pos_line

ORDER_LINES = [
    # Both order and POS lines need cleaning. Transaction 102 has the exact amount, but the wrong tender.
    make_order_line(1, "40000000017", qty=2, revenue=6),
    make_order_line(
        1, "4011", qty=0, unit_price=2, revenue=3, fulfilment_type="Substitution Item"
    ),
    make_order_line(1, "487", item="Bag Fee"),
    make_order_line(1, "5001", is_redelivered="true"),
    make_order_line(1, "5001", qty=None),
    # The transaction is at another store in the same city.
    make_order_line(2, "5002", revenue=4),
    # Recorded as a single POS line for the order total, on the first day of the window.
    make_order_line(3, "5003", store_id=3, revenue=5.25),
    make_order_line(3, "5004", store_id=3, revenue=2.5),
    # Two transactions tie.
    make_order_line(4, "5005", store_id=3, revenue=1.1),
    # Unmatched: one transaction is in another city, the other is a day after the window.
    make_order_line(5, "5006", store_id=3, revenue=3.3),
    # Two lines on each side join into four pairs, on the last day of the window.
    make_order_line(6, "5007", store_id=2, revenue=2.2),
    make_order_line(6, "5007", store_id=2, revenue=2.2),
    # A quantity gap of exactly 1 falls through to the amount pass, where the signed sales gap determines the match.
    make_order_line(7, "5008", store_id=2, revenue=8),
    # The merge ignores tender.
    make_order_line(8, "5009"),
    make_order_line(8, "5010", revenue=1.3),
    # Matches the same transaction as order 2.
    make_order_line(9, "5002", revenue=4),
]
POS_LINES = [
    make_pos_line(101, "6000", net_sales=0.05),
    make_pos_line(101, "487", net_sales=0.1),
    make_pos_line(101, "4011", net_sales=0.5, product_type="Promo"),
    make_pos_line(101, "4000000001", qty=2, net_sales=6),
    make_pos_line(101, "4011", qty=1.5, net_sales=3),
    make_pos_line(102, "4000000001", qty=3, net_sales=9, account=OTHER_CARD),
    make_pos_line(201, "5002", store_id=2, pos_date=day(1), net_sales=4),
    make_pos_line(301, "5099", store_id=3, pos_date=day(-2), net_sales=7.75),
    make_pos_line(401, "5005", store_id=3, pos_date=day(-1), net_sales=1.1),
    make_pos_line(402, "5005", store_id=3, pos_date=day(1), net_sales=1.1),
    make_pos_line(501, "5006", store_id=4, net_sales=3.3),
    make_pos_line(502, "5006", store_id=3, pos_date=day(7), net_sales=3.3),
    make_pos_line(601, "5007", store_id=2, pos_date=day(6), net_sales=2.2),
    make_pos_line(601, "5007", store_id=2, pos_date=day(6), net_sales=2.2),
    make_pos_line(701, "5008", store_id=2, qty=2, net_sales=16),
    make_pos_line(702, "5098", store_id=2, net_sales=8),
    make_pos_line(801, "5009", account=OTHER_CARD),
    make_pos_line(801, "5010", net_sales=1.3, account=OTHER_CARD),
    make_pos_line(802, "5009", store_id=2),
]
# Expected match table, excluding store_id, city, delivery_date and pos_date.
EXPECTED = """
    1 101  0 1 2 2 1 1 1 2 3.5 2 1.5 9    6
    2 201  1 1 1 1 1 1 0 1 1   1 0   4    4
    3 301 -2 1 2 2 1 1 0 2 2   1 1   7.75 7.75
    4 401 -1 1 1 1 1 1 0 1 1   1 0   1.1  1.1
    4 402  1 1 1 1 1 1 0 1 1   1 0   1.1  1.1
    6 601  6 1 2 4 2 2 0 1 2   2 0   4.4  4.4
    7 701  0 1 1 1 1 1 0 1 1   2 1   8    16
    8 801  0 0 2 2 1 1 0 2 2   1 1   2.3  1
    9 201  1 1 1 1 1 1 0 1 1   1 0   4    4
"""


def group_txns_by_order(matches):
    txns_by_order = {}
    for order_id, txn_id in collect_sorted_rows(matches, "order_id", "txn_id"):
        txns_by_order.setdefault(order_id, []).append(txn_id)
    return txns_by_order


@pytest.fixture(scope="module")
def worked(spark):
    return rows.build_reconciliation(spark, ORDER_LINES, POS_LINES)


def test_match_table_has_expected_schema_and_rows(worked):
    assert worked.matches.dtypes == list(schemas.MATCHES.items())
    expected = [
        tuple(map(Decimal, line.split())) for line in EXPECTED.strip().splitlines()
    ]
    assert_rows_equal(
        worked.matches.drop("store_id", "city", "delivery_date", "pos_date"), expected
    )


def test_each_pass_returns_expected_matches(worked):
    by_store = {1: [101], 4: [401, 402], 6: [601], 7: [701], 8: [801]}
    assert group_txns_by_order(worked.passes.by_store) == by_store
    assert group_txns_by_order(worked.passes.by_city) == {2: [201], 8: [802], 9: [201]}
    assert group_txns_by_order(worked.passes.merged) == by_store | {2: [201], 9: [201]}
    assert group_txns_by_order(worked.passes.by_amount) == {3: [301], 7: [702]}


@pytest.mark.parametrize(
    "rules", [MatchRules(sales_gap="absolute"), WHOLE_BASKET_RULES]
)
def test_absolute_sales_gap_prefers_exact_amount(spark, worked, rules):
    matches = rows.build_reconciliation(
        spark, ORDER_LINES, POS_LINES, rules=rules
    ).passes.final
    assert group_txns_by_order(matches) == group_txns_by_order(worked.matches) | {
        7: [702]
    }


def test_match_orders_accepts_csv_path(spark, worked, tmp_path):
    (tmp_path / "orders.CSV").write_text(rows.make_csv_body(ORDER_LINES))
    assert_rows_equal(
        match_orders(str(tmp_path / "orders.CSV"), *rows.till_tables(spark, POS_LINES)),
        worked.matches,
    )


def test_export_files_in_directory_are_matched_independently(spark, worked, tmp_path):
    later_lines = [make_order_line(5, "5006", store_id=4, delivery_date=str(day(1)))]
    for name, body in {
        "all.csv": rows.make_csv_body(ORDER_LINES),
        "later.csv": rows.make_csv_body(later_lines),
        "bad.csv": "?",
    }.items():
        (tmp_path / name).write_text(body)
    matches, rejected_files = match_exports(
        str(tmp_path), *rows.till_tables(spark, POS_LINES)
    )
    assert_rows_equal(matches.filter("store_id != 4").drop("export_id"), worked.matches)
    assert group_txns_by_order(matches.filter("store_id = 4")) == {5: [501]}
    assert collect_sorted_rows(rejected_files, "file_name", "status") == [
        (f"file:{tmp_path}/bad.csv", "missing_columns")
    ]


def test_handles_first_line_totals_partial_tender_exact_cents_and_null_totals(spark):
    order_lines = [
        make_order_line(1, "a"),
        make_order_line(1, "b"),
        make_order_line(2, "c", revenue=0.1),
        make_order_line(2, "d", revenue=0.2),
    ]
    order_lines += [
        make_order_line(3, "a", revenue=None),
        make_order_line(4, None, revenue=7),
        make_order_line(5, "a", delivery_date="soon"),
    ]
    pos_lines = [
        make_pos_line(10, "z", qty=5),
        make_pos_line(10, "a"),
        make_pos_line(10, "b", account=OTHER_CARD),
        make_pos_line(20, None, net_sales=0.3),
    ]
    run = rows.build_reconciliation(spark, order_lines, pos_lines)
    assert collect_sorted_rows(
        run.passes.by_store, "order_id", "tender_flag", "pos_qty"
    ) == [(1, 0.5, 5), (3, 1, 5)]
    assert group_txns_by_order(run.passes.final) == {1: [10], 2: [20]}


def test_confident_match_requires_qty_gap_strictly_below_threshold(spark):
    candidates = [(1.0, 1.99), (1.0, 2), (0.5, 0), (1.0, None)]
    matches = rows.table(
        spark, {"tender_flag": "double", "qty_abs_diff": "decimal(28,2)"}, candidates
    )
    assert collect_sorted_rows(filter_confident_matches(matches, 2)) == [
        (1, Decimal("1.99"))
    ]


@pytest.mark.parametrize(
    ("orders", "till", "bounds"),
    [
        ([], POS_LINES, {}),
        (ORDER_LINES, [], {}),
        (ORDER_LINES, POS_LINES, {"start": day(1), "end": day(0)}),
    ],
)
def test_empty_input_or_window_returns_empty_match_table(spark, orders, till, bounds):
    matches = rows.build_reconciliation(spark, orders, till, **bounds).passes.final
    assert matches.dtypes == list(schemas.MATCHES.items())
    assert matches.isEmpty()


def test_matches_are_independent_of_row_order_and_spark_config(
    spark, messy_dir, messy_run, configure
):
    expected = collect_sorted_rows(messy_run.matches)
    configure("spark.sql.ansi.enabled", "false")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data = DataFolder(spark, messy_dir)
    shuffled = (
        table.repartition(3, rand(5)) for table in (data.order_lines, *data.till_tables)
    )
    assert_rows_equal(match_orders(*shuffled, *messy_run.window), expected)


@pytest.mark.parametrize(
    ("position", "column"),
    [(0, "raw_code"), (1, "account"), (2, "city"), (3, "description")],
)
def test_missing_column_fails_fast_with_column_name(spark, position, column):
    tables = [rows.order_lines(spark, []), *rows.till_tables(spark, [])]
    tables[position] = tables[position].drop(column)
    with pytest.raises(SchemaError, match=column):
        Reconciliation(*tables)


def test_pos_scan_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path):
    rows.pos_lines(spark, POS_LINES).write.partitionBy("pos_date").parquet(
        str(tmp_path / "till")
    )
    pos_history = spark.read.parquet(str(tmp_path / "till"))
    run = Reconciliation(
        rows.order_lines(spark, ORDER_LINES),
        pos_history,
        *rows.create_dimension_tables(spark),
    )
    plan_details = dict(
        line.partition(": ")[::2]
        for line in get_physical_plan(run.searched_lines, "formatted").splitlines()[
            ::-1
        ]
    )
    assert (
        f">= {day(-2)}" in plan_details["PartitionFilters"]
        and f"<= {day(6)}" in plan_details["PartitionFilters"]
    )
    assert (
        "GreaterThan(qty" in plan_details["PushedFilters"]
        and "product_type" in plan_details["PushedFilters"]
    )
    assert "posted_at" not in plan_details["ReadSchema"]
