"""Tests for report and audit behaviour not covered by the SQL definitions."""

from collections import Counter, defaultdict

import pytest

from ringup.audits.export_lines import order_line_rejects
from ringup.definitions import build_sql_definition
from ringup.reports import clerks, queries, settlement, status, trade, tuning
from ringup.schemas import MATCH_REVIEWS
from tests.support import rows
from tests.support.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows


def test_rule_change_impact_compares_two_full_runs(spark, messy_dir):
    def query_txns_by_order(query_name):
        txns_by_order = defaultdict(set)
        for row in (
            connect_duckdb(messy_dir)
            .execute(build_sql_definition(query_name))
            .fetchall()
        ):
            txns_by_order[row[2]].add(row[3])
        return txns_by_order

    def classify_change(old, new):
        conditions = {
            "gained": not old,
            "lost": not new,
            "same": old == new,
            "replaced": not old & new,
        }
        return next(
            (change_type for change_type, applies in conditions.items() if applies),
            "overlapping",
        )

    before = query_txns_by_order("match_orders")
    after = query_txns_by_order("match_orders_basket_totals")
    txn_sets = [
        (order_id, before[order_id], after[order_id]) for order_id in {*before, *after}
    ]
    expected = [
        (order_id, len(old), len(new), len(old & new), classify_change(old, new))
        for order_id, old, new in txn_sets
    ]
    assert_rows_equal(queries.rule_change_impact(spark, messy_dir), expected)


def test_audit_sample_has_exact_stratum_sizes_and_is_deterministic(sample_run):
    outcomes = status.get_order_outcomes(sample_run.headers, sample_run.matches)
    strata = defaultdict(list)
    for order_id, *stratum in collect_sorted_rows(
        outcomes, "order_id", "store_id", "status"
    ):
        strata[tuple(stratum)].append(order_id)

    sample = clerks.audit_sample(outcomes)
    sampled_rows = collect_sorted_rows(sample)
    assert Counter(row[1:3] for row in sampled_rows) == {
        stratum: min(len(ids), 5) for stratum, ids in strata.items()
    }
    assert sum(row[-1] for row in sampled_rows) == pytest.approx(
        sum(map(len, strata.values()))
    )
    relative_ranks = [
        (strata[row[1:3]].index(row[0]) + 0.5) / row[4]
        for row in sampled_rows
        if row[4] > 5
    ]
    assert (
        abs(sum(relative_ranks) / len(relative_ranks) - 0.5)
        < 1.5 / len(relative_ranks) ** 0.5
    )

    assert_rows_equal(clerks.audit_sample(outcomes.repartition(5)), sampled_rows)
    assert collect_sorted_rows(clerks.audit_sample(outcomes, seed=8)) != sampled_rows


def test_basket_value_quantiles_are_within_one_percent_rank_error(sample_run):
    groups = defaultdict(list)
    for city, tender_sales, value in collect_sorted_rows(
        sample_run.baskets, "city", "tender_sales", "basket_sales"
    ):
        groups[city, tender_sales > 0].append(value)
    result = collect_sorted_rows(
        trade.estimate_basket_value_quantiles(sample_run.baskets)
    )
    assert {row[:2]: row[2] for row in result} == {
        group: len(values) for group, values in groups.items()
    }
    for city, marketplace, size, *estimates in result:
        values = groups[city, marketplace]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * size - 1
            )
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * size + 1
            )


def test_get_latest_verdicts_uses_latest_non_null_verdict(spark):
    reviews = [
        (1, 1, 10, True, rows.moment(2)),
        (2, 1, 10, False, rows.moment(1)),
        (3, 1, 10, None, rows.moment(3)),
    ]
    reviews += [
        (4, 2, 20, True, rows.moment(1)),
        (5, 2, 20, False, rows.moment(1)),
        (6, 3, 30, None, rows.moment(1)),
    ]
    assert_rows_equal(
        clerks.get_latest_verdicts(rows.table(spark, MATCH_REVIEWS, reviews)),
        [(1, 10, True), (2, 20, False)],
    )


def test_store_with_constant_sales_gap_has_no_outliers(spark):
    orders = (
        spark.range(5000)
        .selectExpr("id AS order_id", "id AS txn_id", "id % 97 AS store_id")
        .repartition(7)
    )
    outcomes = orders.selectExpr(
        "*",
        "'single' AS status",
        "CAST(5.1 + store_id * 0.01 AS decimal(28,2)) order_sales",
    )
    baskets = orders.selectExpr("txn_id", "CAST(5 AS decimal(28,2)) AS basket_sales")
    assert settlement.find_sales_gap_outliers(outcomes, baskets).isEmpty()


def test_rejected_lines_are_quarantined_with_all_columns(spark, tmp_path):
    lines = rows.order_lines(
        spark,
        [
            rows.make_order_line(1, "a"),
            rows.make_order_line(1, None, qty=None, item="Bag Fee"),
        ],
    )
    lines_with_note = lines.selectExpr("*", "'ripe, please' AS note")
    rejects = order_line_rejects(
        lines_with_note,
        rows.create_dimension_tables(spark)[0],
        str(tmp_path / "dropped"),
    )
    assert_rows_equal(rejects, [(2, "no_qty", 1, True), (2, "bag_fee", 1, True)])
    expected = lines_with_note.filter("line_id = 2").selectExpr(
        "*", "array('no_qty', 'bag_fee')"
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "dropped")), expected)


def test_summaries_return_zero_counts_for_empty_input(spark):
    run = rows.build_reconciliation(spark, [], [])
    verdicts = clerks.get_latest_verdicts(rows.table(spark, MATCH_REVIEWS, []))
    stages = list(run.passes.stages)
    assert_rows_equal(
        tuning.match_pass_funnel(run.passes),
        [(stage, 0, 0, 0, 0, 0) for stage in stages],
    )
    assert_rows_equal(
        clerks.match_accuracy(run.passes, verdicts),
        [(stage, 0, 0, 0, 0, None, None) for stage in stages],
    )
    assert_rows_equal(
        tuning.settle_threshold_sweep(run.passes),
        [(gap, 0, 0, 0, 0) for gap in tuning.QTY_GAP_THRESHOLDS],
    )
    assert status.match_rate_rollup(
        status.get_order_outcomes(run.headers, run.matches), run.stores
    ).isEmpty()
    assert status.unmatched_orders(run).isEmpty() and tuning.search_scope(run).isEmpty()
