"""Tests for one-to-one matching and the learned crosswalk against reference implementations of the same rules."""

from decimal import Decimal

import pytest

from ringup.definitions import build_sql_definition
from ringup.linking import amounts, contention, crosswalk, queries, reviews
from ringup.reports.clerks import get_latest_verdicts
from ringup.session import HOT_LOCATION_ORDERS, SKEWED_BLOCK_ROWS
from ringup.sources.tables import DataFolder
from tests.support import rows
from tests.support.brute_force import assign_greedily, assert_optimal_assignment
from tests.support.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.support.rows import day, make_order_line, make_pos_line


@pytest.fixture(params=["messy", "sample"])
def run_and_database(request):
    run, data_dir = (
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("run", "dir")
    )
    return run, connect_duckdb(data_dir)


def test_one_to_one_matches(run_and_database):
    run, conn = run_and_database
    ranked_pairs = conn.execute(f"""
        SELECT order_id, txn_id, store_id, matched_lines, tender_flag, date_diff
        FROM ({build_sql_definition("store_candidates")})
        WHERE match_ratio >= 0.5 AND date_diff IS NOT NULL
        ORDER BY matched_lines DESC, tender_flag DESC, abs(date_diff), order_id, txn_id, store_id
    """)
    assert_rows_equal(
        contention.one_to_one_matches(run.passes),
        assign_greedily(ranked_pairs.fetchall()),
    )


def test_best_total_assignment(run_and_database):
    run, conn = run_and_database
    eligible_pairs = conn.execute(f"""
        SELECT order_id, txn_id, max(matched_lines) FROM ({build_sql_definition("store_candidates")})
        WHERE tender_flag > 0 AND match_ratio >= 0.5 AND date_diff BETWEEN -2 AND 6
        GROUP BY ALL
    """)
    assert_optimal_assignment(
        collect_sorted_rows(contention.best_total_assignment(run.passes)),
        eligible_pairs.fetchall(),
    )


def test_learning_and_applying_crosswalk_equals_full_reruns(
    spark, messy_dir, tmp_path, monkeypatch
):
    conn = connect_duckdb(messy_dir)
    baseline_matches = conn.execute(build_sql_definition("match_orders")).fetchall()
    conn.execute("CREATE TABLE exported AS FROM order_lines")
    conn.execute(
        "CREATE TABLE mappings (order_upc VARCHAR, pos_upc VARCHAR, votes BIGINT, learned_in INT)"
    )
    # Append a dummy check digit to long replacement codes, because cleaning strips their last character.
    conn.execute("""
        CREATE OR REPLACE VIEW order_lines AS
        SELECT exported.* REPLACE (coalesce(pos_upc || if(length(pos_upc) > 8, '0', ''), raw_code) AS raw_code)
        FROM exported LEFT JOIN mappings ON order_upc = if(length(raw_code) > 8, raw_code[:-2], raw_code)
    """)
    for iteration in (1, 2, 3):
        conn.execute(f"""
            INSERT INTO mappings
            SELECT order_upc, pos_upc, votes, {iteration}
            FROM ({build_sql_definition("code_crosswalk")}) ANTI JOIN mappings USING (order_upc) WHERE vote_share > 0.5
        """)
    expected = conn.execute("FROM mappings").fetchall()
    assert max(learned_in for *_, learned_in in expected) > 1
    assert_rows_equal(
        queries.grow_code_crosswalk(spark, messy_dir, str(tmp_path)), expected
    )

    def classify_effect(row):
        comparison_keys = {
            "same": slice(None),
            "rescored": slice(2, 4),
            "new_transaction": slice(2, 3),
        }
        return next(
            (
                name
                for name, key in comparison_keys.items()
                if any(row[key] == old[key] for old in baseline_matches)
            ),
            "new_order",
        )

    expected_matches = [
        (*row, classify_effect(row))
        for row in conn.execute(build_sql_definition("match_orders")).fetchall()
    ]
    assert len({row[-1] for row in expected_matches}) >= 3
    # A new session should load the persisted mappings instead of relearning them.
    monkeypatch.delattr(crosswalk, "grow_code_crosswalk")
    assert_rows_equal(
        queries.match_orders_with_crosswalk(
            spark.newSession(), messy_dir, str(tmp_path)
        ),
        expected_matches,
    )


@pytest.mark.parametrize("busy_from", [HOT_LOCATION_ORDERS.default, 20])
def test_applying_reviews_equals_rerun_without_excluded_pairs(
    spark, messy_run, messy_dir, configure, busy_from
):
    configure(HOT_LOCATION_ORDERS, busy_from)
    configure(SKEWED_BLOCK_ROWS, 6)
    conn = connect_duckdb(messy_dir)
    for name in ("verdicts", "order_headers", "pos_baskets"):
        conn.execute(f"CREATE TABLE {name} AS {build_sql_definition(name)}")
    conn.execute("""
        CREATE TABLE confirmed AS SELECT order_id, txn_id
        FROM verdicts SEMI JOIN order_headers USING (order_id) SEMI JOIN pos_baskets USING (txn_id) WHERE verdict;
        CREATE TABLE run_barred AS SELECT order_id, txn_id FROM verdicts WHERE NOT verdict
        UNION SELECT o.order_id, c.txn_id FROM order_headers o, confirmed c
    """)

    def get_unconfirmed_pairs(match_sql):
        pairs_sql = f"SELECT order_id, txn_id FROM ({match_sql}) ANTI JOIN confirmed USING (order_id)"
        return set(conn.execute(pairs_sql).fetchall())

    baseline_pairs, rematched_pairs = (
        get_unconfirmed_pairs(build_sql_definition("match_orders", provided_tables))
        for provided_tables in ([], ["run_barred"])
    )
    expected = conn.execute("SELECT *, 'clerk' FROM confirmed").fetchall()
    expected += [
        (*pair, "rules" if pair in baseline_pairs else "rematch")
        for pair in rematched_pairs
    ]
    assert len({source for *_, source in expected}) == 3
    verdicts = get_latest_verdicts(DataFolder(spark, messy_dir).match_reviews)
    assert_rows_equal(reviews.apply_match_reviews(messy_run, verdicts), expected)


def test_near_amount_match_bounds_are_inclusive(spark):
    orders = [
        make_order_line(1, "a", revenue=20),
        make_order_line(2, "a", revenue=100),
        make_order_line(3, "a", revenue=50),
    ]
    pos_rows = [
        make_pos_line(1, "x", net_sales=19, pos_date=day(-2)),
        make_pos_line(2, "x", net_sales=21, pos_date=day(2)),
    ]
    pos_rows += [
        make_pos_line(3, "x", net_sales=21, pos_date=day(3)),
        make_pos_line(4, "x", net_sales=105.01),
    ]
    pos_rows += [
        make_pos_line(5, "x", net_sales=50, pos_date=day(7)),
        make_pos_line(6, "x", net_sales=51, pos_date=day(6)),
    ]
    run = rows.build_reconciliation(spark, orders, pos_rows)
    near_matches = amounts.near_amount_matches(run.headers, run.baskets)
    assert collect_sorted_rows(near_matches, "order_id", "txn_id") == [
        (1, 1),
        (1, 2),
        (3, 6),
    ]
    with pytest.raises(ValueError, match="tolerance"):
        amounts.near_amount_matches(run.headers, run.baskets, Decimal(1))
