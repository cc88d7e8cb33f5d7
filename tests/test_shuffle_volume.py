"""Verify that shuffle volume scales with input lines, not with the candidate pairs generated by a frequent UPC."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from ringup import schemas
from ringup.linking import crosswalk, reviews
from ringup.models import linkage, pairs
from ringup.models import queries as models
from ringup.operators import orders, till
from ringup.operators.overlap import CITY_BLOCKING, ItemOverlapFinder
from ringup.operators.ranking import shortlist_city_candidates
from ringup.operators.similarity import find_similar_sets
from ringup.plans import incremental, passes
from ringup.plans.batches import build_scoped_pos_items
from ringup.plans.reconciliation import Reconciliation
from ringup.reports import queries as reports
from ringup.rules import WHOLE_BASKET_RULES, MatchRules
from ringup.session import LARGE_POS_LINES, TASK_ROWS, TILE_PAIRS
from ringup.sources.tables import DataFolder
from ringup.storage.scratch import materialize
from ringup.streaming import queries as streams
from ringup.streaming.matching import SHARED_ITEMS_SCHEMA, MatchRevisions, StoreOverlap
from tests.support import compare, rows
from tests.support.plans import run_with_shuffle_counts, written_plans

BASKET_IDS = range(60)
CROSS_JOIN_PAIR_COUNT = len(BASKET_IDS) ** 2
EXPECTED_MATCHES = [(n, n) for n in BASKET_IDS]
UNRELATED_LINE_COUNT = 600


@pytest.fixture(scope="module")
def run(spark):
    """Build a run with one matching transaction per order, all sharing one UPC, plus unrelated walk-in baskets."""
    lines = [(n, code) for n in BASKET_IDS for code in ("a", f"b{n}", f"c{n}")]
    unrelated_lines = [
        rows.make_pos_line(100 + n // 30, f"x{n}", account=rows.OTHER_CARD)
        for n in range(UNRELATED_LINE_COUNT)
    ]
    pos_lines = [rows.make_pos_line(*line) for line in lines]
    run = rows.build_reconciliation(
        spark,
        [rows.make_order_line(*line) for line in lines],
        pos_lines + unrelated_lines,
    )
    compare.assert_rows_equal(
        run.matches.select("order_id", "txn_id"), EXPECTED_MATCHES
    )
    return run


def assert_matches_with_bounded_shuffle(query):
    matches, shuffles = run_with_shuffle_counts(query)
    compare.assert_rows_equal(
        matches.selectExpr("bigint(order_id)", "bigint(txn_id)"), EXPECTED_MATCHES
    )
    assert max(shuffles) < CROSS_JOIN_PAIR_COUNT / 3


def test_find_similar_sets_does_not_shuffle_pairs_sharing_only_frequent_tokens(spark):
    left, right = (
        rows.table(
            spark,
            {side: "int", "token": "string"},
            [(n, code) for n in BASKET_IDS for code in ("a", "b", str(n))],
        )
        for side in ("left", "right")
    )
    similar_pairs, shuffles = run_with_shuffle_counts(
        lambda: find_similar_sets(left, right, Fraction(3, 5))
    )
    compare.assert_rows_equal(
        similar_pairs, [(*pair, 3, 1.0) for pair in EXPECTED_MATCHES]
    )
    assert max(shuffles) < CROSS_JOIN_PAIR_COUNT / 3


def test_city_pass_does_not_shuffle_weak_candidates(run):
    order_data = run.passes.orders
    pos_items = run.passes.till
    by_store = run.passes.by_store
    assert_matches_with_bounded_shuffle(
        lambda: passes.match_by_city(order_data, pos_items, by_store)
    )


def test_tiling_large_city_preserves_top_overlaps(messy_run, configure):
    finder = ItemOverlapFinder(
        messy_run.passes.orders, messy_run.passes.till, CITY_BLOCKING
    )
    expected = compare.collect_sorted_rows(shortlist_city_candidates(finder.all()))
    configure(TASK_ROWS, 400)
    configure(TILE_PAIRS, 100)
    assert (
        not messy_run.passes.till.groupBy("city")
        .count()
        .filter("count > 400")
        .isEmpty()
    )
    compare.assert_rows_equal(shortlist_city_candidates(finder.leading()), expected)


def test_build_pos_items_shuffles_lines_once(run):
    _, shuffles = run_with_shuffle_counts(
        lambda: till.build_pos_items(till.fold_scans(run.searched_lines))
    )
    assert sum(size >= UNRELATED_LINE_COUNT for size in shuffles) == 1


def test_large_batch_of_new_orders_triggers_full_rematch(run, monkeypatch):
    monkeypatch.setattr(incremental, "LARGE_CHANGE_LINES", 10)
    order_lines = run.cleaned_lines
    pos_lines = run.searched_lines
    update = incremental.rematch(
        order_lines,
        pos_lines,
        run.matches,
        order_lines.filter("order_id < 10"),
        pos_lines.limit(0),
    )
    compare.assert_rows_equal(update.order_ids, [(n,) for n in BASKET_IDS])
    compare.assert_rows_equal(update.matches, run.matches)


def test_grow_code_crosswalk_reuses_existing_matches(run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        passes,
        "match_by_store",
        lambda *_: pytest.fail("the orders were matched a second time"),
    )
    assert crosswalk.grow_code_crosswalk(run, str(tmp_path)).isEmpty()


def test_build_scoped_pos_items_shuffles_lines_once_for_multiple_scopes(spark, run):
    schema = {"scope_id": "int", "city": "string", "pos_date": "date"}
    scope_days = rows.table(
        spark, schema, [(scope_id, "Alder", rows.BASE_DATE) for scope_id in (1, 2)]
    )
    pos_items, shuffles = run_with_shuffle_counts(
        lambda: build_scoped_pos_items(run.searched_lines, scope_days)
    )
    assert pos_items.count() == run.passes.till.count()
    assert sum(size >= UNRELATED_LINE_COUNT for size in shuffles) == 1


def test_mapping_votes_shuffle_only_baskets_of_orders_with_unknown_codes(
    spark, configure
):
    def create_code_table(id_column, lines):
        return rows.table(spark, {id_column: "bigint", "upc": "string"}, lines)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    order_codes = create_code_table(
        "order_id", [(1, "a"), (1, "b"), (1, "own"), (2, "a")]
    )
    pos_codes = create_code_table(
        "txn_id",
        [
            (1, "a"),
            (1, "b"),
            (1, "c"),
            *((2, f"x{n}") for n in range(UNRELATED_LINE_COUNT)),
        ],
    )
    matches = rows.table(
        spark, {"order_id": "bigint", "txn_id": "bigint"}, [(1, 1), (2, 2)]
    )
    products = rows.table(spark, {"upc": "string"}, [("a",), ("b",), ("c",)])
    votes, shuffles = run_with_shuffle_counts(
        lambda: crosswalk.collect_mapping_votes(
            matches, order_codes, pos_codes, products
        )
    )
    compare.assert_rows_equal(votes, [(1, 1, "own", "c")])
    assert max(shuffles) < UNRELATED_LINE_COUNT


def test_large_batch_of_late_lines_aggregates_pos_scans_once(run, monkeypatch):
    monkeypatch.setattr(incremental, "LARGE_CHANGE_LINES", 10)
    calls, original_fold_scans = [], till.fold_scans
    monkeypatch.setattr(
        till,
        "fold_scans",
        lambda lines: calls.append(lines) or original_fold_scans(lines),
    )
    order_lines = run.cleaned_lines
    pos_lines = run.searched_lines
    update = incremental.rematch(
        order_lines, pos_lines, run.matches.limit(0), order_lines.limit(0), pos_lines
    )
    compare.assert_rows_equal(update.matches, run.matches)
    assert len(calls) == 1


def test_learned_best_match_scores_candidates_without_shuffling_them(spark, run):
    verdicts = rows.table(
        spark,
        {"order_id": "bigint", "txn_id": "bigint", "verdict": "boolean"},
        [(1, 1, True)],
    )
    best_matches, shuffles = run_with_shuffle_counts(
        lambda: pairs.learned_best_match(run, verdicts)
    )
    compare.assert_rows_equal(
        best_matches.drop("score"), [(n, 0, len(BASKET_IDS)) for n in BASKET_IDS]
    )
    assert max(shuffles) < CROSS_JOIN_PAIR_COUNT / 3


def test_whole_basket_matching_does_not_shuffle_weak_candidates(run):
    pos_items = materialize(
        till.build_pos_items(till.fold_scans(run.searched_lines), WHOLE_BASKET_RULES)
    )
    assert_matches_with_bounded_shuffle(
        lambda: passes.match_by_store(run.passes.orders, pos_items)
    )


def test_store_pass_with_excluded_pairs_does_not_shuffle_weak_candidates(spark, run):
    excluded_pairs = rows.table(
        spark,
        {"order_id": "bigint", "txn_id": "bigint"},
        [(n, n + 1) for n in BASKET_IDS],
    )
    assert_matches_with_bounded_shuffle(
        lambda: passes.match_by_store(
            run.passes.orders, run.passes.till, excluded_pairs
        )
    )


def test_store_pass_with_long_window_does_not_shuffle_weak_candidates(spark):
    lines = [(n, code) for n in BASKET_IDS for code in ("a", f"b{n}")]
    order_lines = [
        rows.make_order_line(n, code, delivery_date=str(rows.day(n)))
        for n, code in lines
    ]
    pos_lines = [rows.make_pos_line(n, code, pos_date=rows.day(n)) for n, code in lines]
    match_passes = rows.build_reconciliation(
        spark, order_lines, pos_lines, rules=MatchRules(window_end="latest")
    ).passes
    assert_matches_with_bounded_shuffle(
        lambda: passes.match_by_store(match_passes.orders, match_passes.till)
    )


@pytest.fixture
def report(spark, run, monkeypatch):
    """Provide a function that runs a report on the completed run and returns its result and shuffle counts."""
    monkeypatch.setattr(Reconciliation, "from_folder", lambda spark, data_dir: run)
    return lambda query: run_with_shuffle_counts(lambda: query(spark, ""))


def test_line_reconciliation_shuffles_only_matched_baskets(report):
    reconciled_lines, shuffles = report(reports.line_reconciliation)
    compare.assert_rows_equal(
        reconciled_lines.groupBy("status").count(), [("equal", 3 * len(BASKET_IDS))]
    )
    assert max(shuffles) < UNRELATED_LINE_COUNT


def test_unclaimed_transactions_aggregate_only_marketplace_baskets(report, monkeypatch):
    line_counts = []
    original_pos_baskets = till.pos_baskets
    monkeypatch.setattr(
        till,
        "pos_baskets",
        lambda lines: line_counts.append(lines.count()) or original_pos_baskets(lines),
    )
    unmatched_txns, _ = report(reports.unclaimed_transactions)
    assert unmatched_txns.isEmpty() and line_counts == [3 * len(BASKET_IDS)]


def test_shared_transactions_aggregate_only_matched_baskets(report, monkeypatch):
    monkeypatch.setattr(
        reports.settlement, "shared_transactions", lambda matches, baskets: baskets
    )
    baskets, shuffles = report(reports.shared_transactions)
    compare.assert_rows_equal(
        baskets.select("txn_id", "basket_sales"), [(n, 3) for n in BASKET_IDS]
    )
    assert max(shuffles) < UNRELATED_LINE_COUNT


def test_sales_gap_outliers_aggregate_only_matched_baskets(report):
    outliers, shuffles = report(reports.sales_gap_outliers)
    assert outliers.isEmpty() and max(shuffles) < UNRELATED_LINE_COUNT


def test_replay_joins_arrival_log_once(spark, tmp_path):
    data = DataFolder(spark, str(tmp_path))
    data.order_lines = rows.order_lines(
        spark, [rows.make_order_line(1, "a"), rows.make_order_line(1, "b")]
    )
    rows.table(spark, schemas.ORDER_ARRIVALS, [(1, rows.moment(0))]).write.parquet(
        data.source("order_line_arrivals")
    )
    feed, arrival_expr = streams._get_order_feed(data)
    compare.assert_rows_equal(
        feed.selectExpr("line_id", f"{arrival_expr} IS NULL"), [(1, False), (2, True)]
    )
    assert "Join" not in compare.get_physical_plan(feed)


def test_store_pass_with_string_ids_does_not_shuffle_weak_candidates(run):
    def cast_ids_to_string(df):
        return df.withColumns(
            {
                name: col(name).cast("string")
                for name in schemas.ID_COLUMNS
                if name in df.columns
            }
        )

    order_data = run.passes.orders.transform(cast_ids_to_string)
    pos_items = cast_ids_to_string(run.passes.till)
    assert_matches_with_bounded_shuffle(
        lambda: passes.match_by_store(order_data, pos_items)
    )


def test_review_queue_does_not_shuffle_tied_weak_candidates(report, monkeypatch):
    monkeypatch.setattr(reports.clerks, "CLEAR_MATCH_RATIO", 2)
    queue, shuffles = report(reports.review_queue)
    compare.assert_rows_equal(
        queue.filter("place = 1").select("order_id", "txn_id", "margin"),
        [(n, n, 2) for n in BASKET_IDS],
    )
    assert max(shuffles) < CROSS_JOIN_PAIR_COUNT / 3


def test_streaming_overlaps_are_aggregated_in_one_shuffle(spark, tmp_path):
    job = StoreOverlap(str(tmp_path), *rows.create_dimension_tables(spark))
    job._shared_items.append(
        0,
        rows.table(
            spark, SHARED_ITEMS_SCHEMA, [(1, 7, "a", 2), (1, 7, "a", 1), (1, 7, "b", 1)]
        ),
    )
    overlaps, shuffles = run_with_shuffle_counts(job.result)
    compare.assert_rows_equal(overlaps, [(1, 7, 4, 2)])
    assert len(shuffles) == 1


def test_store_candidates_are_scored_without_shuffling_them(run):
    candidates, shuffles = run_with_shuffle_counts(
        lambda: passes.store_candidates(run.passes.orders, run.passes.till)
    )
    assert (
        candidates.count() == CROSS_JOIN_PAIR_COUNT
        and max(shuffles) < CROSS_JOIN_PAIR_COUNT / 3
    )


def test_stream_matching_writes_each_feed_once_without_shuffling_pos_lines(
    spark, run, tmp_path, monkeypatch
):
    job = MatchRevisions(
        str(tmp_path),
        *rows.create_dimension_tables(spark),
        rows.BASE_DATE,
        rows.BASE_DATE,
    )
    feed_counts = []
    monkeypatch.setattr(
        job,
        "_update",
        lambda version, *feeds: feed_counts.extend(feed.all.count() for feed in feeds),
    )
    batch = job.transform(run.order_lines, run.pos_lines)
    with written_plans() as plans:
        job.write_batch(batch, 0)
    assert feed_counts == [
        3 * len(BASKET_IDS),
        3 * len(BASKET_IDS) + UNRELATED_LINE_COUNT,
    ]
    assert len(plans) == 2 and sum("hashpartitioning" in plan for plan in plans) == 1


def test_full_rematch_does_not_shuffle_unrelated_walk_in_lines(
    run, configure, monkeypatch
):
    monkeypatch.setattr(incremental, "LARGE_CHANGE_LINES", 10)
    configure(LARGE_POS_LINES, 10)
    order_lines = run.cleaned_lines
    pos_lines = run.searched_lines
    matches, shuffles = run_with_shuffle_counts(
        lambda: incremental.rematch(
            order_lines, pos_lines, run.matches, order_lines, pos_lines
        ).matches
    )
    compare.assert_rows_equal(matches, run.matches)
    assert max(shuffles) < UNRELATED_LINE_COUNT


def test_remapped_order_is_rematched_without_shuffling_items_of_other_orders(
    spark, run, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    mappings = rows.table(spark, crosswalk.MAPPINGS_SCHEMA, [("b1", "b2", 1, 1)])
    matches, shuffles = run_with_shuffle_counts(
        lambda: crosswalk.match_with_crosswalk(run, mappings)
    )
    compare.assert_rows_equal(
        matches.filter("effect != 'same'").select("order_id", "txn_id"),
        [(1, 1), (1, 2)],
    )
    assert max(shuffles) < 3 * len(BASKET_IDS)


def test_rule_change_impact_reuses_store_search_and_aggregates_baskets_in_one_shuffle(
    report, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        passes,
        "store_shortlist",
        lambda *_: pytest.fail("the stores were searched a second time"),
    )
    monkeypatch.setattr(
        till,
        "with_group_totals",
        lambda *_: pytest.fail("the baskets were joined to their totals"),
    )
    impact, _ = report(reports.rule_change_impact)
    compare.assert_rows_equal(impact, [(n, 1, 1, 1, "same") for n in BASKET_IDS])


def test_oversized_baskets_get_same_totals_without_window_function(run, configure):
    expected = till.PosItemCache(run.searched_lines, WHOLE_BASKET_RULES).items
    configure(TASK_ROWS, 20)
    with written_plans() as plans:
        compare.assert_rows_equal(
            till.PosItemCache(run.searched_lines, WHOLE_BASKET_RULES).items, expected
        )
    assert not any("Window" in plan for plan in plans)


@pytest.mark.parametrize("large_till", [1, LARGE_POS_LINES.default])
def test_reviews_rematch_only_orders_with_invalidated_matches(
    spark, configure, monkeypatch, large_till
):
    configure(LARGE_POS_LINES, large_till)
    order_lines = [
        rows.make_order_line(n, code, revenue=2) for n, code in enumerate("aabc", 1)
    ]
    marketplace_lines = [
        rows.make_pos_line(n, code) for n, code in enumerate("abc", 10)
    ]
    walk_in_lines = [
        rows.make_pos_line(n, code, account=rows.OTHER_CARD)
        for n, code in enumerate("abcd", 20)
    ]
    run = rows.build_reconciliation(
        spark, order_lines, marketplace_lines + walk_in_lines
    )
    compare.assert_rows_equal(
        run.matches.select("order_id", "txn_id"), [(1, 10), (2, 10), (3, 11), (4, 12)]
    )

    rematched_orders = []
    original_match = passes.match_by_store
    monkeypatch.setattr(
        passes,
        "match_by_store",
        lambda order_data, *args: rematched_orders.append(order_data)
        or original_match(order_data, *args),
    )
    schema = {"order_id": "bigint", "txn_id": "bigint", "verdict": "boolean"}
    links = reviews.apply_match_reviews(
        run, rows.table(spark, schema, [(1, 10, True), (3, 11, False), (4, 22, False)])
    )
    compare.assert_rows_equal(
        links,
        [(1, 10, "clerk"), (2, 20, "rematch"), (3, 21, "rematch"), (4, 12, "rules")],
    )
    assert [
        compare.collect_sorted_rows(order_data.parts, "order_id")
        for order_data in rematched_orders
    ] == [[(2,), (3,)]]


def test_city_pass_shuffles_order_items_only_for_tiling(run, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    order_data = run.passes.orders
    pos_items = run.passes.till
    by_store = run.passes.by_store
    matches, shuffles = run_with_shuffle_counts(
        lambda: passes.match_by_city(order_data, pos_items, by_store)
    )
    compare.assert_rows_equal(matches.select("order_id", "txn_id"), EXPECTED_MATCHES)
    assert sum(size >= 3 * len(BASKET_IDS) for size in shuffles) == 1


def test_city_pass_excludes_confidently_matched_orders_despite_prefilter_false_positives(
    run, monkeypatch
):
    monkeypatch.setattr(passes, "prefilter", lambda items, *_: items)
    by_store = run.passes.by_store.withColumn("qty_abs_diff", col("order_id"))
    matches = passes.match_by_city(run.passes.orders, run.passes.till, by_store)
    compare.assert_rows_equal(
        matches.select("order_id", "txn_id"), EXPECTED_MATCHES[2:]
    )


def test_order_lines_with_string_ids_are_partitioned_by_order_in_one_shuffle(
    run, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = run.order_lines.withColumn("order_id", concat(lit("A-"), "order_id"))
    order_items, shuffles = run_with_shuffle_counts(
        lambda: orders.aggregate_order_items(
            orders.clean_order_lines(lines, run.stores)
        )
    )
    assert shuffles == [3 * len(BASKET_IDS)]
    assert len(
        set(
            compare.collect_sorted_rows(
                order_items.select("order_id", spark_partition_id())
            )
        )
    ) == len(BASKET_IDS)


def test_linkage_weights_count_candidates_without_shuffling_them(
    run, report, configure, monkeypatch
):
    expected = linkage.linkage_weights(
        passes.store_candidates(run.passes.orders, run.passes.till), run.baskets
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Shuffles are measured on write, but the agreement counts are only collected, so materialize them first.
    df_class = type(expected)
    original_collect = type(expected).collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: original_collect(materialize(df) if "amount" in df.columns else df),
    )
    weights, shuffles = report(models.linkage_weights)
    compare.assert_rows_equal(weights, expected)
    assert max(shuffles) < CROSS_JOIN_PAIR_COUNT / 3
