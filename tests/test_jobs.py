"""Tests that scheduled jobs produce the same tables after out-of-order, repeated or interrupted loads."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod

from ringup.definitions import build_sql_definition
from ringup.jobs import queries
from ringup.jobs.backfill import DailyBackfill
from ringup.jobs.export_loads import ExportMatchStore, OrderStore
from ringup.jobs.history import ItemReach, MerchandiseHistory
from ringup.jobs.match_table import MatchTable
from ringup.jobs.publish import MatchReport
from ringup.operators.scope import DateRange
from ringup.operators.till import merchandise_lines
from ringup.plans.batches import build_scoped_pos_items
from ringup.plans.incremental import rematch
from tests.support import rows
from tests.support.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.support.faults import SimulatedCrash, stop_before_commit
from tests.support.rows import (
    OTHER_CARD,
    day,
    make_export,
    make_order_line,
    make_pos_line,
)

INITIAL_EXPORT = make_export(
    1,
    [
        make_order_line(1, "a"),
        make_order_line(1, "b"),
        make_order_line(2, "c"),
        make_order_line(None, "d"),
    ],
    hour=1,
)
CORRECTED_EXPORT = make_export(
    2, [make_order_line(1, "x"), make_order_line(1, "x")], hour=5
)
LATE_ARRIVING_EXPORT = make_export(
    3, [make_order_line(1, "y"), make_order_line(3, "z")], hour=0
)
UNREADABLE_EXPORT = make_export(4, None, hour=9)
EXPECTED_CURRENT_LINES = [
    (1, 2, "x", 3),
    (1, 2, "x", 3),
    (2, 1, "c", 1),
    (3, 3, "z", 1),
]


def collect_current_lines(store):
    return collect_sorted_rows(
        store.lines(), "order_id", "export_id", "raw_code", "versions"
    )


@pytest.mark.parametrize(
    "loads",
    [
        [
            [INITIAL_EXPORT],
            [CORRECTED_EXPORT, UNREADABLE_EXPORT],
            [LATE_ARRIVING_EXPORT],
        ],
        [
            [LATE_ARRIVING_EXPORT, CORRECTED_EXPORT, CORRECTED_EXPORT],
            [INITIAL_EXPORT, CORRECTED_EXPORT, UNREADABLE_EXPORT],
            [INITIAL_EXPORT],
        ],
    ],
)
def test_latest_export_replaces_entire_order(spark, tmp_path, loads):
    store = OrderStore(spark, str(tmp_path))
    for exports in loads:
        store.load(rows.order_exports(spark, exports))
    assert collect_current_lines(store) == EXPECTED_CURRENT_LINES
    assert collect_sorted_rows(store.quarantined(), "export_id", "record_no") == [
        (1, 4)
    ]
    assert collect_sorted_rows(store.refused(), "export_id", "status") == [(4, "empty")]


def test_uncommitted_load_is_not_visible_and_does_not_block_later_loads(
    spark, tmp_path
):
    store = OrderStore(spark, str(tmp_path))
    store.load(rows.order_exports(spark, [INITIAL_EXPORT]))
    before = collect_current_lines(store)
    with stop_before_commit(f"{tmp_path}/files"), pytest.raises(SimulatedCrash):
        store.load(rows.order_exports(spark, [CORRECTED_EXPORT]))

    restarted = OrderStore(spark, str(tmp_path))
    assert collect_current_lines(restarted) == before
    restarted.load(rows.order_exports(spark, [LATE_ARRIVING_EXPORT]))
    restarted.load(rows.order_exports(spark, [CORRECTED_EXPORT]))
    assert collect_current_lines(restarted) == EXPECTED_CURRENT_LINES


def test_deletes_matches_when_restated_order_no_longer_matches(spark, tmp_path):
    store = ExportMatchStore(
        str(tmp_path),
        *rows.till_tables(spark, [make_pos_line(10, "a"), make_pos_line(20, "c")]),
    )
    store.load(rows.order_exports(spark, [INITIAL_EXPORT]))
    assert collect_sorted_rows(store.matches(), "export_id", "order_id", "txn_id") == [
        (1, 1, 10),
        (1, 2, 20),
    ]
    store.load(
        rows.order_exports(
            spark,
            [make_export(2, [make_order_line(1, "a", is_redelivered="true")], hour=1)],
        )
    )
    assert collect_sorted_rows(store.matches(), "export_id", "order_id", "txn_id") == [
        (1, 2, 20)
    ]


def test_backfill_resumes_and_reprocesses_individual_days(spark, tmp_path):
    order_lines = rows.order_lines(
        spark,
        [
            make_order_line(offset, "a", delivery_date=str(day(offset)))
            for offset in (0, 20, 40)
        ],
    )
    pos_tables = rows.till_tables(
        spark, [make_pos_line(1, "a"), make_pos_line(2, "a", pos_date=day(41))]
    )
    backfill = DailyBackfill(spark, str(tmp_path))

    def collect_matches():
        return collect_sorted_rows(backfill.matches(), "batch_date", "txn_id")

    backfill.run(order_lines.filter("order_id = 0"), *pos_tables)
    with stop_before_commit(f"{tmp_path}/finished_days"), pytest.raises(SimulatedCrash):
        backfill.run(order_lines, *pos_tables)
    assert collect_matches() == [(day(0), 1)]

    without_first_txn = (pos_tables[0].filter("txn_id = 2"), *pos_tables[1:])
    backfill.run(order_lines, *without_first_txn, days_per_step=1)
    assert collect_matches() == [(day(0), 1), (day(40), 2)]
    assert collect_sorted_rows(backfill.finished_days()) == [
        (day(0),),
        (day(20),),
        (day(40),),
    ]

    backfill.run(order_lines, *without_first_txn, redo=[day(0)])
    assert collect_matches() == [(day(40), 2)]


def test_only_multi_day_transactions_are_aggregated_per_scope(spark):
    pos_rows = [
        make_pos_line(1, "a"),
        make_pos_line(1, "a"),
        make_pos_line(2, "a"),
        make_pos_line(2, "a", pos_date=day(1)),
    ]
    searched_lines = rows.build_reconciliation(
        spark, [make_order_line(1, "a")], pos_rows
    ).searched_lines
    scope_rows = [
        (scope, "Alder", day(offset))
        for scope in range(3)
        for offset in range(scope + 1)
    ]
    scope_days = rows.table(
        spark, {"scope_id": "int", "city": "string", "pos_date": "date"}, scope_rows
    )
    items = collect_sorted_rows(
        build_scoped_pos_items(searched_lines, scope_days),
        "txn_id",
        "only_in_scope",
        "pos_qty",
    )
    assert items == [
        (1, None, 2),
        (2, 0, 1),
        (2, 1, 2),
        (2, 1, 2),
        (2, 2, 2),
        (2, 2, 2),
    ]


def test_late_lines_rematch_only_affected_orders(spark, tmp_path):
    affected = [
        make_order_line(1, "a"),
        make_order_line(2, "b", store_id=2, revenue=4),
        make_order_line(3, "by the old amount", revenue=7),
        make_order_line(4, "by the new amount", revenue=9),
        make_order_line(
            5, "undated and by the old amount", revenue=7, delivery_date=None
        ),
        make_order_line(5, "c", store_id=3, revenue=0, qty=0.5, line_id=0),
    ]
    unaffected = [
        make_order_line(6, "d", revenue=3),
        make_order_line(7, "a", store_id=2),
        make_order_line(8, "b", store_id=3, revenue=9),
    ]
    on_time = [
        make_pos_line(10, "a", account=OTHER_CARD),
        make_pos_line(20, "b", net_sales=7),
        make_pos_line(30, "c", store_id=3, qty=3),
    ]
    # One late line, from another city and with a lower line_id, becomes the first line of the transaction matched to order 1.
    late = [
        make_pos_line(10, "z", store_id=3, account=OTHER_CARD, line_id=0),
        make_pos_line(20, "b", net_sales=2, line_id=9),
    ]

    table = MatchTable(spark, str(tmp_path))
    full_run = rows.build_reconciliation(spark, affected + unaffected, on_time + late)
    table.store(rows.build_reconciliation(spark, affected + unaffected, on_time))
    before = table.read()
    late_lines = rows.pos_lines(spark, late)
    assert {
        row[2]
        for row in set(collect_sorted_rows(before))
        ^ set(collect_sorted_rows(full_run.matches))
    } == {1, 2, 3, 4, 5}
    for _ in range(2):
        table.apply_late_lines(full_run, late_lines)
        assert_rows_equal(table.read(), full_run.matches)

    update = rematch(
        full_run.cleaned_lines,
        full_run.searched_lines,
        before,
        full_run.cleaned_lines.limit(0),
        late_lines,
    )
    assert collect_sorted_rows(update.order_ids) == [(1,), (2,), (3,), (4,), (5,)]


def test_reported_changes_equal_diff_of_two_full_runs(spark, messy_dir):
    def get_matches_by_pair(condition):
        conn = connect_duckdb(messy_dir)
        matches_by_pair = defaultdict(set)
        conn.execute(f"CREATE TABLE sent AS FROM pos_lines WHERE {condition}")
        conn.execute("CREATE OR REPLACE VIEW pos_lines AS FROM sent")
        for row in conn.execute(build_sql_definition("match_orders")).fetchall():
            matches_by_pair[row[2:4]].add(row)
        return matches_by_pair

    before = get_matches_by_pair(
        f"epoch(posted_at) < {queries.LATE_CUTOFF.timestamp()}"
    )
    after = get_matches_by_pair("true")
    expected = []
    for pair in {*before, *after}:
        old, new = before[pair], after[pair]
        change = (
            "added"
            if not old
            else "removed" if not new else "unchanged" if old == new else "updated"
        )
        expected.append((*pair, change, len(old), len(new)))
    assert len({row[2] for row in expected}) == 4
    assert_rows_equal(queries.rematch_after_late_pos(spark, messy_dir), expected)


def test_published_report_round_trips(spark, messy_run, tmp_path):
    # Synthetic city names that cover CSV writer edge cases.
    edge_case_cities = lit([" São João ", 'a,"b"\\', "two\nlines", "", None, "#1"])
    matches = messy_run.matches.withColumn(
        "city", edge_case_cities[pmod("order_id", lit(6)).cast("int")]
    )
    report = MatchReport(spark, str(tmp_path))
    report.publish(matches)
    assert_rows_equal(report.matches(), matches)
    partition_dirs = {
        path.name
        for path in Path(report.current_edition(), "matches").glob("delivery_date=*")
    }
    assert partition_dirs == {
        f"delivery_date={delivery_date}"
        for (delivery_date,) in collect_sorted_rows(report.manifest(), "delivery_date")
    }


def test_publish_is_idempotent(spark, messy_run, tmp_path):
    for matches in (messy_run.matches, messy_run.matches.repartition(3)):
        MatchReport(spark, str(tmp_path)).publish(matches)
    assert spark.read.option("recursiveFileLookup", True).csv(
        f"{tmp_path}/*/matches", header=True
    ).count() == (messy_run.matches.count())


def test_publish_replaces_report_atomically(spark, messy_run, tmp_path):
    report = MatchReport(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        report.manifest()
    report.publish(messy_run.matches)
    with stop_before_commit(str(tmp_path)), pytest.raises(SimulatedCrash):
        report.publish(messy_run.matches.limit(1))
    assert_rows_equal(report.matches(), messy_run.matches)
    report.publish(messy_run.matches.limit(0))
    assert report.matches().isEmpty() and report.manifest().isEmpty()
    active_versions = [
        str(version_dir)
        for version_dir in tmp_path.glob("edition-*")
        if not (version_dir / "_SUPERSEDED").exists()
    ]
    assert active_versions == [report.current_edition()]


def test_history_load_overwrites_only_input_dates(spark, tmp_path):
    history = MerchandiseHistory(spark, str(tmp_path))
    days = [day(0), day(1), day(2), None]
    for _ in range(2):
        history.load(
            *rows.till_tables(
                spark, [make_pos_line(1, "old", pos_date=pos_date) for pos_date in days]
            )
        )
    history.load(
        *rows.till_tables(
            spark,
            [
                make_pos_line(1, "new", pos_date=day(1)),
                make_pos_line(1, "487", pos_date=day(2)),
            ],
        )
    )
    assert collect_sorted_rows(history.read(), "pos_date", "upc") == [
        (day(0), "old"),
        (day(1), "new"),
        (None, "old"),
    ]


def test_reach_counts_distinct_values_across_days(spark, tmp_path):
    lines = [
        make_pos_line(1, "a"),
        make_pos_line(1, "a", pos_date=day(1)),
        make_pos_line(2, "a", pos_date=None, account=""),
    ]
    lines += [
        make_pos_line(None, "b", store_id=None, account=None),
        make_pos_line(3, None),
    ]
    reach = ItemReach(spark, str(tmp_path))
    reach.summarise(merchandise_lines(*rows.till_tables(spark, lines)))
    assert_rows_equal(reach.estimate(), [("a", 3, 2, 1, 2), ("b", 1, 0, 0, 0)])
    assert_rows_equal(reach.estimate(DateRange(day(1), day(9))), [("a", 1, 1, 1, 1)])


def test_reach_approximates_exact_counts(spark, sample_dir):
    select_list = "upc, count(*), count(DISTINCT txn_id), count(DISTINCT store_id), count(DISTINCT account)"
    exact = connect_duckdb(sample_dir).execute(
        f"SELECT {select_list} FROM ({build_sql_definition('merchandise_lines')}) GROUP BY upc"
    )
    exact = sorted(row for row in exact.fetchall() if row[0] is not None)
    for estimated, expected in zip(
        collect_sorted_rows(queries.approx_item_reach(spark, sample_dir)),
        exact,
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)
