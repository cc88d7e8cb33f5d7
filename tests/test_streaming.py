"""Micro-batch tests for streaming jobs, covering late and replayed lines, retractions and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from ringup.definitions import build_sql_definition
from ringup.operators.unions import union_tables
from ringup.sources.deliveries import DEFAULT_BATCH_COUNT, split_into_batches
from ringup.sources.tables import DataFolder
from ringup.streaming import queries
from ringup.streaming.ingest import ExportFileTotals, PosIngest
from ringup.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    read_parquet_stream,
    read_export_stream,
)
from ringup.streaming.matching import (
    LiveMatches,
    MatchRevisions,
    OverdueOrderAlerts,
    StoreOverlap,
)
from ringup.streaming.totals import OrderTotals, PosItemTotals, StoreDayBalance
from tests.support import rows
from tests.support.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.support.faults import stop_before_commit
from tests.support.rows import (
    BASE_DATE,
    OTHER_CARD,
    day,
    moment,
    make_order_line,
    make_pos_line,
)


def process_batches(job, *batches):
    """Append one batch to each input feed, run the job to completion and return its result."""
    streams = []
    for (name, schema), batch in zip(job.feeds.items(), batches, strict=True):
        feed_dir = f"{job.path}/feed-{name}"
        rows.table(job.spark, schema, batch).coalesce(1).write.mode("append").parquet(
            feed_dir
        )
        streams.append(read_parquet_stream(job.spark, feed_dir, schema))
    job.start(*streams).awaitTermination()
    return job.result()


def process_batches_and_crash(job, table_name, *batches):
    with stop_before_commit(f"{job.path}/{table_name}"), pytest.raises(
        StreamingQueryException
    ):
        process_batches(job, *batches)


def test_ingest_is_exactly_once_across_replays_and_crash(spark, tmp_path):
    job = PosIngest(spark, str(tmp_path))
    early_line = make_pos_line(1, "a", line_id=1)
    null_txn_line = make_pos_line(None, "a", line_id=2)
    late_line = make_pos_line(1, "b", line_id=3, posted_at=moment(24))
    process_batches(job, [early_line, early_line])
    process_batches_and_crash(job, "quarantine", [late_line, null_txn_line])
    assert_rows_equal(
        process_batches(job, [early_line, null_txn_line]),
        [("history", 1, BASE_DATE, 2, 1, 2), ("quarantine", 1, BASE_DATE, 1, 0, 1)],
    )
    assert_rows_equal(
        job.history.read(), rows.pos_lines(spark, [early_line, late_line])
    )
    assert all(
        spark.conf.get(setting, None) is None for setting in ROCKSDB_STATE_SETTINGS
    )


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    job = PosIngest(spark, str(tmp_path))
    feed_dir = str(tmp_path / "feed")
    rows.pos_lines(spark, [make_pos_line(1, "a")]).write.parquet(feed_dir)
    query = job.start(
        read_parquet_stream(spark, feed_dir, job.feeds["pos_lines"], files_per_batch=1),
        every="1 second",
    )
    try:
        rows.pos_lines(spark, [make_pos_line(1, "a"), make_pos_line(1, "b")]).coalesce(
            1
        ).write.mode("append").parquet(feed_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.history.read(), "upc") == [("a",), ("b",)]


def test_late_arriving_first_line_updates_order_header(spark, tmp_path):
    job = OrderTotals(str(tmp_path), rows.create_dimension_tables(spark)[0])
    process_batches(
        job,
        [
            make_order_line(1, "a", line_id=5, revenue=None),
            make_order_line(2, None, line_id=6),
        ],
    )
    headers = process_batches(
        job,
        [
            make_order_line(1, "a", line_id=1, store_id=99, delivery_date=None),
            make_order_line(1, "b", line_id=7),
        ],
    )
    assert_rows_equal(
        headers,
        [
            (1, 99, None, None, 3, 2, 3, None, 0),
            (2, 1, "Alder", BASE_DATE, 1, 0, 1, 1, 0),
        ],
    )


def test_item_totals_deduplicate_replays_across_batches(spark, tmp_path):
    job = PosItemTotals(str(tmp_path), *rows.create_dimension_tables(spark))
    line = make_pos_line(1, "a", line_id=5)
    process_batches(job, [line, make_pos_line(1, "6000", line_id=6)])
    process_batches_and_crash(
        job,
        "totals",
        [
            line,
            make_pos_line(
                1, "a", line_id=1, store_id=3, pos_date=None, account=OTHER_CARD
            ),
        ],
    )
    assert_rows_equal(
        process_batches(job, []), [(1, "a", 2, 2, 2, 1, 1, "Birch", None)]
    )


def test_balances_accept_feeds_in_any_arrival_order(spark, tmp_path):
    job = StoreDayBalance(str(tmp_path), *rows.create_dimension_tables(spark))
    line = make_pos_line(None, "a", line_id=1, net_sales=3)
    assert_rows_equal(
        process_batches(job, [], [line]), [(1, BASE_DATE, 0, 1, 0, 3, -3)]
    )
    assert_rows_equal(
        process_batches(
            job,
            [make_order_line(1, "a"), make_order_line(None, "a", revenue=None)],
            [line],
        ),
        [(1, BASE_DATE, 2, 1, 1, 3, -2)],
    )


def test_overlap_counts_each_pair_of_lines_once(spark, tmp_path):
    job = StoreOverlap(str(tmp_path), *rows.create_dimension_tables(spark))
    line = make_pos_line(10, "a", line_id=1)
    assert_rows_equal(
        process_batches(
            job, [make_order_line(1, "a"), make_order_line(1, "b")], [line]
        ),
        [(1, 10, 1, 1)],
    )
    process_batches_and_crash(
        job,
        "shared_items",
        [make_order_line(1, "a")],
        [line, make_pos_line(10, "a", line_id=2), make_pos_line(10, "b", line_id=3)],
    )
    assert_rows_equal(
        process_batches(job, [], [make_pos_line(10, "b", line_id=4, pos_date=day(7))]),
        [(1, 10, 5, 2)],
    )


def test_alerts_are_raised_when_overdue_and_retracted_by_late_lines(spark, tmp_path):
    job = OverdueOrderAlerts(str(tmp_path), *rows.create_dimension_tables(spark))

    def process_and_get_alerted_ids(orders, pos_lines):
        return [
            order_id
            for (order_id,) in collect_sorted_rows(
                process_batches(job, orders, pos_lines), "order_id"
            )
        ]

    assert (
        process_and_get_alerted_ids(
            [make_order_line(1, "a", line_id=5), make_order_line(2, "b", line_id=6)],
            [make_pos_line(9, "b", pos_date=day(6))],
        )
        == []
    )
    assert process_and_get_alerted_ids(
        [], [make_pos_line(None, "487", pos_date=day(7), store_id=None)]
    ) == [1]
    other_city_line = make_order_line(2, "b", line_id=1, store_id=3)
    assert process_and_get_alerted_ids(
        [other_city_line], [make_pos_line(10, "a", store_id=2)]
    ) == [2]


def test_live_matches_handle_new_cities_corrections_and_retractions(spark, tmp_path):
    job = MatchRevisions(
        str(tmp_path), *rows.create_dimension_tables(spark), day(-2), day(6)
    )
    process_batches(
        job,
        [make_order_line(1, "a", line_id=1)],
        [
            make_pos_line(10, "z", line_id=1, store_id=3),
            make_pos_line(10, "a", line_id=2),
        ],
    )
    # Once Birch has an order, transaction 10's first line, which is in Birch, passes the city filter.
    process_batches_and_crash(
        job,
        "revisions",
        [make_order_line(3, "none", line_id=2, store_id=3, revenue=9)],
        [],
    )
    revisions = process_batches(
        job, [make_order_line(1, "b", line_id=3, revenue=None)], []
    )
    assert collect_sorted_rows(revisions, "revision", "change", "order_id", "city") == [
        (0, "provisional", 1, "Alder"),
        (1, "corrected", 1, "Birch"),
        (1, "withdrawn", 1, "Alder"),
        (2, "withdrawn", 1, "Birch"),
    ]
    assert LiveMatches.result(job).isEmpty()


def test_applied_revisions_match_full_recompute_after_each_batch(spark, messy_dir):
    data = DataFolder(spark, messy_dir)
    connection = connect_duckdb(messy_dir)
    revisions = collect_sorted_rows(queries.stream_match_revisions(spark, messy_dir))
    current_matches = set()
    batches_by_table = {
        "order_lines": split_into_batches(data.order_feed, "arrived_at"),
        "pos_lines": split_into_batches(data.pos_feed, "posted_at"),
    }
    for batch_id in range(DEFAULT_BATCH_COUNT):
        for _, change, *match in (row for row in revisions if row[0] == batch_id):
            assert (tuple(match) in current_matches) == (change == "withdrawn")
            current_matches ^= {tuple(match)}
        for name, batches in batches_by_table.items():
            connection.register(
                f"{name}_so_far", union_tables(batches[: batch_id + 1]).toArrow()
            )
            connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM {name}_so_far")
        assert current_matches == set(
            connection.execute(
                build_sql_definition("match_orders_date_range")
            ).fetchall()
        )
    assert {change for _, change, *_ in revisions} == {
        "provisional",
        "corrected",
        "withdrawn",
    }


def test_live_matching_requires_start_and_end_dates(spark, tmp_path):
    with pytest.raises(ValueError, match="start and an end"):
        LiveMatches(
            str(tmp_path), *rows.create_dimension_tables(spark), BASE_DATE, None
        )


def test_corrected_file_retracts_superseded_totals(spark, tmp_path):
    job = ExportFileTotals(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def ingest_export(name, lines):
        (landing_dir / name).write_text(rows.make_csv_body(lines))
        job.start(read_export_stream(spark, str(landing_dir))).awaitTermination()

    (landing_dir / "readme.txt").write_text("not an export")
    ingest_export(
        "first.csv",
        [
            make_order_line(1, "a", store_id=None),
            make_order_line(2, "a"),
            make_order_line(3, "a"),
        ],
    )
    ingest_export(
        "second.csv",
        [
            make_order_line(1, "a", revenue=5),
            make_order_line(2, "a", is_redelivered="true"),
        ],
    )
    assert_rows_equal(job.result(), [(1, BASE_DATE, 2, 2, 0, 6)])
    assert collect_sorted_rows(job.store.refused(), "status") == [("not_csv",)]
