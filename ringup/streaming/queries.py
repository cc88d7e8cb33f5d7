"""Queries that replay a data folder through each streaming job in micro-batches and return the result."""

from pyspark.sql import DataFrame, SparkSession

from ringup.sources.tables import DataFolder
from ringup.storage.scratch import materialize
from ringup.storage.state import new_run_path
from ringup.streaming.ingest import ExportFileTotals, PosIngest
from ringup.streaming.job import replay
from ringup.streaming.matching import (
    LiveMatches,
    MatchRevisions,
    OverdueOrderAlerts,
    StoreOverlap,
)
from ringup.streaming.totals import OrderTotals, PosItemTotals, StoreDayBalance


def _get_order_feed(data: DataFolder) -> tuple[DataFrame, str]:
    # A replay reads its input several times, so materialize it to avoid recomputing the receipt log join.
    return materialize(data.order_feed), "arrived_at"


def _get_pos_feed(data: DataFolder) -> tuple[DataFrame, str]:
    return data.pos_feed, "posted_at"


def stream_pos_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Summarize the lines written to the POS history and to quarantine, per store and day."""
    job = PosIngest(spark, new_run_path(spark, state_dir, "pos-ingest"))
    return replay(job, _get_pos_feed(DataFolder(spark, data_dir)))


def stream_export_files(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return daily store totals for the current orders in the export files."""
    job = ExportFileTotals(spark, new_run_path(spark, state_dir, "export-totals"))
    return replay(job, (DataFolder(spark, data_dir).order_exports, "export_id"))


def stream_order_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return one header row per order."""
    data = DataFolder(spark, data_dir)
    return replay(
        OrderTotals(new_run_path(spark, state_dir, "order-totals"), data.stores),
        _get_order_feed(data),
    )


def stream_pos_item_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return POS totals per transaction and item."""
    data = DataFolder(spark, data_dir)
    job = PosItemTotals(
        new_run_path(spark, state_dir, "item-totals"), data.stores, data.products
    )
    return replay(job, _get_pos_feed(data))


def stream_store_day_balance(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compare order revenue with marketplace-tender POS sales, per store and day."""
    data = DataFolder(spark, data_dir)
    job = StoreDayBalance(
        new_run_path(spark, state_dir, "balances"), data.stores, data.products
    )
    return replay(job, _get_order_feed(data), _get_pos_feed(data))


def stream_store_overlap(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return marketplace-tender transactions that share items with each order, within its store and delivery window."""
    data = DataFolder(spark, data_dir)
    job = StoreOverlap(
        new_run_path(spark, state_dir, "store-overlap"), data.stores, data.products
    )
    return replay(job, _get_order_feed(data), _get_pos_feed(data))


def stream_orders_never_rung(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return overdue orders with no marketplace-tender POS line for any of their items in their city."""
    data = DataFolder(spark, data_dir)
    job = OverdueOrderAlerts(
        new_run_path(spark, state_dir, "never-rung"), data.stores, data.products
    )
    return replay(job, _get_order_feed(data), _get_pos_feed(data))


def stream_match_orders(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-04",
    end: str = "2025-03-13",
    state_dir: str | None = None,
) -> DataFrame:
    """Return the live match table for a POS date range."""
    data = DataFolder(spark, data_dir)
    job = LiveMatches(
        new_run_path(spark, state_dir, "live-matches"),
        data.stores,
        data.products,
        start,
        end,
    )
    return replay(job, _get_order_feed(data), _get_pos_feed(data))


def stream_match_revisions(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-04",
    end: str = "2025-03-13",
    state_dir: str | None = None,
) -> DataFrame:
    """Return the change data feed of the live match table: provisional matches, corrections and withdrawals."""
    data = DataFolder(spark, data_dir)
    job = MatchRevisions(
        new_run_path(spark, state_dir, "revisions"),
        data.stores,
        data.products,
        start,
        end,
    )
    return replay(job, _get_order_feed(data), _get_pos_feed(data))
