"""Entry points for scheduled jobs. Each reads ``data_dir`` and resumes from ``state_dir`` or starts with empty state."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ringup.jobs.backfill import DailyBackfill
from ringup.jobs.export_loads import ExportMatchStore, OrderStore
from ringup.jobs.history import ItemReach, MerchandiseHistory
from ringup.jobs.match_table import MatchTable, split_by_posting_time
from ringup.jobs.publish import MatchReport
from ringup.operators import till
from ringup.plans.incremental import classify_pair_changes
from ringup.plans.reconciliation import Reconciliation
from ringup.sources.deliveries import split_into_batches
from ringup.sources.tables import DataFolder
from ringup.storage.state import get_state_path

LATE_CUTOFF = datetime(2025, 3, 9, tzinfo=UTC)


def upsert_order_exports(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the export files in registration order and return the current order lines."""
    store = OrderStore(spark, get_state_path(spark, state_dir, "orders"))
    for batch in split_into_batches(
        DataFolder(spark, data_dir).order_exports, "export_id"
    ):
        store.load(batch)
    return store.lines()


def upsert_export_matches(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Reconcile the export files in registration order and return the current matches."""
    data = DataFolder(spark, data_dir)
    store = ExportMatchStore(
        get_state_path(spark, state_dir, "export-matches"), *data.till_tables
    )
    for batch in split_into_batches(data.order_exports, "export_id"):
        store.load(batch)
    return store.matches()


def backfill_daily_matches(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Backfill and return the matches for every delivery date, each with its own search window."""
    data = DataFolder(spark, data_dir)
    backfill = DailyBackfill(spark, get_state_path(spark, state_dir, "backfill"))
    backfill.run(data.order_lines, *data.till_tables)
    return backfill.matches()


def rematch_after_late_pos(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = LATE_CUTOFF,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply POS lines posted at or after the cutoff to the match table and return how each match changed."""
    data = DataFolder(spark, data_dir)
    on_time_lines, late_lines = split_by_posting_time(data.pos_feed, cutoff)
    table = MatchTable(spark, get_state_path(spark, state_dir, "matches"))
    table.store(
        Reconciliation(data.order_lines, on_time_lines, data.stores, data.products)
    )
    previous_matches = table.read()
    table.apply_late_lines(
        Reconciliation(data.order_lines, *data.till_tables), late_lines
    )
    return classify_pair_changes(previous_matches, table.read())


def publish_match_report(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Publish the match table as CSV partitioned by delivery date and return its control totals."""
    report = MatchReport(spark, get_state_path(spark, state_dir, "report"))
    report.publish(Reconciliation.from_folder(spark, data_dir).passes.final)
    return report.manifest()


def merchandise_lines(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load the cleaned POS history into a date-partitioned table and return its rows."""
    history = MerchandiseHistory(spark, get_state_path(spark, state_dir, "merchandise"))
    history.load(*DataFolder(spark, data_dir).till_tables)
    return history.read()


def approx_item_reach(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate distinct transaction, store and account counts per item from persisted daily summaries."""
    reach = ItemReach(spark, get_state_path(spark, state_dir, "item-reach"))
    reach.summarise(till.merchandise_lines(*DataFolder(spark, data_dir).till_tables))
    return reach.estimate()
