"""A persisted match table that is updated incrementally with late-arriving POS lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringup.operators.till import filter_date_window
from ringup.plans.incremental import rematch
from ringup.plans.reconciliation import Reconciliation
from ringup.schemas import MATCHES
from ringup.storage.versioned import VersionedTable


def split_by_posting_time(
    pos_feed: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split POS lines into those posted before the cutoff and those posted at or after it."""
    is_on_time = col("posted_at") < lit(cutoff)
    return pos_feed.filter(is_on_time), pos_feed.filter(~is_on_time)


class MatchTable:
    """A versioned table of the matches for one order export."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, MATCHES, key=["order_id"])

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes to the table do not affect it."""
        return self._table.read()

    def store(self, run: Reconciliation) -> None:
        """Overwrite the table with the result of a full run."""
        self._table.rewrite(self._table.next_version, run.passes.final)

    def apply_late_lines(self, run: Reconciliation, late_lines: DataFrame) -> None:
        """Insert, update and delete rows so that the table equals the result of ``run``.

        Unless there are many late lines, only the orders they can affect are rematched and rewritten.

        Args:
            run: The stored run's orders and settings, with a POS history that includes the late lines.
            late_lines: The POS lines missing from the stored run. Replaying lines is safe.
        """
        empty_order_changes = run.cleaned_lines.limit(0)
        in_window_lines = filter_date_window(late_lines, run.window)
        update = rematch(
            run.cleaned_lines,
            run.searched_lines,
            self.read(),
            empty_order_changes,
            in_window_lines,
            run.rules,
        )
        self._table.replace(
            self._table.next_version, update.matches, clear=update.order_ids
        )
