"""Backfill matches for historical orders, using a separate search window for each delivery date."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, min_by, unix_date

from ringup.operators.joins import with_group_totals
from ringup.operators.orders import clean_order_lines
from ringup.operators.runs import RUN_ID_COLUMN
from ringup.operators.scope import search_window
from ringup.operators.till import conform_pos_tables
from ringup.plans.batches import match_runs
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import MATCHES, ORDER_LINES, conform, create_local_df
from ringup.storage.scratch import materialize, scratch_step
from ringup.storage.versioned import VersionedTable

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "batch_date"


class DailyBackfill:
    """Backfills a match table partitioned by ``batch_date``, the delivery date of an order's first line."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._matches = VersionedTable(
            spark,
            f"{path}/matches",
            {PARTITION_COLUMN: "date", **MATCHES},
            key=[PARTITION_COLUMN],
            partition_by=[PARTITION_COLUMN],
        )
        self._days = VersionedTable(
            spark, f"{path}/finished_days", {PARTITION_COLUMN: "date"}
        )

    def matches(self) -> DataFrame:
        """Return the matches for all completed dates."""
        return self._matches.read(before=self._days.next_version)

    def finished_days(self) -> DataFrame:
        """Return the completed dates, including those with no matches."""
        return self._days.read().distinct()

    def run(
        self,
        order_lines: DataFrame,
        pos_lines: DataFrame,
        stores: DataFrame,
        products: DataFrame,
        redo: Iterable[date] = (),
        days_per_step: int = 31,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        """Reconcile all pending dates.

        Args:
            redo: Completed dates to reprocess. Only their rows are overwritten.
            days_per_step: Number of dates processed per scan of the POS history. Each date is still
                an independent run, and an interruption loses at most one step.
        """
        pos_tables = conform_pos_tables(pos_lines, stores, products)
        cleaned_orders = clean_order_lines(
            conform(order_lines, ORDER_LINES, "order_lines"), pos_tables[1], rules
        )
        batch_date = min_by("delivery_date", "line_id").alias(RUN_ID_COLUMN)
        batched_lines = with_group_totals(
            cleaned_orders.filter(isnotnull("order_id")).drop("item"),
            ["order_id"],
            batch_date,
        )
        batched_lines = materialize(batched_lines.filter(isnotnull(RUN_ID_COLUMN)))

        unprocessed_dates = (
            batched_lines.select(col(RUN_ID_COLUMN).alias(PARTITION_COLUMN))
            .distinct()
            .join(self._days.read(), PARTITION_COLUMN, "left_anti")
        )
        rerun_dates = create_local_df(
            batched_lines.sparkSession,
            {PARTITION_COLUMN: "date"},
            ([day] for day in redo),
        )
        pending_dates = materialize(unprocessed_dates.union(rerun_dates).distinct())

        epoch_days = sorted(
            epoch_day
            for (epoch_day,) in pending_dates.select(
                unix_date(PARTITION_COLUMN)
            ).collect()
        )
        for start in range(0, len(epoch_days), days_per_step):
            step_days = epoch_days[start : start + days_per_step]
            dates = pending_dates.filter(unix_date(PARTITION_COLUMN).isin(step_days))
            lines = batched_lines.filter(unix_date(RUN_ID_COLUMN).isin(step_days))
            with scratch_step(batched_lines.sparkSession):
                self._reconcile(dates, lines, pos_tables, rules)
            logger.info(
                "finished %d of %d days", start + len(step_days), len(epoch_days)
            )

    def _reconcile(
        self,
        dates: DataFrame,
        lines: DataFrame,
        pos_tables: tuple[DataFrame, ...],
        rules: MatchRules,
    ) -> None:
        windows = search_window(
            dates.select(
                col(PARTITION_COLUMN).alias(RUN_ID_COLUMN),
                col(PARTITION_COLUMN).alias("delivery_date"),
            ),
            rules,
        )
        matches = match_runs(lines, windows, *pos_tables, rules).withColumnRenamed(
            RUN_ID_COLUMN, PARTITION_COLUMN
        )
        # Commit the dates last. Until then their matches are invisible to readers, and a restart rewrites them.
        version = self._days.next_version
        self._matches.replace(version, matches, clear=dates)
        self._days.append(version, dates)
