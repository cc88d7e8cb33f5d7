"""Streaming ingestion of the POS feed and export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, lit

from ringup.functions.aggregates import money_sum
from ringup.functions.dates import utc_day
from ringup.jobs.export_loads import LoadBatch, OrderStore
from ringup.operators import orders
from ringup.operators.joins import add_to_totals
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import ORDER_EXPORTS, POS_FEED, TOTAL_MONEY_TYPE, Schema
from ringup.sources.order_table import DEFAULT_MARKETPLACE
from ringup.storage.versioned import VersionedTable
from ringup.streaming.job import StreamJob

STORE_DAY_KEY_SCHEMA: Schema = {"store_id": "bigint", "delivery_date": "date"}
STORE_DAY_TOTALS_SCHEMA: Schema = {
    "order_count": "bigint",
    "line_count": "bigint",
    "substituted_lines": "bigint",
    "revenue": TOTAL_MONEY_TYPE,
}


class PosIngest(StreamJob):
    """Writes each POS line exactly once: to history, or to quarantine if its transaction, date or store is null."""

    feeds = {"pos_lines": POS_FEED}

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.history = VersionedTable(
            spark, f"{path}/history", POS_FEED, partition_by=["pos_date"]
        )
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", POS_FEED)

    def transform(self, pos_lines_df: DataFrame) -> DataFrame:
        return pos_lines_df.dropDuplicates(["line_id"])

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        is_valid = isnotnull("txn_id") & isnotnull("pos_date") & isnotnull("store_id")
        batch_df.persist()
        try:
            self.history.append(version, batch_df.filter(is_valid))
            self.quarantine.append(version, batch_df.filter(~is_valid))
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Aggregate lines, late lines (posted on a later UTC day) and net sales by destination, store and day."""
        history_df = self.history.read().withColumn("destination", lit("history"))
        quarantine_df = self.quarantine.read().withColumn(
            "destination", lit("quarantine")
        )
        return (
            history_df.unionByName(quarantine_df)
            .groupBy("destination", "store_id", "pos_date")
            .agg(
                count("*").alias("line_count"),
                count_if(utc_day(col("posted_at")) > col("pos_date")).alias(
                    "late_lines"
                ),
                money_sum("net_sales").alias("net_sales"),
            )
        )


class OrderStoreWithTotals(OrderStore):
    """Maintains the current order lines and their totals per store and delivery date."""

    def __init__(
        self, spark: SparkSession, path: str, rules: MatchRules, marketplace: str
    ) -> None:
        super().__init__(spark, path, marketplace)
        self._rules = rules
        self._totals = VersionedTable(
            spark,
            f"{path}/totals",
            {**STORE_DAY_KEY_SCHEMA, **STORE_DAY_TOTALS_SCHEMA},
            key=[*STORE_DAY_KEY_SCHEMA],
        )

    def totals(self) -> DataFrame:
        """Return the totals of all current order lines that pass the filter rules."""
        return self._finished(self._totals).filter("line_count > 0")

    def _contribution(self, records_df: DataFrame, sign: int) -> DataFrame:
        filtered_df = (
            orders.filter_order_lines(records_df, self._rules)
            .transform(orders.parse_dates, "delivery_date")
            .transform(orders.flag_substitutions, self._rules)
        )
        return filtered_df.groupBy(*STORE_DAY_KEY_SCHEMA).agg(
            (count_distinct("order_id") * sign).alias("order_count"),
            (count("*") * sign).alias("line_count"),
            (count_if(col("substituted") == 1) * sign).alias("substituted_lines"),
            (money_sum("revenue") * sign).alias("revenue"),
        )

    def _merge(self, load: LoadBatch) -> None:
        # Orders are replaced in full, so even the distinct order count can be updated incrementally.
        super()._merge(load)
        superseded_df = self._lines.read(before=load.version).join(
            load.won, "order_id", "left_semi"
        )
        deltas_df = self._contribution(load.winning(load.records), 1).union(
            self._contribution(superseded_df, -1)
        )
        self._totals.replace(
            load.version,
            add_to_totals(
                self._totals.read(before=load.version),
                deltas_df,
                [*STORE_DAY_KEY_SCHEMA],
            ),
        )


class ExportFileTotals(StreamJob):
    """Maintains daily store totals, retracting the lines superseded by a corrected file."""

    feeds = {"order_exports": ORDER_EXPORTS}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: MatchRules = DEFAULT_RULES,
        marketplace: str = DEFAULT_MARKETPLACE,
    ) -> None:
        super().__init__(spark, path)
        self.store = OrderStoreWithTotals(spark, path, rules, marketplace)

    def transform(self, exports_df: DataFrame) -> DataFrame:
        return exports_df

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        """Load the micro-batch. The order store skips already processed files, so no batch ID is needed."""
        self.store.load(batch_df)

    def result(self) -> DataFrame:
        return self.store.totals()
