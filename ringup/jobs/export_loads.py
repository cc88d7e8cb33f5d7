"""Incremental loads of new, resent and corrected export files.

Each order is taken entirely from the most recently received accepted file that contains it, with
the highest ``export_id`` breaking ties. The result is independent of load order.
"""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct

from ringup.plans.batches import match_export_records
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import EXPORT_RECORDS, MATCHES, ORDER_EXPORTS, Schema, conform
from ringup.sources.exports import (
    CHECKED_EXPORTS_SCHEMA,
    check_order_exports,
    read_order_csv,
    filter_rejected_exports,
)
from ringup.sources.order_table import DEFAULT_MARKETPLACE
from ringup.storage.scratch import materialize, scratch_step
from ringup.storage.versioned import VersionedTable

LATEST_EXPORTS_SCHEMA: Schema = {
    "order_id": "bigint",
    "received_at": "timestamp",
    "export_id": "bigint",
    "versions": "bigint",
}


class LoadBatch(NamedTuple):
    """A batch of newly ingested files.

    Attributes:
        version: The version to write in every table.
        records: The records of the accepted files.
        won: The ``order_id`` and ``export_id`` of the orders whose latest export is in this batch.
    """

    version: int
    records: DataFrame
    won: DataFrame

    def winning(self, df: DataFrame) -> DataFrame:
        """Filter to rows that come from their order's latest export."""
        return df.join(self.won, ["export_id", "order_id"], "left_semi")


class ExportStore(ABC):
    """Ingests each file once and tracks the latest export for each order.

    The file manifest is committed last, and all tables are read as of its version. A partial load
    is therefore invisible to readers, and the next load overwrites it.
    """

    def __init__(
        self, spark: SparkSession, path: str, marketplace: str = DEFAULT_MARKETPLACE
    ) -> None:
        self._marketplace = marketplace
        self._files = VersionedTable(spark, f"{path}/files", CHECKED_EXPORTS_SCHEMA)
        self._winners = VersionedTable(
            spark, f"{path}/winners", LATEST_EXPORTS_SCHEMA, key=["order_id"]
        )

    def files(self) -> DataFrame:
        """Return all ingested files with their status."""
        return self._files.read()

    def refused(self) -> DataFrame:
        """Return the rejected files with their rejection reason."""
        return filter_rejected_exports(self.files())

    def load(self, exports: DataFrame) -> None:
        """Merge the files that have not been ingested yet."""
        unprocessed_exports = conform(exports, ORDER_EXPORTS, "order_exports").join(
            self.files(), "export_id", "left_anti"
        )
        with scratch_step(exports.sparkSession):
            new_exports = materialize(unprocessed_exports.dropDuplicates(["export_id"]))
            if not new_exports.isEmpty():
                self._take_up(new_exports, self._files.next_version)

    def _take_up(self, new_exports: DataFrame, version: int) -> None:
        records = materialize(read_order_csv(new_exports, self._marketplace))
        latest_exports = self._winners.replace(
            version, self._elect_winners(new_exports, records, version)
        )
        self._merge(
            LoadBatch(
                version,
                records,
                latest_exports.join(new_exports, "export_id", "left_semi"),
            )
        )
        self._files.append(version, check_order_exports(new_exports, self._marketplace))

    def _elect_winners(
        self, new_exports: DataFrame, records: DataFrame, version: int
    ) -> DataFrame:
        order_export_pairs = records.select("order_id", "export_id").dropna().distinct()
        candidates = order_export_pairs.join(
            new_exports.select("export_id", "received_at"), "export_id"
        ).withColumn("versions", lit(1))
        previous_latest = self._winners.read(before=version).join(
            order_export_pairs, "order_id", "left_semi"
        )
        return (
            candidates.unionByName(previous_latest)
            .groupBy("order_id")
            .agg(
                F.max(struct("received_at", "export_id")).alias("file"),
                F.sum("versions").alias("versions"),
            )
            .select("order_id", "file.*", "versions")
        )

    def _finished(self, table: VersionedTable) -> DataFrame:
        return table.read(before=self._files.next_version)

    @abstractmethod
    def _merge(self, batch: LoadBatch) -> None:
        """Merge the batch into the subclass's tables at the batch's version."""


class OrderStore(ExportStore):
    """Maintains the current lines of every order."""

    def __init__(
        self, spark: SparkSession, path: str, marketplace: str = DEFAULT_MARKETPLACE
    ) -> None:
        super().__init__(spark, path, marketplace)
        self._lines = VersionedTable(
            spark, f"{path}/lines", EXPORT_RECORDS, key=["order_id"]
        )
        self._quarantine = VersionedTable(spark, f"{path}/quarantine", EXPORT_RECORDS)

    def lines(self) -> DataFrame:
        """Return the current lines with ``versions``, the number of files that contained their order."""
        versions = self._finished(self._winners).select("order_id", "versions")
        return (
            self._finished(self._lines)
            .join(versions, "order_id")
            .select(*EXPORT_RECORDS, "versions")
        )

    def quarantined(self) -> DataFrame:
        """Return the records with a null ``order_id``."""
        return self._finished(self._quarantine)

    def _merge(self, batch: LoadBatch) -> None:
        self._lines.replace(batch.version, batch.winning(batch.records))
        self._quarantine.append(batch.version, batch.records.filter(isnull("order_id")))


class ExportMatchStore(ExportStore):
    """Maintains the current matches of every order, computed from its latest export."""

    def __init__(
        self,
        path: str,
        pos_lines: DataFrame,
        stores: DataFrame,
        products: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
        marketplace: str = DEFAULT_MARKETPLACE,
    ) -> None:
        spark = pos_lines.sparkSession
        super().__init__(spark, path, marketplace)
        self._till_tables = (pos_lines, stores, products)
        self._rules = rules
        schema = {"export_id": "bigint", **MATCHES}
        self._matches = VersionedTable(
            spark, f"{path}/matches", schema, key=["order_id"]
        )

    def matches(self) -> DataFrame:
        """Return the match table with the source ``export_id`` as its first column."""
        return self._finished(self._matches)

    def _merge(self, batch: LoadBatch) -> None:
        # Reconcile the whole file, because superseded orders still affect its search window and cities.
        export_records = batch.records.join(batch.won, "export_id", "left_semi")
        matches = match_export_records(export_records, *self._till_tables, self._rules)
        self._matches.replace(batch.version, batch.winning(matches), clear=batch.won)
