"""Publish the match table as CSV files for a consumer outside the cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from ringup.schemas import MATCHES, TOTAL_MONEY_TYPE, Schema, conform, to_ddl
from ringup.storage.folders import Folder
from ringup.storage.scratch import materialize

MANIFEST_SCHEMA: Schema = {
    "delivery_date": "date",
    "row_count": "bigint",
    "order_count": "bigint",
    "txn_count": "bigint",
    "order_sales": TOTAL_MONEY_TYPE,
    "matched_lines": "bigint",
}
EDITION_PREFIX = "edition-"
PUBLISHED_MARKER = "_PUBLISHED"
SUPERSEDED_MARKER = "_SUPERSEDED"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
# its nullValue is a sentinel that never occurs in the data.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\0",
}


def compute_control_totals(matches: DataFrame) -> DataFrame:
    """Aggregate a match table by delivery date, counting each order's revenue once."""
    per_order = matches.groupBy("delivery_date", "order_id").agg(
        count("*").alias("row_count"),
        F.max("order_sales").alias("order_sales"),
        F.sum("matched_lines").alias("matched_lines"),
    )
    sum_exprs = (
        F.sum(column).alias(column)
        for column in ("row_count", "order_sales", "matched_lines")
    )
    order_totals = per_order.groupBy("delivery_date").agg(
        count("*").alias("order_count"), *sum_exprs
    )
    txn_counts = matches.groupBy("delivery_date").agg(
        count_distinct("txn_id").alias("txn_count")
    )
    return conform(
        order_totals.join(txn_counts, "delivery_date"), MANIFEST_SCHEMA, "manifest"
    )


class MatchReport:
    """A directory of numbered report editions. The latest one with a ``_PUBLISHED`` marker is current.

    An edition contains ``matches``, partitioned by delivery date, and ``manifest``. A new edition
    replaces the previous one atomically, so a consumer never sees a mix of the two. Nothing is
    deleted: replaced editions get a ``_SUPERSEDED`` marker so that a retention job can find them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def publish(self, matches: DataFrame) -> None:
        """Write the data, then control totals computed from the written files, then the markers.

        No new edition is written if the current one already contains exactly these rows.
        """
        matches = materialize(conform(matches, MATCHES, "matches"))
        if not self._holds(matches):
            self._write_edition(matches)
        current_path = self.current_edition()
        for edition in map(self._folder, self._editions()):
            if (
                edition.path != current_path
                and SUPERSEDED_MARKER not in edition.names()
            ):
                edition.add_marker(SUPERSEDED_MARKER)

    def _holds(self, matches: DataFrame) -> bool:
        try:
            published = self.matches()
        except FileNotFoundError:
            return False
        signed_rows = published.withColumn("change", lit(-1)).union(
            matches.withColumn("change", lit(1))
        )
        return (
            signed_rows.groupBy(*MATCHES)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
            .isEmpty()
        )

    def _write_edition(self, matches: DataFrame) -> None:
        editions = self._editions()
        edition_number = int(editions[-1].rpartition("-")[2]) + 1 if editions else 1
        edition_path = f"{self._path}/{EDITION_PREFIX}{edition_number:06}"

        rebalanced = matches.hint("rebalance", "delivery_date")
        rebalanced.write.partitionBy("delivery_date").csv(
            f"{edition_path}/matches", **CSV_OPTIONS
        )
        manifest = compute_control_totals(
            self._read(f"{edition_path}/matches", MATCHES)
        )
        manifest.write.csv(f"{edition_path}/manifest", **CSV_OPTIONS)
        self._folder(edition_path).add_marker(PUBLISHED_MARKER)

    def current_edition(self) -> str:
        """Return the path of the latest published edition."""
        for edition_path in reversed(self._editions()):
            if PUBLISHED_MARKER in self._folder(edition_path).names():
                return edition_path
        raise FileNotFoundError(f"nothing has been published in {self._path}")

    def matches(self) -> DataFrame:
        """Read the published rows."""
        return self._read(f"{self.current_edition()}/matches", MATCHES)

    def manifest(self) -> DataFrame:
        """Read the published control totals."""
        return self._read(f"{self.current_edition()}/manifest", MANIFEST_SCHEMA)

    def _folder(self, path: str) -> Folder:
        return Folder(self._spark.sparkContext, path)

    def _editions(self) -> list[str]:
        names = self._folder(self._path).names()
        return [
            f"{self._path}/{name}" for name in names if name.startswith(EDITION_PREFIX)
        ]

    def _read(self, path: str, schema: Schema) -> DataFrame:
        return self._spark.read.csv(path, to_ddl(schema), **CSV_READ_OPTIONS).select(
            *schema
        )
