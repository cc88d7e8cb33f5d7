"""Cleaned POS history and daily item summaries, both partitioned by POS date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from ringup.operators.scope import DateRange
from ringup.operators.till import (
    MERCHANDISE_SCHEMA,
    filter_date_window,
    merchandise_lines,
)
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import Schema
from ringup.storage.versioned import VersionedTable

# Sketches with 2**14 registers have about 0.8% relative error and use only a few bytes at low cardinality.
SKETCH_BITS = 14
REACH_COLUMNS = {"txn": "txn_id", "store": "store_id", "account": "account"}
ITEM_DAYS_SCHEMA: Schema = {
    "pos_date": "date",
    "upc": "string",
    "line_count": "bigint",
    **{f"{name}_sketch": "binary" for name in REACH_COLUMNS},
}


def _open_pos_date_table(
    spark: SparkSession, path: str, schema: Schema
) -> VersionedTable:
    return VersionedTable(
        spark, path, schema, key=["pos_date"], partition_by=["pos_date"]
    )


class MerchandiseHistory:
    """Stores the merchandise lines for all loaded dates. Lines with a null date get their own partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = _open_pos_date_table(spark, path, MERCHANDISE_SCHEMA)

    def load(
        self,
        pos_lines: DataFrame,
        stores: DataFrame,
        products: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        """Overwrite the partitions for the dates in ``pos_lines``, which must contain all lines for those dates."""
        merchandise = merchandise_lines(pos_lines, stores, products, rules)
        partition_dates = pos_lines.select(col("pos_date").cast("date")).distinct()
        self._table.replace(
            self._table.next_version, merchandise, clear=partition_dates
        )

    def read(self) -> DataFrame:
        """Return the stored lines."""
        return self._table.read()


class ItemReach:
    """Stores HyperLogLog sketches per item and date, for approximate distinct counts over any date range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = _open_pos_date_table(spark, path, ITEM_DAYS_SCHEMA)

    def summarise(self, merchandise: DataFrame) -> None:
        """Overwrite the summaries for the dates in ``merchandise``."""
        # Hash the values first: sketches ignore empty strings, but an empty string is a valid account.
        sketches = (
            hll_sketch_agg(
                when(isnotnull(column), xxhash64(column)), SKETCH_BITS
            ).alias(f"{name}_sketch")
            for name, column in REACH_COLUMNS.items()
        )
        item_days = merchandise.filter(isnotnull("upc")).groupBy("pos_date", "upc")
        self._table.replace(
            self._table.next_version,
            item_days.agg(count("*").alias("line_count"), *sketches),
        )

    def estimate(self, date_range: DateRange | None = None) -> DataFrame:
        """Estimate distinct transaction, store and account counts per item using only the stored summaries."""
        summaries = (
            self._table.read()
            if date_range is None
            else filter_date_window(self._table.read(), date_range)
        )
        counts = (
            hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
            for name in REACH_COLUMNS
        )
        return summaries.groupBy("upc").agg(
            F.sum("line_count").alias("line_count"), *counts
        )
