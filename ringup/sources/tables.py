"""Readers for input tables stored in files or in the catalog."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ringup import schemas
from ringup.schemas import conform, conform_keeping_ids
from ringup.session import map_concurrently

CATALOG_PREFIX = "table:"


def read_table(
    spark: SparkSession, source: str, file_format: str = "parquet", **columns: str
) -> DataFrame:
    """Read the files at a path, or a catalog table specified as ``table:database.name``.

    Args:
        columns: SQL expressions for schema columns that the source names or stores differently, such as
            ``txn_id="receipt_no"`` or ``pos_date="to_date(rung_at)"``.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    else:
        df = spark.read.load(source, format=file_format, header=True)
    return (
        df.withColumns({name: expr(sql) for name, sql in columns.items()})
        if columns
        else df
    )


def read_pos_lines(
    spark: SparkSession, source: str, file_format: str = "parquet", **columns: str
) -> DataFrame:
    """Read the POS history. Partition the source by ``pos_date`` so a run scans only the dates it needs."""
    return conform_keeping_ids(
        read_table(spark, source, file_format, **columns),
        schemas.POS_LINES,
        "pos_lines",
    )


def read_stores(
    spark: SparkSession, source: str, file_format: str = "parquet", **columns: str
) -> DataFrame:
    """Read the store table, which has one row per store."""
    return conform_keeping_ids(
        read_table(spark, source, file_format, **columns), schemas.STORES, "stores"
    )


def read_products(
    spark: SparkSession, source: str, file_format: str = "parquet", **columns: str
) -> DataFrame:
    """Read the product table, which has one row per POS code."""
    return conform(
        read_table(spark, source, file_format, **columns), schemas.PRODUCTS, "products"
    )


class DataFolder:
    """A directory that stores each input table as ``<name>.parquet``. Schemas are validated on first access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def source(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.path}/{table_name}.parquet"

    def _open(self, table_name: str, schema: schemas.Schema) -> DataFrame:
        return conform_keeping_ids(
            read_table(self.spark, self.source(table_name)), schema, table_name
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._open("order_lines", schemas.ORDER_LINES)

    @cached_property
    def order_feed(self) -> DataFrame:
        """The order lines with their arrival timestamps, where recorded."""
        return self.order_lines.join(
            self._open("order_line_arrivals", schemas.ORDER_ARRIVALS), "line_id", "left"
        )

    @cached_property
    def pos_lines(self) -> DataFrame:
        return read_pos_lines(self.spark, self.source("pos_lines"))

    @cached_property
    def pos_feed(self) -> DataFrame:
        """The POS lines with their posting timestamps."""
        return self._open("pos_lines", schemas.POS_FEED)

    @cached_property
    def stores(self) -> DataFrame:
        return read_stores(self.spark, self.source("stores"))

    @cached_property
    def products(self) -> DataFrame:
        return read_products(self.spark, self.source("products"))

    @cached_property
    def order_exports(self) -> DataFrame:
        return self._open("order_exports", schemas.ORDER_EXPORTS)

    @cached_property
    def match_reviews(self) -> DataFrame:
        return self._open("match_reviews", schemas.MATCH_REVIEWS)

    @property
    def till_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The retailer's tables: POS lines, stores and products. Their files are listed concurrently."""
        return tuple(
            map_concurrently(
                self.spark, partial(getattr, self), ["pos_lines", "stores", "products"]
            )
        )
