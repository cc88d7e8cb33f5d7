"""Running totals held in Spark's state store. Each batch writes only the rows that it changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from ringup import schemas
from ringup.functions.aggregates import money_sum, first_line_values
from ringup.operators import orders, till
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import TOTAL_MONEY_TYPE, TOTAL_QTY_TYPE, Schema, conform
from ringup.storage.versioned import VersionedTable
from ringup.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table.

    Attributes:
        columns: The schema of the output table.
        key: The primary key columns.
    """

    output_mode = "update"
    columns: Schema
    key: tuple[str, ...]

    def __init__(
        self, path: str, stores: DataFrame, rules: MatchRules = DEFAULT_RULES
    ) -> None:
        super().__init__(stores.sparkSession, path)
        self._stores = conform(stores, schemas.STORES, "stores")
        self._rules = rules
        self._table = VersionedTable(
            self.spark, f"{path}/totals", self.columns, self.key
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        self._table.replace(version, batch)

    def result(self) -> DataFrame:
        return self._table.read()


class OrderTotals(RunningTotals):
    """Maintains one header row per order, even when its lines arrive out of order."""

    feeds = {"order_lines": schemas.ORDER_LINES}
    columns = orders.ORDER_HEADERS_SCHEMA
    key = ("order_id",)

    def transform(self, order_lines: DataFrame) -> DataFrame:
        lines = orders.clean_order_lines(order_lines, self._stores, self._rules).filter(
            isnotnull("order_id")
        )
        # Streaming aggregations do not support distinct counts. Union in one row per distinct order and
        # UPC and count those instead, so an order's aggregation state does not grow with its UPCs.
        distinct_upcs = orders.order_codes(lines)
        return (
            lines.drop("upc")
            .unionByName(distinct_upcs, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                *first_line_values("store_id", "city", "delivery_date"),
                count("upc").alias("item_count"),
                *orders.order_total_exprs(),
            )
        )


class PosRunningTotals(RunningTotals):
    """Running totals that need the product table to distinguish merchandise from charges."""

    def __init__(
        self,
        path: str,
        stores: DataFrame,
        products: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(path, stores, rules)
        self._products = conform(products, schemas.PRODUCTS, "products")


class PosItemTotals(PosRunningTotals):
    """Maintains POS totals per transaction and item."""

    feeds = {"pos_lines": schemas.POS_LINES}
    columns = {
        "txn_id": "bigint",
        "upc": "string",
        "pos_line_count": "bigint",
        "pos_qty": TOTAL_QTY_TYPE,
        "pos_sales": TOTAL_MONEY_TYPE,
        "tender_lines": "bigint",
        "first_line_id": "bigint",
        "city": "string",
        "pos_date": "date",
    }
    key = ("txn_id", "upc")

    def transform(self, pos_lines: DataFrame) -> DataFrame:
        return (
            till.keep_merchandise(
                pos_lines.dropna(subset=self.key), self._products, self._rules
            )
            .dropDuplicates(["line_id"])
            .groupBy(*self.key)
            .agg(
                count("*").alias("pos_line_count"),
                F.sum("qty").alias("pos_qty"),
                F.sum("net_sales").alias("pos_sales"),
                F.sum("tender_flag").alias("tender_lines"),
                F.min("line_id").alias("first_line_id"),
                *first_line_values("store_id", "pos_date"),
            )
            .transform(till.attach_pos_store, self._stores)
        )


class StoreDayBalance(PosRunningTotals):
    """Maintains order revenue, marketplace-tender POS sales and their difference, per store and day."""

    feeds = {"order_lines": schemas.ORDER_LINES, "pos_lines": schemas.POS_LINES}
    columns = {
        "store_id": "bigint",
        "business_date": "date",
        "order_rows": "bigint",
        "tender_rows": "bigint",
        "order_revenue": TOTAL_MONEY_TYPE,
        "tender_sales": TOTAL_MONEY_TYPE,
        "balance": TOTAL_MONEY_TYPE,
    }
    key = ("store_id", "business_date")

    def transform(self, order_lines: DataFrame, pos_lines: DataFrame) -> DataFrame:
        valid_order_lines = orders.parse_dates(
            orders.filter_order_lines(order_lines, self._rules), "delivery_date"
        )
        merchandise = till.keep_merchandise(pos_lines, self._products, self._rules)
        tender_lines = till.tender_lines(merchandise).dropDuplicates(["line_id"])
        entries = valid_order_lines.selectExpr(
            "store_id", "delivery_date AS business_date", "revenue"
        ).unionByName(
            tender_lines.selectExpr(
                "store_id", "pos_date AS business_date", "net_sales"
            ),
            allowMissingColumns=True,
        )
        return (
            entries.dropna(subset=self.key)
            .groupBy(*self.key)
            .agg(
                count_if(isnull("net_sales")).alias("order_rows"),
                count("net_sales").alias("tender_rows"),
                money_sum("revenue").alias("order_revenue"),
                money_sum("net_sales").alias("tender_sales"),
            )
            .withColumn("balance", col("order_revenue") - col("tender_sales"))
        )
