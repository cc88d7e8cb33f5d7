"""Row and DataFrame factories for small test inputs. All names, card numbers and data errors are synthetic."""

import csv
import io
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ringup import schemas
from ringup.plans.reconciliation import Reconciliation
from ringup.sources.order_table import DEFAULT_MARKETPLACE, HEADERS

BASE_DATE = date(2025, 3, 6)
MARKETPLACE_CARD = "5391xxxx0001"
OTHER_CARD = "4000xxxx0002"
STORES = [(1, "Alder", "N"), (2, "Alder", "N"), (3, "Birch", "S"), (4, "Cedar", "S")]
PRODUCTS = [
    ("4000000001", "WHOLE MILK"),
    ("5002", "DARK COFFEE BEANS"),
    ("6000", "Crv 5 cents"),
]
CSV_HEADER = ",".join(HEADERS.values()).format(marketplace=DEFAULT_MARKETPLACE)


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def moment(hours: int) -> datetime:
    return datetime(
        BASE_DATE.year, BASE_DATE.month, BASE_DATE.day, tzinfo=UTC
    ) + timedelta(hours=hours)


def make_order_line(
    order_id: int | None, raw_code: str | None, **overrides: object
) -> dict:
    """Build an order export line, defaulting to one unit at 1.00 in store 1."""
    return {
        "order_id": order_id,
        "delivery_date": str(BASE_DATE),
        "store_id": 1,
        "raw_code": raw_code,
        "qty": 1,
        "item": "goods",
        "is_redelivered": "false",
        "unit_price": 1,
        "revenue": 1,
        "fulfilment_type": "Ordered Item",
        **overrides,
    }


def make_pos_line(txn_id: int | None, upc: str | None, **overrides: object) -> dict:
    """Build a POS line, defaulting to one unit at 1.00 in store 1, paid with marketplace tender."""
    return {
        "txn_id": txn_id,
        "pos_date": BASE_DATE,
        "store_id": 1,
        "upc": upc,
        "qty": 1,
        "net_sales": 1,
        "product_type": "Item",
        "account": MARKETPLACE_CARD,
        "posted_at": moment(12),
        **overrides,
    }


def make_csv_body(lines: Iterable[dict]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([line[column] for column in HEADERS] for line in lines)
    return f"{CSV_HEADER}\n{buffer.getvalue()}"


def make_export(
    export_id: int,
    body: str | list[dict] | None,
    hour: int = 0,
    name: str = "orders.csv",
) -> dict:
    text = make_csv_body(body) if isinstance(body, list) else body
    return {
        "export_id": export_id,
        "file_name": name,
        "received_at": moment(hour),
        "body": text,
    }


def table(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame, defaulting ``line_id`` to the row number and converting decimal columns exactly."""

    def to_values(row_number: int, row: dict | tuple) -> list:
        values = (
            row
            if isinstance(row, tuple)
            else [{"line_id": row_number, **row}[column] for column in schema]
        )
        return [
            (
                Decimal(str(value))
                if value is not None and data_type.startswith("decimal")
                else value
            )
            for value, data_type in zip(values, schema.values(), strict=True)
        ]

    return schemas.create_local_df(
        spark,
        schema,
        (to_values(row_number, row) for row_number, row in enumerate(rows, 1)),
    )


def order_lines(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.ORDER_LINES, rows)


def order_exports(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.ORDER_EXPORTS, rows)


def pos_lines(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.POS_FEED, rows)


def create_dimension_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return table(spark, schemas.STORES, STORES), table(
        spark, schemas.PRODUCTS, PRODUCTS
    )


def till_tables(
    spark: SparkSession, rows: Iterable[dict]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return pos_lines(spark, rows), *create_dimension_tables(spark)


def build_reconciliation(
    spark: SparkSession,
    orders: Iterable[dict],
    pos_rows: Iterable[dict],
    **settings: object,
) -> Reconciliation:
    return Reconciliation(
        order_lines(spark, orders), *till_tables(spark, pos_rows), **settings
    )
