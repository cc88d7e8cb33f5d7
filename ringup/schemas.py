"""Schemas of the input tables and the match table."""

from collections.abc import Iterable, Mapping

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

Schema = Mapping[str, str]

TOTAL_QTY_TYPE = "decimal(28,4)"
TOTAL_MONEY_TYPE = "decimal(28,2)"
MEAN_TYPE = "decimal(28,8)"

# Matching compares these IDs only for equality, so they may have any of these types. Stored tables use bigint.
ID_COLUMNS = ("order_id", "txn_id", "store_id")
ID_TYPES = (StringType, IntegralType, DecimalType, BinaryType)

ORDER_FIELDS: Schema = {
    "order_id": "bigint",
    "delivery_date": "string",
    "store_id": "bigint",
    "raw_code": "string",
    "qty": "decimal(18,4)",
    "item": "string",
    "is_redelivered": "string",
    "unit_price": "decimal(18,2)",
    "revenue": "decimal(18,2)",
    "fulfilment_type": "string",
}
ORDER_LINES: Schema = {"line_id": "bigint", **ORDER_FIELDS}
ORDER_ARRIVALS: Schema = {"line_id": "bigint", "arrived_at": "timestamp"}
EXPORT_RECORDS: Schema = {"export_id": "bigint", "record_no": "bigint", **ORDER_FIELDS}
ORDER_EXPORTS: Schema = {
    "export_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "body": "string",
}

POS_LINES: Schema = {
    "line_id": "bigint",
    "txn_id": "bigint",
    "pos_date": "date",
    "store_id": "bigint",
    "upc": "string",
    "qty": "decimal(18,4)",
    "net_sales": "decimal(18,2)",
    "product_type": "string",
    "account": "string",
}
POS_FEED: Schema = {**POS_LINES, "posted_at": "timestamp"}

STORES: Schema = {"store_id": "bigint", "city": "string", "division": "string"}
PRODUCTS: Schema = {"upc": "string", "description": "string"}
MATCH_REVIEWS: Schema = {
    "review_id": "bigint",
    "order_id": "bigint",
    "txn_id": "bigint",
    "is_match": "boolean",
    "reviewed_at": "timestamp",
}

MATCHES: Schema = {
    "store_id": "bigint",
    "city": "string",
    "order_id": "bigint",
    "txn_id": "bigint",
    "delivery_date": "date",
    "pos_date": "date",
    "date_diff": "int",
    "tender_flag": "double",
    "order_line_count": "bigint",
    "matched_lines": "bigint",
    "match_ratio": "double",
    "pos_line_count": "double",
    "substituted_count": "bigint",
    "line_count_ratio": "double",
    "order_qty": TOTAL_QTY_TYPE,
    "pos_qty": MEAN_TYPE,
    "qty_abs_diff": "decimal(28,2)",
    "order_sales": TOTAL_MONEY_TYPE,
    "pos_sales": MEAN_TYPE,
}


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table_name: str, missing: Iterable[str]) -> None:
        self.missing = list(missing)
        super().__init__(f"{table_name} lacks the column(s) {', '.join(self.missing)}")


def require_columns(df: DataFrame, schema: Schema, table_name: str) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any columns in ``schema``."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in schema if name not in actual_columns]
    if missing:
        raise SchemaError(table_name, missing)


def with_source_id_types(schema: Schema, df: DataFrame) -> Schema:
    """Return ``schema`` with its ID column types taken from ``df``, where those are in ``ID_TYPES``."""
    source_types = {
        field.name.lower(): field.dataType
        for field in df.schema
        if isinstance(field.dataType, ID_TYPES)
    }
    return {
        name: (
            source_types[name].simpleString()
            if name in ID_COLUMNS and name in source_types
            else dtype
        )
        for name, dtype in schema.items()
    }


def conform(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select and cast the columns in ``schema``, in order, or raise :class:`SchemaError` if any are missing.

    A string ID that cannot be cast to the declared type fails the job with an error naming the column.
    """
    require_columns(df, schema, table_name)
    if df.dtypes == list(schema.items()):
        return df
    source_id_schema = with_source_id_types(schema, df)

    def build_cast_expr(name: str, dtype: str) -> str:
        if source_id_schema[name] != "string" or dtype == "string":
            return f"CAST({name} AS {dtype}) AS {name}"
        error_expr = (
            f"raise_error(concat('{name} must be a whole number here, not ', {name}))"
        )
        return f"coalesce(TRY_CAST({name} AS {dtype}), if({name} IS NULL, NULL, {error_expr})) AS {name}"

    return df.selectExpr(
        *(build_cast_expr(name, dtype) for name, dtype in schema.items())
    )


def conform_keeping_ids(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Like :func:`conform`, but preserve the types and values of the ID columns."""
    return conform(df, with_source_id_types(schema, df), table_name)


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Iterable] = ()
) -> DataFrame:
    """Create a small or empty DataFrame that is embedded in the query plan and needs no Python worker."""
    struct = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
