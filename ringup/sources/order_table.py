"""Parse a marketplace export, from a CSV file or an existing DataFrame, into the order line schema."""

import csv
import logging
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, FractionalType

from ringup.functions.codes import without_leading_zeros
from ringup.functions.text import any_of
from ringup.schemas import ID_TYPES, ID_COLUMNS, ORDER_FIELDS, SchemaError
from ringup.storage.scratch import materialize

logger = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"
NULL_STRINGS = ("", "NA")
HEADER_STRIP_PATTERN = "[^A-Za-z0-9]"
DEFAULT_MARKETPLACE = "Marketplace"
# Maximum number of lines a header can span when column names contain quoted line breaks.
MAX_HEADER_LINES = 50

# Maps each order column to its export header. Two headers are prefixed with the marketplace name.
HEADERS = {
    "order_id": "Order ID",
    "delivery_date": "Delivery Date",
    "store_id": "Store Location",
    "raw_code": "UPC/PLU",
    "qty": "Qty",
    "item": "Item",
    "is_redelivered": "Is Redelivered",
    "unit_price": "{marketplace} Online Price",
    "revenue": "{marketplace} Online Revenue",
    "fulfilment_type": "Fulfilled Item Type",
}


def header_key(header: str) -> str:
    """Normalize a header to lowercase letters and digits, so that "Order ID" matches "ORDER_ID"."""
    return re.sub(HEADER_STRIP_PATTERN, "", header).lower()


def get_header_keys(marketplace: str = DEFAULT_MARKETPLACE) -> dict[str, str]:
    """Return the normalized header required for each order column."""
    return {
        column: header_key(header.format(marketplace=marketplace))
        for column, header in HEADERS.items()
    }


def cast_order_field(column: str, value: Column) -> Column:
    """Cast a value to the order column's schema type, returning null if it is malformed or overflows."""
    typed_value = value.try_cast(ORDER_FIELDS[column])
    return lower(typed_value) if column == "is_redelivered" else typed_value


def _nullify_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_STRINGS), text)


def parse_csv_field(column: str, text: Column) -> Column:
    """Parse an unquoted CSV field into a typed order column."""
    value = _nullify_missing(text)
    return cast_order_field(
        column, without_leading_zeros(value) if column == "raw_code" else value
    )


def _cast_loaded_field(column: str, source_type: DataType) -> Column:
    value = col(column)
    if column in ID_COLUMNS and isinstance(source_type, ID_TYPES):
        return value
    if column == "raw_code" and isinstance(source_type, FractionalType):
        # A long code inferred as floating point would use scientific notation if cast directly to string.
        value = value.try_cast("decimal(38,0)")
    return cast_order_field(column, value)


def _resolve_columns(
    export_df: DataFrame, headers: Sequence[str], source_name: str, marketplace: str
) -> DataFrame:
    """Select the order columns by export header or schema name, generating ``line_id`` if it is absent."""
    header_keys = [header_key(header) for header in headers]
    positional_df = export_df.toDF(
        *(f"c{position}" for position in range(len(header_keys)))
    )

    def find_column(*candidate_keys: str) -> Column | None:
        return next(
            (
                col(f"c{header_keys.index(key)}")
                for key in candidate_keys
                if key in header_keys
            ),
            None,
        )

    resolved = {
        column: find_column(key, header_key(column))
        for column, key in get_header_keys(marketplace).items()
    }
    missing = [column for column, value in resolved.items() if value is None]
    if missing:
        raise SchemaError(
            source_name,
            (HEADERS[column].format(marketplace=marketplace) for column in missing),
        )
    line_id = find_column("lineid")
    return positional_df.select(
        (
            monotonically_increasing_id() if line_id is None else line_id.cast("bigint")
        ).alias("line_id"),
        *(value.alias(column) for column, value in resolved.items()),
    )


def load_order_table(
    export_df: DataFrame, marketplace: str = DEFAULT_MARKETPLACE
) -> DataFrame:
    """Conform an export loaded with its original headers and inferred types to the order schema.

    ID columns keep their type unless they were inferred as floating point.

    Raises:
        SchemaError: A required column is missing. Extra columns and column order are ignored.
    """
    resolved_df = _resolve_columns(
        export_df, export_df.columns, "the export", marketplace
    )
    fields = (
        _cast_loaded_field(column, resolved_df.schema[column].dataType).alias(column)
        for column in ORDER_FIELDS
    )
    return resolved_df.select("line_id", *fields)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    try:
        lines = spark.read.text(path).filter("value != ''").head(MAX_HEADER_LINES)
        return next(csv.reader(line for (line,) in lines), [""])
    except AnalysisException as error:
        raise ValueError(f"cannot read {path}: {error.getCondition()}") from error
    except csv.Error as error:
        raise ValueError(f"cannot read {path}: {error}") from error


def _find_string_id_columns(records_df: DataFrame, path: str) -> list[str]:
    """Return the ID columns with only non-integer values, and warn about columns with mixed values."""
    id_columns = [column for column in ORDER_FIELDS if column in ID_COLUMNS]
    counts = (
        array(
            count(_nullify_missing(col(name))), count(parse_csv_field(name, col(name)))
        )
        for name in id_columns
    )
    string_columns = []
    for column, (non_null_count, integer_count) in zip(
        id_columns, records_df.agg(*counts).first(), strict=True
    ):
        if non_null_count and not integer_count:
            string_columns.append(column)
        elif integer_count < non_null_count:
            logger.warning(
                "%s: %d of %s are not whole numbers and count as missing",
                path,
                non_null_count - integer_count,
                column,
            )
    return string_columns


def read_order_file(
    spark: SparkSession,
    path: str,
    marketplace: str = DEFAULT_MARKETPLACE,
    multi_line: bool = True,
    text_ids: bool = False,
) -> DataFrame:
    """Read one export file of any size as order lines, numbered in file order.

    Empty lines are skipped, and the first record is the header. The file is parsed once and
    materialized in scratch storage.

    Args:
        multi_line: Whether fields may contain line breaks. If false, the file is split across tasks.
        text_ids: Keep all ID columns as strings. If false, only columns with no integer values stay
            strings; in the others, non-integer IDs become null and a warning is logged.

    Raises:
        ValueError: The path is not a readable CSV file, or a required column is missing (SchemaError).
    """
    if not path.lower().endswith(CSV_SUFFIX):
        raise ValueError(f"{path} is not a CSV file")
    headers = _read_header(spark, path)
    # By default, Spark infers the line ending from the first line. Splitting on LF and then
    # stripping the trailing CR also handles files with mixed line endings.
    reader = spark.read.options(escape='"', multiLine=multi_line, lineSep="\n")
    export_df = reader.csv(
        path, ", ".join(f"c{position} string" for position in range(len(headers)))
    )
    stripped_fields = {
        column: regexp_replace(column, r"\r\z", "") for column in ORDER_FIELDS
    }
    resolved_df = _resolve_columns(export_df, headers, path, marketplace).withColumns(
        stripped_fields
    )

    normalized_order_id = lower(regexp_replace("order_id", HEADER_STRIP_PATTERN, ""))
    is_header = normalized_order_id.eqNullSafe(header_key(HEADERS["order_id"]))
    records_df = materialize(
        resolved_df.filter(
            any_of(col(column) != "" for column in ORDER_FIELDS) & ~is_header
        )
    )
    string_columns = (
        ID_COLUMNS if text_ids else _find_string_id_columns(records_df, path)
    )
    fields = {
        name: (
            _nullify_missing(col(name))
            if name in string_columns
            else parse_csv_field(name, col(name))
        )
        for name in ORDER_FIELDS
    }
    return records_df.withColumns(fields)
