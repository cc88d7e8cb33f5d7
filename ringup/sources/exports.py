"""Read, validate and parse export files in bulk. Each row holds one file, with its own header, in ``body``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    struct,
    timestamp_seconds,
    transform,
    try_element_at,
    url_decode,
    when,
    xxhash64,
)

from ringup.functions import csv_text
from ringup.schemas import ORDER_EXPORTS, ORDER_FIELDS, Schema, conform, create_local_df
from ringup.sources.order_table import (
    CSV_SUFFIX,
    DEFAULT_MARKETPLACE,
    HEADER_STRIP_PATTERN,
    parse_csv_field,
    get_header_keys,
)
from ringup.storage.scratch import materialize

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"
CHECKED_EXPORTS_SCHEMA: Schema = {
    "export_id": "bigint",
    "file_name": "string",
    "status": "string",
    "missing_columns": "string",
    "record_count": "bigint",
}


def binary_files_to_exports(files: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source, batch or streaming, to exports.

    The ID is a hash of the path and modification time, so a re-sent file is a new export.
    """
    return files.select(
        xxhash64("path", "modificationTime").alias("export_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").cast("string").alias("body"),
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as a DataFrame of exports."""
    files = spark.read.format("binaryFile").load(path)
    # Spark lists zero-byte files but returns no rows for them, and they must be reported as empty.
    # inputFiles() returns URLs, so normalize them to the format of the path column.
    decoded_url = url_decode(replace("url", lit("+"), lit("%2B")))
    listed_files = create_local_df(
        spark, {"url": "string"}, ([url] for url in files.inputFiles())
    ).select(
        replace(decoded_url, lit(":///"), lit(":/")).alias("path"),
        timestamp_seconds(lit(0)).alias("modificationTime"),
    )
    return binary_files_to_exports(
        files.unionByName(
            listed_files.join(files, "path", "left_anti"), allowMissingColumns=True
        )
    )


def _evaluate_once(*columns: Column) -> Column:
    """Evaluate named columns once per row. Spark would otherwise inline them into every downstream filter."""
    return inline(array(struct(*columns)))


def _normalize_header(field: Column) -> Column:
    return lower(regexp_replace(field, HEADER_STRIP_PATTERN, ""))


def _classify_exports(exports: DataFrame, marketplace: str) -> DataFrame:
    """Add each file's normalized ``header`` keys, validation ``status`` and any ``missing_columns``."""
    header = transform(
        csv_text.split_fields(csv_text.extract_first_record(col("body"))),
        _normalize_header,
    )
    status = (
        when(~lower("file_name").endswith(CSV_SUFFIX), "not_csv")
        .when(isnull("header"), "empty")
        .when(array_size("missing") > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )
    return (
        conform(exports, ORDER_EXPORTS, "order_exports")
        .select("*", _evaluate_once(header.alias("header")))
        .withColumn(
            "missing",
            array_except(lit(list(get_header_keys(marketplace).values())), "header"),
        )
        .withColumn("status", status)
        .withColumn(
            "missing_columns",
            when(col("status") == "missing_columns", array_join("missing", ",")),
        )
    )


def check_order_exports(
    exports: DataFrame, marketplace: str = DEFAULT_MARKETPLACE
) -> DataFrame:
    """Validate each file and return its status: 'accepted', 'not_csv', 'empty' or 'missing_columns'."""
    record_count = array_size(csv_text.records(col("body"))).cast("bigint") - 1
    checked_exports = _classify_exports(exports, marketplace).withColumn(
        "record_count", when(col("status") == ACCEPTED, record_count)
    )
    return checked_exports.select(*CHECKED_EXPORTS_SCHEMA)


def filter_rejected_exports(checked_exports: DataFrame) -> DataFrame:
    """Return the files that failed validation, each with its name and rejection reason."""
    return checked_exports.filter(col("status") != ACCEPTED).drop("record_count")


def quarantine_rejected_exports(
    exports: DataFrame, path: str, marketplace: str = DEFAULT_MARKETPLACE
) -> DataFrame:
    """Write rejected files, with their full contents and rejection reason, to a new directory and return them."""
    rejected_exports = _classify_exports(exports, marketplace).filter(
        col("status") != ACCEPTED
    )
    return materialize(
        rejected_exports.select(*ORDER_EXPORTS, "status", "missing_columns"), path
    )


def log_rejected_exports(rejected_exports: DataFrame) -> None:
    """Log a warning with the name and reason for each rejected file, fetching one partition at a time."""
    reason_expr = concat_ws(" ", "status", "missing_columns")
    for file_name, reason in (
        rejected_exports.select("file_name", reason_expr)
        .hint("rebalance")
        .toLocalIterator()
    ):
        logger.warning("refused %s: %s", file_name, reason)


def read_order_csv(
    exports: DataFrame, marketplace: str = DEFAULT_MARKETPLACE
) -> DataFrame:
    """Parse the accepted files into typed order records, numbered from 1 within each file.

    Records are repartitioned before their fields are parsed, so that one very large
    file does not cause a straggler task.
    """
    positions = array(
        *(
            array_position("header", key)
            for key in get_header_keys(marketplace).values()
        )
    )
    records = (
        _classify_exports(exports, marketplace)
        .filter(col("status") == ACCEPTED)
        .select("export_id", "body", positions.cast("array<int>").alias("positions"))
        .select(
            "export_id",
            "positions",
            posexplode(csv_text.records(col("body"))).alias("place", "record"),
        )
        .filter("place > 0")
        .repartition("export_id", "place")
        .withColumn("fields", csv_text.split_fields(col("record")))
    )
    raw_fields = {
        column: csv_text.unquote(try_element_at("fields", col("positions")[index]))
        for index, column in enumerate(ORDER_FIELDS)
    }
    return records.withColumns(raw_fields).select(
        "export_id",
        col("place").cast("bigint").alias("record_no"),
        _evaluate_once(
            *(
                parse_csv_field(column, col(column)).alias(column)
                for column in ORDER_FIELDS
            )
        ),
    )
