"""Queries that return the validated, typed input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ringup.sources import exports
from ringup.sources.tables import DataFolder
from ringup.storage.state import new_run_path


def read_pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the POS lines, conformed to their schema."""
    return DataFolder(spark, data_dir).pos_lines


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store table, conformed to its schema."""
    return DataFolder(spark, data_dir).stores


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the description of each POS code, conformed to the product schema."""
    return DataFolder(spark, data_dir).products


def check_order_exports(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each export file's validation status and rejection reason, and quarantine rejected files."""
    files_df = DataFolder(spark, data_dir).order_exports
    exports.quarantine_rejected_exports(
        files_df, new_run_path(spark, state_dir, "refused-exports")
    )
    return exports.check_order_exports(files_df)


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all valid export files, and log the rejected files."""
    files_df = DataFolder(spark, data_dir).order_exports
    exports.log_rejected_exports(
        exports.filter_rejected_exports(exports.check_order_exports(files_df))
    )
    return exports.read_order_csv(files_df)
