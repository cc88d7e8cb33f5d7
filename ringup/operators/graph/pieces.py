"""Helpers shared by the greedy and maximum-weight matching algorithms."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ringup.session import TASK_PAIRS

ENDPOINT_COLUMNS = ("order_id", "txn_id")


def choose_partition_count(spark: SparkSession, pair_count: int) -> int:
    """Return a partition count such that each partition fits in a task and every core gets at least one."""
    return max(
        ceil(pair_count / TASK_PAIRS.of(spark)), spark.sparkContext.defaultParallelism
    )


def drop_conflicting_pairs(pairs: DataFrame, matched_pairs: DataFrame) -> DataFrame:
    """Drop pairs that share an order or a transaction with an already matched pair."""
    for endpoint in ENDPOINT_COLUMNS:
        pairs = pairs.join(matched_pairs.select(endpoint), endpoint, "left_anti")
    return pairs
