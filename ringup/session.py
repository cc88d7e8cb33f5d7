"""Spark session setup, tuning settings and helpers for concurrent actions."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from math import ceil
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Input = TypeVar("Input")
Output = TypeVar("Output")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join keys even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when partitions are within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One reconciliation compiles more classes than the default codegen cache holds, and streaming jobs repeat it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class TuningLimit:
    """A size threshold that controls how an operator partitions its work. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Read the limit from the session configuration."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum pairs per key in one task of a many-to-many join. Larger keys are split into tiles of this size.
TILE_PAIRS = TuningLimit("spark.ringup.tilePairs", 250_000)
# Order count per store or city above which a search with bound-based pruning is worth the overhead.
HOT_LOCATION_ORDERS = TuningLimit("spark.ringup.busyPlaceOrders", 5000)
# Order count per UPC in a hot location above which that UPC is not joined exhaustively.
SKEWED_BLOCK_ROWS = TuningLimit("spark.ringup.crowdedBlockRows", 50)
# Pair count (orders * transactions) above which a store's pairs are distributed across tasks by UPC.
SKEWED_STORE_PAIRS = TuningLimit("spark.ringup.crowdedStorePairs", 10_000_000)
# Maximum rows in one task for a single key, such as a transaction or one join side of a city.
TASK_ROWS = TuningLimit("spark.ringup.taskRows", 250_000)
# Maximum pairs that a graph operator task processes in memory at a time.
TASK_PAIRS = TuningLimit("spark.ringup.taskPairs", 1_000_000)
# Searched POS line count above which aggregating only the transactions a pass needs is worth the overhead.
LARGE_POS_LINES = TuningLimit("spark.ringup.largeTillLines", 500_000)
# Maximum row count for broadcasting a narrow table, such as a list of keys.
BROADCAST_ROWS = TuningLimit("spark.ringup.broadcastRows", 500_000)
# Minimum row count that justifies the overhead of a separate task.
MIN_TASK_ROWS = 5000


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that keeps mean task size within :data:`TASK_ROWS` and, given enough rows, uses all cores."""
    cores = min(spark.sparkContext.defaultParallelism, ceil(row_count / MIN_TASK_ROWS))
    return max(1, cores, ceil(row_count / TASK_ROWS.of(spark)))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ringup").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run a few Spark actions concurrently and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)


def map_concurrently(
    spark: SparkSession, action: Callable[[Input], Output], inputs: Sequence[Input]
) -> list[Output]:
    """Run a Spark action on a few inputs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(inputs)) as pool:
        # Each thread needs its own copy of the caller's context, job group and scheduler pool.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in inputs
        ]
    return [future.result() for future in futures]
