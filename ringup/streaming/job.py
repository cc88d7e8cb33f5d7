"""Base class and helpers for streaming jobs: input feeds, checkpointing and startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringup.schemas import Schema, conform, to_ddl
from ringup.sources.deliveries import DEFAULT_BATCH_COUNT, split_into_batches
from ringup.sources.exports import binary_files_to_exports
from ringup.storage.scratch import (
    COMPACT_PARQUET_OPTIONS,
    new_scratch_path,
    scratch_step,
)

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Without a watermark, state outgrows the heap, so store it on disk with RocksDB.
ROCKSDB_STATE_SETTINGS = {
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
BINARY_FILE_DDL = "path string, modificationTime timestamp, length long, content binary"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with the given schema from a directory."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(path)


def read_export_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw export files from a directory. A corrected file must arrive under a new name."""
    return binary_files_to_exports(
        spark.readStream.format("binaryFile").schema(BINARY_FILE_DDL).load(path)
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one directory.

    Each micro-batch uses its batch ID as the table version. On restart, Spark retries the
    unfinished batch with the same rows and ID, which supersedes any partial output.

    Attributes:
        feeds: The name and schema of each input stream, in order.
        output_mode: Spark's output mode for the result of :meth:`transform`.
    """

    feeds: dict[str, Schema]
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Define the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the micro-batches processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists.

        Args:
            streams: One streaming DataFrame for each of :attr:`feeds`, from any source.
            every: The trigger interval, such as "5 minutes". If omitted, the job processes all
                available data and stops, which suits scheduled runs.
        """
        feeds = zip(streams, self.feeds.items(), strict=True)
        output_df = self.transform(
            *(conform(stream, schema, name) for stream, (name, schema) in feeds)
        )
        writer = (
            output_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        with _apply_default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def _run_batch(self, batch_df: DataFrame, version: int) -> None:
        with scratch_step(self.spark):
            self.write_batch(batch_df, version)


def replay(
    job: StreamJob,
    *inputs: tuple[DataFrame, str],
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay stored tables through a streaming job in arrival order, and return its result.

    Args:
        inputs: A DataFrame and the name of its arrival time column, for each of the job's feeds.
        batch_count: The number of batches to replay. The job resumes from its checkpoint for each.
    """
    spark = job.spark
    feed_dirs = [new_scratch_path(spark, name) for name in job.feeds]
    # Spark cannot coalesce state store partitions later, so derive their number from the inputs.
    partition_count = max(
        spark.sparkContext.defaultParallelism,
        *(df.rdd.getNumPartitions() for df, _ in inputs),
    )
    with _apply_default_settings(
        spark, {"spark.sql.shuffle.partitions": str(partition_count)}
    ):
        for batch_dfs in zip(
            *(
                split_into_batches(df, arrival_column, batch_count)
                for df, arrival_column in inputs
            ),
            strict=True,
        ):
            streams = []
            for batch_df, feed_dir, schema in zip(
                batch_dfs, feed_dirs, job.feeds.values(), strict=True
            ):
                batch_df.select(*schema).write.options(**COMPACT_PARQUET_OPTIONS).mode(
                    "append"
                ).parquet(feed_dir)
                streams.append(read_parquet_stream(spark, feed_dir, schema))
            job.start(*streams).awaitTermination()
    return job.result()
