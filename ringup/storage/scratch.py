"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ringup.session import map_concurrently
from ringup.storage.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Parquet v2 uses delta encoding, which stores increasing IDs compactly.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


@cache
def _get_application_folder(context: SparkContext, shared: str | None) -> str:
    if shared is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared = f"file://{tempfile.gettempdir()}"
    return Folder(context, shared).add_folder_until_exit("ringup")


def _get_current_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    return _step_folder.get() or _get_application_folder(context, checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, cleaned up when its step or the application ends."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Write out any results before then."""
    with Folder(spark.sparkContext, _get_current_folder(spark)).temporary_folder(
        "step"
    ) as step_dir:
        token = _step_folder.set(step_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(
    df: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet to ``path`` or a new scratch directory, and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, Parquet
    allows downstream column pruning and gives the planner accurate size statistics.
    ``options`` are passed to the Parquet writer instead of :data:`COMPACT_PARQUET_OPTIONS`.
    """
    path = path or new_scratch_path(df.sparkSession, "stage")
    df.write.options(
        **(COMPACT_PARQUET_OPTIONS if options is None else options)
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)
