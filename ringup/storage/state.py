"""Output paths for built-in queries: under the state directory if given, otherwise in scratch storage."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from ringup.storage.scratch import new_scratch_path


def get_state_path(spark: SparkSession, state_dir: str | None, name: str) -> str:
    """Return the path of a table, model or report that later runs resume from."""
    return new_scratch_path(spark, name) if state_dir is None else f"{state_dir}/{name}"


def new_run_path(spark: SparkSession, state_dir: str | None, name: str) -> str:
    """Return a unique path for per-run output, such as quarantined data or a replay checkpoint."""
    return f"{get_state_path(spark, state_dir, name)}/run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
