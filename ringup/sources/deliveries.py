"""Split a stored table into batches in arrival order, to backfill an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

DEFAULT_BATCH_COUNT = 3


def split_into_batches(
    df: DataFrame, arrival_column: str, batch_count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into ``batch_count`` equal-width ranges of a numeric or timestamp ``arrival_column``.

    Every row is in exactly one batch. Rows with a null arrival value are treated as the latest arrivals.
    """
    arrival = col(arrival_column).cast("bigint")
    min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        min_arrival = max_arrival = 0
    arrival = coalesce(arrival, lit(max_arrival))
    upper_bounds = [
        min_arrival + (max_arrival - min_arrival) * (index + 1) // batch_count
        for index in range(batch_count)
    ]
    remaining_batches = (
        df.filter((arrival > start) & (arrival <= end))
        for start, end in pairwise(upper_bounds)
    )
    return [df.filter(arrival <= upper_bounds[0]), *remaining_batches]
