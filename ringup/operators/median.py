"""An exact median for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, floor

# Values in adjacent buckets differ by about 0.1%.
BUCKETS_PER_UNIT = 1000


def exact_median(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute the ``median`` of ``column`` per non-null ``by``, averaging the middle two values for an even count.

    Spark's built-in median holds a whole group in one task. This builds a fine-grained histogram, finds
    the buckets containing the middle ranks, and sorts only the distinct values in those buckets.
    ``df`` is read twice.
    """
    bucketed = df.select(
        by, column, floor(asinh(column) * BUCKETS_PER_UNIT).alias("band")
    ).dropna()
    lower_rank = floor((col("total") + 1) / 2)
    upper_rank = floor(col("total") / 2) + 1
    contains_median = (col("last") >= lower_rank) & (
        col("last") - col("count") < upper_rank
    )

    window = Window.partitionBy(by)
    median_buckets = (
        bucketed.groupBy(by, "band")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(window),
                "last": F.sum("count").over(window.orderBy("band")),
            }
        )
        .filter(contains_median)
        .select(by, "band", "total", (col("last") - col("count")).alias("below"))
    )
    return (
        bucketed.join(median_buckets, [by, "band"])
        .groupBy(by, "band", "total", "below", column)
        .count()
        .withColumn(
            "last",
            col("below")
            + F.sum("count").over(Window.partitionBy(by, "band").orderBy(column)),
        )
        .filter(contains_median)
        .groupBy(by)
        .agg(avg(column).alias("median"))
    )
