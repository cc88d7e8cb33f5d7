"""Skew-resistant DataFrame operations. None of them uses Python UDFs."""

import math
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from ringup.storage.scratch import materialize

STAGING_SPARK_CONF = {
    # Shuffle files are no longer needed once the table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap, in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Small row groups, with size checks from the first row, bound memory use when single values are megabytes long.
STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Salted joins split hot keys into buckets of this many rows and broadcast 16 bytes per hot key.
ROWS_PER_SALT = 1000
MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 16384
# Maximum number of 64-bit words in a Bloom filter, which also caps the number of rows broadcast.
FILTER_WORDS = 1 << 20


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory using ``STAGING_SPARK_CONF`` and read it back."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in STAGING_SPARK_CONF}
    try:
        for key, value in STAGING_SPARK_CONF.items():
            conf.set(key, value)
        return materialize(df, options=STAGING_WRITE_OPTIONS)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def choose_group_count(
    spark: SparkSession, num_items: float | None, items_per_group: int
) -> int:
    """Return the group count needed for at most ``items_per_group`` items each and at least one group per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil((num_items or 0) / items_per_group),
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], demand: str, salt: str
) -> DataFrame:
    """Inner-join to a materialized lookup table with unique keys, salting hot keys to spread them across tasks.

    Args:
        demand: The column of ``lookup_df`` holding the number of ``df`` rows for each join key.
        salt: A column of ``df`` that varies within a join key.
    """
    key_hash = xxhash64(*on)
    target_buckets = least(ceil(col(demand) / ROWS_PER_SALT), lit(MAX_SALT_BUCKETS))
    skewed_keys = lookup_df.filter(col(demand) > ROWS_PER_SALT).select(
        key_hash.alias("_hot"), target_buckets.alias("_lanes")
    )
    hot_keys = (
        skewed_keys.orderBy(desc("_lanes"), "_hot")
        .limit(MAX_HOT_KEYS)
        .groupBy("_hot")
        .agg(F.max("_lanes").alias("_lanes"))
    )
    num_buckets = coalesce("_lanes", lit(1))

    def add_salt_bucket(side: DataFrame, bucket: Column) -> DataFrame:
        joined = side.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
        return joined.withColumn("_lane", bucket).drop("_hot", "_lanes")

    salted = add_salt_bucket(df, pmod(xxhash64(salt), num_buckets))
    replicated_lookup = add_salt_bucket(
        lookup_df, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [*on, "_lane"]).drop("_lane")


def add_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    into: str,
) -> DataFrame:
    """Add a running total of ``weight`` per group, excluding the current row, for groups of any size.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned and summed per
    partition, and only the partition totals are combined. ``group_by`` must be non-null and ``order_by`` must be
    unique within a group. ``df`` is read twice.
    """
    partitioned = stage_to_parquet(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(amount).over(window), lit(0))

    totals = partitioned.groupBy(*range_keys).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        *range_keys, sum_preceding(col("_total"), group_by, ["_range"]).alias("_offset")
    )
    running_total = col("_offset") + sum_preceding(weight, range_keys, order_by)
    return partitioned.join(offsets, range_keys).select(
        *df.columns, running_total.alias(into)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a Bloom filter built from ``keys``."""
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    bit_mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )

    word_col, bits_col = (f"{name}_{uuid4().hex}" for name in ("word", "bits"))
    typed_keys = keys.select(col(key).cast(df.schema[key].dataType))
    bloom = typed_keys.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    joined = df.join(broadcast(bloom), word_index == col(word_col), "left")
    might_match = col(bits_col).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def _join_on_keys(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    right_key = f"key_{uuid4().hex}"
    return df.join(
        keys.select(col(key).alias(right_key)), col(key) == col(right_key), how
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join wide rows to a materialized key table, using a Bloom filter to avoid shuffling definite non-matches.

    The result is exact. With many millions of keys the filter saturates and this degrades to a regular join.
    """
    candidates, _ = split_by_bloom_filter(df, keys, key)
    return _join_on_keys(candidates, keys, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti-join counterpart of :func:`bloom_semi_join`. ``df`` is read twice unless ``keys`` is empty."""
    if keys.isEmpty():
        return df
    candidates, unmatched = split_by_bloom_filter(df, keys, key)
    return unmatched.union(_join_on_keys(candidates, keys, key, "left_anti"))
