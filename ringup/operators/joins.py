"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from ringup.functions.dates import delivery_window, is_in_delivery_window
from ringup.rules import MatchRules
from ringup.schemas import create_local_df
from ringup.session import BROADCAST_ROWS, TASK_ROWS, TILE_PAIRS, get_task_count
from ringup.storage.scratch import materialize

# Maximum number of keys to salt per join. Any other key produces at most 1 / MAX_TILED_KEYS of the output.
MAX_TILED_KEYS = 100_000
TILINGS_SCHEMA = {
    "tiled_key": "bigint",
    "left_parts": "bigint",
    "right_parts": "bigint",
}
# Bloom filter size in 64-bit words, which also caps the number of rows broadcast.
FILTER_WORDS = 1 << 20
# Number of keys at which the filter's false positive rate reaches about 50%.
BLOOM_FILTER_CAPACITY = 32 * FILTER_WORDS


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe key equality. Supports inner joins and all left join types."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to every row, treating null keys as a group.

    A window would move a whole group into one task. Aggregating and joining back allows partial
    aggregation before the shuffle, and lets adaptive execution split a skewed group in the join.
    """
    return join_null_safe(df, df.groupBy(*by).agg(*agg_exprs), by)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and, if it is small, add a broadcast hint to avoid a shuffle in the join."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS.of(df.sparkSession) else df


def filter_by_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key exists in ``other``.

    The distinct keys are materialized first. A small key set is broadcast to avoid shuffling ``df``.
    Otherwise adaptive execution can split a skewed key, which it cannot do next to an aggregation.
    """
    return df.join(
        broadcast_if_small(materialize(other.select(key).dropna().distinct())),
        key,
        "left_semi",
    )


def _get_total_and_max_group_size(df: DataFrame, key: str) -> tuple[int, int]:
    return df.groupBy(key).count().agg(F.sum("count"), F.max("count")).fillna(0).first()


def groups_fit_in_task(df: DataFrame, key: str) -> bool:
    """Return whether every key's row count is within the per-task limit."""
    return _get_total_and_max_group_size(df, key)[1] <= TASK_ROWS.of(df.sparkSession)


def repartition_unless_skewed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so that downstream aggregations, windows and joins on it share one shuffle.

    If any key exceeds the per-task row limit, ``df`` is returned unchanged, so that each aggregation
    partially aggregates those rows before its own shuffle. The key column is read twice.
    """
    total, largest = _get_total_and_max_group_size(df, key)
    return (
        df
        if largest > TASK_ROWS.of(df.sparkSession)
        else df.repartition(get_task_count(df.sparkSession, total), key)
    )


def add_to_totals(totals: DataFrame, deltas: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return updated totals for the keys in ``deltas`` by summing each non-key column across both inputs."""
    combined = join_null_safe(totals, deltas.select(*by), by, "left_semi").unionByName(
        deltas
    )
    return combined.groupBy(*by).agg(
        *(F.sum(column).alias(column) for column in totals.columns if column not in by)
    )


def _widen_join_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast mismatched join keys to a common type, since equal values of different types hash differently."""
    mismatched = [
        key for key in on if left.schema[key].dataType != right.schema[key].dataType
    ]
    if not mismatched:
        return left, right
    casts = {
        key: col(key).cast(dtype)
        for key, dtype in left.select(mismatched).union(right.select(mismatched)).dtypes
    }
    return left.withColumns(casts), right.withColumns(casts)


def prefilter(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df`` with a Bloom filter of the keys in ``other``, without shuffling ``df``.

    Rows with the same key are kept or dropped together, and the result may include false positives.
    The broadcast filter has a fixed size, so its false positive rate climbs at tens of millions of keys.
    """
    key_types = df.select(*on).union(other.select(*on)).dtypes
    hash_sql = (
        f"xxhash64({', '.join(f'CAST({key} AS {dtype})' for key, dtype in key_types)})"
    )
    word_index = expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright({hash_sql}, {shift}) & 63 AS int))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = materialize(
        other.groupBy(word_index.alias("filter_word")).agg(
            bit_or(mask).alias("filter_bits")
        )
    )
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _get_skewed_key_splits(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[tuple[int, int, int]]:
    """Return the hash and the left and right salt bucket counts of each key that exceeds the pair limit."""
    max_pairs = TILE_PAIRS.of(left.sparkSession)
    keys_sql = ", ".join(on)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in on)
    skewed_keys = (
        left.filter(keys_not_null)
        .selectExpr(f"xxhash64({keys_sql}) AS key", "1D AS on_left", "0D AS on_right")
        .union(
            right.filter(keys_not_null).selectExpr(f"xxhash64({keys_sql})", "0D", "1D")
        )
        .groupBy("key")
        .agg(
            expr("greatest(1, sum(on_left)) AS on_left"),
            expr("greatest(1, sum(on_right)) AS on_right"),
        )
        .filter(f"on_left * on_right > {max_pairs}")
        .orderBy(expr("-on_left * on_right"))
        .head(MAX_TILED_KEYS)
    )

    def count_buckets(own_rows: float, other_rows: float) -> int:
        return ceil(own_rows * min(other_rows, sqrt(max_pairs)) / max_pairs)

    return [
        (key, count_buckets(n_left, n_right), count_buckets(n_right, n_left))
        for key, n_left, n_right in skewed_keys
    ]


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys to spread their output across tasks.

    Adaptive execution only detects skew in a join's input, but a key with a few megabytes on each side can
    produce billions of rows. The output of such a key is split into a grid of tiles, sized from both sides.
    Each row is hashed to one salt bucket on its own side and replicated across all buckets of the other.
    Other keys get a single tile and are joined as usual.

    The key columns are read twice.
    """
    left, right = _widen_join_key_types(left, right, on)
    key_splits = _get_skewed_key_splits(left, right, on)
    if not key_splits:
        return left.join(right, list(on))
    key_hash = xxhash64(*on)
    salted_keys = [*on, "left_part", "right_part"]
    splits_df = broadcast(
        create_local_df(left.sparkSession, TILINGS_SCHEMA, key_splits)
    )
    # An explicit partition count prevents coalescing of small inputs that produce a large output.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), coalesce(f"{side}_parts", lit(1))).alias(
            f"{side}_part"
        )
        exploded_salt = expr(
            f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part"
        )
        salted = df.join(splits_df, key_hash == col("tiled_key"), "left").select(
            *df.columns, salt, exploded_salt
        )
        return salted.repartition(num_partitions, *salted_keys)

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), salted_keys)
        .drop("left_part", "right_part")
    )


def join_within_delivery_window(
    orders_df: DataFrame, pos_df: DataFrame, on: Sequence[str], rules: MatchRules
) -> DataFrame:
    """Join order rows to POS rows that have the same keys and fall within the delivery window.

    Dates are bucketed into periods as long as the window, and each order row is joined to the one or two
    buckets that its window overlaps. This keeps the cost per row independent of the length of the history.
    """

    def to_date_bucket(day: Column) -> Column:
        return floor(unix_date(day) / (rules.days_before + 1 + rules.days_after))

    start_date, end_date = delivery_window(rules)
    left = orders_df.withColumn(
        "period",
        explode(sequence(to_date_bucket(start_date), to_date_bucket(end_date))),
    )
    right = pos_df.withColumn("period", to_date_bucket(col("pos_date")))
    joined = salted_join(left, right, [*on, "period"])
    return joined.filter(is_in_delivery_window(rules)).drop("period")
