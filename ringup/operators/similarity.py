"""An exact set similarity join using Jaccard similarity.

Candidates are generated by prefix filtering. With each set sorted by ascending token frequency, two
similar sets overlap enough that their first k + 1 shared tokens lie in a short prefix of both. If tokens
are hashed into k buckets, two of those k + 1 fall in the same bucket, so it is enough to join on
signatures built from pairs of prefix tokens in the same bucket. A pair of rare tokens is far more
selective than one token, and because k grows with set size, a set has about as many signatures as tokens.

False positive signature matches still grow with the product of the two input sizes. Each set therefore
carries a few 64-bit XOR sketches in which every token flips one bit. The Hamming distance between two
sketches is a lower bound on the size of the sets' symmetric difference, which prunes nearly all false
positives inside the join, before they are shuffled.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ringup.operators.joins import prefilter, salted_join
from ringup.operators.unions import union_with_source
from ringup.storage.scratch import materialize

SKETCH_COLUMNS = ("sketch_1", "sketch_2", "sketch_3")


def _token_bit(sketch: str) -> Column:
    return expr(f"shiftleft(1L, CAST(pmod(xxhash64(token, '{sketch}'), 64) AS int))")


def _classify_overlap(overlap: Column) -> Column:
    """Return an overlap's size class. Class c uses 4**c hash buckets and starts at 2 * 4**c shared tokens."""
    return floor((length(F.bin(greatest(overlap, lit(2)))) - 2) / 2)


def _build_signatures(
    set_tokens: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    set_window = Window.partitionBy("side", "set_id")
    size = col("size")
    min_overlap = col("needed")
    num_buckets = col("groups")
    token_counts = materialize(
        set_tokens.groupBy("token").agg(count("*").alias("holders"))
    )
    sketches = {
        sketch: bit_xor(_token_bit(sketch)).over(set_window)
        for sketch in SKETCH_COLUMNS
    }
    prefix_buckets = (
        set_tokens.join(token_counts, "token")
        .withColumn("place", row_number().over(set_window.orderBy("holders", "token")))
        .withColumns({"size": count("*").over(set_window), **sketches})
        .filter(size >= min_size)
        .withColumn("needed", ceil(size * threshold.numerator / threshold.denominator))
        .withColumn(
            "overlap_class",
            explode(sequence(_classify_overlap(min_overlap), _classify_overlap(size))),
        )
        .withColumn("groups", F.pow(4, "overlap_class").cast("bigint"))
        .filter(
            col("place")
            <= size - greatest(min_overlap, 2 * num_buckets) + num_buckets + 1
        )
        .groupBy(
            "side",
            "set_id",
            "size",
            *SKETCH_COLUMNS,
            "needed",
            "groups",
            pmod(xxhash64("token"), num_buckets),
        )
        .agg(collect_list("token").alias("tokens"))
    )
    # If a single shared token can meet the threshold, also pair each token with itself.
    is_signature = (col("first") < col("second")) | (
        (col("first") == col("second")) & (min_overlap == 1)
    )
    return (
        prefix_buckets.withColumn("first", explode("tokens"))
        .withColumn("second", explode("tokens"))
        .filter(is_signature)
        .select(
            "side",
            "set_id",
            "size",
            *SKETCH_COLUMNS,
            xxhash64("groups", "first", "second").alias("signature"),
        )
    )


def find_similar_sets(
    left: DataFrame, right: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of left and right sets with a Jaccard similarity of at least ``threshold``.

    Args:
        left: Two columns, set id and token, with no nulls or duplicate rows.
        right: Same layout as ``left``. Its id column must have the same type and a different name.
        min_size: Sets with fewer tokens are excluded.

    Returns:
        The two ids, ``shared_items`` and ``similarity``.
    """
    left_id = left.columns[0]
    right_id = right.columns[0]
    sides = {
        left_id: left.toDF("set_id", "token"),
        right_id: right.toDF("set_id", "token"),
    }
    set_tokens = materialize(union_with_source("side", sides))
    signatures = materialize(_build_signatures(set_tokens, threshold, min_size))

    def select_side(df: DataFrame, id_column: str) -> DataFrame:
        side_df = df.filter(col("side") == id_column).drop("side")
        return side_df.withColumnsRenamed(
            {
                "set_id": id_column,
                **{name: f"{id_column}_{name}" for name in ("size", *SKETCH_COLUMNS)},
            }
        )

    def meets_threshold(intersection_size: Column, union_size: Column) -> Column:
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    sizes = col(f"{left_id}_size"), col(f"{right_id}_size")
    hamming_distances = (
        bit_count(col(f"{left_id}_{name}").bitwiseXOR(col(f"{right_id}_{name}")))
        for name in SKETCH_COLUMNS
    )
    total_size = sizes[0] + sizes[1]
    min_difference = greatest(*hamming_distances)
    candidates = materialize(
        salted_join(
            select_side(signatures, left_id),
            select_side(signatures, right_id),
            ["signature"],
        )
        .filter(
            meets_threshold(least(*sizes), greatest(*sizes))
            & meets_threshold(total_size - min_difference, total_size + min_difference)
        )
        .select(left_id, right_id, *sizes)
        .distinct()
    )

    def aggregate_tokens(id_column: str) -> DataFrame:
        candidate_tokens = prefilter(
            select_side(set_tokens, id_column), candidates, [id_column]
        )
        return candidate_tokens.groupBy(id_column).agg(
            collect_list("token").alias(f"{id_column}_tokens")
        )

    intersection_size = col("shared_items")
    union_size = total_size - intersection_size
    return (
        candidates.join(aggregate_tokens(left_id), left_id)
        .join(aggregate_tokens(right_id), right_id)
        .withColumn(
            "shared_items",
            F.size(array_intersect(f"{left_id}_tokens", f"{right_id}_tokens")).cast(
                "bigint"
            ),
        )
        .filter(meets_threshold(intersection_size, union_size))
        .select(
            left_id,
            right_id,
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )
