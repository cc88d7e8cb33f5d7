"""Manual review reports: the review queue, audit samples and per-stage accuracy against reviewer verdicts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    xxhash64,
)

from ringup.operators.candidates import select_matched_pairs
from ringup.operators.joins import join_null_safe
from ringup.plans.passes import Passes, store_candidates
from ringup.plans.reconciliation import Reconciliation
from ringup.schemas import MATCH_REVIEWS, conform
from ringup.storage.scratch import materialize

CLEAR_MATCH_RATIO = 0.5


def review_queue(run: Reconciliation, top_n: int = 3) -> DataFrame:
    """Return the top same-store candidates for every order whose match is missing, tied or weak.

    ``margin`` is the difference in matched lines between a candidate and the next-ranked one.
    ``chosen`` indicates whether the candidate is in the match table.
    """
    is_strong_match = (col("tender_flag") == 1) & (
        col("match_ratio") >= CLEAR_MATCH_RATIO
    )
    order_flags = run.matches.groupBy("order_id").agg(
        ((count("*") == 1) & bool_and(is_strong_match)).alias("is_clear")
    )
    orders = run.passes.orders
    pos_items = run.passes.till
    orders_to_review = orders.transform(
        lambda df: df.join(order_flags.filter("is_clear"), "order_id", "left_anti")
    )

    depth = top_n + 1
    order_window = Window.partitionBy("order_id")
    overlap_sort_keys = [desc("matched_lines"), desc("tender_flag")]
    rank_window = order_window.orderBy(
        *overlap_sort_keys, F.abs("date_diff").asc_nulls_last(), "txn_id", "store_id"
    )
    matched_pairs = select_matched_pairs(run.matches).withColumn("chosen", lit(True))
    return (
        store_candidates(orders_to_review, pos_items, depth)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= depth)
        .withColumn(
            "margin",
            col("matched_lines")
            - lead("matched_lines").over(order_window.orderBy("place")),
        )
        .filter(col("place") <= top_n)
        .join(matched_pairs, ["order_id", "txn_id"], "left")
        .select(
            *(
                "order_id",
                "place",
                "store_id",
                "txn_id",
                "matched_lines",
                "tender_flag",
                "date_diff",
                "margin",
            ),
            isnotnull("chosen").alias("chosen"),
        )
    )


def audit_sample(outcomes: DataFrame, size: int = 5, seed: int = 7) -> DataFrame:
    """Draw a stratified random sample of up to ``size`` orders per store and status, with sampling weights.

    Sampling uses a seeded hash of the order ID, so it is independent of partitioning and row order.
    """
    stratum_keys = ["store_id", "status"]
    population = materialize(outcomes.select("order_id", *stratum_keys, "txn_id"))
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        xxhash64(lit(seed), "order_id"), "order_id"
    )
    sample = population.withColumn("ticket", row_number().over(sample_window)).filter(
        col("ticket") <= size
    )
    stratum_sizes = population.groupBy(stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return join_null_safe(
        sample.drop("ticket"), stratum_sizes, stratum_keys
    ).withColumn("weight", weight)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review decision for each order-transaction pair as ``verdict``."""
    decided_reviews = conform(reviews, MATCH_REVIEWS, "match_reviews").filter(
        isnotnull("is_match")
    )
    latest_verdict = max_by("is_match", struct("reviewed_at", "review_id"))
    return decided_reviews.groupBy("order_id", "txn_id").agg(
        latest_verdict.alias("verdict")
    )


def match_accuracy(passes: Passes, verdicts: DataFrame) -> DataFrame:
    """Compute each stage's precision and recall on the manually reviewed pairs."""
    labeled_pairs = (
        verdicts.join(passes.pairs_by_stage, ["order_id", "txn_id"], "left")
        .groupBy("order_id", "txn_id", "verdict")
        .agg(
            *(
                bool_or(col("stage").eqNullSafe(stage)).alias(stage)
                for stage in passes.stages
            )
        )
    )
    verdict = col("verdict")
    confusion_matrices = (
        struct(
            lit(stage).alias("stage"),
            count_if(col(stage) & verdict).alias("true_positives"),
            count_if(col(stage) & ~verdict).alias("false_positives"),
            count_if(~col(stage) & verdict).alias("false_negatives"),
            count_if(~col(stage) & ~verdict).alias("true_negatives"),
        )
        for stage in passes.stages
    )
    true_positives = col("true_positives")
    return (
        labeled_pairs.agg(array(*confusion_matrices).alias("stages"))
        .select(inline("stages"))
        .withColumn(
            "match_precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "match_recall",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )
