"""Candidate ranking and selection. Every selection keeps all rows tied for the top rank."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank

from ringup.operators.runs import with_run_keys
from ringup.rules import DEFAULT_RULES, MatchRules


class RankingCriterion(NamedTuple):
    """A column to rank by and the sort expression that puts its best values first."""

    value: Column
    best_first: Column


def prefer_highest(value: Column | str) -> RankingCriterion:
    """Build a criterion that ranks in descending order, nulls last."""
    column = col(value) if isinstance(value, str) else value
    return RankingCriterion(column, column.desc_nulls_last())


def prefer_lowest(value: Column | str) -> RankingCriterion:
    """Build a criterion that ranks in ascending order, nulls last."""
    column = col(value) if isinstance(value, str) else value
    return RankingCriterion(column, column.asc_nulls_last())


def keep_best(
    df: DataFrame, group_keys: Sequence[str], criteria: Sequence[RankingCriterion]
) -> DataFrame:
    """Keep the top-ranked rows of each group, applying the criteria in priority order.

    Top-ranked rows with a null in any criterion are dropped and lower-ranked rows do not replace
    them, so a group can end up empty. Spark applies the rank filter within each task before the
    shuffle, so only the local top rows of a large group are shuffled.
    """
    rank_window = Window.partitionBy(*group_keys).orderBy(
        *(criterion.best_first for criterion in criteria)
    )
    is_best = col("_rank") == 1
    for criterion in criteria:
        is_best &= criterion.value.isNotNull()
    return (
        df.withColumn("_rank", rank().over(rank_window)).filter(is_best).drop("_rank")
    )


def _keep_best_per_order(
    candidates: DataFrame, *criteria: RankingCriterion
) -> DataFrame:
    return keep_best(candidates, with_run_keys(candidates, "order_id"), criteria)


def shortlist_store_candidates(overlaps: DataFrame) -> DataFrame:
    """Keep the top candidates per order and store, ranked by marketplace tender and then overlap."""
    group_keys = with_run_keys(overlaps, "order_id", "store_id")
    return keep_best(
        overlaps,
        group_keys,
        [prefer_highest("tender_flag"), prefer_highest("matched_lines")],
    )


def best_store_candidates(shortlist: DataFrame) -> DataFrame:
    """Select the best store pass candidates by tender, quantity, match ratio, line count ratio and date."""
    return _keep_best_per_order(
        shortlist,
        prefer_highest("tender_flag"),
        prefer_lowest("qty_abs_diff"),
        prefer_highest("match_ratio"),
        prefer_highest("line_count_ratio"),
        prefer_lowest(F.abs("date_diff")),
    )


def shortlist_city_candidates(overlaps: DataFrame) -> DataFrame:
    """Keep the largest overlaps per order, since only these can rank first in the city pass."""
    return _keep_best_per_order(overlaps, prefer_highest("matched_lines"))


def best_city_candidates(candidates: DataFrame) -> DataFrame:
    """Select the best city pass candidates by overlap and quantity."""
    return _keep_best_per_order(
        candidates, prefer_highest("matched_lines"), prefer_lowest("qty_abs_diff")
    )


def best_merged_candidates(candidates: DataFrame) -> DataFrame:
    """Select the best of the store and city passes by overlap, quantity, line count ratio and date, ignoring tender."""
    return _keep_best_per_order(
        candidates,
        prefer_highest("matched_lines"),
        prefer_lowest("qty_abs_diff"),
        prefer_highest("line_count_ratio"),
        prefer_lowest(F.abs("date_diff")),
    )


def best_final_candidates(
    candidates: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Select the best of the item and amount matches by tender, sales, quantity, line count ratio, date and overlap."""
    sales_gap = col("order_sales") - col("pos_sales")
    return _keep_best_per_order(
        candidates,
        prefer_highest("tender_flag"),
        prefer_lowest(F.abs(sales_gap) if rules.sales_gap == "absolute" else sales_gap),
        prefer_lowest("qty_abs_diff"),
        prefer_highest("line_count_ratio"),
        prefer_lowest(F.abs("date_diff")),
        prefer_lowest("matched_lines"),
    )
