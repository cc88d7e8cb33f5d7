"""Run and scope keys that let many independent reconciliations share one Spark plan.

Order rows may carry a ``run_id``, such as their file or delivery date. Runs that search the same dates and
cities share a scope. Operators add whichever of these columns a table has to their keys, so the same code
handles any number of runs.

A transaction within a single city and date has the same totals in every scope that covers it, so its POS
rows are stored once. The few remaining transactions are replicated per scope and tagged with ``only_in_scope``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, floor, sequence, unix_date

from ringup.operators.joins import salted_join

RUN_ID_COLUMN = "run_id"
SCOPE = "scope_id"
SCOPE_START = "scope_start"
SCOPE_END = "scope_end"
ONLY_IN_SCOPE_COLUMN = "only_in_scope"
# Bin size in days for the range join with POS rows. A default window overlaps one or two bins.
PERIOD_DAYS = 16


def with_run_keys(df: DataFrame, *columns: str) -> list[str]:
    """Return ``columns``, followed by the run and scope columns present in ``df``."""
    return [
        *columns,
        *(
            key
            for key in (
                RUN_ID_COLUMN,
                SCOPE,
                SCOPE_START,
                SCOPE_END,
                ONLY_IN_SCOPE_COLUMN,
            )
            if key in df.columns
        ),
    ]


def with_scope_keys(df: DataFrame, *columns: str) -> list[str]:
    """Return ``columns``, followed by the scope columns present in ``df``."""
    return [key for key in with_run_keys(df, *columns) if key != RUN_ID_COLUMN]


def filter_in_scope(joined: DataFrame) -> DataFrame:
    """Filter joined order and POS rows to those where the POS row is in the order's scope."""
    if ONLY_IN_SCOPE_COLUMN not in joined.columns:
        return joined
    in_date_range = col("pos_date").between(col(SCOPE_START), col(SCOPE_END))
    return joined.filter(
        coalesce(col(ONLY_IN_SCOPE_COLUMN) == col(SCOPE), in_date_range)
    ).drop(ONLY_IN_SCOPE_COLUMN)


def join_till(orders: DataFrame, pos: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join order rows to the POS rows in their run's scope on the given keys (many-to-many)."""
    if ONLY_IN_SCOPE_COLUMN not in pos.columns:
        return salted_join(orders, pos, on)

    def to_period(date_column: str) -> Column:
        return floor(unix_date(date_column) / PERIOD_DAYS)

    left = orders.withColumn(
        "period", explode(sequence(to_period(SCOPE_START), to_period(SCOPE_END)))
    )
    right = pos.withColumn("period", to_period("pos_date"))
    return filter_in_scope(salted_join(left, right, [*on, "period"])).drop("period")
