"""The search scope of a run: its date window and cities."""

import re
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, isnotnull, lit, unix_date

from ringup.operators.runs import with_run_keys
from ringup.rules import DEFAULT_RULES, MatchRules

DateBound = date | str | int | None

DATE_BOUND_PATTERN = re.compile(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}")


class DateRange(NamedTuple):
    """An inclusive date range from ``start`` to ``end``. A range without bounds is empty."""

    start: date | None
    end: date | None

    def holds(self, column: str) -> Column:
        """Build a range filter on a date column. Literal bounds allow predicate pushdown and partition pruning."""
        return col(column).between(
            lit(self.start).cast("date"), lit(self.end).cast("date")
        )


def parse_date_bound(bound: DateBound) -> date | None:
    """Parse a bound given as a date, an ISO string or YYYYMMDD."""
    if isinstance(bound, datetime):
        return bound.date()
    if bound is None or isinstance(bound, date):
        return bound
    error_message = (
        f"cannot read {bound!r} as a day: give a date, YYYY-MM-DD or YYYYMMDD"
    )
    if not DATE_BOUND_PATTERN.fullmatch(str(bound)):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(str(bound))
    except ValueError as error:
        raise ValueError(error_message) from error


def parse_explicit_window(start: DateBound, end: DateBound) -> DateRange | None:
    """Return the caller's range, or None if either bound is missing and the default window applies."""
    window = DateRange(parse_date_bound(start), parse_date_bound(end))
    return None if None in window else window


def search_window(orders: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Derive the default ``start_date`` and ``end_date`` from the delivery dates, with one row per run."""
    end_date_agg = F.max if rules.window_end == "latest" else F.min
    return orders.groupBy(with_run_keys(orders)).agg(
        date_sub(F.min("delivery_date"), rules.days_before).alias("start_date"),
        date_add(end_date_agg("delivery_date"), rules.days_after).alias("end_date"),
    )


def get_covering_range(
    df: DataFrame, start: Column | str, end: Column | str
) -> DateRange:
    """Collect the date range from the earliest ``start`` to the latest ``end`` in ``df``.

    Sentinel dates such as 9999-12-31 can push a window outside Python's supported date range, so
    the bounds are collected as epoch days and clamped to that range.
    """
    epoch = date(1970, 1, 1).toordinal()

    def to_date(epoch_day: int | None) -> date | None:
        return (
            None
            if epoch_day is None
            else date.fromordinal(min(max(epoch + epoch_day, 1), date.max.toordinal()))
        )

    return DateRange(
        *map(to_date, df.agg(unix_date(F.min(start)), unix_date(F.max(end))).first())
    )


def get_default_window(
    orders: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DateRange:
    """Collect the default search window for an export."""
    return get_covering_range(search_window(orders, rules), "start_date", "end_date")


def order_cities(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null cities in each run's order lines."""
    return (
        orders.filter(isnotnull("city"))
        .select(with_run_keys(orders, "city"))
        .distinct()
    )
