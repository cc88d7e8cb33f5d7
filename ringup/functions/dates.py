"""Date parsing and delivery window expressions for matching orders to POS transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    regexp_extract,
    sequence,
    translate,
    unix_seconds,
)

from ringup.rules import MatchRules

LEADING_DATE_PATTERN = r"\A[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"
SECONDS_PER_DAY = 86_400


def leading_date(text: Column) -> Column:
    """Parse the year-month-day date at the start of a string, returning null if it is missing or invalid."""
    return translate(regexp_extract(text, LEADING_DATE_PATTERN, 0), "/", "-").try_cast(
        "date"
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_diff() -> Column:
    """Return the number of days from ``delivery_date`` to ``pos_date``."""
    return datediff("pos_date", "delivery_date")


def is_in_delivery_window(rules: MatchRules) -> Column:
    """Check whether ``pos_date`` falls within the search window around ``delivery_date``."""
    return date_diff().between(-rules.days_before, rules.days_after)


def delivery_window(rules: MatchRules) -> tuple[Column, Column]:
    """Return the inclusive start and end dates of the search window around ``delivery_date``."""
    return date_sub("delivery_date", rules.days_before), date_add(
        "delivery_date", rules.days_after
    )


def delivery_window_dates(rules: MatchRules) -> Column:
    """Return all dates in the search window around ``delivery_date``, to turn a range join into an equi-join."""
    return sequence(*delivery_window(rules))
