"""Aggregates with fixed-size buffers, so Spark can partially aggregate groups of any size before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from ringup.functions.text import any_of
from ringup.schemas import TOTAL_MONEY_TYPE


def strict_sum(column: str) -> Column:
    """Sum a column over a group's lines. Return null if any value is null, since the total is then unknown."""
    return when(F.count(column) == F.count("line_id"), F.sum(column))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_MONEY_TYPE)


def count_sum(count: Column | str) -> Column:
    """Sum the non-null counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def first_line_values(*columns: str) -> list[Column]:
    """Return each column's value at the group's lowest ``line_id``, even if that value is null."""
    return [min_by(column, "line_id").alias(column) for column in columns]


def set_fingerprint(*columns: str) -> Column:
    """Compute an order-independent fingerprint of a group's rows without collecting or sorting them.

    Rows must be distinct. Two 64-bit hashes per row give a collision probability of about 1e-38.
    Rows that are null in all the given columns are ignored.
    """
    has_value = any_of(map(isnotnull, columns))
    hashes = (
        bit_xor(when(has_value, xxhash64(lit(salt), *columns))).alias(salt)
        for salt in ("high", "low")
    )
    return struct(*hashes)
