"""Predicate and text tokenization helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
)

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true, treating nulls as false."""
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens in a string."""
    return array_distinct(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))
