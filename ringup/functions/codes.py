"""Normalization and validation of marketplace and POS item codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

from ringup.rules import MatchRules

DIGITS_ONLY_PATTERN = r"\A[0-9]+\z"
LEADING_ZEROS_PATTERN = r"\A(?=[0-9]++\z)0+(?=[0-9])"


def to_pos_code(raw_code: Column, rules: MatchRules) -> Column:
    """Strip the trailing check digit from a long export code to match the POS format."""
    length = F.length(raw_code)
    return when(length > rules.short_code_length, left(raw_code, length - 1)).otherwise(
        raw_code
    )


def without_leading_zeros(code: Column) -> Column:
    """Strip leading zeros from an all-digit code, keeping at least one digit."""
    return regexp_replace(code, LEADING_ZEROS_PATTERN, "")


def check_digit_status(raw_code: Column, rules: MatchRules) -> Column:
    """Classify a code as 'malformed', 'short', or 'valid' or 'invalid' by the GTIN check digit."""
    digits = regexp_extract_all(reverse(raw_code), lit("[0-9]"), 0)
    weighted_digits = transform(
        digits, lambda digit, index: digit.cast("bigint") * (1 + 2 * (index % 2))
    )
    checksum = aggregate(weighted_digits, lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (
        when(~raw_code.rlike(DIGITS_ONLY_PATTERN), "malformed")
        .when(F.length(raw_code) <= rules.short_code_length, "short")
        .when(checksum % 10 == 0, "valid")
        .otherwise("invalid")
    )
