"""Column expressions for text processing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("bigint")


def in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based only on a hash of its id."""
    return crc32(doc_id.cast("string")) % folds == fold
