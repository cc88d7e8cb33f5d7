"""Parse CSV text stored in a string column.

A quote opens a quoted field only at the start of the field, and only if it has a closing quote. Other quotes,
as in 12" pizza, are literals and do not consume subsequent records. The patterns use possessive
quantifiers, which Java matches iteratively, so long fields cannot cause a stack overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    when,
)

BOM_PATTERN = r"\A\x{FEFF}"
FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
FIELD_AND_COMMA_PATTERN = f"({FIELD_PATTERN}),"


def _strip_bom(body: Column) -> Column:
    return regexp_replace(body, BOM_PATTERN, "")


def records(body: Column) -> Column:
    """Split a file into records on unquoted line breaks, skipping empty lines."""
    return regexp_extract_all(_strip_bom(body), lit(RECORD_PATTERN), 0)


def extract_first_record(body: Column) -> Column:
    """Return a file's first record, or null if it has none."""
    return regexp_substr(_strip_bom(body), lit(RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record on unquoted commas, preserving each field's quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(FIELD_AND_COMMA_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    length = F.length(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    unescaped = replace(substring(field, 2, length - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)
