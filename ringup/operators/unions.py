"""Union helpers for tables that are aggregated together."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(source_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, recording the name of each row's source table in ``source_column``."""
    return union_tables(
        table.withColumn(source_column, lit(name)) for name, table in tables.items()
    )
