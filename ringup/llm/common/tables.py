"""Corpus table schemas and deduplication by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from ringup.llm.common.distributed import (
    bloom_semi_join,
    stage_to_parquet,
    bloom_anti_join,
)
from ringup.schemas import Schema, conform, require_columns

DOCUMENTS_SCHEMA: Schema = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA: Schema = {"doc_id": "bigint", "quality": "int"}
CONVERSATIONS_SCHEMA: Schema = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicate_by_id(df: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``precedence`` values for each id.

    Only the id column is shuffled to detect duplicates, and only duplicate rows are shuffled to resolve them.
    """
    valid_rows = df.filter(col(key).isNotNull())
    duplicate_ids = valid_rows.groupBy(key).count().filter(col("count") > 1).select(key)
    if not duplicate_ids.count():
        return valid_rows
    duplicate_ids = stage_to_parquet(duplicate_ids)
    max_row = max_by(struct("*"), struct(key, *precedence)).alias("row")
    deduplicated = (
        bloom_semi_join(valid_rows, duplicate_ids, key)
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return bloom_anti_join(valid_rows, duplicate_ids, key).union(deduplicated)


def select_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id`` and the given columns, cast to the documents schema and deduplicated by id."""
    schema = {name: DOCUMENTS_SCHEMA[name] for name in ("doc_id", *columns)}
    return deduplicate_by_id(conform(docs, schema, "documents"), "doc_id", columns)


def drop_documents(docs: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and remove documents whose id is in ``to_drop``, preserving all columns."""
    require_columns(docs, {"doc_id": "bigint", "text": "string"}, "documents")
    typed_docs = docs.withColumn("doc_id", col("doc_id").cast("bigint"))
    precedence = [name for name in DOCUMENTS_SCHEMA if name in docs.columns]
    return bloom_anti_join(
        deduplicate_by_id(typed_docs, "doc_id", precedence),
        stage_to_parquet(to_drop.select("doc_id")),
        "doc_id",
    )
