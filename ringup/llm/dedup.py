"""Exact deduplication by content hash, verified byte for byte. Only built-in Spark functions are used."""

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, unhex

from ringup.llm.common.distributed import (
    salted_lookup_join,
    bloom_semi_join,
    split_by_bloom_filter,
    stage_to_parquet,
)
from ringup.llm.common.tables import select_documents, drop_documents

Expression = Callable[[Column], Column]
KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary."""
    return unhex(md5(content))


def _add_canonical_ids(df: DataFrame, group_by: list[str], keep: str) -> DataFrame:
    groups = df.groupBy(*group_by).agg(
        KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return salted_lookup_join(
        df, stage_to_parquet(groups), group_by, demand="group_size", salt="doc_id"
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Expression | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    describe: Mapping[str, Expression] | None = None,
    content_hash: Expression = md5_bytes,
) -> DataFrame:
    """Map each document to the canonical document among those with identical text.

    Documents are grouped by hash, which shuffles a few bytes per document. Only texts with a duplicate hash
    are then compared, and each task deduplicates them before the shuffle. On a hash collision, the affected
    documents are regrouped by their full content.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with a null
    ``doc_id`` are dropped; rows with the same ``doc_id`` are deduplicated, keeping the greatest text.
    Other columns are ignored, and empty input produces an empty result.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text`` columns.
        normalize: Normalizes the text before comparison.
        keep: Which id to keep in each duplicate group.
        describe: Additional output columns, each computed from the normalized content.
        content_hash: The hash function to group by. It affects performance, never the result.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``describe`` columns.
    """
    if keep not in KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {', '.join(KEEP_AGGREGATES)}, not {keep!r}"
        )
    texts = select_documents(docs, "text")
    text = coalesce("text", lit(""))
    content = (normalize(text) if normalize else text).alias("content")
    extra_cols = {
        f"note_{index}": expr_fn(col("content"))
        for index, expr_fn in enumerate((describe or {}).values())
    }
    hashed = texts.select("doc_id", content).withColumns(
        {"hash": content_hash(col("content")), **extra_cols}
    )
    grouped = stage_to_parquet(
        _add_canonical_ids(stage_to_parquet(hashed.drop("content")), ["hash"], keep)
    )

    candidates, _ = split_by_bloom_filter(
        texts, grouped.filter("group_size > 1"), "doc_id"
    )
    distinct_counts = (
        candidates.select(content)
        .distinct()
        .groupBy(content_hash(col("content")).alias("hash"))
        .count()
    )
    collisions = stage_to_parquet(distinct_counts.filter("count > 1").select("hash"))
    if not collisions.isEmpty():
        regrouped = _add_canonical_ids(
            stage_to_parquet(bloom_semi_join(hashed, collisions, "hash")),
            ["content"],
            keep,
        )
        grouped = grouped.join(collisions, "hash", "left_anti").unionByName(
            regrouped.drop("content")
        )

    is_canonical = (col("doc_id") == col("keep_id")).alias("kept")
    aliased_cols = (
        col(temp_name).alias(name)
        for temp_name, name in zip(extra_cols, describe or {}, strict=True)
    )
    return grouped.select(
        "doc_id", "keep_id", "group_size", is_canonical, *aliased_cols
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Expression | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_exact_duplicates` group, preserving all columns."""
    return drop_documents(
        docs, find_exact_duplicates(docs, normalize).filter(~col("kept"))
    )
