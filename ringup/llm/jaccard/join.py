"""Spark pipeline for the Jaccard join. Row ``x`` of the incidence matrix holds the shingles of document ``x``.

The matrix times its transpose gives all pairwise overlaps. A link (a pair meeting threshold ``t``) needs an overlap
of at least ``t / (1 + t) * (|x| + |y|)``, which is at least ``t * |x|``. These bounds allow lossless pruning:

1. Identical rows are deduplicated. Rows with more than ``(1 - t) * |x|`` unshared shingles are dropped.
2. Columns with one entry are dropped, and identical columns are merged into one weighted column.
3. Prefix filtering: with columns in ascending frequency order, the suffix starting at the first shared column of two
   linked rows holds the required overlap. Only these *leading* columns generate candidates, so common passages do not.
4. Rows are partitioned into blocks of roughly equal size, co-locating similar rows. Each pair of blocks sharing a
   leading column forms a tile, which is multiplied in one task.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from ringup.llm.common.distributed import (
    choose_group_count,
    salted_lookup_join,
    bloom_semi_join,
    stage_to_parquet,
    bloom_anti_join,
)
from ringup.llm.common.tables import select_documents, drop_documents
from ringup.llm.jaccard.shingles import (
    Similarity,
    add_private,
    count_unshared_shingles,
    describe_sets,
    list_entries,
    send_probes,
)
from ringup.llm.jaccard.tiles import (
    BLOCK_ENTRIES,
    find_components,
    count_links,
    assign_blocks,
)

SHINGLES_PER_REDUCER = 4_000_000


def _prefilter_sets(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the sets that may have enough shared shingles to meet the similarity threshold."""
    num_reducers = choose_group_count(
        sets.sparkSession, sets.agg(F.sum("size")).first()[0], SHINGLES_PER_REDUCER
    )
    emit_probes = partial(send_probes, similarity=similarity, counters=num_reducers)
    unshared_counts = (
        texts.mapInArrow(emit_probes, "address bigint, keys binary, owners binary")
        .groupBy("address")
        .applyInArrow(
            lambda probes: count_unshared_shingles(probes, num_reducers),
            "address bigint, owners binary, counts binary",
        )
        .groupBy("address")
        .applyInArrow(add_private, "doc_id bigint, private bigint")
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    candidates = sets.join(unshared_counts, "doc_id", "left").filter(
        100 * max_overlap >= similarity.percent * col("size")
    )
    return candidates.select("doc_id", "size", "copies")


def _build_matrix_rows(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the reduced matrix rows with their ``columns``, ``weights``, ``leading`` columns and ``anchor``."""
    entries = stage_to_parquet(
        texts.mapInArrow(
            partial(list_entries, similarity=similarity),
            "doc_id bigint, shingle bigint",
        )
    )
    # Derive the column id from its set of documents, so that identical columns get the same id.
    column_id = bit_xor(xxhash64("doc_id")).alias("column")
    shared_shingles = stage_to_parquet(
        entries.groupBy("shingle")
        .agg(count("*").alias("holders"), column_id)
        .filter("holders > 1")
    )
    weighted_entries = (
        salted_lookup_join(
            entries, shared_shingles, ["shingle"], demand="holders", salt="doc_id"
        )
        .select("doc_id", "holders", "column")
        .repartition("doc_id")
        .groupBy("doc_id", "holders", "column")
        .agg(count("*").cast("int").alias("weight"))
    )

    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("column")
    )
    suffix_weight = col("to_come")
    size = col("size")
    percent = similarity.percent
    max_match_size = expr(f"to_come * {100 + percent} DIV {percent} - size").alias(
        "largest_partner"
    )
    prefix_entry = when(
        100 * suffix_weight >= percent * size, struct("column", max_match_size)
    )
    # Anchor on a mid-frequency column: near-duplicates differ most in rare ones, and unrelated rows share common ones.
    is_mid_frequency = (4 * suffix_weight > size) & (
        4 * (suffix_weight - col("weight")) < 3 * size
    )
    return (
        weighted_entries.join(sets, "doc_id")
        .withColumn("to_come", F.sum("weight").over(frequency_window))
        .groupBy("doc_id", "size", "copies")
        .agg(
            collect_list(struct("column", "weight")).alias("cells"),
            collect_list(prefix_entry).alias("leading"),
            coalesce(
                F.min(when(is_mid_frequency, col("column"))), F.min("column")
            ).alias("anchor"),
        )
        .filter(F.size("leading") > 0)
        .selectExpr(
            *sets.columns,
            "anchor",
            "leading",
            "cells.column AS columns",
            "cells.weight AS weights",
        )
    )


def _build_incidence_matrix(
    docs: DataFrame, similarity: Similarity, block_entries: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the canonical (lowest-id) document per distinct set, all other documents, and the blocked matrix rows."""
    texts = select_documents(docs, "text")
    compute_digests = partial(describe_sets, similarity=similarity)
    doc_digests = stage_to_parquet(
        texts.mapInArrow(compute_digests, "doc_id bigint, size bigint, digest binary")
    )
    by_digest = doc_digests.filter("size > 0").groupBy("digest", "size")
    sets = stage_to_parquet(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    remaining_docs = stage_to_parquet(doc_digests.join(sets, "doc_id", "left_anti"))

    candidates = stage_to_parquet(
        _prefilter_sets(
            bloom_anti_join(texts, remaining_docs, "doc_id"), sets, similarity
        )
    )
    rows = stage_to_parquet(
        _build_matrix_rows(
            bloom_semi_join(texts, candidates, "doc_id"), candidates, similarity
        )
    )
    return sets, remaining_docs, assign_blocks(rows, block_entries)


def _expand_to_documents(
    sets: DataFrame, remaining_docs: DataFrame, set_results: DataFrame
) -> DataFrame:
    """Propagate each set's results to its duplicates. A document with no words is its own component."""
    canonical_docs = sets.join(set_results, "doc_id", "left").withColumn(
        "component_id", coalesce("component", "doc_id")
    )
    canonical_docs = stage_to_parquet(canonical_docs.drop("component"))
    duplicated_sets = canonical_docs.filter("copies > 1").drop("doc_id", "size")
    duplicate_docs = salted_lookup_join(
        remaining_docs.filter("size > 0"),
        duplicated_sets,
        ["digest"],
        demand="copies",
        salt="doc_id",
    )
    empty_docs = remaining_docs.filter("size = 0").withColumns(
        {"component_id": col("doc_id"), "copies": lit(1)}
    )
    doc_results = canonical_docs.unionByName(duplicate_docs).unionByName(
        empty_docs, allowMissingColumns=True
    )
    return doc_results.withColumnRenamed("size", "n_shingles")


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Link all documents with similar shingle sets and group them into connected components.

    Text is split on ASCII whitespace, with ASCII letters lowercased. No links are missed and candidates are not
    capped; the only approximation is that shingles and columns are identified by 64-bit hashes. Identical sets
    add no cost. A group of ``m`` distinct near-duplicates takes ``m * m`` operations, distributed across tiles;
    :func:`near_copy_groups` avoids this when link counts are not needed.

    A text shorter than the shingle width forms one shingle. Null or blank text has an empty set and no
    links; long texts are not truncated. The similarity threshold is inclusive. Rows with a null
    ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated. Other columns are ignored, and
    empty input produces an empty result.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text`` columns.
        block_entries: The mean block size, which controls memory per task. It does not affect the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the document's connected component)
        and ``n_links`` (the number of other documents linked to it, including exact duplicates).
    """
    sets, remaining_docs, rows = _build_incidence_matrix(
        docs, similarity, block_entries
    )
    doc_results = _expand_to_documents(
        sets, remaining_docs, count_links(rows, similarity.percent)
    )
    return doc_results.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )


def near_copy_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return the same result as :func:`jaccard_join`, without ``n_links``.

    Tiles whose rows are already connected are skipped, so the cost for a clique of near-duplicates
    is linear in its size rather than quadratic.
    """
    sets, remaining_docs, rows = _build_incidence_matrix(
        docs, similarity, block_entries
    )
    doc_results = _expand_to_documents(
        sets, remaining_docs, find_components(rows, similarity.percent)
    )
    return doc_results.select("doc_id", "n_shingles", "component_id")


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`near_copy_groups`, preserving all columns."""
    return drop_documents(
        docs, near_copy_groups(docs, similarity).filter("doc_id != component_id")
    )
