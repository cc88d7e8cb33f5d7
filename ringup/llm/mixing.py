"""Mix sources to target weights by hierarchical budgeting. Only built-in Spark functions are used.

The corpus is a tree with three levels: domain, language and source. Capacity is aggregated bottom-up,
and the token budget is then allocated top-down. A node's allocation is capped at the capacity of its
subtree. Any excess is redistributed to its siblings first, and goes to the siblings of its parent only
when all of them are at capacity.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ringup.llm.common.distributed import (
    salted_lookup_join,
    add_running_total,
    stage_to_parquet,
)
from ringup.llm.common.tables import select_documents, drop_documents
from ringup.llm.common.text import word_count

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Recipe:
    """Data mixture configuration. Weights are relative among siblings and default to 1; 0 excludes a node.

    Attributes:
        domains: Mapping from source to domain. Unlisted sources belong to ``default_domain``.
        total_tokens: Token budget. Defaults to ``corpus_share`` times the corpus token count.
        max_epochs: Maximum number of passes over a source. May be fractional.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ]
        values = [*weights, self.total_tokens or 0, self.corpus_share, self.max_epochs]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )

    @property
    def weights(self) -> dict[str, Mapping[str, float]]:
        """The configured weights, keyed by level."""
        return dict(
            zip(
                LEVELS,
                (self.domain_weights, self.language_weights, self.source_weights),
                strict=True,
            )
        )


def _lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object
) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(map_col, key), lit(default))


def _allocate_budget(
    nodes: DataFrame, parent_cols: list[str], child_col: str
) -> DataFrame:
    """Split each parent's ``available`` tokens among its children by ``weight``, capped at their ``capacity``.

    Children saturate in ascending order of capacity-to-weight ratio. Unsaturated children share the remaining
    budget, with cumulative rounding so that the integer allocations sum to it exactly.
    """
    sibling_window = Window.partitionBy(*parent_cols).orderBy(
        col("capacity") / col("weight"), child_col
    )
    prefix_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    parent_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy(*parent_cols).orderBy(
        desc(col("capacity") / col("weight")), desc(child_col)
    )
    suffix_window = reverse_window.rowsBetween(Window.unboundedPreceding, 0)

    unallocated = (
        col("available") - F.sum("capacity").over(prefix_window) + col("capacity")
    )
    is_saturated = col("capacity") <= unallocated * (
        col("weight") / F.sum("weight").over(suffix_window)
    )

    active_weight = when(col("full"), 0.0).otherwise(col("weight"))
    remaining = col("available") - F.sum(
        when(col("full"), col("capacity")).otherwise(0)
    ).over(parent_window)
    cumulative = F.round(
        remaining
        * try_divide(
            F.sum(active_weight).over(prefix_window),
            F.sum(active_weight).over(parent_window),
        )
    )
    allocation = least(
        col("reached") - lag("reached", default=0).over(sibling_window), col("capacity")
    )
    return (
        nodes.withColumn("full", is_saturated)
        .withColumn("reached", cumulative.cast("bigint"))
        .select(
            *parent_cols,
            child_col,
            when(col("full"), col("capacity")).otherwise(allocation).alias("available")
        )
    )


def _sizes(
    docs: DataFrame, recipe: Recipe, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    source = coalesce("source", lit(UNKNOWN))
    token_counts = select_documents(docs, "text", "lang", "source").select(
        "doc_id",
        _lookup_or_default(recipe.domains, source, recipe.default_domain).alias(
            "domain"
        ),
        coalesce("lang", lit(UNKNOWN)).alias("lang"),
        source.alias("source"),
        count_tokens(col("text")).cast("bigint").alias("n_tokens"),
    )
    return stage_to_parquet(token_counts).filter("n_tokens > 0")


def _compute_leaf_budgets(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    weight_cols = {
        level: _lookup_or_default(weights, col(level), 1.0).cast("double")
        for level, weights in recipe.weights.items()
    }
    capacity = when(
        least(*weight_cols.values()) > 0, floor(col("leaf_tokens") * recipe.max_epochs)
    ).otherwise(0)
    leaf_totals = token_counts.groupBy(*LEVELS).agg(
        count("*").alias("leaf_docs"), F.sum("n_tokens").alias("leaf_tokens")
    )
    leaves = stage_to_parquet(leaf_totals.withColumn("capacity", capacity))

    def aggregate_level(group_cols: list[str]) -> DataFrame:
        totals = leaves.groupBy(*group_cols).agg(
            F.sum("capacity").alias("capacity"), F.sum("leaf_tokens").alias("tokens")
        )
        return totals.withColumn("weight", weight_cols[group_cols[-1]])

    # All domains come from the recipe, so the unpartitioned window over the top level is small.
    corpus_budget = floor(
        F.sum("tokens").over(Window.partitionBy()) * recipe.corpus_share
    )
    budget = (
        corpus_budget
        if recipe.total_tokens is None
        else lit(recipe.total_tokens).cast("bigint")
    )
    allocations = None
    for depth, child_col in enumerate(LEVELS):
        parent_cols = LEVELS[:depth]
        nodes = aggregate_level(LEVELS[: depth + 1])
        with_budget = (
            nodes.join(allocations, parent_cols)
            if parent_cols
            else nodes.withColumn("available", budget)
        )
        allocations = _allocate_budget(
            with_budget.filter("capacity > 0"), parent_cols, child_col
        )
    return leaves.join(
        allocations.withColumnRenamed("available", "leaf_budget"), LEVELS, "left"
    ).fillna(0)


def plan_budgets(
    docs: DataFrame,
    recipe: Recipe,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Preview :func:`mix_sources`: return ``leaf_docs``, ``leaf_tokens``, ``capacity`` and ``leaf_budget`` per leaf."""
    return _compute_leaf_budgets(_sizes(docs, recipe, count_tokens), recipe)


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Sample documents so that token counts by domain, language and source follow the recipe's weights.

    Each leaf's documents are repeated over epochs, with a new seeded shuffle per epoch, and the mixture
    takes the first ``leaf_budget`` tokens of that stream. ``tokens_taken`` sums to exactly the budget, or
    to the corpus capacity if that is smaller. It is less than ``n_tokens`` only for the document that
    exhausts a leaf's budget. Ties in the sort order are broken by the smaller id.

    A null language or source becomes ``unknown``. Null and empty texts have no tokens and are never sampled;
    long texts are counted in full. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``. Other columns are ignored, and empty input returns an empty result.

    Args:
        docs: DataFrame with ``doc_id``, ``text``, ``lang`` and ``source``.
        count_tokens: Maps a text column to its token count.

    Returns:
        One row per sampled document and epoch: ``doc_id``, ``domain``, ``lang``, ``source``, ``epoch`` (0-based),
        ``draw`` (the sort key within that epoch), ``n_tokens``, ``tokens_taken`` and ``leaf_budget``.
    """
    token_counts = _sizes(docs, recipe, count_tokens)
    leaf_budgets = stage_to_parquet(
        _compute_leaf_budgets(token_counts, recipe).filter("leaf_budget > 0")
    )

    def build_sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(recipe.seed).cast("bigint"), epoch_col, "doc_id")

    # Full epochs include every document, so only the final, partial epoch needs sorting.
    docs_with_budget = (
        salted_lookup_join(
            token_counts, leaf_budgets, LEVELS, demand="leaf_docs", salt="doc_id"
        )
        .withColumn("last_epoch", expr("leaf_budget DIV leaf_tokens"))
        .withColumn("last_draw", build_sort_key("last_epoch"))
        .drop("leaf_docs", "capacity")
    )
    docs_with_offset = add_running_total(
        docs_with_budget,
        LEVELS,
        ["last_draw", "doc_id"],
        col("n_tokens"),
        into="before",
    )
    remaining_budget = (
        col("leaf_budget") - col("epoch") * col("leaf_tokens") - col("before")
    )
    return (
        docs_with_offset.withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .filter(remaining_budget > 0)
        .withColumns(
            {
                "draw": build_sort_key("epoch"),
                "tokens_taken": least("n_tokens", remaining_budget),
            }
        )
        .select(
            "doc_id",
            *LEVELS,
            "epoch",
            "draw",
            "n_tokens",
            "tokens_taken",
            "leaf_budget"
        )
    )


def filter_sampled_documents(
    docs: DataFrame,
    recipe: Recipe,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Return the documents sampled by :func:`mix_sources`, once each, untruncated and with all their columns."""
    doc_ids = docs.select(col("doc_id").cast("bigint")).distinct()
    return drop_documents(
        docs,
        doc_ids.join(mix_sources(docs, recipe, count_tokens), "doc_id", "left_anti"),
    )
