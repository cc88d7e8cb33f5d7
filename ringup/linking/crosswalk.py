"""Learn a crosswalk from marketplace-specific item codes to POS codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ringup.operators.candidates import select_matched_pairs
from ringup.operators.joins import (
    join_null_safe,
    filter_by_keys,
    prefilter,
    with_group_totals,
)
from ringup.operators.orders import OrderBook, order_codes
from ringup.operators.till import basket_codes
from ringup.plans.passes import Passes
from ringup.plans.reconciliation import Reconciliation
from ringup.schemas import Schema, create_local_df
from ringup.storage.scratch import materialize, materialize_all
from ringup.storage.versioned import VersionedTable

MAPPINGS_SCHEMA: Schema = {
    "order_upc": "string",
    "pos_upc": "string",
    "votes": "bigint",
    "learned_in": "int",
}
MIN_SHARED_CODES = 2


def collect_mapping_votes(
    matches: DataFrame, ordered: DataFrame, rung: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the matches that differ by exactly one code per side, where the order's code is not in ``products``.

    Args:
        ordered: The distinct codes of each order.
        rung: The distinct codes of each transaction.
    """
    pair_key = ["order_id", "txn_id"]
    # Only orders with an unknown code produce votes, so filter early to avoid shuffling the codes of other matches.
    unknown_codes = ordered.join(products, "upc", "left_anti")
    candidate_pairs = materialize(
        select_matched_pairs(matches).join(unknown_codes, "order_id", "left_semi")
    )
    ordered, rung = materialize_all(
        prefilter(ordered, candidate_pairs, ["order_id"]),
        prefilter(rung, candidate_pairs, ["txn_id"]),
    )
    same_size_pairs = materialize(
        candidate_pairs.join(ordered.groupBy("order_id").count(), "order_id")
        .filter(col("count") > MIN_SHARED_CODES)
        .join(rung.groupBy("txn_id").count(), ["txn_id", "count"])
        .select(pair_key)
    )
    order_side = same_size_pairs.join(ordered, "order_id").withColumn(
        "order_upc", col("upc")
    )
    pos_side = same_size_pairs.join(rung, "txn_id").withColumn("pos_upc", col("upc"))
    return (
        order_side.join(pos_side, [*pair_key, "upc"], "full")
        .filter("order_upc IS NULL OR pos_upc IS NULL")
        .groupBy(pair_key)
        .agg(
            count("order_upc").alias("swaps"),
            *(F.max(column).alias(column) for column in ("order_upc", "pos_upc"))
        )
        .filter("swaps = 1")
        .join(products.select(col("upc").alias("order_upc")), "order_upc", "left_anti")
        .select(*pair_key, "order_upc", "pos_upc")
    )


def tally(votes: DataFrame) -> DataFrame:
    """Count the votes for each mapping and compute its share of all votes for that marketplace code."""
    counts = votes.groupBy("order_upc", "pos_upc").agg(count("*").alias("votes"))
    with_totals = with_group_totals(
        counts, ["order_upc"], F.sum("votes").alias("all_votes")
    )
    return with_totals.select(
        *counts.columns, (col("votes") / col("all_votes")).alias("vote_share")
    )


def code_crosswalk(run: Reconciliation) -> DataFrame:
    """Infer mappings for unknown order codes from the matches of a run."""
    votes = collect_mapping_votes(
        run.passes.final,
        order_codes(run.passes.orders.items),
        basket_codes(run.goods),
        run.products,
    )
    return tally(materialize(votes))


def apply_crosswalk(items: DataFrame, mappings: DataFrame) -> DataFrame:
    """Replace each mapped order item ``upc`` with its POS code (non-transitively) and merge resulting duplicates."""
    joined = items.join(
        mappings.select(col("order_upc").alias("upc"), "pos_upc"), "upc", "left"
    )
    group_keys = [column for column in items.columns if column != "ordered_lines"]
    remapped_items = joined.withColumn("upc", coalesce("pos_upc", "upc"))
    return remapped_items.groupBy(group_keys).agg(
        F.sum("ordered_lines").alias("ordered_lines")
    )


def _remap_affected_orders(
    orders: OrderBook, new_mappings: DataFrame, mappings: DataFrame
) -> OrderBook:
    """Select the orders that contain a code from ``new_mappings`` and apply all ``mappings`` to them."""
    affected_orders = orders.only(
        filter_by_keys(
            orders.items, new_mappings.select(col("order_upc").alias("upc")), "upc"
        )
    )
    return affected_orders._replace(
        items=materialize(apply_crosswalk(affected_orders.items, mappings))
    )


def match_with_crosswalk(run: Reconciliation, mappings: DataFrame) -> DataFrame:
    """Return the match table with code mappings applied, and the ``effect`` of the mappings on each row.

    The effect is 'same' if the original run has an identical row, 'rescored' if it has the pair, 'new_transaction'
    if it has the order, and 'new_order' otherwise. Only orders with a mapped code are rematched.
    """
    remapped_orders = _remap_affected_orders(run.passes.orders, mappings, mappings)
    columns = run.matches.columns
    rematched = run.passes.for_orders(remapped_orders).final
    previous_matches = run.matches.join(remapped_orders.parts, "order_id", "left_semi")
    keys_by_effect = {
        "same": columns,
        "rescored": ["order_id", "txn_id"],
        "new_transaction": ["order_id"],
    }
    for effect, join_keys in keys_by_effect.items():
        rematched = join_null_safe(
            rematched,
            previous_matches.select(*join_keys, lit(effect).alias(effect)).distinct(),
            join_keys,
            "left",
        )
    unaffected_matches = run.matches.join(
        remapped_orders.parts, "order_id", "left_anti"
    ).select(*columns, lit("same").alias("effect"))
    return unaffected_matches.union(
        rematched.select(*columns, coalesce(*keys_by_effect, lit("new_order")))
    )


def open_crosswalk_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of learned mappings."""
    return VersionedTable(spark, path, MAPPINGS_SCHEMA)


def grow_code_crosswalk(
    run: Reconciliation, path: str, max_iterations: int = 3
) -> DataFrame:
    """Iteratively learn code mappings by majority vote and rematch with them.

    Remapping a code can resolve an order's match or leave just one differing code, which yields a new
    vote. Only orders with a newly mapped code are rematched. The mappings are written to ``path``.
    """
    spark = run.order_lines.sparkSession

    def compute_votes(passes: Passes) -> DataFrame:
        return collect_mapping_votes(
            passes.final,
            order_codes(passes.orders.items),
            basket_codes(run.goods),
            run.products,
        )

    original_orders = run.passes.orders
    mappings = create_local_df(spark, MAPPINGS_SCHEMA)
    votes = materialize(compute_votes(run.passes))
    for iteration in range(1, max_iterations + 1):
        majority_mappings = (
            tally(votes)
            .filter("vote_share > 0.5")
            .join(mappings, "order_upc", "left_anti")
        )
        new_mappings = materialize(
            majority_mappings.withColumn("learned_in", lit(iteration)).select(
                *MAPPINGS_SCHEMA
            )
        )
        mappings = mappings.union(new_mappings)
        if iteration == max_iterations or new_mappings.isEmpty():
            break
        remapped_orders = _remap_affected_orders(
            original_orders, new_mappings, mappings
        )
        new_votes = compute_votes(run.passes.for_orders(remapped_orders))
        votes = materialize(
            votes.join(remapped_orders.parts, "order_id", "left_anti").unionByName(
                new_votes
            )
        )

    table = open_crosswalk_table(spark, path)
    return table.rewrite(table.next_version, mappings)
