"""Three progressively looser matching passes, and the ranking steps that combine their results.

Each pass takes an order book and POS items (:func:`ringup.operators.till.build_pos_items`), ideally
materialized, and returns rows in the match table schema. Every pass excludes the ``order_id`` and
``txn_id`` pairs in ``barred``.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from ringup.operators import candidates, ranking
from ringup.operators.joins import prefilter
from ringup.operators.orders import OrderBook
from ringup.operators.overlap import CITY_BLOCKING, STORE_BLOCKING, ItemOverlapFinder
from ringup.operators.runs import with_run_keys
from ringup.operators.till import POS_TOTAL_COLUMNS, PosItemCache, tender_lines
from ringup.operators.unions import union_tables, union_with_source
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.storage.scratch import materialize

ExcludedCandidates = DataFrame | None


def score_store_overlaps(
    overlaps: DataFrame, orders: OrderBook, till: DataFrame
) -> DataFrame:
    """Join transaction and order headers to same-store overlaps and return scored match rows."""
    return (
        overlaps.transform(candidates.attach_txn_header, till)
        .transform(candidates.attach_order_header, orders.parts)
        .transform(candidates.score_candidates)
        .transform(candidates.match_report)
    )


def store_candidates(
    orders: OrderBook,
    till: DataFrame,
    depth: int | None = None,
    baskets: DataFrame | None = None,
) -> DataFrame:
    """Score every transaction that shares an item with an order in the same store.

    If ``depth`` is set, a candidate may be pruned when that many others for its order match more lines.
    ``baskets`` has one row per ``txn_id``. Its other columns are added without an extra shuffle of the candidates.
    """
    txns = candidates.summarize_txns(till)
    extra_columns = []
    if baskets is not None:
        txns = txns.join(baskets, "txn_id", "left")
        extra_columns = baskets.drop("txn_id").columns
    overlaps = ItemOverlapFinder(orders, till, STORE_BLOCKING).with_headers(
        candidates.summarize_orders(orders.parts), txns, depth
    )
    return candidates.match_report(
        candidates.score_candidates(overlaps), *extra_columns
    )


def store_shortlist(
    orders: OrderBook, till: DataFrame, barred: ExcludedCandidates = None
) -> DataFrame:
    """Return the top overlaps per order and store, ranked by marketplace tender, then by matched lines."""
    overlaps = ItemOverlapFinder(orders, till, STORE_BLOCKING).leading(
        tender_first=True, barred=barred
    )
    return ranking.shortlist_store_candidates(overlaps)


def match_by_store(
    orders: OrderBook,
    till: DataFrame,
    barred: ExcludedCandidates = None,
    shortlist: DataFrame | None = None,
) -> DataFrame:
    """Pass 1: select each order's best same-store transactions, of any tender type.

    If a precomputed ``shortlist`` is given, ``till`` only needs to contain the shortlisted transactions.
    """
    if shortlist is None:
        shortlist = store_shortlist(orders, till, barred)
    return ranking.best_store_candidates(score_store_overlaps(shortlist, orders, till))


def build_city_candidates(item_pairs: DataFrame, orders: OrderBook) -> DataFrame:
    """Aggregate same-city item pairs into scored match rows."""
    return (
        candidates.aggregate_city_overlap(item_pairs)
        .transform(candidates.attach_order_header, orders.parts)
        .transform(candidates.score_city_candidates)
        .transform(candidates.match_report)
    )


def city_item_pairs(
    orders: OrderBook,
    till: DataFrame,
    store_matches: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    barred: ExcludedCandidates = None,
) -> DataFrame:
    """Return the shared items of each unresolved order's largest same-city, marketplace-tender overlaps.

    A prefilter drops the items of most resolved orders without a shuffle. The remaining resolved orders
    are removed from the shortlist, which is shuffled anyway.
    """
    parts = candidates.filter_unresolved_orders(
        orders.parts, store_matches, rules.store_settle_gap
    )
    prefiltered_orders = orders._replace(
        items=prefilter(orders.items, parts, with_run_keys(parts, "order_id")),
        parts=parts,
    )
    overlaps = ItemOverlapFinder(
        prefiltered_orders, tender_lines(till), CITY_BLOCKING
    ).leading_with_items(POS_TOTAL_COLUMNS, barred)
    shortlist = ranking.shortlist_city_candidates(overlaps)
    return candidates.find_shared_city_items(
        candidates.filter_unresolved_orders(
            shortlist, store_matches, rules.store_settle_gap
        )
    )


def match_by_city(
    orders: OrderBook,
    till: DataFrame,
    store_matches: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    barred: ExcludedCandidates = None,
) -> DataFrame:
    """Pass 2: search marketplace-tender transactions citywide, since the shopper may have used another store."""
    item_pairs = city_item_pairs(orders, till, store_matches, rules, barred)
    return ranking.best_city_candidates(build_city_candidates(item_pairs, orders))


def merge_item_matches(store_matches: DataFrame, city_matches: DataFrame) -> DataFrame:
    """Union the store and city matches, keep each order's best rows and deduplicate them."""
    combined = candidates.union_matches(store_matches, city_matches)
    return candidates.deduplicate_matches(ranking.best_merged_candidates(combined))


def match_by_amount(
    orders: OrderBook,
    till: DataFrame,
    merged_matches: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    barred: ExcludedCandidates = None,
) -> DataFrame:
    """Pass 3: match orders entered at the POS as one amount. Items are not compared, so all count as matched."""
    unresolved_parts = candidates.filter_unresolved_orders(
        orders.parts, merged_matches, rules.merged_settle_gap
    )
    pairs = candidates.join_on_amount(unresolved_parts, tender_lines(till))
    if barred is not None:
        pairs = pairs.join(barred, ["order_id", "txn_id"], "left_anti")
    return (
        pairs.withColumns(
            {"tender_flag": lit(1), "matched_lines": col("order_line_count")}
        )
        .transform(candidates.score_candidates)
        .transform(candidates.match_report)
    )


def resolve_matches(
    amount_matches: DataFrame,
    merged_matches: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Select each order's final matches from its amount matches and merged item matches."""
    combined = candidates.union_matches(amount_matches, merged_matches)
    return candidates.deduplicate_matches(
        ranking.best_final_candidates(combined, rules)
    )


class Passes:
    """The matching pipeline for an order book and either POS items or a ``PosItemCache``.

    Stages are evaluated lazily, and those with several downstream consumers are materialized once.
    For a large cache, only transactions that can win a pass are aggregated. Any ``txn_id`` in
    ``taken`` is excluded for all orders.
    """

    def __init__(
        self,
        orders: OrderBook,
        till: DataFrame | PosItemCache,
        rules: MatchRules = DEFAULT_RULES,
        barred: ExcludedCandidates = None,
        taken: DataFrame | None = None,
    ) -> None:
        self.orders = orders
        self.rules = rules
        self.barred = barred
        self.taken = taken
        self._till = till

    def for_orders(self, orders: OrderBook) -> "Passes":
        """Return a pipeline for different orders that reuses the prepared POS data."""
        return Passes(orders, self._till, self.rules, self.barred, self.taken)

    def barring(self, barred: DataFrame, taken: DataFrame) -> "Passes":
        """Return a pipeline for the same orders and POS data, replacing the excluded pairs and transactions."""
        return Passes(self.orders, self._till, self.rules, barred, taken)

    def rescored(self, till: DataFrame | PosItemCache, rules: MatchRules) -> "Passes":
        """Return a pipeline for the same POS lines with different totals.

        The shortlist does not depend on totals, so it is reused.
        """
        passes = Passes(self.orders, till, rules, self.barred, self.taken)
        passes.shortlist = self.shortlist
        return passes

    @property
    def till(self) -> DataFrame:
        """The POS items of all transactions."""
        return self._till.items if isinstance(self._till, PosItemCache) else self._till

    @property
    def _is_narrowed(self) -> bool:
        return isinstance(self._till, PosItemCache) and self._till.is_worth_narrowing

    def _free(self, items: DataFrame) -> DataFrame:
        return (
            items
            if self.taken is None
            else materialize(items.join(self.taken, "txn_id", "left_anti"))
        )

    @cached_property
    def _searched(self) -> DataFrame:
        """The POS items to search, covering at least the transactions with any marketplace tender."""
        return self._free(
            self._till.marketplace_items if self._is_narrowed else self.till
        )

    @cached_property
    def shortlist(self) -> DataFrame:
        """The rows of :func:`store_shortlist`, possibly omitting some that cannot win the store pass."""
        initial_shortlist = store_shortlist(self.orders, self._searched, self.barred)
        if not self._is_narrowed:
            return materialize(initial_shortlist)
        # Any marketplace tender outranks none, so search other transactions only for orders with no such candidate.
        tender_shortlist = materialize(initial_shortlist.filter("tender_flag > 0"))
        remaining_orders = self.orders.only(
            self.orders.parts.join(tender_shortlist, "order_id", "left_anti")
        )
        fallback_shortlist = store_shortlist(
            remaining_orders,
            self._free(self._till.scans_shared_with(remaining_orders.items)),
            self.barred,
        )
        return tender_shortlist.unionByName(materialize(fallback_shortlist))

    @cached_property
    def by_store(self) -> DataFrame:
        shortlist = self.shortlist
        pos_items = self._searched
        if self._is_narrowed:
            # A transaction that appears in both tables has the same first line in each.
            pos_items = pos_items.unionByName(
                self._till.items_of(shortlist.filter("tender_flag = 0"))
            )
        shortlisted_items = prefilter(pos_items, shortlist, ["txn_id"])
        return materialize(
            match_by_store(self.orders, shortlisted_items, self.barred, shortlist)
        )

    @cached_property
    def _city_pass(self) -> DataFrame:
        return match_by_city(
            self.orders, self._searched, self.by_store, self.rules, self.barred
        )

    @cached_property
    def by_city(self) -> DataFrame:
        # In a normal run only the merge consumes this pass, so materialize it only when accessed directly.
        self._city_pass = materialize(self._city_pass)
        return self._city_pass

    @cached_property
    def merged(self) -> DataFrame:
        return materialize(merge_item_matches(self.by_store, self._city_pass))

    @cached_property
    def by_amount(self) -> DataFrame:
        return match_by_amount(
            self.orders, self._searched, self.merged, self.rules, self.barred
        )

    @cached_property
    def final(self) -> DataFrame:
        return resolve_matches(self.by_amount, self.merged, self.rules)

    @property
    def deciding_pairs(self) -> DataFrame:
        """The pairs that determine the result, possibly with duplicates. Excluding other pairs has no effect."""
        return union_tables(
            df.select("order_id", "txn_id")
            for df in (self.shortlist, self.by_city, self.by_amount)
        )

    @property
    def stages(self) -> dict[str, DataFrame]:
        """The output of each stage, keyed by name, in execution order."""
        return {
            "store": self.by_store,
            "city": self.by_city,
            "merge": self.merged,
            "amount": self.by_amount,
            "final": self.final,
        }

    @property
    def pairs_by_stage(self) -> DataFrame:
        """The order-transaction pairs output by each ``stage``, with a ``row_count`` per pair."""
        pairs = {
            stage: df.select("order_id", "txn_id") for stage, df in self.stages.items()
        }
        return (
            union_with_source("stage", pairs)
            .groupBy("stage", "order_id", "txn_id")
            .agg(count("*").alias("row_count"))
        )
