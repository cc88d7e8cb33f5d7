"""Item overlap between the orders and transactions of one store or city.

The overlap of an order and a transaction, ``matched_lines``, is the sum of order lines times POS
lines over their shared UPCs. A block (one UPC at one location) pairs each of its orders with each
of its transactions, so a popular UPC at a high-volume location produces many weak candidates.
Callers that need only strong candidates can avoid shuffling the weak ones. Top candidates are selected
in the task that computes their overlap (:mod:`ringup.operators.tiles`). In a high-volume store, skewed
blocks are searched with bounds that prune a pair only when it provably cannot qualify. The bounds follow
Bayardo, Ma and Srikant, "Scaling up all pairs similarity search" (2007).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, lit

from ringup.operators.joins import join_null_safe, salted_join
from ringup.operators.orders import OrderBook
from ringup.operators.runs import (
    join_till,
    filter_in_scope,
    with_run_keys,
    with_scope_keys,
)
from ringup.operators.tiles import find_top_overlaps_by_tile, count_rows_by_location
from ringup.session import HOT_LOCATION_ORDERS, SKEWED_BLOCK_ROWS, SKEWED_STORE_PAIRS
from ringup.storage.scratch import materialize, materialize_all

# Keeps floating-point error in a sum of fractions from excluding an exact tie.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockingStrategy:
    """The location column used as the blocking key, and the columns besides the IDs that identify a candidate."""

    place: str
    order_columns: tuple[str, ...] = ()
    till_columns: tuple[str, ...] = ()


STORE_BLOCKING = BlockingStrategy("store_id")
CITY_BLOCKING = BlockingStrategy(
    "city", order_columns=("store_id", "delivery_date"), till_columns=("pos_date",)
)


def line_pair_count_expr() -> Column:
    """Return the number of line pairs represented by a joined order item and POS item."""
    return col("ordered_lines") * col("rung_lines")


class _CandidateKeys:
    """Key columns for a search, with helpers to aggregate item pairs into candidates."""

    def __init__(self, items: DataFrame, blocking: BlockingStrategy) -> None:
        self.place = with_scope_keys(items, blocking.place)
        self.block = ["upc", *self.place]
        self.txn = ["txn_id", *self.place]
        self.order = with_run_keys(items, "order_id", blocking.place)
        self.candidate = [
            *self.order,
            *blocking.order_columns,
            "txn_id",
            *blocking.till_columns,
        ]

    def terms(self, item_pairs: DataFrame) -> DataFrame:
        tender_pairs = (line_pair_count_expr() * col("tender_flag")).alias(
            "tender_pairs"
        )
        return item_pairs.select(
            *self.candidate, line_pair_count_expr().alias("matched_lines"), tender_pairs
        )

    def add_up(self, terms: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column) for column in ("matched_lines", "tender_pairs")
        )
        return terms.groupBy(self.candidate).agg(*sums)


def _add_tender_share(overlaps: DataFrame) -> DataFrame:
    return overlaps.withColumn(
        "tender_flag", col("tender_pairs") / col("matched_lines")
    ).drop("tender_pairs")


def _find_skewed_stores(store_sizes: DataFrame) -> DataFrame | None:
    """Return the stores with too many candidates for one task; None if there are none."""
    spark = store_sizes.sparkSession
    order_count = col("order_count")
    exceeds_pair_limit = order_count * col("txn_count") > SKEWED_STORE_PAIRS.of(spark)
    skewed = store_sizes.filter(
        exceeds_pair_limit | (order_count > HOT_LOCATION_ORDERS.of(spark))
    ).select("store_id")
    return None if skewed.isEmpty() else materialize(skewed)


class ItemOverlapFinder:
    """Finds candidate matches between an order book and POS items.

    Each search returns one row per candidate with ``matched_lines`` and ``tender_flag``, the fraction
    of its line pairs paid with a marketplace card.
    """

    def __init__(
        self, orders: OrderBook, pos_df: DataFrame, blocking: BlockingStrategy
    ) -> None:
        self._keys = keys = _CandidateKeys(orders.items, blocking)
        self._blocking = blocking
        self._place = blocking.place
        self._txn_columns = ["txn_id", *blocking.till_columns]
        self._orders = orders
        self._till_items = pos_df
        self._items = orders.items.select(
            *keys.order, *blocking.order_columns, "upc", "ordered_lines"
        )
        self._till = pos_df.select(
            with_run_keys(
                pos_df,
                "txn_id",
                self._place,
                "pos_date",
                "upc",
                "rung_lines",
                "tender_flag",
            )
        )

    def all(self) -> DataFrame:
        """Return every candidate."""
        return _add_tender_share(self._all_of(self._items))

    def with_headers(
        self, order_headers: DataFrame, txn_headers: DataFrame, depth: int | None = None
    ) -> DataFrame:
        """Return every candidate, or at least the top ``depth``, with its order and transaction header columns.

        Headers are joined to the items, which are far fewer than the candidates, so candidates are never shuffled.
        """
        order_key = with_run_keys(self._items, "order_id")
        txn_key = with_run_keys(self._till, "txn_id")
        items = self._items.join(order_headers, order_key)
        pos_df = self._till.drop(*set(txn_headers.columns).difference(txn_key))
        pos_df = (
            pos_df.join(txn_headers, txn_key)
            if len(txn_key) == 1
            else join_null_safe(pos_df, txn_headers, txn_key)
        )
        header_columns = [
            column for column in txn_headers.columns if column not in txn_key
        ]
        return _add_tender_share(
            find_top_overlaps_by_tile(
                items, pos_df, self._sizes(), ["txn_id", *header_columns], depth
            )
        )

    def leading_with_items(
        self, till_columns: Sequence[str], barred: DataFrame | None = None
    ) -> DataFrame:
        """Return at least each order's largest overlaps, with their item pairs in the ``shared`` array column.

        Each item pair has ``upc``, ``ordered_lines``, ``rung_lines``, ``tender_flag`` and the ``till_columns``.
        """
        pos_df = self._till_items.select(*self._till.columns, *till_columns)
        fields = ["upc", "ordered_lines", "rung_lines", "tender_flag", *till_columns]
        overlaps = find_top_overlaps_by_tile(
            self._items,
            pos_df,
            self._sizes(),
            self._txn_columns,
            1,
            barred=barred,
            listed=fields,
        )
        return _add_tender_share(overlaps)

    def leading(
        self,
        depth: int = 1,
        tender_first: bool = False,
        barred: DataFrame | None = None,
    ) -> DataFrame:
        """Return at least the top ``depth`` overlaps per order and location, including ties.

        With ``tender_first``, candidates are ranked by marketplace tender share, then by overlap.
        The (``order_id``, ``txn_id``) pairs in ``barred`` are excluded and do not affect the ranking.
        """
        location, sizes = self._place, self._sizes()

        def search_by_tile(*dfs: DataFrame) -> DataFrame:
            return _add_tender_share(
                find_top_overlaps_by_tile(
                    *dfs, self._txn_columns, depth, tender_first, barred
                )
            )

        skewed = (
            _find_skewed_stores(sizes) if self._blocking == STORE_BLOCKING else None
        )
        if skewed is None:
            return search_by_tile(self._items, self._till, sizes)
        unskewed = search_by_tile(
            *(
                df.join(skewed, location, "left_anti")
                for df in (self._items, self._till, sizes)
            )
        )
        orders = self._orders._replace(may_be_busy=True).transform(
            lambda df: df.join(skewed, location, "left_semi")
        )
        finder = ItemOverlapFinder(
            orders, self._till.join(skewed, location, "left_semi"), self._blocking
        )
        return unskewed.unionByName(
            finder._leading_by_joins(depth, tender_first, barred)
        ).select(*self._keys.candidate, "matched_lines", "tender_flag")

    def _leading_by_joins(
        self, depth: int, tender_first: bool, barred: DataFrame | None
    ) -> DataFrame:
        top_overlaps = self._search(lambda search: search.leading(depth, tender_first))
        if barred is None:
            return top_overlaps
        # The bounds may depend on an excluded pair, so search the affected orders without pruning.
        unpruned_overlaps = _add_tender_share(
            self._all_of(self._items.join(barred, "order_id", "left_semi"))
        )
        allowed_overlaps = unpruned_overlaps.join(
            barred, ["order_id", "txn_id"], "left_anti"
        )
        return top_overlaps.join(barred, "order_id", "left_anti").unionByName(
            allowed_overlaps
        )

    def covering(self, share: float) -> DataFrame:
        """Return a superset of the candidates whose overlap is at least ``share`` of their order's line count."""
        min_overlap = F.max("order_line_count") * (share - TOLERANCE)
        thresholds = self._orders.parts.groupBy(self._keys.order).agg(
            min_overlap.alias("floor")
        )
        return self._search(lambda search: search.reaching(thresholds))

    def _sizes(self) -> DataFrame:
        return materialize(count_rows_by_location(self._items, self._till, self._place))

    def _all_of(self, items: DataFrame) -> DataFrame:
        return self._keys.add_up(
            self._keys.terms(join_till(items, self._till, ["upc", self._place]))
        )

    def _search(
        self, search_hot_locations: Callable[["_BoundedSearch"], DataFrame]
    ) -> DataFrame:
        keys = self._keys
        hot_locations = self._orders.busy_places(self._place)
        if hot_locations is None:
            return self.all()
        hot_locations = materialize(hot_locations)
        hot_pos_df = filter_in_scope(self._till.join(hot_locations, self._place))
        hot_inputs = materialize_all(
            self._items.join(hot_locations, keys.place, "left_semi"), hot_pos_df
        )
        other_overlaps = self._all_of(
            self._items.join(hot_locations, keys.place, "left_anti")
        )
        return _add_tender_share(
            other_overlaps.unionByName(
                search_hot_locations(_BoundedSearch(*hot_inputs, keys))
            )
        )


def _get_nth_highest(
    df: DataFrame, by: Sequence[str], column: str, n: int, name: str
) -> DataFrame:
    if n == 1:
        return df.groupBy(*by).agg(F.max(column).alias(name))
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(desc(column)))
    return (
        df.withColumn("place", row_number)
        .filter(col("place") == n)
        .select(*by, col(column).alias(name))
    )


def _descending_frequency_window(basket_key: Sequence[str]) -> WindowSpec:
    """Return a cumulative window over a basket's skewed UPCs, ordered by descending frequency."""
    return Window.partitionBy(*basket_key).orderBy(desc("crowd"), "upc")


class _BoundedSearch:
    """Candidate search for high-volume locations. Skewed blocks are pruned with bounds; others are joined in full."""

    def __init__(
        self, items: DataFrame, pos_df: DataFrame, keys: _CandidateKeys
    ) -> None:
        self._keys = keys
        self._till = pos_df
        block_sizes = items.groupBy(keys.block).agg(count("*").alias("crowd"))
        skewed_blocks = materialize(
            block_sizes.filter(col("crowd") > SKEWED_BLOCK_ROWS.of(items.sparkSession))
        )
        self._crowded_items = items.join(skewed_blocks, keys.block)
        self._crowded_till = pos_df.join(skewed_blocks, keys.block)

        unskewed_pairs = salted_join(
            items.join(skewed_blocks, keys.block, "left_anti"), pos_df, keys.block
        )
        # A multi-day transaction may yield several candidates, so keep lower and upper bounds on its lines per UPC.
        postings = self._crowded_till.groupBy(*keys.txn, "upc", "crowd").agg(
            F.max("rung_lines").alias("least_lines"),
            F.sum("rung_lines").alias("most_lines"),
        )
        self._uncrowded, self._postings = materialize_all(
            keys.add_up(keys.terms(unskewed_pairs)), postings
        )

    def leading(self, depth: int, tender_first: bool) -> DataFrame:
        """Compute a lower bound on each order's top ``depth`` overlaps and return the candidates that meet it."""
        keys = self._keys
        seed_overlaps = self._uncrowded
        seed_postings = self._postings
        if tender_first:
            tender_only_txns = (
                self._till.groupBy(keys.txn)
                .agg(F.min("tender_flag").alias("flag"))
                .filter("flag = 1")
            )
            seed_overlaps = seed_overlaps.filter("tender_pairs > 0").join(
                tender_only_txns, keys.txn, "left_semi"
            )
            seed_postings = seed_postings.join(tender_only_txns, keys.txn, "left_semi")

        # At least `depth` transactions have `pace` or more lines of the block's UPC, which guarantees
        # each order in the block `depth` candidates with an overlap of at least `ordered_lines * pace`.
        cutoffs = materialize(
            _get_nth_highest(seed_postings, keys.block, "least_lines", depth, "pace")
        )
        skewed_bounds = self._crowded_items.join(cutoffs, keys.block).selectExpr(
            *keys.order, "ordered_lines * pace AS floor"
        )
        unskewed_bounds = _get_nth_highest(
            seed_overlaps, keys.order, "matched_lines", depth, "floor"
        )
        thresholds = (
            skewed_bounds.unionByName(unskewed_bounds)
            .groupBy(keys.order)
            .agg(F.max("floor").alias("floor"))
        )
        return self.reaching(thresholds, cutoffs)

    def reaching(
        self, thresholds: DataFrame, cutoffs: DataFrame | None = None
    ) -> DataFrame:
        """Return exact overlaps for the candidates that meet their order's ``floor`` threshold, if it has one."""
        keys = self._keys
        block_maxima = self._postings.groupBy(keys.block).agg(
            F.max("most_lines").alias("peak")
        )
        items = (
            self._crowded_items.groupBy(*keys.order, "upc", "crowd")
            .agg(F.sum("ordered_lines").alias("ordered_lines"))
            .join(block_maxima, keys.block)
            .withColumn("gain", col("ordered_lines") * col("peak"))
        )
        max_gains = items.groupBy(keys.order).agg(F.sum("gain").alias("total_gain"))
        bounds = materialize(
            thresholds.join(max_gains, keys.order, "full").fillna(
                0, ["floor", "total_gain"]
            )
        )

        def prune_below_threshold(
            overlaps: DataFrame, max_gain: Column | int
        ) -> DataFrame:
            can_meet_threshold = isnull("floor") | (
                col("matched_lines") + max_gain >= col("floor")
            )
            return (
                overlaps.join(bounds, keys.order, "left")
                .filter(can_meet_threshold)
                .select(overlaps.columns)
            )

        pair_key = [*keys.order, "txn_id"]
        partial_overlaps = prune_below_threshold(self._uncrowded, col("total_gain"))
        skewed_pairs = self._meet_in_crowds(items.join(bounds, keys.order), cutoffs)
        candidates = (
            skewed_pairs.select(pair_key)
            .union(partial_overlaps.select(pair_key))
            .distinct()
        )
        shared_items = candidates.join(self._crowded_items, keys.order).join(
            self._crowded_till, [*keys.txn, "upc"]
        )
        return prune_below_threshold(
            keys.add_up(partial_overlaps.unionByName(keys.terms(shared_items))), 0
        )

    def _meet_in_crowds(self, items: DataFrame, cutoffs: DataFrame | None) -> DataFrame:
        """Use prefix filtering to find the pairs that could meet the threshold on skewed UPCs alone.

        Such a pair is found through its least frequent shared UPC. Its overlap is bounded by the most that the
        order, and likewise the transaction, can contribute from that UPC and the more frequent ones. To tie or
        beat the transactions that set the cutoffs (``pace``), its ratios of line count to cutoff must also sum
        to at least one.
        """
        keys = self._keys
        order_window = _descending_frequency_window(keys.order)
        txn_window = _descending_frequency_window(keys.txn)
        probes = items.select(
            *keys.order,
            "upc",
            "floor",
            F.sum("gain").over(order_window).alias("gain"),
            F.max("ordered_lines").over(order_window).alias("repeats"),
        )
        postings = self._postings.withColumn(
            "lines", F.sum("most_lines").over(txn_window)
        )
        if cutoffs is not None:
            ratio_sum = F.sum(coalesce(col("most_lines") / col("pace"), lit(1.0))).over(
                txn_window
            )
            postings = postings.join(cutoffs, keys.block, "left").withColumn(
                "fractions", ratio_sum
            )
            postings = postings.filter(col("fractions") >= 1 - TOLERANCE)
        pairs = salted_join(
            materialize(probes.filter("gain >= floor")),
            postings.drop("crowd"),
            keys.block,
        )
        return pairs.filter("repeats * lines >= floor")
