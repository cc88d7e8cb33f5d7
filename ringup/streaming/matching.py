"""Streaming jobs that join the order feed with the POS feed, regardless of arrival order.

A stream-stream join would keep all lines of a hot UPC in one state partition, and could not retract
a match. These jobs persist both sides in tables instead, and join each micro-batch against them
using the batch operators, which handle skewed keys.
"""

from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from ringup import schemas
from ringup.functions.dates import delivery_window_dates, delivery_window
from ringup.operators import orders, till
from ringup.operators.joins import join_within_delivery_window, filter_by_keys
from ringup.operators.overlap import line_pair_count_expr
from ringup.operators.scope import (
    DateBound,
    get_covering_range,
    parse_explicit_window,
    order_cities,
)
from ringup.plans.incremental import RematchResult, diff_match_rows, rematch
from ringup.rules import DEFAULT_RULES, MatchRules
from ringup.schemas import MATCHES, TOTAL_MONEY_TYPE, Schema, conform
from ringup.session import map_concurrently
from ringup.storage.scratch import materialize, materialize_all
from ringup.storage.versioned import VersionedTable
from ringup.streaming.job import StreamJob

SHARED_ITEMS_SCHEMA: Schema = {
    "order_id": "bigint",
    "txn_id": "bigint",
    "upc": "string",
    "matched_lines": "bigint",
}
DUE_ORDERS_SCHEMA: Schema = {
    "order_id": "bigint",
    "store_id": "bigint",
    "city": "string",
    "due_date": "date",
    "order_sales": TOTAL_MONEY_TYPE,
}
REVISIONS_SCHEMA: Schema = {"revision": "bigint", "change": "string", **MATCHES}
DATE_COLUMN_BY_FEED = {"ordered": "delivery_date", "rung": "pos_date"}


class FeedBatch(NamedTuple):
    """The rows of one feed, split into earlier batches and the current batch."""

    earlier: DataFrame
    new: DataFrame

    @property
    def all(self) -> DataFrame:
        return self.earlier.unionByName(self.new)


class PairingJob(StreamJob):
    """Persists cleaned order lines and relevant POS rows, partitioned by date, and updates its tables from them."""

    feeds = {"order_lines": schemas.ORDER_LINES, "pos_lines": schemas.POS_LINES}

    def __init__(
        self,
        path: str,
        stores: DataFrame,
        products: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(stores.sparkSession, path)
        self._stores = conform(stores, schemas.STORES, "stores")
        self._products = conform(products, schemas.PRODUCTS, "products")
        self._rules = rules

    @abstractmethod
    def _till_rows(self, pos_lines: DataFrame) -> DataFrame:
        """Select the rows and columns of the POS stream that the job needs to persist."""

    @abstractmethod
    def _update(self, version: int, order_feed: FeedBatch, pos_feed: FeedBatch) -> None:
        """Write the given version of the job-specific tables."""

    def transform(self, order_lines: DataFrame, pos_lines: DataFrame) -> DataFrame:
        cleaned = orders.clean_order_lines(order_lines, self._stores, self._rules).drop(
            "item"
        )
        pos_rows = self._till_rows(pos_lines).select(struct("*").alias("rung"))
        return cleaned.select(struct("*").alias("ordered")).unionByName(
            pos_rows, allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        self._take_in(materialize(batch), version)

    def _take_in(self, batch: DataFrame, version: int) -> None:
        """Persist both feeds and update the tables. The batch is read once per feed."""

        def append_feed(feed: str) -> FeedBatch:
            new_rows = batch.filter(isnotnull(feed)).select(f"{feed}.*")
            if feed == "ordered":
                # Every later batch groups these lines by order, and shuffles far less if they are co-located.
                new_rows = new_rows.hint("rebalance", "order_id").sortWithinPartitions(
                    DATE_COLUMN_BY_FEED[feed], "store_id", "order_id"
                )
            table = VersionedTable(
                self.spark,
                f"{self.path}/{feed}",
                dict(new_rows.dtypes),
                partition_by=[DATE_COLUMN_BY_FEED[feed]],
            )
            return FeedBatch(
                table.read(before=version),
                table.append(version, new_rows, rebalance=False),
            )

        self._update(
            version,
            *map_concurrently(self.spark, append_feed, list(DATE_COLUMN_BY_FEED)),
        )

    def _table(self, name: str, schema: Schema, *key: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}", schema, key)


class StoreOverlap(PairingJob):
    """Finds marketplace-tender transactions that share items with an order, within its store and delivery window."""

    @property
    def _shared_items(self) -> VersionedTable:
        return self._table("shared_items", SHARED_ITEMS_SCHEMA)

    def result(self) -> DataFrame:
        # Repartition first: with few rows per pair, partial aggregation gains nothing, and count_distinct would shuffle twice.
        candidates = (
            self._shared_items.read()
            .repartition("order_id", "txn_id")
            .groupBy("order_id", "txn_id")
        )
        return candidates.agg(
            F.sum("matched_lines").alias("matched_lines"),
            count_distinct("upc").alias("matched_items"),
        )

    def _till_rows(self, pos_lines: DataFrame) -> DataFrame:
        tender_lines = till.tender_lines(
            till.keep_merchandise(pos_lines, self._products, self._rules)
        )
        joinable_lines = tender_lines.select(
            "line_id", "txn_id", "store_id", "upc", "pos_date"
        ).dropna()
        return joinable_lines.dropDuplicates(["line_id"]).drop("line_id")

    def _pair(self, order_lines: DataFrame, pos_lines: DataFrame) -> DataFrame:
        order_item_key = ["order_id", "store_id", "upc", "delivery_date"]
        left = (
            order_lines.dropna(subset=order_item_key)
            .groupBy(order_item_key)
            .agg(count("*").alias("ordered_lines"))
        )
        right = pos_lines.groupBy(pos_lines.columns).agg(count("*").alias("rung_lines"))
        joined = join_within_delivery_window(
            *materialize_all(left, right), ["store_id", "upc"], self._rules
        )
        return joined.select(
            "order_id", "txn_id", "upc", line_pair_count_expr().alias("matched_lines")
        )

    def _update(self, version: int, order_feed: FeedBatch, pos_feed: FeedBatch) -> None:
        # Each pair of lines is emitted exactly once, in the batch where the later of the two arrives.
        # Stored lines are pruned to the dates that can match this batch.
        rules = self._rules
        pos_date_range = get_covering_range(order_feed.new, *delivery_window(rules))
        delivery_date_range = get_covering_range(
            pos_feed.new,
            date_sub("pos_date", rules.days_after),
            date_add("pos_date", rules.days_before),
        )
        new_order_pairs = self._pair(
            order_feed.new, till.filter_date_window(pos_feed.all, pos_date_range)
        )
        new_pos_pairs = self._pair(
            order_feed.earlier.filter(delivery_date_range.holds("delivery_date")),
            pos_feed.new,
        )
        self._shared_items.append(version, new_order_pairs.union(new_pos_pairs))


class OverdueOrderAlerts(PairingJob):
    """Lists overdue orders with no marketplace-tender POS line for any of their items in their city.

    The POS feed drives event time: an order is overdue once any store has sent a line dated after its due date.
    """

    @property
    def _alerts(self) -> VersionedTable:
        return self._table("alerts", DUE_ORDERS_SCHEMA, "order_id")

    def result(self) -> DataFrame:
        return self._alerts.read()

    def write_batch(self, batch: DataFrame, version: int) -> None:
        """Deduplicate the batch so each POS date and each (city, UPC, date) is stored once per batch."""
        super().write_batch(batch.distinct(), version)

    def _till_rows(self, pos_lines: DataFrame) -> DataFrame:
        tender_lines = till.tender_lines(
            till.keep_merchandise(pos_lines, self._products, self._rules)
        )
        item_scans = (
            till.attach_pos_store(tender_lines, self._stores)
            .select("city", "upc", "pos_date")
            .dropna()
        )
        return item_scans.unionByName(
            pos_lines.select("pos_date").dropna(), allowMissingColumns=True
        )

    def _update(self, version: int, order_feed: FeedBatch, pos_feed: FeedBatch) -> None:
        # New POS lines can only add matches, so a matched order is re-evaluated only if it changes.
        pending_table = self._table("waiting", DUE_ORDERS_SCHEMA)
        open_ids = (
            pending_table.read(before=version)
            .select("order_id")
            .union(order_feed.new.select("order_id"))
        )
        lines = order_feed.all.join(open_ids, "order_id", "left_semi")
        headers = materialize(
            orders.order_headers(lines).dropna(subset=["city", "delivery_date"])
        )
        item_scans = till.filter_date_window(
            pos_feed.all, get_covering_range(headers, *delivery_window(self._rules))
        )
        matched = (
            headers.join(orders.order_codes(lines), "order_id")
            .withColumn("pos_date", explode(delivery_window_dates(self._rules)))
            .join(item_scans, ["city", "upc", "pos_date"], "left_semi")
        )
        with_due_date = headers.withColumn(
            "due_date", date_add("delivery_date", self._rules.days_after)
        )
        unmatched = pending_table.rewrite(
            version, with_due_date.join(matched, "order_id", "left_anti")
        )

        watermark_table = self._table("clock", {"pos_date": "date"})
        pos_dates = watermark_table.read(before=version).union(
            pos_feed.new.select("pos_date")
        )
        max_pos_date = watermark_table.rewrite(
            version, pos_dates.agg(F.max("pos_date").alias("pos_date"))
        )
        overdue = unmatched.filter(col("due_date") < max_pos_date.scalar())
        existing_alerts = self._alerts.read(before=version)
        resolved_alerts = existing_alerts.join(overdue, "order_id", "left_anti")
        self._alerts.replace(
            version, overdue.subtract(existing_alerts), clear=resolved_alerts
        )


class LiveMatches(PairingJob):
    """Incrementally maintains the match table so it equals a full run over all lines ingested so far.

    The POS date range is fixed, since a window derived from the orders would shift as they arrive.
    """

    def __init__(
        self,
        path: str,
        stores: DataFrame,
        products: DataFrame,
        start: DateBound,
        end: DateBound,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(path, stores, products, rules)
        self._window = parse_explicit_window(start, end)
        if self._window is None:
            raise ValueError("live matching needs both a start and an end")
        self._matches = self._table("matches", MATCHES, "order_id")

    def result(self) -> DataFrame:
        return self._matches.read()

    def write_batch(self, batch: DataFrame, version: int) -> None:
        """Ingest the batch without materializing it: the stream is stateless, so it is safe to read twice."""
        self._take_in(batch, version)

    def _till_rows(self, pos_lines: DataFrame) -> DataFrame:
        return (
            till.filter_date_window(pos_lines, self._window)
            .transform(till.keep_merchandise, self._products, self._rules)
            .transform(till.attach_pos_store, self._stores)
            .dropna(subset=["txn_id", "city"])
            .drop("product_type", "account", "division")
        )

    def _rematch(
        self, version: int, order_feed: FeedBatch, pos_feed: FeedBatch
    ) -> RematchResult:
        # A city's first order brings its stored POS lines into scope, so treat them as newly arrived.
        new_cities = order_cities(order_feed.new).join(
            order_cities(order_feed.earlier), "city", "left_anti"
        )
        new_pos_lines = pos_feed.new.unionByName(
            filter_by_keys(pos_feed.earlier, new_cities, "city")
        )
        scoped_pos_lines = filter_by_keys(pos_feed.all, order_feed.all, "city")
        return rematch(
            order_feed.all,
            scoped_pos_lines,
            self._matches.read(before=version),
            order_feed.new,
            new_pos_lines,
            self._rules,
        )

    def _store(self, version: int, update: RematchResult) -> DataFrame:
        if update.is_whole:
            return self._matches.rewrite(version, update.matches)
        return self._matches.replace(version, update.matches, clear=update.order_ids)

    def _update(self, version: int, order_feed: FeedBatch, pos_feed: FeedBatch) -> None:
        self._store(version, self._rematch(version, order_feed, pos_feed))


class MatchRevisions(LiveMatches):
    """Publishes a change data feed of the live match table, for downstream systems that replicate it.

    Each record is a match table row plus its ``revision`` and a ``change`` type: 'provisional' for a
    new row of an order with no previous rows, 'corrected' for a new row of an order that had rows,
    and 'withdrawn' for a deleted row. Applying the changes in order reproduces the match table.
    """

    @property
    def _revisions(self) -> VersionedTable:
        return self._table("revisions", REVISIONS_SCHEMA)

    def result(self) -> DataFrame:
        return self._revisions.read()

    def _update(self, version: int, order_feed: FeedBatch, pos_feed: FeedBatch) -> None:
        update = self._rematch(version, order_feed, pos_feed)
        before = self._matches.read(before=version)
        after = self._store(version, update)
        if not update.is_whole:
            before = before.join(update.order_ids, "order_id", "left_semi")

        existing_orders = before.select(
            "order_id", lit(True).alias("had_rows")
        ).distinct()
        changed = (
            diff_match_rows(before, after)
            .filter("was_there != is_there")
            .join(existing_orders, "order_id", "left")
        )
        change_type = (
            when(col("was_there"), "withdrawn")
            .when(col("had_rows"), "corrected")
            .otherwise("provisional")
        )
        self._revisions.append(
            version,
            changed.withColumns({"revision": lit(version), "change": change_type}),
        )
