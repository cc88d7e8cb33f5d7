"""Apply manual review verdicts to produce the final links between orders and transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ringup.operators.candidates import select_matched_pairs
from ringup.operators.joins import filter_by_keys, prefilter
from ringup.plans.reconciliation import Reconciliation
from ringup.storage.scratch import materialize, materialize_all

PAIR_KEY = ["order_id", "txn_id"]


def apply_match_reviews(run: Reconciliation, verdicts: DataFrame) -> DataFrame:
    """Keep confirmed pairs, exclude rejected pairs, and find the best remaining match for all other orders.

    A true verdict confirms its pair if the order and the transaction both exist, regardless of store and date.
    That transaction is then excluded for all other orders. Exclusions apply before any pass ranks or resolves matches.
    Only orders whose result depended on an excluded pair are rematched.

    Returns:
        ``order_id``, ``txn_id`` and the ``source`` of the link: 'clerk' if a reviewer confirmed it, 'rules' if the
        original run found it, or 'rematch' if it was selected only because other pairs were excluded.
    """
    approved, rejected = materialize_all(
        *(
            verdicts.filter(condition).select(PAIR_KEY)
            for condition in ("verdict", "NOT verdict")
        )
    )
    for id_column, lines in zip(PAIR_KEY, (run.order_parts, run.goods), strict=True):
        approved = filter_by_keys(
            approved, prefilter(lines, approved, [id_column]), id_column
        )
    confirmed = materialize(approved.select(PAIR_KEY))

    deciding_pairs = materialize(
        run.passes.deciding_pairs.join(confirmed, "order_id", "left_anti")
    )
    excluded_pairs = deciding_pairs.join(rejected, PAIR_KEY, "left_semi").unionByName(
        deciding_pairs.join(confirmed, "txn_id", "left_semi")
    )
    affected_orders = run.passes.orders.only(excluded_pairs)
    rematched = select_matched_pairs(
        run.passes.for_orders(affected_orders).barring(rejected, taken=confirmed).final
    )

    rule_matches = materialize(select_matched_pairs(run.passes.final)).withColumn(
        "source", lit("rules")
    )
    unaffected_matches = rule_matches.join(confirmed, "order_id", "left_anti").join(
        affected_orders.parts, "order_id", "left_anti"
    )
    rematched_with_source = rematched.join(rule_matches, PAIR_KEY, "left").fillna(
        {"source": "rematch"}
    )
    return (
        confirmed.withColumn("source", lit("clerk"))
        .unionByName(unaffected_matches)
        .unionByName(rematched_with_source)
    )
