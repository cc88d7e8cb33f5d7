"""Tests that the city pass traces are consistent with that pass's scores."""

from collections import Counter

from ringup.operators.ranking import best_city_candidates
from ringup.plans import trace
from ringup.plans.reconciliation import Reconciliation
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def test_city_traces_reproduce_city_matches(spark, messy_dir, messy_run, monkeypatch):
    monkeypatch.setattr(
        Reconciliation, "from_folder", lambda spark, data_dir: messy_run
    )
    candidates = trace.city_overlap(spark, messy_dir)
    overlaps = Counter()
    assert_rows_equal(best_city_candidates(candidates), messy_run.passes.by_city)

    for *candidate_key, _, order_line_count, pos_line_count in collect_sorted_rows(
        trace.city_item_pairs(spark, messy_dir)
    ):
        overlaps[tuple(candidate_key)] += order_line_count * pos_line_count
    assert_rows_equal(
        candidates.select(*trace.CITY_CANDIDATE_KEY, "matched_lines"),
        [(*key, n) for key, n in overlaps.items()],
    )
    assert len({(key[2], n) for key, n in overlaps.items()}) == len(
        {key[2] for key in overlaps}
    )
