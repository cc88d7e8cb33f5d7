"""Tests that aggregating only the transactions a pass needs gives the same results as aggregating all of them."""

import pytest

from ringup.catalog import QUERIES
from ringup.definitions import build_sql_definition
from ringup.operators.till import PosItemCache
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.plans import run_with_plan_checks


@pytest.fixture
def narrowed(spark, messy_dir, monkeypatch):
    """Return a query runner for the messy dataset that forces the prefiltering used for large POS tables."""

    def run_query(name):
        with monkeypatch.context() as patch:
            patch.setattr(PosItemCache, "is_worth_narrowing", True)
            patch.setattr(
                PosItemCache,
                "items",
                property(lambda _: pytest.fail("all transactions were folded")),
            )
            return run_with_plan_checks(QUERIES[name], spark, messy_dir)

    return run_query


@pytest.mark.parametrize("name", ["match_orders_date_range"])
def test_pos_prefiltering_matches_sql(narrowed, messy_dir, name):
    assert_matches_sql(narrowed(name), build_sql_definition(name), messy_dir)


@pytest.mark.parametrize(
    "name", ["grow_code_crosswalk", "rule_change_impact", "apply_match_reviews"]
)
def test_pos_prefiltering_preserves_results_of_jobs_that_rematch(
    spark, narrowed, messy_dir, name
):
    assert_rows_equal(narrowed(name), QUERIES[name](spark, messy_dir))
