"""Verify that the query plan checks reject a disallowed plan."""

import pytest

from ringup.storage.scratch import materialize, materialize_all
from tests.support.plans import run_with_plan_checks


def test_detects_cross_join_in_intermediate_stage(spark):
    def query():
        _, cross_joined = materialize_all(
            spark.range(3), spark.range(3).crossJoin(spark.range(3).toDF("other"))
        )
        return materialize(cross_joined.distinct())

    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        run_with_plan_checks(query)
