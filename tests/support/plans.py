"""Helpers for inspecting the physical plans of a query's intermediate writes as well as its final result."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.readwriter import DataFrameWriter

from tests.support.compare import get_physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_captured_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


def watched_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer, recording the plan if capture is active. Replaces ``DataFrame.write`` in all tests."""
    if (plans := _captured_plans.get()) is not None:
        plans.append(get_physical_plan(df))
    return DataFrameWriter(df)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plans of DataFrames written inside the block by this thread and its worker threads."""
    token = _captured_plans.set(plans := [])
    try:
        yield plans
    finally:
        _captured_plans.reset(token)


def _iter_shuffle_row_counts(node: JavaObject) -> Iterator[int]:
    name = node.nodeName()
    if name == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _iter_shuffle_row_counts(child)


def run_with_shuffle_counts(
    query: Callable[[], DataFrame],
) -> tuple[DataFrame, list[int]]:
    """Run a query and return its result with the row count of every shuffle across all stages."""
    shuffle_counts = []

    def counting_writer(df: DataFrame) -> DataFrameWriter:
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        shuffle_counts.extend(_iter_shuffle_row_counts(execution.executedPlan()))
        return DataFrameWriter(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "write", property(counting_writer))
        counting_writer(result := query())
    return result, shuffle_counts


def run_with_plan_checks(query: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run a query and assert that none of its stages uses an unscalable operator."""
    with written_plans() as plans:
        result = query(*args)
    for plan in [*plans, get_physical_plan(result)]:
        assert "Physical Plan" in plan
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan
    return result
