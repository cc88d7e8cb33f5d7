"""Tests for scratch tables and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ringup.storage import versioned
from ringup.storage.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialize_all,
    new_scratch_path,
    scratch_step,
)
from ringup.storage.versioned import VersionedTable
from tests.support.compare import assert_rows_equal
from tests.support.faults import SimulatedCrash, stop_before_commit
from tests.support.rows import day, table

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "string"}
DAILY_SCHEMA = {"day": "date", "value": "string"}


def make_stub_session(spark_context, checkpoint_dir):
    return SimpleNamespace(
        sparkContext=spark_context, conf={CHECKPOINT_DIR: checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir(spark, tmp_path):
    first_path, second_path = (
        new_scratch_path(make_stub_session(spark.sparkContext, str(tmp_path)), "stage")
        for _ in range(2)
    )
    assert first_path != second_path
    assert Path(first_path).parent.parent == tmp_path


def test_cluster_without_shared_checkpoint_dir_raises():
    class StubClusterContext:
        master = "yarn"
        getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(make_stub_session(StubClusterContext(), None), "stage")


def test_materialized_table_is_computed_once(spark):
    random_df = materialize(
        spark.range(20).selectExpr("reflect('java.lang.Math', 'random') AS draw")
    )
    assert_rows_equal(random_df, random_df.filter("true"))


def test_scratch_step_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_step(spark):
        step_files = [
            file
            for df in materialize_all(spark.range(3), spark.range(4))
            for file in df.inputFiles()
        ]
    assert step_files and not any(
        Path(urlparse(file).path).exists() for file in step_files
    )
    assert outer_df.count() == 3


def test_replaces_and_deletes_rows_by_key(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"]
    )
    assert_rows_equal(versioned_table.read(), [])
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
    versioned_table.replace(0, table(spark, KEY_VALUE_SCHEMA, initial_rows))
    versioned_table.replace(
        1,
        table(spark, KEY_VALUE_SCHEMA, [(1, "x"), (None, "y")]),
        clear=table(spark, KEY_VALUE_SCHEMA, [(1, ""), (2, "")]),
    )
    assert_rows_equal(versioned_table.read(), [(1, "x"), (3, "d"), (None, "y")])
    assert_rows_equal(versioned_table.read(before=1), initial_rows)


def test_rewriting_version_supersedes_previous_attempt(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    versioned_table.append(0, table(spark, KEY_VALUE_SCHEMA, [(1, "kept")]))
    versioned_table.append(1, table(spark, KEY_VALUE_SCHEMA, [(2, "first try")]))
    versioned_table.append(1, table(spark, KEY_VALUE_SCHEMA, [(3, "second try")]))
    with stop_before_commit(str(tmp_path)), pytest.raises(SimulatedCrash):
        versioned_table.append(2, table(spark, KEY_VALUE_SCHEMA, [(4, "half-written")]))
    assert_rows_equal(versioned_table.read(), [(1, "kept"), (3, "second try")])
    assert versioned_table.next_version == 2


def test_partition_keyed_table_reads_only_latest_files_per_partition(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), DAILY_SCHEMA, key=["day"], partition_by=["day"]
    )
    versioned_table.replace(0, table(spark, DAILY_SCHEMA, []))
    assert_rows_equal(versioned_table.read(), [])
    versioned_table.replace(
        1,
        table(
            spark,
            DAILY_SCHEMA,
            [(day(0), "a"), (day(1), "b"), (day(2), "c"), (None, "d")],
        ),
    )
    versioned_table.replace(
        2,
        table(spark, DAILY_SCHEMA, [(day(1), "x"), (None, "y")]),
        clear=table(spark, DAILY_SCHEMA, [(day(2), "")]),
    )
    assert_rows_equal(
        versioned_table.read(), [(day(0), "a"), (day(1), "x"), (None, "y")]
    )
    assert (
        sum(
            "table_version=1" in urlparse(file).path
            for file in versioned_table.read().inputFiles()
        )
        == 1
    )


def test_accumulated_changes_are_compacted_into_one_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGES", 2)
    versioned_table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"]
    )
    for version in range(3):
        versioned_table.replace(
            version,
            table(spark, KEY_VALUE_SCHEMA, [(version, "new"), (9, str(version))]),
        )
    assert len(versioned_table.folders_in_use()) == 1
    assert_rows_equal(
        versioned_table.read(), [(0, "new"), (1, "new"), (2, "new"), (9, "2")]
    )


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGES", 2)
    versioned_table = VersionedTable(
        spark, str(tmp_path), DAILY_SCHEMA, partition_by=["day"]
    )
    folder_counts = []
    for version in [0, 1, 2, 3, 3, 4, 5, 6]:
        versioned_table.append(
            version, table(spark, DAILY_SCHEMA, [(day(version % 2), str(version))])
        )
        folder_counts.append(len(versioned_table.folders_in_use()))
    assert folder_counts == [1, 1, 2, 1, 1, 2, 2, 3]
    for version_count in (3, 7):
        assert_rows_equal(
            versioned_table.read(before=version_count),
            [(day(version % 2), str(version)) for version in range(version_count)],
        )
