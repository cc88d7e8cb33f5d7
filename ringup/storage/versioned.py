"""Parquet tables that jobs can update safely without a transactional table format.

Each write goes to a new directory and is committed by an empty marker file that references it.
Nothing is overwritten or deleted, so an interrupted write leaves the table unchanged.

A job numbers its steps. Step n reads its tables as they were before version n and writes version n
of each. Writing a version again supersedes the earlier attempt, so retrying a step is idempotent.
Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ringup.schemas import Schema, conform, to_ddl, create_local_df
from ringup.storage.folders import Folder

WHOLE, CHANGE, SINCE = "whole", "change", "since"
# Readers scan one directory per incremental commit, so the writer compacts them after this many.
MAX_CHANGES = 24


class _Commit(NamedTuple):
    version: int
    attempt: int
    kind: str
    write_id: str

    @classmethod
    def from_marker(cls, marker: str) -> "_Commit":
        version, attempt, kind, write_id = marker.split("-")
        return cls(int(version), int(attempt), kind, write_id)

    @property
    def first_version(self) -> int:
        """The earliest version covered by this commit."""
        if self.kind == CHANGE:
            return self.version
        return 0 if self.kind == WHOLE else int(self.kind.removeprefix(SINCE))

    @property
    def marker(self) -> str:
        return f"{self.version:010}-{self.attempt}-{self.kind}-{self.write_id}"

    @property
    def folder(self) -> str:
        return f"table_version={self.version}/write_id={self.write_id}"


class VersionedTable:
    """A versioned Parquet table under ``path``, empty until the first write.

    Args:
        key: The key columns that :meth:`replace` matches on. Keys do not have to be unique.
        partition_by: The partition columns. If they equal the key, entire partitions
            are replaced and no merge-on-read is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._log = Folder(spark.sparkContext, f"{path}/commits")
        self._schema = schema
        self._key = list(key)
        self._partition_by = list(partition_by)

    @property
    def next_version(self) -> int:
        """The latest committed version plus one, or 0 if there are no commits."""
        return max((commit.version + 1 for commit in self._commits()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding version ``before``."""
        commits = self._live_commits(before)
        if not commits:
            return create_local_df(self._spark, self._schema)
        df = self._scan(self._live_folders(commits))
        if self._merges_on_read and len(commits) > 1:
            # Aggregate only the incremental commits, so the large base version is just filtered.
            changes_df = self._scan([commit.folder for commit in commits[1:]])
            latest_df = changes_df.groupBy(self._key).agg(
                F.max("table_version").alias("newest")
            )
            key_conditions = [
                df[column].eqNullSafe(latest_df[column]) for column in self._key
            ]
            df = df.join(
                latest_df,
                [*key_conditions, col("table_version") < col("newest")],
                "left_anti",
            )
        return df.filter("NOT is_deletion").select(*self._schema)

    def append(self, version: int, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append rows and return them, read back from storage.

        Appends use tiered compaction, so read and write amplification grow only logarithmically
        with the number of versions. Without ``rebalance`` the rows are not shuffled, and until
        compaction a partition has one file for each task that wrote to it.
        """
        written_df, span = self._commit(version, CHANGE, df, rebalance=rebalance), 1
        while (version + 1) % (span * MAX_CHANGES) == 0:
            span *= MAX_CHANGES
        if span > 1 and not self._key:
            recent_commits = [
                commit
                for commit in self._live_commits(version + 1)
                if commit.version > version - span
            ]
            compacted_df = self._scan([commit.folder for commit in recent_commits])
            self._commit(
                version, f"{SINCE}{recent_commits[0].first_version}", compacted_df
            )
        return written_df

    def replace(
        self, version: int, df: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same keys, and return them, read back from storage.

        Existing rows for the keys in ``clear`` are also deleted, even if ``df`` has no rows for those keys.
        """
        if not self._key:
            raise ValueError("only a table with a key can replace rows")
        written_df = self._commit(version, CHANGE, df, clear)
        if self._merges_on_read and len(self._live_commits(version + 1)) > MAX_CHANGES:
            self.rewrite(version, self.read(version + 1))
        return written_df

    def rewrite(self, version: int, df: DataFrame) -> DataFrame:
        """Replace the entire table with ``df`` and return its rows, read back from storage."""
        return self._commit(version, WHOLE, df)

    def folders_in_use(self, before: int | None = None) -> list[str]:
        """List the directories that :meth:`read` needs, so a retention job can expire the others."""
        return [
            f"{self._data}/{folder}"
            for folder in self._live_folders(self._live_commits(before))
        ]

    @property
    def _replaces_partitions(self) -> bool:
        return bool(self._key) and self._key == self._partition_by

    @property
    def _merges_on_read(self) -> bool:
        return bool(self._key) and not self._replaces_partitions

    def _commits(self) -> list[_Commit]:
        return sorted(map(_Commit.from_marker, self._log.names()))

    def _live_commits(self, before: int | None) -> list[_Commit]:
        """List the latest attempt of each version, excluding versions covered by a later commit."""
        live_commits = []
        for commit in reversed(self._commits()):
            if before is None or commit.version < before:
                live_commits.append(commit)
                before = commit.first_version
        return live_commits[::-1]

    def _live_folders(self, commits: list[_Commit]) -> list[str]:
        if not self._replaces_partitions:
            return [commit.folder for commit in commits]
        latest_by_partition = {
            name: f"{commit.folder}/{name}"
            for commit in commits
            for name in Folder(
                self._spark.sparkContext, f"{self._data}/{commit.folder}"
            ).names()
            if "=" in name
        }
        return list(latest_by_partition.values())

    def _scan(self, folders: list[str]) -> DataFrame:
        storage_schema = {
            **self._schema,
            "is_deletion": "boolean",
            "table_version": "bigint",
            "write_id": "string",
        }
        reader = self._spark.read.schema(to_ddl(storage_schema)).option(
            "basePath", self._data
        )
        return reader.parquet(*(f"{self._data}/{folder}" for folder in folders))

    def _commit(
        self,
        version: int,
        kind: str,
        df: DataFrame,
        clear: DataFrame | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        output_df = conform(df, self._schema, self._data).withColumn(
            "is_deletion", lit(False)
        )
        if clear is not None:
            tombstones_df = clear.select(*self._key, lit(True).alias("is_deletion"))
            output_df = output_df.unionByName(tombstones_df, allowMissingColumns=True)
        if self._partition_by and rebalance:
            # Rebalancing avoids small files while still splitting skewed partitions across tasks.
            output_df = output_df.hint("rebalance", *self._partition_by)

        attempt = sum(commit.version == version for commit in self._commits())
        commit = _Commit(version, attempt, kind, uuid4().hex)
        output_df.write.partitionBy(self._partition_by).parquet(
            f"{self._data}/{commit.folder}", compression="zstd"
        )
        self._log.add_marker(commit.marker)
        return (
            self._scan([commit.folder]).filter("NOT is_deletion").select(*self._schema)
        )
