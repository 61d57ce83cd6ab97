"""Restart-safe appends and upserts on plain Parquet.

Each write is a numbered commit in its own folder, so its cost depends only on the rows written.
Readers see only completed commits. Reusing a commit number overwrites that commit, so replays are
idempotent for a stream that uses its batch ID as the commit number. A table supports one writer
at a time unless it is ``shared``, in which case each write reserves a unique commit number.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textsieve.runtime import dataframe_from_rows
from textsieve.sources.folders import (
    exists,
    list_committed_numbers,
    reserve_number,
    write_parquet,
)
from textsieve.sources.workspace import Workspace

COMPACT_AFTER_COMMITS = 64


class AppendTable:
    """An append-only table stored in ``<name>/commit=<number>`` folders."""

    def __init__(
        self, workspace: Workspace, name: str, schema: str, shared: bool = False
    ):
        self.spark = workspace.spark
        self.path = workspace.path(name)
        self.schema = schema
        self.shared = shared
        self.columns = StructType.fromDDL(schema).names

    def commits(self) -> list[int]:
        return list_committed_numbers(self.spark, self.path, "commit=")

    def next_commit(self) -> int:
        if self.shared:
            return reserve_number(self.spark, self.path, "commit=", first=0)
        return max(self.commits(), default=-1) + 1

    def append(self, df: DataFrame, commit: int | None = None) -> DataFrame:
        """Write ``df`` as the given commit (the next by default) and return the stored rows."""
        commit = self.next_commit() if commit is None else commit
        write_parquet(df.select(*self.columns), f"{self.path}/commit={commit}")
        return self.rows_of([commit]).drop("commit")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all commits, or only those numbered below ``before``."""
        commits = [
            commit for commit in self.commits() if before is None or commit < before
        ]
        return self.rows_of(commits).drop("commit")

    def rows_of(self, commits: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit`` partition column."""
        schema = f"{self.schema}, commit bigint"
        if not commits:
            return dataframe_from_rows(self.spark, [], schema)
        folders = [f"{self.path}/commit={commit}" for commit in commits]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class PartitionedLog:
    """Streaming output partitioned as ``<name>/<column>=<value>/batch=<number>``.

    Readers specify the partition values they need, so no other partition is listed or scanned,
    however long the stream has run. A replayed batch overwrites its own partitions.
    """

    def __init__(
        self, workspace: Workspace, name: str, schema: str, partition_column: str
    ):
        self.spark = workspace.spark
        self.path = workspace.path(name)
        self.schema = f"{schema}, batch bigint"
        self.column = partition_column

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch", F.lit(batch_id)).to(
            StructType.fromDDL(self.schema)
        )
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, partitionBy=[self.column, "batch"])

    def read(self, partition_values: Iterable[object], before: int) -> DataFrame:
        """Read the given partitions, limited to batch IDs below ``before``."""
        paths = (
            f"{self.path}/{self.column}={value}" for value in sorted(partition_values)
        )
        if folders := [folder for folder in paths if exists(self.spark, folder)]:
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            return (
                reader.parquet(*folders).filter(F.col("batch") < before).drop("batch")
            )
        return dataframe_from_rows(self.spark, [], self.schema).drop("batch")


class UpsertTable:
    """A table with one row per key. Changes are appended, then merged on read or compaction.

    The latest row for each key wins, unless ``combine`` maps every non-key column to an aggregate
    function, such as "sum" or "max", that merges new and existing values. Keys whose row fails the
    ``present`` predicate are deleted. A ``shared`` table is never compacted, because a snapshot
    would hide an earlier commit that another job is still writing.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
        present: str = "true",
        compact_after: int = COMPACT_AFTER_COMMITS,
        shared: bool = False,
    ):
        self._changes = AppendTable(workspace, f"{name}/changes", schema, shared)
        self._snapshots = AppendTable(workspace, f"{name}/snapshots", schema)
        self.keys = list(keys)
        self.combine = combine
        self.present = present
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, commit: int | None = None) -> DataFrame:
        """Upsert ``df`` as the given commit (the next by default) and return the stored rows.

        Keys must be unique within ``df``. When a stream supplies ``commit``, earlier commits are
        listed only if a compaction may be due.
        """
        commit = self._changes.next_commit() if commit is None else commit
        stored = self._changes.append(df, commit)
        if not self._changes.shared and (commit + 1) % self.compact_after == 0:
            self._compact_if_due()
        return stored

    def has_commits(self) -> bool:
        return any(self._needed_commits())

    def read(self) -> DataFrame:
        snapshot, pending = self._needed_commits()
        df = self._rows(snapshot, pending)
        if len(snapshot) + len(pending) > 1:
            df = self._fold(df)
        return df.filter(self.present).select(*self._changes.columns)

    def unfolded(self) -> DataFrame:
        """Return the unmerged rows of a ``combine`` table, for callers that aggregate them anyway."""
        return self._rows(*self._needed_commits()).drop("commit")

    def history(self) -> DataFrame:
        """Return every row ever upserted, with its ``commit`` number."""
        return self._changes.rows_of(self._changes.commits())

    def _compact_if_due(self) -> None:
        """Compact pending changes into a new snapshot once they reach the last one's row count.

        Compaction becomes less frequent as the table grows, so the amortized cost per row is constant.
        """
        snapshot, pending = self._needed_commits()
        if not pending:
            return
        if (
            self._changes.rows_of(pending).count()
            >= self._snapshots.rows_of(snapshot).count()
        ):
            self._snapshots.append(self.read(), pending[-1])

    def _needed_commits(self) -> tuple[list[int], list[int]]:
        """Return the commit numbers of the latest snapshot, if any, and of all later changes."""
        snapshot = self._snapshots.commits()[-1:]
        last_compacted = max(snapshot, default=-1)
        return snapshot, [
            commit for commit in self._changes.commits() if commit > last_compacted
        ]

    def _rows(self, snapshot: list[int], pending: list[int]) -> DataFrame:
        changes = self._changes.rows_of(pending)
        return (
            self._snapshots.rows_of(snapshot).unionByName(changes)
            if snapshot
            else changes
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._changes.columns if name not in self.keys
        ]
        grouped = df.groupBy(*self.keys)
        if self.combine is None:
            latest = grouped.agg(
                F.max_by(F.struct(*value_columns), "commit").alias("latest")
            )
            return latest.select(*self.keys, "latest.*")
        return grouped.agg(
            *(
                F.expr(f"{self.combine[name]}({name}) AS {name}")
                for name in value_columns
            )
        )
