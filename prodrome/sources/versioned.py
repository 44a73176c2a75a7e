"""A versioned Parquet table that supports upserts by key, at a cost proportional to the size of the change."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.wide import select_by_name
from prodrome.operators.joins import Lookup
from prodrome.storage import glob, join_path, remove_own_folder, replacing, write_file

TOMBSTONE_COLUMN = "_removed"

_SNAPSHOT = "_SNAPSHOT"
_CHANGES = "_CHANGES"


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool


class VersionedTable:
    """A merge-on-read table stored as numbered versions: a full snapshot followed by deltas.

    A key's current rows come from the latest version that contains it. A version is committed only
    once its marker file is written, so an interrupted write leaves the table unchanged, and
    committing the same change again is idempotent. The table is compacted into a new snapshot after
    ``max_changes`` deltas. Concurrent writers are not supported.

    On each snapshot, the writer deletes its own versions that predate the previous snapshot. This
    bounds the number of versions in a long-running stream and gives readers one full compaction
    cycle to finish. Versions written by earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str = "eid", max_changes: int = 16
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.max_changes = max_changes
        self._own_versions: set[int] = set()

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default), using that version's schema."""
        commits = self._since_snapshot(version)
        if not commits or version not in (None, commits[-1].version):
            raise FileNotFoundError(f"{self.path} holds no such committed version")
        folders = [self._folder(commit.version) for commit in commits]
        stored_df = self.spark.read.schema(
            self.spark.read.parquet(folders[-1]).schema
        ).parquet(*folders)
        live_df = stored_df.filter(~F.col(TOMBSTONE_COLUMN))
        if len(commits) > 1:
            changes_by_key = stored_df.filter(
                F.col("_version") > commits[0].version
            ).groupBy(self.key)
            latest = Lookup.build(
                changes_by_key.agg(F.max("_version").alias("_latest")), [self.key]
            )
            live_df = latest.attach(live_df, "left").filter(
                F.col("_version") == F.coalesce("_latest", "_version")
            )
        return select_by_name(
            live_df,
            [
                name
                for name in stored_df.columns
                if name not in (TOMBSTONE_COLUMN, "_version")
            ],
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents by committing ``df`` as a new snapshot."""
        self._commit(df.withColumn(TOMBSTONE_COLUMN, F.lit(False)), _SNAPSHOT)
        oldest_retained = [
            commit.version for commit in self._commits() if commit.is_snapshot
        ][-2:][0]
        # Delete newest first, so an interrupted cleanup never leaves a delta without the versions it depends on.
        for version in sorted(
            (v for v in self._own_versions if v < oldest_retained), reverse=True
        ):
            remove_own_folder(self.spark, self._folder(version))
            self._own_versions.remove(version)

    def replace(self, df: DataFrame) -> None:
        """Upsert by key, replacing all existing rows for each key in ``df``.

        A row whose optional ``_removed`` column is true is a tombstone: it deletes a key with no other rows in ``df``.
        """
        is_tombstone = (
            F.coalesce(TOMBSTONE_COLUMN, F.lit(False))
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False)
        )
        self._commit(df.withColumn(TOMBSTONE_COLUMN, is_tombstone), _CHANGES)
        if len(self._since_snapshot()) > self.max_changes:
            self.compact()

    def compact(self) -> None:
        """Write a new snapshot so that the latest version contains all current rows."""
        self.overwrite(self.read())

    def _commit(self, df: DataFrame, marker: str) -> None:
        latest_version = self.version
        version = 0 if latest_version is None else latest_version + 1
        folder = self._folder(version)
        replacing(df.withColumn("_version", F.lit(version)), folder).parquet(folder)
        write_file(self.spark, join_path(folder, marker))
        self._own_versions.add(version)

    def _folder(self, version: int) -> str:
        return join_path(self.path, f"v{version:09d}")

    def _commits(self) -> list[_Commit]:
        markers = glob(
            self.spark, join_path(self.path, "v*", f"{{{_SNAPSHOT},{_CHANGES}}}")
        )
        return [
            _Commit(int(path.split("/")[-2][1:]), path.endswith(_SNAPSHOT))
            for path in markers
        ]

    def _since_snapshot(self, version: int | None = None) -> list[_Commit]:
        commits = [
            commit
            for commit in self._commits()
            if version is None or commit.version <= version
        ]
        snapshot_index = max(
            (index for index, commit in enumerate(commits) if commit.is_snapshot),
            default=0,
        )
        return commits[snapshot_index:]
