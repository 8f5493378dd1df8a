"""Parquet tables with atomic writes and support for concurrent writers.

Overwriting a Parquet folder loses data if the job fails midway, and appending to one duplicates
rows if a batch is replayed. Here each write goes to a hidden staging folder and commits by renaming
it to the next version number. Only one writer can claim a version, and readers and streams never
see a partial commit. This requires a file system with atomic renames, such as HDFS or a mounted
disk.

A DataFrame is a snapshot of the folders it was read from, so a table can be updated from its own
contents. This module never deletes a committed folder.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType

from lakewarden.operators.conform import prepare_ledger_batch
from lakewarden.operators.dedup import keep_last
from lakewarden.operators.joins import RowFilter, lookup
from lakewarden.schemas import TableSpec
from lakewarden.sources import files
from lakewarden.sources.inputs import empty_df, stream_path
from lakewarden.sources.tables import WriteConflict, retry_on_conflict

# Compact the most recent folders once a read would have to open more than this many.
MAX_LIVE_FOLDERS = 24

_EMPTY = "empty"
_WRITTEN = "written"
_MERGED = "merged"
_REMOVED = "_removed"


class _CommitFolder(NamedTuple):
    """A commit that covers versions ``first`` through ``number``, inclusive."""

    number: int
    kind: str
    first: int
    label: str

    @property
    def leaf(self) -> str:
        return f"{self.kind}.{self.first}.{self.label}".rstrip(".")


_NO_COMMIT = _CommitFolder(0, _EMPTY, 1, "")


def _identity_filter(rows: DataFrame) -> DataFrame:
    return rows


class _CommitFolderStore:
    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.version():
            with suppress(WriteConflict):
                self._commit(
                    empty_df(self.spark, self.spec),
                    _CommitFolder(1, _EMPTY, 1, ""),
                    _NO_COMMIT,
                )

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        names = files.list_names(self.spark, self.path)
        return max((int(name) for name in names if name.isdecimal()), default=0)

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and self._has(label, self._folder(self.version()))

    def last_label(self) -> str | None:
        """Return the label of the latest commit, if any."""
        return self._folder(self.version()).label or None

    def compact(self) -> None:
        """Compact all live folders into one. Rows are unchanged and not re-emitted to streams."""
        if len(live_folders := self._live_folders()) > 1:
            with suppress(WriteConflict):
                self._merge(live_folders)

    def superseded(self) -> list[str]:
        """Return the folders that new reads no longer need. A lagging stream still needs them."""
        live_versions = {folder.number for folder in self._live_folders()}
        commit_names = [
            name for name in files.list_names(self.spark, self.path) if name.isdecimal()
        ]
        older_names = [
            name for name in commit_names if int(name) < max(live_versions, default=0)
        ]
        return [
            f"{self.path}/{name}"
            for name in older_names
            if int(name) not in live_versions
        ]

    def _folder(self, version: int) -> _CommitFolder:
        if version == 0:
            return _NO_COMMIT
        (leaf,) = files.list_names(self.spark, f"{self.path}/{version:012d}")
        kind, first_version, *label = leaf.split(".")
        return _CommitFolder(version, kind, int(first_version), "".join(label))

    def _live_folders(self) -> list[_CommitFolder]:
        """Return the minimal set of folders that covers all commits, newest first."""
        folders = [self._folder(self.version())]
        while folders[-1].first > 1:
            folders.append(self._folder(folders[-1].first - 1))
        return folders

    def _has(self, label: str, latest: _CommitFolder) -> bool:
        return latest.label == label or files.exists(
            self.spark, f"{self.path}/_labels/{label}"
        )

    def _write(
        self,
        build_rows: Callable[[_CommitFolder], DataFrame],
        label: str | None,
        replaces: bool = False,
    ) -> _CommitFolder:
        """Commit the result of ``build_rows(latest)``, unless ``label`` is already committed."""
        if label and not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-' only, got {label!r}"
            )
        latest = self._folder(self.version())
        if label and self._has(label, latest):
            return _NO_COMMIT
        version = latest.number + 1
        first_version = 1 if replaces or latest.kind == _EMPTY else version
        folder = _CommitFolder(version, _WRITTEN, first_version, label or "")
        self._commit(build_rows(latest), folder, latest)
        if (
            first_version > MAX_LIVE_FOLDERS
            and len(live_folders := self._live_folders()) > MAX_LIVE_FOLDERS
        ):
            with suppress(WriteConflict):
                self._merge(self._of_like_size(live_folders))
        return folder

    def _commit(
        self, rows: DataFrame, folder: _CommitFolder, previous: _CommitFolder
    ) -> None:
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        rows.write.parquet(f"{staging_path}/{folder.leaf}")
        if previous.label:
            # Only the latest commit's label is read from its folder; older labels need a marker.
            files.make_folder(self.spark, f"{self.path}/_labels/{previous.label}")
        if not files.rename_if_free(
            self.spark, staging_path, f"{self.path}/{folder.number:012d}"
        ):
            raise WriteConflict(f"another writer was first to extend {self.spec.name}")

    def _of_like_size(self, live_folders: list[_CommitFolder]) -> list[_CommitFolder]:
        """Select the newest folders to compact, stopping before one over twice their total size.

        Size-tiered compaction rewrites each row a logarithmic number of times and avoids
        rewriting a large folder for a small batch.
        """
        sizes = [
            files.total_bytes(self.spark, self._location(folder))
            for folder in live_folders
        ]
        cutoffs = (
            end
            for end in range(2, len(live_folders))
            if sizes[end] > 2 * sum(sizes[:end])
        )
        return live_folders[: next(cutoffs, None)]

    def _merge(self, folders: list[_CommitFolder]) -> None:
        latest = folders[0]
        merged = _CommitFolder(
            latest.number + 1, _MERGED, folders[-1].first, latest.label
        )
        self._commit(self._merged_rows(folders), merged, latest)

    def _merged_rows(self, folders: list[_CommitFolder]) -> DataFrame:
        return self._read(folders).hint("rebalance")

    def _location(self, folder: _CommitFolder) -> str:
        return f"{self.path}/{folder.number:012d}/{folder.leaf}"

    def _read(self, folders: Sequence[_CommitFolder]) -> DataFrame:
        paths = [self._location(folder) for folder in folders if folder.kind != _EMPTY]
        if not paths:
            return empty_df(self.spark, self.spec)
        return files.read_folders(self.spark, self.spec.schema, paths)


class ParquetTable(_CommitFolderStore):
    """A table that supports full overwrites and upserts by key.

    Files are sorted by key, so selective key lookups can skip most Parquet pages.
    """

    def read(self, key_filter: RowFilter = _identity_filter) -> DataFrame:
        """Return the current rows. ``key_filter`` filters them by key before any shuffle."""
        *deltas, base = self._live_folders()
        return self._apply(deltas, base, key_filter)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite all rows, unless ``label`` is already committed."""
        typed_df = rows.selectExpr(*self.spec.casts)
        retry_on_conflict(lambda: self._write(lambda _: typed_df, label, replaces=True))

    def upsert(
        self, rows: DataFrame, remove_if: Column | None = None, label: str | None = None
    ) -> None:
        """Upsert ``rows``, one per key, and delete the keys for which ``remove_if`` is true.

        Only the given rows are written, so the cost scales with the change, not the table size.
        """
        is_deleted = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        flagged_df = rows.withColumn(_REMOVED, is_deleted).selectExpr(
            *self.spec.casts, _REMOVED
        )

        def build_rows(latest: _CommitFolder) -> DataFrame:
            delta_df = (
                flagged_df.filter(~col(_REMOVED))
                if latest.kind == _EMPTY
                else flagged_df
            )
            return delta_df.sortWithinPartitions(*self.spec.key)

        retry_on_conflict(lambda: self._write(build_rows, label))

    def _latest(
        self, deltas: list[_CommitFolder], key_filter: RowFilter = _identity_filter
    ) -> DataFrame:
        schema = self.spec.schema.add(_REMOVED, BooleanType())
        delta_df = files.read_folders(
            self.spark, schema, [self._location(f) for f in deltas]
        )
        with_path_df = delta_df.withColumn("_file", col("_metadata.file_path"))
        return keep_last(key_filter(with_path_df), self.spec.key, ["_file"]).drop(
            "_file"
        )

    def _apply(
        self, deltas: list[_CommitFolder], base: _CommitFolder, key_filter: RowFilter
    ) -> DataFrame:
        base_df = key_filter(self._read([base]))
        if not deltas:
            return base_df
        latest_df = self._latest(deltas, key_filter)
        unchanged_df = lookup(base_df, latest_df, self.spec.key, "left_anti")
        return unchanged_df.unionByName(latest_df.filter(~col(_REMOVED)).drop(_REMOVED))

    def _merged_rows(self, folders: list[_CommitFolder]) -> DataFrame:
        if folders[-1].first == 1:
            rows = self._apply(folders[:-1], folders[-1], _identity_filter)
        else:
            rows = self._latest(folders)
        return rows.orderBy(*self.spec.key)


class ParquetLog(_CommitFolderStore):
    """An append-only table written in atomic batches."""

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._read(self._live_folders())

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each batch once it is committed."""
        self.create()
        return stream_path(
            self.spark, f"{self.path}/[0-9]*/{{{_EMPTY},{_WRITTEN}}}.*", self.spec
        )

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Append a batch, unless ``label`` is already committed."""
        typed_df = rows.selectExpr(*self.spec.casts)
        retry_on_conflict(lambda: self._write(lambda _: typed_df, label))


class ParquetLedger(ParquetLog):
    """An append-only log that applies column defaults and assigns consecutive ids."""

    def load(self, rows: DataFrame) -> None:
        """Append fully populated rows, preserving their ids. See ``Ledger.load``."""

        def build_rows(latest: _CommitFolder) -> DataFrame:
            last_id = self._last_id(latest)
            if last_id is not None and not rows.filter(col("id") <= last_id).isEmpty():
                raise ValueError(
                    f"{self.spec.name} is not empty, and has ids up to {last_id}"
                )
            return rows.selectExpr(*self.spec.casts)

        retry_on_conflict(lambda: self._write(build_rows, None))

    def append(
        self,
        rows: DataFrame,
        now: datetime,
        order_by: Sequence[str] = (),
        label: str | None = None,
        if_version: int | None = None,
    ) -> DataFrame:
        """Append ``rows`` atomically and return them as stored. See ``Ledger.append``."""
        batch_df = (
            None
            if self.has(label)
            else prepare_ledger_batch(rows, self.spec, now, order_by)
        )
        if batch_df is None:
            return empty_df(self.spark, self.spec)

        def build_rows(latest: _CommitFolder) -> DataFrame:
            if if_version not in (None, latest.number):
                raise WriteConflict(f"{self.spec.name} has grown since it was read")
            return batch_df.withColumn("id", col("id") + (self._last_id(latest) or 0))

        def write() -> DataFrame:
            return self._read([self._write(build_rows, label)])

        return retry_on_conflict(write) if if_version is None else write()

    def last_id(self) -> int | None:
        """Return the maximum stored id, or None if the ledger is empty."""
        return self._last_id(self._folder(self.version()))

    def _last_id(self, folder: _CommitFolder) -> int | None:
        """Return the maximum id. Ids only increase, so it is in the latest non-empty folder."""
        while folder.kind != _EMPTY:
            if (
                last_id := self._read([folder]).agg(F.max("id")).first()[0]
            ) is not None:
                return last_id
            folder = self._folder(folder.first - 1)
        return None
