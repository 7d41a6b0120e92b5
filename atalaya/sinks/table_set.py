"""Atomic commits across multiple tables.

Spark commits one write at a time, but a warehouse, a report or a micro-batch spans several. These
go into one version directory as ordinary DataFrame writes. Its commit file lists the directories
that make up each table, including unchanged ones from earlier versions::

    <folder>/v00000007/<table>/part-*.parquet
    <folder>/v00000007/_commit.json

Concurrent readers are supported, but only one writer at a time.
"""

from collections.abc import Callable, Iterable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from atalaya import filesystem
from atalaya.runtime import create_empty_df
from atalaya.sinks import editions

MAX_LOOSE_PARTS = 100
_UNCOMPACTED_PREFIX = "loose-"
_ABORTED_MARKER = "_abandoned"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed while a transaction was in progress."""


class Snapshot:
    """The tables as of one commit, with that commit's custom metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: str | None,
        tables: dict,
        notes: dict,
    ):
        self.spark = spark
        self.folder = folder
        self.edition = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str, part_keys: Iterable[str] | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to ``part_keys``."""
        if name not in self:
            raise FileNotFoundError(
                f"No table {name!r} has been committed in {self.folder}"
            )
        parts = self.tables[name]["parts"]
        selected_keys = parts if part_keys is None else part_keys
        return [f"{self.folder}/{parts[key]}" for key in selected_keys if key in parts]

    def read(self, name: str, part_keys: Iterable[str] | None = None) -> DataFrame:
        """Read a table using its stored schema, optionally limited to ``part_keys``."""
        paths = self.paths(name, part_keys)
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            paths, metadata["format"], schema, recursiveFileLookup=True
        )

    def folders_in_use(self) -> set[str]:
        """Return the referenced version and part directories, relative to the table set."""
        part_paths = {
            path for table in self.tables.values() for path in table["parts"].values()
        }
        return {
            self.edition,
            *part_paths,
            *(path.split("/")[0] for path in part_paths),
        } - {None}


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which others see only after the commit."""

    def __init__(self, base: Snapshot, written_paths: set[str]):
        version = editions.get_next_version(base.spark, base.folder)
        super().__init__(
            base.spark, base.folder, version, dict(base.tables), dict(base.notes)
        )
        self.base = base
        self._written = written_paths

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Create or replace a table."""
        path = self._write(name, df, file_format)
        self._record(name, df.schema, {}, {self.edition: path}, file_format)

    def append(
        self,
        name: str,
        df: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to a table.

        Uncompacted parts are periodically compacted into one, so a long-running stream does not
        leave a directory per batch. ``condense`` can filter or deduplicate rows before each write.
        """
        retained_parts = dict(self._parts_of(name))
        part_key = f"{_UNCOMPACTED_PREFIX}{self.edition}"
        uncompacted_keys = [
            key for key in retained_parts if key.startswith(_UNCOMPACTED_PREFIX)
        ]
        if len(uncompacted_keys) >= MAX_LOOSE_PARTS:
            df = df.unionByName(self.read(name, uncompacted_keys))
            part_key = self.edition
            for key in uncompacted_keys:
                del retained_parts[key]
        df = condense(df) if condense else df
        self._record(name, df.schema, retained_parts, {part_key: self._write(name, df)})

    def _parts_of(self, name: str) -> dict[str, str]:
        return self.tables[name]["parts"] if name in self else {}

    def _write(self, name: str, df: DataFrame, file_format: str = "parquet") -> str:
        path = f"{self.edition}/{name}"
        writer = df.write.option("ignoreNullFields", False)
        writer.save(f"{self.folder}/{path}", file_format)
        return path

    def _record(
        self,
        name: str,
        schema: StructType,
        retained_parts: dict,
        new_parts: dict,
        file_format: str = "parquet",
    ) -> None:
        self._written.update([self.edition, *new_parts.values()])
        metadata = {"format": file_format, "schema": schema.jsonValue()}
        self.tables[name] = metadata | {"parts": retained_parts | new_parts}


class TableSet:
    """A folder of tables that are committed together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self._written_here: set[str] = set()

    def latest(self) -> Snapshot:
        """Return the latest snapshot, which is empty if nothing has been committed."""
        version = editions.get_current_version(self.spark, self.folder)
        if version is None:
            return Snapshot(self.spark, self.folder, None, {}, {})
        metadata = editions.read_commit_metadata(self.spark, f"{self.folder}/{version}")
        return Snapshot(self.spark, self.folder, version, **metadata)

    def draft(self) -> Transaction:
        """Begin a transaction for the next version."""
        return Transaction(self.latest(), self._written_here)

    def commit(self, txn: Transaction, **notes) -> None:
        """Commit a transaction, with optional metadata such as load progress."""
        if editions.get_current_version(self.spark, self.folder) != txn.base.edition:
            raise ConcurrentWriteError(
                f"{self.folder} has changed since the draft was begun"
            )
        txn.notes.update(notes)
        path = f"{self.folder}/{txn.edition}"
        editions.commit_version(self.spark, path, tables=txn.tables, notes=txn.notes)
        self._remove_own_outdated_folders(txn)
        self._set_aside_abandoned_drafts(txn)

    def outdated_editions(self) -> list[str]:
        """List unreferenced version directories left by earlier runs, for cleanup."""
        snapshot = self.latest()
        other_run_versions = (
            set(editions.list_versions(self.spark, self.folder)) - self._written_here
        )
        unreferenced = other_run_versions - snapshot.folders_in_use()
        names = [
            name for name in sorted(unreferenced) if name < (snapshot.edition or "")
        ]
        aborted_versions = editions.list_versions(
            self.spark, f"{self.folder}/{_ABORTED_MARKER}"
        )
        names += [f"{_ABORTED_MARKER}/{name}" for name in aborted_versions]
        return [f"{self.folder}/{name}" for name in names]

    def _set_aside_abandoned_drafts(self, txn: Transaction) -> None:
        """Archive the uncommitted versions left by aborted runs since the previous commit."""
        versions_desc = editions.list_versions(self.spark, self.folder)
        for name in takewhile(
            lambda name: name > (txn.base.edition or ""), versions_desc
        ):
            if name < txn.edition:
                archive_dir = f"{self.folder}/{_ABORTED_MARKER}/{name}"
                filesystem.rename(self.spark, f"{self.folder}/{name}", archive_dir)

    def _remove_own_outdated_folders(self, txn: Transaction) -> None:
        """Delete unreferenced directories so versions do not accumulate during a long run.

        Only directories written by this instance are deleted. Those referenced by the previous
        commit are retained, since it may still have active readers.
        """
        unreferenced = (
            self._written_here - txn.folders_in_use() - txn.base.folders_in_use()
        )
        for folder in unreferenced:
            filesystem.remove_folder(self.spark, f"{self.folder}/{folder}")
        self._written_here -= unreferenced
