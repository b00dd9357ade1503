"""A versioned store of Parquet tables with atomic multi-table commits.

A job writes all its tables to one staging folder with ordinary Spark writes, adds a manifest listing each table's
folders, and renames the staging folder to `versions/<n>`. A job that stops before the rename leaves the tables
unchanged, and nothing is ever overwritten. Requires a file system with atomic folder renames.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from fnmatch import fnmatch
from functools import partial, reduce
from itertools import filterfalse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from treeledger.session import run_concurrently
from treeledger.sources import buckets, folders
from treeledger.sources.tables import (
    columns,
    read_parquet_paths,
    read_parquet_stream,
    get_table_path,
)

_INDEX_FILE = "tables.json"
_WILDCARDS = "*?[]{}\\"


@dataclass(frozen=True)
class Append:
    """Append rows to a table. This is the only type of change that appears in the table's stream."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Delete the rows that match `scope` on its columns, or all rows if `scope` is None, and insert `rows`.

    The scope is separate from the new rows so that a tree or gallery can be deleted without inserting anything.
    """

    table: str
    rows: DataFrame | None = None
    scope: DataFrame | None = None


@dataclass(frozen=True)
class SetMetadata:
    """Store a short metadata value with the tables, such as a consumer's progress. None removes the entry."""

    name: str
    value: str | None


Change = Append | Replace | SetMetadata


def apply_change(df: DataFrame, change: Replace) -> DataFrame:
    """Return the result of applying a `Replace` to a table's existing rows."""
    retained = (
        df.limit(0)
        if change.scope is None
        else df.join(change.scope, change.scope.columns, "left_anti")
    )
    return (
        retained
        if change.rows is None
        else retained.unionByName(change.rows.select(df.columns))
    )


class Store:
    """Versioned tables in one folder. Concurrent reads are safe; if two writes conflict, the later commit fails."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        if set(self.folder) & set(_WILDCARDS):
            raise ValueError(
                f"Spark would read {self.folder} as a pattern; choose a path without any of {_WILDCARDS}"
            )

    def latest(self) -> "Version":
        """Find the latest version by exponential search. A store with no commits has empty tables."""
        latest_number, step = 0, 1
        while step:
            exists = folders.exists(
                self.spark, f"{self.folder}/{_get_version_folder(latest_number + step)}"
            )
            latest_number, step = (
                (latest_number + step, step * 2)
                if exists
                else (latest_number, step // 2)
            )
        return self.version(latest_number) if latest_number else Version(self, 0)

    def version(self, number: int) -> "Version":
        """Load the snapshot with the given version number. Version numbers start at 1."""
        manifest = json.loads(
            folders.read_bytes(
                self.spark, f"{self.folder}/{_get_version_folder(number)}/{_INDEX_FILE}"
            )
        )
        return Version(
            self, number, manifest["parts"], manifest["adopted"], manifest["progress"]
        )

    def obsolete_folders(self, keep_versions: int = 2) -> list[str]:
        """Return the folders that can be deleted because none of the latest `keep_versions` versions references them.

        Appended data is always retained, because a stream may not have consumed it yet.
        """
        last_version_by_part = {}
        latest_number = self.latest().number
        for number in range(1, latest_number + 1):
            last_version_by_part |= {
                part: number
                for parts in self.version(number).parts.values()
                for part in parts
            }
        expired = (
            part
            for part, number in last_version_by_part.items()
            if number <= latest_number - max(1, keep_versions)
        )
        paths = (
            f"{self.folder}/{part}"
            for part in expired
            if fnmatch(part, "versions/*/rewritten/*")
        )
        return [path for path in paths if folders.exists(self.spark, path)]

    def adopt(self, tables_folder: str, *tables: str) -> "Store":
        """Initialize a new store from existing Parquet tables without copying or modifying them.

        This is a no-op once the store has a version, so a job can safely call it on every start.
        """
        if self.latest().number == 0:
            source = folders.qualify_path(self.spark, tables_folder)
            adopted = {table: get_table_path(source, table) for table in tables}
            parts = {table: [path] for table, path in adopted.items()}
            Version(self, 1, parts, adopted)._publish(self._staging())
        return self

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.latest().read(table)

    def read_stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's adopted rows and all rows ever appended to it, as their versions are committed."""
        paths = [
            f"{self.folder}/versions/*/appended/{table}",
            self.latest().adopted.get(table),
        ]
        streams = [
            read_parquet_stream(self.spark, table, path, files_per_batch)
            for path in paths
            if path
        ]
        return reduce(DataFrame.unionByName, streams)

    def _staging(self) -> str:
        return f"{self.folder}/staging/{uuid4().hex}"


@dataclass(frozen=True)
class Version:
    """A snapshot of a store's tables and metadata."""

    store: Store
    number: int
    parts: Mapping[str, list[str]] = field(default_factory=dict)
    adopted: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)

    def has(self, table: str) -> bool:
        """Return whether a table has any stored data, without running a Spark job."""
        return bool(self.parts.get(table))

    def read(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table. If it will only be joined with `near`, prune the buckets that cannot match those rows."""
        parts = self.parts.get(table, [])
        return self._read(
            table, parts if near is None else buckets.prune_parts(table, parts, near)
        )

    def read_tree(self, table: str, tree_id: int) -> DataFrame:
        """Read one tree's rows. If the table is bucketed by tree, only that tree's bucket is scanned."""
        tree_key = self.store.spark.range(1, numPartitions=1).select(
            lit(tree_id).alias("tree_id")
        )
        return self.read(table, near=tree_key).filter(col("tree_id") == tree_id)

    def appended_since(self, base_version: "Version", table: str) -> DataFrame:
        """Return the rows appended to a table after `base_version`, excluding any that have since been rewritten."""
        new_parts = set(self.parts.get(table, [])) - set(
            base_version.parts.get(table, [])
        )
        return self._read(
            table, sorted(part for part in new_parts if "/appended/" in part)
        )

    def commit(self, *changes: Change) -> "Version":
        """Atomically apply at most one change per table. Raises FileExistsError if this version is stale.

        Changes with no new rows and an empty scope write nothing, and do not create a version on their own.
        """
        metadata = {
            **self.notes,
            **{
                entry.name: entry.value
                for entry in changes
                if isinstance(entry, SetMetadata)
            },
        }
        metadata = {
            name: value for name, value in metadata.items() if value is not None
        }
        changes = [change for change in changes if not isinstance(change, SetMetadata)]
        if len({change.table for change in changes}) < len(changes):
            raise ValueError("a commit takes one change per table")
        staging = self.store._staging()
        staged = run_concurrently(
            self.store.spark,
            *(partial(self._stage, change, staging) for change in changes),
        )
        parts = {
            **self.parts,
            **{change.table: paths for change, paths in zip(changes, staged)},
        }
        parts = {table: paths for table, paths in parts.items() if paths}
        if (parts, metadata) == (self.parts, self.notes):
            return self
        return Version(
            self.store, self.number + 1, parts, self.adopted, metadata
        )._publish(staging)

    def _read(self, table: str, parts: list[str]) -> DataFrame:
        paths = [
            part if part == self.adopted.get(table) else f"{self.store.folder}/{part}"
            for part in parts
        ]
        return read_parquet_paths(self.store.spark, table, paths)

    def _stage(self, change: Change, staging: str) -> list[str]:
        """Write a change to the staging folder, and return the table's updated list of folders."""
        table = change.table
        parts = self.parts.get(change.table, [])
        if isinstance(change, Append):
            return parts + self._write(table, change.rows, staging, "appended")
        if change.scope is None:
            return (
                []
                if change.rows is None
                else self._write(table, change.rows, staging, "rewritten")
            )
        affected_parts = buckets.prune_parts(table, parts, change.scope)
        if affected_parts and change.scope.isEmpty():
            affected_parts = []
        df = (
            apply_change(self._read(table, affected_parts), change)
            if affected_parts
            else change.rows
        )
        unchanged_parts = list(filterfalse(set(affected_parts).__contains__, parts))
        return unchanged_parts + (
            [] if df is None else self._write(table, df, staging, "rewritten")
        )

    def _write(
        self, table: str, df: DataFrame, staging: str, write_type: str
    ) -> list[str]:
        prefix = f"{_get_version_folder(self.number + 1)}/{write_type}/{table}"
        parts = self.parts.get(table, [])
        temp_folder = folders.TemporaryFolder(
            self.store.spark, f"{self.store.folder}/staging"
        )
        try:
            folder, part_names = buckets.write_parts(
                table, df.select(columns(table)), parts, temp_folder.path
            )
            if part_names:
                folders.move(
                    self.store.spark, folder, f"{staging}/{write_type}/{table}"
                )
        finally:
            temp_folder.remove()
        return [f"{prefix}/{name}".rstrip("/") for name in part_names]

    def _publish(self, staging: str) -> "Version":
        manifest = {
            "parts": self.parts,
            "adopted": self.adopted,
            "progress": self.notes,
        }
        folders.write_bytes(
            self.store.spark,
            f"{staging}/{_INDEX_FILE}",
            json.dumps(manifest, indent=1).encode(),
        )
        folders.publish(
            self.store.spark,
            staging,
            f"{self.store.folder}/{_get_version_folder(self.number)}",
        )
        return self


def _get_version_folder(number: int) -> str:
    return f"versions/{number:012d}"
