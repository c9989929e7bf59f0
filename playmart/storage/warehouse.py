"""Versioned table storage with atomic multi-table commits.

Spark's built-in catalog has no multi-table transactions, so every write goes to a new folder
under ``data/``, and a job commits by creating the next manifest under ``versions/``, which lists
each table's folders. Readers resolve the latest version once. A job that stops before committing
leaves no visible changes, and no file is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from copy import deepcopy
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.numbering import with_unique_key
from playmart.operators.sizes import is_small, with_sortable_splits
from playmart.storage import files
from playmart.storage.layout import (
    PARTITION_COLUMN,
    apply_table_layout,
    estimate_bucket_count,
    day_partition_value,
)
from playmart.storage.scratch import new_scratch_path
from playmart.tables import Field, Table

# Contents of a version file: maps each table name to its "id", "folders" and "notes".
Manifest = dict[str, dict[str, Any]]


class StaleDraftError(RuntimeError):
    """A concurrent job committed changes to a table that this draft also modified."""


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{PARTITION_COLUMN}=")[2]


def _find_changed_tables(before: Manifest, after: Manifest) -> set[str]:
    return {name for name in before | after if before.get(name) != after.get(name)}


def _is_unpartitioned(table: Table, folder: str) -> bool:
    """Return whether ``folder`` may contain rows from any day, as an attached folder can."""
    return _parse_partition_value(folder) in ("", table.name)


def collect_day_partitions(rows: DataFrame, day: Column | str) -> set[str]:
    """Collect the distinct partition values for the dates in column ``day`` of ``rows``."""
    partition_value = day_partition_value(F.col(day) if isinstance(day, str) else day)
    return {row[0] for row in rows.select(partition_value).distinct().collect()}


class Snapshot:
    """A view of the tables at one version, isolated from later commits."""

    def __init__(self, warehouse: Warehouse, version: int, manifest: Manifest):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self._tables = manifest

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def identity(self, table: Table) -> str:
        """Return the table ID, which survives appends and compaction but changes on replace."""
        return self._tables[table.name]["id"]

    def note(self, table: Table, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with ``table``, such as the last applied batch ID."""
        return (
            self._tables[table.name]["notes"].get(name, default)
            if self.has(table)
            else default
        )

    def declared(self, table: Table) -> Table:
        """Return the definition of ``table``, including any columns added in this warehouse."""
        added_fields = (Field(*field) for field in self.note(table, "added_fields", []))
        new_fields = tuple(
            field for field in added_fields if field.name not in table.columns
        )
        return replace(table, fields=table.fields + new_fields)

    def days(self, table: Table) -> set[str]:
        """Return the stored partition values of a table partitioned by day."""
        return {
            _parse_partition_value(f)
            for f in self._folders(table)
            if not _is_unpartitioned(table, f)
        }

    def paths(self, table: Table, days: Collection[str] | None = None) -> list[str]:
        """Return the table's data paths, optionally pruned to those that may contain ``days``."""
        return [self.warehouse.path(folder) for folder in self._folders(table, days)]

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read ``paths(table, days)``. The result is empty if the table was never written."""
        return self._load(table, self.paths(table, days))

    def read_unshared(self, table: Table, other: Snapshot) -> DataFrame:
        """Read the folders of ``table`` that the ``other`` snapshot doesn't reference."""
        return self._load(
            table, sorted(set(self.paths(table)) - set(other.paths(table)))
        )

    def require(self, table: Table) -> DataFrame:
        """Read a table written by an upstream job, raising ``LookupError`` if it is missing."""
        if not self.has(table):
            raise LookupError(f"{self.warehouse.root} has no table {table.name}")
        return self.read(table)

    def trial(self) -> Warehouse:
        """Create a shallow clone of this version in scratch space, for dry runs.

        The clone reads this version's data files but never writes to the source warehouse.
        """
        clone = Warehouse(self.spark)
        manifest = deepcopy(self._tables)
        for entry in manifest.values():
            entry["folders"] = [
                self.warehouse.path(folder) for folder in entry["folders"]
            ]
        clone.commit(1, manifest)
        return clone

    def _folders(self, table: Table, days: Collection[str] | None = None) -> list[str]:
        folders = self._tables[table.name]["folders"] if self.has(table) else []
        return [
            f
            for f in folders
            if days is None
            or _parse_partition_value(f) in days
            or _is_unpartitioned(table, f)
        ]

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        table = self.declared(table)
        if not paths:
            return table.conform(self.spark.range(0).limit(0).select(), columns=[])
        df = self.spark.read.schema(table.schema).format(table.format).load(paths)
        return (
            table.conform(table.combine(df)) if table.combine and len(paths) > 1 else df
        )


class Draft(Snapshot):
    """A transaction that reads its own writes and hides them from others until it is published."""

    def __init__(self, warehouse: Warehouse, version: int, manifest: Manifest):
        super().__init__(warehouse, version, deepcopy(manifest))
        self._base = manifest

    def set_note(self, table: Table, name: str, value: Any) -> None:
        self._entry(table)["notes"][name] = value

    def forget_notes(self, table: Table, *names: str) -> None:
        for name in names if self.has(table) else ():
            self._entry(table)["notes"].pop(name, None)

    def add_column(self, table: Table, field: Field) -> None:
        """Add a column as a metadata-only change. It reads as null for existing rows."""
        self.set_note(
            table, "added_fields", [*self.note(table, "added_fields", []), list(field)]
        )

    def drop(self, *tables: Table) -> None:
        """Remove the tables, including their rows and notes, from this version."""
        for table in tables:
            self._tables.pop(table.name, None)

    def truncate(self, table: Table) -> None:
        """Empty ``table``, if it exists, and assign it a new ID. Its notes are preserved."""
        if self.has(table):
            self._entry(table).update(id=uuid.uuid4().hex, folders=[])

    def create(self, table: Table) -> None:
        """Create an empty ``table``, replacing any existing one."""
        self.drop(table)
        self._entry(table)

    def attach(self, table: Table, path: str) -> None:
        """Register files that already have the table's schema, without copying them."""
        self._entry(table)["folders"].append(files.qualify_path(self.spark, path))

    def append(
        self,
        table: Table,
        rows: DataFrame,
        columns: Sequence[str] | None = None,
        from_files: bool = False,
        in_ranges: bool = False,
    ) -> DataFrame:
        """Append ``rows``, aligned to the schema by ``Table.conform``, and return them as stored.

        See ``apply_table_layout`` for ``from_files`` and ``in_ranges``.
        """
        input_table = self.declared(table)
        if table.generated_key and table.primary_key not in (columns or rows.columns):
            non_key_fields = (
                field for field in input_table.fields if field.name != table.primary_key
            )
            input_table = replace(input_table, fields=tuple(non_key_fields))
        new_folders = self._write(
            table, input_table.conform(rows, columns), from_files, in_ranges
        )
        return self._add(table, new_folders)

    def replace(
        self, table: Table, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Recreate the table from ``rows``, clearing its notes, and return the stored rows."""
        self.drop(table)
        return self.append(table, rows, columns)

    def rewrite(
        self, table: Table, rows: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the data in ``read(table, days)`` with ``rows``, keeping the ID and notes."""
        self._unlist(table, self._folders(table, days))
        return self.append(table, rows)

    def replace_days(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the day partitions present in ``rows`` (dynamic partition overwrite)."""
        new_folders = self._write(table, table.conform(rows))
        days = {_parse_partition_value(folder) for folder in new_folders}
        entry = self._entry(table)
        entry["folders"] = [
            f for f in entry["folders"] if _parse_partition_value(f) not in days
        ] + new_folders

    def delete(self, table: Table, condition: Column) -> set[str]:
        """Delete matching rows by rewriting their partitions, and return those partition values.

        An unpartitioned table is treated as a single undated partition.
        """
        day = table.day() if table.split_by else F.lit(None)
        days = (
            collect_day_partitions(self.read(table).filter(condition), day)
            if self.paths(table)
            else set()
        )
        if days:
            df = self.read(table, days)
            if table.split_by and not table.sort_key and not is_small(df):
                reader = Warehouse(
                    with_sortable_splits(self.spark), self.warehouse.root
                )
                df = Snapshot(reader, self.version, self._tables).read(table, days)
            self._unlist(table, self._folders(table, days))
            self.append(table, df.filter(~condition.eqNullSafe(True)), from_files=True)
        return days

    def merge(self, table: Table, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which has one row per key, into a merge-on-read table.

        The newest folders are compacted with the preceding one once their total size reaches its
        size. This keeps the folder count and write amplification logarithmic in the table size.
        """
        self.append(table, updates_df)
        folders = self._folders(table)
        sizes = [self._size(folder) for folder in folders]
        compaction_starts = [
            i for i in range(len(folders) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if compaction_starts:
            self._gather(table, folders[compaction_starts[0] :])

    def compact(self, table: Table, threshold_bytes: int) -> None:
        """Compact the table's small folders into one, or one per day, without changing any rows."""
        small_folders = [
            folder
            for folder in self._folders(table)
            if self._size(folder) < threshold_bytes
        ]
        get_partition = _parse_partition_value if table.split_by else lambda _: None
        folder_counts = Counter(map(get_partition, small_folders))
        if to_compact := [
            folder
            for folder in small_folders
            if folder_counts[get_partition(folder)] > 1
        ]:
            self._gather(table, to_compact)

    def append_either(
        self,
        rows: DataFrame,
        condition: Column,
        matched_table: Table,
        unmatched_table: Table,
    ) -> tuple[DataFrame, DataFrame]:
        """Route rows meeting ``condition`` to ``matched_table``, the rest to ``unmatched_table``.

        Both tables are appended to in a single pass, so ``rows`` must have the columns of both, in
        their declared types. Returns the rows appended to each table, as stored.
        """
        matched_partition = (
            day_partition_value(matched_table.day())
            if matched_table.split_by
            else F.lit(matched_table.name)
        )
        destination = F.when(condition, matched_partition).otherwise(
            unmatched_table.name
        )
        new_folders = self._write(
            matched_table, rows.withColumn(PARTITION_COLUMN, destination)
        )
        return (
            self._add(
                matched_table,
                [
                    f
                    for f in new_folders
                    if _parse_partition_value(f) != unmatched_table.name
                ],
            ),
            self._add(
                unmatched_table,
                [
                    f
                    for f in new_folders
                    if _parse_partition_value(f) == unmatched_table.name
                ],
            ),
        )

    def publish(self) -> Snapshot:
        """Atomically commit this draft's changes on top of the latest version.

        Raises:
            StaleDraftError: If a concurrent job has modified any of the same tables.
        """
        changed_tables = _find_changed_tables(self._base, self._tables)
        changed_entries = {
            name: entry
            for name, entry in self._tables.items()
            if name in changed_tables
        }
        version, latest_manifest = self.version, self._base
        while True:
            other_entries = {
                name: entry
                for name, entry in latest_manifest.items()
                if name not in changed_tables
            }
            try:
                return self.warehouse.commit(
                    version + 1, other_entries | changed_entries
                )
            except FileExistsError:
                latest_snapshot = self.warehouse.current()
                version, latest_manifest = (
                    latest_snapshot.version,
                    latest_snapshot._tables,
                )
            if conflicts := changed_tables & _find_changed_tables(
                self._base, latest_manifest
            ):
                raise StaleDraftError(
                    f"another job has changed {', '.join(sorted(conflicts))}"
                )

    def _entry(self, table: Table) -> dict[str, Any]:
        new_entry = {"id": uuid.uuid4().hex, "folders": [], "notes": {}}
        return self._tables.setdefault(table.name, new_entry)

    def _add(self, table: Table, folders: list[str]) -> DataFrame:
        self._entry(table)["folders"] += folders
        return self._load(table, [self.warehouse.path(folder) for folder in folders])

    def _unlist(self, table: Table, folders: Collection[str]) -> None:
        entry = self._entry(table)
        to_remove = set(folders)
        entry["folders"] = [
            folder for folder in entry["folders"] if folder not in to_remove
        ]

    def _size(self, folder: str) -> int:
        return files.total_bytes(self.spark, self.warehouse.path(folder))

    def _gather(self, table: Table, folders: list[str]) -> None:
        df = self._load(table, [self.warehouse.path(folder) for folder in folders])
        has_layout = table.split_by or table.sort_key or table.distributed_by
        self._unlist(table, folders)
        self.append(table, df if has_layout else df.hint("rebalance"))

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        from_files: bool = False,
        in_ranges: bool = False,
    ) -> list[str]:
        """Write ``rows`` to a new folder in the table's layout; return it or its partitions."""
        if table.split_by and PARTITION_COLUMN not in rows.columns:
            rows = rows.withColumn(PARTITION_COLUMN, day_partition_value(table.day()))
        if table.distributed_by and not self.note(table, "buckets"):
            self.set_note(table, "buckets", estimate_bucket_count(rows))
        num_buckets = self.note(table, "buckets")
        rows = apply_table_layout(table, rows, num_buckets, from_files, in_ranges)
        if table.generated_key:
            rows = with_unique_key(rows, table.primary_key)

        folder = f"data/{table.name}-{uuid.uuid4().hex}"
        self.warehouse.write(table, rows, folder, num_buckets)
        return (
            self.warehouse.parts(folder)
            if PARTITION_COLUMN in rows.columns
            else [folder]
        )


class Warehouse:
    """A set of tables under one root folder, on any Hadoop file system.

    If ``root`` is omitted, a new warehouse is created in the cluster's scratch space. Jobs that
    modify different tables may run concurrently. Within one application this works on any file
    system; across applications it requires renames that never overwrite, as on HDFS.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or new_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Resolve ``name`` against the warehouse root, unless it already has a URI scheme."""
        return name if ":/" in name else f"{self.root}/{name}"

    def versions(self) -> list[int]:
        """List the published version numbers, oldest first."""
        names = files.list_names(self.spark, self.path("versions"))
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been published."""
        return self.snapshot(max(self.versions(), default=0))

    def snapshot(self, version: int) -> Snapshot:
        return Snapshot(self, version, self._listing(version))

    def draft(self) -> Draft:
        """Start a draft based on the latest version."""
        latest_version = max(self.versions(), default=0)
        return Draft(self, latest_version, self._listing(latest_version))

    def publish_table(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace one table in its own commit and return the stored rows."""
        draft = self.draft()
        stored_df = draft.replace(table, rows)
        draft.publish()
        return stored_df

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """List folders not referenced by the last ``keep_versions`` versions, for retention cleanup.

        An overwritten partition is listed individually while other partitions in its folder are
        still referenced. The result also includes the uncommitted folders of running jobs.
        """
        referenced = {
            folder
            for version in self.versions()[-keep_versions:]
            for entry in self._listing(version).values()
            for folder in entry["folders"]
        }
        partly_referenced = {
            folder.partition(f"/{PARTITION_COLUMN}=")[0] for folder in referenced
        } - referenced
        data_folders = (
            f"data/{name}" for name in files.list_names(self.spark, self.path("data"))
        )
        folder_groups = (
            self.parts(folder) if folder in partly_referenced else [folder]
            for folder in data_folders
        )
        return [
            self.path(folder)
            for group in folder_groups
            for folder in group
            if folder not in referenced
        ]

    def parts(self, folder: str) -> list[str]:
        """List the partition subfolders of ``folder``."""
        names = files.list_names(self.spark, self.path(folder))
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def write(
        self, table: Table, rows: DataFrame, folder: str, num_buckets: int | None
    ) -> None:
        """Write rows of ``table`` to a folder that doesn't exist yet."""
        writer = rows.write.format(table.format).option("path", self.path(folder))
        if table.split_by:
            # Use zstd because these tables grow with the log and deletes rewrite their partitions.
            writer = writer.option("compression", "zstd")
        if num_buckets:
            # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
            temp_table = f"playmart_{uuid.uuid4().hex}"
            bucket_key = table.distributed_by
            writer.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
                temp_table
            )
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save(
                partitionBy=(
                    PARTITION_COLUMN if PARTITION_COLUMN in rows.columns else None
                )
            )

    def commit(self, version: int, manifest: Manifest) -> Snapshot:
        """Atomically create the manifest that makes ``version`` current, failing if it exists."""
        files.create_file_atomically(
            self.spark, self._version_path(version), json.dumps(manifest, indent=1)
        )
        return Snapshot(self, version, deepcopy(manifest))

    def _version_path(self, version: int) -> str:
        return self.path(f"versions/{version:012d}.json")

    def _listing(self, version: int) -> Manifest:
        if version == 0:
            return {}
        return json.loads(files.read_text(self.spark, self._version_path(version)))
