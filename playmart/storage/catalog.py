"""Register warehouse tables in the catalog, so that plain SQL can read ``data.fact_songplays``.

Each table is exposed as a read-only view over an external table pointing to one version's files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from playmart.session import run_concurrently
from playmart.storage import files
from playmart.storage.warehouse import Snapshot, Warehouse
from playmart.tables import STAGING_TABLES, WAREHOUSE_TABLES, Table

_FILES_SUFFIX = "__files"


def quote_identifier(*parts: str) -> str:
    """Quote and escape a multipart identifier for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class Namespaces:
    """The catalog schema names for the staging and star tables."""

    staging: str = "stage"
    star: str = "data"

    @classmethod
    def unique(cls) -> Namespaces:
        """Generate namespaces that won't collide with other warehouses in the catalog."""
        suffix = uuid.uuid4().hex[:12]
        return cls(f"stage_{suffix}", f"data_{suffix}")

    def name_of(self, table: Table, suffix: str = "") -> str:
        """Return the qualified name: by default ``stage.logs``, ``stage.songs`` or ``data.<name>``."""
        if table in STAGING_TABLES:
            return quote_identifier(
                self.staging, table.name.removeprefix("stage_") + suffix
            )
        return quote_identifier(self.star, table.name + suffix)


def create_namespaces(warehouse: Warehouse, namespaces: Namespaces) -> None:
    """Create the staging and star namespaces if they don't exist."""
    for folder, name in (("staging", namespaces.staging), ("star", namespaces.star)):
        warehouse.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} LOCATION :location",
            args={"location": warehouse.path(f"namespaces/{folder}")},
        )


def register_tables(
    snapshot: Snapshot,
    namespaces: Namespaces,
    tables: Iterable[Table] = WAREHOUSE_TABLES,
) -> None:
    """Drop and recreate the tables' catalog entries to point to the files of ``snapshot``.

    The update is not atomic across tables. Readers that need a consistent version of several
    tables while jobs are running should read from a snapshot instead.
    """
    create_namespaces(snapshot.warehouse, namespaces)
    run_concurrently(
        snapshot.spark,
        *(partial(_register_table, snapshot, namespaces, t) for t in tables),
    )


def unregister_tables(
    spark: SparkSession, namespaces: Namespaces, tables: Iterable[Table]
) -> None:
    """Drop the tables' catalog entries if they exist, leaving the data files in place."""
    for table in tables:
        if spark.catalog.tableExists(namespaces.name_of(table, _FILES_SUFFIX)):
            spark.sql(f"DROP VIEW IF EXISTS {namespaces.name_of(table)}")
            spark.sql(f"DROP TABLE {namespaces.name_of(table, _FILES_SUFFIX)}")


def _register_table(snapshot: Snapshot, namespaces: Namespaces, table: Table) -> None:
    spark = snapshot.spark
    backing_table = namespaces.name_of(table, _FILES_SUFFIX)
    num_buckets = snapshot.note(table, "buckets")
    key = table.distributed_by
    bucket_clause = (
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        if num_buckets
        else ""
    )
    spark.sql(f"DROP TABLE IF EXISTS {backing_table}")
    spark.sql(
        f"CREATE TABLE {backing_table} ({snapshot.declared(table).schema})"
        f" USING {table.format} {bucket_clause} LOCATION :location",
        args={"location": _get_table_location(snapshot, table)},
    )
    name = namespaces.name_of(table)
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        # Dropping an external table keeps its files. A managed table makes CREATE VIEW fail below.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {backing_table}")


def _get_table_location(snapshot: Snapshot, table: Table) -> str:
    """Return a single path or glob that matches exactly the folders of ``table``."""
    paths = snapshot.paths(table)
    if not paths:
        empty_folder = snapshot.warehouse.path(
            f"namespaces/empty/{table.name}-v{snapshot.version}"
        )
        files.make_folder(snapshot.spark, empty_folder)
        return empty_folder
    if len(paths) == 1:
        return paths[0]
    parent = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    if ":/" not in parent or parent.endswith("://"):
        raise ValueError(
            f"{table.name} spans several file systems; compact it to give it a name"
        )
    return parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"
