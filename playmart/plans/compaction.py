"""Compact many small files into fewer large ones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources.records import is_not_blank
from playmart.storage.catalog import Namespaces, register_tables
from playmart.storage.warehouse import Snapshot, Warehouse
from playmart.tables import Table, fields

PACKED_SONG_FILES = Table(
    "packed_song_files", fields(file_path="string", record="string"), format="json"
)


def pack_song_files(
    warehouse: Warehouse, raw_df: DataFrame, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Replace ``data.packed_song_files``: JSON Lines, a line per source file that isn't blank.

    Opening a file costs far more than parsing the one song in it, so later loads read the packed
    form. Nothing is validated or deduplicated; only line breaks change, into spaces.
    """
    record = F.translate("raw_text", "\r\n", "  ").alias("record")
    lines = raw_df.filter(is_not_blank()).select("file_path", record).hint("rebalance")
    packed_df = warehouse.publish_table(PACKED_SONG_FILES, lines)
    register_tables(warehouse.current(), namespaces, [PACKED_SONG_FILES])
    return packed_df


def unpack_song_files(packed_df: DataFrame) -> DataFrame:
    """Convert packed files back to raw records, for any job that accepts a delivery."""
    return packed_df.withColumnRenamed("record", "raw_text")


def compact_tables(
    warehouse: Warehouse, tables: Iterable[Table], below_bytes: int = 1024**3
) -> Snapshot:
    """Compact small folders left by appends. Large ones, holding most data, are not rewritten."""
    draft = warehouse.draft()
    for table in filter(draft.has, tables):
        draft.compact(table, below_bytes)
    return draft.publish()
