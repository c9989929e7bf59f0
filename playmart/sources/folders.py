"""Data folders containing staged history and the next batch of raw records, all as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.feeds import SONG_FEED, Feed, log_feed
from playmart.tables import Table, fields

LOG_LINES = Table(
    "log_lines", fields(file_path="string", line_no="bigint", raw_text="string")
)
SONG_FILES = Table("song_files", fields(file_path="string", raw_text="string"))
LOG_PATHS = Table("log_paths", fields(path_no="bigint", json_path="string"))


@dataclass(frozen=True)
class DataFolder:
    """A folder with one ``<table>.parquet`` file or directory for each input table.

    ``stage_logs`` and ``stage_songs`` hold the history. ``log_lines`` and ``song_files`` hold raw
    records, one per log line and one per song file. ``log_paths`` lists the log's JSON paths.
    """

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def log_feed(self) -> Feed:
        """Build the log feed from ``log_paths``, which has one row per staging column."""
        return log_feed([path for _, path in sorted(self.read(LOG_PATHS).collect())])

    def delivery(self) -> dict[Feed, DataFrame]:
        """Return the raw log and song records, keyed by feed."""
        return {self.log_feed(): self.read(LOG_LINES), SONG_FEED: self.read(SONG_FILES)}
