"""Ingest raw log files as they arrive. ``lines`` comes from ``sources.raw.stream_lines``.

Both jobs record ingested files in ``loaded_files`` and share its checkpoint, so only one of them
can run per warehouse. They skip files that a load or update already ingested from the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.joins import lookup_join
from playmart.plans.deliveries import extend_star
from playmart.plans.staging import (
    LOADED_FILES,
    append_records,
    count_rows_per_file,
    with_origin,
)
from playmart.sources.feeds import Feed
from playmart.sources.raw import get_source_folder
from playmart.sources.records import is_not_blank
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Draft, Snapshot, Warehouse
from playmart.streaming.batches import publish_batches


class IncompleteLoadError(RuntimeError):
    """A file's stored row count differs from its line count, e.g. because it changed mid-read."""


def stage_log_files(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each new file into staging and quarantine, and record it in ``loaded_files``.

    A micro-batch is committed only if each file's stored row count matches an independent count
    of its lines.
    """

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        _stage_new_files(draft, feed, batch, get_source_folder(lines))

    return publish_batches(lines, warehouse, LOADED_FILES, stage_batch, every)


def loaded_file_report(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Recompute the staged and quarantined row counts and event time range of each loaded file."""
    staged_df = snapshot.read(with_origin(feed.table))
    files_df = snapshot.read(LOADED_FILES).select("file_path").distinct()
    time_ranges_df = staged_df.groupBy("file_path").agg(
        F.expr("min(ts) min_ts"), F.expr("max(ts) max_ts")
    )
    row_counts_df = _with_row_counts(
        files_df, staged_df, snapshot.read(feed.quarantine)
    )
    return row_counts_df.join(time_ranges_df, "file_path", "left")


def append_plays_from_files(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage new files and load their events into the star schema using the current song dimension.

    As in a full refresh, duplicate events produce duplicate plays.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        extend_star(
            draft, _stage_new_files(draft, feed, batch, get_source_folder(lines))
        )

    return publish_batches(lines, warehouse, LOADED_FILES, process_batch, every)


def _stage_new_files(
    draft: Draft, feed: Feed, batch: DataFrame, folder: str
) -> DataFrame:
    files_df = materialize(
        batch.groupBy("file_path").agg(F.count_if(is_not_blank()).alias("records"))
    )
    loaded_files_df = (
        draft.read(LOADED_FILES).filter(F.col("folder") == folder).select("file_path")
    )
    skipped_files_df = loaded_files_df.join(files_df, "file_path", "semi")
    if not skipped_files_df.isEmpty():
        skipped_files_df = materialize(skipped_files_df)
        files_df, batch = (
            lookup_join(df, skipped_files_df, "file_path", "anti")
            for df in (files_df, batch)
        )

    staged_df, rejected_df = append_records(draft, feed, batch)
    row_counts_df = materialize(_with_row_counts(files_df, staged_df, rejected_df))
    if mismatch := row_counts_df.filter(
        "records != staged_rows + rejected_rows"
    ).first():
        raise IncompleteLoadError(f"lines and stored rows differ: {mismatch.asDict()}")
    draft.append(LOADED_FILES, row_counts_df.withColumn("folder", F.lit(folder)))
    return staged_df


def _with_row_counts(
    files_df: DataFrame, staged_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    return files_df.join(
        count_rows_per_file(staged_df, rejected_df), "file_path", "left"
    ).fillna(0)
