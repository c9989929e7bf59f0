"""Load raw JSON records into staging tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.sets import split_new_and_possible_duplicates, union_all, unseen
from playmart.session import run_concurrently
from playmart.sources.feeds import Feed
from playmart.sources.raw import get_source_folder
from playmart.sources.records import (
    filter_invalid_records,
    validate_records,
    filter_valid_records,
)
from playmart.storage.progress import reset_checkpoints
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Draft, Snapshot, Warehouse
from playmart.tables import STAGE_LOGS, STAGE_SONGS, Table, fields

# Tracks log files that are already staged, so a stream watching their folder skips them.
LOADED_FILES = Table(
    "loaded_files",
    fields(
        folder="string",
        file_path="string",
        staged_rows="bigint",
        rejected_rows="bigint",
    ),
)
# Duplicate records that were skipped because they were already staged from another file. They
# replace the staged copy if its file is withdrawn.
RESENT_LOGS = replace(STAGE_LOGS.extended(file_path="string"), name="resent_logs")
RESENT_SONGS = replace(STAGE_SONGS.extended(file_path="string"), name="resent_songs")
RESENT_TABLES = {STAGE_LOGS: RESENT_LOGS, STAGE_SONGS: RESENT_SONGS}


class Delivery(NamedTuple):
    """A folder's valid staging rows with file paths (``good``) and invalid records (``bad``)."""

    good: DataFrame
    bad: DataFrame
    folder: str


class BadRecordsError(ValueError):
    """Raised when a strict load encounters invalid records."""


def with_origin(table: Table) -> Table:
    """Extend a staging table definition with the source ``file_path`` stored for each row."""
    return table.extended(file_path="string")


def get_evolved_feed(snapshot: Snapshot, feed: Feed) -> Feed:
    """Return ``feed`` with the columns and JSON paths added to its table by schema evolution."""
    table = snapshot.declared(feed.table)
    paths_by_column = snapshot.note(feed.table, "added_paths", {})
    added_paths = (paths_by_column[name] for name in table.columns[len(feed.paths) :])
    return replace(feed, table=table, paths=(*feed.paths, *added_paths))


def stage_records(
    draft: Draft, feed: Feed, raw: DataFrame, strict: bool = False
) -> None:
    """Overwrite the feed's staging and quarantine tables in ``draft``, parsing each record once.

    Raises:
        BadRecordsError: If ``strict`` is set and any record is invalid.
    """
    _truncate_feed_tables(draft, feed)
    staged, rejected = append_records(draft, feed, raw)
    _replace_loaded_files(draft, feed, raw, staged, rejected)
    if strict and (example := rejected.first()):
        error_detail = f"{example.reason} in {example.column_name or 'the record'}"
        raise BadRecordsError(
            f"{rejected.count()} bad {feed.name} record(s), such as {example.file_path}: {error_detail}"
        )


def append_records(
    draft: Draft, feed: Feed, raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append each record to staging or quarantine, and return the staged and rejected rows."""
    validated = validate_records(raw, get_evolved_feed(draft, feed))
    return draft.append_either(
        validated, F.isnull("reason"), with_origin(feed.table), feed.quarantine
    )


def append_deduplicated(
    draft: Draft,
    table: Table,
    batch: DataFrame,
    history: DataFrame,
    carried: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Append the ``unseen`` rows of a materialized batch, shuffling only possible duplicates.

    Returns the appended rows as stored, and a subset of the batch that includes every duplicate.
    """
    new_rows, possible_duplicates = split_new_and_possible_duplicates(
        batch, history, carried
    )
    appended = draft.append(table, unseen(possible_duplicates, history, carried))
    if new_rows is not None:
        appended = appended.unionByName(draft.append(table, new_rows, from_files=True))
    return appended, possible_duplicates


def count_rows_per_file(staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count ``staged_rows`` and ``rejected_rows`` for each ``file_path``."""
    return (
        staged.selectExpr("file_path", "true AS good")
        .union(rejected.selectExpr("file_path", "false"))
        .groupBy("file_path")
        .agg(
            F.expr("count_if(good) AS staged_rows"),
            F.expr("count_if(NOT good) AS rejected_rows"),
        )
    )


def load_staging(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, strict: bool = False
) -> Snapshot:
    """Overwrite the feed's staging table from ``raw``. A failed strict load changes nothing."""
    draft = warehouse.draft()
    stage_records(draft, feed, raw, strict)
    return draft.publish()


def accept_delivery(draft: Draft, feed: Feed, raw: DataFrame) -> Delivery:
    """Validate a delivery for an incremental job, parsing each record once.

    Invalid records are appended to quarantine unless already recorded for the same file, so each
    error is reported once even if the delivery is replayed or processed by several jobs.
    """
    feed = get_evolved_feed(draft, feed)
    validated = materialize(validate_records(raw, feed))
    dedup_keys = ["file_path", "raw_text"]
    quarantined = draft.read(feed.quarantine).select(*dedup_keys).distinct()
    draft.append(
        feed.quarantine,
        lookup_join(filter_invalid_records(validated), quarantined, dedup_keys, "anti"),
    )
    valid_records = with_origin(feed.table).conform(filter_valid_records(validated))
    return Delivery(
        valid_records, filter_invalid_records(validated), get_source_folder(raw)
    )


def record_delivered_files(draft: Draft, logs: Delivery, staged: DataFrame) -> None:
    """Add a delivery's files to ``loaded_files``, so that a stream won't stage them again.

    Files are recorded even if they contain no new events. Deliveries read from a table are
    skipped because they have no folder for a stream to watch.
    """
    if logs.folder:
        loaded_files = draft.read(LOADED_FILES).filter(F.col("folder") == logs.folder)
        new_files = unseen(
            union_all(df.select("file_path") for df in (logs.good, logs.bad)),
            loaded_files,
        )
        file_stats = new_files.join(
            count_rows_per_file(staged, logs.bad), "file_path", "left"
        ).fillna(0)
        draft.append(LOADED_FILES, file_stats.withColumn("folder", F.lit(logs.folder)))


def quarantine_bad_records(
    warehouse: Warehouse, deliveries: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Validate without staging: overwrite the quarantine tables and return the invalid records."""
    draft = warehouse.draft()
    steps = (
        partial(
            draft.replace,
            feed.quarantine,
            filter_invalid_records(validate_records(raw, feed)),
        )
        for feed, raw in deliveries.items()
    )
    rejected_dfs = run_concurrently(warehouse.spark, *steps)
    draft.publish()
    return union_all(rejected_dfs)


def load_clean_folders(
    warehouse: Warehouse, deliveries: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Overwrite staging, skipping any folder that contains an invalid record.

    Returns one row per source and folder with its ``files`` and ``records`` counts, its ``status``
    (``loaded`` or ``failed``) and the ``staged_rows`` count read back from the stored table.
    """
    draft = warehouse.draft()
    steps = (
        partial(_load_clean_folders, draft, feed, raw)
        for feed, raw in deliveries.items()
    )
    load_reports = run_concurrently(warehouse.spark, *steps)
    draft.publish()
    return union_all(load_reports)


def _truncate_feed_tables(draft: Draft, feed: Feed) -> None:
    """Clear all data and load progress for ``feed``, preserving any added columns."""
    for table in (feed.table, feed.quarantine, RESENT_TABLES[feed.table]):
        draft.truncate(table)
    if feed.table == STAGE_LOGS:
        reset_checkpoints(draft, LOADED_FILES)


def _replace_loaded_files(
    draft: Draft, feed: Feed, raw: DataFrame, staged: DataFrame, rejected: DataFrame
) -> None:
    if feed.table == STAGE_LOGS:
        folder = F.lit(get_source_folder(raw))
        draft.replace(
            LOADED_FILES,
            count_rows_per_file(staged, rejected).withColumn("folder", folder),
        )


def _folder_column() -> Column:
    return F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder")


def _load_clean_folders(draft: Draft, feed: Feed, raw: DataFrame) -> DataFrame:
    validated = materialize(
        validate_records(raw, get_evolved_feed(draft, feed)).select(
            "*", _folder_column()
        )
    )
    folder_stats = materialize(
        validated.groupBy("folder").agg(
            F.count("*").alias("records"), F.count("reason").alias("faults")
        )
    )
    failed_folders = folder_stats.filter(F.col("faults") > 0).select("folder")
    _truncate_feed_tables(draft, feed)
    rejected = draft.append(feed.quarantine, filter_invalid_records(validated))
    staged = draft.append(
        with_origin(feed.table),
        lookup_join(validated, failed_folders, "folder", "anti"),
    )
    _replace_loaded_files(draft, feed, raw, staged, rejected.limit(0))
    return (
        raw.groupBy(_folder_column())
        .agg(F.count_distinct("file_path").alias("files"))
        .join(folder_stats, "folder", "left")
        .join(
            staged.groupBy(_folder_column()).agg(F.count("*").alias("staged_rows")),
            "folder",
            "left",
        )
        .fillna(0)
        .select(
            F.lit(feed.name).alias("source"),
            "folder",
            "files",
            "records",
            F.when(F.col("faults") > 0, "failed").otherwise("loaded").alias("status"),
            "staged_rows",
        )
    )
