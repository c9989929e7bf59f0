"""End-to-end jobs: a full refresh from raw JSON, and an incremental update from new deliveries."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from playmart.audits.sanity import run_sanity_checks
from playmart.plans import deliveries, summaries, upserts
from playmart.plans.building import write_star
from playmart.plans.derived import DERIVED_TABLES, STREAMED_TABLES, sync_catalog
from playmart.plans.staging import (
    accept_delivery,
    record_delivered_files,
    stage_records,
)
from playmart.session import run_concurrently
from playmart.sources.feeds import SONG_FEED, Feed, log_feed
from playmart.sources.raw import read_documents, read_lines
from playmart.star.model import Star
from playmart.storage.catalog import Namespaces
from playmart.storage.progress import reset_checkpoints
from playmart.storage.scratch import short_lived_intermediates
from playmart.storage.warehouse import Draft, Snapshot, Warehouse
from playmart.tables import STAGE_LOGS, STAGE_SONGS, WAREHOUSE_TABLES, Table

# Tables that an incremental update can keep in sync with the star schema.
DOWNSTREAM_TABLES = (*summaries.SUMMARIES, upserts.CURRENT_USERS, upserts.CURRENT_SONGS)


@dataclass(frozen=True)
class RefreshResult:
    """The snapshot published by a full refresh and its sanity check results."""

    snapshot: Snapshot
    checks: list[Row]


class LoadCount(NamedTuple):
    """Counts of newly staged and rejected records for one delivery."""

    source: str
    staged: int
    rejected: int


@dataclass(frozen=True)
class UpdateResult:
    """The snapshot published by an incremental update and the record counts per delivery."""

    snapshot: Snapshot
    loads: list[LoadCount]


def reset(warehouse: Warehouse, namespaces: Namespaces = Namespaces()) -> Snapshot:
    """Recreate the seven warehouse tables as empty, typed tables, creating namespaces if needed.

    Also drops derived tables and resets streaming checkpoints. Other tables are unaffected. The
    old data files become unreferenced and are listed by ``Warehouse.unused_paths``.
    """
    draft = _create_reset_draft(warehouse)
    for table in WAREHOUSE_TABLES:
        draft.create(table)
    snapshot = draft.publish()
    sync_catalog(snapshot, namespaces)
    return snapshot


def refresh(
    spark: SparkSession,
    log_folder: str,
    song_folder: str,
    json_paths: Sequence[str],
    warehouse_path: str,
    namespaces: Namespaces = Namespaces(),
    strict: bool = False,
    dense_ids: bool = False,
) -> RefreshResult:
    """Fully rebuild the warehouse at ``warehouse_path`` from raw JSON.

    The reset, both staging loads and the star schema are published atomically as one version. A
    failed run leaves the previous version intact, and a retry cannot create duplicate rows.

    Args:
        log_folder: Folder of JSON Lines log files, read recursively.
        song_folder: Folder of files containing one song object each, read recursively.
        json_paths: The JSON path of each ``stage_logs`` column in a log event, in column order.
        strict: Fail on an invalid record or user id instead of reporting it.
        dense_ids: Assign consecutive play ids from 1 in time order. Requires a sort.
    """
    raw = read_deliveries(spark, log_folder, song_folder, json_paths)
    snapshot = rebuild(Warehouse(spark, warehouse_path), raw, strict, dense_ids)
    _, checks = run_concurrently(
        spark,
        lambda: sync_catalog(snapshot, namespaces),
        lambda: run_sanity_checks(Star.from_snapshot(snapshot)).collect(),
    )
    return RefreshResult(snapshot, checks)


def update(
    spark: SparkSession,
    log_folder: str | None,
    song_folder: str | None,
    json_paths: Sequence[str],
    warehouse_path: str,
    namespaces: Namespaces = Namespaces(),
) -> UpdateResult:
    """Incrementally load a log delivery, a catalog delivery or both into the warehouse.

    See ``refresh`` for the arguments and ``apply_deliveries`` for the result.
    """
    raw = read_deliveries(spark, log_folder, song_folder, json_paths)
    result = apply_deliveries(Warehouse(spark, warehouse_path), raw, DOWNSTREAM_TABLES)
    sync_catalog(result.snapshot, namespaces)
    return result


def read_deliveries(
    spark: SparkSession,
    log_folder: str | None,
    song_folder: str | None,
    json_paths: Sequence[str],
) -> dict[Feed, DataFrame]:
    """Read the raw records for each feed whose folder is provided."""
    logs = {log_feed(json_paths): read_lines(spark, log_folder)} if log_folder else {}
    return logs | (
        {SONG_FEED: read_documents(spark, song_folder)} if song_folder else {}
    )


def rebuild(
    warehouse: Warehouse,
    raw: Mapping[Feed, DataFrame],
    strict: bool = False,
    dense_ids: bool = False,
) -> Snapshot:
    """Reset the warehouse, rebuild staging and the star schema from both feeds, and publish."""
    draft = _create_reset_draft(warehouse)
    run_concurrently(
        warehouse.spark,
        *(partial(stage_records, draft, *item, strict) for item in raw.items()),
    )
    write_star(
        draft, draft.require(STAGE_LOGS), draft.require(STAGE_SONGS), strict, dense_ids
    )
    return draft.publish()


def apply_deliveries(
    warehouse: Warehouse,
    raw: Mapping[Feed, DataFrame],
    started: Collection[Table] = (summaries.DAILY_ARTIST_PLAYS,),
) -> UpdateResult:
    """Stage new records and publish a single version equivalent to a full rebuild.

    New events are joined to all songs, and existing events to the new songs. Existing play ids
    are preserved, and replaying a delivery is idempotent. Any ``DOWNSTREAM_TABLES`` that already
    exist or are listed in ``started`` are updated in the same version.
    """
    if not raw:
        raise ValueError("give a log delivery, a catalog delivery or both")
    spark, draft = warehouse.spark, warehouse.draft()
    with short_lived_intermediates():
        validated = run_concurrently(
            spark, *(partial(accept_delivery, draft, *item) for item in raw.items())
        )
        valid_by_table = {
            feed.table: delivery.good for feed, delivery in zip(raw, validated)
        }
        staged = _extend_staging_and_star(draft, valid_by_table)
        _update_downstream_tables(draft, valid_by_table, started)
        for feed, delivery in zip(raw, validated):
            if feed.table == STAGE_LOGS:
                record_delivered_files(draft, delivery, staged[STAGE_LOGS])
        load_counts = [
            LoadCount(feed.name, staged[feed.table].count(), delivery.bad.count())
            for feed, delivery in zip(raw, validated)
        ]
    return UpdateResult(draft.publish(), load_counts)


def _extend_staging_and_star(
    draft: Draft, valid_by_table: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Incrementally load staging and the star schema; return the new rows per staging table."""
    staged, backfilled_plays = {}, None
    if STAGE_SONGS in valid_by_table:
        staged[STAGE_SONGS] = deliveries.stage_new_songs(
            draft, valid_by_table[STAGE_SONGS]
        )
        backfilled_plays = deliveries.extend_catalog(draft, staged[STAGE_SONGS])
    if STAGE_LOGS in valid_by_table:
        staged[STAGE_LOGS] = deliveries.stage_new_events(
            draft, valid_by_table[STAGE_LOGS]
        )
        deliveries.extend_star(draft, staged[STAGE_LOGS], backfilled_plays)
    else:
        deliveries.append_plays(draft, backfilled_plays)
    return staged


def _update_downstream_tables(
    draft: Draft, valid_by_table: Mapping[Table, DataFrame], started: Collection[Table]
) -> None:
    steps = {
        table: partial(summaries.catch_up, draft, table)
        for table in summaries.SUMMARIES
    }
    if STAGE_LOGS in valid_by_table:
        steps[upserts.CURRENT_USERS] = partial(
            upserts.merge_users, draft, valid_by_table[STAGE_LOGS]
        )
    if STAGE_SONGS in valid_by_table:
        steps[upserts.CURRENT_SONGS] = partial(
            upserts.merge_songs, draft, valid_by_table[STAGE_SONGS]
        )
    run_concurrently(
        draft.spark, *(steps[t] for t in steps if draft.has(t) or t in started)
    )


def _create_reset_draft(warehouse: Warehouse) -> Draft:
    """Create a draft with the warehouse and derived tables dropped and checkpoints reset."""
    draft = warehouse.draft()
    draft.drop(*WAREHOUSE_TABLES, *DERIVED_TABLES)
    reset_checkpoints(draft, *STREAMED_TABLES)
    return draft
