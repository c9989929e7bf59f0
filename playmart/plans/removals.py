"""Delete rows from the warehouse to erase a user or roll back a faulty delivery.

Only the affected day partitions are rewritten, remaining plays keep their ids, and all table
changes are published atomically as one version.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import user_number
from playmart.operators.numbering import subtract_rows
from playmart.operators.sets import unseen
from playmart.plans import building, summaries
from playmart.plans.deliveries import get_last_assigned_play_id
from playmart.plans.derived import DERIVED_TABLES
from playmart.plans.staging import (
    LOADED_FILES,
    RESENT_TABLES,
    RESENT_LOGS,
    RESENT_SONGS,
    with_origin,
)
from playmart.plans.upserts import CURRENT_SONGS, CURRENT_USERS
from playmart.session import run_concurrently
from playmart.star import dimensions, facts
from playmart.storage.progress import reset_checkpoints
from playmart.storage.scratch import materialize, short_lived_intermediates
from playmart.storage.warehouse import (
    Draft,
    Snapshot,
    Warehouse,
    collect_day_partitions,
)
from playmart.tables import (
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAYS,
    REJECTED_LOGS,
    REJECTED_SONGS,
    STAGE_LOGS,
    STAGE_SONGS,
    Table,
    fields,
)

FOLDERS_TO_DELETE = Table("folders_to_delete", fields(path="string"))

_STAGE_LOGS_WITH_ORIGIN = with_origin(STAGE_LOGS)


def erase_user(warehouse: Warehouse, user_id: int) -> Snapshot:
    """Publish a version whose files contain no events, plays or other rows for ``user_id``.

    Quarantined lines are deleted if a field named like ``userId`` matches the id. Streaming
    aggregates identify no users and are retained. No files are physically deleted:
    ``folders_to_delete`` lists every folder the new version no longer references, and the erasure
    is complete only once those are removed. Do not run this alongside another writer, or that
    job's unpublished folders will be listed too.
    """
    previous_snapshot = warehouse.current()
    draft = warehouse.draft()
    unused_paths = warehouse.unused_paths()
    user_tables = [
        _STAGE_LOGS_WITH_ORIGIN,
        DIM_USER,
        *(table for table in DERIVED_TABLES if "user_id" in table.columns),
    ]
    contains_user_id = F.col("raw_text").rlike(
        rf'(?i)user_?id"\s*:\s*"?0*{user_id:d}(?![0-9])'
    )

    def delete_plays() -> None:
        if draft.has(FACT_SONGPLAYS):
            get_last_assigned_play_id(draft)
            _recompute_downstream_partitions(
                draft,
                draft.delete(FACT_SONGPLAYS, _matches_user(FACT_SONGPLAYS, user_id)),
            )

    with short_lived_intermediates():
        run_concurrently(
            warehouse.spark,
            delete_plays,
            partial(draft.delete, REJECTED_LOGS, contains_user_id),
            *(
                partial(draft.delete, t, _matches_user(t, user_id))
                for t in user_tables
                if draft.has(t)
            ),
        )
    affected_tables = [
        FACT_SONGPLAYS,
        DIM_TIME,
        REJECTED_LOGS,
        *summaries.SUMMARIES,
        *user_tables,
    ]
    replaced_paths = {
        path
        for t in affected_tables
        for path in set(previous_snapshot.paths(t)) - set(draft.paths(t))
    }
    paths = F.split(F.lit("\n".join(sorted(replaced_paths.union(unused_paths)))), "\n")
    paths_df = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(paths).alias("path")
    )
    draft.replace(FOLDERS_TO_DELETE, paths_df.filter(F.col("path") != ""))
    return draft.publish()


def withdraw_logs(warehouse: Warehouse, folder: str) -> Snapshot:
    """Roll back all log files loaded from ``folder`` and publish the result.

    ``folder`` is a prefix of the stored ``file_path``. Rows are selected by source file, not event
    time, and events also delivered by another file are retained. Corrected files can then be
    loaded under the same names. Existing exports are unchanged until they are regenerated.
    """
    is_withdrawn = _is_from_folder(folder)
    draft = warehouse.draft()
    with short_lived_intermediates():
        deleted_events = materialize(
            draft.require(_STAGE_LOGS_WITH_ORIGIN)
            .filter(is_withdrawn)
            .drop("file_path")
        )
        tables = _STAGE_LOGS_WITH_ORIGIN, RESENT_LOGS, REJECTED_LOGS, LOADED_FILES
        delete_steps = (partial(draft.delete, table, is_withdrawn) for table in tables)
        affected_days, _, _, loaded_files_changed = run_concurrently(
            warehouse.spark, *delete_steps
        )
        if loaded_files_changed:
            reset_checkpoints(draft, LOADED_FILES)
        if affected_days:
            # The next merge rebuilds this table from staging, which no longer has the faulty values.
            draft.drop(CURRENT_USERS)
            if (
                restored_events := _stage_resent(draft, STAGE_LOGS, affected_days)
            ) is not None:
                deleted_events = deleted_events.exceptAll(
                    restored_events.select(*deleted_events.columns)
                )
            _withdraw_from_star(draft, deleted_events)
    return draft.publish()


def withdraw_songs(warehouse: Warehouse, folder: str) -> Snapshot:
    """Roll back all song files loaded from ``folder`` and publish the result.

    Deletes the song and artist rows sourced only from those files, along with all plays, old and
    new, that matched those song rows. Records also delivered by another file are retained, as are
    all events. Otherwise behaves like ``withdraw_logs``.
    """
    is_withdrawn = _is_from_folder(folder)
    draft = warehouse.draft()
    draft.require(STAGE_SONGS)
    with short_lived_intermediates():
        tables = with_origin(STAGE_SONGS), RESENT_SONGS, REJECTED_SONGS
        delete_steps = (partial(draft.delete, table, is_withdrawn) for table in tables)
        staging_changed, _, _ = run_concurrently(warehouse.spark, *delete_steps)
        if staging_changed:
            draft.drop(CURRENT_SONGS)
            _stage_resent(draft, STAGE_SONGS)
            _withdraw_from_catalog(draft)
    return draft.publish()


def _is_from_folder(folder: str) -> Column:
    if not folder.strip("/"):
        raise ValueError("name the folder of the delivery to withdraw")
    return F.col("file_path").startswith(folder.rstrip("/") + "/")


def _matches_user(table: Table, user_id: int) -> Column:
    user_id_col = F.col("user_id")
    return (
        user_number(user_id_col)
        if table.type_of("user_id") == "string"
        else user_id_col
    ) == user_id


def _stage_resent(
    draft: Draft, table: Table, days: set[str] | None = None
) -> DataFrame | None:
    """Restage and return deleted records that later deliveries also contained, if any."""
    if not draft.paths(RESENT_TABLES[table], days):
        return None
    records_to_restore = unseen(
        draft.read(RESENT_TABLES[table], days), draft.read(table, days), ["file_path"]
    )
    return draft.append(with_origin(table), records_to_restore)


def _withdraw_from_star(draft: Draft, deleted_events: DataFrame) -> None:
    if not draft.has(FACT_SONGPLAYS):
        return
    logs = draft.read(STAGE_LOGS)
    songs = draft.require(DIM_SONG)
    run_concurrently(
        draft.spark,
        lambda: _withdraw_plays(draft, deleted_events, songs),
        lambda: building.write_dim_user(draft, logs),
        lambda: building.report_lost_users(draft, logs, songs),
    )


def _withdraw_from_catalog(draft: Draft) -> None:
    if not draft.has(FACT_SONGPLAYS):
        return
    logs = draft.read(STAGE_LOGS)
    staged_songs = draft.read(STAGE_SONGS)
    previous_songs = draft.require(DIM_SONG)
    songs = building.write_dim_song(draft, staged_songs)
    run_concurrently(
        draft.spark,
        lambda: _withdraw_plays(
            draft, logs, materialize(unseen(previous_songs, songs))
        ),
        lambda: building.write_dim_artist(draft, staged_songs),
        lambda: building.report_lost_users(draft, logs, songs),
    )


def _withdraw_plays(draft: Draft, events: DataFrame, songs: DataFrame) -> None:
    """Delete one play per event-song match, preserving identical plays from other matches."""
    get_last_assigned_play_id(draft)
    plays_to_delete = materialize(facts.plays_by_title(events, songs))
    if affected_days := collect_day_partitions(plays_to_delete, FACT_SONGPLAYS.day()):
        draft.rewrite(
            FACT_SONGPLAYS,
            subtract_rows(draft.read(FACT_SONGPLAYS, affected_days), plays_to_delete),
            affected_days,
        )
        _recompute_downstream_partitions(draft, affected_days)


def _recompute_downstream_partitions(draft: Draft, days: set[str]) -> None:
    """Recompute the given day partitions of ``dim_time`` and the summaries from the fact table."""
    if days:
        plays = draft.read(FACT_SONGPLAYS, days)
        run_concurrently(
            draft.spark,
            lambda: draft.rewrite(DIM_TIME, dimensions.dim_time(plays), days),
            *(
                partial(summaries.recount, draft, t, plays, days)
                for t in summaries.SUMMARIES
            ),
        )
