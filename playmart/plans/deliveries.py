"""Incrementally load a delivery into an existing star schema.

Each job commits the records it stages and the plays derived from them in the same version. This
makes loads idempotent: a replayed delivery contains no new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import prefilter_by_join_key, lookup_join
from playmart.operators.numbering import with_dense_key
from playmart.operators.sets import filter_not_null, union_all, unseen
from playmart.plans.staging import (
    RESENT_TABLES,
    accept_delivery,
    append_deduplicated,
    record_delivered_files,
    with_origin,
)
from playmart.session import run_concurrently
from playmart.sources.feeds import SONG_FEED, Feed
from playmart.star import dimensions, facts
from playmart.storage.warehouse import Draft, Warehouse, collect_day_partitions
from playmart.tables import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAYS,
    STAGE_LOGS,
    STAGE_SONGS,
    Table,
)


def append_plays(draft: Draft, plays: DataFrame) -> DataFrame:
    """Append plays to the fact table, continuing its id sequence, and update the time dimension.

    Returns the appended plays as stored.
    """
    last_id = get_last_assigned_play_id(draft)
    new_plays = draft.append(
        FACT_SONGPLAYS, with_dense_key(plays, "songplay_id", (), last_id + 1)
    )
    max_new_id, _ = run_concurrently(
        draft.spark,
        lambda: get_max_play_id(new_plays),
        lambda: draft.append(DIM_TIME, dimensions.dim_time(new_plays)),
    )
    draft.set_note(FACT_SONGPLAYS, "last_id", max(last_id, max_new_id))
    return new_plays


def get_last_assigned_play_id(draft: Draft) -> int:
    """Return the play id high-water mark, kept in table metadata so deleted ids are not reused."""
    if draft.note(FACT_SONGPLAYS, "last_id") is None:
        draft.set_note(
            FACT_SONGPLAYS, "last_id", get_max_play_id(draft.read(FACT_SONGPLAYS))
        )
    return draft.note(FACT_SONGPLAYS, "last_id")


def get_max_play_id(fact: DataFrame) -> int:
    return fact.agg(F.max("songplay_id")).first()[0] or 0


def extend_star(
    draft: Draft, events: DataFrame, backfill_plays: DataFrame | None = None
) -> DataFrame:
    """Append fact, time and user rows for newly staged events, and return the new plays.

    Args:
        backfill_plays: Additional plays, e.g. from ``extend_catalog``, to append in the same write.
    """
    plays = facts.plays_by_title(events, draft.require(DIM_SONG))
    new_plays, _ = run_concurrently(
        draft.spark,
        lambda: append_plays(
            draft,
            plays if backfill_plays is None else plays.unionByName(backfill_plays),
        ),
        lambda: draft.append(
            DIM_USER, unseen(dimensions.dim_user(events), draft.read(DIM_USER))
        ),
    )
    return new_plays


def extend_catalog(draft: Draft, records: DataFrame) -> DataFrame:
    """Append new songs and artists from staged records, and return the plays to backfill.

    Earlier title joins dropped these songs' events, or matched them only to other songs.
    """

    def append_new_rows(table: Table, df: DataFrame) -> DataFrame:
        return draft.append(table, unseen(df, draft.require(table)))

    new_songs, _ = run_concurrently(
        draft.spark,
        lambda: append_new_rows(DIM_SONG, dimensions.song_records(records)),
        lambda: append_new_rows(DIM_ARTIST, dimensions.artist_records(records)),
    )
    titles = facts.key_songs_by_title(new_songs, "song_id", "artist_id")
    events = prefilter_by_join_key(draft.require(STAGE_LOGS), titles, "song")
    return facts.plays_by_title(events, new_songs)


def stage_new_events(draft: Draft, incoming_df: DataFrame) -> DataFrame:
    """Deduplicate incoming events against staging on all columns, then stage and return them.

    Duplicates within the delivery are also removed. Since duplicates share a timestamp, only the
    day partitions present in the delivery are read, however late the events arrive.
    """
    return _stage_new_records(
        draft,
        STAGE_LOGS,
        incoming_df,
        collect_day_partitions(incoming_df, STAGE_LOGS.day()),
    )


def stage_new_songs(draft: Draft, incoming_df: DataFrame) -> DataFrame:
    """Deduplicate incoming songs against staging on all columns, then stage and return them."""
    return _stage_new_records(draft, STAGE_SONGS, incoming_df)


def add_log_delivery(draft: Draft, feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Load a log delivery's new events into staging and the star schema, and return their plays."""
    delivery = accept_delivery(draft, feed, raw_df)
    events = stage_new_events(draft, delivery.good)
    record_delivered_files(draft, delivery, events)
    return extend_star(draft, events)


def append_log_delivery(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame
) -> DataFrame:
    """Publish ``add_log_delivery`` as one version. Existing plays and their ids are unchanged."""
    draft = warehouse.draft()
    new_plays = add_log_delivery(draft, feed, raw_df)
    draft.publish()
    return new_plays


def backfill_song_delivery(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Load a catalog delivery's late-arriving songs, then backfill and return their plays.

    Records for existing songs are handled by ``upserts.merge_song_delivery``.
    """
    draft = warehouse.draft()
    incoming_df = filter_not_null(
        accept_delivery(draft, SONG_FEED, raw_df).good, "song_id"
    )
    late_ids = unseen(incoming_df.select("song_id"), draft.require(STAGE_SONGS))
    late_songs = lookup_join(incoming_df, late_ids, "song_id", "semi")
    new_plays = append_plays(
        draft, extend_catalog(draft, draft.append(with_origin(STAGE_SONGS), late_songs))
    )
    draft.publish()
    return new_plays


def _stage_new_records(
    draft: Draft, table: Table, incoming_df: DataFrame, days: set[str] | None = None
) -> DataFrame:
    """Stage and return new records. Duplicates of another file's records go to the resent table."""
    staging_table = with_origin(table)
    existing_df = draft.read(staging_table, days)
    new_df, possible_duplicates = append_deduplicated(
        draft, staging_table, incoming_df, existing_df, carried=["file_path"]
    )
    stored_df = union_all([existing_df, new_df, draft.read(RESENT_TABLES[table], days)])
    draft.append(RESENT_TABLES[table], unseen(possible_duplicates, stored_df))
    return new_df
