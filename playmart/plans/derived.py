"""Tables derived from staging or the star schema, which must be dropped with their source."""

from __future__ import annotations

from playmart.plans import building, layouts, staging, summaries, upserts
from playmart.plans.compaction import PACKED_SONG_FILES
from playmart.star.facts import FACT_BY_ARTIST
from playmart.star.joins import WIDE_SONGPLAYS
from playmart.storage.catalog import Namespaces, register_tables, unregister_tables
from playmart.storage.warehouse import Snapshot
from playmart.streaming import dedupe, hourly, trending, upgrades, users, visits
from playmart.tables import REJECTED_LOGS, REJECTED_SONGS, WAREHOUSE_TABLES

STREAMED_TABLES = (
    staging.LOADED_FILES,
    dedupe.DISTINCT_EVENTS,
    hourly.HOURLY_LISTENERS,
    hourly.HOURLY_PLAYS,
    trending.TITLE_LISTENS,
    trending.TRENDING_TITLES,
    upgrades.LISTENS_AND_UPGRADES,
    upgrades.LISTENS_BEFORE_UPGRADE,
    users.LIVE_USERS,
    visits.DAILY_VISITS,
)
# These tables are built for external consumers, so they are registered in the catalog.
EXPORTED_TABLES = (
    WIDE_SONGPLAYS,
    FACT_BY_ARTIST,
    summaries.DAILY_ARTIST_PLAYS,
    layouts.SONGS_BY_ID,
    layouts.PLAYS_BY_SONG,
)
DERIVED_TABLES = (
    *STREAMED_TABLES,
    *EXPORTED_TABLES,
    REJECTED_LOGS,
    REJECTED_SONGS,
    staging.RESENT_LOGS,
    staging.RESENT_SONGS,
    building.LOST_PLAY_USER_IDS,
    building.SKIPPED_USER_IDS,
    summaries.DAILY_ARTIST_SKETCHES,
    upserts.CURRENT_SONGS,
    upserts.CURRENT_USERS,
)


def sync_catalog(snapshot: Snapshot, namespaces: Namespaces) -> None:
    """Point the warehouse's catalog entries at ``snapshot``, and unregister any missing exports."""
    optional_tables = (*EXPORTED_TABLES, PACKED_SONG_FILES)
    register_tables(
        snapshot,
        namespaces,
        [*WAREHOUSE_TABLES, *filter(snapshot.has, optional_tables)],
    )
    unregister_tables(
        snapshot.spark, namespaces, [t for t in optional_tables if not snapshot.has(t)]
    )
