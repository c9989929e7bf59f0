"""Named batch job entry points that run on a data folder (see ``DataFolder``).

Each job writes to the warehouse at ``target`` and returns what it stored. Without a target, the
job does a trial run against a new warehouse in the cluster's scratch space.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.audits import inventory, sanity, volumes
from playmart.audits.layouts import build_layout_report
from playmart.operators.sets import union_all
from playmart.operators.sizes import with_sortable_splits
from playmart.plans import (
    building,
    deliveries,
    evolution,
    layouts,
    refresh,
    removals,
    staging,
    summaries,
    upserts,
)
from playmart.session import run_concurrently
from playmart.sources.folders import LOG_LINES, SONG_FILES, DataFolder
from playmart.star import facts, joins
from playmart.star.model import Star
from playmart.storage.catalog import Namespaces, register_tables
from playmart.storage.warehouse import Draft, Snapshot, Warehouse
from playmart.tables import (
    FACT_SONGPLAYS,
    STAGE_LOGS,
    STAGE_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)

NEW_LOG_COLUMNS = "client_build int $.client.build; first_tag string(255) $.tags[0]; offline boolean $.offline"


def build_dim_song(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the song dimension from the distinct songs in the staged catalog."""
    songs = Star.open(spark, folder).stage_songs
    return _publish(spark, target, lambda draft: building.write_dim_song(draft, songs))


def build_dim_artist(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the artist dimension from the distinct artists in the staged catalog."""
    songs = Star.open(spark, folder).stage_songs
    return _publish(
        spark, target, lambda draft: building.write_dim_artist(draft, songs)
    )


def build_dim_user(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the user dimension from the distinct users in all staged events."""
    logs = Star.open(spark, folder).stage_logs
    return _publish(
        spark, target, lambda draft: building.write_dim_user(draft, logs, strict)
    )


def build_fact_songplays(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the songplays fact table by joining staged events to songs on title."""
    star = Star.open(spark, folder)
    logs, songs = star.stage_logs, star.dim_song
    return _publish(
        spark, target, lambda draft: building.write_fact(draft, logs, songs, strict)
    )


def build_dim_time(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the time dimension from the date and time parts of every play."""
    plays = Star.open(spark, folder).plays
    return _publish(spark, target, lambda draft: building.write_dim_time(draft, plays))


def build_star(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Atomically publish the fact table and four dimensions; return their row and null counts."""
    return inventory.summarize_star_tables(
        _build_and_publish_star(spark, folder, target, strict)
    )


def run_sanity_suite(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema, then count and preview its tables and preview their join."""
    return sanity.run_sanity_checks(_build_and_publish_star(spark, folder, target))


def songplays_by_title_and_artist(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write an alternative fact table that joins on both title and artist name."""
    star = Star.open(spark, folder)
    plays = facts.plays_by_title_and_artist(
        star.stage_logs, star.dim_song, star.dim_artist
    )
    return Warehouse(spark, target).publish_table(facts.FACT_BY_ARTIST, plays)


def star_join_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replace ``data.wide_songplays``, for reporting tools: one wide row per resolved play."""
    warehouse = Warehouse(spark, target)
    wide_df = joins.wide_plays(Star.open(spark, folder))
    stored_df = warehouse.publish_table(joins.WIDE_SONGPLAYS, wide_df)
    register_tables(
        warehouse.current(), _resolve_namespaces(target), [joins.WIDE_SONGPLAYS]
    )
    return stored_df


def sorted_fact_time_range(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    start: str = "20241230000000",
    end: str = "20250106000000",
) -> DataFrame:
    """Write the fact table sorted by ``time_id``, and return the plays in ``[start, end)``."""
    warehouse = Warehouse(spark, target)
    warehouse.publish_table(FACT_SONGPLAYS, Star.open(spark, folder).plays)
    return layouts.read_range(warehouse.current(), FACT_SONGPLAYS, start, end)


def distributed_song_tables(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write songs and plays bucketed by ``song_id``; return play and listener counts per song."""
    warehouse = Warehouse(spark, target)
    namespaces = _resolve_namespaces(target)
    layouts.colocate_songs_and_plays(
        warehouse, namespaces, Star.open(spark, folder), buckets
    )
    return layouts.get_song_play_stats(warehouse, namespaces)


def load_error_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine every raw record that cannot be staged, with the reason and the failing column."""
    delivery = DataFolder(spark, folder).delivery()
    return staging.quarantine_bad_records(Warehouse(spark, target), delivery)


def strict_folder_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage each delivered folder as an all-or-nothing load, and report which ones failed."""
    delivery = DataFolder(spark, folder).delivery()
    return staging.load_clean_folders(Warehouse(spark, target), delivery)


def append_new_songplays(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append plays for the log delivery's new events to the fact table, and return them."""
    data = DataFolder(spark, folder)
    warehouse = _ensure_star(data, target)
    return deliveries.append_log_delivery(
        warehouse, data.log_feed(), data.read(LOG_LINES)
    )


def delivery_impact(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Dry-run ``append_new_songplays``; report the rows it would add or remove per star table."""
    data = DataFolder(spark, folder)
    warehouse = _ensure_star(data, Warehouse(spark, target).current().trial().root)
    draft = warehouse.draft()
    deliveries.add_log_delivery(draft, data.log_feed(), data.read(LOG_LINES))
    return volumes.diff_versions(warehouse.snapshot(draft.version), draft)


def backfill_late_songs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the catalog delivery's late-arriving songs, then backfill and return their plays."""
    data = DataFolder(spark, folder)
    return deliveries.backfill_song_delivery(
        _ensure_star(data, target), data.read(SONG_FILES)
    )


def upsert_dim_user(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the log delivery into the current users table."""
    data = DataFolder(spark, folder)
    warehouse = _ensure_staging_table(data, target, STAGE_LOGS)
    return upserts.merge_user_delivery(warehouse, data.log_feed(), data.read(LOG_LINES))


def upsert_dim_song(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the catalog delivery into the current songs table."""
    data = DataFolder(spark, folder)
    warehouse = _ensure_staging_table(data, target, STAGE_SONGS)
    return upserts.merge_song_delivery(warehouse, data.read(SONG_FILES))


def merge_daily_artist_plays(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the log delivery and merge its plays into the daily play counts per artist."""
    data = DataFolder(spark, folder)
    warehouse = _ensure_star(data, target, summaries.DAILY_ARTIST_PLAYS)
    deliveries.append_log_delivery(warehouse, data.log_feed(), data.read(LOG_LINES))
    return summaries.merge_daily_plays(warehouse)


def approx_artist_listeners(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write daily sketches per artist, and merge them to estimate monthly and all-time listeners."""
    sketches = summaries.daily_sketches(Star.open(spark, folder).plays)
    stored_df = Warehouse(spark, target).publish_table(
        summaries.DAILY_ARTIST_SKETCHES, sketches
    )
    return summaries.estimate_listeners(stored_df)


def incremental_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply both deliveries to staging, the star schema and daily plays; report table growth."""
    data = DataFolder(spark, folder)
    summary_table = summaries.DAILY_ARTIST_PLAYS
    warehouse = _ensure_star(data, target, summary_table)
    before = warehouse.current()
    result = refresh.apply_deliveries(warehouse, data.delivery())
    report = inventory.summarize_table_growth(before, result.snapshot, summary_table)
    return report.select("table_name", "row_count", "added", "distinct_keys", "plays")


def star_with_declared_layout(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Check the star schema files' sort order and distribution before and after a delivery."""
    data = DataFolder(spark, folder)
    warehouse = _ensure_star(data, target)
    before = warehouse.current()
    result = refresh.apply_deliveries(warehouse, data.delivery(), started=())
    return union_all(
        build_layout_report(snapshot).select(F.lit(phase).alias("phase"), "*")
        for phase, snapshot in [("built", before), ("updated", result.snapshot)]
    )


def erase_user(
    spark: SparkSession, folder: str, target: str | None = None, user: int = 42
) -> DataFrame:
    """Delete a user from staging, the star schema and summaries; report rows removed per table."""
    warehouse = _ensure_star(DataFolder(spark, folder), target, *summaries.SUMMARIES)
    before = warehouse.current()
    after = removals.erase_user(warehouse, user)
    report = inventory.summarize_table_growth(before, after, *summaries.SUMMARIES)
    return report.select("table_name", "row_count", "removed", "plays")


def withdraw_log_delivery(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    delivery: str = "logs/2025/03/29/",
) -> DataFrame:
    """Roll back the load of one log folder, and report the rows removed per table.

    A new warehouse is first built from the raw records.
    """
    return _run_withdrawal(
        DataFolder(spark, folder), target, removals.withdraw_logs, delivery
    )


def withdraw_song_delivery(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    delivery: str = "songs/D/",
) -> DataFrame:
    """Roll back the load of one song folder and its plays, and report the rows removed per table.

    A new warehouse is first built from the raw records.
    """
    return _run_withdrawal(
        DataFolder(spark, folder), target, removals.withdraw_songs, delivery
    )


def evolve_log_schema(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    columns: str = NEW_LOG_COLUMNS,
) -> DataFrame:
    """Add columns to the staged log, append all valid delivered records, and return the log."""
    data = DataFolder(spark, folder)
    draft = _ensure_staging_table(data, target, STAGE_LOGS).draft()
    evolution.add_log_columns(draft, evolution.parse_columns(columns))
    staged_events, _ = staging.append_records(
        draft, data.log_feed(), data.read(LOG_LINES)
    )
    if draft.has(FACT_SONGPLAYS):
        deliveries.extend_star(draft, staged_events)
    return draft.publish().read(STAGE_LOGS)


def _resolve_namespaces(target: str | None) -> Namespaces:
    """Return the default namespaces, or unique ones so a trial run can't replace real tables."""
    return Namespaces() if target else Namespaces.unique()


def _publish(
    spark: SparkSession, target: str | None, write: Callable[[Draft], DataFrame]
) -> DataFrame:
    draft = Warehouse(spark, target).draft()
    stored_df = write(draft)
    draft.publish()
    return stored_df


def _build_and_publish_star(
    spark: SparkSession, folder: str, target: str | None, strict: bool = False
) -> Star:
    source = Star.open(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot = building.publish_star(
        warehouse, source.stage_logs, source.stage_songs, strict
    )
    return Star.from_snapshot(snapshot)


def _run_withdrawal(
    data: DataFolder,
    target: str | None,
    withdraw: Callable[..., Snapshot],
    delivery: str,
) -> DataFrame:
    warehouse = Warehouse(data.spark, target)
    if not any(map(warehouse.current().has, STAGING_TABLES)):
        refresh.rebuild(warehouse, data.delivery())
    report = inventory.summarize_table_growth(
        warehouse.current(), withdraw(warehouse, delivery)
    )
    return report.select(
        "table_name", "row_count", "distinct_keys", "rejected", "removed"
    )


def _ensure_staging_table(
    data: DataFolder, target: str | None, table: Table
) -> Warehouse:
    """Return the warehouse at ``target``, importing the staging table from ``data`` if missing."""
    draft = Warehouse(data.spark, target).draft()
    if not draft.has(table):
        _import_staging_table(draft, data, table)
        draft.publish()
    return draft.warehouse


def _ensure_star(data: DataFolder, target: str | None, *kept: Table) -> Warehouse:
    """Build missing staging and star tables, refresh ``kept`` summaries, and return the warehouse."""
    spark, draft = data.spark, Warehouse(data.spark, target).draft()
    steps = [
        partial(_import_staging_table, draft, data, t)
        for t in STAGING_TABLES
        if not draft.has(t)
    ]
    if not all(map(draft.has, STAR_TABLES)):
        staging_dfs = (
            draft.read(t) if draft.has(t) else data.read(t) for t in STAGING_TABLES
        )
        steps.append(partial(building.write_star, draft, *staging_dfs))
    if steps:
        run_concurrently(spark, *steps)
        draft = draft.publish().warehouse.draft()
    if kept:
        run_concurrently(
            spark, *(partial(summaries.catch_up, draft, table) for table in kept)
        )
        draft.publish()
    return draft.warehouse


def _import_staging_table(draft: Draft, data: DataFolder, table: Table) -> None:
    """Copy the log once to partition it by day, or attach the song catalog in place."""
    if table.split_by:
        df = DataFolder(with_sortable_splits(data.spark), data.root).read(table)
        draft.append(table, df, from_files=True)
    else:
        draft.attach(table, data.path(table))
