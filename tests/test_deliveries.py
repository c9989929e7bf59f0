"""Incremental jobs are idempotent, recover from crashes and leave unaffected data untouched."""

import json
from datetime import date
from pathlib import Path

import pytest

from playmart.audits.volumes import diff_versions
from playmart.functions.times import DAY_MS
from playmart.plans import building, compaction, deliveries, queries, summaries, upserts
from playmart.plans.refresh import apply_deliveries, update
from playmart.sources.feeds import SONG_FEED
from playmart.storage.catalog import Namespaces
from playmart.storage.warehouse import Snapshot
from playmart.tables import (
    FACT_SONGPLAYS,
    REJECTED_LOGS,
    STAGE_LOGS,
    STAGE_SONGS,
    WAREHOUSE_TABLES,
)
from tests.compare import assert_star_matches_rebuild, collect_sorted_rows
from tests.samples import (
    JSON_PATHS,
    LOG_FEED,
    Stopped,
    CrashBeforeCommit,
    listen,
    log_line,
    make_logs_df,
    make_raw_df,
    song,
    make_songs_df,
    write_raw_folders,
)

HISTORY = [
    listen("1", "a", 0),
    listen("1", "a", DAY_MS),
    listen("1", "late", DAY_MS + 1),
]
LATE = listen("1", "a", 5000, level="paid")
UNTIMED = listen("2", "a", None)


@pytest.fixture
def built(spark, warehouse):
    draft = warehouse.draft()
    logs_df = draft.replace(STAGE_LOGS, make_logs_df(spark, HISTORY))
    songs_df = draft.replace(
        STAGE_SONGS, make_songs_df(spark, [song("S1", "a", year=2000)])
    )
    building.write_star(draft, logs_df, songs_df)
    draft.publish()
    return warehouse


@pytest.fixture
def log_delivery(spark):
    # The last line is deliberately truncated.
    return make_raw_df(
        spark, [*map(log_line, [HISTORY[0], LATE, LATE, UNTIMED]), '{"ts']
    )


def test_log_delivery_is_appended_exactly_once_after_crash_and_replay(
    spark, built, log_delivery
):
    existing_rows = collect_sorted_rows(built.current().read(FACT_SONGPLAYS))
    with pytest.raises(Stopped):
        crashing_warehouse = CrashBeforeCommit(spark, built.root)
        deliveries.append_log_delivery(crashing_warehouse, LOG_FEED, log_delivery)
    added_rows = collect_sorted_rows(
        deliveries.append_log_delivery(built, LOG_FEED, log_delivery)
    )
    assert deliveries.append_log_delivery(built, LOG_FEED, log_delivery).isEmpty()

    assert (
        len(added_rows) == 2
        and existing_rows[-1][0] < added_rows[0][0] < added_rows[1][0]
    )
    assert (
        collect_sorted_rows(built.current().read(FACT_SONGPLAYS))
        == existing_rows + added_rows
    )
    assert built.current().read(REJECTED_LOGS).count() == 1
    assert_star_matches_rebuild(built.current())


def test_deduplicates_across_sparse_dates_and_out_of_range_timestamps(spark, built):
    events = [listen("1", "a", day * day * DAY_MS + 7) for day in range(50)]
    events += [
        listen("1", "a", -(2**63)),
        listen("1", "a", 2**63 - 1),
        listen("1", "a", -1),
    ]
    delivery_df = make_raw_df(spark, map(log_line, events))
    added_counts = [
        deliveries.append_log_delivery(built, LOG_FEED, delivery_df).count()
        for _ in range(2)
    ]
    assert added_counts == [len(events), 0]


def test_late_arriving_songs_backfill_plays_exactly_once(spark, built):
    records = [
        song("S2", "late", "A2"),
        song("S3", "a"),
        song("S1", "late"),
        song(None, "late"),
    ]
    delivery_df = make_raw_df(spark, map(json.dumps, records))
    added_df = deliveries.backfill_song_delivery(built, delivery_df)
    assert collect_sorted_rows(added_df, "song_id") == [("S2",), ("S3",), ("S3",)]
    assert deliveries.backfill_song_delivery(built, delivery_df).isEmpty()
    assert (
        built.current().read(FACT_SONGPLAYS).select("songplay_id").distinct().count()
        == 5
    )
    assert_star_matches_rebuild(built.current())


def test_late_arriving_event_does_not_overwrite_user(built, log_delivery):
    first_df, replay_df = (
        upserts.merge_user_delivery(built, LOG_FEED, log_delivery) for _ in range(2)
    )
    assert collect_sorted_rows(first_df, "user_id", "level", "last_ts", "action") == [
        (1, "free", DAY_MS + 1, "unchanged"),
        (2, "free", None, "inserted"),
    ]
    assert collect_sorted_rows(replay_df) == [
        (*row[:-1], "unchanged") for row in collect_sorted_rows(first_df)
    ]


def test_song_upsert_overwrites_all_columns(spark, built):
    delivery_df = make_raw_df(
        spark, [json.dumps(song("S1", "a")), json.dumps(song("S2", "b"))]
    )
    first_df, replay_df = (
        upserts.merge_song_delivery(built, delivery_df) for _ in range(2)
    )
    assert collect_sorted_rows(first_df, "song_id", "year", "action") == [
        ("S1", None, "updated"),
        ("S2", None, "inserted"),
    ]
    assert collect_sorted_rows(replay_df) == [
        (*row[:-1], "unchanged") for row in collect_sorted_rows(first_df)
    ]


def test_summaries_count_each_play_once_and_skip_unchanged_partitions(
    built, log_delivery
):
    table = summaries.DAILY_ARTIST_PLAYS
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    summaries.merge_daily_plays(built)
    original_paths = built.current().paths(table, [str(second_day)])
    deliveries.append_log_delivery(built, LOG_FEED, log_delivery)
    for added_count in (1, 0):
        merged_rows = collect_sorted_rows(summaries.merge_daily_plays(built))
        assert merged_rows == [
            (first_day, "A1", 2, added_count),
            (second_day, "A1", 1, 0),
        ]
        compaction.compact_tables(built, [FACT_SONGPLAYS])
    assert built.current().paths(table, [str(second_day)]) == original_paths


def test_rebuilding_fact_table_resets_its_summary(spark, built):
    summaries.merge_daily_plays(built)
    building.publish_star(
        built, make_logs_df(spark, HISTORY[:1]), built.current().read(STAGE_SONGS)
    )
    assert collect_sorted_rows(summaries.merge_daily_plays(built)) == [
        (date(1970, 1, 1), "A1", 1, 1)
    ]


def test_version_diff_ignores_surrogate_keys(spark, built):
    before = built.current()
    logs_df = make_logs_df(spark, [HISTORY[0], LATE, LATE])
    after = building.publish_star(
        built, logs_df, before.read(STAGE_SONGS), dense_ids=True
    )
    assert collect_sorted_rows(diff_versions(before, after)) == [
        ("dim_artist", 0, 0),
        ("dim_song", 0, 0),
        ("dim_time", 2, 1),
        ("dim_user", 1, 0),
        ("fact_songplays", 2, 1),
    ]


def test_listener_sketches_merge_without_double_counting_users(spark, built):
    summaries.merge_daily_sketches(built)
    events = [LATE, listen("2", "a", 9000), listen("3", "a", 40 * DAY_MS)]
    deliveries.append_log_delivery(
        built, LOG_FEED, make_raw_df(spark, map(log_line, events))
    )
    assert collect_sorted_rows(
        summaries.estimate_listeners(summaries.merge_daily_sketches(built))
    ) == [
        ("A1", "1970-01", 2),
        ("A1", "1970-02", 1),
        ("A1", "all", 3),
    ]


def test_update_commits_both_feeds_in_one_version_and_matches_rebuild(
    spark, tmp_path, built
):
    events = [
        HISTORY[0],
        LATE,
        LATE,
        listen("3", "late", 7),
        {"status": "not a number"},
    ]
    songs = [
        song("S1", "a", year=2000),
        song("S1", "a", year=2001),
        song("S2", "late", "A2"),
    ]
    folders = write_raw_folders(tmp_path, events, songs)
    before = built.current()
    first_run, replay = (
        update(spark, *folders, JSON_PATHS, built.root, Namespaces.unique())
        for _ in range(2)
    )
    assert first_run.loads == [("logs", 2, 1), ("songs", 2, 0)]
    assert replay.loads == [("logs", 0, 1), ("songs", 0, 0)]
    assert first_run.snapshot.version == before.version + 1
    assert_star_matches_rebuild(first_run.snapshot)

    plays_df = first_run.snapshot.read(FACT_SONGPLAYS)
    summary_table = summaries.DAILY_ARTIST_PLAYS
    assert (
        collect_sorted_rows(plays_df)[:2]
        == collect_sorted_rows(before.read(FACT_SONGPLAYS))
        and plays_df.count() == 8
    )
    assert collect_sorted_rows(
        first_run.snapshot.read(summary_table)
    ) == collect_sorted_rows(summaries.daily_plays(plays_df))
    for table in (*WAREHOUSE_TABLES, REJECTED_LOGS, summary_table):
        assert collect_sorted_rows(replay.snapshot.read(table)) == collect_sorted_rows(
            first_run.snapshot.read(table)
        )


def test_song_only_delivery_updates_all_existing_derived_tables(spark, built):
    upserts.merge_song_delivery(built, make_raw_df(spark, []))
    summaries.merge_daily_sketches(built)
    delivery = {SONG_FEED: make_raw_df(spark, [json.dumps(song("S2", "late", "A2"))])}
    snapshot = apply_deliveries(built, delivery).snapshot
    for table in (*summaries.SUMMARIES, upserts.CURRENT_SONGS):
        assert ("A2",) in collect_sorted_rows(snapshot.read(table), "artist_id")


def test_delivery_reads_only_affected_and_undated_partitions(spark, built, monkeypatch):
    def deliver_events(*timestamps):
        raw_df = make_raw_df(
            spark, (log_line(listen("5", "a", ts)) for ts in timestamps)
        )
        apply_deliveries(built, {LOG_FEED: raw_df})

    def load_spy(snapshot, table, paths):
        df = original_load(snapshot, table, paths)
        partitions_read.update(
            Path(file).parent.name for file in df.inputFiles() if table.split_by
        )
        return df

    deliver_events(None, 1_741_500_000, 20_000 * DAY_MS, 20_001 * DAY_MS)
    original_load = Snapshot._load
    partitions_read = set()
    monkeypatch.setattr(Snapshot, "_load", load_spy)
    deliver_events(None, 1_741_500_001, 20_001 * DAY_MS + 5)
    assert partitions_read == {"part=undated", "part=1970-01-21", "part=2024-10-05"}


@pytest.mark.usefixtures("many_tasks")
def test_appended_plays_get_consecutive_ids(spark, built):
    (max_id,) = collect_sorted_rows(
        built.current().read(FACT_SONGPLAYS), "songplay_id"
    )[-1]
    raw_df = make_raw_df(spark, (log_line(listen("5", "a", n)) for n in range(20)))
    added_df = deliveries.append_log_delivery(built, LOG_FEED, raw_df)
    assert collect_sorted_rows(added_df, "songplay_id") == [
        (max_id + n,) for n in range(1, 21)
    ]


def test_merge_writes_only_changed_rows(spark, warehouse):
    history_df = make_logs_df(spark, (listen(str(n), "a", n * n) for n in range(9_000)))
    warehouse.publish_table(STAGE_LOGS, history_df)
    raw_df = make_raw_df(
        spark, map(log_line, [listen("1", "a", 5), listen("2", "a", 0)])
    )
    assert upserts.merge_user_delivery(warehouse, LOG_FEED, raw_df).count() == 9_000
    _, changes_path = warehouse.current().paths(upserts.CURRENT_USERS)
    assert collect_sorted_rows(
        spark.read.parquet(changes_path), "user_id", "last_ts"
    ) == [(1, 5)]


def test_dry_run_does_not_modify_target(spark, awkward_folder, tmp_path, built):
    original_paths = sorted(tmp_path.rglob("*"))
    for target in (built.root, str(tmp_path / "new")):
        impact_df = queries.delivery_impact(spark, awkward_folder, target)
        assert impact_df.filter("table_name = 'dim_user'").first().added > 0
    assert sorted(tmp_path.rglob("*")) == original_paths
