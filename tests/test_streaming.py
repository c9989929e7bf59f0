"""Streaming jobs produce the same tables regardless of micro-batch boundaries or restarts."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.times import EARLIEST_MS, HOUR_MS, LATEST_MS, MINUTE_MS
from playmart.plans.building import write_dim_song
from playmart.sources.raw import stream_lines
from playmart.storage.scratch import get_checkpoint_folder
from playmart.storage.warehouse import Warehouse
from playmart.streaming import dedupe, hourly, ingest, trending, upgrades, users, visits
from playmart.streaming.batches import watch_events
from playmart.tables import DIM_TIME, FACT_SONGPLAYS, REJECTED_LOGS, STAGE_LOGS
from tests.awkward import make_staged_events
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import (
    LOG_FEED,
    CrashAfterCommit,
    CrashBeforeCommit,
    listen,
    log_line,
    song,
    make_songs_df,
    write_files,
    write_parquet,
)

EVENTS = make_staged_events(900)
VALID_TS_EVENTS = [
    e for e in EVENTS if e["ts"] is not None and EARLIEST_MS <= e["ts"] <= LATEST_MS
]
EPOCH = datetime(1970, 1, 1)
HALF_HOUR_MS = 30 * MINUTE_MS


def parse_user_id(event):
    raw_id = event["user_id"]
    return (
        int(raw_id)
        if raw_id and raw_id.isascii() and raw_id.isdigit() and int(raw_id) < 2**31
        else None
    )


def group_by_user(events):
    grouped = defaultdict(list)
    for event in events:
        grouped[parse_user_id(event)].append(event)
    grouped.pop(None)
    return grouped.items()


def run_with_crashes(warehouse, start_query):
    """Crash the job just before and just after its first batch commits, then run to completion."""
    for crashing_warehouse_cls in (CrashBeforeCommit, CrashAfterCommit):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(
                crashing_warehouse_cls(warehouse.spark, warehouse.root)
            ).awaitTermination()
    start_query(warehouse).awaitTermination()
    final_snapshot = warehouse.current()
    start_query(warehouse).awaitTermination()
    assert warehouse.current().version == final_snapshot.version
    return final_snapshot


@pytest.fixture
def stream(spark, tmp_path, warehouse):
    """Return a function that runs a job over three micro-batches of out-of-order events."""
    for batch_index in range(3):
        write_parquet(
            tmp_path / "inbox" / f"{batch_index}.parquet",
            STAGE_LOGS,
            EVENTS[batch_index::3],
        )
    events_df = watch_events(spark, str(tmp_path / "inbox"), files_per_batch=1)
    return lambda job: run_with_crashes(
        warehouse, lambda target: job(target, events_df)
    )


@pytest.fixture
def hit_songs(spark, warehouse):
    draft = warehouse.draft()
    write_dim_song(draft, make_songs_df(spark, [song("S1", "Hit"), song("S2", "Hit")]))
    draft.publish()


def test_current_users(stream):
    def recency_key(event):
        values = (
            event[name] for name in ("ts", "level", "last_name", "first_name", "gender")
        )
        return [(value is not None, value) for value in values]

    expected = []
    for user_id, events in group_by_user(EVENTS):
        latest = max(events, key=recency_key)
        values = (
            latest[name]
            for name in ("first_name", "last_name", "gender", "level", "ts")
        )
        expected.append((user_id, *values, len(events)))
    assert_same_rows(
        stream(users.track_users).read(users.LIVE_USERS).collect(), expected
    )


def test_distinct_events(stream):
    deduplicated_df = dedupe.read_distinct_events(stream(dedupe.keep_first_copies))
    assert_same_rows(
        deduplicated_df.collect(),
        {tuple(map(e.get, STAGE_LOGS.columns)) for e in EVENTS},
    )


@pytest.mark.usefixtures("hit_songs")
def test_hourly_plays(stream):
    user_ids_by_hour_and_level = defaultdict(list)
    for event in VALID_TS_EVENTS:
        if event["song"] == "Hit":
            hour = EPOCH + timedelta(hours=int(event["ts"] / 1000) // 3600)
            user_ids_by_hour_and_level[hour, event["level"]].append(
                parse_user_id(event)
            )
    expected = [
        (*key, 2 * len(ids), len(set(ids) - {None}))
        for key, ids in user_ids_by_hour_and_level.items()
    ]
    counts_df = stream(hourly.count_hourly_plays).read(hourly.HOURLY_PLAYS)
    assert_same_rows(counts_df.collect(), expected)


def test_trending_titles(stream):
    counts_by_window = defaultdict(Counter)
    for event in VALID_TS_EVENTS:
        if event["page"] == "NextSong" and event["song"] is not None:
            for offset in range(4):
                counts_by_window[event["ts"] // (6 * HOUR_MS) - offset][
                    event["song"]
                ] += 1
    expected = [
        (EPOCH + timedelta(hours=6 * window_index), rank, title, counts[title])
        for window_index, counts in counts_by_window.items()
        for rank, title in enumerate(
            sorted(counts, key=lambda t: (-counts[t], t))[:10], start=1
        )
    ]
    trending_df = stream(trending.rank_trending_titles).read(trending.TRENDING_TITLES)
    assert_same_rows(trending_df.collect(), expected)


def test_visits(stream):
    expected = []
    for user_id, events in group_by_user(VALID_TS_EVENTS):
        visit = None
        for event in sorted(events, key=lambda e: e["ts"]):
            if visit is None or event["ts"] - visit[2] > HALF_HOUR_MS:
                expected.append(visit := [user_id, event["ts"], None, 0, 0])
            visit[2:] = (
                event["ts"],
                visit[3] + 1,
                visit[4] + (event["page"] == "NextSong"),
            )
    assert_same_rows(
        visits.read_visits(stream(visits.track_visits)).collect(), expected
    )


def test_listens_before_upgrades(stream):
    expected = {
        (user_id, upgrade_event["ts"], listen_event["ts"], listen_event["song"])
        for user_id, events in group_by_user(VALID_TS_EVENTS)
        for upgrade_event in events
        for listen_event in events
        if (upgrade_event["page"], listen_event["page"])
        == ("Confirm Upgrade", "NextSong")
        and listen_event["song"] is not None
        and 0 <= upgrade_event["ts"] - listen_event["ts"] <= HALF_HOUR_MS
    }
    pairs_df = stream(upgrades.pair_listens_with_upgrades).read(
        upgrades.LISTENS_BEFORE_UPGRADE
    )
    assert len(expected) > 20
    assert_same_rows(pairs_df.collect(), expected)


@pytest.fixture
def log_lines(spark, tmp_path):
    line = log_line(listen("1", "Hit", 5000))
    # The malformed lines are synthetic test data.
    file_contents = {
        "a/1.json": f"{line}\n{line}\n\n{line[:-3]}\n",
        "a/2.json": log_line(listen("2", "Hit", None))
        + "\n"
        + log_line(listen("2", "Miss", 9)),
        "b/blank.json": " \n",
        "b/broken.json": "collector stopped\n",
    }
    return stream_lines(
        spark, write_files(tmp_path / "logs", file_contents), files_per_batch=2
    )


def test_each_log_file_is_staged_exactly_once(warehouse, log_lines):
    snapshot = run_with_crashes(
        warehouse, lambda target: ingest.stage_log_files(target, LOG_FEED, log_lines)
    )
    assert collect_sorted_rows(ingest.loaded_file_report(snapshot, LOG_FEED)) == [
        ("a/1.json", 2, 1, 5000, 5000),
        ("a/2.json", 2, 0, 9, 9),
        ("b/blank.json", 0, 0, None, None),
        ("b/broken.json", 0, 1, None, None),
    ]


@pytest.mark.usefixtures("hit_songs")
def test_plays_from_new_files_are_appended_exactly_once(tmp_path, warehouse, log_lines):
    def start_query(target):
        return ingest.append_plays_from_files(target, LOG_FEED, log_lines)

    run_with_crashes(warehouse, start_query)
    write_files(tmp_path / "logs", {"c/new.json": log_line(listen("3", "Hit", 0))})
    start_query(warehouse).awaitTermination()
    read_table = warehouse.current().read
    plays_df = read_table(FACT_SONGPLAYS)
    assert (
        collect_sorted_rows(plays_df, "user_id") == [(1,)] * 4 + [(2,)] * 2 + [(3,)] * 2
    )
    assert (
        plays_df.select("songplay_id").distinct().count()
        == read_table(DIM_TIME).count()
        == 8
    )
    assert read_table(REJECTED_LOGS).count() == 2


def test_stream_with_lost_checkpoint_fails_instead_of_reprocessing(
    spark, tmp_path, warehouse
):
    draft = warehouse.draft()
    draft.set_note(users.LIVE_USERS, "stream_id", "an earlier stream")
    draft.publish()
    write_parquet(tmp_path / "inbox" / "0.parquet", STAGE_LOGS, EVENTS[:5])
    events_df = watch_events(spark, str(tmp_path / "inbox"))
    with pytest.raises(StreamingQueryException, match="LostCheckpointError"):
        users.track_users(warehouse, events_df).awaitTermination()


def test_concurrent_streams_share_a_warehouse(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    events_df = watch_events(spark, str(input_dir))
    jobs = (users.track_users, visits.track_visits)
    active_queries = [
        job(warehouse, events_df, every="200 milliseconds") for job in jobs
    ]
    try:
        for batch_index, minute in enumerate([0, 20]):
            write_parquet(
                input_dir / "_upload",
                STAGE_LOGS,
                [listen("1", "a", minute * MINUTE_MS)],
            )
            (input_dir / "_upload").rename(input_dir / f"{batch_index}.parquet")
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert collect_sorted_rows(
        warehouse.current().read(users.LIVE_USERS), "events"
    ) == [(2,)]
    assert collect_sorted_rows(visits.read_visits(warehouse.current())) == [
        (1, 0, 20 * MINUTE_MS, 2, 2)
    ]


def test_late_event_is_counted_and_writes_only_affected_partitions(
    spark, tmp_path, warehouse
):
    for batch_index, (title, day) in enumerate([("new", 30), ("new", 30), ("late", 1)]):
        path = tmp_path / "inbox" / f"{batch_index}.parquet"
        write_parquet(path, STAGE_LOGS, [listen("1", title, day * 24 * HOUR_MS)])
        before = warehouse.current()
        events_df = watch_events(spark, str(path.parent))
        trending.rank_trending_titles(warehouse, events_df).awaitTermination()
    after = warehouse.current()
    trending_df = after.read(trending.TRENDING_TITLES)
    assert (
        collect_sorted_rows(trending_df, "song", "listens")
        == [("late", 1)] * 4 + [("new", 2)] * 4
    )
    for table in (trending.TRENDING_TITLES, trending.TITLE_LISTENS):
        assert set(collect_sorted_rows(after.read_unshared(table, before), "song")) == {
            ("late",)
        }


def test_small_batches_do_not_rewrite_unchanged_users(spark, tmp_path, warehouse):
    batches = [
        [listen(str(n), "a", n * n) for n in range(9_000)],
        *[[listen("1", "a", 0)]] * 4,
    ]
    for batch_index, events in enumerate(batches):
        path = tmp_path / "inbox" / f"{batch_index}.parquet"
        write_parquet(path, STAGE_LOGS, events)
        users.track_users(
            warehouse, watch_events(spark, str(path.parent))
        ).awaitTermination()
    changed_df = warehouse.current().read_unshared(
        users.LIVE_USERS, warehouse.snapshot(1)
    )
    assert (
        collect_sorted_rows(changed_df, "user_id", "events") == [(1, 4)]
        and len(changed_df.inputFiles()) <= 2
    )


@pytest.mark.usefixtures("hit_songs", "as_if_large")
def test_micro_batch_scratch_folders_are_cleaned_up(spark, warehouse, log_lines):
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    paths_before = set(checkpoint_dir.glob("playmart/steps/*"))
    ingest.append_plays_from_files(warehouse, LOG_FEED, log_lines).awaitTermination()
    assert set(checkpoint_dir.glob("playmart/steps/*")) == paths_before


def test_partially_written_batch_is_not_published(spark, warehouse, log_lines):
    class LossyWarehouse(Warehouse):
        def write(self, table, df, *args, **kwargs):
            output_df = (
                df.filter("ts IS NOT NULL") if table.name == STAGE_LOGS.name else df
            )
            super().write(table, output_df, *args, **kwargs)

    with pytest.raises(StreamingQueryException, match="IncompleteLoadError"):
        lossy_warehouse = LossyWarehouse(spark, warehouse.root)
        ingest.stage_log_files(lossy_warehouse, LOG_FEED, log_lines).awaitTermination()
    loaded_files = collect_sorted_rows(
        warehouse.current().read(ingest.LOADED_FILES), "file_path"
    )
    assert ("a/2.json",) not in loaded_files
