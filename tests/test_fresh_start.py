"""A reset or full refresh leaves no stale derived data."""

import json
from importlib import import_module
from pkgutil import iter_modules

import pytest
from pyspark.errors import StreamingQueryException

from playmart import plans, streaming
from playmart.plans import upserts
from playmart.plans.derived import DERIVED_TABLES
from playmart.plans.refresh import apply_deliveries, read_deliveries, rebuild, reset
from playmart.plans.staging import LOADED_FILES, load_staging
from playmart.sources.feeds import SONG_FEED
from playmart.sources.raw import stream_lines
from playmart.storage.catalog import Namespaces
from playmart.streaming import ingest, users
from playmart.streaming.batches import watch_events
from playmart.tables import FACT_SONGPLAYS, STAGE_LOGS, WAREHOUSE_TABLES, Table
from tests.compare import collect_sorted_rows
from tests.samples import (
    EVENTS,
    JSON_PATHS,
    LOG_FEED,
    listen,
    log_line,
    make_raw_df,
    song,
    write_parquet,
    write_raw_folders,
)


def make_raw_feeds(spark, *ids):
    return {
        LOG_FEED: make_raw_df(spark, (log_line(listen(str(n), "a", n)) for n in ids)),
        SONG_FEED: make_raw_df(spark, (json.dumps(song(f"S{n}", "a")) for n in ids)),
    }


def reload(warehouse, records):
    for feed, raw_df in records.items():
        load_staging(warehouse, feed, raw_df)


@pytest.mark.parametrize("start_over", [rebuild, reload])
def test_merges_exclude_stale_users_and_songs_after_staging_overwrite(
    spark, warehouse, start_over
):
    delivery = make_raw_feeds(spark, 5)
    for ids in [(1, 2), (8, 9)]:
        start_over(warehouse, make_raw_feeds(spark, *ids))
        users_df = upserts.merge_user_delivery(warehouse, LOG_FEED, delivery[LOG_FEED])
        songs_df = upserts.merge_song_delivery(warehouse, delivery[SONG_FEED])
    assert collect_sorted_rows(users_df, "user_id") == [(5,), (8,), (9,)]
    assert collect_sorted_rows(songs_df, "song_id") == [("S5",), ("S8",), ("S9",)]


def test_stream_reprocesses_all_lines_after_reset(spark, tmp_path, warehouse):
    stream_df = stream_lines(spark, write_raw_folders(tmp_path)[0])
    for _ in range(2):
        assert reset(warehouse, Namespaces.unique()).read(LOADED_FILES).isEmpty()
        ingest.stage_log_files(warehouse, LOG_FEED, stream_df).awaitTermination()
        assert warehouse.current().read(STAGE_LOGS).count() == len(EVENTS)


@pytest.mark.parametrize(
    ("watched", "plays"), [("loaded", 6), ("same names elsewhere", 12)]
)
def test_stream_ingests_only_new_files_after_refresh(
    spark, tmp_path, warehouse, watched, plays
):
    rebuild(
        warehouse,
        read_deliveries(spark, *write_raw_folders(tmp_path / "loaded"), JSON_PATHS),
    )
    stream_df = stream_lines(spark, write_raw_folders(tmp_path / watched)[0] + "/")
    ingest.append_plays_from_files(warehouse, LOG_FEED, stream_df).awaitTermination()
    assert warehouse.current().read(FACT_SONGPLAYS).count() == plays


def test_stream_skips_files_loaded_by_update_even_without_new_rows(
    spark, tmp_path, warehouse
):
    rebuild(
        warehouse,
        read_deliveries(spark, *write_raw_folders(tmp_path / "first"), JSON_PATHS),
    )
    logs_dir, _ = write_raw_folders(
        tmp_path / "next", [listen("9", "Beta", 0), EVENTS[1]]
    )
    apply_deliveries(
        warehouse, read_deliveries(spark, logs_dir, None, JSON_PATHS), started=()
    )
    stream_df = stream_lines(spark, logs_dir)
    ingest.append_plays_from_files(warehouse, LOG_FEED, stream_df).awaitTermination()
    assert warehouse.current().read(FACT_SONGPLAYS).count() == 7
    loaded_files_df = (
        warehouse.current().read(LOADED_FILES).filter("folder LIKE '%/next/logs'")
    )
    assert collect_sorted_rows(loaded_files_df, "staged_rows") == [(0,), (1,)]


def test_running_stream_fails_on_reset_and_restarts_from_scratch(
    spark, tmp_path, warehouse
):
    input_dir = tmp_path / "inbox"
    for name in ("0.parquet", "_upload"):
        write_parquet(input_dir / name, STAGE_LOGS, [listen("1", "a", 0)])
    query = users.track_users(
        warehouse, watch_events(spark, str(input_dir)), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        reset(warehouse, Namespaces.unique())
        (input_dir / "_upload").rename(input_dir / "1.parquet")
        with pytest.raises(StreamingQueryException, match="was reset"):
            query.awaitTermination(60)
    finally:
        query.stop()
    users.track_users(warehouse, watch_events(spark, str(input_dir))).awaitTermination()
    assert collect_sorted_rows(
        warehouse.current().read(users.LIVE_USERS), "events"
    ) == [(2,)]


def test_reset_accounts_for_all_tables_declared_by_jobs():
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in iter_modules(package.__path__)
    )
    declared = {
        value for m in modules for value in vars(m).values() if isinstance(value, Table)
    }
    excluded = {t.name for t in declared} - {
        t.name for t in WAREHOUSE_TABLES + DERIVED_TABLES
    }
    assert excluded == {
        "log_lines",
        "song_files",
        "packed_song_files",
        "folders_to_delete",
    }
