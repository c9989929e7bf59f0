"""Erasing a user or withdrawing a delivery matches a full rebuild without those records."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.audits.layouts import build_layout_report
from playmart.functions.times import DAY_MS
from playmart.plans import queries, summaries, upserts
from playmart.plans.derived import DERIVED_TABLES
from playmart.plans.refresh import apply_deliveries, rebuild
from playmart.plans.removals import (
    FOLDERS_TO_DELETE,
    erase_user,
    withdraw_logs,
    withdraw_songs,
)
from playmart.sources.feeds import SONG_FEED
from playmart.sources.raw import read_lines, stream_lines
from playmart.streaming.ingest import append_plays_from_files
from playmart.tables import (
    DIM_SONG,
    FACT_SONGPLAYS,
    REJECTED_LOGS,
    REJECTED_SONGS,
    STAGE_LOGS,
    WAREHOUSE_TABLES,
)
from tests.compare import assert_star_matches_rebuild, collect_sorted_rows
from tests.samples import LOG_FEED, listen, log_line, make_raw_df, song, write_files

SHARED = log_line(listen("42", "a", DAY_MS))
QUIET_DAY = "1970-01-10"
# The truncated lines are synthetic test data.
FILES = {
    "1/a.json": [
        SHARED,
        log_line(listen("7", "a", 9 * DAY_MS)),
        '{"userId": "420", "ts',
    ],
    "2/a.json": [
        *[SHARED] * 60,
        log_line(listen("0042", "b", None)),
        '{"userId": "042", "ts',
    ],
    "2/b.json": [log_line(listen(None, "a", DAY_MS)), log_line(listen("8", "b", -1))],
    "22/a.json": [log_line(listen("7", "b", DAY_MS, level="paid"))],
}


@pytest.fixture
def built(spark, tmp_path, warehouse):
    logs_dir = write_files(
        tmp_path / "logs", {name: "\n".join(lines) for name, lines in FILES.items()}
    )
    raw_songs_df = make_raw_df(
        spark, map(json.dumps, [song("S1", "a"), song("S2", "b", "A2")])
    )
    rebuild(warehouse, {LOG_FEED: read_lines(spark, logs_dir), SONG_FEED: raw_songs_df})
    summaries.merge_daily_plays(warehouse)
    summaries.merge_daily_sketches(warehouse)
    return warehouse


def get_all_paths(snapshot):
    return {
        path
        for table in WAREHOUSE_TABLES + DERIVED_TABLES
        for path in snapshot.paths(table)
    }


def holds_the_user(folder):
    files = Path(folder.removeprefix("file:")).rglob("*.parquet")
    rows = (row for file in files for row in pq.ParquetFile(file).read().to_pylist())
    return any(
        r.get("user_id") in (42, "42", "0042") or '"042"' in str(r) for r in rows
    )


def assert_consistent(before, after):
    assert_star_matches_rebuild(after)
    plays_df = after.read(FACT_SONGPLAYS)
    assert set(collect_sorted_rows(plays_df)) < set(
        collect_sorted_rows(before.read(FACT_SONGPLAYS))
    )
    daily_df = after.read(summaries.DAILY_ARTIST_PLAYS)
    assert collect_sorted_rows(daily_df) == collect_sorted_rows(
        summaries.daily_plays(plays_df)
    )
    assert (
        collect_sorted_rows(build_layout_report(after), "misplaced_rows") == [(0,)] * 5
    )
    for table in (STAGE_LOGS, FACT_SONGPLAYS, summaries.DAILY_ARTIST_PLAYS):
        assert after.paths(table, [QUIET_DAY]) == before.paths(table, [QUIET_DAY]) != []


def test_erase_user_purges_current_files_and_lists_old_folders_for_deletion(
    spark, built
):
    resent_df = make_raw_df(spark, [SHARED], "3/a.json")
    upserts.merge_user_delivery(built, LOG_FEED, resent_df)
    apply_deliveries(built, {LOG_FEED: resent_df})
    queries.star_join_export(spark, built.root, built.root)
    before = built.current()
    after = erase_user(built, 42)

    assert_consistent(before, after)
    assert collect_sorted_rows(after.read(STAGE_LOGS), "user_id") == [
        (None,),
        ("7",),
        ("7",),
        ("8",),
    ]
    assert collect_sorted_rows(after.read(REJECTED_LOGS), "file_path") == [
        ("1/a.json",)
    ]
    listeners_df = summaries.estimate_listeners(
        after.read(summaries.DAILY_ARTIST_SKETCHES)
    )
    assert collect_sorted_rows(listeners_df.filter("period = 'all'"), "listeners") == [
        (1,),
        (2,),
    ]

    paths_to_delete = tuple(path for (path,) in after.read(FOLDERS_TO_DELETE).collect())
    all_version_paths = {
        path
        for version in built.versions()
        for path in get_all_paths(built.snapshot(version))
    }
    assert not any(
        holds_the_user(path) or path.startswith(paths_to_delete)
        for path in get_all_paths(after)
    )
    assert all(
        path.startswith(paths_to_delete)
        for path in filter(holds_the_user, all_version_paths)
    )
    assert get_all_paths(erase_user(built, 42)) == get_all_paths(after)


@pytest.mark.usefixtures("as_if_large")
def test_withdraw_logs_removes_only_records_from_given_folder(built):
    before = built.current()
    after = withdraw_logs(built, "2")
    assert_consistent(before, after)
    assert collect_sorted_rows(after.read(STAGE_LOGS), "user_id") == [
        ("42",),
        ("7",),
        ("7",),
    ]
    assert collect_sorted_rows(after.read(REJECTED_LOGS), "file_path") == [
        ("1/a.json",)
    ]
    assert get_all_paths(withdraw_logs(built, "2/")) == get_all_paths(after)
    with pytest.raises(ValueError, match="name the folder"):
        withdraw_logs(built, "/")


def test_withdraw_logs_preserves_redelivered_event_and_its_id(spark, built):
    apply_deliveries(
        built, {LOG_FEED: make_raw_df(spark, FILES["2/b.json"][1:], "3/a.json")}
    )
    expected = collect_sorted_rows(
        built.current().read(FACT_SONGPLAYS).filter("user_id = 8")
    )
    assert (
        collect_sorted_rows(
            withdraw_logs(built, "2").read(FACT_SONGPLAYS).filter("user_id = 8")
        )
        == expected
    )
    assert (
        withdraw_logs(built, "3").read(FACT_SONGPLAYS).filter("user_id = 8").isEmpty()
    )
    assert_star_matches_rebuild(built.current())


def test_corrected_files_with_same_names_are_reloaded_without_reusing_ids(
    spark, tmp_path, built
):
    def run_ingestion():
        lines_df = stream_lines(spark, str(tmp_path / "logs"))
        append_plays_from_files(built, LOG_FEED, lines_df).awaitTermination()
        return built.current().read(FACT_SONGPLAYS)

    (last_id,) = collect_sorted_rows(run_ingestion(), "songplay_id")[-1]
    withdraw_logs(built, "2")
    write_files(
        tmp_path / "logs", {"2/a.json": log_line(listen("9", "a", 0)), "2/b.json": ""}
    )
    plays = collect_sorted_rows(run_ingestion(), "songplay_id", "user_id")
    assert len(plays) == 4 and plays[-1] == (last_id + 1, 9)


def test_withdraw_songs_removes_songs_and_plays_unless_song_is_in_another_file(
    spark, built
):
    records = [
        song("S3", "b", "A3"),
        song("S4", "b", "A4"),
        song("S2", "b", "A2", year=1999),
    ]
    # The last record is deliberately truncated.
    bad_delivery_lines = [*map(json.dumps, records), '{"song_id": "S5", "tit']
    for path, lines in [
        ("bad/a.json", bad_delivery_lines),
        ("bad2/a.json", bad_delivery_lines[:1]),
    ]:
        apply_deliveries(built, {SONG_FEED: make_raw_df(spark, lines, path)})
    before = built.current()
    after = withdraw_songs(built, "bad")

    assert_consistent(before, after)
    assert collect_sorted_rows(after.read(DIM_SONG), "song_id") == [
        ("S1",),
        ("S2",),
        ("S3",),
    ]
    assert (
        after.read(REJECTED_SONGS).isEmpty()
        and not before.read(REJECTED_SONGS).isEmpty()
    )
    assert after.paths(STAGE_LOGS) == before.paths(STAGE_LOGS)
    assert get_all_paths(withdraw_songs(built, "bad/")) == get_all_paths(after)
