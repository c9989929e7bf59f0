"""End-to-end tests from raw files to the published star schema, including failure handling."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from playmart.audits.inventory import list_catalog_columns, summarize_warehouse
from playmart.audits.keys import find_key_violations
from playmart.plans import building, queries
from playmart.plans.compaction import pack_song_files, unpack_song_files
from playmart.plans.refresh import refresh, reset
from playmart.plans.staging import BadRecordsError, load_clean_folders, load_staging
from playmart.reports.queries import top_songs
from playmart.sources.feeds import SONG_FEED
from playmart.sources.raw import read_documents, read_lines, with_empty_files
from playmart.star.queries import dense_songplay_keys, resolved_songplays
from playmart.storage.catalog import Namespaces
from playmart.storage.warehouse import Warehouse
from playmart.tables import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAYS,
    REJECTED_LOGS,
    STAGE_LOGS,
    STAGE_SONGS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from tests.compare import collect_sorted_rows
from tests.samples import (
    JSON_PATHS,
    LOG_FEED,
    Stopped,
    make_df,
    listen,
    make_logs_df,
    make_raw_df,
    song,
    make_songs_df,
    write_files,
    write_raw_folders,
)

EXPECTED_SUMMARY = [
    ("dim_artist", 4, 3, 0),
    ("dim_song", 4, 4, 0),
    ("dim_time", 6, 4, 0),
    ("dim_user", 4, 3, 0),
    ("fact_songplays", 6, 6, 0),
    ("stage_logs", 8, 6, 0),
    ("stage_songs", 6, 4, 0),
]
NAMESPACES = Namespaces.unique()


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("refresh")
    return refresh(
        spark, *write_raw_folders(root), JSON_PATHS, str(root / "warehouse"), NAMESPACES
    )


def test_dimensions_are_deduplicated(refreshed):
    read = refreshed.snapshot.read
    assert collect_sorted_rows(read(DIM_SONG), "song_id", "duration") == [
        ("S1", 200),
        ("S2", 181),
        ("S3", 100),
        ("S4", 60),
    ]
    assert collect_sorted_rows(read(DIM_ARTIST)) == [
        ("A1", "Ann", "Oslo", 59.90999984741211, 10.75),
        ("A1", "Ann feat. Cy", "Oslo", 59.90999984741211, 10.75),
        ("A2", "Bo", "", None, None),
        ("A3", "Dé", "", None, None),
    ]
    users = collect_sorted_rows(read(DIM_USER), "user_id", "level")
    assert users == [(1, "free"), (1, "paid"), (2, "free"), (3, "paid")]


def test_events_join_to_all_songs_with_matching_title(spark, refreshed):
    plays_df = dense_songplay_keys(spark, refreshed.snapshot.warehouse.root)
    assert collect_sorted_rows(
        plays_df, "songplay_id", "time_id", "user_id", "song_id", "artist_id"
    ) == [
        (1, "20181102103311", 1, "S1", "A1"),
        (2, "20181102103311", 1, "S2", "A2"),
        (3, "20181103190133", 1, "S3", "A1"),
        (4, "20181103190133", 2, "S3", "A1"),
        (5, "20181104065114", None, "S3", "A1"),
        (6, "20181231000000", 3, "S4", None),
    ]


def test_dim_time_has_one_row_per_play_and_flags_weekends(refreshed):
    assert collect_sorted_rows(refreshed.snapshot.read(DIM_TIME)) == [
        *[("20181102103311", 10, 2, 44, 11, 2018, False)] * 2,
        *[("20181103190133", 19, 3, 44, 11, 2018, True)] * 2,
        ("20181104065114", 6, 4, 44, 11, 2018, True),
        ("20181231000000", 0, 31, 1, 12, 2018, False),
    ]


def test_deduplicated_catalog_sql_join_matches_semi_joins(spark, refreshed):
    joined_df = spark.sql(f"""SELECT songplay_id, user_id, song_id, f.artist_id, time_id
        FROM {NAMESPACES.star}.fact_songplays f
        JOIN {NAMESPACES.star}.dim_artist USING (artist_id)
        JOIN {NAMESPACES.star}.dim_user USING (user_id)
        JOIN {NAMESPACES.star}.dim_song USING (song_id)
        JOIN {NAMESPACES.star}.dim_time USING (time_id)""")
    resolved_df = resolved_songplays(spark, refreshed.snapshot.warehouse.root)
    assert (joined_df.count(), resolved_df.count()) == (24, 4)
    assert collect_sorted_rows(joined_df.distinct()) == collect_sorted_rows(resolved_df)


def test_sanity_suite_reports_counts_and_previews(refreshed):
    counts = {c.subject: c.row_count for c in refreshed.checks if c.kind == "count"}
    assert counts == {name: row_count for name, row_count, _, _ in EXPECTED_SUMMARY[:5]}
    for table in STAR_TABLES:
        previews = [
            c.row_json for c in refreshed.checks if c[:2] == ("preview", table.name)
        ]
        preview_cols = [list(json.loads(preview)) for preview in previews]
        assert preview_cols == [table.columns] * min(5, counts[table.name])
    assert len({c.row_json for c in refreshed.checks if c.subject == "star_join"}) == 4


def test_sanity_suite_returns_35_rows_for_populated_star(spark, sample_folder):
    assert queries.run_sanity_suite(spark, sample_folder).count() == 35


def test_warehouse_reports_read_persisted_star_tables(spark, refreshed):
    top_songs_df = top_songs(spark, refreshed.snapshot.warehouse.root, places=1)
    assert collect_sorted_rows(top_songs_df) == [(1, "S3", "Beta", "Ann", 3, 2)]
    assert not any("stage_" in path for path in top_songs_df.inputFiles())


def test_failed_refresh_is_atomic_and_rerun_overwrites_all_tables(
    spark, tmp_path, warehouse
):
    logs_dir, songs_dir = write_raw_folders(tmp_path)
    refresh_args = (
        spark,
        logs_dir,
        songs_dir,
        JSON_PATHS,
        warehouse.root,
        Namespaces.unique(),
    )
    refresh(*refresh_args, strict=True)
    # Add a synthetic truncated record.
    write_files(Path(logs_dir), {"late.json": '{"status": '})
    with pytest.raises(BadRecordsError, match="late.json: malformed"):
        refresh(*refresh_args, strict=True)
    assert (
        collect_sorted_rows(summarize_warehouse(warehouse.current()))
        == EXPECTED_SUMMARY
    )
    rerun_summary = collect_sorted_rows(
        summarize_warehouse(refresh(*refresh_args).snapshot)
    )
    assert rerun_summary == [
        *EXPECTED_SUMMARY[:5],
        ("stage_logs", 8, 6, 1),
        EXPECTED_SUMMARY[6],
    ]


def test_interrupted_build_preserves_previous_snapshot(spark, warehouse):
    class FailingWarehouse(Warehouse):
        def write(self, table, *args, **kwargs):
            if table == DIM_TIME:
                raise Stopped
            super().write(table, *args, **kwargs)

    def get_row_counts():
        return [
            warehouse.current().read(t).count()
            for t in (FACT_SONGPLAYS, DIM_TIME, DIM_USER)
        ]

    songs_df = make_songs_df(spark, [song("S1", "a")])
    old_logs_df, new_logs_df = (
        make_logs_df(spark, [listen(str(n), "a", n) for n in range(k)]) for k in (1, 2)
    )
    building.publish_star(warehouse, old_logs_df, songs_df)
    with pytest.raises(Stopped):
        building.publish_star(
            FailingWarehouse(spark, warehouse.root), new_logs_df, songs_df
        )
    assert get_row_counts() == [1, 1, 1]
    building.publish_star(warehouse, new_logs_df, songs_df)
    assert get_row_counts() == [2, 2, 2]


def test_reset_truncates_only_warehouse_tables(spark, warehouse):
    namespaces = Namespaces.unique()
    load_staging(warehouse, LOG_FEED, make_raw_df(spark, ["{}"]))
    reset(warehouse, namespaces)
    spark.range(3).write.saveAsTable(f"{namespaces.star}.bystander")
    with pytest.raises(AnalysisException, match="view"):
        spark.sql(
            f"INSERT INTO {namespaces.star}.dim_time (year, hour) VALUES (2018, 21)"
        )
    assert warehouse.current().read(DIM_TIME).isEmpty()
    reset(warehouse, namespaces)
    assert collect_sorted_rows(list_catalog_columns(spark, namespaces)) == sorted(
        (table.name, ordinal, field.name, field.type, 0)
        for table in WAREHOUSE_TABLES
        for ordinal, field in enumerate(table.fields, start=1)
    )
    assert spark.table(f"{namespaces.star}.bystander").count() == 3


def test_reset_preserves_attached_external_files(awkward_folder, warehouse):
    paths_before = sorted(Path(awkward_folder).rglob("*"))
    draft = warehouse.draft()
    draft.attach(STAGE_LOGS, f"{awkward_folder}/stage_logs.parquet")
    assert not draft.publish().read(STAGE_LOGS).isEmpty()
    assert reset(warehouse, Namespaces.unique()).read(STAGE_LOGS).isEmpty()
    assert sorted(Path(awkward_folder).rglob("*")) == paths_before


def test_build_with_dense_ids_assigns_consecutive_surrogate_keys(refreshed, warehouse):
    staging_dfs = (
        refreshed.snapshot.read(table) for table in (STAGE_LOGS, STAGE_SONGS)
    )
    fact_df = building.publish_star(warehouse, *staging_dfs, dense_ids=True).read(
        FACT_SONGPLAYS
    )
    songplay_ids, time_ids = zip(
        *collect_sorted_rows(fact_df, "songplay_id", "time_id")
    )
    assert songplay_ids == (1, 2, 3, 4, 5, 6) and list(time_ids) == sorted(time_ids)


def test_report_raises_when_input_table_is_missing(spark, warehouse):
    load_staging(warehouse, LOG_FEED, make_raw_df(spark, ["{}"]))
    with pytest.raises(LookupError, match="no table stage_songs"):
        top_songs(spark, warehouse.root)


def test_load_quarantines_bad_records_or_aborts_in_strict_mode(spark, warehouse):
    raw_df = make_raw_df(
        spark, ['{"ts": 1}', '{"ts": 1}', "", '{"status": 1.7}', '{"status": 1.7}']
    )
    with pytest.raises(BadRecordsError, match="2 bad logs record.*bad_value in status"):
        load_staging(warehouse, LOG_FEED, raw_df, strict=True)
    assert warehouse.versions() == []
    snapshot = load_staging(warehouse, LOG_FEED, raw_df)
    assert collect_sorted_rows(snapshot.read(STAGE_LOGS), "ts") == [(1,), (1,)]
    rejected_row = ("logs", "in/a.json", '{"status": 1.7}', "bad_value", "status")
    assert collect_sorted_rows(snapshot.read(REJECTED_LOGS)) == [
        rejected_row,
        rejected_row,
    ]


def test_bad_record_fails_only_its_own_folder(spark, tmp_path, warehouse):
    files = {"a/1": "{}\n{}\n", "a/2": "\n", "3": "{}"}
    files |= {"b/1": "{}\n", "b/2": '{"method": "toolong"}'}
    folder = write_files(tmp_path / "logs", files | {"b/empty": "", "c d/empty": ""})
    lines_df = with_empty_files(read_lines(spark, folder), folder)
    assert collect_sorted_rows(load_clean_folders(warehouse, {LOG_FEED: lines_df})) == [
        ("logs", "", 1, 1, "loaded", 1),
        ("logs", "a", 2, 2, "loaded", 2),
        ("logs", "b", 3, 2, "failed", 0),
        ("logs", "c d", 1, 0, "loaded", 0),
    ]


def test_compacted_song_files_load_same_rows_as_originals(
    spark, tmp_path, warehouse, refreshed
):
    _, songs_dir = write_raw_folders(tmp_path)
    write_files(Path(songs_dir), {"blank.json": " \n", "odd.json": " not\r\njson\\n"})
    pack_song_files(warehouse, read_documents(spark, songs_dir))
    compacted_df = pack_song_files(warehouse, read_documents(spark, songs_dir))
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (7, 1)
    assert collect_sorted_rows(
        spark.table("data.packed_song_files")
    ) == collect_sorted_rows(compacted_df)
    assert ("odd.json", " not  json\\n") in collect_sorted_rows(compacted_df)
    staged_df = load_staging(
        warehouse, SONG_FEED, unpack_song_files(compacted_df)
    ).read(STAGE_SONGS)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        refreshed.snapshot.read(STAGE_SONGS)
    )


def test_export_table_is_overwritten_on_rerun_and_dropped_on_reset(
    spark, refreshed, warehouse
):
    for _ in range(2):
        queries.star_join_export(
            spark, refreshed.snapshot.warehouse.root, warehouse.root
        )
    assert (
        spark.table("data.wide_songplays").count() == 4
        and len(warehouse.unused_paths()) == 1
    )
    reset(warehouse)
    assert not spark.catalog.tableExists("data.wide_songplays")


def test_invalid_user_ids_are_reported_and_raise_only_in_strict_mode(spark, warehouse):
    draft = warehouse.draft()
    songs_df = building.write_dim_song(draft, make_songs_df(spark, [song("S1", "a")]))
    events = [listen("", "unknown", 0), listen("x", "unknown", 0), listen(None, "a", 0)]
    fact_df = building.write_fact(
        draft, make_logs_df(spark, events), songs_df, strict=True
    )
    assert collect_sorted_rows(fact_df, "user_id") == [(None,)]

    logs_df = make_logs_df(spark, [*events, listen("", "a", 0)])
    building.write_fact(draft, logs_df, songs_df)
    building.write_dim_user(draft, logs_df)
    assert collect_sorted_rows(draft.read(building.LOST_PLAY_USER_IDS)) == [("", 1)]
    assert collect_sorted_rows(draft.read(building.SKIPPED_USER_IDS)) == [("x", 1)]
    with pytest.raises(building.InvalidUserIdError):
        building.write_fact(draft, logs_df, songs_df, strict=True)
    with pytest.raises(building.InvalidUserIdError):
        building.write_dim_user(draft, logs_df, strict=True)


def test_key_audit_detects_null_keys_and_exact_duplicates(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, None), (3, "a")]
    users_df = DIM_USER.conform(
        make_df(spark, rows, key="int", text="string"), ["user_id", "level"]
    )
    assert collect_sorted_rows(find_key_violations(DIM_USER, users_df)) == [
        ("dim_user", None, 1, ""),
        ("dim_user", "1", 2, ""),
        ("dim_user", "2", 2, "level"),
    ]
