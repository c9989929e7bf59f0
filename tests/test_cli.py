"""End-to-end CLI tests, from the initial refresh through reporting."""

from datetime import date
from pathlib import Path

import pytest

from playmart.cli import build_parser, main
from playmart.storage.catalog import Namespaces
from playmart.streaming.users import LIVE_USERS
from playmart.tables import FACT_SONGPLAYS, STAGE_LOGS
from tests.compare import collect_sorted_rows
from tests.samples import EVENTS, listen, song, write_parquet, write_raw_folders

NAMESPACES = Namespaces.unique()
JSON_PATHS_FILE = str(Path(__file__).parent.parent / "examples" / "log_paths.json")


@pytest.fixture
def playmart(warehouse, capsys):
    """Provide a CLI runner for the test warehouse that returns stdout with spaces removed."""
    namespace_args = [
        "--staging-namespace",
        NAMESPACES.staging,
        "--star-namespace",
        NAMESPACES.star,
    ]

    def run(command, *options):
        main([command, warehouse.root, *options, *namespace_args])
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_full_refresh_then_incremental_loads_and_reports(
    spark, tmp_path, warehouse, playmart
):
    logs_dir, songs_dir = write_raw_folders(tmp_path / "first")
    output = playmart(
        "refresh", "--logs", logs_dir, "--songs", songs_dir, "--paths", JSON_PATHS_FILE
    )
    assert "|fact_songplays|6|6|0|" in output

    incremental_batch = [listen("9", "Beta", 0)], [song("S5", "Gamma")]
    logs_dir, songs_dir = write_raw_folders(tmp_path / "next", *incremental_batch)
    assert "logs:1staged,0rejected" in playmart(
        "add-logs", "--logs", logs_dir, "--paths", JSON_PATHS_FILE
    )
    assert "|fact_songplays|1|0|" in playmart("add-songs", "--songs", songs_dir)
    assert "|fact_songplays|2|0|" in playmart("diff", "--since", "1")
    playmart("compact")
    compacted = warehouse.current()
    assert (
        len(compacted.paths(FACT_SONGPLAYS)) == len(compacted.days(FACT_SONGPLAYS)) == 5
    )
    assert "|count|dim_time|8|" in playmart("check")

    main(
        [
            "run",
            "top_songs",
            warehouse.root,
            "--places",
            "1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top")), "song_id", "plays"
    ) == [("S3", 4)]

    playmart("add-log-columns", "--columns", "offline boolean $.offline")
    assert "/data/stage_logs-" in playmart("erase-user", "--user", "9")
    assert "|fact_songplays|0|3|" in playmart("withdraw-logs", "--delivery", "2018/1")
    assert (
        collect_sorted_rows(spark.table(f"{NAMESPACES.staging}.logs"), "offline")
        == [(None,)] * 4
    )
    assert "|dim_song|0|2|" in playmart("withdraw-songs", "--delivery", "A/1")


def test_pipeline_steps_run_individually(tmp_path, playmart):
    logs_dir, songs_dir = write_raw_folders(tmp_path)
    assert "|stage_logs|0|0|0|" in playmart("reset")
    playmart("load-logs", "--logs", logs_dir, "--paths", JSON_PATHS_FILE, "--strict")
    assert "songs:6staged,0rejected" in playmart("load-songs", "--songs", songs_dir)
    source_args = ["--logs", logs_dir, "--songs", songs_dir, "--paths", JSON_PATHS_FILE]
    assert "|songs|A/0|3|3|loaded|3|" in playmart("load-clean-folders", *source_args)
    assert "|fact_songplays|6|6|" in playmart("build")
    assert "|6|" in playmart("pack-songs", "--songs", songs_dir)
    playmart("reset")
    playmart("load-packed-songs")
    assert "|6|" in playmart("sql", f"SELECT count(*) FROM {NAMESPACES.staging}.songs")


def test_sql_resolves_tables_in_default_namespaces(tmp_path, warehouse, capsys):
    logs_dir, _ = write_raw_folders(tmp_path)
    main(
        [
            "watch-logs",
            warehouse.root,
            "--logs",
            logs_dir,
            "--paths",
            JSON_PATHS_FILE,
            "--into",
            "staging",
        ]
    )
    count_query = "SELECT count(ts) FROM stage.logs UNION ALL SELECT count(level) FROM data.dim_user"
    main(["sql", warehouse.root, count_query])
    assert "|8|\n|0|" in capsys.readouterr().out.replace(" ", "")


def test_watch_events_updates_live_users(tmp_path, warehouse, playmart):
    write_parquet(tmp_path / "inbox" / "0.parquet", STAGE_LOGS, EVENTS)
    playmart("watch-events", "--events", str(tmp_path / "inbox"), "--into", "users")
    live_users_df = warehouse.current().read(LIVE_USERS)
    assert collect_sorted_rows(live_users_df, "user_id", "level") == [
        (1, "paid"),
        (2, "free"),
        (3, "paid"),
    ]


def test_query_parameters_become_typed_options():
    parse_args = build_parser().parse_args
    args = parse_args(["run", "predict_user_lapse", "folder", "--as-of", "2026-01-31"])
    assert (args.as_of, args.horizon_days) == (date(2026, 1, 31), 21)
    args = parse_args(["run", "build_star", "folder", "--target", "there", "--strict"])
    assert (args.target, args.strict) == ("there", True)
