"""Builders for small test datasets. All users, artists and songs are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.sources.feeds import log_feed
from playmart.sources.folders import SONG_FILES
from playmart.storage.warehouse import Warehouse
from playmart.tables import STAGE_LOGS, STAGE_SONGS, Table, fields

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "decimal(18,0)": pa.decimal128(18, 0),
}


def to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


JSON_PATHS = [f"$['{to_camel_case(name)}']" for name in STAGE_LOGS.columns]
LOG_FEED = log_feed(JSON_PATHS)


def to_epoch_millis(iso_timestamp: str) -> int:
    return round(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with null."""
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_parquet(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def make_df(spark: SparkSession, rows: Iterable[tuple], **types: str) -> DataFrame:
    """Build a DataFrame from tuples with the given column names and types."""
    table = make_arrow_table(
        Table("rows", fields(**types)), (dict(zip(types, row)) for row in rows)
    )
    return spark.createDataFrame(table)


def make_logs_df(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(STAGE_LOGS, events))


def make_songs_df(spark: SparkSession, songs: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(STAGE_SONGS, songs))


def make_raw_df(
    spark: SparkSession, texts: Iterable[str], path: str = "in/a.json"
) -> DataFrame:
    rows = ({"file_path": path, "raw_text": text} for text in texts)
    return spark.createDataFrame(make_arrow_table(SONG_FILES, rows))


def listen(user_id: str | None, song: str | None, ts: int | None, **others) -> dict:
    defaults = {"page": "NextSong", "level": "free"}
    return {"user_id": user_id, "song": song, "ts": ts} | defaults | others


def song(
    song_id: str | None, title: str | None, artist_id: str | None = "A1", **others
) -> dict:
    return {"song_id": song_id, "title": title, "artist_id": artist_id} | others


def log_line(event: Mapping) -> str:
    return json.dumps({to_camel_case(name): value for name, value in event.items()})


def write_files(directory: Path, contents_by_path: Mapping[str, str]) -> str:
    for relative_path, text in contents_by_path.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_bytes(text.encode())
    return str(directory)


OSLO_ARTIST_LOCATION = {
    "artist_location": "Oslo",
    "artist_latitude": 59.91,
    "artist_longitude": 10.75,
}

# A song catalog and event log that exercise each star schema rule once.
SONGS = [
    song(
        "S1",
        "Alpha",
        "A1",
        artist_name="Ann",
        year=2001,
        duration=200.4,
        **OSLO_ARTIST_LOCATION,
    ),
    song(
        "S1",
        "Alpha",
        "A1",
        artist_name="Ann",
        year=2001,
        duration=200.4,
        **OSLO_ARTIST_LOCATION,
    ),
    song(
        "S2",
        "Alpha",
        "A2",
        artist_name="Bo",
        artist_location="",
        year=0,
        duration=180.5,
    ),
    song(
        "S3",
        "Beta",
        "A1",
        artist_name="Ann feat. Cy",
        year=2005,
        duration=99.9,
        **OSLO_ARTIST_LOCATION,
    ),
    song(
        None,
        "Gamma",
        "A3",
        artist_name="Dé",
        artist_location="",
        year=1999,
        duration=120.0,
    ),
    song("S4", "Delta", None, year=2010, duration=60.0),
]
EVENTS = [
    listen("1", "Alpha", 1541154791796, first_name="Uma", session_id=10, artist="Ann"),
    listen("1", "Beta", 1541271693999, first_name="Uma", session_id=11, level="paid"),
    listen("2", "Beta", 1541271693001, first_name="Vic", session_id=12),
    listen("02", "alpha", 1541314272000, first_name="Vic", session_id=12),
    listen("", None, 1541314273000, session_id=13, page="Home"),
    listen(None, "Beta", 1541314274000, session_id=14),
    listen("3", "Delta", 1546214400000, first_name="Wen", session_id=15, level="paid"),
    listen("3", "Gamma", 1546214460000, first_name="Wen", session_id=15, level="paid"),
]


def write_raw_folders(root: Path, events=EVENTS, songs=SONGS) -> tuple[str, str]:
    """Write raw JSON files into nested directories and return the log and song root paths."""
    log_files = {
        f"2018/{i % 2}/events-{i}.json": log_line(e) + "\n"
        for i, e in enumerate(events)
    }
    song_files = {
        f"A/{i % 2}/{i}.json": json.dumps(s, indent=1) for i, s in enumerate(songs)
    }
    return write_files(root / "logs", log_files), write_files(
        root / "songs", song_files
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""


class CrashBeforeCommit(Warehouse):
    def commit(self, version, tables):
        raise Stopped


class CrashAfterCommit(Warehouse):
    def commit(self, version, tables):
        super().commit(version, tables)
        raise Stopped
