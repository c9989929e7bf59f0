"""Generate a data folder with nulls, ties, duplicates, boundary values and malformed JSON.

All data is synthetic, and the corruption is intentional.
"""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

from playmart.functions.times import DAY_MS, EARLIEST_MS, LATEST_MS, MINUTE_MS
from playmart.sources.folders import LOG_LINES, LOG_PATHS, SONG_FILES
from playmart.tables import STAGE_LOGS, STAGE_SONGS
from tests.samples import JSON_PATHS, log_line, to_epoch_millis, write_parquet

TITLES = ["Hit"] * 8 + [
    "hit",
    "Hit ",
    "",
    "\xe9",
    "e\u0301",
    "😀",
    "～",
    'a"b\\',
    None,
    None,
]
TITLES += [f"Tune {number}" for number in range(24)]
NAMES = ["Ann", "ANN", " ann", "Bo", "Cy", "Dé", "DÉ", "", None] + [
    f"Act {n}" for n in range(30)
]
USERS = ["42"] * 10 + [
    "0042",
    "",
    None,
    "x",
    "-1",
    " 7",
    "7\n",
    "٧",
    "2147483647",
    "2147483648",
]
USERS += [str(number) for number in range(14)]
PAGES = ["NextSong"] * 12 + [
    "Home",
    "Like",
    "Upgrade",
    "Confirm Upgrade",
    "nextsong",
    None,
]
LENGTHS = [100.5, 200.0, 240.25, 3600.0, 86400.0] * 3 + [
    0.0,
    -1.0,
    0.5,
    math.nan,
    math.inf,
    None,
]
AGENTS = [
    '"P/1 (Desk 1)"',
    "P/1 (DESK)",
    "P/1 (9) (Desk)",
    "P/1 (",
    "P/1",
    "\n(Tab)",
    "",
    None,
]
DAYS = [
    to_epoch_millis(day)
    for day in ("2024-12-29", "2025-01-04", "2025-02-27", "2025-03-08")
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -1500,
    1741500000,
    EARLIEST_MS - 1,
    LATEST_MS,
    LATEST_MS + 1,
    -(10**13),
]
JITTER_MS = [0, 0, 1, -1, 50_250, 10**5]
COORDINATES = [
    (None, None),
    (59.91, 10.75),
    (-0.1, -180.0),
    (90.0, None),
    (91.0, 0.0),
    (math.nan, 1.0),
]

LOG_FILES = [
    "logs/2025/03/09/a.json",
    "logs/2025/03/09/b c+%41.json",
    "logs/2025/03/10/_a.json",
    "logs/2025/02/30/a:b.json.gz",
    "logs/é/[a]*.json",
    "a.json",
]


def make_event(rng: Random) -> dict:
    """Generate a log event near a half hour, to produce ties and hit window and day boundaries."""
    choice = rng.choice
    midnight_ms = choice(DAYS) + rng.randrange(3) * DAY_MS
    timestamp_ms = midnight_ms + choice([-3, -2, -1, 0, 1, 2, 5]) * 30 * MINUTE_MS
    return {
        "artist": choice(NAMES[:14]),
        "auth": choice(["Logged In", "Logged Out"]),
        "first_name": choice(["Uma", "Uma", "", None]),
        "gender": choice(["F", "F", "F", "M", "", None]),
        "item_in_session": choice([0, 1, 2, 3, 7, -1, 2**31 - 1, None]),
        "last_name": choice(["L", "😀", "～", None]),
        "length": choice(LENGTHS),
        "level": choice(["free", "free", "paid", "Paid", None]),
        "location": choice(["Oslo", "Oslo", "oslo", "Rome", "", None]),
        "method": "PUT",
        "page": choice(PAGES),
        "session_id": choice([1] * 10 + [2**40, -5, None, *range(2, 30)]),
        "song": choice(TITLES + ["Tuen 1", "Unknown"]),
        "status": 200,
        "ts": (
            choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.06
            else timestamp_ms + choice(JITTER_MS)
        ),
        "user_agent": choice(AGENTS),
        "user_id": choice(USERS),
    }


def make_catalog_record(rng: Random, num_song_ids: int) -> dict:
    choice = rng.choice
    latitude, longitude = choice(COORDINATES)
    return {
        "num_songs": 1,
        "artist_id": choice([None, "", *(f"A{number}" for number in range(16))]),
        "artist_latitude": latitude,
        "artist_longitude": longitude,
        "artist_location": choice(["Oslo", "", None]),
        "artist_name": choice(NAMES),
        "song_id": choice(
            [None, "", *(f"S{number}" for number in range(num_song_ids))]
        ),
        "title": choice(TITLES[6:]),
        "duration": choice([100, 101, 200, 240, None]),
        "year": choice([0, -3, 1999, 2000, 2015, None]),
    }


def maybe_corrupt(rng: Random, text: str) -> str:
    """Occasionally blank, truncate, duplicate or array-wrap the JSON, or inject an invalid value."""
    variants = [
        "",
        " \t",
        text[:-7],
        text + text,
        f"[{text}]",
        text.replace('"PUT"', '"PÜTTT"').replace('"Oslo"', '{"town": "Oslo"}'),
        text.replace('"PUT"', '"PÜTTT"').replace(
            '"num_songs": 1', '"num_songs": 2147483648'
        ),
        text.replace('status": 200', 'status": 1.7').replace(
            'num_songs": 1', 'num_songs": true'
        ),
    ]
    return rng.choice(variants) if rng.random() < 0.3 else text


def add_format_variations(rng: Random, text: str) -> str:
    """Apply variations the loader accepts: quoted or decimal integers, an extra field, padding."""
    status = rng.choice(["200", '"200"', "200.0", "2e2"])
    text = text.replace('"status": 200', f'"status": {status}')
    return rng.choice([text, f" {text}\r", '{"Extra": [1, {"song": "x"}], ' + text[1:]])


def drop_non_finite(record: dict) -> dict:
    return {
        k: v for k, v in record.items() if not isinstance(v, float) or math.isfinite(v)
    }


def make_staged_events(count: int, seed: int = 1) -> list[dict]:
    rng = Random(seed)
    logs = [make_event(rng) for _ in range(count)]
    logs += rng.choices(logs, k=count // 10) + logs[:1] * (count // 10)
    rng.shuffle(logs)
    return logs


def write_data_folder(folder: Path, events: int = 900, seed: int = 1) -> str:
    rng = Random(seed + 1)
    logs = make_staged_events(events, seed)
    songs = [make_catalog_record(rng, 40) for _ in range(events // 14)]
    songs += songs[: len(songs) // 4]

    raw_events = [make_event(rng) for _ in range(events // 5)] + logs[: events // 20]
    log_lines = []
    for line_no, record in enumerate(raw_events + raw_events[: events // 30], start=1):
        path, text = rng.choice(LOG_FILES), add_format_variations(
            rng, log_line(drop_non_finite(record))
        )
        text = maybe_corrupt(rng, text) if "/09/" in path else text
        log_lines.append({"file_path": path, "line_no": line_no, "raw_text": text})

    song_files = []
    raw_songs = [make_catalog_record(rng, 70) for _ in range(events // 15)] + songs[
        : events // 60
    ]
    for file_no, record in enumerate(raw_songs):
        text = json.dumps(drop_non_finite(record), indent=rng.choice([None, 1]))
        text = text.replace('"duration": 100', '"duration": 99.5')
        text = maybe_corrupt(rng, text) if file_no % 2 else text
        song_files.append(
            {"file_path": f"songs/{file_no % 4}/.{file_no} é.json", "raw_text": text}
        )

    log_paths = [
        {"path_no": 5 * i, "json_path": path} for i, path in enumerate(JSON_PATHS)
    ]
    rows_by_table = {
        STAGE_LOGS: logs,
        STAGE_SONGS: songs,
        LOG_LINES: log_lines,
        SONG_FILES: song_files,
        LOG_PATHS: log_paths[::-1],
    }
    for table, rows in rows_by_table.items():
        for part in range(3):
            write_parquet(
                folder / f"{table.name}.parquet/{part}.parquet", table, rows[part::3]
            )
    return str(folder)
