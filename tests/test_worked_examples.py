"""Check reports against hand-computed results for a small log of synthetic users and songs."""

from datetime import date, datetime, timedelta

import pytest

from playmart.audits.volumes import check_daily_volumes
from playmart.cli import QUERIES
from playmart.functions.times import DAY_MS
from playmart.tables import STAGE_LOGS, STAGE_SONGS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import (
    OSLO_ARTIST_LOCATION,
    listen,
    make_logs_df,
    to_epoch_millis,
    song,
    write_parquet,
)

SUNDAY, MONDAY, TUESDAY = (date(2025, 3, day) for day in (2, 3, 4))
MARCH = date(2025, 3, 1)
WEEK_BEFORE = date(2025, 2, 24)


def at(day, offset_seconds):
    """Return epoch milliseconds for `offset_seconds` after 10:00 on `day`."""
    return to_epoch_millis(f"{day}T10:00") + offset_seconds * 1000


def session(number, user, day, event_specs, **common_fields):
    """Yield events from (item index, offset seconds, title or page); songs last 100 seconds."""
    for item_index, offset_seconds, title_or_page in event_specs:
        page, title = (
            ("NextSong", title_or_page)
            if title_or_page.islower()
            else (title_or_page, None)
        )
        event_fields = {
            "session_id": number,
            "item_in_session": item_index,
            "page": page,
            "length": 100.0,
        }
        yield listen(
            user, title, at(day, offset_seconds), **event_fields, **common_fields
        )


SONGS = [
    song("S1", "a", "A1", artist_name="Ann", year=1999, **OSLO_ARTIST_LOCATION),
    song("S2", "b", "A2", artist_name="Bo", year=1991),
    song("S3", "c", "A1", artist_name="Ann", year=0, **OSLO_ARTIST_LOCATION),
]
UMA_ATTRIBUTES = {"gender": "F", "location": "Oslo", "user_agent": "P/1 (Desk)"}
VIC_ATTRIBUTES = {"gender": "M", "location": "Rome", "user_agent": "P/1 (Phone)"}
EVENTS = [
    # User 1 skips "a", plays "b" and upgrades (item 2 is missing); Monday's play is duplicated.
    *session(
        1,
        "1",
        SUNDAY,
        [(0, 0, "a"), (1, 30, "b"), (3, 200, "Upgrade")],
        **UMA_ATTRIBUTES,
    ),
    *session(1, "1", SUNDAY, [(4, 210, "Confirm Upgrade")], **UMA_ATTRIBUTES),
    *session(2, "01", MONDAY, [(0, 0, "a")] * 2, level="paid", **UMA_ATTRIBUTES),
    # User 2 starts on the paid tier, has two overlapping sessions, and downgrades by Tuesday.
    *session(
        3,
        "2",
        MONDAY,
        [(0, 50, "b"), (1, 150, "unknown")],
        level="paid",
        **VIC_ATTRIBUTES,
    ),
    *session(4, "2", MONDAY, [(0, 60, "Home")], level="paid", **VIC_ATTRIBUTES),
    *session(5, "2", TUESDAY, [(0, 0, "Home")], **VIC_ATTRIBUTES),
]

EXPECTED = {
    "top_songs": [(1, "S1", "a", "Ann", 3, 1), (2, "S2", "b", "Bo", 2, 2)],
    "weekly_artist_chart": [
        (WEEK_BEFORE, 1, "A1", 1, None),
        (WEEK_BEFORE, 2, "A2", 1, None),
        (MONDAY, 1, "A1", 2, 1),
        (MONDAY, 2, "A2", 1, 2),
    ],
    "top_artists_by_location": [
        ("Oslo", 1, "A1", 1, 3, 0.75),
        ("Oslo", 2, "A2", 1, 1, 0.25),
        ("Rome", 1, "A2", 1, 1, 1.0),
    ],
    "plays_by_hour": [(True, 10, 2, 2, 0, 1), (False, 10, 3, 0, 3, 2)],
    "plays_by_platform": [
        ("desk", "free", 2, 1, 1),
        ("desk", "paid", 2, 1, 1),
        ("phone", "paid", 1, 1, 1),
    ],
    "plays_by_user_attributes": [
        ("F", "free", 2, 1, 2),
        ("F", "paid", 2, 1, 1),
        ("M", "paid", 1, 1, 1),
    ],
    "calendar_rollup": [
        ("day", 2025, 3, 2, 2, 1, 1, 2),
        ("day", 2025, 3, 3, 3, 2, 2, 2),
        ("month", 2025, 3, None, 5, 2, 3, 2),
        ("year", 2025, None, None, 5, 2, 3, 2),
        ("all", None, None, None, 5, 2, 3, 2),
    ],
    "peak_concurrent_listens": [
        (SUNDAY, 2, 2, at(SUNDAY, 30)),
        (MONDAY, 3, 2, at(MONDAY, 50)),
    ],
    "catalog_coverage_by_decade": [(1990, 2, 2, 5, 1.0), (None, 1, 0, 0, 0.0)],
    "artist_map_grid": [(55, 10, 1, 3, 1)],
    "monthly_artist_listening_share": [
        (MARCH, "A1", 200.0, 0.5),
        (MARCH, "A2", 200.0, 0.5),
    ],
    "user_listening_profile": [
        (1, 4, 2, 2, 2, datetime(2025, 3, 2, 10), datetime(2025, 3, 3, 10), 2, 2, "A1"),
        (2, 1, 1, 1, 1, *[datetime(2025, 3, 3, 10, 0, 50)] * 2, 1, 1, "A2"),
    ],
    "rolling_active_users": [
        (SUNDAY, 1, 1, 1, 1.0),
        (MONDAY, 2, 2, 2, 1.0),
        (TUESDAY, 1, 2, 2, 0.5),
    ],
    "cohort_retention": [
        (WEEK_BEFORE, 0, 1, 1, 1.0),
        (WEEK_BEFORE, 1, 1, 1, 1.0),
        (MONDAY, 0, 1, 1, 1.0),
    ],
    "upgrade_funnel": [(1, at(SUNDAY, 0), at(SUNDAY, 200), at(SUNDAY, 210), 2)],
    "subscription_movements": [(MONDAY, 1, 1, 1, 1)],
    "shared_accounts": [(2, 3, 1, 2)],
    "session_summary": [
        (1, 1, 4, 2, at(SUNDAY, 0), 210_000, "Confirm Upgrade", 1),
        (2, 1, 1, 1, at(MONDAY, 0), 0, "NextSong", 0),
        (3, 2, 2, 2, at(MONDAY, 50), 100_000, "NextSong", 0),
        (4, 2, 1, 0, at(MONDAY, 60), 0, "Home", 0),
        (5, 2, 1, 0, at(TUESDAY, 0), 0, "Home", 0),
    ],
    "song_skip_rates": [(None, "a", 1, 1, 1.0), (None, "b", 1, 0, 0.0)],
    "next_song_transitions": [("a", 1, "b", 1, 1.0), ("b", 1, "unknown", 1, 1.0)],
    "resent_event_audit": [(MONDAY, 1, 1, 1)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("by-hand")
    for table, rows in [(STAGE_LOGS, EVENTS), (STAGE_SONGS, SONGS)]:
        write_parquet(root / f"{table.name}.parquet", table, rows)
    return str(root)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    assert_same_rows(QUERIES[name](spark, folder).collect(), EXPECTED[name])


def test_volume_check_flags_high_low_and_missing_days_and_outlier_dates(spark):
    anomalies = {2: (0, "missing"), 15: (20, "high"), 80: (5, "low")}
    anomalies |= dict.fromkeys(range(30, 70), (0, "missing"))
    expected_by_day = {day: anomalies.get(day, (10, "normal")) for day in range(100)}
    events = [listen("1", "a", 1_741_500_000), listen("1", "a", None)]
    for day, (count, _) in expected_by_day.items():
        events += [listen("1", "a", at(MARCH, 0) + day * DAY_MS)] * count
    actual = collect_sorted_rows(
        check_daily_volumes(make_logs_df(spark, events)),
        "event_date",
        "events",
        "verdict",
    )
    assert actual[0] == (date(1970, 1, 21), 1, "stray")
    assert actual[1:] == [
        (MARCH + timedelta(day), *expected) for day, expected in expected_by_day.items()
    ]
    assert check_daily_volumes(make_logs_df(spark, [])).collect() == []
