"""The song, artist, user and time dimensions.

Deduplication compares whole rows, so keys are not unique: a user seen at two subscription levels,
or an artist with two spellings, has two rows. Strings are never trimmed or normalised. See
``playmart.star.canonical`` for variants with unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import calendar_parts, is_weekend
from playmart.star.events import filter_user_events
from playmart.tables import DIM_ARTIST, DIM_SONG, DIM_TIME, DIM_USER


def song_records(songs: DataFrame) -> DataFrame:
    """Select the song columns from staged records, dropping those with a null ``song_id``."""
    return DIM_SONG.conform(songs.filter(F.col("song_id").isNotNull()))


def artist_records(songs: DataFrame) -> DataFrame:
    """Select the artist columns from staged records, widening the 32-bit coordinates."""
    artists = songs.filter(F.col("artist_id").isNotNull()).select(
        "artist_id",
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    )
    return DIM_ARTIST.conform(artists, DIM_ARTIST.columns)


def dim_song(songs: DataFrame) -> DataFrame:
    return song_records(songs).distinct()


def dim_artist(songs: DataFrame) -> DataFrame:
    return artist_records(songs).distinct()


def dim_user(logs: DataFrame) -> DataFrame:
    """Return distinct user rows from events on any page. IDs ``'07'`` and ``'7'`` are one user."""
    return DIM_USER.conform(filter_user_events(logs)).distinct()


def dim_time(plays: DataFrame) -> DataFrame:
    """Return one row of calendar fields per play, without deduplicating timestamps.

    Despite its name, the ``weekday`` column is true on weekends; existing SQL relies on that.
    """
    start_ts = F.col("start_ts")
    calendar_df = plays.select(
        "time_id", *calendar_parts(start_ts), is_weekend(start_ts)
    )
    return DIM_TIME.conform(
        calendar_df, ["time_id", "year", "month", "day", "week", "hour", "weekday"]
    )
