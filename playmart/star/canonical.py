"""Dimensions with unique keys, for joins that must not fan out plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import calendar_parts, is_weekend, time_key
from playmart.operators.sets import filter_not_null
from playmart.operators.timelines import Timeline
from playmart.operators.versions import greatest_per_key, least_per_key
from playmart.star.dimensions import artist_records, song_records
from playmart.star.events import filter_user_events
from playmart.storage.scratch import materialize
from playmart.tables import DIM_ARTIST

# A user's latest event sorts highest by these columns; the string columns are only tie-breakers.
USER_RECENCY = ("last_ts", "level", "last_name", "first_name", "gender")
# If an input has several records for a song, the one that sorts highest by these columns is kept.
SONG_PRECEDENCE = ("year", "duration", "title", "artist_id")


def latest_users(logs: DataFrame) -> DataFrame:
    """Return each user's latest attributes and ``last_ts``, plus their total ``events`` count."""
    events = filter_user_events(logs).withColumnRenamed("ts", "last_ts")
    return greatest_per_key(
        events, "user_id", USER_RECENCY, F.count("*").alias("events")
    )


def canonical_songs(songs: DataFrame) -> DataFrame:
    """Deduplicate songs by ``song_id``, independently of input order."""
    return greatest_per_key(song_records(songs), "song_id", SONG_PRECEDENCE)


def canonical_artists(songs: DataFrame) -> DataFrame:
    """Return the most frequent version of each artist, with the number of distinct ``versions``.

    Ties are broken by name, location and coordinates in ascending order.
    """
    version_counts = (
        artist_records(songs)
        .groupBy(*DIM_ARTIST.columns)
        .agg((-F.count("*")).alias("rarity"))
    )
    order_by = ["rarity", *DIM_ARTIST.columns[1:]]
    return least_per_key(
        version_counts, "artist_id", order_by, F.count("*").alias("versions")
    ).drop("rarity")


def level_periods(logs: DataFrame) -> DataFrame:
    """Build each user's subscription level history as a type 2 slowly changing dimension.

    A period runs from its first event's ``ts`` to the start of the next period, so there are no
    overlaps or gaps. For events with the same timestamp, the maximum level is used.
    """
    levels_by_ts = (
        filter_not_null(filter_user_events(logs), "ts", "level")
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
    )
    timeline = Timeline(["user_id"], "ts")
    changes = materialize(
        timeline.with_previous(levels_by_ts, "level", "before")
        .filter(~F.col("before").eqNullSafe(F.col("level")))
        .select("user_id", "ts", "level")
    )
    versioned = timeline.with_running_total(changes, F.lit(1), "version")
    return timeline.with_next(versioned, "ts", "valid_to").select(
        "user_id",
        F.col("version").cast("int"),
        "level",
        F.col("ts").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def distinct_times(plays: DataFrame) -> DataFrame:
    """Return one row per distinct start second, with ``is_weekday`` true from Monday to Friday."""
    start_ts = F.col("start_ts")
    return (
        filter_not_null(plays, "start_ts")
        .select("start_ts")
        .distinct()
        .select(
            time_key(start_ts).alias("time_id"),
            start_ts,
            *calendar_parts(start_ts),
            (~is_weekend(start_ts)).alias("is_weekday"),
        )
        .select(
            "time_id", "start_ts", "hour", "day", "week", "month", "year", "is_weekday"
        )
    )
