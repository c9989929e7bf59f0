"""Build plays by matching log events to catalog songs, by title alone or by two stricter rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import user_number
from playmart.functions.times import time_key, whole_second
from playmart.operators.codes import DictionaryEncoder
from playmart.operators.joins import prefilter_by_join_key, lookup_join
from playmart.operators.numbering import (
    partition_by_range,
    with_dense_key,
    with_unique_key,
)
from playmart.operators.sets import filter_not_null
from playmart.operators.versions import least_per_key
from playmart.storage.scratch import materialize
from playmart.tables import FACT_SONGPLAYS

FACT_BY_ARTIST = replace(FACT_SONGPLAYS, name="fact_songplays_by_artist")

_EVENT_COLUMNS = ("ts", "user_id", "level", "session_id", "location", "user_agent")

# Plays that tie on all these columns are identical, so numbering in this order is deterministic.
PLAY_ORDER = (
    "start_ts",
    "user_id",
    "session_id",
    "song_id",
    "artist_id",
    "level",
    "location",
    "user_agent",
)


def key_songs_by_title(dim_song: DataFrame, *columns: str) -> DataFrame:
    """Return songs with a non-null title, aliased to ``song`` to match the log's join key."""
    return filter_not_null(dim_song, "title").select(
        F.col("title").alias("song"), *columns
    )


def plays_by_title(logs: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Join events to songs on exact title and return fact rows without a surrogate key.

    Page and artist are ignored. Unmatched events are dropped, and an event that matches several
    songs produces one play per song.
    """
    events = filter_not_null(logs, "song").select("song", *_EVENT_COLUMNS)
    return _select_play_columns(
        lookup_join(
            events, key_songs_by_title(dim_song, "song_id", "artist_id"), "song"
        )
    )


def plays_partitioned_by_time(logs: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Compute ``plays_by_title`` for a large log, range-partitioned by start time.

    This takes up to two shuffles, so rows stay narrow until after the last one: locations and
    user agents are dictionary-encoded, and the time key is added at the end.
    """
    events = filter_not_null(logs, "song").select("song", *_EVENT_COLUMNS)
    songs = key_songs_by_title(dim_song, "song_id", "artist_id")
    encoder = DictionaryEncoder(events, "location", "user_agent")
    encoded_events = encoder.encode(prefilter_by_join_key(events, songs, "song"))
    plays = _select_play_columns(
        lookup_join(encoded_events, songs, "song", counted_in=events)
    )
    partitioned = encoder.decode(
        partition_by_range(plays.drop("time_id"), ["start_ts"])
    )
    return partitioned.select(time_key(F.col("start_ts")).alias("time_id"), "*")


def plays_by_title_and_artist(
    logs: DataFrame, dim_song: DataFrame, dim_artist: DataFrame
) -> DataFrame:
    """Return title-matched plays whose logged artist also matches a name of the song's artist."""
    events = filter_not_null(logs, "song", "artist").select(
        "song", "artist", *_EVENT_COLUMNS
    )
    candidates = _find_candidate_songs(
        events.select("song", "artist").distinct(), dim_song, dim_artist
    )
    matches = candidates.filter("artist_agrees").select(
        "song", "artist", "song_id", "artist_id"
    )
    return _select_play_columns(
        lookup_join(events, materialize(matches), ["song", "artist"])
    )


def best_match_plays(
    logs: DataFrame, dim_song: DataFrame, dim_artist: DataFrame
) -> DataFrame:
    """Return exactly one play per matched event, as chosen by ``with_best_match_song``."""
    return _select_play_columns(
        with_best_match_song(logs, dim_song, dim_artist), "artist_agrees", "candidates"
    )


def with_best_match_song(
    logs: DataFrame, dim_song: DataFrame, dim_artist: DataFrame
) -> DataFrame:
    """Return events that match a title, with the song and artist ids of the best match.

    Candidates are ranked by artist match, then duration closest to the logged length, then lowest
    ids. ``artist_agrees`` and the ``candidates`` count indicate match confidence.
    """
    # A struct join key still matches when the artist or length is null.
    events = filter_not_null(logs, "song").withColumn(
        "clue", F.struct("song", "artist", "length")
    )
    match_keys = events.select("clue").distinct().select("clue", "clue.*")
    scored = _find_candidate_songs(match_keys, dim_song, dim_artist).withColumns(
        {
            "artist_differs": ~F.col("artist_agrees"),
            "length_gap": F.abs(
                F.col("duration").cast("double") - F.col("length").cast("double")
            ),
        }
    )
    best_matches = least_per_key(
        scored,
        "clue",
        ["artist_differs", "length_gap", "song_id", "artist_id"],
        F.max("artist_agrees").alias("artist_agrees"),
        F.count("*").alias("candidates"),
    ).drop("artist_differs", "length_gap")
    return lookup_join(events, materialize(best_matches), "clue").drop("clue")


def with_play_ids(plays: DataFrame) -> DataFrame:
    """Add a unique, positive ``songplay_id`` if missing. Needs no shuffle, but ids have gaps."""
    return with_unique_key(plays, "songplay_id")


def with_dense_play_ids(plays: DataFrame) -> DataFrame:
    """Add a deterministic, consecutive ``songplay_id`` starting at 1. Requires a sort."""
    sort_order = [F.asc_nulls_last(name) for name in PLAY_ORDER]
    return with_dense_key(plays.drop("songplay_id"), "songplay_id", sort_order)


def _find_candidate_songs(
    match_keys: DataFrame, dim_song: DataFrame, dim_artist: DataFrame
) -> DataFrame:
    """Join each distinct logged title and artist to songs by title, and add ``artist_agrees``.

    Matching this small set first means the events themselves need only one join.
    """
    songs = key_songs_by_title(dim_song, "song_id", "artist_id", "duration")
    artist_names = dim_artist.select(
        "artist_id", F.col("name").alias("artist"), F.lit(True).alias("artist_agrees")
    ).distinct()
    title_matches = lookup_join(materialize(match_keys), songs, "song")
    candidates = lookup_join(
        title_matches, artist_names, ["artist_id", "artist"], "left"
    )
    return candidates.fillna(False, "artist_agrees")


def _select_play_columns(matched_events: DataFrame, *extra_columns: str) -> DataFrame:
    return matched_events.withColumn("start_ts", whole_second(F.col("ts"))).select(
        time_key(F.col("start_ts")).alias("time_id"),
        "start_ts",
        user_number(F.col("user_id")).alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
        *extra_columns,
    )
