"""Audits of the title join: unmatched log events and extra plays caused by fan-out.

Events are aggregated by title before joining to the catalog, so a popular title is a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import fold, user_number
from playmart.functions.times import utc_date
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.joins import lookup_join
from playmart.operators.sets import filter_not_null
from playmart.star.facts import key_songs_by_title
from playmart.storage.scratch import materialize


def find_title_fanout(logs: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Return titles shared by multiple song rows and the number of extra plays each causes."""
    duplicate_titles = (
        filter_not_null(dim_song, "title")
        .groupBy("title")
        .agg(
            F.count("*").alias("song_rows"),
            F.count_distinct("artist_id").alias("artists"),
        )
        .filter(F.col("song_rows") > 1)
    )
    event_counts = logs.groupBy(F.col("song").alias("title")).agg(
        F.count("*").alias("events")
    )
    return (
        duplicate_titles.join(event_counts, "title", "left")
        .fillna(0, "events")
        .withColumn("extra_plays", F.col("events") * (F.col("song_rows") - 1))
    )


def reconcile_daily_events(logs: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Count events in each of four match categories, and the resulting plays, per UTC date.

    Events without a valid timestamp are grouped under a null date, so totals cover the whole log.
    """
    event_counts = logs.groupBy(
        utc_date(F.col("ts")).alias("event_date"), "song"
    ).count()
    song_counts = (
        key_songs_by_title(dim_song).groupBy("song").agg(F.count("*").alias("songs"))
    )
    match_count = F.coalesce("songs", F.lit(0))

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        event_counts.join(song_counts, "song", "left")
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("events"),
            count_events_if(F.isnull("song")).alias("without_song"),
            count_events_if(F.isnotnull("song") & (match_count == 0)).alias(
                "unmatched"
            ),
            count_events_if(match_count == 1).alias("matched_once"),
            count_events_if(match_count > 1).alias("matched_many"),
            F.sum(F.col("count") * match_count).alias("plays"),
        )
    )


def find_unmatched_titles(logs: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Return event count, listener count and time range per logged artist and unmatched title."""
    events = filter_not_null(logs, "song").select("artist", "song", "ts", "user_id")
    return (
        _filter_unmatched(events, dim_song)
        .groupBy("artist", "song")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(user_number(F.col("user_id"))).alias("listeners"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def find_fuzzy_matches(
    logs: DataFrame, songs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each unmatched title to the same artist's closest song within ``max_distance`` edits.

    Artist and title comparisons ignore case and surrounding spaces. Ties go to the lowest song id.
    """
    catalog = filter_not_null(songs, "song_id", "title")
    log_titles = materialize(
        filter_not_null(logs, "artist", "song").select("artist", "song").distinct()
    )
    unmatched = _filter_unmatched(log_titles, catalog).select(
        "artist",
        "song",
        fold(F.col("artist")).alias("act"),
        fold(F.col("song")).alias("heard"),
    )
    candidates = catalog.groupBy(
        fold(F.col("artist_name")).alias("act"), fold(F.col("title")).alias("listed")
    ).agg(F.min("song_id").alias("song_id"))
    return (
        edit_distance_join(
            unmatched, candidates, "heard", "listed", max_distance, on=["act"]
        )
        .groupBy("artist", "song")
        .agg(F.min(F.struct("distance", "song_id")).alias("nearest"))
        .select("artist", "song", "nearest.song_id", "nearest.distance")
    )


def _filter_unmatched(df: DataFrame, songs: DataFrame) -> DataFrame:
    return lookup_join(df, key_songs_by_title(songs).distinct(), "song", "anti")
