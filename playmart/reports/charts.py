"""Song and artist rankings. Ties are broken by ascending id, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import week_start
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import top_n_per_group
from playmart.operators.sets import filter_not_null
from playmart.reports import measures
from playmart.storage.scratch import materialize


def most_played_songs(
    plays: DataFrame, dim_song: DataFrame, dim_artist: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the most played songs with their minimum title and artist name, and listener count.

    Songs are ranked by play count first, so the more expensive distinct listener counts and name
    lookups run only for the ``top_n`` songs.
    """
    order_by = [F.desc("plays"), "song_id"]
    song_artist_plays = materialize(
        plays.groupBy("song_id", "artist_id").agg(measures.plays())
    )
    top_songs = materialize(
        song_artist_plays.groupBy("song_id")
        .agg(F.sum("plays").alias("plays"))
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )

    def filter_to_top_songs(df: DataFrame) -> DataFrame:
        return lookup_join(df, top_songs, "song_id", "semi")

    listener_counts = (
        filter_to_top_songs(plays).groupBy("song_id").agg(measures.listeners())
    )
    titles = (
        filter_to_top_songs(dim_song)
        .groupBy("song_id")
        .agg(F.min("title").alias("title"))
    )
    artist_names = (
        filter_to_top_songs(song_artist_plays)
        .join(
            dim_artist.groupBy("artist_id").agg(F.min("name").alias("name")),
            "artist_id",
        )
        .groupBy("song_id")
        .agg(F.min("name").alias("artist_name"))
    )
    return (
        top_songs.join(listener_counts, "song_id")
        .join(titles, "song_id", "left")
        .join(artist_names, "song_id", "left")
        .select("place", "song_id", "title", "artist_name", "plays", "listeners")
    )


def weekly_top_artists(plays: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's most played artists with their overall rank in the previous week.

    The previous rank is computed by counting the artists ranked at or above each one, because
    ranking a whole week would sort it in a single task.
    """
    weekly_plays = materialize(
        filter_not_null(plays, "start_ts", "artist_id")
        .groupBy(
            week_start(F.col("start_ts").cast("date")).alias("week_start"), "artist_id"
        )
        .agg(measures.plays())
    )
    top_artists = materialize(
        top_n_per_group(
            weekly_plays, ["week_start"], [F.desc("plays"), "artist_id"], top_n
        )
    )
    join_keys = ["week_start", "artist_id"]
    previous_week = weekly_plays.withColumn(
        "week_start", F.date_add("week_start", 7)
    ).withColumn("standing", F.struct((-F.col("plays")).alias("rarity"), "artist_id"))
    # Small enough to broadcast: at most ``top_n`` rows per week.
    returning_artists = F.broadcast(
        lookup_join(previous_week, top_artists, join_keys, "semi")
    )
    previous_ranks = (
        previous_week.select("week_start", F.col("standing").alias("rival"))
        .join(returning_artists, "week_start")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_artists.join(previous_ranks, join_keys, "left").select(
        "week_start", "place", "artist_id", "plays", "previous_place"
    )


def local_favourites(plays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each listener location's top artists by listener count, with their share of its plays."""
    location_artist_stats = materialize(
        filter_not_null(plays, "artist_id")
        .filter(F.col("location") != "")
        .groupBy("location", "artist_id")
        .agg(measures.listeners(), measures.plays())
    )
    location_totals = location_artist_stats.groupBy("location").agg(
        F.sum("plays").alias("total")
    )
    order_by = [F.desc("listeners"), F.desc("plays"), "artist_id"]
    share = (F.col("plays") / F.col("total")).alias("share")
    return (
        top_n_per_group(location_artist_stats, ["location"], order_by, top_n)
        .join(location_totals, "location")
        .select("location", "place", "artist_id", "listeners", "plays", share)
    )
