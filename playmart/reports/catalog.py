"""Reports on the distribution of listening activity across the song catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import is_valid_epoch_ms, utc_date
from playmart.operators.joins import lookup_join
from playmart.operators.sets import filter_not_null
from playmart.operators.versions import least_per_key
from playmart.reports import measures
from playmart.star.events import has_length, is_listen
from playmart.star.facts import key_songs_by_title
from playmart.storage.scratch import materialize


def coverage_by_decade(plays: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Compute the share of songs ever played per decade. Unknown years get a null decade."""
    year = F.max(F.when(F.col("year") > 0, F.col("year")))
    songs = dim_song.groupBy("song_id").agg((year - year % 10).alias("decade"))
    return (
        songs.join(plays.groupBy("song_id").agg(measures.plays()), "song_id", "left")
        .groupBy("decade")
        .agg(
            F.count("*").alias("songs"),
            F.count("plays").alias("played_songs"),
            F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        )
        .withColumn("coverage", F.col("played_songs") / F.col("songs"))
    )


def aggregate_by_grid_cell(
    plays: DataFrame, dim_artist: DataFrame, degrees: int = 5
) -> DataFrame:
    """Count artists, plays and listeners per grid cell, keyed by its south-west corner.

    Artists with several valid locations use the smallest (latitude, longitude) to avoid double counting.
    """

    def floor_to_grid(column_name: str) -> Column:
        return (F.floor(F.col(column_name) / degrees) * degrees).cast("int")

    cell_keys = ["cell_lat", "cell_lon"]
    has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    artist_locations = least_per_key(
        dim_artist.filter(has_valid_coordinates), "artist_id", ["latitude", "longitude"]
    )
    artist_locations = artist_locations.select(
        "artist_id",
        floor_to_grid("latitude").alias("cell_lat"),
        floor_to_grid("longitude").alias("cell_lon"),
    )
    artist_plays = filter_not_null(plays, "artist_id").select("artist_id", "user_id")
    play_stats = (
        lookup_join(artist_plays, artist_locations, "artist_id")
        .groupBy(*cell_keys)
        .agg(measures.plays(), measures.listeners())
    )
    artist_counts = artist_locations.groupBy(*cell_keys).agg(
        F.count("*").alias("artists")
    )
    return artist_counts.join(play_stats, cell_keys, "left").fillna(
        0, ["plays", "listeners"]
    )


def listening_share(logs: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Compute each artist's monthly listening seconds and share, as a basis for royalties.

    The fact table would overcount titles shared by several songs. Instead, events are
    deduplicated and each listen's duration is split evenly among the song rows matching its title.
    """
    listens = filter_not_null(logs, "song").filter(
        is_listen() & is_valid_epoch_ms(F.col("ts")) & has_length()
    )
    monthly_title_seconds = (
        listens.distinct()
        .groupBy(F.trunc(utc_date(F.col("ts")), "month").alias("month_start"), "song")
        .agg(F.sum(F.col("length").cast("double")).alias("seconds"))
    )
    title_artist_counts = (
        key_songs_by_title(dim_song, "artist_id").groupBy("song", "artist_id").count()
    )
    title_counts = title_artist_counts.groupBy("song").agg(
        F.sum("count").alias("claimants")
    )
    monthly_artist_seconds = materialize(
        monthly_title_seconds.join(title_counts, "song")
        .join(title_artist_counts, "song")
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum(F.col("seconds") * F.col("count") / F.col("claimants")).alias(
                "seconds"
            )
        )
    )
    # Small enough to broadcast: one row per month.
    monthly_totals = F.broadcast(
        monthly_artist_seconds.groupBy("month_start").agg(
            F.sum("seconds").alias("total")
        )
    )
    return monthly_artist_seconds.join(monthly_totals, "month_start").select(
        "month_start",
        "artist_id",
        "seconds",
        (F.col("seconds") / F.col("total")).alias("share"),
    )
