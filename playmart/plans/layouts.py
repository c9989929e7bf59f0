"""Layout-aware reads: range scans on sorted tables and joins on co-bucketed tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import find_hot_keys
from playmart.session import run_concurrently
from playmart.star.model import Star
from playmart.storage.catalog import Namespaces, register_tables
from playmart.storage.layout import estimate_bucket_count
from playmart.storage.warehouse import Snapshot, Warehouse
from playmart.tables import DIM_SONG, FACT_SONGPLAYS, Table

SONGS_BY_ID = replace(DIM_SONG, name="dim_song_by_song_id")
PLAYS_BY_SONG = replace(
    FACT_SONGPLAYS,
    name="fact_songplays_by_song_id",
    distributed_by="song_id",
    sort_key=None,
    split_by=None,
)


def read_range(
    snapshot: Snapshot, table: Table, start: str | int, end: str | int
) -> DataFrame:
    """Return the rows of a sorted table whose sort key is in ``[start, end)``.

    Other day partitions are pruned, and Parquet statistics skip non-matching files and row groups.
    """
    if table.sort_key is None:
        raise ValueError(f"{table.name} declares no sort key")
    days = None
    if table.split_by == table.sort_key:
        days = {
            day
            for day in snapshot.days(table)
            if start[:8] <= day.replace("-", "") < end
        }
    sort_key = F.col(table.sort_key)
    return snapshot.read(table, days).filter((sort_key >= start) & (sort_key < end))


def colocate_songs_and_plays(
    warehouse: Warehouse,
    namespaces: Namespaces,
    star: Star,
    num_buckets: int | None = None,
) -> None:
    """Publish the song dimension and fact table bucketed by ``song_id``, with equal bucket counts.

    The catalog records the bucketing, so later joins and aggregations on that key avoid a shuffle.
    By default, the bucket count is estimated from the size of the fact table.
    """
    draft = warehouse.draft()
    table_dfs = {SONGS_BY_ID: star.dim_song, PLAYS_BY_SONG: star.plays}
    for table in table_dfs:
        draft.create(table)
        draft.set_note(
            table, "buckets", num_buckets or estimate_bucket_count(star.plays)
        )
    run_concurrently(
        warehouse.spark, *(partial(draft.append, *pair) for pair in table_dfs.items())
    )
    register_tables(draft.publish(), namespaces, table_dfs)


def get_song_play_stats(warehouse: Warehouse, namespaces: Namespaces) -> DataFrame:
    """Return the bucketed song table with ``plays`` and ``listeners`` counts for each song.

    Reading one bucket per task avoids a shuffle but is too slow for a hot key. Any hot songs are
    therefore aggregated separately, from a scan that splits the same files by size.
    """
    songs, plays = (
        warehouse.spark.table(namespaces.name_of(table))
        for table in (SONGS_BY_ID, PLAYS_BY_SONG)
    )
    hot_keys = find_hot_keys(plays, ["song_id"])
    if hot_keys is None:
        return _with_play_stats(songs, plays)

    # The hot key list is bounded. A literal filter can be pushed down to use file statistics.
    hot_songs = songs.join(
        F.broadcast(hot_keys), F.xxhash64("song_id") == F.col("key_hash"), "semi"
    )
    hot_ids = [
        song_id for (song_id,) in hot_songs.select("song_id").distinct().collect()
    ]
    is_hot = F.col("song_id").isin(hot_ids)
    # Grouping on a computed copy of the key disables the bucketed scan.
    unbucketed = plays.filter(is_hot).withColumn(
        "song_id", F.concat("song_id", F.lit(""))
    )
    return _with_play_stats(songs.filter(~is_hot), plays.filter(~is_hot)).unionByName(
        _with_play_stats(songs.filter(is_hot), unbucketed)
    )


def _with_play_stats(songs: DataFrame, plays: DataFrame) -> DataFrame:
    play_stats = plays.groupBy("song_id").agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    return songs.join(play_stats, "song_id", "left").fillna(0, ["plays", "listeners"])
