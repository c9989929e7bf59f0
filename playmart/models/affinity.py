"""Exact graph and similarity measures for artists and listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import fold
from playmart.operators.graphs import connected_components, page_rank
from playmart.operators.joins import lookup_join
from playmart.operators.overlaps import find_nearest_sets, find_similar_sets
from playmart.operators.sets import filter_not_null
from playmart.star.events import is_listen, transitions, filter_user_events
from playmart.storage.scratch import materialize


def cluster_artist_identities(songs: DataFrame) -> DataFrame:
    """Cluster artist ids that are transitively linked by shared names, as candidate duplicates.

    Name matching ignores case and surrounding spaces. Each id is linked to the minimum id for each
    of its names, which gives the same connected components as linking every pair.
    """
    songs_with_artist = filter_not_null(songs, "artist_id")
    names = materialize(
        songs_with_artist.select(
            "artist_id", fold(F.col("artist_name")).alias("name")
        ).distinct()
    )
    non_empty_names = names.filter(F.col("name") != "")
    min_ids = non_empty_names.groupBy("name").agg(
        F.min("artist_id").alias("first_holder")
    )
    edges = lookup_join(non_empty_names, min_ids, "name").select(
        "artist_id", "first_holder"
    )
    components = connected_components(edges).toDF("artist_id", "cluster_id")
    members = (
        names.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "artist_id"))
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return (
        lookup_join(members, cluster_sizes, "cluster_id", "left", counted_in=components)
        .fillna(1, "cluster_size")
        .select("artist_id", "cluster_id", "cluster_size")
    )


def compute_artist_page_rank(logs: DataFrame) -> DataFrame:
    """Compute each logged artist's PageRank, using in-session artist transitions as edges."""
    listens = filter_not_null(logs, "session_id", "ts", "artist").filter(is_listen())
    edges = materialize(transitions(logs, "artist"))
    return page_rank(listens.select("artist").distinct(), edges).toDF("artist", "score")


def find_overlapping_audiences(
    plays: DataFrame, min_shared: int = 3, top_k: int = 10
) -> DataFrame:
    """Find the ``top_k`` related artists per artist by Jaccard similarity of their listeners."""
    audiences = (
        filter_not_null(plays, "artist_id", "user_id")
        .select("artist_id", "user_id")
        .distinct()
    )
    related = find_nearest_sets(audiences.toDF("set_id", "item"), min_shared, top_k)
    return related.withColumnsRenamed({"set_id": "artist_id", "other_id": "related_id"})


def find_similar_users(
    logs: DataFrame, threshold: float = 0.5, min_titles: int = 10
) -> DataFrame:
    """Find all user pairs whose played titles meet the Jaccard similarity threshold."""
    user_songs = (
        filter_not_null(filter_user_events(logs), "song")
        .filter(is_listen())
        .select("user_id", "song")
    )
    pairs = find_similar_sets(
        user_songs.distinct().toDF("set_id", "item"), threshold, min_titles
    )
    return pairs.withColumnsRenamed({"set_id": "user_a", "other_id": "user_b"})
