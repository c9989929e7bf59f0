"""Genre-like artist communities, learned from listening history as the catalog has no genres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.models.factors import factorize, index_of, with_unit_length
from playmart.operators.joins import lookup_join
from playmart.operators.sets import filter_not_null
from playmart.storage.scratch import materialize

COMMUNITIES = 10
RANK = 10


def count_plays_by_user_and_artist(plays: DataFrame) -> DataFrame:
    """Return the materialized play ``count`` for each user and artist."""
    group_keys = ["user_id", "artist_id"]
    return materialize(filter_not_null(plays, *group_keys).groupBy(*group_keys).count())


def assign_communities(
    play_counts: DataFrame,
    n_communities: int = COMMUNITIES,
    rank: int = RANK,
    blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each artist with its ``listeners`` count and assigned ``community``.

    Artists with similar audiences get similar normalised factor vectors, which are clustered with
    k-means. This avoids pairwise artist comparisons.

    Args:
        play_counts: Output of ``count_plays_by_user_and_artist``.
        n_communities: Number of communities. With this many artists or fewer, each gets its own.
        rank: Number of latent factors; finer-grained communities need a higher rank.
        blocks: See ``factorize``.
    """
    if n_communities < 2 or rank < 1:
        raise ValueError("ask for two communities or more, and a rank above 0")
    listener_counts = play_counts.groupBy("artist_id").agg(
        F.count("*").alias("listeners")
    )
    artists = index_of(listener_counts, "artist_id")
    if artists.count() <= n_communities:
        return artists.selectExpr("artist_id", "listeners", "index - 1 AS community")

    interactions = lookup_join(play_counts, artists, "artist_id").selectExpr(
        "user_id AS row", "index AS column", "count"
    )
    unit_factors = with_unit_length(
        factorize(interactions, rank, seed, blocks).itemFactors, "features"
    )
    vectors = unit_factors.withColumn(
        "features", array_to_vector("features")
    ).checkpoint()
    kmeans = KMeans(k=n_communities, maxIter=15, seed=seed, predictionCol="community")
    assignments = (
        kmeans.fit(vectors).transform(vectors).withColumnRenamed("id", "index")
    )
    return materialize(
        artists.join(assignments, "index").select("artist_id", "listeners", "community")
    )


def describe_communities(
    plays: DataFrame,
    dim_artist: DataFrame,
    n_communities: int = COMMUNITIES,
    rank: int = RANK,
    blocks: int | None = None,
) -> DataFrame:
    """Return the name, community and community summary of each artist with a listener.

    ``lead_artist_id``, the member with the most listeners, gives a community a recognisable label.
    """
    members = assign_communities(
        count_plays_by_user_and_artist(plays), n_communities, rank, blocks
    )
    lead_artist = F.min(F.struct(-F.col("listeners"), "artist_id"))["artist_id"]
    summaries = members.groupBy("community").agg(
        F.count("*").alias("community_size"), lead_artist.alias("lead_artist_id")
    )
    names = dim_artist.groupBy("artist_id").agg(F.min("name").alias("name"))
    return (
        lookup_join(members, materialize(summaries), "community")
        .join(names, "artist_id", "left")
        .select(
            "artist_id",
            "name",
            "listeners",
            "community",
            "community_size",
            "lead_artist_id",
        )
    )
