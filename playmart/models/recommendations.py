"""Recommend artists that a user has not played yet.

Uses a mixture model: a user picks a community in proportion to their listening history, then an
artist within it in proportion to overall popularity. The ranking within a community is therefore
the same for all users, and a user's best unplayed artists are at the top of a few shared charts.
Scanning the top of those charts gives the exact top N without scoring every user-artist pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.models.communities import (
    COMMUNITIES,
    RANK,
    assign_communities,
    count_plays_by_user_and_artist,
)
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import top_n_per_group, with_dense_key
from playmart.storage.scratch import materialize

# Smoothing prior for cold-start users: a pseudo-count of artists drawn from the global chart.
PRIOR_ARTISTS = 3

_GLOBAL_CHART_ID = -1
_PAGE_SIZE = 1024


def recommend(
    plays: DataFrame,
    cutoff_date: date,
    top_n: int = 10,
    num_communities: int = COMMUNITIES,
    rank: int = RANK,
    num_blocks: int | None = None,
) -> DataFrame:
    """Return the top unplayed artists for each user with plays before ``cutoff_date``.

    ``score`` is the model's probability that the user picks that artist next. Plays on or after
    the cutoff are held out for evaluation. See ``assign_communities`` for the other parameters.
    """
    play_counts = count_plays_by_user_and_artist(
        plays.filter(F.col("start_ts").cast("date") < cutoff_date)
    )
    chart_artists = assign_communities(
        play_counts, num_communities, rank, num_blocks
    ).withColumn("chart", F.explode(F.array("community", F.lit(_GLOBAL_CHART_ID))))
    # Number rows across all charts, so a slice of one chart is a contiguous range of ``line``.
    order = ["chart", F.desc("listeners"), "artist_id"]
    chart_entries = materialize(with_dense_key(chart_artists, "line", order))
    chart_stats = chart_entries.groupBy("chart").agg(
        F.min("line").alias("top"),
        F.max("line").alias("bottom"),
        F.sum("listeners").alias("picks"),
    )
    user_counts = materialize(
        lookup_join(
            play_counts, chart_entries.select("artist_id", "chart"), "artist_id"
        )
        .groupBy("user_id", "chart")
        .agg(F.count("*").alias("played"))
    )
    scored = (
        lookup_join(
            _select_candidate_ranks(user_counts, materialize(chart_stats), top_n),
            chart_entries,
            "line",
        )
        .groupBy("user_id", "artist_id")
        .agg(F.max(F.col("weight") * F.col("listeners")).alias("appeal"))
        .join(play_counts, ["user_id", "artist_id"], "anti")
    )
    score = F.col("appeal") / (F.col("played") + PRIOR_ARTISTS)
    return (
        top_n_per_group(scored, ["user_id"], [F.desc("appeal"), "artist_id"], top_n)
        .join(user_counts.filter(F.col("chart") == _GLOBAL_CHART_ID), "user_id")
        .select("user_id", "place", "artist_id", score.alias("score"))
    )


def _select_candidate_ranks(
    user_counts: DataFrame, chart_stats: DataFrame, top_n: int
) -> DataFrame:
    """Select enough top ranks from each of a user's charts to cover ``top_n`` unplayed artists.

    ``weight`` times an artist's listener count gives the unnormalized score, ``appeal``.
    """
    total_picks = chart_stats.agg(F.max("picks")).first()[0] or 1
    community_weight = F.when(
        F.col("chart") != _GLOBAL_CHART_ID, F.col("played") / F.col("picks")
    ).otherwise(0)
    # Generate ranks in pages to keep the arrays small, even for very active users.
    return (
        lookup_join(user_counts, chart_stats, "chart")
        .withColumn("weight", community_weight + PRIOR_ARTISTS / total_picks)
        .withColumn(
            "last", F.least("bottom", F.col("top") + F.col("played") + (top_n - 1))
        )
        .withColumn("page", F.explode(F.sequence("top", "last", F.lit(_PAGE_SIZE))))
        .withColumn("page_end", F.least("last", F.col("page") + (_PAGE_SIZE - 1)))
        .withColumn("line", F.explode(F.sequence("page", "page_end")))
        .select("user_id", "line", "weight")
    )
