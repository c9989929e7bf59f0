"""Named model queries. ``folder`` is a warehouse or a data folder; see ``Star.open``.

The three predictive models train only on events before ``as_of``. Pass today's date to predict,
or an earlier date to backtest against actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    affinity,
    communities,
    forecast,
    lapse,
    recommendations,
    segments,
)
from playmart.star.model import Star


def artist_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artist ids that are transitively linked by shared names, as candidate duplicates."""
    return affinity.cluster_artist_identities(Star.open(spark, folder).stage_songs)


def artist_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score artists by PageRank over in-session artist transitions."""
    return affinity.compute_artist_page_rank(Star.open(spark, folder).stage_logs)


def related_artists(
    spark: SparkSession, folder: str, min_shared: int = 3, places: int = 10
) -> DataFrame:
    """Find the artists with the highest audience overlap for each artist."""
    return affinity.find_overlapping_audiences(
        Star.open(spark, folder).plays, min_shared, places
    )


def similar_listeners(
    spark: SparkSession, folder: str, threshold: float = 0.5, min_titles: int = 10
) -> DataFrame:
    """Find account pairs that play nearly the same titles, such as households or duplicates."""
    return affinity.find_similar_users(
        Star.open(spark, folder).stage_logs, threshold, min_titles
    )


def artist_communities(
    spark: SparkSession,
    folder: str,
    groups: int = communities.COMMUNITIES,
    rank: int = communities.RANK,
    blocks: int | None = None,
) -> DataFrame:
    """Cluster artists into genre-like communities based on shared audiences."""
    star = Star.open(spark, folder)
    return communities.describe_communities(
        star.plays, star.dim_artist, groups, rank, blocks
    )


def recommend_artists(
    spark: SparkSession,
    folder: str,
    as_of: date = date(2025, 3, 1),
    places: int = 10,
    groups: int = communities.COMMUNITIES,
    rank: int = communities.RANK,
    blocks: int | None = None,
) -> DataFrame:
    """Recommend the unplayed artists that each listener is most likely to play."""
    plays = Star.open(spark, folder).plays
    return recommendations.recommend(plays, as_of, places, groups, rank, blocks)


def listener_segments(spark: SparkSession, folder: str, groups: int = 5) -> DataFrame:
    """Cluster listeners by volume, variety, subscription and time of day."""
    return segments.segment_listeners(Star.open(spark, folder).plays, groups)


def predict_user_lapse(
    spark: SparkSession,
    folder: str,
    as_of: date = date(2025, 3, 1),
    horizon_days: int = 21,
    training_dates: int = 4,
) -> DataFrame:
    """Return each known user's churn risk (no activity in the horizon) and actual outcome."""
    logs = Star.open(spark, folder).stage_logs
    return lapse.predict_churn_risk(logs, as_of, horizon_days, training_dates)


def forecast_location_listens(
    spark: SparkSession, folder: str, as_of: date = date(2025, 3, 10), days: int = 14
) -> DataFrame:
    """Return forecast and actual daily listens for each location."""
    return forecast.forecast_listens(Star.open(spark, folder).stage_logs, as_of, days)
