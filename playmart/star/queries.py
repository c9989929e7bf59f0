"""Named star schema queries. ``folder`` is a warehouse or a data folder; see ``Star.open``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.star import canonical, facts, joins
from playmart.star.model import Star


def resolved_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the star join: every play whose foreign keys resolve in all four dimensions."""
    return joins.resolved_plays(Star.open(spark, folder))


def dense_songplay_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table with deterministic, consecutive ids assigned in time order."""
    return facts.with_dense_play_ids(Star.open(spark, folder).plays)


def songplays_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return one play per matched event, using the best-matching song with that title."""
    star = Star.open(spark, folder)
    return facts.best_match_plays(star.stage_logs, star.dim_song, star.dim_artist)


def dim_artist_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artist dimension with one row per artist id."""
    return canonical.canonical_artists(Star.open(spark, folder).stage_songs)


def dim_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's subscription level history as validity periods."""
    return canonical.level_periods(Star.open(spark, folder).stage_logs)


def dim_time_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return a time dimension with one row per distinct start second, so joins don't fan out."""
    return canonical.distinct_times(Star.open(spark, folder).plays)
