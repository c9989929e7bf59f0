"""Report entry points. ``folder`` is a warehouse or a data folder; see ``Star.open``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.reports import catalog, charts, listeners, sessions, usage
from playmart.star.canonical import level_periods
from playmart.star.model import Star


def top_songs(spark: SparkSession, folder: str, places: int = 100) -> DataFrame:
    """Return the most played songs with their title, artist and listener count."""
    star = Star.open(spark, folder).for_several_passes(
        "song_id", "artist_id", "user_id"
    )
    return charts.most_played_songs(star.plays, star.dim_song, star.dim_artist, places)


def weekly_artist_chart(
    spark: SparkSession, folder: str, places: int = 20
) -> DataFrame:
    """Return each week's top artists with their rank in the previous week."""
    return charts.weekly_top_artists(Star.open(spark, folder).plays, places)


def top_artists_by_location(
    spark: SparkSession, folder: str, places: int = 3
) -> DataFrame:
    """Return the artists with the most listeners in each listener location."""
    return charts.local_favourites(Star.open(spark, folder).plays, places)


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count free and paid plays by hour of day, separately for weekends and weekdays."""
    return usage.usage_by_hour(Star.open(spark, folder).plays)


def plays_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by user agent platform and subscription level."""
    return usage.usage_by_platform(Star.open(spark, folder).plays)


def plays_by_user_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by gender and subscription level."""
    star = Star.open(spark, folder)
    return usage.usage_by_gender_and_level(star.plays, star.dim_user)


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays, listeners, sessions and songs per day, month, year and overall."""
    return usage.usage_by_calendar_period(Star.open(spark, folder).plays)


def peak_concurrent_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent listens per day, for capacity planning."""
    return usage.peak_concurrency(Star.open(spark, folder).stage_logs)


def catalog_coverage_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of the catalog that has been played, by release decade."""
    star = Star.open(spark, folder)
    return catalog.coverage_by_decade(star.plays, star.dim_song)


def artist_map_grid(spark: SparkSession, folder: str, degrees: int = 5) -> DataFrame:
    """Count artists, plays and listeners per grid cell, based on artist coordinates."""
    star = Star.open(spark, folder)
    return catalog.aggregate_by_grid_cell(star.plays, star.dim_artist, degrees)


def monthly_artist_listening_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's monthly share of listening time."""
    star = Star.open(spark, folder)
    return catalog.listening_share(star.stage_logs, star.dim_song)


def user_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's activity counts, top artist and longest streak."""
    return listeners.listener_profiles(Star.open(spark, folder).plays)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts."""
    return listeners.active_users(Star.open(spark, folder).stage_logs)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly retention rates for each weekly cohort of new users."""
    return listeners.weekly_retention(Star.open(spark, folder).stage_logs)


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Track each free listener from first listen to upgrade page view to confirmation."""
    return listeners.upgrade_steps(Star.open(spark, folder).stage_logs)


def subscription_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Count new paying users, upgrades and downgrades per week."""
    return listeners.paying_user_changes(
        level_periods(Star.open(spark, folder).stage_logs)
    )


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with concurrent sessions, which distort per-user metrics."""
    return listeners.overlapping_sessions(Star.open(spark, folder).stage_logs)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's user, duration, listen count, exit page and missing event count."""
    return sessions.summarize_sessions(Star.open(spark, folder).stage_logs)


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 session duration per week."""
    return sessions.duration_quantiles(Star.open(spark, folder).stage_logs)


def song_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each song's skip rate, inferred from when the session's next song starts."""
    return sessions.skip_rates(Star.open(spark, folder).stage_logs)


def next_song_transitions(
    spark: SparkSession, folder: str, places: int = 5
) -> DataFrame:
    """Return the titles most often played immediately after each title."""
    return sessions.top_song_transitions(Star.open(spark, folder).stage_logs, places)
