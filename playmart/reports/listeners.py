"""Listener engagement, retention and subscription reports.

Events are reduced to one row per user and day (or week) before any window partitioned by user.
This bounds each window partition by the number of dates, even for a heavily skewed account that
holds a third of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import utc_date, week_start
from playmart.operators.joins import lookup_join
from playmart.operators.sets import filter_not_null
from playmart.operators.timelines import Timeline
from playmart.star.events import (
    CONFIRM_UPGRADE_PAGE,
    FREE_LEVEL,
    PAID_LEVEL,
    UPGRADE_PAGE,
    filter_dated_user_events,
    is_listen,
    filter_user_events,
)
from playmart.storage.scratch import materialize

ACTIVE_USER_WINDOW_DAYS = (1, 7, 28)


def listener_profiles(plays: DataFrame) -> DataFrame:
    """Return each listener's activity counts, top artist and longest daily listening streak."""
    grouping_cols = ["song_id", "artist_id", "session_id", "date"]
    # Aggregate by user and each grouping column in one pass; the other three columns are null.
    play_counts = materialize(
        filter_not_null(plays, "user_id")
        .withColumn("date", F.col("start_ts").cast("date"))
        .groupingSets(
            [["user_id", column] for column in grouping_cols], "user_id", *grouping_cols
        )
        .agg(
            (F.grouping("date") == 0).alias("by_date"),
            F.count("*").alias("plays"),
            F.min("start_ts").alias("first_play"),
            F.max("start_ts").alias("last_play"),
        )
    )
    artist_sort_key = F.when(
        F.isnotnull("artist_id"), F.struct(-F.col("plays"), "artist_id")
    )
    totals = play_counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("by_date"), F.col("plays"))).alias("plays"),
        F.count("song_id").alias("songs"),
        F.count("artist_id").alias("artists"),
        F.count("session_id").alias("sessions"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.count("date").alias("active_days"),
        F.min(artist_sort_key)["artist_id"].alias("top_artist_id"),
    )
    return (
        totals.join(
            _longest_streaks(filter_not_null(play_counts, "date")), "user_id", "left"
        )
        .fillna(0, "longest_streak")
        .select(*totals.columns[:-1], "longest_streak", "top_artist_id")
    )


def _longest_streaks(user_days: DataFrame) -> DataFrame:
    """Return the length of each user's longest run of consecutive dates.

    Uses gaps and islands: the date minus its row number is constant within a streak.
    """
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    return (
        user_days.select("user_id", (F.unix_date("date") - row_number).alias("streak"))
        .groupBy("user_id", "streak")
        .count()
        .groupBy("user_id")
        .agg(F.max("count").alias("longest_streak"))
    )


def active_users(logs: DataFrame) -> DataFrame:
    """Return exact active user counts for the 1-, 7- and 28-day windows ending on each date.

    Each active day covers the dates up to the user's next active day, so a user is counted at
    most once per date. This turns distinct counts into sums over a table with one row per date
    and gap length (``wait``).
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS)
    user_days = (
        filter_dated_user_events(logs).select("user_id", "event_date").distinct()
    )
    next_day = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_days = F.least(F.date_diff(next_day, "event_date"), F.lit(max_window_days))
    window_counts = (
        F.sum(F.when(F.col("age") < window_days, F.col("count"))).alias(
            f"users_{window_days}d"
        )
        for window_days in ACTIVE_USER_WINDOW_DAYS
    )
    return (
        user_days.select("event_date", gap_days.alias("wait"))
        .groupBy("event_date", "wait")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(*window_counts)
        .filter(F.isnotnull("users_1d"))
        .withColumn(
            "stickiness", F.col("users_1d") / F.col(f"users_{max_window_days}d")
        )
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by their first active week."""
    user_weeks = (
        filter_dated_user_events(logs)
        .select("user_id", week_start(F.col("event_date")).alias("week"))
        .distinct()
    )
    weeks_since = (F.date_diff("week", "cohort_week") / 7).cast("int")
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def upgrade_steps(logs: DataFrame) -> DataFrame:
    """Return the upgrade funnel timestamps for each free listener.

    The steps are the first free listen, the next upgrade page view and the next confirmation.
    Steps not reached are null. ``free_listens`` counts the distinct free listens before the
    confirmation, or all of them if the user never confirmed.
    """
    is_free_listen = is_listen() & (F.col("level") == FREE_LEVEL)
    logs_with_ts = filter_not_null(logs, "ts")
    events = filter_user_events(logs_with_ts)

    def add_step(
        funnel: DataFrame, page: str, prev_step_col: str, step_col: str
    ) -> DataFrame:
        page_views = events.filter(F.col("page") == page).select("user_id", "ts")
        step_times = (
            lookup_join(page_views, funnel.select("user_id", prev_step_col), "user_id")
            .filter(F.col("ts") > F.col(prev_step_col))
            .groupBy("user_id")
            .agg(F.min("ts").alias(step_col))
        )
        return materialize(funnel.join(step_times, "user_id", "left"))

    first_step = (
        events.filter(is_free_listen)
        .groupBy("user_id")
        .agg(F.min("ts").alias("free_ts"))
    )
    funnel = add_step(materialize(first_step), UPGRADE_PAGE, "free_ts", "viewed_ts")
    funnel = add_step(funnel, CONFIRM_UPGRADE_PAGE, "viewed_ts", "confirmed_ts")

    free_listens = filter_user_events(
        logs_with_ts.filter(is_free_listen).distinct()
    ).select("user_id", "ts")
    is_before_upgrade = F.isnull("confirmed_ts") | (F.col("ts") < F.col("confirmed_ts"))
    return (
        lookup_join(
            free_listens, funnel, "user_id", counted_in=events.filter(is_free_listen)
        )
        .groupBy(*funnel.columns)
        .agg(F.count_if(is_before_upgrade).alias("free_listens"))
    )


def paying_user_changes(periods: DataFrame) -> DataFrame:
    """Count users first seen as paid, upgrades, downgrades and the net change per week.

    ``periods`` comes from ``canonical.level_periods``. Each paid period contributes +1 when it
    starts and -1 when it ends. Weeks with none of these events are omitted.
    """
    start_kind_sql = "IF(version = 1, 'joined_paying', 'upgrades')"
    changes = periods.filter(F.col("level") == PAID_LEVEL).selectExpr(
        f"stack(2, valid_from, {start_kind_sql}, valid_to, 'downgrades') AS (ts, kind)"
    )
    kinds = ("joined_paying", "upgrades", "downgrades")
    return (
        filter_not_null(
            changes.withColumn("week_start", week_start(utc_date(F.col("ts")))),
            "week_start",
        )
        .groupBy("week_start")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
        .withColumn("net_change", F.expr("joined_paying + upgrades - downgrades"))
    )


def overlapping_sessions(logs: DataFrame) -> DataFrame:
    """Find users with concurrent sessions, where a session spans its first to its last event.

    ``overlapping_starts`` counts sessions that started while another was open, and
    ``peak_sessions`` is the maximum concurrency. High values indicate account sharing.
    """
    deltas = materialize(
        filter_not_null(filter_dated_user_events(logs), "session_id")
        .groupBy("user_id", "session_id")
        .agg(F.min("ts").alias("opened"), (F.max("ts") + 1).alias("closed"))
        .selectExpr("user_id", "stack(2, opened, 1, closed, -1) AS (ts, change)")
        .groupBy("user_id", "ts")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    return (
        Timeline(["user_id"], "ts")
        .with_running_total(deltas, F.col("change"), "open")
        .groupBy("user_id")
        .agg(
            F.sum("starts").alias("sessions"),
            F.sum(F.when(F.col("open") > 1, F.col("starts"))).alias(
                "overlapping_starts"
            ),
            F.max("open").alias("peak_sessions"),
        )
        .filter(F.col("peak_sessions") > 1)
    )
