"""Sessionize user events into visits using a 30-minute inactivity gap, ignoring the session ID.

Spark's ``session_window`` requires a watermark, past which a late event could no longer merge two
visits, and it shuffles all of a user's events to one task. Instead, visits are stored split at
midnight. Each micro-batch rewrites only the affected days, with at most 48 rows per user and day
in a window partition, and ``read_visits`` merges the few segments near midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import DAY_MS, MINUTE_MS, period_number, utc_date
from playmart.star.events import filter_dated_user_events, is_listen
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import (
    Draft,
    Snapshot,
    Warehouse,
    collect_day_partitions,
)
from playmart.streaming.batches import publish_batches
from playmart.tables import Table, fields

# A longer gap ends a visit. This divides a day evenly, so no bucket of this size spans two dates.
INACTIVITY_GAP_MS = 30 * MINUTE_MS

DAILY_VISITS = Table(
    "daily_visits",
    fields(
        visit_date="date",
        user_id="int",
        first_ts="bigint",
        last_ts="bigint",
        events="bigint",
        listens="bigint",
    ),
    split_by="visit_date",
)


def track_visits(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_visits``. A late event can extend a visit or merge two."""
    return publish_batches(events, warehouse, DAILY_VISITS, _process_batch, every)


def read_visits(snapshot: Snapshot) -> DataFrame:
    """Return all visits, including open ones, with user, time range and event and listen counts."""
    segments_df = snapshot.read(DAILY_VISITS).drop("visit_date")
    near_midnight = (F.pmod("first_ts", F.lit(DAY_MS)) <= INACTIVITY_GAP_MS) | (
        F.pmod("last_ts", F.lit(DAY_MS)) >= DAY_MS - INACTIVITY_GAP_MS
    )
    return segments_df.filter(~near_midnight).unionByName(
        _merge_intervals(segments_df.filter(near_midnight), "user_id")
    )


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    # A user's events in the same INACTIVITY_GAP_MS bucket share a visit, so pre-aggregate them.
    intervals_df = materialize(
        filter_dated_user_events(batch)
        .groupBy(
            "user_id", period_number(F.col("ts"), INACTIVITY_GAP_MS).alias("stretch")
        )
        .agg(*_interval_aggregates("ts", "ts", F.count("*"), F.count_if(is_listen())))
        .withColumn("visit_date", utc_date(F.col("first_ts")))
        .drop("stretch")
    )
    existing_df = draft.read(
        DAILY_VISITS, collect_day_partitions(intervals_df, "visit_date")
    )
    visits_df = _merge_intervals(
        existing_df.unionByName(intervals_df), "visit_date", "user_id"
    )
    draft.replace_days(DAILY_VISITS, visits_df)


def _merge_intervals(intervals_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge intervals in each group that overlap or are at most ``INACTIVITY_GAP_MS`` apart."""
    window_spec = Window.partitionBy(*group_cols).orderBy("first_ts")
    prev_max_end = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_pause", F.col("first_ts") - prev_max_end > INACTIVITY_GAP_MS
        )
        .withColumn("visit", F.count_if("after_pause").over(window_spec))
        .groupBy(*group_cols, "visit")
        .agg(
            *_interval_aggregates(
                "first_ts", "last_ts", F.sum("events"), F.sum("listens")
            )
        )
        .drop("visit")
    )


def _interval_aggregates(
    start_col: str, end_col: str, events: Column, listens: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("first_ts"),
        F.max(end_col).alias("last_ts"),
        events.alias("events"),
        listens.alias("listens"),
    ]
