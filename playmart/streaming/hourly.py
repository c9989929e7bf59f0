"""Streaming play counts and exact distinct listener counts per hour and subscription level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import hour_start
from playmart.operators.sets import filter_not_null, union_all, unseen
from playmart.star.facts import plays_by_title
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Draft, Warehouse, collect_day_partitions
from playmart.streaming.batches import publish_batches
from playmart.tables import DIM_SONG, Table, fields

HOURLY_PLAYS = Table(
    "hourly_plays",
    fields(
        hour_start="timestamp_ntz", level="string", plays="bigint", listeners="bigint"
    ),
)
HOURLY_LISTENERS = Table(
    "hourly_listeners",
    fields(play_date="date", hour_start="timestamp_ntz", level="string", user_id="int"),
    split_by="play_date",
)


def count_hourly_plays(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``hourly_plays``, joining events to the warehouse's song dimension.

    ``hourly_listeners`` tracks the users already counted for each hour and level. Only a user's
    first play in that group adds a row, so the distinct count can be computed as a sum.
    """
    return publish_batches(events, warehouse, HOURLY_PLAYS, _process_batch, every)


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    play_counts_df = materialize(
        filter_not_null(plays_by_title(batch, draft.require(DIM_SONG)), "start_ts")
        .groupBy(hour_start(F.col("start_ts")).alias("hour_start"), "level", "user_id")
        .agg(F.count("*").alias("plays"))
    ).withColumn("play_date", F.col("hour_start").cast("date"))
    existing_listeners_df = draft.read(
        HOURLY_LISTENERS, collect_day_partitions(play_counts_df, "play_date")
    )
    new_listeners_df = draft.append(
        HOURLY_LISTENERS,
        unseen(
            filter_not_null(play_counts_df, "user_id").drop("plays"),
            existing_listeners_df,
        ),
    )
    partial_counts = [
        draft.read(HOURLY_PLAYS),
        play_counts_df.selectExpr("hour_start", "level", "plays", "0 AS listeners"),
        new_listeners_df.selectExpr(
            "hour_start", "level", "0 AS plays", "1 AS listeners"
        ),
    ]
    totals_df = (
        union_all(partial_counts)
        .groupBy("hour_start", "level")
        .agg(F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners"))
    )
    draft.rewrite(HOURLY_PLAYS, totals_df)
